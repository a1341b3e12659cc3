"""Lines that follow one template in many documents, and documents without them.

Lines are sorted into a tree of fixed depth.  Its levels are the number of words
and then the leading words, a third of the line, with every word that holds a
digit taken as a variable field.  In a leaf a line joins the most similar template,
if it agrees with it in enough words; the places that differ become fields too.  A
second tree over the last words takes in lines whose leading words vary.  A
template that recurs across documents has its lines dropped everywhere.

A line that many documents share is one form with a count, so common lines do not
make a leaf large, and what else a corpus holds never hides a template.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from marmot.llm.shingles import STEP, mix
from marmot.session import fresh_path
from marmot.sources.materialize import materialize

#: Documents that make a template recur.
DOCUMENTS = 5
#: Words in which lines of a template agree at least, or all if they have fewer, and
#: the smallest share of their words.
CONSTANTS, SHARE = 6, 0.7
#: Leading words that a leaf fixes at least, and the part of a longer line's words.
LEADING, PART = 3, 3
#: A line keeps its numbers unless so many other words remain.
REMAINING = 2
DIGIT = re.compile(rb"[0-9]")
FIELD = 1
#: Bytes of text whose lines are read at once, and words whose codes are remembered.
TOGETHER, REMEMBERED = 1 << 21, 1 << 18


def agreeing(sizes: np.ndarray) -> np.ndarray:
    """In how many places lines of so many words must agree; in all if they are short."""
    return np.maximum(np.ceil(SHARE * sizes - 1e-9).astype(np.int64), np.minimum(sizes, CONSTANTS))


class WordCodes(dict):
    """A 64-bit code for each word; all words that hold a digit share one."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        code = self[word] = FIELD if DIGIT.search(word) else xxh3_64_intdigest(word)
        return code


def _parts(batch: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """A batch in slices of about TOGETHER bytes of text."""
    if len(batch):
        group = np.cumsum(batch["text"].map(len).to_numpy()) // TOGETHER
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(batch)]
        yield from (batch.iloc[start:end] for start, end in zip(cuts, cuts[1:]))


def _read_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each line's form (a code of all its words), its two leaves, and an 8-bit code of each word.

    Lines that must agree in all words have no leaves: their form is their template.
    """
    known = WordCodes()
    for batch in (part for batch in batches for part in _parts(batch)):
        owners, places, sizes, said = [], [], [], []
        for row, text in enumerate(batch["text"]):
            for line, part in enumerate(text.split(b"\n")):
                words = part.split()
                if words:
                    owners.append(row)
                    places.append(line)
                    sizes.append(len(words))
                    said += words
        codes = np.fromiter(map(known.__getitem__, said), np.uint64, len(said))
        sizes = np.array(sizes, np.int64)
        starts = np.cumsum(sizes) - sizes
        add = lambda values: np.add.reduceat(values, starts) if len(starts) else values
        fields = codes == FIELD
        whole_lines = np.repeat(add((~fields).astype(np.int64)) < REMAINING, sizes)
        for at in np.flatnonzero(fields & whole_lines).tolist():
            codes[at] = xxh3_64_intdigest(said[at])
        ahead = np.arange(len(codes)) - np.repeat(starts, sizes)
        behind = np.repeat(sizes, sizes) - 1 - ahead
        fixed = np.repeat(np.maximum(LEADING, sizes // PART), sizes)
        placed = mix(codes + ahead.astype(np.uint64) * STEP)
        from_end = mix(codes + behind.astype(np.uint64) * STEP)
        whole, front, back = add(placed), add(placed * (ahead < fixed)), add(from_end * (behind < fixed))
        length = sizes.astype(np.uint64)
        loose = agreeing(sizes) < sizes
        short = (codes >> np.uint64(56)).astype(np.uint8).tobytes()
        yield pd.DataFrame({
            "id": batch["id"].take(owners).array, "copy": batch["copy"].take(owners).array,
            "line": np.array(places, np.int32), "form": mix(whole + length).view(np.int64),
            "front": mix(front + length).view(np.int64), "back": mix(back + length + STEP).view(np.int64),
            "codes": [short[at: at + size] if many else None
                      for many, at, size in zip(loose.tolist(), starts.tolist(), sizes.tolist())]})


def group_forms(said: np.ndarray) -> np.ndarray:
    """The template of each form of a leaf, as the row of the form that began it.

    `said` has a row of word codes for each form, the most common first.  A form
    joins the template it agrees with most, the earlier one at a tie.
    """
    least = int(agreeing(np.array([said.shape[1]]))[0])
    best, template = np.zeros(len(said), np.int64), np.arange(len(said))
    for row in range(len(said)):
        if template[row] != row:
            continue
        agree = np.count_nonzero(said[row + 1:] == said[row], axis=1)
        closer = (agree >= least) & (agree > best[row + 1:])
        template[row + 1:][closer] = row
        best[row + 1:][closer] = agree[closer]
    return template


def _join_templates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Forms that share a template with others; rows come ordered by leaf, common forms first."""

    def templates(rows: pd.DataFrame) -> pd.DataFrame:
        leaf = rows["leaf"].to_numpy()
        cuts = np.flatnonzero(np.diff(leaf)) + 1
        starts, ends = np.concatenate([[0], cuts]), np.concatenate([cuts, [len(leaf)]])
        codes, found = rows["codes"].tolist(), [np.zeros((0, 2), np.int64)]
        for start, end in zip(starts[ends - starts > 1].tolist(), ends[ends - starts > 1].tolist()):
            template = group_forms(np.frombuffer(b"".join(codes[start:end]), np.uint8).reshape(end - start, -1))
            shared = np.bincount(template, minlength=end - start)[template] > 1
            found.append(np.column_stack([np.flatnonzero(shared), template[shared]]) + start)
        members, firsts = np.concatenate(found).T
        return pd.DataFrame({"leaf": leaf[members], "first": rows["form"].to_numpy()[firsts],
                             "form": rows["form"].to_numpy()[members], "held": rows["held"].to_numpy()[members]})

    held = None
    for batch in batches:
        rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
        if len(rows):
            last = rows["leaf"] == rows["leaf"].iloc[-1]  # may go on in the next batch
            held = rows[last]
            yield templates(rows[~last])
    if held is not None:
        yield templates(held)


def recurring_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    documents: int = DOCUMENTS) -> DataFrame:
    """`id`, `copy` and `line` (from 0) of every line whose template recurs in `documents` documents.

    `copy` is the hash of the row's text.  Lines without words have no template.
    Short ones must agree in all words but those that hold digits; a line in which
    fewer than two other words remain must agree in those as well.  Rows without an
    id or text have no lines; rows that share an id count as one document.
    """
    spark, kind = docs.sparkSession, docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("copy"),
                        F.col(text_col).cast("binary").alias("text")).where("id is not null and text is not null")
    lines = materialize(texts.mapInPandas(
        _read_lines, f"id {kind}, copy long, line int, form long, front long, back long, codes binary"),
        fresh_path(spark, "lines"))
    held = materialize(lines.select("form", "id").distinct().groupBy("form").agg(F.count("*").alias("docs")),
                       fresh_path(spark, "line-forms"))
    # Few leaves hold more than one form; only their lines go on with their words.
    leaves = lines.where("codes is not null").withColumn("leaf", F.explode(F.array("front", "back")))
    crowded = leaves.groupBy("leaf").agg((F.min("form") != F.max("form")).alias("many")).where("many").select("leaf")
    loose = leaves.join(crowded, "leaf", "left_semi").groupBy("leaf", "form", "codes").agg(F.count("*").alias("held"))
    followed = materialize(
        loose.repartition("leaf").sortWithinPartitions("leaf", F.desc("held"), "form")
        .mapInPandas(_join_templates, "leaf long, first long, form long, held long"), fresh_path(spark, "templates"))
    # Documents are only told apart where a template has enough lines.
    hopeful = followed.join(followed.groupBy("leaf", "first").agg(F.sum("held").alias("all"))
                            .where(F.col("all") >= documents), ["leaf", "first"])
    recurring = (hopeful.join(lines.select("id", "form"), "form").select("leaf", "first", "id").distinct()
                 .groupBy("leaf", "first").count().where(F.col("count") >= documents))
    forms = held.where(F.col("docs") >= documents).select("form").unionByName(
        followed.join(recurring, ["leaf", "first"], "left_semi").select("form")).distinct()
    return lines.join(forms, "form", "left_semi").select("id", "copy", "line").distinct()


def drop_recurring_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         documents: int = DOCUMENTS) -> DataFrame:
    """Id, `n_lines`, `dropped` (line numbers from 0) and the remaining `text` of each row.

    A text that loses nothing stays as it is, null included.
    """
    dropped = recurring_lines(docs, id_col, text_col, documents).groupBy("id", "copy") \
        .agg(F.sort_array(F.collect_list("line")).alias("dropped"))
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("copy"), F.col(text_col).alias("text")) \
        .join(dropped.hint("shuffle_hash"), ["id", "copy"], "left")  # grows with the corpus: never broadcast
    lines = F.split("text", "\n")
    left = F.array_join(F.filter(lines, lambda line, at: ~F.array_contains("dropped", at)), "\n")
    return rows.select(
        F.col("id").alias(id_col), F.coalesce(F.size(lines), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce("dropped", F.array().cast("array<int>")).alias("dropped"),
        F.when(F.col("dropped").isNull(), F.col("text")).otherwise(left).alias("text"))
