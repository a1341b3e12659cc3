"""Stretches of a text in which the same words repeat with a fixed period.

A run is a stretch of consecutive words with smallest period q that holds at
least four periods and that no neighbouring word extends.  Periods below
`DIRECT` are found by comparing every word with the one q places on.  Longer
periods are looked for scale by scale, a scale t covering periods from t to 2t.
A string synchronising set picks about n/t positions of a text by the hashes of
their windows, so that equal surroundings of 2t words are always picked alike.
Two neighbouring picks with equal surroundings propose their distance as a
period, and the run around them is followed to both ends.  Windows inside runs
of a much shorter period would all be picked; they are left out, as an earlier
scale has found their run.  Every run is found, in about n log n steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marmot.llm.shingles import MIX, STEP, mix

#: Words and periods that a run holds at least.
WORDS, PERIODS = 6, 4
#: Periods below this are compared directly; a power of two.
DIRECT = 8
#: Words of short texts that are searched together.
TOGETHER = 1 << 19
NEVER = np.uint64(2**64 - 1)

Run = tuple[int, int, int]  # start, end (exclusive), period


def _is_smallest(codes: np.ndarray, start: int, period: int) -> bool:
    """Whether no divisor of the period is a period as well; four periods follow `start`."""
    return not any(period % part == 0 and np.array_equal(
        codes[start: start + period], codes[start + part: start + part + period])
        for part in range(1, period // 2 + 1))


def _agreeing(same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches that are true."""
    edges = np.flatnonzero(np.diff(same, prepend=False, append=False))
    return edges[::2], edges[1::2]


def _follow(codes: np.ndarray, at: int, period: int, step: int) -> int:
    """The last place from `at` on, in steps of 1 or -1, that agrees with the one a period later."""
    size = 256
    while True:
        if step > 0:
            left = codes[at + 1: min(at + 1 + size, len(codes) - period)]
            right = codes[at + 1 + period: at + 1 + period + len(left)]
        else:
            left = codes[max(at - size, 0): at][::-1]
            right = codes[max(at - size, 0) + period: at + period][::-1]
        if not len(left):
            return at
        differ = left != right
        first = int(differ.argmax())
        if differ[first]:
            return at + step * first
        at, size = at + step * len(left), 2 * size


def _synchronised(windows: np.ndarray, scale: int, runs: list[Run]) -> np.ndarray:
    """Positions picked at a scale; `windows` holds a hash of the `scale` words from each place on."""
    ids = windows.copy()
    for start, end, period in runs:
        if PERIODS * period <= scale:
            ids[start: max(start, end - scale + 1)] = NEVER
    lowest, width = ids, 1
    while width < scale:
        lowest, width = np.minimum(lowest[:-width], lowest[width:]), 2 * width
    lowest = np.minimum(lowest[:-1], ids[scale:])
    picked = (lowest == ids[: len(lowest)]) | (lowest == ids[scale:])
    return np.flatnonzero(picked & (lowest != NEVER))


def find_runs(codes: np.ndarray, longest: int | None = None) -> list[Run]:
    """All runs of at least four periods in a sequence of 64-bit word codes.

    `longest` is the length of the longest text, if the sequence holds several.
    """
    longest = min(longest or len(codes), len(codes))
    runs: list[Run] = []
    for period in range(1, min(DIRECT - 1, longest // PERIODS) + 1):
        starts, ends = _agreeing(codes[period:] == codes[:-period])
        long = ends - starts >= (PERIODS - 1) * period
        runs += [(start, end + period, period) for start, end in zip(starts[long].tolist(), ends[long].tolist())
                 if _is_smallest(codes, start, period)]
    windows, scale = mix(codes * MIX), 1
    while PERIODS * scale <= longest:
        surroundings = mix(windows[:-scale] * STEP + windows[scale:])
        if scale >= DIRECT:
            places = _synchronised(windows, scale, runs)
            places = places[np.argsort(surroundings[places], kind="stable")]
            gaps = np.diff(places)
            pairs = (np.diff(surroundings[places]) == 0) & (gaps >= scale) & (gaps < 2 * scale)
            reached: dict[int, int] = {}
            for at, period in sorted(zip(places[:-1][pairs].tolist(), gaps[pairs].tolist())):
                if at < reached.get(period, 0) or codes[at] != codes[at + period]:
                    continue
                start = _follow(codes, at, period, -1)
                end = _follow(codes, at, period, 1) + 1
                reached[period] = end
                if end - start >= (PERIODS - 1) * period and _is_smallest(codes, start, period):
                    runs.append((start, end + period, period))
        windows, scale = surroundings, 2 * scale
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _runs_of_texts(texts: list[list[bytes]]) -> list[list[Run]]:
    """The runs of each text; a word of its own after each text keeps them apart."""
    sizes = np.array([len(words) + 1 for words in texts])
    known: dict[bytes | int, int] = {}
    codes = np.fromiter((known.setdefault(word, len(known)) for number, words in enumerate(texts)
                         for word in (*words, number)), np.uint64, int(sizes.sum()))
    firsts = np.cumsum(sizes) - sizes
    found: list[list[Run]] = [[] for _ in texts]
    for start, end, period in find_runs(codes, int(sizes.max()) - 1):
        if end - start >= WORDS:
            text = int(np.searchsorted(firsts, start, side="right")) - 1
            found[text].append((start - int(firsts[text]), end - int(firsts[text]), period))
    return found


def without_repeats(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """The words, of each run only its first period."""
    kept = np.ones(len(words), bool)
    for start, end, period in runs:
        kept[start + period: end] = False
    return [words[at] for at in np.flatnonzero(kept).tolist()] if runs else words


def _search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sizes = batch["text"].map(lambda text: len(text or b"")).to_numpy()
        order = np.argsort(sizes, kind="stable")  # texts of like length share their scales
        groups = np.cumsum(sizes[order]) // (4 * TOGETHER)
        for part in np.split(order, np.flatnonzero(np.diff(groups)) + 1) if len(order) else []:
            rows = batch.iloc[part]
            texts = [(text or b"").split() for text in rows["text"]]
            found = _runs_of_texts(texts)
            yield pd.DataFrame({
                "id": rows["id"].array,
                "runs": [[{"start": start, "length": end - start, "period": period}
                          for start, end, period in runs] for runs in found],
                "collapsed": [b" ".join(without_repeats(*both)) for both in zip(texts, found)]})


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id, `runs` and `collapsed` text of every row.

    A run has `start` (a word number from 0), `length` and `period` in words, by
    start and then period.  The collapsed text keeps each run's first period and
    joins all kept words by one blank.  Words are separated by ASCII white space
    and compared exactly.  A null or blank text has no runs and an empty
    collapsed text; repeated rows and rows without an id are treated alike.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
            .mapInPandas(_search, f"id {kind}, runs array<struct<start:long,length:long,period:long>>, "
                                  "collapsed binary")
            .select(F.col("id").alias(id_col), "runs", F.col("collapsed").cast("string").alias("collapsed")))


def run_report(docs: DataFrame) -> DataFrame:
    """Number of runs of every document, its longest run, and digests of all runs and the collapsed text.

    Of runs of equal length the first counts, then the one with the smaller period.
    """
    longest = F.array_max(F.transform("runs", lambda run: F.struct(
        run["length"], -run["start"], -run["period"], run.alias("run"))))["run"]
    lines = F.array_join(F.transform("runs", lambda run: F.concat_ws(
        ",", *[run[name].cast("string") for name in ("start", "length", "period")])), "\n")
    listed = F.when(F.size("runs") == 0, "").otherwise(F.concat(lines, F.lit("\n")))
    return periodic_runs(docs).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", "longest.length", "longest.period",
        F.floor(1000 * F.col("longest.length") / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
