"""Conversations with typed content parts, written in a chat template.

A turn is written as ``<|im_start|>role<|im_sep|>content<|im_end|>``.  The
content is the turn's parts in order: text as it is, and a placeholder such as
``<|image|>`` for every attachment.  Inside texts and roles a backslash is put
into each ``<|`` (and one more into ``<\\|``, ``<\\\\|`` and so on), so text can
never pass for a control string, and reading it back restores it exactly.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: Tokens that one unit of an attachment takes: an image tile, a second of
#: audio, a page of a document.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 1024}
PART = "struct<kind:string,text:string,ref:string,units:long>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def write_content(parts: Column, kinds: list[str]) -> Column:
    """The parts of a turn in order: escaped text, and a placeholder for each attachment.

    Texts that follow each other are escaped as one, so that a control string
    cannot hide in two halves.
    """
    def visit(held: Column, part: Column) -> Column:
        text = F.concat(held["text"], F.coalesce(part["text"], F.lit("")))
        kind = F.when(F.array_contains(F.lit(kinds), part["kind"]), part["kind"]).otherwise("attachment")
        closed = F.concat(held["written"], escape(held["text"]), F.lit("<|"), kind, F.lit("|>"))
        return F.when(is_text(part), F.struct(held["written"].alias("written"), text.alias("text"))) \
            .otherwise(F.struct(closed.alias("written"), F.lit("").alias("text")))

    nothing = F.struct(F.lit("").alias("written"), F.lit("").alias("text"))
    return F.aggregate(parts, nothing, visit, lambda held: F.concat(held["written"], escape(held["text"])))


def is_text(part: Column) -> Column:
    return F.coalesce(part["kind"], F.lit("text")) == "text"


def text_part(text: Column) -> Column:
    """A content list that holds one text."""
    empty = F.lit(None)
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"),
                            empty.alias("ref"), empty.alias("units"))).cast(f"array<{PART}>")


def format_chats(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn",
                 role: str = "role", parts: str = "parts",
                 tokens_per_unit: Mapping[str, int] = TOKENS_PER_UNIT,
                 learn: str = "assistant") -> DataFrame:
    """One formatted conversation per row.

    `parts` is an array of (kind, text, ref, units).  Kinds "text" and null are
    text; a kind of `tokens_per_unit` becomes its placeholder; any other kind
    becomes ``<|attachment|>`` and takes no tokens.  Returns the conversation,
    `formatted`, `attachments` (turn position, kind, ref and expanded token
    count, in the order of their placeholders) and `loss_mask`: for each turn,
    the first character (from 0, counted from the turn's start) and the number
    of characters to learn from; the length is 0 for turns of other roles.

    Turns are ordered by turn, then role, then text, nulls first; repeated
    rows are repeated turns.  Null roles, texts and part lists count as empty.
    A conversation becomes one row, so it has to fit one task.
    """
    costs = F.create_map(*[F.lit(x) for pair in tokens_per_unit.items() for x in pair])
    content = F.coalesce(write_content(F.col(parts), list(tokens_per_unit)), F.lit(""))
    head = F.concat(F.lit(START), escape(F.coalesce(role, F.lit(""))), F.lit(SEPARATOR))
    attached = F.transform(F.filter(parts, lambda part: ~is_text(part)), lambda part: F.struct(
        part["kind"].alias("kind"), part["ref"].alias("ref"),
        (F.coalesce(costs[part["kind"]], F.lit(0)) * F.coalesce(part["units"], F.lit(1)))
        .cast("long").alias("tokens")))
    rows = turns.select(F.col(conversation).alias("conversation"), F.struct(
        F.col(turn).alias("turn"), F.col(role).alias("role"), content.alias("content"),
        head.alias("head"), attached.alias("attached")).alias("row"))
    learned = lambda row: F.when(row["role"] == learn, F.length(row["content"])).otherwise(0)
    chats = rows.groupBy("conversation").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    return chats.select(
        F.col("conversation").alias(conversation),
        F.array_join(F.transform("rows", lambda row: F.concat(row["head"], row["content"], F.lit(END))),
                     "").alias("formatted"),
        F.flatten(F.transform("rows", lambda row, at: F.transform(
            F.coalesce(row["attached"], F.array()), lambda one: F.struct(
                at.alias("position"), one["kind"].alias("kind"), one["ref"].alias("ref"),
                one["tokens"].alias("tokens"))))).alias("attachments"),
        F.transform("rows", lambda row: F.struct(
            F.length(row["head"]).alias("start"), learned(row).alias("length"))).alias("loss_mask"))


def split_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, without their end marks."""
    return F.filter(F.split(formatted, r"<\|im_end\|>"), lambda turn: turn != "")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Per conversation, what its formatted text says when it is read back.

    `turns` has conv_id, turn, role and text.  `turns_sha256` covers role, line
    feed, text, line feed of every turn; `loss_sha256` and `loss_chars` cover
    the text under the loss mask.  All texts are restored before hashing.
    """
    chats = format_chats(turns.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts")))
    read = chats.select("*", split_turns(F.col("formatted")).alias("turns"))
    said = F.array_join(F.transform("turns", lambda turn: F.concat(
        unescape(F.substring_index(F.substring(turn, len(START) + 1, 2**31 - 1), SEPARATOR, 1)),
        F.lit("\n"), unescape(F.substring_index(turn, SEPARATOR, -1)), F.lit("\n"))), "")
    learned = F.array_join(F.zip_with("turns", "loss_mask", lambda turn, mask: unescape(
        F.substring(turn, mask["start"] + 1, mask["length"]))), "")
    return (read.select("*", learned.alias("learned")).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars")))
