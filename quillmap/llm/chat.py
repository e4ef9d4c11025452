"""Chat conversations as training text, with the parts that count for the loss.

A message is `<|im_start|>role<|im_sep|>text<|im_end|>`.  Consecutive turns of
one role share a message, with `<|im_next|>` between their texts.  In roles and
texts a backslash is written before every backslash and inside every string that
chat templates use for control, so that texts cannot open or close a message
and every turn can be read back as it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillmap.llm.columns import let

START, SEPARATOR, NEXT, END = "<|im_start|>", "<|im_sep|>", "<|im_next|>", "<|im_end|>"
#: Where a control string begins: <|name|>, <s>, </s>, [INST], [/INST], <<SYS>>, <</SYS>>.
CONTROL = r"([<\[])(?=\|\w+\|>|/?s>|/?INST\]|</?SYS>>)"


def escape(text: Column) -> Column:
    """The text with no control string left in it."""
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), CONTROL, r"$1\\")


def unescape(text: Column) -> Column:
    """The text that `escape` was given."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(conversations: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """(conv_id, segments, formatted): one row per conversation of (conv_id, turn, role, text).

    `formatted` is the whole text; `segments` (text, loss) are its parts in
    order, `loss` marking the texts of `learned_role`.  Turns go by `turn`, nulls
    first, and then by role and text; a null role or text counts as empty, rows
    with a null conv_id are one conversation, and repeated rows are repeated
    turns.  Texts are escaped before rows are brought together.
    """
    rows = conversations.select(
        "conv_id", F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("t")
    ).select("conv_id", F.struct("t.turn", "t.role", "t.text", escape(F.col("t.role")).alias("name"), escape(F.col("t.text")).alias("body")).alias("t"))
    turns = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))

    def parts(all_turns: Column) -> Column:
        def one(turn: Column, i: Column) -> Column:
            opens = (i == 0) | (F.get(all_turns, i - 1)["role"] != turn["role"])
            closes = (i == F.size(all_turns) - 1) | (F.get(all_turns, i + 1)["role"] != turn["role"])
            lead = F.when(opens, F.concat(F.lit(START), turn["name"], F.lit(SEPARATOR))).otherwise(F.lit(NEXT))
            return F.array(
                F.struct(lead.alias("text"), F.lit(False).alias("loss")),
                F.struct(turn["body"].alias("text"), (turn["role"] == learned_role).alias("loss")),
                F.struct(F.when(closes, F.lit(END)).otherwise(F.lit("")).alias("text"), F.lit(False).alias("loss")),
            )
        return F.flatten(F.transform(all_turns, one))

    segments = turns.select("conv_id", let(F.col("turns"), parts).alias("segments"))
    return segments.select("conv_id", "segments", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) that a formatted conversation holds."""
    def message(part: Column) -> Column:
        return let(F.split(part, r"<\|im_sep\|>"), lambda p: F.transform(
            F.split(F.replace(p[1], F.lit(END), F.lit("")), r"<\|im_next\|>"),
            lambda text: F.struct(unescape(p[0]).alias("role"), unescape(text).alias("text"))))

    messages = F.split(formatted, r"<\|im_start\|>")
    return F.flatten(F.transform(F.slice(messages, 2, F.greatest(F.size(messages) - 1, F.lit(0))), message))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """(conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars), read back from formatted conversations."""
    turns = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))
    read = formatted.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), F.array_join(learned, "").alias("learned"))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
