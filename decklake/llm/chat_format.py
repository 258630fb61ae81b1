"""Chat formatting: one training example for each assistant turn."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Put one more backslash between < and |, so that no text can hold a control string."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def prefix_examples(conversations: DataFrame) -> DataFrame:
    """Expand each conversation into one example per assistant turn.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``. Returns
    ``conv_id``, ``example`` (from 0), ``text`` and the span of code points
    ``loss_start`` .. ``loss_end`` (end excluded) to train on: the reply alone.
    The text holds all turns up to and with that reply. Turns after the last
    reply, or a conversation without one, make a last example that trains
    nothing, so every turn is in the output.

    Null texts and roles count as empty. Turns go by number; equal numbers, also
    of repeated rows, by role and text, and all stay. Rows without a conv_id form
    one conversation. A conversation is one text in the end, so its turns meet in
    one row; its examples leave as rows of their own.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    name = F.regexp_replace(F.regexp_replace(escape(role), "%", "%25"), "\n", "%0A")
    head = F.concat(F.lit(START), name, F.lit("\n"))
    turns = (conversations.select("conv_id", F.struct("turn", role.alias("role"), text.alias("raw"), head.alias("head"), escape(text).alias("body")).alias("t"))
             .groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("turns")))
    # Where each turn's text begins and ends in the whole conversation.
    tail = len(END) + 1
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,trained:boolean>>").alias("spans"))

    def place(s: Column, t: Column) -> Column:
        begin = s["at"] + F.length(t["head"])
        end = begin + F.length(t["body"])
        return F.struct((end + tail).alias("at"), F.concat(s["spans"], F.array(F.struct(
            begin.alias("start"), end.alias("end"), (t["role"] == TRAINED_ROLE).alias("trained")))).alias("spans"))

    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(END + "\n"))), "")
    placed = turns.select("conv_id", whole.alias("whole"), F.aggregate("turns", start, place)["spans"].alias("spans"))
    last = F.element_at("spans", -1)
    rest = F.when(~last["trained"], F.array(F.struct(last["end"].alias("start"), last["end"].alias("end"), last["trained"].alias("trained"))))
    examples = F.concat(F.filter("spans", lambda s: s["trained"]), F.coalesce(rest, F.array().cast("array<struct<start:int,end:int,trained:boolean>>")))
    return (placed.select("conv_id", "whole", F.posexplode(examples).alias("example", "loss"))
            .select("conv_id", "example", F.substring("whole", F.lit(1), F.col("loss.end") + tail).alias("text"),
                    F.col("loss.start").alias("loss_start"), F.col("loss.end").alias("loss_end")))


def read_turns(text: Column) -> Column:
    """The turns of a formatted text as ``array<struct<role, text>>``."""
    parts = F.filter(F.split(text, r"<\|im_end\|>\n", -1), lambda p: p != "")
    return F.transform(parts, lambda p: F.struct(
        unescape(F.regexp_replace(F.regexp_replace(F.substring_index(F.substring(p, F.lit(len(START) + 1), F.length(p)), "\n", 1), "%0A", "\n"), "%25", "%")).alias("role"),
        unescape(F.substring(p, F.instr(p, F.lit("\n")) + 1, F.length(p))).alias("text")))


def read_loss(text: Column, start: Column, end: Column) -> Column:
    """The text under the loss mask, unescaped."""
    return unescape(F.substring(text, start + 1, end - start))


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Read conversations back from their examples and digest them.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (role, line break, text,
    line break of each turn), ``loss_chars`` and ``loss_sha256`` (all trained
    text), and ``formatted_chars`` (of all examples).
    """
    read = examples.select("conv_id", "example", F.length("text").alias("chars"), "text",
                           read_loss(F.col("text"), F.col("loss_start"), F.col("loss_end")).alias("loss"))
    whole = read.groupBy("conv_id").agg(
        F.max_by("text", "example").alias("text"), F.sum("chars").alias("formatted_chars"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("example", "loss"))), lambda x: x["loss"]), "").alias("loss"))
    joined = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (whole.withColumn("turns", read_turns(F.col("text")))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(joined, 256).alias("turns_sha256"),
                    F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars"))
