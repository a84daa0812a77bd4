"""Chat formatting: one training example for each assistant turn.

An example is the conversation up to and including one assistant turn, and only that
reply is trained on.  A conversation that goes on after its last reply, or has none,
adds an example without a trained part, so that the output holds every turn.

Turns are written as ``<|im_start|>role``, a line break, the text and ``<|im_end|>``.
A ``<`` with backslashes and a ``|`` after it would look like such a marker; inside
roles and texts it gets one more backslash, which reading takes away again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def chat_examples(turns: DataFrame) -> DataFrame:
    """Examples of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``example`` (from 1), ``formatted``, and ``loss_start`` and
    ``loss_end``: the trained part as code points before its start and its end.  Turns
    are ordered by ``turn`` (NULL last), then role and text; repeated rows are turns of
    their own; NULL roles and texts are empty.
    """
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").isNull(), "turn", "role", "text")
    head = F.concat(F.lit(START), escape(F.col("role")), F.lit("\n"))
    written = (
        turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                     F.coalesce("text", F.lit("")).alias("text"))
        .withColumn("place", F.row_number().over(in_order))
        .withColumn("head", F.length(head))
        .withColumn("turn_text", F.concat(head, escape(F.col("text")), F.lit(END)))
        .withColumn("end", F.sum(F.length("turn_text")).over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    )
    mark = F.struct(
        "place", "turn_text", (F.col("role") == TRAINED_ROLE).alias("trained"),
        (F.col("end") - F.length("turn_text") + F.col("head")).alias("start"),
        (F.col("end") - len(END)).alias("stop"), "end",
    )
    whole = written.groupBy("conv_id").agg(F.sort_array(F.collect_list(mark)).alias("t"))
    last = F.element_at("t", -1)
    rest = F.when(last["trained"], F.array()).otherwise(
        F.array(F.struct(last["end"].alias("start"), last["end"].alias("stop"), last["end"].alias("end")))
    )
    examples = F.concat(
        F.transform(F.filter("t", lambda x: x["trained"]), lambda x: F.struct(x["start"], x["stop"], x["end"])), rest
    )
    return (
        whole.select("conv_id", F.array_join("t.turn_text", "").alias("all"), F.posexplode(examples).alias("n", "x"))
        .select(
            "conv_id", (F.col("n") + 1).alias("example"),
            F.substring("all", F.lit(1), F.col("x.end").cast("int")).alias("formatted"),
            F.col("x.start").alias("loss_start"), F.col("x.stop").alias("loss_end"),
        )
    )


def trained_text(examples: DataFrame) -> Column:
    """The trained part of each example as it was before formatting."""
    start, end = F.col("loss_start"), F.col("loss_end")
    return unescape(F.substring("formatted", (start + 1).cast("int"), (end - start).cast("int")))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of (``role``, ``text``)."""
    pieces = F.filter(F.split(formatted, r"<\|im_end\|>", -1), lambda p: p != "")
    bare = lambda p: F.substring(p, F.lit(len(START) + 1), F.length(p))
    role = lambda p: F.substring_index(bare(p), "\n", 1)
    return F.transform(pieces, lambda p: F.struct(
        unescape(role(p)).alias("role"),
        unescape(F.substring(bare(p), F.length(role(p)) + 2, F.length(p))).alias("text"),
    ))


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Per conversation what its examples say when read back.

    All turns stand in the last example.  ``turns_sha256`` covers role and text of every
    turn, each followed by a line break; ``loss_sha256`` the trained texts one after the
    other; ``formatted_chars`` adds up the lengths of all examples.
    """
    trained = examples.withColumn("reply", trained_text(examples))
    per_conversation = trained.groupBy("conv_id").agg(
        F.max_by("formatted", "example").alias("whole"),
        F.array_join(F.sort_array(F.collect_list(F.struct("example", "reply")))["reply"], "").alias("replies"),
        F.sum(F.length("formatted")).alias("formatted_chars"),
    )
    turns = read_turns(F.col("whole"))
    as_text = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return per_conversation.select(
        "conv_id", F.size(turns).cast("bigint").alias("n_turns"), F.sha2(as_text, 256).alias("turns_sha256"),
        F.length("replies").cast("bigint").alias("loss_chars"), F.sha2("replies", 256).alias("loss_sha256"),
        "formatted_chars",
    )
