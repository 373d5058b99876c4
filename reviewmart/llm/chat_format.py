"""Chat dialogues rendered once from every participant's perspective.

For each speaker of a conversation the dialogue is written with that speaker as the
assistant and the others as named users; a mask marks the characters to train on, those
that the assistant says. Long conversations come in parts of at most ``TURNS`` messages, so
no row and no task holds an unbounded dialogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewmart.llm.tables import read_table

#: Messages in one rendered part.
TURNS = 64


def rotate_perspectives(turns: DataFrame) -> DataFrame:
    """``(conv_id, perspective, stretch, part, n_messages, text, mask)`` for turns with
    ``conv_id, turn, role, text``.

    ``stretch`` numbers the spans of ``TURNS`` turn numbers and ``part`` the parts within one;
    in this order a perspective's texts form the whole dialogue. A message is written as
    ``<|role|>``, for users followed by their name, then a line break, the text, ``<|end|>`` and a line break.
    ``mask`` lists the start and end (exclusive) of what the assistant says, its end mark included.

    System turns belong to every perspective and are nobody's own; so do turns without a
    role, whose user is ``unknown``. Turns without a number follow last. A NULL text is
    empty. Equal turns are ordered by role and text, and repeated rows are kept. ``<|`` inside
    a text or name is written ``< |``, and a name's line breaks as blanks, so neither can open a turn. A conversation without speakers gives no row."""
    named = turns.select(
        "conv_id", F.coalesce(F.floor(F.col("turn") / TURNS), F.lit(2**62)).cast("long").alias("stretch"), "turn",
        F.coalesce("role", F.lit("unknown")).alias("role"), F.replace(F.coalesce("text", F.lit("")), F.lit("<|"), F.lit("< |")).alias("text"))
    shown_name = F.regexp_replace(F.replace("role", F.lit("<|"), F.lit("< |")), "[\\r\\n]", " ")
    named = named.withColumn("name", shown_name)
    order = Window.partitionBy("conv_id", "stretch").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    parts = named.withColumn("place", F.row_number().over(order)).withColumn("part", F.floor((F.col("place") - 1) / TURNS)).groupBy(
        "conv_id", "stretch", "part").agg(F.array_sort(F.collect_list(F.struct("place", "role", "name", "text"))).alias("messages"))
    speakers = turns.where(F.col("role").isNotNull() & (F.col("role") != "system")).select(
        "conv_id", F.col("role").alias("perspective")).distinct()

    def written(message):
        own = message["role"] == F.col("perspective")
        head = F.when(own, F.lit("<|assistant|>\n")).when(message["role"] == "system", F.lit("<|system|>\n")).otherwise(
            F.concat(F.lit("<|user|>"), message["name"], F.lit("\n")))
        body = F.concat(message["text"], F.lit("<|end|>"))
        return F.struct(own.alias("own"), head.alias("head"), body.alias("body"))

    def length(message):
        return F.length(message["head"]) + F.length(message["body"]) + 1

    def span(message, at):
        start = F.aggregate(F.slice("written", 1, at), F.lit(0), lambda total, m: total + length(m)) + F.length(message["head"])
        return F.struct(message["own"].alias("own"), start.alias("start"), (start + F.length(message["body"])).alias("end"))

    shown = parts.join(speakers, "conv_id").withColumn("written", F.transform("messages", written))
    own_spans = F.filter(F.transform("written", span), lambda s: s["own"])
    return shown.select(
        "conv_id", "perspective", "stretch", "part", F.size("messages").alias("n_messages"),
        F.array_join(F.transform("written", lambda m: F.concat(m["head"], m["body"], F.lit("\n"))), "").alias("text"),
        F.transform(own_spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))).alias("mask"))


def conversation_perspectives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every stored conversation from each of its speakers' perspectives."""
    return rotate_perspectives(read_table(spark, source_dir, "conversations"))
