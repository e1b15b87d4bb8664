"""Render each conversation from the side of every participant.

For a participant's perspective, their turns become the assistant's and are learned
from; all other speakers stay in the dialogue as named users.  System turns belong
to no participant and stay what they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Turns that one row renders at most; a longer conversation goes on in further parts.
PART_TURNS = 256


def rotate_perspectives(turns: DataFrame, speaker: str = "role", part_turns: int = PART_TURNS) -> DataFrame:
    """One row per conversation, participant and part: conv_id, perspective, part, text, mask.

    ``text`` has a header line with the speaker for each turn, and an end mark.  ``mask`` has
    the stretches of ``text`` to learn from, as start and end in characters: what the
    participant says, with its end mark.  Turns are ordered by number, then speaker and text.
    A part holds the turns of one range of numbers, so no row grows with the conversation.

    A turn that is repeated as a whole counts once.  A null text is empty; turns without a
    conversation, number or speaker are left out.  A conversation of system turns alone has no
    participants and gives no rows.
    """
    clean = turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.col(speaker).alias("speaker"), F.coalesce("text", F.lit("")).alias("text")
    ).where("conv_id is not null and turn is not null and speaker is not null")
    people = clean.where("speaker != 'system'").select("conv_id", F.col("speaker").alias("perspective")).distinct()
    parts = (
        clean.distinct()
        .withColumn("part", F.floor(F.col("turn") / part_turns))
        .groupBy("conv_id", "part")
        .agg(F.array_sort(F.collect_list(F.struct("turn", "speaker", "text"))).alias("turns"))
    )

    own = lambda t: t["speaker"] == F.col("perspective")
    head = lambda t: F.concat(
        F.lit("<|"),
        F.when(own(t), "assistant").when(t["speaker"] == "system", "system").otherwise(F.concat(F.lit("user name="), t["speaker"])),
        F.lit("|>\n"),
    )
    rendered = F.transform("turns", lambda t: F.struct(head(t).alias("head"), F.concat(t["text"], F.lit("<|end|>\n")).alias("body"), own(t).alias("own")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("mask"))

    def extend(done, turn):
        begin = done["at"] + F.length(turn["head"])
        end = begin + F.length(turn["body"])
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(turn["own"], F.concat(done["mask"], span)).otherwise(done["mask"]).alias("mask"))

    return (
        parts.join(people, "conv_id")
        .select("conv_id", "perspective", "part", rendered.alias("turns"))
        .select(
            "conv_id",
            "perspective",
            "part",
            F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"])), "").alias("text"),
            F.aggregate("turns", start, extend, lambda done: done["mask"]).alias("mask"),
        )
    )


def conversation_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation of the table from each participant's side."""
    return rotate_perspectives(spark.read.parquet(f"{tables_dir}/conversations.parquet"))
