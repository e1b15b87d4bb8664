"""How long questions wait for their first answer, from snapshots that see only part of the wait.

Some questions are first seen long after they were asked, others are still waiting when
they are last seen.  Leaving either out, or counting them as answered, would bias the
result.  The Kaplan-Meier estimate counts each question as waiting only at the ages at
which it was watched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_MICROS = 86_400_000_000


def watched_waits(posts: DataFrame) -> DataFrame:
    """One row per question seen unanswered: tags, from_day and to_day (its age when first and last watched),
    answered (whether the last watched day brought the answer).

    A question is watched from its first snapshot with an answered flag to its first answered one, or else
    to its last.  One partial aggregation serves all of it, so repeated rows and hot questions cost nothing.
    """
    flagged = F.col("is_answered").isNotNull()
    seen = posts.groupBy("question_id").agg(
        F.min(F.when(flagged, F.struct("snapshot_at", "snapshot_id", "is_answered"))).alias("first"),
        F.max(F.when(flagged, F.col("snapshot_at"))).alias("last"),
        F.min(F.when(F.col("is_answered"), F.col("snapshot_at"))).alias("answer"),
        F.max_by(F.struct("tags", "creation_date"), F.struct("snapshot_at", "snapshot_id")).alias("now"),
    )

    def age(at: Column) -> Column:
        return F.floor((F.unix_micros(at) - F.unix_micros("now.creation_date")) / DAY_MICROS).cast("int")

    return seen.where(~F.col("first.is_answered")).select(
        "question_id", "now.tags", age(F.col("first.snapshot_at")).alias("from_day"),
        age(F.coalesce("answer", "last")).alias("to_day"), F.col("answer").isNotNull().alias("answered"),
    )


def survival(waits: DataFrame, key: str) -> DataFrame:
    """Per ``key`` and age at which a question was answered: waiting, answered and unanswered_share.

    Each wait adds one where it starts and takes one away after it ends.  These changes are summed per age
    first, so the running totals of a key see one row for each day of age.
    """
    def change(age: str, joined: Column, left: Column, answered: Column) -> Column:
        return F.struct(F.col(age).alias("age_days"), joined.alias("joined"), left.alias("left"), answered.alias("answered"))

    one, none = F.lit(1), F.lit(0)
    ends = change("to_day", none, one, F.col("answered").cast("int"))
    changes = waits.select(key, F.inline(F.array(change("from_day", one, none, none), ends)))
    ages = changes.groupBy(key, "age_days").agg(*[F.sum(c).alias(c) for c in ("joined", "left", "answered")])
    so_far = Window.partitionBy(key).orderBy("age_days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    waiting = F.sum("joined").over(so_far) - F.sum("left").over(so_far) + F.col("left")
    steps = ages.withColumn("waiting", waiting).where(F.col("answered") > 0)
    share = F.product(1 - F.col("answered") / F.col("waiting")).over(so_far)
    return steps.select(key, "age_days", "waiting", "answered", share.alias("unanswered_share"))
