"""Every state of a question with the time it held, from its snapshots.

Neighbouring snapshots that agree in the training fields form one version.  Which
snapshots agree is decided on digests, and texts are read again for the versions alone.

One question can hold a large share of all snapshots, so no window spans a question's
snapshots.  Windows see the snapshots of one hour, and what crosses from one hour to the
next is carried over by a second window over hours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STATE_FIELDS = ("title", "body", "tags", "is_answered")


def state_digest() -> Column:
    """Names a snapshot's training fields; JSON keeps nulls, empty texts and the order of tags apart."""
    return F.unhex(F.sha2(F.to_json(F.struct(*STATE_FIELDS)), 256))


def versions(snapshots: DataFrame) -> DataFrame:
    """question_id, version, valid_from, valid_to, snapshots and the snapshot_id that each version starts with.

    ``snapshots`` holds question_id, snapshot_at, snapshot_id and state (a digest), in any order and
    with any repeats.  Of snapshots taken at the same time the one with the greatest id counts.
    """
    newest = F.max(F.struct("snapshot_id", "state")).alias("s")
    counted = snapshots.groupBy("question_id", "snapshot_at").agg(newest).select(
        "question_id", "snapshot_at", "s.*", F.floor(F.unix_seconds("snapshot_at") / 3600).alias("hour")
    )
    within = Window.partitionBy("question_id", "hour").orderBy("snapshot_at")
    hours = Window.partitionBy("question_id").orderBy("hour")
    earlier = hours.rowsBetween(Window.unboundedPreceding, -1)

    per_hour = counted.groupBy("question_id", "hour").agg(
        F.count(F.lit(1)).alias("n"), F.max_by("state", "snapshot_at").alias("last")
    ).select(
        "question_id", "hour", F.lag("last").over(hours).alias("carried"),
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
        F.sum("n").over(Window.partitionBy("question_id")).alias("total"),
    )
    placed = counted.select(
        "*", F.row_number().over(within).alias("place"), F.lag("state").over(within).alias("previous")
    ).join(per_hour, ["question_id", "hour"])
    changed = ~F.col("state").eqNullSafe(F.coalesce("previous", "carried"))
    starts = placed.where(changed).select(
        "question_id", "hour", "snapshot_at", "snapshot_id", "total", (F.col("before") + F.col("place")).alias("place")
    )

    start = F.struct("snapshot_at", "place")
    start_hours = starts.groupBy("question_id", "hour").agg(F.count(F.lit(1)).alias("n"), F.min(start).alias("first"))
    start_hours = start_hours.select(
        "question_id", "hour", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("versions_before"),
        F.lead("first").over(hours).alias("following"),
    )
    numbered = starts.select(
        "*", F.row_number().over(within).alias("number"), F.lead(start).over(within).alias("next")
    ).join(start_hours, ["question_id", "hour"])
    following = F.coalesce("next", "following")
    return numbered.select(
        "question_id", (F.col("versions_before") + F.col("number")).cast("int").alias("version"),
        F.col("snapshot_at").alias("valid_from"), following["snapshot_at"].alias("valid_to"),
        (F.coalesce(following["place"], F.col("total") + 1) - F.col("place")).alias("snapshots"), "snapshot_id",
    )
