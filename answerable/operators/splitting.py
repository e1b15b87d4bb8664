"""Seeded, repeatable ordering of examples and train/validation/test splits.

The order is that of ``md5('<seed>:<id>')``.  No step sorts all rows in one
task: keys fall into buckets by their first hex digits (a uniform prefix, so
buckets are even whatever the ids), and a position is a rank within a bucket
plus the rows of all smaller buckets.  The bucket counts are a table of at most
``16**prefix_digits`` rows.

Only ids and keys are ever shuffled.  A split needs no position at all: the keys
at its two cuts are looked up, and each row is labelled by comparing its own key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from answerable.workspace import shared_root, stored

DEFAULT_SEED = 42
DEFAULT_TEST_RATIO = 0.1
DEFAULT_VAL_RATIO = 0.1
PREFIX_DIGITS = 4  # 65,536 rank buckets; the offsets table never exceeds this


def shuffle_key(id_col: str, seed: int) -> F.Column:
    """Lower-case hex MD5 of the text '<seed>:<id>'."""
    return F.md5(F.concat(F.lit(f"{int(seed)}:"), F.col(id_col).cast("string")))


def _keyed_ids(df: DataFrame, id_col: str, seed: int, prefix_digits: int) -> DataFrame:
    """Each row's id, key and bucket, without its other columns."""
    keyed = df.select(id_col, shuffle_key(id_col, seed).alias("_key"))
    return keyed.withColumn("_bucket", F.substring("_key", 1, prefix_digits))


def _ranked(keyed: DataFrame, id_col: str) -> DataFrame:
    """Add each row's place within its bucket."""
    return keyed.withColumn("_rank", F.row_number().over(Window.partitionBy("_bucket").orderBy("_key", id_col)))


def shuffle_positions(
    df: DataFrame,
    id_col: str = "question_id",
    seed: int = DEFAULT_SEED,
    prefix_digits: int = PREFIX_DIGITS,
) -> DataFrame:
    """The id of every row with its ``position`` (1..n, no gaps) by the seeded key, ties by id.

    Ids must be unique.  The result does not depend on how the input is
    partitioned or ordered.
    """
    if not 1 <= prefix_digits <= 6:
        raise ValueError("prefix_digits must be between 1 and 6")
    # Ids and keys are needed twice (bucket sizes, then ranks); a reliable checkpoint
    # in the shared folder computes what is upstream once.
    shared_root(df.sparkSession)
    keyed = _keyed_ids(df, id_col, seed, prefix_digits).checkpoint(eager=True)
    counts = keyed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return _ranked(keyed, id_col).join(F.broadcast(offsets), "_bucket").select(
        id_col, (F.col("_offset") + F.col("_rank")).cast("long").alias("position")
    )


def _rows_up_to(df: DataFrame, id_col: str, seed: int, positions: list[int]) -> list[Column]:
    """For each position, the condition that a row stands at or before it in the seeded order."""
    keyed = _keyed_ids(df, id_col, seed, PREFIX_DIGITS)
    counts = sorted(keyed.groupBy("_bucket").count().collect())  # at most 16**PREFIX_DIGITS rows
    places = []
    for position in positions:
        left = position
        for bucket, n in counts:
            if left <= n:
                break
            left -= n
        places.append((bucket, left))
    at_cut = F.lit(False)
    for bucket, rank in places:
        at_cut = at_cut | ((F.col("_bucket") == bucket) & (F.col("_rank") == rank))
    near = keyed.where(F.col("_bucket").isin([bucket for bucket, _ in places]))
    cuts = {(r["_bucket"], r["_rank"]): r for r in _ranked(near, id_col).where(at_cut).collect()}
    key = shuffle_key(id_col, seed)
    return [
        (key < cuts[place]["_key"]) | ((key == cuts[place]["_key"]) & (F.col(id_col) <= cuts[place][id_col]))
        for place in places
    ]


def check_ratios(test_ratio: float, val_ratio: float) -> None:
    if test_ratio < 0 or val_ratio < 0:
        raise ValueError("split ratios must not be negative")
    if test_ratio + val_ratio > 1:
        raise ValueError("split ratios must not sum above 1")


def split_exact(
    df: DataFrame,
    id_col: str = "question_id",
    test_ratio: float = DEFAULT_TEST_RATIO,
    val_ratio: float = DEFAULT_VAL_RATIO,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``split``: the first round(test_ratio*n) positions are test, the next
    round(val_ratio*n) val, the rest train (halves round to even)."""
    check_ratios(test_ratio, val_ratio)
    rows = stored(df, "split-rows")
    n = rows.count()
    n_test, n_val = round(test_ratio * n), round(val_ratio * n)
    sizes = {"test": n_test, "val": min(n, n_test + n_val)}
    cuts = {name: end for name, end in sizes.items() if end > 0}
    split = F.lit("train")
    if cuts:
        conditions = dict(zip(cuts, _rows_up_to(rows, id_col, seed, list(cuts.values()))))
        for name in ("val", "test"):
            if name in conditions:
                split = F.when(conditions[name], F.lit(name)).otherwise(split)
    return rows.withColumn("split", split)


def split_exact_by_group(
    df: DataFrame,
    group_col: str,
    id_col: str = "question_id",
    test_ratio: float = DEFAULT_TEST_RATIO,
    val_ratio: float = DEFAULT_VAL_RATIO,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """(group, id, split) as :func:`split_exact` gives for each group alone, for all groups in one pass."""
    check_ratios(test_ratio, val_ratio)
    shared_root(df.sparkSession)
    keyed = df.select(group_col, id_col, shuffle_key(id_col, seed).alias("_key"))
    keyed = keyed.withColumn("_bucket", F.substring("_key", 1, PREFIX_DIGITS)).checkpoint(eager=True)
    # At most 16**PREFIX_DIGITS rows of a group reach these windows.
    group = Window.partitionBy(group_col)
    sizes = keyed.groupBy(group_col, "_bucket").agg(F.count(F.lit(1)).alias("_n")).select(
        group_col, "_bucket",
        (F.sum("_n").over(group.orderBy("_bucket")) - F.col("_n")).alias("_offset"),
        F.sum("_n").over(group).cast("double").alias("_total"),
    )
    rank = F.row_number().over(Window.partitionBy(group_col, "_bucket").orderBy("_key", id_col))
    position = F.col("_offset") + F.col("_rank")
    n_test = F.bround(F.lit(float(test_ratio)) * F.col("_total"), 0)
    n_val = F.bround(F.lit(float(val_ratio)) * F.col("_total"), 0)
    split = F.when(position <= n_test, "test").when(position <= n_test + n_val, "val").otherwise("train")
    return keyed.withColumn("_rank", rank).join(sizes, [group_col, "_bucket"]).select(
        group_col, id_col, split.alias("split")
    )


def split_approximate(
    df: DataFrame,
    id_col: str = "question_id",
    test_ratio: float = DEFAULT_TEST_RATIO,
    val_ratio: float = DEFAULT_VAL_RATIO,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``split`` by an independent seeded draw per row (sizes near the ratios).

    The draw is a hash of the seed and the id, so it needs no shuffle and is
    the same on every rerun and every partitioning.
    """
    check_ratios(test_ratio, val_ratio)
    digest = F.md5(F.concat(F.lit(f"draw:{int(seed)}:"), F.col(id_col).cast("string")))
    u = F.conv(F.substring(digest, 1, 13), 16, 10).cast("double") / F.lit(float(16**13))
    split = (
        F.when(u < F.lit(float(test_ratio)), F.lit("test"))
        .when(u < F.lit(float(test_ratio + val_ratio)), F.lit("val"))
        .otherwise(F.lit("train"))
    )
    return df.withColumn("split", split)
