"""Competition ranking without a single-partition window.

``rank() OVER (ORDER BY v DESC)`` with no partition pulls every row into one
task. Here the rank of a value is computed as 1 + the number of rows with a
strictly greater value, using only bounded or partitioned steps:

1. count rows per distinct value (partial aggregation absorbs hot values);
2. cut the distinct values into ranges at approximate quantiles (one small
   row of bounds, broadcast), so every range holds a similar number of
   distinct values;
3. prefix-sum the counts across ranges (one row per range, a bounded window)
   and within each range (a window partitioned by range);
4. join the ranks back on the value.

NULL values rank after all others and tie with each other.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANGES = 1024


def _bounds_at_or_below(bounds: F.Column, value: F.Column, size: int) -> F.Column:
    """Number of entries of the ascending array ``bounds`` that are <= ``value``.

    A binary search written with ``aggregate``: ceil(log2(size)) + 1 steps per
    row instead of a scan of every bound.
    """
    steps = max(1, math.ceil(math.log2(size + 1)) + 1)
    start = F.struct(F.lit(0).alias("lo"), F.lit(size).alias("hi"))

    def step(acc, _):
        lo, hi = acc["lo"], acc["hi"]
        mid = F.floor((lo + hi + F.lit(1)) / 2).cast("int")
        probe = F.element_at(bounds, F.greatest(mid, F.lit(1)))
        go_up = (lo < hi) & (probe <= value)
        go_down = (lo < hi) & ~(probe <= value)
        return F.struct(
            F.when(go_up, mid).otherwise(lo).alias("lo"),
            F.when(go_down, mid - F.lit(1)).otherwise(hi).alias("hi"),
        )

    return F.aggregate(F.sequence(F.lit(1), F.lit(steps)), start, step)["lo"]


def competition_rank(df: DataFrame, value: str, rank_column: str, ranges: int = RANGES) -> DataFrame:
    """Add ``rank_column``: competition rank of ``value`` descending, NULLs last.

    No single-task step grows with ``df``. Pass a checkpointed ``df``: it is read more than once.
    """
    v = F.col(value)
    counts = df.where(v.isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    fractions = [i / ranges for i in range(1, ranges)]
    bounds = counts.agg(F.percentile_approx(value, fractions, 10_000).alias("_bounds"))
    # Range 0 holds the largest values: the index counts the bounds above the value.
    at_or_below = _bounds_at_or_below(F.col("_bounds"), v, ranges - 1)
    ranged = (
        counts.crossJoin(F.broadcast(bounds))
        .withColumn("_range", F.lit(ranges - 1) - at_or_below)
        .drop("_bounds")
    )
    per_range = ranged.groupBy("_range").agg(F.sum("_n").alias("_range_n"))
    before_range = per_range.withColumn(
        "_before_range",
        F.coalesce(
            F.sum("_range_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    )
    inside = Window.partitionBy("_range").orderBy(v.desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = (
        ranged.withColumn("_before_inside", F.coalesce(F.sum("_n").over(inside), F.lit(0)))
        .join(F.broadcast(before_range), "_range")
        .select(value, (F.lit(1) + F.col("_before_range") + F.col("_before_inside")).cast("int").alias(rank_column))
    )
    known = df.join(ranks, value, "left")
    # NULL values: one past every non-NULL row.
    total = counts.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("_known_rows"))
    return (
        known.crossJoin(F.broadcast(total))
        .withColumn(
            rank_column,
            F.when(v.isNull(), (F.col("_known_rows") + F.lit(1)).cast("int")).otherwise(F.col(rank_column)),
        )
        .drop("_known_rows")
    )


def small_rank(df: DataFrame, value: str, rank_column: str) -> DataFrame:
    """Competition rank over a result with a bounded number of rows (e.g. one per currency)."""
    return df.withColumn(rank_column, F.rank().over(Window.orderBy(F.col(value).desc_nulls_last())).cast("int"))
