"""Data-quality checks: each returns the offending rows, and passes when it returns none."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlane.functions import MONEY_TOTAL


def check_not_null(df: DataFrame, columns: Sequence[str], report: Sequence[str]) -> DataFrame:
    """One row per (column, offending row) where ``column`` is NULL, tagged with ``column_name``.

    All columns are checked in a single scan: each row carries the list of
    its NULL columns, which is exploded.
    """
    names = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])
    flagged = df.select(*report, F.explode(F.filter(names, lambda n: n.isNotNull())).alias("column_name"))
    return flagged.select("column_name", *report)


def check_unique(df: DataFrame, columns: Sequence[str], count_column: str = "row_count") -> DataFrame:
    """Non-NULL key values that occur more than once, with their counts."""
    keyed = df.dropna(subset=list(columns))
    return keyed.groupBy(*columns).agg(F.count(F.lit(1)).alias(count_column)).where(F.col(count_column) > 1)


def check_relationship(child: DataFrame, column: str, parent: DataFrame, field: str = "id") -> DataFrame:
    """Child rows whose non-NULL ``column`` names no parent row."""
    parents = parent.select(F.col(field).alias("_parent_key")).distinct()
    return child.where(F.col(column).isNotNull()).join(
        parents, F.col(column) == F.col("_parent_key"), "left_anti"
    )


def check_sums_match(a: DataFrame, col_a: str, b: DataFrame, col_b: str, names=("bronze_total", "silver_total")):
    """One row with both totals when they differ, NULL-safely; no row when they are equal.

    An empty side sums to NULL and differs from any non-NULL total.
    """
    left = a.agg(F.sum(col_a).cast(MONEY_TOTAL).alias(names[0]))
    right = b.agg(F.sum(col_b).cast(MONEY_TOTAL).alias(names[1]))
    return left.crossJoin(right).where(~F.col(names[0]).eqNullSafe(F.col(names[1])))


def orphan_counts(child: DataFrame, column: str, parent: DataFrame, field: str = "id") -> DataFrame:
    """One row: child rows and distinct values whose key names no parent, and NULL-key rows.

    Child keys are first reduced to (value, rows) with partial aggregation, so
    a key held by a large share of rows moves as one row per task.
    """
    per_value = child.groupBy(F.col(column).alias("_value")).agg(F.count(F.lit(1)).alias("_rows"))
    parents = parent.select(F.col(field).alias("_value")).distinct()
    orphans = per_value.where(F.col("_value").isNotNull()).join(parents, "_value", "left_anti")
    orphan_totals = orphans.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.count(F.lit(1)).cast("bigint").alias("orphan_values"),
    )
    nulls = per_value.agg(
        F.coalesce(F.sum(F.when(F.col("_value").isNull(), F.col("_rows"))), F.lit(0)).cast("bigint").alias("null_rows")
    )
    return orphan_totals.crossJoin(nulls)
