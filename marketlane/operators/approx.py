"""Sketch-based estimates for cheap answers at scale.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles
the Greenwald-Khanna sketch behind ``percentile_approx``; both are merged
from per-task partial sketches, so a group holding a third of all rows costs
no more than any other group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlane.functions import month_start
from marketlane.operators.analytics import COUNTED_STATUSES, counted

# Relative standard deviation of the distinct-count sketch: errors beyond 5% are 5 sigma away.
DISTINCT_RSD = 0.01
# Most sellers have few orders. This sketch stays small and nearly exact for them; its error is 0.8% at most sizes.
SELLER_SKETCH_BITS = 14
# Quantile sketch accuracy: rank error about 1/10000 of the group size.
QUANTILE_ACCURACY = 10_000
HEAVY_HITTER_SHARE = 0.01


def approx_distinct_buyers_by_month(orders: DataFrame, statuses: Sequence[str] = COUNTED_STATUSES) -> DataFrame:
    """Exact order count and estimated distinct buyers per order month."""
    return (
        counted(orders, statuses)
        .where(F.col("user_id").isNotNull())
        .groupBy(month_start(F.col("order_date")).alias("order_month"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.approx_count_distinct("user_id", DISTINCT_RSD).cast("double").alias("buyers_estimate"),
        )
    )


def approx_seller_distinct_orders(delivered_lines: DataFrame) -> DataFrame:
    """Per seller id: delivered lines and an estimate of distinct delivered orders."""
    return (
        delivered_lines.where(F.col("status") == "Delivered")
        .groupBy("seller_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.hll_sketch_estimate(F.hll_sketch_agg("id", SELLER_SKETCH_BITS)).cast("double").alias("orders_estimate"),
        )
    )


def approx_order_value_quantiles(orders: DataFrame, statuses: Sequence[str] = COUNTED_STATUSES) -> DataFrame:
    """Per payment method: order count and approximate 50th, 90th and 99th percentile order value."""
    values = counted(orders, statuses).where(F.col("total_transaction_value").isNotNull())
    q = F.percentile_approx("total_transaction_value", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return values.groupBy("payment_method").agg(F.count(F.lit(1)).alias("orders"), q.alias("_q")).select(
        "payment_method",
        "orders",
        F.col("_q")[0].cast("double").alias("p50"),
        F.col("_q")[1].cast("double").alias("p90"),
        F.col("_q")[2].cast("double").alias("p99"),
    )


def heavy_hitter_products(
    lines: DataFrame, statuses: Sequence[str] = COUNTED_STATUSES, share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Products holding at least ``share`` of all counted units, with their unit counts.

    Units per product are counted with partial aggregation (map-side
    combine), which is already as cheap as a sketch and exact; the total
    comes from the same aggregated rows, checkpointed once, as one
    broadcast row.
    """
    per_product = counted(lines, statuses).groupBy("product_id").agg(F.count(F.lit(1)).alias("units_estimate"))
    # The per-product counts feed both the total and the filter; compute them once.
    per_product = per_product.checkpoint()
    total = per_product.agg(F.sum("units_estimate").alias("_n"))
    return (
        per_product.crossJoin(F.broadcast(total))
        .where(F.col("units_estimate") >= F.lit(share) * F.col("_n"))
        .select(
            "product_id",
            F.col("units_estimate").cast("bigint").alias("units_estimate"),
            (F.col("units_estimate") / F.col("_n")).cast("double").alias("share_estimate"),
        )
    )
