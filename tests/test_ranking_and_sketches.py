"""Distributed ranking against a plain window, and sketch estimates against exact answers."""

from __future__ import annotations

import math
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from marketlane import jobs
from marketlane.operators.ranking import competition_rank


def _window_rank(df):
    return {r.k: r.rk for r in df.withColumn("rk", F.rank().over(Window.orderBy(F.col("v").desc_nulls_last()))).collect()}


def test_ranged_rank_equals_window_rank_with_ties_and_nulls(spark):
    rng = random.Random(7)
    values = [rng.choice([1, 2, 3, 5, 8, 13, 100]) * rng.randint(1, 40) for _ in range(3000)]
    values += [None] * 11 + [10_000] * 5
    df = spark.createDataFrame(list(enumerate(values)), "k long, v long").checkpoint()
    want = _window_rank(df)
    for ranges in (2, 16, 256):
        got = {r.k: r.rk for r in competition_rank(df, "v", "rk", ranges).collect()}
        assert got == want, ranges


def test_ranged_rank_on_decimals_and_a_single_value(spark):
    df = spark.createDataFrame([(i, "1.50") for i in range(5)] + [(9, None)], "k long, v string").select(
        "k", F.col("v").cast("decimal(38,6)").alias("v")
    )
    got = {r.k: r.rk for r in competition_rank(df, "v", "rk", 8).collect()}
    assert got == {0: 1, 1: 1, 2: 1, 3: 1, 4: 1, 9: 6}


def _exact_distinct(df, keys, counted):
    return {tuple(r[:-1]): r[-1] for r in df.groupBy(*keys).agg(F.count_distinct(counted)).collect()}


def test_distinct_buyer_estimates_within_five_percent(spark, small_dir):
    from marketlane.plans.models import Models
    from marketlane.sources.tables import RawTables

    orders = Models(RawTables(spark, small_dir)).bronze_orders
    counted = orders.where(F.col("status").isin("Approved", "Delivered") & F.col("user_id").isNotNull())
    exact = _exact_distinct(counted.withColumn("m", F.trunc("order_date", "month")), ["m"], "user_id")
    got = {(r.order_month,): r.buyers_estimate for r in jobs.approx_distinct_buyers_by_month(spark, small_dir).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_seller_order_estimates_within_five_percent(spark, small_dir):
    from marketlane.operators import silver
    from marketlane.plans.models import Models
    from marketlane.sources.tables import RawTables

    lines = silver.delivered_only(Models(RawTables(spark, small_dir)).lines).where(F.col("status") == "Delivered")
    exact = _exact_distinct(lines, ["seller_id"], "id")
    got = {(r.seller_id,): r.orders_estimate for r in jobs.approx_seller_distinct_orders(spark, small_dir).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    assert all(got[k] == 1 for k in exact if exact[k] == 1)


def test_order_value_quantiles_within_one_percent_of_rank(spark, small_dir):
    from marketlane.plans.models import Models
    from marketlane.sources.tables import RawTables

    orders = Models(RawTables(spark, small_dir)).bronze_orders
    values = {}
    for r in orders.where(F.col("status").isin("Approved", "Delivered") & F.col("total_transaction_value").isNotNull()).collect():
        values.setdefault(r.payment_method, []).append(float(r.total_transaction_value))
    for r in jobs.approx_order_value_quantiles(spark, small_dir).collect():
        group = sorted(values[r.payment_method])
        n = len(group)
        assert r.orders == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            exact_rank = math.ceil(q * n)
            slack = max(1, math.floor(0.01 * n))
            lo = group[max(0, exact_rank - 1 - slack)]
            hi = group[min(n - 1, exact_rank - 1 + slack)]
            assert lo <= got <= hi


def test_heavy_hitters_hold_at_least_one_percent(spark, small_dir):
    from marketlane.plans.models import Models
    from marketlane.sources.tables import RawTables

    lines = Models(RawTables(spark, small_dir)).lines.where(F.col("status").isin("Approved", "Delivered"))
    units = {r.product_id: r[1] for r in lines.groupBy("product_id").count().collect()}
    n = sum(units.values())
    got = {r.product_id: r for r in jobs.approx_top_products(spark, small_dir).collect()}
    assert {p for p, u in units.items() if u >= 0.01 * n} <= set(got)
    assert all(units[p] >= 0.009 * n and abs(r.units_estimate - units[p]) <= 0.001 * n for p, r in got.items())
