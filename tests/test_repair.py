"""Repairs and tested builds: what they write must add up to what they were given."""

from __future__ import annotations

import datetime as dt

from oracle import assert_same_rows, rows_of_spark

from marketlane.plans.models import Models
from marketlane.plans.tested_build import ROW_KEYS, CheckedBuild
from marketlane.sources.tables import RawTables

SCHEMA = "key string, day date, a string, b string, amount decimal(18,2)"


def test_tested_build_prices_each_item_once(spark, odd_dir, tmp_path, price_lookups):
    raw = RawTables(spark, odd_dir)
    build = CheckedBuild(spark, str(tmp_path / "build"), raw)
    build.run()
    assert len(price_lookups) == 1
    built = spark.read.parquet(f"{build.folder}/built/bronze_orders")
    assert_same_rows(rows_of_spark(built), rows_of_spark(Models(raw).bronze_orders))


def test_published_and_quarantined_rows_are_those_built(spark, odd_dir, tmp_path):
    raw = RawTables(spark, odd_dir)
    build = CheckedBuild(spark, str(tmp_path / "build"), raw)
    assert build.run().count() > 0
    for model in ROW_KEYS:
        built = spark.read.parquet(f"{build.folder}/built/{model}")
        accepted, held = build.published(model), build.quarantined(model).drop("failed_tests")
        assert accepted.columns == built.columns
        assert_same_rows(rows_of_spark(accepted.unionByName(held)), rows_of_spark(built))
    orders = build.published("bronze_orders")
    assert orders.where("user_id IS NULL OR status IS NULL OR payment_method IS NULL").count() == 0
    left_out = build.quarantined("bronze_orders").select("id")
    expected = Models(raw).sales_info.join(left_out, "id", "left_anti").select(*build.published("sales_info").columns)
    assert_same_rows(rows_of_spark(build.published("sales_info")), rows_of_spark(expected))
