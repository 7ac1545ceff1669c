"""Checks are silent on clean rows and fire on damaged ones."""

from __future__ import annotations

from pyspark.sql import functions as F

from marketlane.operators import checks


def test_not_null_and_unique_fire(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c"), (None, None)], "id long, v string")
    nulls = checks.check_not_null(df, ["id", "v"], ["id", "v"]).collect()
    assert sorted((r.column_name, r.v or "") for r in nulls) == [("id", ""), ("id", "c"), ("v", "")]
    assert [tuple(r) for r in checks.check_unique(df, ["id"]).collect()] == [(1, 2)]
    clean = spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string")
    assert checks.check_unique(clean, ["id"]).count() == 0
    assert checks.check_not_null(clean, ["id", "v"], ["id"]).count() == 0


def test_relationship_and_orphans(spark):
    child = spark.createDataFrame([(1, 10), (2, 99), (3, None), (4, 99)], "id long, parent_id long")
    parent = spark.createDataFrame([(10,)], "id long")
    assert [r.id for r in checks.check_relationship(child, "parent_id", parent).orderBy("id").collect()] == [2, 4]
    counts = checks.orphan_counts(child, "parent_id", parent).first()
    assert (counts.orphan_rows, counts.orphan_values, counts.null_rows) == (2, 1, 1)


def test_sums_match_is_null_safe(spark):
    a = spark.createDataFrame([(1.0,), (2.0,)], "x double").select(F.col("x").cast("decimal(18,2)").alias("x"))
    empty = a.where("false")
    assert checks.check_sums_match(a, "x", a, "x").count() == 0
    assert checks.check_sums_match(a, "x", empty, "x").count() == 1
    assert checks.check_sums_match(empty, "x", empty, "x").count() == 0


def test_temporal_text_is_typed_and_schemas_are_enforced(spark, tmp_path):
    import datetime as dt

    import pytest

    from marketlane.sources.schemas import SchemaMismatch, check_schema
    from marketlane.sources.tables import coerce_temporal, read_source

    text = spark.createDataFrame(
        [(1, "Delivered", "2024-03-01 10:00:00", "2024-03-02 00:00:00")],
        "id bigint, status_name string, created_at string, updated_at string",
    )
    typed = coerce_temporal(text)
    check_schema("order_status", typed.schema)
    assert typed.first().created_at == dt.datetime(2024, 3, 1, 10, 0)
    assert coerce_temporal(typed).schema == typed.schema
    text.write.parquet(str(tmp_path / "order_status.parquet"))
    with pytest.raises(SchemaMismatch):  # text is not taken for a stamp unless it is typed first
        read_source(spark, str(tmp_path), "order_status", validate=True)
    typed.write.parquet(str(tmp_path / "typed" / "order_status.parquet"))
    assert read_source(spark, str(tmp_path / "typed"), "order_status", validate=True).count() == 1
    wrong = spark.createDataFrame([(1, 5)], "id bigint, status_name int")
    wrong.write.parquet(str(tmp_path / "payment_options.parquet"))
    with pytest.raises(SchemaMismatch):
        read_source(spark, str(tmp_path), "payment_options", validate=True)
