"""Refresh sequences on the hand-worked example: each starts from a full build, then changes arrive at T1."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from golden import T0, T1, golden_rows, write_tables
from pyspark.sql import functions as F

from marketlane.operators.incremental import changed_rows, key_sheet, may_be_listed, schema_changes, sync_columns, upsert
from marketlane.plans.models import ALL_MODELS
from marketlane.plans.warehouse import Warehouse, refresh_month_partitions, write_month_partitioned
from marketlane.operators import silver
from marketlane.sources.tables import RawTables, TableStore


def _built(spark, tmp_path, rows=None):
    raw_dir = tmp_path / "raw"
    write_tables(spark, str(raw_dir), rows or golden_rows())
    store = TableStore(spark, str(tmp_path / "store"), fresh=True)
    warehouse = Warehouse(spark, store, RawTables(spark, str(raw_dir)))
    warehouse.full_build()
    return warehouse


def _refreshed(spark, warehouse, tmp_path, rows):
    raw_dir = tmp_path / "raw2"
    write_tables(spark, str(raw_dir), rows)
    again = Warehouse(spark, TableStore(spark, warehouse.store.root), RawTables(spark, str(raw_dir)))
    again.incremental_refresh()
    return again


def _snapshot(store):
    return {name: sorted(tuple(r) for r in store.read(name).collect()) for name in ALL_MODELS}


def _payouts(store):
    return [tuple(r) for r in store.read("seller_receivables").orderBy("seller_name", "date_liquidation").collect()]


def test_rerun_without_changes_leaves_every_table_unchanged(spark, tmp_path):
    warehouse = _built(spark, tmp_path)
    before = _snapshot(warehouse.store)
    counts = {r.model_name: r.row_count for r in warehouse.incremental_refresh().collect()}
    assert _snapshot(warehouse.store) == before
    assert counts["cash_in_installments"] == 14 and counts["sales_info"] == 5


def test_builds_and_refreshes_price_items_once(spark, tmp_path, price_lookups):
    warehouse = _built(spark, tmp_path)
    assert len(price_lookups) == 1
    warehouse.refresh_sales_sources()
    assert len(price_lookups) == 2


def test_append_mode_stores_latest_rows_twice(spark, tmp_path):
    warehouse = _built(spark, tmp_path)
    warehouse.append_rerun_silver()
    assert warehouse.store.read("sales_info").count() == 10
    assert warehouse.store.read("sales_info_usd").count() == 10
    assert warehouse.store.read("delivered_sales").count() == 6
    assert warehouse.store.read("cash_in_installments").count() == 28
    assert _payouts(warehouse.store) == [
        ("Acme", dt.date(2024, 2, 10), D("240.00")),
        ("Bolt", dt.date(2024, 3, 1), D("100.00")),
    ]


def test_refund_leaves_delivered_and_installments(spark, tmp_path):
    warehouse = _built(spark, tmp_path)
    rows = golden_rows()
    rows["order_headers"].append((1, 1, dt.date(2024, 1, 31), 3, 6, 1, T0, T1))
    again = _refreshed(spark, warehouse, tmp_path, rows)
    assert _payouts(again.store) == [("Acme", dt.date(2024, 2, 10), D("20.00"))]
    assert again.store.read("cash_in_installments").count() == 8


def test_shorter_plan_replaces_all_installments(spark, tmp_path):
    warehouse = _built(spark, tmp_path)
    rows = golden_rows()
    rows["order_headers"].append((1, 1, dt.date(2024, 1, 31), 2, 5, 1, T0, T1))
    again = _refreshed(spark, warehouse, tmp_path, rows)
    split = {}
    for r in again.store.read("cash_in_installments").collect():
        split.setdefault(r.unique_id, []).append(r.installment_value)
    assert sorted(split["1_1"]) == [D("55.00"), D("55.00")]
    assert sorted(split["1_2"]) == [D("26.25"), D("26.25")]
    assert sum(len(v) for v in split.values()) == 12


def test_seller_terms_change_restates_its_sales(spark, tmp_path):
    warehouse = _built(spark, tmp_path)
    rows = golden_rows()
    rows["seller_conditions"][1] = (2, "Bolt", D("0.0500"), "EUR", 5, T0, T1)
    again = _refreshed(spark, warehouse, tmp_path, rows)
    assert ("Bolt", dt.date(2024, 2, 5), D("50.00")) in _payouts(again.store)
    assert all(p[0] != "Bolt" or p[1] == dt.date(2024, 2, 5) for p in _payouts(again.store))


def test_new_rows_at_the_mark_load_and_older_ones_wait(spark, tmp_path):
    warehouse = _built(spark, tmp_path)
    rows = golden_rows()
    rows["order_headers"] += [
        (5, 2, dt.date(2024, 2, 3), 1, 5, 1, T0, T0),
        (6, 2, dt.date(2024, 2, 3), 1, 5, 1, T0, dt.datetime(2024, 2, 20)),
    ]
    rows["order_items"] += [(6, 5, 2, 1, T0, T0), (7, 6, 2, 1, T0, dt.datetime(2024, 2, 20))]
    again = _refreshed(spark, warehouse, tmp_path, rows)
    ids = {r.id for r in again.store.read("bronze_orders").collect()}
    assert 5 in ids and 6 not in ids


def test_restart_resumes_and_ignores_uncommitted_folders(spark, tmp_path):
    raw_dir = tmp_path / "raw"
    write_tables(spark, str(raw_dir), golden_rows())
    raw = RawTables(spark, str(raw_dir))
    store = TableStore(spark, str(tmp_path / "store"), fresh=True)
    first = Warehouse(spark, store, raw)
    for name in ("bronze_orders", "bronze_order_items"):
        store.write(name, first.bronze_rows(name), tag="run-1")
    spark.range(3).write.parquet(f"{store.root}/bronze_products/v-unfinished")
    restarted = Warehouse(spark, TableStore(spark, store.root), raw)
    counts = {r.model_name: r.row_count for r in restarted.full_build(run_tag="run-1").collect()}
    assert counts["bronze_products"] == 3 and counts["seller_receivables"] == 2
    assert restarted.store.read("bronze_products").columns[0] == "id"


def test_schema_sync_adds_drops_and_retypes(spark):
    old = spark.createDataFrame([(1, "2000-01-02", "x")], "id bigint, birthdate string, legacy string")
    model = spark.createDataFrame([], "id bigint, birthdate date, city string").schema
    assert schema_changes(old.schema, model) == {"add": ["city"], "drop": ["legacy"], "retype": ["birthdate"]}
    synced = sync_columns(old, model)
    assert synced.schema == model and synced.first() == (1, dt.date(2000, 1, 2), None)


def test_upsert_is_idempotent(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string")
    delta = spark.createDataFrame([(2, "B"), (3, "c")], "id int, v string")
    once = upsert(target, delta, "id")
    twice = upsert(once, delta, "id")
    assert sorted(once.collect()) == sorted(twice.collect()) == [(1, "a"), (2, "B"), (3, "c")]


def _stamped_early(rows, keep_at_t0):
    """Move every audit stamp to an earlier day except the rows of ``keep_at_t0`` (table -> ids)."""
    early = dt.datetime(2024, 2, 15)
    out = {}
    for table, table_rows in rows.items():
        if table in ("exchange_rates",):
            out[table] = table_rows
            continue
        out[table] = [
            r if r[0] in keep_at_t0.get(table, ()) else tuple(early if v == T0 else v for v in r) for r in table_rows
        ]
    return out


def test_month_partitions_rewrite_only_affected_months(spark, tmp_path):
    keep = {"order_headers": (3, 4), "order_items": (4, 5)}
    warehouse = _built(spark, tmp_path, _stamped_early(golden_rows(), keep))
    store = warehouse.store
    write_month_partitioned(store, "by_month", silver.sales_info(warehouse.lines_from_bronze()))
    before = {p: e["path"] for p, e in store._current("by_month").items()}
    assert sorted(before) == ["2024-01-01", "2024-02-01"]
    rows = _stamped_early(golden_rows(), keep)
    # Order 3 moves from February to March; February must be rewritten and March appear.
    rows["order_headers"].append((3, 2, dt.date(2024, 3, 3), 7, 3, 3, T0, T1))
    raw_dir = tmp_path / "raw3"
    write_tables(spark, str(raw_dir), rows)
    again = Warehouse(spark, TableStore(spark, store.root), RawTables(spark, str(raw_dir)))
    for name in ("bronze_orders", "bronze_order_items", "bronze_products", "bronze_seller_conditions"):
        again.refresh_bronze(name)
    affected = refresh_month_partitions(again.store, "by_month", silver.sales_info(again.lines_from_bronze()))
    assert affected == ["2024-02-01", "2024-03-01"]
    after = {p: e["path"] for p, e in again.store._current("by_month").items() if e["path"]}
    assert after["2024-01-01"] == before["2024-01-01"]
    table = again.store.read("by_month")
    assert table.where("unique_id = '3_4'").first().order_month == dt.date(2024, 3, 1)
    assert table.count() == 5
    assert table.where(F.col("order_month") == dt.date(2024, 2, 1)).count() == 1


def test_few_changes_do_not_move_the_whole_table(spark, tmp_path, capsys):
    store = TableStore(spark, str(tmp_path / "store"))
    store.write("t", spark.range(1000).withColumn("value", F.lit("old")))
    # Nothing but the stored files tells how few rows a join over large inputs leaves.
    large = spark.range(10**8).join(spark.range(10**8), "id").where("id % 50000000 = 7").withColumn("value", F.lit("new"))
    changes = store.staged("t", large.where("id < 100"))
    merged = upsert(store.read("t"), changes, "id")
    merged.explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert [tuple(row) for row in merged.where("value = 'new'").collect()] == [(7, "new")] and merged.count() == 1000


def test_rows_without_a_changed_key_are_not_compared(spark):
    target = spark.range(5000).selectExpr("id", "CAST(id AS string) || '_1' AS unique_id")
    changed = spark.range(4990, 5010).selectExpr("CAST(id AS int) AS id", "CAST(id AS string) || '_1' AS unique_id")
    for key in ("id", "unique_id"):
        sheet = key_sheet(changed.select(key))
        compared = {row.id for row in may_be_listed(target, sheet, [key]).collect()}
        assert set(range(4990, 5000)) <= compared and len(compared) < 20
        assert may_be_listed(target, sheet, [key], listed=False).count() == 5000 - len(compared)


def test_changed_sales_follow_each_of_their_rows(spark, tmp_path):
    keep = {"order_headers": (1,), "order_items": (4,), "seller_conditions": (2,)}
    warehouse = _built(spark, tmp_path, _stamped_early(golden_rows(), keep))
    got = sorted(row.unique_id for row in warehouse.changed_lines(T0).collect())
    every = changed_rows(warehouse.lines_from_bronze(), T0).collect()
    assert got and got == sorted(row.unique_id for row in every)


def test_changed_sales_are_worked_out_once(spark, tmp_path):
    warehouse = _built(spark, tmp_path)
    warehouse.append_rerun_silver()
    assert len(list((tmp_path / "store/_changes/sales_info").iterdir())) == 1
    sales = warehouse.store.read("sales_info")
    write_month_partitioned(warehouse.store, "by_month", sales)
    refresh_month_partitions(warehouse.store, "by_month", sales)
    assert len(list((tmp_path / "store/_changes/by_month").iterdir())) == 1
