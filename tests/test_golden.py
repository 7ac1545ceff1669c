"""The hand-worked example and the edge cases of pricing, splitting, parsing and status handling."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from golden import T0, golden_rows, write_tables
from pyspark.sql import functions as F

from marketlane.functions import address_city, address_state, address_zipcode, interest_rate, latest_of
from marketlane.operators import pricing, silver
from marketlane.plans.models import Models
from marketlane.sources.tables import RawTables


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("golden"))
    write_tables(spark, folder, golden_rows())
    return Models(RawTables(spark, folder))


def test_bronze_orders_money(golden):
    rows = {r.id: r for r in golden.bronze_orders.collect()}
    assert {k: (r.products_value, r.fee_value, r.interest_fee, r.total_transaction_value) for k, r in rows.items()} == {
        1: (D("150.00"), D("12.50"), D("3.00"), D("165.50")),
        2: (D("20.00"), D("2.00"), D("0.00"), D("22.00")),
        3: (D("50.00"), D("2.50"), D("6.00"), D("58.50")),
        4: (D("100.00"), D("10.00"), D("1.00"), D("111.00")),
    }
    assert rows[2].installments == 1
    assert rows[1].status == "Delivered" and rows[3].payment_method == "PayPal"


def test_sales_info_and_usd(golden):
    sales = {r.unique_id: r for r in golden.sales_info.collect()}
    assert {k: r.date_liquidation for k, r in sales.items()} == {
        "1_1": dt.date(2024, 2, 10),
        "1_2": dt.date(2024, 3, 1),
        "2_3": dt.date(2024, 2, 10),
        "3_4": dt.date(2024, 3, 2),
        "4_5": dt.date(2024, 2, 11),
    }
    assert all(r.items_quantity == 1 and r.updated_at == T0 for r in sales.values())
    usd = {r.unique_id: (r.products_value_usd, r.item_fee_value_usd) for r in golden.sales_info_usd.collect()}
    assert usd == {
        "1_1": (D("100.000000"), D("10.000000")),
        "1_2": (D("55.000000"), D("2.750000")),
        "2_3": (D("20.000000"), D("2.000000")),
        "3_4": (None, None),
        "4_5": (D("100.000000"), D("10.000000")),
    }


def test_delivered_installments_and_payouts(golden):
    assert sorted(r.unique_id for r in golden.delivered_sales.collect()) == ["1_1", "1_2", "2_3"]
    split = {}
    for r in golden.cash_in_installments.collect():
        split.setdefault(r.unique_id, {})[r.installment_number] = r.installment_value
    assert split["1_1"] == {1: D("36.67"), 2: D("36.67"), 3: D("36.66")}
    assert split["1_2"] == {1: D("17.50"), 2: D("17.50"), 3: D("17.50")}
    assert split["2_3"] == {1: D("22.00")}
    assert split["3_4"] == {k: D("7.50") for k in range(1, 8)}
    assert "4_5" not in split
    assert sum(len(v) for v in split.values()) == 14
    assert sum(sum(v.values()) for v in split.values()) == D("237.00")
    payouts = [tuple(r) for r in golden.seller_receivables.collect()]
    assert payouts == [("Acme", dt.date(2024, 2, 10), D("120.00")), ("Bolt", dt.date(2024, 3, 1), D("50.00"))]


def test_interest_tiers(spark):
    counts = [1, 2, 3, 4, 6, 7, 12]
    df = spark.createDataFrame([(n, D("100.00")) for n in counts], "n int, pv decimal(18,2)")
    got = [r.fee for r in df.select(F.round(F.col("pv") * interest_rate(F.col("n")), 2).alias("fee")).collect()]
    assert got == [D("0.00"), D("1.00"), D("2.00"), D("4.50"), D("7.50"), D("12.00"), D("22.00")]


@pytest.mark.parametrize(
    "total, n, expected",
    [
        (D("2.01"), 2, [D("1.01"), D("1.00")]),
        (D("0.10"), 12, [D("0.01")] * 11 + [D("-0.01")]),
        (D("10.00"), 0, []),
        (D("10.00"), -1, []),
        (D("0.05"), 2, [D("0.03"), D("0.02")]),
    ],
)
def test_installment_split_edges(spark, total, n, expected):
    sales = spark.createDataFrame(
        [("k", total, D("0.00"), n)],
        "unique_id string, products_value decimal(18,2), item_fee_value decimal(18,2), installments int",
    )
    rows = silver.split_installments(sales).orderBy("installment_number").collect()
    assert [r.installment_value for r in rows] == expected
    if rows:
        assert sum(r.installment_value for r in rows) == sales.first().products_value


def test_address_parsing(spark):
    cases = [
        ("12 Oak St, Lake Mary, FL 03274", "Lake Mary", "FL", "03274"),
        ("9 Elm Rd Apt. 4, Austin, TX 73301-1234", "Austin", "TX", None),
        ("PSC 1234, Box 5678, APO AE 09012", None, None, "09012"),
        ("1 Pine Ave, St. Louis, MO 63101", None, "MO", "63101"),
        ("7 Ash Ct, Rear Unit, Reno, NV 89501", "Rear Unit", "NV", "89501"),
        ("nowhere", None, None, None),
        ("3 Main St, São Paulo, SP 01000", None, "SP", "01000"),
        ("5 Bay Rd, Dover, DE 19901\n", "Dover", "DE", None),
        (None, None, None, None),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "address string")
    got = df.select(
        address_city(F.col("address")), address_state(F.col("address")), address_zipcode(F.col("address"))
    ).collect()
    assert [tuple(r) for r in got] == [c[1:] for c in cases]


def test_latest_of_is_null_when_any_stamp_is_null(spark):
    df = spark.createDataFrame(
        [(T0, T0, None), (T0, dt.datetime(2024, 4, 1), T0)], "a timestamp_ntz, b timestamp_ntz, c timestamp_ntz"
    )
    got = [r[0] for r in df.select(latest_of(F.col("a"), F.col("b"), F.col("c"))).collect()]
    assert got == [None, dt.datetime(2024, 4, 1)]


def test_unknown_status_stays_in_delivered_and_cash_in(spark, tmp_path):
    rows = golden_rows()
    rows["order_headers"][3] = (4, 3, dt.date(2024, 2, 1), 2, 99, 4, T0, T0)
    m = Models(RawTables(spark, str(write_tables(spark, str(tmp_path), rows))))
    assert "4_5" in {r.unique_id for r in m.delivered_sales.collect()}
    assert {r.installment_number for r in m.cash_in_installments.where("unique_id = '4_5'").collect()} == {1, 2}
    assert m.bronze_orders.where("id = 4").first().status is None


def test_product_seller_wins_over_item_seller(spark, tmp_path):
    rows = golden_rows()
    rows["order_items"][0] = (1, 1, 1, 2, T0, T0)  # stored seller 2, product 1 belongs to seller 1
    m = Models(RawTables(spark, str(write_tables(spark, str(tmp_path), rows))))
    assert m.sales_info.where("unique_id = '1_1'").first().seller_name == "Acme"
    assert m.bronze_order_items.where("id = 1").first().seller_id == 1


def test_order_without_items_keeps_null_money(spark, tmp_path):
    rows = golden_rows()
    rows["order_headers"].append((5, 2, dt.date(2024, 2, 2), 1, 5, 1, T0, T0))
    raw = RawTables(spark, str(write_tables(spark, str(tmp_path), rows)))
    priced = pricing.price_orders(raw.order_headers, raw.order_items, raw.products, raw.seller_conditions)
    row = priced.where("id = 5").first()
    assert row.products_value is None and row.total_transaction_value is None
    assert Models(raw).sales_info.where("id = 5").count() == 0


def test_latest_version_wins_and_repeats_collapse(spark, tmp_path):
    rows = golden_rows()
    later = dt.datetime(2024, 3, 9)
    rows["order_headers"] += [(1, 1, dt.date(2024, 1, 31), 2, 6, 1, T0, later)] * 2
    m = Models(RawTables(spark, str(write_tables(spark, str(tmp_path), rows))))
    orders = {r.id: r for r in m.bronze_orders.collect()}
    assert len(orders) == 4 and orders[1].status == "Refunded" and orders[1].installments == 2
    assert orders[1].interest_fee == D("1.50")


def test_revenue_trend_grains_and_empty_window(golden):
    from marketlane.operators import analytics

    empty = analytics.revenue_trend(golden.bronze_orders).collect()
    assert [tuple(r) for r in empty] == [("total", dt.date(2025, 1, 1), 0, None, None, None)]
    rows = {(r.grain, r.period_start): r for r in analytics.revenue_trend(golden.bronze_orders, "2024-03-31").collect()}
    assert set(rows) == {
        ("month", dt.date(2024, 1, 1)),
        ("month", dt.date(2024, 2, 1)),
        ("quarter", dt.date(2024, 1, 1)),
        ("total", dt.date(2023, 4, 1)),
    }
    feb = rows[("month", dt.date(2024, 2, 1))]
    assert (feb.orders, feb.revenue, feb.change) == (1, D("58.50"), D("-129.00"))
    assert feb.change_pct == pytest.approx(-129.0 / 187.5)
    total = rows[("total", dt.date(2023, 4, 1))]
    assert (total.orders, total.revenue, total.change) == (3, D("246.00"), None)


def test_late_orders_split_all_ids_without_overlap(spark, tmp_path):
    from marketlane.operators import analytics
    from marketlane.operators.versions import latest_version

    rows = golden_rows()
    # Made-up late entries: order 5 entered 8 days after its date, order 6 exactly 7 days after.
    rows["order_headers"] += [
        (5, 2, dt.date(2024, 2, 20), 1, 5, 1, dt.datetime(2024, 2, 28, 9, 0), T0),
        (6, 2, dt.date(2024, 2, 21), 1, 5, 1, dt.datetime(2024, 2, 28, 23, 0), T0),
        (7, 2, dt.date(2024, 2, 21), 1, 5, 1, None, T0),
    ]
    raw = RawTables(spark, str(write_tables(spark, str(tmp_path), rows)))
    flagged = analytics.late_orders(latest_version(raw.order_headers), max_delay=7).collect()
    late = {r.id: r.delay_days for r in flagged if r.is_late}
    accepted = {r.id for r in flagged if not r.is_late}
    # The hand-worked orders were all entered on 2024-03-01, a month after their order dates.
    assert late == {1: 30, 2: 30, 3: 29, 4: 29, 5: 8}
    assert accepted == {6, 7}
    assert not set(late) & accepted and set(late) | accepted == {r.id for r in flagged}
