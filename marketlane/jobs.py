"""Runnable jobs: each takes a SparkSession and the folder of raw extracts and returns a DataFrame.

Model jobs build their model, write it to a fresh store below the shared
folder named by ``spark.checkpoint.dir``, and return the table read back.
Analysis jobs return their result without writing.
"""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marketlane.operators import analytics, approx, baskets, checks, ledger, order_history, pricing, silver
from marketlane.operators.silver import SALES_LINES_CTE
from marketlane.operators.incremental import changed_rows
from marketlane.operators.versions import latest_version
from marketlane.plans.models import Models
from marketlane.plans.tested_build import CheckedBuild
from marketlane.plans.warehouse import Warehouse
from marketlane.sources.literals import literal_frame
from marketlane.sources.runs import RunTables
from marketlane.sources.schemas import RAW_TABLES
from marketlane.sources.tables import RawTables, TableStore, new_run_root

LOADED = "loaded"  # what a complete load of the raw layer leaves behind

# -- helpers ------------------------------------------------------------------------


def _models(spark: SparkSession, base_dir: str) -> Models:
    return Models(RawTables(spark, base_dir))


def new_store(spark: SparkSession, label: str) -> TableStore:
    return TableStore(spark, new_run_root(spark, label), fresh=True)


def _stored_model(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Build one model, write it keyed on its key into a fresh store and read it back."""
    store = new_store(spark, name)
    model = _models(spark, base_dir).model(name)
    sort_by = ["seller_name", "date_liquidation"] if name == "seller_receivables" else None
    store.write(name, model, sort_by=sort_by)
    out = store.read(name)
    if sort_by:
        out = out.orderBy(F.col("seller_name").asc_nulls_first(), F.col("date_liquidation").asc_nulls_first())
    return out


# -- bronze, silver and gold models -----------------------------------------------------


def bronze_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return _stored_model(spark, base_dir, "bronze_orders")


def bronze_order_items(spark: SparkSession, base_dir: str) -> DataFrame:
    return _stored_model(spark, base_dir, "bronze_order_items")


def bronze_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return _stored_model(spark, base_dir, "bronze_products")


def bronze_seller_conditions(spark: SparkSession, base_dir: str) -> DataFrame:
    return _stored_model(spark, base_dir, "bronze_seller_conditions")


def bronze_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    return _stored_model(spark, base_dir, "bronze_ratings")


def bronze_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return _stored_model(spark, base_dir, "bronze_users")


def sales_info(spark: SparkSession, base_dir: str) -> DataFrame:
    return _stored_model(spark, base_dir, "sales_info")


def sales_info_usd(spark: SparkSession, base_dir: str) -> DataFrame:
    return _stored_model(spark, base_dir, "sales_info_usd")


def delivered_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return _stored_model(spark, base_dir, "delivered_sales")


def cash_in_installments(spark: SparkSession, base_dir: str) -> DataFrame:
    return _stored_model(spark, base_dir, "cash_in_installments")


def seller_receivables(spark: SparkSession, base_dir: str) -> DataFrame:
    return _stored_model(spark, base_dir, "seller_receivables")


def seller_receivables_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """The payout calendar computed straight from the raw tables, without writing models."""
    return _models(spark, base_dir).seller_receivables


# -- pricing and rates ---------------------------------------------------------------------


def price_order_items(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = RawTables(spark, base_dir)
    return pricing.price_items(raw.order_items, raw.products, raw.seller_conditions)


def price_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = RawTables(spark, base_dir)
    return pricing.price_orders(raw.order_headers, raw.order_items, raw.products, raw.seller_conditions)


def currency_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    return pricing.currency_calendar(RawTables(spark, base_dir).order_headers)


def missing_exchange_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = RawTables(spark, base_dir)
    return pricing.missing_exchange_rates(raw.order_headers, raw.exchange_rates)


CHANGE_MARK = dt.datetime(2025, 7, 1)


def changed_rows_since_mark(spark: SparkSession, base_dir: str, mark: dt.datetime = CHANGE_MARK) -> DataFrame:
    return changed_rows(RawTables(spark, base_dir).order_headers, mark)


# -- analyses ------------------------------------------------------------------------------


def revenue_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.revenue_trend(_models(spark, base_dir).bronze_orders)


def top_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.top_products(_models(spark, base_dir).lines_usd)


def top_sellers(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.top_sellers(_models(spark, base_dir).lines_usd)


def repeat_purchase_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.repeat_purchase_rate(_models(spark, base_dir).bronze_orders)


def order_value_by_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    m = _models(spark, base_dir)
    return analytics.order_value_by_segment(m.bronze_orders, m.bronze_users)


def buyer_cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.buyer_cohort_retention(_models(spark, base_dir).bronze_orders)


def installment_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.installment_distribution(_models(spark, base_dir).bronze_orders)


def cash_flow_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.cash_flow_gap(_models(spark, base_dir).lines)


def interest_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    m = _models(spark, base_dir)
    return analytics.interest_coverage(m.bronze_orders, m.lines)


def fx_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    m = _models(spark, base_dir)
    return analytics.fx_impact(m.lines_usd, m.raw.exchange_rates)


def currency_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.currency_mix(_models(spark, base_dir).lines_usd)


def seller_terms_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    m = _models(spark, base_dir)
    return analytics.seller_terms_correlation(m.lines_usd, m.raw.seller_conditions, m.bronze_ratings)


def cash_flow_scenarios(spark: SparkSession, base_dir: str) -> DataFrame:
    scenarios = literal_frame(
        spark, analytics.DEFAULT_SCENARIOS, "scenario_id int, max_installments int, extra_days int"
    )
    return analytics.cash_flow_scenarios(_models(spark, base_dir).lines, scenarios)


def seller_receivables_by_id(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.seller_receivables_by_id(_models(spark, base_dir).lines_usd)


def outstanding_payables(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.outstanding_payables(_models(spark, base_dir).lines)


def payables_fx_exposure(spark: SparkSession, base_dir: str) -> DataFrame:
    m = _models(spark, base_dir)
    return analytics.payables_fx_exposure(m.lines, m.raw.exchange_rates)


def installments_outstanding(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.installments_outstanding(_models(spark, base_dir).lines)


def monthly_fee_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.monthly_fee_revenue(_models(spark, base_dir).lines_usd)


def usd_conversion_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.usd_conversion_gaps(_models(spark, base_dir).sales_info_usd)


def product_rating_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    m = _models(spark, base_dir)
    return analytics.product_rating_summary(m.bronze_ratings, m.bronze_order_items)


def order_status_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.order_status_mix(_models(spark, base_dir).bronze_orders)


def address_parse_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    users = _models(spark, base_dir).bronze_users
    found = [F.col(c).isNotNull().alias(f"{c}_found") for c in ("city", "state", "zipcode")]
    return users.where(F.col("city").isNull() | F.col("state").isNull() | F.col("zipcode").isNull()).select(
        "id", "address", *found
    )


def late_order_quarantine(spark: SparkSession, base_dir: str, max_delay: int = 7) -> DataFrame:
    """Write accepted and late orders apart; returns the quarantined (late) orders."""
    current = latest_version(RawTables(spark, base_dir).order_headers)
    flagged = analytics.late_orders(current, max_delay)
    store = new_store(spark, "late_order_quarantine")
    store.write("accepted_orders", flagged.where(~F.col("is_late")).drop("delay_days", "is_late"))
    store.write(
        "quarantined_orders",
        flagged.where(F.col("is_late")).select(
            "id",
            "user_id",
            "order_date",
            "created_at",
            "delay_days",
            F.trunc("order_date", "month").alias("order_month"),
        ),
    )
    return store.read("quarantined_orders")


def extract_version_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, distinct ids, exact repeats and multi-version ids of each change extract."""
    raw = RawTables(spark, base_dir)
    frames = []
    for name in ("order_headers", "order_items", "ratings"):
        df = getattr(raw, name)
        whole_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
        per_id = whole_rows.where(F.col("id").isNotNull()).groupBy("id").agg(F.count_distinct("updated_at").alias("_stamps"))
        totals = whole_rows.agg(
            F.sum("_copies").alias("row_count"),
            (F.sum("_copies") - F.count(F.lit(1))).alias("repeat_rows"),
            F.max("updated_at").alias("latest_update"),
        )
        ids = per_id.agg(
            F.count("id").alias("distinct_ids"), F.count_if(F.col("_stamps") >= 2).alias("multi_version_ids")
        )
        frames.append(
            totals.crossJoin(ids).select(
                F.lit(name).alias("table_name"),
                F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
                F.col("distinct_ids").cast("bigint"),
                F.coalesce("repeat_rows", F.lit(0)).cast("bigint").alias("repeat_rows"),
                F.col("multi_version_ids").cast("bigint"),
                "latest_update",
            )
        )
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


# -- sketches -------------------------------------------------------------------------------


def approx_distinct_buyers_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_distinct_buyers_by_month(_models(spark, base_dir).bronze_orders)


def approx_seller_distinct_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_seller_distinct_orders(silver.delivered_only(_models(spark, base_dir).lines))


def approx_order_value_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_order_value_quantiles(_models(spark, base_dir).bronze_orders)


def approx_top_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.heavy_hitter_products(_models(spark, base_dir).lines)


# -- data-quality checks ----------------------------------------------------------------------

ORDER_REQUIRED = ("id", "user_id", "status_id", "payment_option_id")


def check_not_null(spark: SparkSession, base_dir: str) -> DataFrame:
    orders = _models(spark, base_dir).bronze_orders
    return checks.check_not_null(orders, ORDER_REQUIRED, ["id", "user_id", "status_id", "payment_option_id", "updated_at"])


def check_unique(spark: SparkSession, base_dir: str) -> DataFrame:
    return checks.check_unique(RawTables(spark, base_dir).order_headers, ["id"])


def check_relationship(spark: SparkSession, base_dir: str) -> DataFrame:
    m = _models(spark, base_dir)
    orders = m.bronze_orders
    by_status = checks.check_relationship(orders, "status_id", m.raw.order_status).select(
        F.lit("status_id").alias("column_name"), "id", F.col("status_id").alias("value")
    )
    by_payment = checks.check_relationship(orders, "payment_option_id", m.raw.payment_options).select(
        F.lit("payment_option_id").alias("column_name"), "id", F.col("payment_option_id").alias("value")
    )
    return by_status.unionByName(by_payment)


def check_sums_match(spark: SparkSession, base_dir: str) -> DataFrame:
    m = _models(spark, base_dir)
    return checks.check_sums_match(m.bronze_order_items, "price", m.sales_info, "products_value")


def data_quality_tests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build and store the tested models, then count the rows that fail each of the ten declared tests.

    The tests of one stored table share one pass over it: order rows carry
    not-null and lookup-match flags.
    """
    m = _models(spark, base_dir)
    store = new_store(spark, "data_quality_tests")
    tested = {"bronze_orders": m.bronze_orders, "bronze_order_items": m.bronze_order_items}
    store.write_many(tested)
    orders, items = (store.read(name) for name in tested)
    store.write("sales_info", silver.sales_info(silver.sales_lines(orders, items, m.bronze_products, m.bronze_seller_conditions)))
    sales = store.read("sales_info")
    store.write_many(
        {
            "sales_info_usd": silver.sales_info_usd(sales, m.raw.exchange_rates),
            "cash_in_installments": silver.cash_in_installments(sales),
        }
    )
    status_ids = m.raw.order_status.select(F.col("id").alias("status_id"), F.lit(True).alias("_status_found"))
    payment_ids = m.raw.payment_options.select(
        F.col("id").alias("payment_option_id"), F.lit(True).alias("_payment_found")
    )
    flagged = orders.join(status_ids.distinct(), "status_id", "left").join(
        payment_ids.distinct(), "payment_option_id", "left"
    )
    orphan_status = F.col("status_id").isNotNull() & F.col("_status_found").isNull()
    orphan_payment = F.col("payment_option_id").isNotNull() & F.col("_payment_found").isNull()
    per_id = flagged.groupBy("id").agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"{c}_not_null") for c in ORDER_REQUIRED if c != "id"],
        F.count_if(orphan_status).alias("status_id_in_status"),
        F.count_if(orphan_payment).alias("payment_option_id_in_payment_options"),
    )
    order_tests = per_id.agg(
        F.sum(F.when(F.col("id").isNull(), F.col("_rows")).otherwise(0)).alias("id_not_null"),
        *[F.sum(f"{c}_not_null").alias(f"{c}_not_null") for c in ORDER_REQUIRED if c != "id"],
        F.count_if(F.col("id").isNotNull() & (F.col("_rows") > 1)).alias("id_unique"),
        F.sum("status_id_in_status").alias("status_id_in_status"),
        F.sum("payment_option_id_in_payment_options").alias("payment_option_id_in_payment_options"),
    )
    usd_tests = store.read("sales_info_usd").agg(
        F.count_if(F.col("products_value_usd").isNull()).alias("products_value_usd_not_null")
    )
    cash_tests = store.read("cash_in_installments").agg(
        F.count_if(F.col("installment_value").isNull()).alias("installment_value_not_null")
    )
    silver_total = sales.agg(F.sum("products_value").alias("_silver_total"))
    item_total = items.agg(F.sum("price").alias("_bronze_total"))
    single_rows = [order_tests, usd_tests, cash_tests, silver_total, item_total]
    one_row = functools.reduce(DataFrame.crossJoin, single_rows).withColumn(
        "item_sum_match", (~F.col("_bronze_total").eqNullSafe(F.col("_silver_total"))).cast("int")
    )
    names = [
        "id_not_null",
        "user_id_not_null",
        "status_id_not_null",
        "payment_option_id_not_null",
        "id_unique",
        "status_id_in_status",
        "payment_option_id_in_payment_options",
        "products_value_usd_not_null",
        "installment_value_not_null",
        "item_sum_match",
    ]
    tests = F.array(
        *[
            F.struct(F.lit(n).alias("test_name"), F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias("failures"))
            for n in names
        ]
    )
    return one_row.select(F.explode(tests).alias("t")).select("t.test_name", "t.failures")


FOREIGN_KEYS = (
    ("order_headers", "user_id", "buyers", "id"),
    ("order_headers", "status_id", "order_status", "id"),
    ("order_headers", "payment_option_id", "payment_options", "id"),
    ("order_items", "order_id", "order_headers", "id"),
    ("order_items", "product_id", "products", "id"),
    ("order_items", "seller_id", "seller_conditions", "id"),
    ("products", "seller_id", "seller_conditions", "id"),
    ("ratings", "order_id", "order_headers", "id"),
    ("ratings", "order_item_id", "order_items", "id"),
)


def referential_integrity_report(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = RawTables(spark, base_dir)
    frames = [
        checks.orphan_counts(getattr(raw, child), column, getattr(raw, parent), field).select(
            F.lit(f"{child}.{column}").alias("child"), F.lit(f"{parent}.{field}").alias("parent"), "*"
        )
        for child, column, parent, field in FOREIGN_KEYS
    ]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


# -- order histories and baskets ----------------------------------------------------------------


def month_close_restatement(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each month's order revenue has moved since its books closed."""
    raw = RawTables(spark, base_dir)
    return order_history.month_close_restatement(
        raw.order_headers, raw.order_status, raw.order_items, raw.products, raw.seller_conditions
    )


def refunds_after_payout(spark: SparkSession, base_dir: str) -> DataFrame:
    """What to recover from sellers who were paid before an order was refunded."""
    m = _models(spark, base_dir)
    return order_history.refunds_after_payout(m.lines, m.raw.order_headers, m.raw.order_status)


def products_bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """The products most often bought in the same order as each product."""
    m = _models(spark, base_dir)
    return baskets.products_bought_together(m.bronze_orders, m.bronze_order_items, m.bronze_products)


def seller_payout_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write what every seller is paid on each payout date, less what is recovered for refunds."""
    m = _models(spark, base_dir)
    store = new_store(spark, "payouts")
    store.write("payouts", order_history.seller_payout_run(m.lines, m.raw.order_headers, m.raw.order_status))
    return store.read("payouts")


def daily_order_backlog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders standing in each status at the end of every day."""
    raw = RawTables(spark, base_dir)
    return order_history.daily_order_backlog(raw.order_headers, raw.order_status)


def monthly_trial_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the journal of all sales, installments and payouts, and balance its accounts per month."""
    store = new_store(spark, "journal")
    store.write("journal", ledger.journal(_models(spark, base_dir).lines))
    return ledger.trial_balance(store.read("journal"))


# -- warehouse runs ----------------------------------------------------------------------------


def load_raw_layer(raw: RawTables, tables: RunTables) -> DataFrame:
    """Replace every raw-layer table of a folder; returns (table_name, row_count).

    Items and orders are priced first. Readers of the folder go on with the
    last complete load until all nine tables of this one are written.
    """
    frames = raw.all()
    frames["order_items"] = pricing.price_items(raw.order_items, raw.products, raw.seller_conditions)
    frames["order_headers"] = pricing.price_orders(
        raw.order_headers, raw.order_items, raw.products, raw.seller_conditions
    )
    run, counts = tables.last(LOADED) + 1, []
    for name in RAW_TABLES:
        observed = Observation()
        tables.write(run, name, frames[name].observe(observed, F.count(F.lit(1)).alias("row_count")))
        counts.append((name, observed.get["row_count"]))
    return tables.keep(run, LOADED, literal_frame(raw.spark, counts, "table_name string, row_count bigint"))


def read_raw_layer(tables: RunTables, name: str) -> DataFrame:
    """A raw-layer table as the last complete load left it."""
    return tables.spark.read.parquet(tables.attempt(tables.last(LOADED), name))


def raw_layer_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load job: check each extract's schema, price items and orders, replace every raw table."""
    return load_raw_layer(RawTables(spark, base_dir, validate=True), RunTables(spark, new_run_root(spark, "raw_layer")))


def warehouse_full_build(spark: SparkSession, base_dir: str) -> DataFrame:
    warehouse = Warehouse(spark, new_store(spark, "warehouse"), RawTables(spark, base_dir))
    return warehouse.full_build()


def tested_warehouse_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the sales models, publish the rows that pass their tests and return the failures of the others."""
    return CheckedBuild(spark, new_run_root(spark, "tested_build"), RawTables(spark, base_dir)).run()


def warehouse_rerun_unchanged(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full build, then an incremental refresh on the same raw tables; returns the gold table."""
    warehouse = Warehouse(spark, new_store(spark, "warehouse"), RawTables(spark, base_dir))
    warehouse.full_build()
    warehouse.incremental_refresh()
    return warehouse.store.read("seller_receivables").orderBy(
        F.col("seller_name").asc_nulls_first(), F.col("date_liquidation").asc_nulls_first()
    )


def silver_append_rerun(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full build, then the silver models rerun in append mode; returns the inflated gold table."""
    warehouse = Warehouse(spark, new_store(spark, "warehouse"), RawTables(spark, base_dir))
    warehouse.full_build()
    return warehouse.append_rerun_silver().orderBy(
        F.col("seller_name").asc_nulls_first(), F.col("date_liquidation").asc_nulls_first()
    )



# DuckDB statements over the raw tables that state what the job-level queries return.
CHANGED_ROWS_SINCE_MARK_SQL = """
SELECT * FROM order_headers WHERE updated_at >= TIMESTAMP '2025-07-01 00:00:00'"""


def _version_summary_sql(table: str) -> str:
    return f"""
SELECT '{table}' AS table_name, count(*) AS row_count, count(DISTINCT id) AS distinct_ids,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS repeat_rows,
       (SELECT count(*) FROM (SELECT id FROM {table} WHERE id IS NOT NULL GROUP BY id
                              HAVING count(DISTINCT updated_at) >= 2)) AS multi_version_ids,
       max(updated_at) AS latest_update
FROM {table}"""


EXTRACT_VERSION_SUMMARY_SQL = "\nUNION ALL".join(
    _version_summary_sql(t) for t in ("order_headers", "order_items", "ratings")
)

CHECK_NOT_NULL_SQL = f"""WITH {SALES_LINES_CTE}
SELECT 'id' AS column_name, id, user_id, status_id, payment_option_id, updated_at FROM bronze_orders WHERE id IS NULL
UNION ALL SELECT 'user_id', id, user_id, status_id, payment_option_id, updated_at FROM bronze_orders
  WHERE user_id IS NULL
UNION ALL SELECT 'status_id', id, user_id, status_id, payment_option_id, updated_at FROM bronze_orders
  WHERE status_id IS NULL
UNION ALL SELECT 'payment_option_id', id, user_id, status_id, payment_option_id, updated_at FROM bronze_orders
  WHERE payment_option_id IS NULL"""

CHECK_UNIQUE_SQL = """
SELECT id, count(*) AS row_count FROM order_headers WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1"""

CHECK_RELATIONSHIP_SQL = f"""WITH {SALES_LINES_CTE}
SELECT 'status_id' AS column_name, id, status_id AS value FROM bronze_orders o
WHERE status_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM order_status s WHERE s.id = o.status_id)
UNION ALL
SELECT 'payment_option_id', id, payment_option_id FROM bronze_orders o
WHERE payment_option_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM payment_options p WHERE p.id = o.payment_option_id)"""

CHECK_SUMS_MATCH_SQL = f"""WITH {SALES_LINES_CTE},
totals AS (
  SELECT (SELECT CAST(sum(price) AS DECIMAL(28,2)) FROM bronze_order_items) AS bronze_total,
         (SELECT CAST(sum(products_value) AS DECIMAL(28,2)) FROM sales_lines) AS silver_total
)
SELECT bronze_total, silver_total FROM totals WHERE bronze_total IS DISTINCT FROM silver_total"""

DATA_QUALITY_TESTS_SQL = f"""WITH {SALES_LINES_CTE}
SELECT 'id_not_null' AS test_name, count(*) FILTER (WHERE id IS NULL) AS failures FROM bronze_orders
UNION ALL SELECT 'user_id_not_null', count(*) FILTER (WHERE user_id IS NULL) FROM bronze_orders
UNION ALL SELECT 'status_id_not_null', count(*) FILTER (WHERE status_id IS NULL) FROM bronze_orders
UNION ALL SELECT 'payment_option_id_not_null', count(*) FILTER (WHERE payment_option_id IS NULL) FROM bronze_orders
UNION ALL SELECT 'id_unique', count(*) FROM (
  SELECT id FROM bronze_orders WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL SELECT 'status_id_in_status', count(*) FROM bronze_orders o
  WHERE status_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM order_status s WHERE s.id = o.status_id)
UNION ALL SELECT 'payment_option_id_in_payment_options', count(*) FROM bronze_orders o
  WHERE payment_option_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM payment_options p WHERE p.id = o.payment_option_id)
UNION ALL SELECT 'products_value_usd_not_null', count(*) FILTER (WHERE products_value_usd IS NULL) FROM sales_lines_usd
UNION ALL SELECT 'installment_value_not_null', count(*) FILTER (WHERE installment_value IS NULL) FROM cash_in
UNION ALL SELECT 'item_sum_match', CASE WHEN
    (SELECT sum(price) FROM bronze_order_items) IS DISTINCT FROM (SELECT sum(products_value) FROM sales_lines)
  THEN 1 ELSE 0 END"""


def _orphan_sql(child: str, column: str, parent: str, field: str) -> str:
    return f"""
SELECT '{child}.{column}' AS child, '{parent}.{field}' AS parent,
       count(*) FILTER (WHERE c.{column} IS NOT NULL AND p.{field} IS NULL) AS orphan_rows,
       count(DISTINCT c.{column}) FILTER (WHERE c.{column} IS NOT NULL AND p.{field} IS NULL) AS orphan_values,
       count(*) FILTER (WHERE c.{column} IS NULL) AS null_rows
FROM {child} c LEFT JOIN (SELECT DISTINCT {field} FROM {parent}) p ON p.{field} = c.{column}"""


REFERENTIAL_INTEGRITY_REPORT_SQL = "\nUNION ALL".join(_orphan_sql(*fk) for fk in FOREIGN_KEYS)

RAW_LAYER_LOAD_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}" for name in RAW_TABLES
)
