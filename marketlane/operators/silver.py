"""Silver models: one row per sold item with seller terms, US-dollar values and installments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlane.functions import (
    MONEY,
    USD_AMOUNT,
    latest_of,
    round_money,
    sale_key,
)
from marketlane.operators.bronze import BRONZE_ORDERS_CTE
from marketlane.operators.joins import keep_unless

SALES_INFO_COLUMNS = [
    "unique_id",
    "id",
    "user_id",
    "order_date",
    "installments",
    "status_id",
    "status",
    "payment_option_id",
    "payment_method",
    "product_name",
    "seller_name",
    "days_until_liquidation",
    "date_liquidation",
    "currency",
    "items_quantity",
    "products_value",
    "item_fee_value",
    "created_at",
    "updated_at",
]

# Ids that analyses need but the stored silver table does not carry (names are not keys).
LINE_IDS = ["item_id", "product_id", "seller_id"]

SALES_INFO_USD_COLUMNS = [c for c in SALES_INFO_COLUMNS if c != "date_liquidation"]
SALES_INFO_USD_COLUMNS = (
    SALES_INFO_USD_COLUMNS[: SALES_INFO_USD_COLUMNS.index("created_at")]
    + ["products_value_usd", "item_fee_value_usd", "created_at", "updated_at"]
)

DELIVERED_SALES_COLUMNS = [
    "unique_id",
    "id",
    "user_id",
    "order_date",
    "installments",
    "payment_option_id",
    "payment_method",
    "product_name",
    "status",
    "seller_name",
    "days_until_liquidation",
    "currency",
    "items_quantity",
    "products_value",
    "item_fee_value",
    "date_liquidation",
    "created_at",
    "updated_at",
]

CASH_IN_COLUMNS = ["unique_id", "order_date", "installment_number", "installment_value", "status", "updated_at"]

DELIVERED = "Delivered"
CASH_IN_STATUSES = ("Approved", "Delivered")


def sales_lines(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    sellers: DataFrame,
) -> DataFrame:
    """Inner join of bronze orders, bronze items, the item's product and that product's seller.

    Returns the silver sales columns plus ``item_id``, ``product_id`` and
    ``seller_id``. Orders without items and items without a known order,
    product or seller drop out. Bronze inputs hold one row per id, so each
    (order, item) pair appears once and needs no grouping.

    The catalogue side (products joined to sellers) is joined to the items
    first, so the large item table takes part in only two joins: one on the
    product key, where adaptive execution splits the partitions of very hot
    products, and one on the order key.
    """
    catalogue = products.select(
        F.col("id").alias("product_id"),
        "product_name",
        F.col("seller_id"),
        F.col("updated_at").alias("_product_ts"),
    ).join(
        sellers.select(
            F.col("id").alias("seller_id"),
            "seller_name",
            "days_until_liquidation",
            "currency",
            F.col("updated_at").alias("_seller_ts"),
        ),
        "seller_id",
        "inner",
    )
    sold = items.select(
        F.col("id").alias("item_id"),
        F.col("order_id").alias("id"),
        "product_id",
        F.col("price").alias("products_value"),
        F.col("fee_value").alias("item_fee_value"),
        F.col("updated_at").alias("_item_ts"),
    ).join(catalogue, "product_id", "inner")
    # One stamp instead of three moves to the orders with each item.
    sold = sold.withColumn("_sold_ts", latest_of(F.col("_item_ts"), F.col("_product_ts"), F.col("_seller_ts")))
    order_side = orders.select(
        "id",
        "user_id",
        "order_date",
        "installments",
        "status_id",
        "status",
        "payment_option_id",
        "payment_method",
        "created_at",
        F.col("updated_at").alias("_order_ts"),
    )
    joined = order_side.join(sold, "id", "inner")
    days = F.col("days_until_liquidation").cast("int")
    return joined.select(
        sale_key(F.col("id"), F.col("item_id")).alias("unique_id"),
        "id",
        "user_id",
        "order_date",
        "installments",
        "status_id",
        "status",
        "payment_option_id",
        "payment_method",
        "product_name",
        "seller_name",
        days.alias("days_until_liquidation"),
        F.date_add(F.col("order_date"), days).alias("date_liquidation"),
        "currency",
        F.lit(1).cast("bigint").alias("items_quantity"),
        "products_value",
        "item_fee_value",
        "created_at",
        latest_of(F.col("_order_ts"), F.col("_sold_ts")).alias("updated_at"),
        *LINE_IDS,
    )


def sales_info(lines: DataFrame) -> DataFrame:
    return lines.select(*SALES_INFO_COLUMNS)


def with_usd(lines: DataFrame, rates: DataFrame) -> DataFrame:
    """Add price and fee in US dollars at the order-date rate of the seller's currency.

    'USD' (exactly) is taken as is; any other code needs a rate row with the
    same date and exact code, else the values are NULL. The rate table has a
    fixed number of rows per day, so it is broadcast after a row-count check.
    """
    day_rates = rates.select(
        F.col("date").alias("order_date"), "currency", "exchange_rate_to_usd"
    ).dropDuplicates(["order_date", "currency"])
    joined = lines.join(day_rates, ["order_date", "currency"], "left")
    is_usd = F.col("currency") == F.lit("USD")
    rate = F.col("exchange_rate_to_usd")

    def usd(column: str):
        return F.when(is_usd, F.col(column).cast(USD_AMOUNT)).otherwise(
            (F.col(column) * rate).cast(USD_AMOUNT)
        )

    return joined.withColumn("products_value_usd", usd("products_value")).withColumn(
        "item_fee_value_usd", usd("item_fee_value")
    ).drop("exchange_rate_to_usd")


def sales_info_usd(lines: DataFrame, rates: DataFrame) -> DataFrame:
    return with_usd(lines, rates).select(*SALES_INFO_USD_COLUMNS)


def delivered_only(sales: DataFrame) -> DataFrame:
    """Drop sales whose status is known and not Delivered; a NULL status stays."""
    return keep_unless(sales, F.col("status") != F.lit(DELIVERED))


def delivered_sales(sales: DataFrame) -> DataFrame:
    return delivered_only(sales).select(*DELIVERED_SALES_COLUMNS)


def cash_in_only(sales: DataFrame, statuses: Sequence[str] = CASH_IN_STATUSES) -> DataFrame:
    """Drop sales whose status is known and not one of ``statuses``."""
    return keep_unless(sales, ~F.col("status").isin(*statuses))


def split_installments(sales: DataFrame, count_column: str = "installments") -> DataFrame:
    """One row per installment of each sale: price plus fee split into ``n`` parts.

    Rows 1..n-1 carry total / n rounded to cents (halves away from zero);
    row n carries the remainder, so the parts add up to the total and the
    last may be negative. A count below 1 gives no rows. Extra columns of
    ``sales`` are carried onto every installment row.
    """
    n = F.col(count_column)
    total = F.col("products_value") + F.col("item_fee_value")
    regular = round_money(F.try_divide(total, n.cast("decimal(10,0)")))
    last = (total - regular * (n - F.lit(1)).cast("decimal(10,0)")).cast(MONEY)
    numbers = F.when(n >= 1, F.sequence(F.lit(1), n))
    exploded = sales.withColumn("_regular", regular).withColumn("_last", last).withColumn(
        "installment_number", F.explode(numbers)
    )
    value = F.when(F.col("installment_number") == n, F.col("_last")).otherwise(F.col("_regular"))
    return exploded.withColumn("installment_value", value.cast(MONEY)).drop("_regular", "_last")


def cash_in_installments(sales: DataFrame, statuses: Sequence[str] = CASH_IN_STATUSES) -> DataFrame:
    return split_installments(cash_in_only(sales, statuses)).select(*CASH_IN_COLUMNS)


# DuckDB statements over the raw tables that state what the silver models return.
SALES_LINES_CTE = f"""{BRONZE_ORDERS_CTE},
sales_lines AS (
  SELECT CAST(o.id AS VARCHAR) || '_' || CAST(i.id AS VARCHAR) AS unique_id, o.id, o.user_id, o.order_date,
         o.installments, o.status_id, o.status, o.payment_option_id, o.payment_method, p.product_name,
         sc.seller_name, sc.days_until_liquidation,
         CAST(o.order_date + sc.days_until_liquidation AS DATE) AS date_liquidation, sc.currency,
         CAST(1 AS BIGINT) AS items_quantity, i.price AS products_value, i.fee_value AS item_fee_value,
         o.created_at,
         CASE WHEN o.updated_at IS NOT NULL AND i.updated_at IS NOT NULL AND p.updated_at IS NOT NULL
                   AND sc.updated_at IS NOT NULL
              THEN GREATEST(o.updated_at, i.updated_at, p.updated_at, sc.updated_at) END AS updated_at,
         i.id AS item_id, p.id AS product_id, sc.id AS seller_id
  FROM bronze_orders o
  JOIN bronze_order_items i ON i.order_id = o.id
  JOIN products p ON p.id = i.product_id
  JOIN seller_conditions sc ON sc.id = p.seller_id
),
sales_lines_usd AS (
  SELECT l.*,
         CASE WHEN l.currency = 'USD' THEN CAST(l.products_value AS DECIMAL(28,6))
              ELSE CAST(l.products_value * r.exchange_rate_to_usd AS DECIMAL(28,6)) END AS products_value_usd,
         CASE WHEN l.currency = 'USD' THEN CAST(l.item_fee_value AS DECIMAL(28,6))
              ELSE CAST(l.item_fee_value * r.exchange_rate_to_usd AS DECIMAL(28,6)) END AS item_fee_value_usd
  FROM sales_lines l
  LEFT JOIN (SELECT DISTINCT date, currency, exchange_rate_to_usd FROM exchange_rates) r
    ON r.date = l.order_date AND r.currency = l.currency
),
delivered_lines AS (
  SELECT * FROM sales_lines WHERE status = 'Delivered' OR status IS NULL
),
cash_sales AS (
  SELECT unique_id, order_date, status, updated_at, installments AS n,
         CAST((products_value + item_fee_value) * 100 AS BIGINT) AS cents
  FROM sales_lines
  WHERE (status IN ('Approved', 'Delivered') OR status IS NULL) AND installments >= 1
),
cash_split AS (
  SELECT *, CASE WHEN cents >= 0 THEN (2 * cents + n) // (2 * n)
                 ELSE -((2 * (-cents) + n) // (2 * n)) END AS regular_cents,
         unnest(generate_series(1, n)) AS k
  FROM cash_sales
),
cash_in AS (
  SELECT unique_id, order_date, CAST(k AS INTEGER) AS installment_number,
         CAST(CAST(CASE WHEN k = n THEN cents - regular_cents * (n - 1) ELSE regular_cents END AS DECIMAL(18,0))
              * 0.01 AS DECIMAL(18,2)) AS installment_value,
         status, updated_at
  FROM cash_split
)"""

SALES_INFO_SQL = f"""WITH {SALES_LINES_CTE}
SELECT unique_id, id, user_id, order_date, installments, status_id, status, payment_option_id, payment_method,
       product_name, seller_name, days_until_liquidation, date_liquidation, currency, items_quantity,
       products_value, item_fee_value, created_at, updated_at
FROM sales_lines"""

SALES_INFO_USD_SQL = f"""WITH {SALES_LINES_CTE}
SELECT unique_id, id, user_id, order_date, installments, status_id, status, payment_option_id, payment_method,
       product_name, seller_name, days_until_liquidation, currency, items_quantity, products_value,
       item_fee_value, products_value_usd, item_fee_value_usd, created_at, updated_at
FROM sales_lines_usd"""

DELIVERED_SALES_SQL = f"""WITH {SALES_LINES_CTE}
SELECT unique_id, id, user_id, order_date, installments, payment_option_id, payment_method, product_name,
       status, seller_name, days_until_liquidation, currency, items_quantity, products_value, item_fee_value,
       date_liquidation, created_at, updated_at
FROM delivered_lines"""

CASH_IN_INSTALLMENTS_SQL = f"WITH {SALES_LINES_CTE} SELECT * FROM cash_in"
