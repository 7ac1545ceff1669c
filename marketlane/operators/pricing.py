"""Order pricing: item price and fee from the catalogue, order money from its items.

Orders arrive without money; these operators work it out with decimal
arithmetic. Item fees are rounded per item, order interest per order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlane.functions import (
    MONEY,
    effective_installments,
    interest_rate,
    round_money,
)
from marketlane.operators.versions import latest_version

CURRENCIES = ("USD", "EUR", "GBP", "JPY", "AUD", "CAD")  # the rate table's currencies, as spelled there


def product_terms(products: DataFrame, sellers: DataFrame) -> DataFrame:
    """One row per product: its seller, price and that seller's fee fraction.

    Joining the catalogue to the seller terms first keeps the large item
    table to a single join.
    """
    terms = sellers.select(F.col("id").alias("_seller"), F.col("fee_percentage").alias("_fee"))
    return products.select(
        F.col("id").alias("_product"), F.col("seller_id").alias("_seller"), F.col("price").alias("_price")
    ).join(terms, "_seller", "left")


def price_items(items: DataFrame, products: DataFrame, sellers: DataFrame) -> DataFrame:
    """Give each item row the product's seller and price and the rounded platform fee.

    The item's own stored ``seller_id`` is replaced by the product's. Items
    whose product is unknown keep NULL seller, price and fee.
    """
    terms = product_terms(products, sellers)
    joined = items.join(terms, items["product_id"] == terms["_product"], "left")
    return joined.select(
        "id",
        "order_id",
        "product_id",
        F.col("_seller").alias("seller_id"),
        F.col("_price").alias("price"),
        round_money(F.col("_price") * F.col("_fee")).alias("fee_value"),
        "created_at",
        "updated_at",
    )


def order_subtotals(priced_items: DataFrame) -> DataFrame:
    """Per order: sum of item prices and of the already rounded item fees."""
    return priced_items.groupBy("order_id").agg(
        F.sum("price").cast(MONEY).alias("products_value"),
        F.sum("fee_value").cast(MONEY).alias("fee_value"),
    )


def interest_fee(orders: DataFrame) -> DataFrame:
    """Add ``interest_fee`` = products value x the installment tier rate, rounded per order."""
    n = effective_installments(F.col("installments"))
    return orders.withColumn("interest_fee", round_money(F.col("products_value") * interest_rate(n)))


def order_totals(orders: DataFrame) -> DataFrame:
    """Add ``total_transaction_value``: the buyer pays products, fee and interest."""
    total = F.col("products_value") + F.col("fee_value") + F.col("interest_fee")
    return orders.withColumn("total_transaction_value", total.cast(MONEY))


def price_orders(headers: DataFrame, items: DataFrame, products: DataFrame, sellers: DataFrame) -> DataFrame:
    """Every order row with products value, fees, interest and total from its current items.

    Order rows pass through unchanged (versions and repeats included). The
    order's items are the current version of each item id that names it.
    Amounts add items priced in different currencies, as stored.
    """
    return add_order_money(headers, price_items(latest_version(items), products, sellers))


def add_order_money(headers: DataFrame, priced_items: DataFrame) -> DataFrame:
    """As ``price_orders``, from current items that are priced already, such as the stored bronze ones."""
    subtotals = order_subtotals(priced_items)
    with_money = headers.join(subtotals, headers["id"] == subtotals["order_id"], "left").drop("order_id")
    priced_orders = order_totals(interest_fee(with_money))
    return priced_orders.select(
        "id",
        "user_id",
        "order_date",
        "installments",
        "status_id",
        "payment_option_id",
        "products_value",
        "fee_value",
        "interest_fee",
        "total_transaction_value",
        "created_at",
        "updated_at",
    )


def currency_calendar(headers: DataFrame, currencies: tuple[str, ...] = CURRENCIES) -> DataFrame:
    """Every (date, currency) an exchange-rate table must cover over the order period.

    The period runs from the first to the last order date of all rows. The
    date span is one global min/max; the days come from ``sequence`` on that
    single row, so no data moves beyond the aggregate.
    """
    bounds = headers.agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("date"))
    codes = F.array(*[F.lit(c) for c in currencies])
    return days.select("date", F.explode(codes).alias("currency"))


def missing_exchange_rates(headers: DataFrame, rates: DataFrame) -> DataFrame:
    """Calendar pairs of the order period without an exchange-rate row."""
    calendar = currency_calendar(headers)
    have = rates.select("date", "currency")
    return calendar.join(have, ["date", "currency"], "left_anti")


# DuckDB statements over the raw tables that state what the pricing operators return.
CURRENT_ITEMS_CTE = """
current_items AS (
  SELECT * FROM order_items
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST) = 1
),
product_terms AS (
  SELECT p.id AS product_key, p.seller_id AS seller_key, p.price AS unit_price, s.fee_percentage AS fee_fraction
  FROM products p LEFT JOIN seller_conditions s ON s.id = p.seller_id
),
bronze_order_items AS (
  SELECT i.id, i.order_id, i.product_id, t.seller_key AS seller_id, t.unit_price AS price,
         CAST(ROUND(t.unit_price * t.fee_fraction, 2) AS DECIMAL(18,2)) AS fee_value,
         i.created_at, i.updated_at
  FROM current_items i LEFT JOIN product_terms t ON t.product_key = i.product_id
),
order_subtotals AS (
  SELECT order_id, CAST(SUM(price) AS DECIMAL(18,2)) AS products_value,
         CAST(SUM(fee_value) AS DECIMAL(18,2)) AS fee_value
  FROM bronze_order_items GROUP BY order_id
)"""

INTEREST_RATE_SQL = """CASE WHEN COALESCE(installments, 1) = 1 THEN 0.000
      WHEN COALESCE(installments, 1) <= 3 THEN (COALESCE(installments, 1) - 1) * 0.010
      WHEN COALESCE(installments, 1) <= 6 THEN (COALESCE(installments, 1) - 1) * 0.015
      ELSE (COALESCE(installments, 1) - 1) * 0.020 END"""

PRICE_ORDER_ITEMS_SQL = """
WITH product_terms AS (
  SELECT p.id AS product_key, p.seller_id AS seller_key, p.price AS unit_price, s.fee_percentage AS fee_fraction
  FROM products p LEFT JOIN seller_conditions s ON s.id = p.seller_id
)
SELECT i.id, i.order_id, i.product_id, t.seller_key AS seller_id, t.unit_price AS price,
       CAST(ROUND(t.unit_price * t.fee_fraction, 2) AS DECIMAL(18,2)) AS fee_value, i.created_at, i.updated_at
FROM order_items i LEFT JOIN product_terms t ON t.product_key = i.product_id
"""

PRICE_ORDERS_SQL = f"""
WITH {CURRENT_ITEMS_CTE},
with_money AS (
  SELECT h.*, s.products_value, s.fee_value,
         CAST(ROUND(s.products_value * {INTEREST_RATE_SQL}, 2) AS DECIMAL(18,2)) AS interest_fee
  FROM order_headers h LEFT JOIN order_subtotals s ON s.order_id = h.id
)
SELECT id, user_id, order_date, installments, status_id, payment_option_id, products_value, fee_value,
       interest_fee, CAST(products_value + fee_value + interest_fee AS DECIMAL(18,2)) AS total_transaction_value,
       created_at, updated_at
FROM with_money
"""

CURRENCY_CALENDAR_SQL = """
WITH bounds AS (SELECT MIN(order_date) AS lo, MAX(order_date) AS hi FROM order_headers)
SELECT CAST(d.day AS DATE) AS date, c.currency
FROM bounds, generate_series(bounds.lo, bounds.hi, INTERVAL 1 DAY) AS d(day),
     (VALUES ('USD'), ('EUR'), ('GBP'), ('JPY'), ('AUD'), ('CAD')) AS c(currency)
"""

MISSING_EXCHANGE_RATES_SQL = f"""
WITH calendar AS ({CURRENCY_CALENDAR_SQL})
SELECT c.date, c.currency FROM calendar c
WHERE NOT EXISTS (SELECT 1 FROM exchange_rates r WHERE r.date = c.date AND r.currency = c.currency)
"""
