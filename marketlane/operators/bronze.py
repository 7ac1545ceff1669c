"""Bronze models: the current version of each raw row, labelled and priced."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlane.functions import (
    address_city,
    address_state,
    address_zipcode,
    effective_installments,
    one_line_address,
)
from marketlane.operators.pricing import CURRENT_ITEMS_CTE, INTEREST_RATE_SQL, add_order_money, price_items
from marketlane.operators.versions import latest_version

BRONZE_ORDERS_COLUMNS = [
    "id",
    "user_id",
    "order_date",
    "installments",
    "status_id",
    "status",
    "payment_option_id",
    "payment_method",
    "products_value",
    "fee_value",
    "interest_fee",
    "total_transaction_value",
    "created_at",
    "updated_at",
]


def label_orders(orders: DataFrame, status: DataFrame, payment_options: DataFrame) -> DataFrame:
    """Add ``status`` and ``payment_method`` labels; unknown or NULL ids keep the row with NULL."""
    status_labels = status.select(F.col("id").alias("status_id"), F.col("status_name").alias("status"))
    payment_labels = payment_options.select(F.col("id").alias("payment_option_id"), "payment_method")
    return orders.join(status_labels, "status_id", "left").join(
        payment_labels, "payment_option_id", "left"
    )


def bronze_orders(
    headers: DataFrame,
    status: DataFrame,
    payment_options: DataFrame,
    items: DataFrame,
    products: DataFrame,
    sellers: DataFrame,
) -> DataFrame:
    """Current order versions with labels, default installments and priced money."""
    return bronze_orders_of_items(headers, status, payment_options, bronze_order_items(items, products, sellers))


def bronze_orders_of_items(
    headers: DataFrame, status: DataFrame, payment_options: DataFrame, bronze_items: DataFrame
) -> DataFrame:
    """``bronze_orders`` from a bronze items table, so that stored items are not looked up and priced again."""
    labelled = label_orders(add_order_money(latest_version(headers), bronze_items), status, payment_options)
    return labelled.withColumn("installments", effective_installments(F.col("installments"))).select(
        *BRONZE_ORDERS_COLUMNS
    )


def bronze_order_items(items: DataFrame, products: DataFrame, sellers: DataFrame) -> DataFrame:
    """One current, priced row per item id; items of unknown orders or products stay."""
    return price_items(latest_version(items), products, sellers)


def bronze_products(products: DataFrame) -> DataFrame:
    """The catalogue as stored."""
    return products.select("id", "product_name", "category", "seller_id", "price", "created_at", "updated_at")


def bronze_seller_conditions(sellers: DataFrame) -> DataFrame:
    """Seller terms as stored: names and currency codes are not cleaned."""
    return sellers.select(
        "id",
        "seller_name",
        "fee_percentage",
        "currency",
        "days_until_liquidation",
        "created_at",
        "updated_at",
    )


def bronze_ratings(ratings: DataFrame) -> DataFrame:
    """Current version of each rating id; soft-deleted ratings stay with their ``deleted_at``."""
    return latest_version(ratings).select(
        "id", "order_id", "order_item_id", "rating", "comment", "created_at", "updated_at", "deleted_at"
    )


def bronze_users(buyers: DataFrame) -> DataFrame:
    """Buyers with city, state and zip code read from the one-line address."""
    address = one_line_address(F.col("address"))
    return buyers.withColumn("address", address).select(
        "id",
        "name",
        "email",
        "address",
        address_city(F.col("address")).alias("city"),
        address_state(F.col("address")).alias("state"),
        address_zipcode(F.col("address")).alias("zipcode"),
        "birthdate",
        "created_at",
        "updated_at",
    )


# DuckDB statements over the raw tables that state what the bronze models return.
BRONZE_ORDERS_CTE = f"""{CURRENT_ITEMS_CTE},
current_orders AS (
  SELECT * FROM order_headers
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST) = 1
),
orders_money AS (
  SELECT o.*, s.products_value, s.fee_value,
         CAST(ROUND(s.products_value * {INTEREST_RATE_SQL}, 2) AS DECIMAL(18,2)) AS interest_fee
  FROM current_orders o LEFT JOIN order_subtotals s ON s.order_id = o.id
),
bronze_orders AS (
  SELECT m.id, m.user_id, m.order_date, COALESCE(m.installments, 1) AS installments, m.status_id,
         os.status_name AS status, m.payment_option_id, po.payment_method, m.products_value, m.fee_value,
         m.interest_fee, CAST(m.products_value + m.fee_value + m.interest_fee AS DECIMAL(18,2))
           AS total_transaction_value,
         m.created_at, m.updated_at
  FROM orders_money m
  LEFT JOIN order_status os ON os.id = m.status_id
  LEFT JOIN payment_options po ON po.id = m.payment_option_id
)"""

BRONZE_ORDERS_SQL = f"WITH {BRONZE_ORDERS_CTE} SELECT * FROM bronze_orders"

BRONZE_ORDER_ITEMS_SQL = f"WITH {CURRENT_ITEMS_CTE} SELECT * FROM bronze_order_items"

BRONZE_PRODUCTS_SQL = """
SELECT id, product_name, category, seller_id, price, created_at, updated_at FROM products
"""

BRONZE_SELLER_CONDITIONS_SQL = """
SELECT id, seller_name, fee_percentage, currency, days_until_liquidation, created_at, updated_at
FROM seller_conditions
"""

BRONZE_RATINGS_SQL = """
SELECT id, order_id, order_item_id, rating, comment, created_at, updated_at, deleted_at FROM ratings
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST) = 1
"""

BRONZE_USERS_CTE = r"""
one_line AS (SELECT *, replace(address, chr(10), ', ') AS flat FROM buyers),
bronze_users AS (
  SELECT id, name, email, flat AS address,
         NULLIF(regexp_extract(flat, ', ([A-Za-z ]+),', 1), '') AS city,
         NULLIF(regexp_extract(flat, ', ([A-Z]{2}) ', 1), '') AS state,
         NULLIF(regexp_extract(flat, ' (\d{5})\z', 1), '') AS zipcode,
         birthdate, created_at, updated_at
  FROM one_line
)"""

BRONZE_USERS_SQL = f"WITH {BRONZE_USERS_CTE} SELECT * FROM bronze_users"
