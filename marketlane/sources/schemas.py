"""Declared schemas of the nine raw marketplace extracts.

Money is decimal(18,2), rates and fee fractions decimal(9,4); audit stamps are
UTC wall-clock times without a zone (TIMESTAMP_NTZ).
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
RATE = T.DecimalType(9, 4)
STAMP = T.TimestampNTZType()


def _audit() -> list[T.StructField]:
    return [T.StructField("created_at", STAMP), T.StructField("updated_at", STAMP)]


RAW_SCHEMAS: dict[str, T.StructType] = {
    "order_status": T.StructType(
        [T.StructField("id", T.LongType()), T.StructField("status_name", T.StringType()), *_audit()]
    ),
    "payment_options": T.StructType(
        [T.StructField("id", T.LongType()), T.StructField("payment_method", T.StringType()), *_audit()]
    ),
    "exchange_rates": T.StructType(
        [
            T.StructField("date", T.DateType()),
            T.StructField("currency", T.StringType()),
            T.StructField("exchange_rate_to_usd", RATE),
        ]
    ),
    "seller_conditions": T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("seller_name", T.StringType()),
            T.StructField("fee_percentage", RATE),
            T.StructField("currency", T.StringType()),
            T.StructField("days_until_liquidation", T.IntegerType()),
            *_audit(),
        ]
    ),
    "products": T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("product_name", T.StringType()),
            T.StructField("category", T.StringType()),
            T.StructField("seller_id", T.LongType()),
            T.StructField("price", MONEY),
            *_audit(),
        ]
    ),
    "buyers": T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("name", T.StringType()),
            T.StructField("email", T.StringType()),
            T.StructField("address", T.StringType()),
            T.StructField("birthdate", T.DateType()),
            *_audit(),
        ]
    ),
    "order_headers": T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("user_id", T.LongType()),
            T.StructField("order_date", T.DateType()),
            T.StructField("installments", T.IntegerType()),
            T.StructField("status_id", T.LongType()),
            T.StructField("payment_option_id", T.LongType()),
            *_audit(),
        ]
    ),
    "order_items": T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("order_id", T.LongType()),
            T.StructField("product_id", T.LongType()),
            T.StructField("seller_id", T.LongType()),
            *_audit(),
        ]
    ),
    "ratings": T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("order_id", T.LongType()),
            T.StructField("order_item_id", T.LongType()),
            T.StructField("rating", T.IntegerType()),
            T.StructField("comment", T.StringType()),
            *_audit(),
            T.StructField("deleted_at", STAMP),
        ]
    ),
}

RAW_TABLES = tuple(RAW_SCHEMAS)


class SchemaMismatch(ValueError):
    """An input's columns or types differ from the declared schema."""


def check_schema(name: str, actual: T.StructType) -> None:
    """Raise ``SchemaMismatch`` unless ``actual`` has exactly the declared columns and types."""
    expected = [(f.name, f.dataType) for f in RAW_SCHEMAS[name].fields]
    found = [(f.name, f.dataType) for f in actual.fields]
    if expected != found:
        missing = [c for c in expected if c not in found]
        extra = [c for c in found if c not in expected]
        raise SchemaMismatch(f"{name}: missing or retyped {missing}, unexpected {extra}")
