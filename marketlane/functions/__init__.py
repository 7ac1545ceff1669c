"""Reusable Column expressions: money rounding, interest tiers, address parsing, dates."""

from marketlane.functions.columns import (
    CITY_PATTERN,
    MONEY,
    MONEY_TOTAL,
    RATE,
    STATE_PATTERN,
    USD_AMOUNT,
    USD_TOTAL,
    ZIPCODE_PATTERN,
    address_city,
    address_state,
    address_zipcode,
    effective_installments,
    installment_due_date,
    interest_rate,
    latest_of,
    month_start,
    one_line_address,
    round_money,
    sale_key,
)

__all__ = [
    "CITY_PATTERN",
    "MONEY",
    "MONEY_TOTAL",
    "RATE",
    "STATE_PATTERN",
    "USD_AMOUNT",
    "USD_TOTAL",
    "ZIPCODE_PATTERN",
    "address_city",
    "address_state",
    "address_zipcode",
    "effective_installments",
    "installment_due_date",
    "interest_rate",
    "latest_of",
    "month_start",
    "one_line_address",
    "round_money",
    "sale_key",
]
