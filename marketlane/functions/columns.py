"""Column expressions shared by the models.

Every helper returns a native Spark ``Column`` so that the work stays inside
whole-stage code generation; nothing here runs Python per row.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
RATE = "decimal(9,4)"
USD_AMOUNT = "decimal(28,6)"
MONEY_TOTAL = "decimal(28,2)"
USD_TOTAL = "decimal(38,6)"

# Address patterns, ASCII classes, leftmost match: city, two-letter state, five-digit zip at the very end.
CITY_PATTERN = r", ([A-Za-z ]+),"
STATE_PATTERN = r", ([A-Z]{2}) "
ZIPCODE_PATTERN = r" (\d{5})\z"


def round_money(value: Column) -> Column:
    """Round a decimal to cents, halves away from zero, typed as money.

    Spark rounds decimals with HALF_UP, which moves halves away from zero on
    both signs; doubles would round 1.005 differently, so money stays decimal.
    """
    return F.round(value, 2).cast(MONEY)


def latest_of(*stamps: Column) -> Column:
    """The latest of several timestamps, or NULL as soon as any of them is NULL.

    ``greatest`` alone skips NULLs, which would let a row with an unknown
    change time look older than it is.
    """
    all_known = stamps[0].isNotNull()
    for stamp in stamps[1:]:
        all_known = all_known & stamp.isNotNull()
    return F.when(all_known, F.greatest(*stamps))


def effective_installments(installments: Column) -> Column:
    """Installment count with a missing value read as a single payment."""
    return F.coalesce(installments, F.lit(1))


def interest_rate(installments: Column) -> Column:
    """Simple interest rate on the products value for ``n`` installments.

    0 at one installment; (n-1) x 1% up to 3, (n-1) x 1.5% up to 6, else
    (n-1) x 2%. Counts below 1 fall in the first tier and give a negative
    rate, as the business rule is written.
    """
    n = installments
    steps = (n - F.lit(1)).cast("decimal(12,0)")
    return (
        F.when(n == 1, F.lit(Decimal("0.000")))
        .when(n <= 3, steps * F.lit(Decimal("0.010")))
        .when(n <= 6, steps * F.lit(Decimal("0.015")))
        .otherwise(steps * F.lit(Decimal("0.020")))
    )


def _first_group(text: Column, pattern: str) -> Column:
    # regexp_extract yields '' when nothing matches; a missing part must be NULL.
    return F.nullif(F.regexp_extract(text, pattern, 1), F.lit(""))


def address_city(address: Column) -> Column:
    return _first_group(address, CITY_PATTERN)


def address_state(address: Column) -> Column:
    return _first_group(address, STATE_PATTERN)


def address_zipcode(address: Column) -> Column:
    return _first_group(address, ZIPCODE_PATTERN)


def one_line_address(address: Column) -> Column:
    """Join a multi-line address into the comma form the parsers expect."""
    return F.replace(address, F.lit("\n"), F.lit(", "))


def month_start(day: Column) -> Column:
    return F.trunc(day, "month")


def installment_due_date(order_date: Column, installment_number: Column) -> Column:
    """Installment k falls due k-1 calendar months after the order, clipped to month end."""
    return F.add_months(order_date, installment_number - F.lit(1))


def sale_key(order_id: Column, item_id: Column) -> Column:
    """``<order id>_<item id>``; NULL when either id is NULL (unlike concat_ws)."""
    return F.concat(order_id.cast("string"), F.lit("_"), item_id.cast("string"))
