"""A hand-worked marketplace: two sellers, three products, four orders and five items.

The rows are made up for the tests. Every audit stamp is T0 and the only
exchange rate is EUR 1.1000 on 2024-01-31. Expected money, worked by hand:

order 1: Lamp + Book, 3 installments, Delivered -> 150.00 + 12.50 + 3.00 = 165.50
order 2: Mug, no installment count, Delivered    -> 20.00 + 2.00 + 0.00 = 22.00
order 3: Book, 7 installments, Approved          -> 50.00 + 2.50 + 6.00 = 58.50
order 4: Lamp, 2 installments, Sent              -> 100.00 + 10.00 + 1.00 = 111.00
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from marketlane.sources.schemas import RAW_SCHEMAS

T0 = dt.datetime(2024, 3, 1)
T1 = dt.datetime(2024, 3, 5)

STATUS = [(1, "Declined"), (2, "Pending Approval"), (3, "Approved"), (4, "Sent"), (5, "Delivered"), (6, "Refunded")]
PAYMENT = [(1, "Credit Card"), (2, "Debit Card"), (3, "PayPal"), (4, "Bank Transfer"), (5, "Cash on Delivery")]


def golden_rows() -> dict[str, list[tuple]]:
    return {
        "order_status": [(i, n, T0, T0) for i, n in STATUS],
        "payment_options": [(i, n, T0, T0) for i, n in PAYMENT],
        "exchange_rates": [(dt.date(2024, 1, 31), "EUR", D("1.1000"))],
        "seller_conditions": [
            (1, "Acme", D("0.1000"), "USD", 10, T0, T0),
            (2, "Bolt", D("0.0500"), "EUR", 30, T0, T0),
        ],
        "products": [
            (1, "Lamp", "home", 1, D("100.00"), T0, T0),
            (2, "Mug", "kitchen", 1, D("20.00"), T0, T0),
            (3, "Book", "books", 2, D("50.00"), T0, T0),
        ],
        "buyers": [
            (1, "Ann", "ann@example.com", "12 Oak St, Lake Mary, FL 03274", dt.date(1990, 5, 1), T0, T0),
            (2, "Bo", "bo@example.com", "9 Elm Rd, Austin, TX 73301-1234", dt.date(1960, 1, 2), T0, T0),
            (3, "Cy", "cy@example.com", "PSC 1234, Box 5678, APO AE 09012", None, T0, T0),
        ],
        "order_headers": [
            (1, 1, dt.date(2024, 1, 31), 3, 5, 1, T0, T0),
            (2, 1, dt.date(2024, 1, 31), None, 5, 2, T0, T0),
            (3, 2, dt.date(2024, 2, 1), 7, 3, 3, T0, T0),
            (4, 3, dt.date(2024, 2, 1), 2, 4, 4, T0, T0),
        ],
        "order_items": [
            (1, 1, 1, 1, T0, T0),
            (2, 1, 3, 2, T0, T0),
            (3, 2, 2, 1, T0, T0),
            (4, 3, 3, 2, T0, T0),
            (5, 4, 1, 1, T0, T0),
        ],
        "ratings": [
            (1, 1, 1, 5, "great", T0, T0, None),
            (2, 1, 2, 4, "fine", T0, T0, None),
            (3, 3, 4, 9, "made-up score out of range", T0, T0, None),
            (4, 4, 5, 1, "deleted later", T0, T0, T0),
        ],
    }


def write_tables(spark, folder: str, rows: dict[str, list[tuple]]) -> str:
    """Write each table as ``<folder>/<name>.parquet`` with its declared schema."""
    for name, schema in RAW_SCHEMAS.items():
        spark.createDataFrame(rows.get(name, []), schema).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/{name}.parquet"
        )
    return folder
