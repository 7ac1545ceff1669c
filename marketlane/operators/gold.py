"""Gold model: the seller payout calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlane.functions import MONEY_TOTAL
from marketlane.operators.silver import SALES_LINES_CTE

RECEIVABLES_ORDER = ["seller_name", "date_liquidation"]


def seller_receivables(delivered: DataFrame) -> DataFrame:
    """How much each seller name is owed on each liquidation date, in its own currency.

    Sellers that share a name merge; no fee is deducted. The grouped sum is
    computed partially on every task before the shuffle, so one very large
    seller moves one row per task, not its sales. The result is sorted by
    seller name and date, as the stored table is.
    """
    return (
        delivered.groupBy("seller_name", "date_liquidation")
        .agg(F.sum("products_value").cast(MONEY_TOTAL).alias("amount"))
        .orderBy(F.col("seller_name").asc_nulls_first(), F.col("date_liquidation").asc_nulls_first())
    )


# DuckDB statement over the raw tables that states what the payout calendar returns.
SELLER_RECEIVABLES_SQL = f"""WITH {SALES_LINES_CTE}
SELECT seller_name, date_liquidation, CAST(SUM(products_value) AS DECIMAL(28,2)) AS amount
FROM delivered_lines
GROUP BY seller_name, date_liquidation
ORDER BY seller_name NULLS FIRST, date_liquidation NULLS FIRST"""
