"""Double-entry bookkeeping of sales, installments and payouts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlane.functions import MONEY, MONEY_TOTAL, installment_due_date, month_start, round_money
from marketlane.operators.analytics import (
    COUNTED_SQL,
    COUNTED_STATUSES,
    INSTALLMENT_ROWS_CTE,
    counted,
    spread_before_fan_out,
)

RECEIVABLE, PAYABLE, FEES, CASH = "buyer_receivable", "seller_payable", "fee_income", "cash"


def journal(lines: DataFrame, statuses: Sequence[str] = COUNTED_STATUSES) -> DataFrame:
    """One row per entry: (unique_id, date, currency, debited, credited, amount).

    A sale owes its price to the seller and its fee to the marketplace on the
    order date. Each installment turns the buyer's debt into cash, and the payout
    settles what the seller is owed. Entries without a date or an amount are
    left out; zero and negative amounts are posted as they are.
    """
    sales = spread_before_fan_out(counted(lines, statuses), "unique_id")
    n = F.greatest(F.coalesce("installments", F.lit(0)), F.lit(0))
    total = F.col("products_value") + F.col("item_fee_value")
    regular = round_money(F.try_divide(total, n.cast("decimal(10,0)")))
    last = total - regular * (n - 1).cast("decimal(10,0)")
    # Entries 1..n are the installments; the three before them are the sale, its fee and the payout.
    entries = sales.select(
        "*", n.alias("n"), regular.alias("regular"), last.alias("last"), F.explode(F.sequence(F.lit(-2), n)).alias("entry")
    )
    entry = F.col("entry")

    def by_entry(sale, fee, payout, installment):
        return F.when(entry == -2, sale).when(entry == -1, fee).when(entry == 0, payout).otherwise(installment)

    ordered, price = F.col("order_date"), F.col("products_value").cast(MONEY)
    part = F.when(entry == F.col("n"), F.col("last")).otherwise(F.col("regular")).cast(MONEY)
    return entries.select(
        "unique_id",
        by_entry(ordered, ordered, F.col("date_liquidation"), installment_due_date(ordered, entry)).alias("date"),
        "currency",
        by_entry(*map(F.lit, (RECEIVABLE, RECEIVABLE, PAYABLE, CASH))).alias("debited"),
        by_entry(*map(F.lit, (PAYABLE, FEES, CASH, RECEIVABLE))).alias("credited"),
        by_entry(price, F.col("item_fee_value").cast(MONEY), price, part).alias("amount"),
    ).where("date IS NOT NULL AND amount IS NOT NULL")


def trial_balance(entries: DataFrame) -> DataFrame:
    """Debits, credits and closing balance of each account per month and currency.

    Entries are summed per month and pair of accounts before each sum is posted
    to both of them. Fails if a month's debits and credits differ.
    """
    month = month_start(F.col("date")).alias("month")
    sums = entries.groupBy(month, "currency", "debited", "credited").agg(F.sum("amount").cast(MONEY_TOTAL).alias("amount"))
    none = F.lit(0).cast(MONEY_TOTAL)
    sides = F.array(
        F.struct(F.col("debited").alias("account"), F.col("amount").alias("debit"), none.alias("credit")),
        F.struct(F.col("credited").alias("account"), none.alias("debit"), F.col("amount").alias("credit")),
    )
    posted = sums.select("month", "currency", F.inline(sides)).groupBy("month", "currency", "account")
    monthly = posted.agg(*[F.sum(side).cast(MONEY_TOTAL).alias(side) for side in ("debit", "credit")])
    books = Window.partitionBy("month", "currency")
    so_far = Window.partitionBy("currency", "account").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    even = F.sum("debit").over(books) == F.sum("credit").over(books)
    return monthly.withColumn("even", even).select(
        "month",
        "currency",
        "account",
        F.when(F.col("even"), F.col("debit")).otherwise(F.raise_error(F.lit("debits and credits differ"))).alias("debit"),
        "credit",
        F.sum(F.col("debit") - F.col("credit")).over(so_far).cast(MONEY_TOTAL).alias("balance"),
    )


# DuckDB statement over the raw tables that states the trial balance.
MONTHLY_TRIAL_BALANCE_SQL = f"""WITH {INSTALLMENT_ROWS_CTE},
sold AS (SELECT * FROM sales_lines WHERE {COUNTED_SQL}),
posted AS (
  SELECT order_date AS date, currency, unnest(['{RECEIVABLE}', '{PAYABLE}']) AS account,
         unnest([products_value, 0]) AS debit, unnest([0, products_value]) AS credit
  FROM sold WHERE products_value IS NOT NULL
  UNION ALL
  SELECT order_date, currency, unnest(['{RECEIVABLE}', '{FEES}']), unnest([item_fee_value, 0]), unnest([0, item_fee_value])
  FROM sold WHERE item_fee_value IS NOT NULL
  UNION ALL
  SELECT date_liquidation, currency, unnest(['{PAYABLE}', '{CASH}']), unnest([products_value, 0]), unnest([0, products_value])
  FROM sold WHERE products_value IS NOT NULL
  UNION ALL
  SELECT due, currency, unnest(['{CASH}', '{RECEIVABLE}']), unnest([installment_value, 0]), unnest([0, installment_value])
  FROM installment_rows WHERE installment_value IS NOT NULL
),
monthly AS (
  SELECT CAST(date_trunc('month', date) AS DATE) AS month, currency, account, sum(debit) AS debit, sum(credit) AS credit
  FROM posted WHERE date IS NOT NULL GROUP BY ALL
)
SELECT month, currency, account, CAST(debit AS DECIMAL(28,2)) AS debit, CAST(credit AS DECIMAL(28,2)) AS credit,
       CAST(sum(debit - credit) OVER (PARTITION BY currency, account ORDER BY month) AS DECIMAL(28,2)) AS balance
FROM monthly"""
