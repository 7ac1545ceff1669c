"""Business analyses over the silver sales and bronze orders.

Shared rules: orders and sales count when their status is in ``statuses``
(default Approved and Delivered; a NULL status never counts); dates such as
``as_of`` are parameters, never the clock. Order-level amounts add items in
different currencies as stored; seller and product comparisons use US dollars.
Products and sellers are told apart by id, since names are not keys.

Every per-entity step aggregates before it moves data (partial aggregation
on each task), so a very hot product, seller or buyer sends one row per task
through the shuffle, not its sales.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlane.functions import (
    MONEY_TOTAL,
    round_money,
    USD_TOTAL,
    installment_due_date,
    month_start,
)
from marketlane.operators.ranking import competition_rank, small_rank
from marketlane.operators.bronze import BRONZE_USERS_CTE
from marketlane.operators.silver import (
    CASH_IN_STATUSES,
    SALES_LINES_CTE,
    cash_in_only,
    delivered_only,
    split_installments,
)

COUNTED_STATUSES = ("Approved", "Delivered")
DEFAULT_AS_OF = dt.date(2025, 12, 31)


def _date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def counted(df: DataFrame, statuses: Sequence[str] = COUNTED_STATUSES) -> DataFrame:
    """Rows whose status is one of ``statuses``; NULL statuses never count."""
    return df.where(F.col("status").isin(*statuses))


# -- revenue ------------------------------------------------------------------


def revenue_trend(
    orders: DataFrame, as_of=DEFAULT_AS_OF, statuses: Sequence[str] = COUNTED_STATUSES
) -> DataFrame:
    """Order revenue over the trailing year by month, by quarter and in total, with period-on-period change.

    Orders are aggregated once per month (at most 13 rows); each monthly row
    is then fanned out to its month, its quarter and the total, so the order
    pipeline runs once and the roll-up touches only those few rows.
    """
    end = F.lit(_date(as_of))
    start = F.date_add(F.add_months(end, -12), 1)  # first day of the window
    window_orders = counted(orders, statuses).where((F.col("order_date") >= start) & (F.col("order_date") <= end))
    monthly = window_orders.groupBy(month_start(F.col("order_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_transaction_value").alias("revenue")
    )
    # A literal placeholder row guarantees the total row even for an empty
    # window; it only fans out to the total grain and adds nothing to sums.
    placeholder = monthly.sparkSession.range(1).select(
        F.lit(None).cast("date").alias("month"),
        F.lit(None).cast("bigint").alias("orders"),
        F.lit(None).cast(monthly.schema["revenue"].dataType).alias("revenue"),
    )
    grains = F.array(
        F.struct(F.lit("month").alias("grain"), F.greatest(F.col("month"), start).alias("period_start")),
        F.struct(F.lit("quarter").alias("grain"), F.greatest(F.trunc("month", "quarter"), start).alias("period_start")),
        F.struct(F.lit("total").alias("grain"), start.alias("period_start")),
    )
    fanned = monthly.unionByName(placeholder).select("month", "orders", "revenue", F.explode(grains).alias("g"))
    periods = (
        fanned.where(F.col("month").isNotNull() | (F.col("g.grain") == "total"))
        .groupBy("g.grain", "g.period_start")
        .agg(F.sum("orders").alias("orders"), F.sum("revenue").cast(MONEY_TOTAL).alias("revenue"))
    )
    # One row per period of one grain: a window over at most a few dozen rows.
    # A period without orders has no row, and the one after it has nothing to compare with.
    in_turn = Window.partitionBy("grain").orderBy("period_start")
    monthly_grain = F.col("grain") == "month"
    begins = F.when(monthly_grain, F.trunc("period_start", "month")).otherwise(F.trunc("period_start", "quarter"))
    follows = F.lag(begins).over(in_turn) == F.add_months(begins, F.when(monthly_grain, -1).otherwise(-3))
    previous = F.when(follows, F.lag("revenue").over(in_turn))
    with_prev = periods.withColumn("_previous", F.when(F.col("grain") != "total", previous))
    change = (F.col("revenue") - F.col("_previous")).cast(MONEY_TOTAL)
    return with_prev.select(
        "grain",
        "period_start",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        "revenue",
        change.alias("change"),
        F.when(F.col("_previous") != 0, change.cast("double") / F.col("_previous").cast("double")).alias(
            "change_pct"
        ),
    )


def installment_distribution(orders: DataFrame, statuses: Sequence[str] = COUNTED_STATUSES) -> DataFrame:
    """Orders, share of orders and interest income per installment count."""
    per_count = counted(orders, statuses).groupBy("installments").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("interest_fee").cast(MONEY_TOTAL).alias("interest_total"),
        F.avg(F.col("interest_fee").cast("double")).alias("interest_avg"),
    )
    # One row per distinct installment count: a bounded window.
    everything = F.sum("orders").over(Window.partitionBy(F.lit(1)))
    return per_count.select(
        "installments",
        "orders",
        (F.col("orders") / everything).cast("double").alias("share"),
        "interest_total",
        "interest_avg",
    )


def order_status_mix(orders: DataFrame) -> DataFrame:
    """Monthly count and share of orders per status label (NULL its own group)."""
    per_status = orders.groupBy(month_start(F.col("order_date")).alias("order_month"), "status").agg(
        F.count(F.lit(1)).alias("orders")
    )
    month_total = F.sum("orders").over(Window.partitionBy("order_month"))
    return per_status.select(
        "order_month", "status", "orders", (F.col("orders") / month_total).cast("double").alias("share")
    )


# -- buyers -------------------------------------------------------------------


def repeat_purchase_rate(orders: DataFrame, statuses: Sequence[str] = COUNTED_STATUSES) -> DataFrame:
    """Share of buyers with two or more counted orders, per calendar year and overall (year NULL).

    Each order is counted once under its year and once under the overall
    period, so one aggregation by (period, buyer) serves both.
    """
    periods = F.array(F.year("order_date").cast("int"), F.lit(None).cast("int"))
    per_buyer = (
        counted(orders, statuses)
        .where(F.col("user_id").isNotNull())
        .select("user_id", F.explode(periods).alias("year"))
        .groupBy("year", "user_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_buyer.groupBy("year").agg(
        F.count(F.lit(1)).alias("buyers"), F.count_if(F.col("n") >= 2).alias("repeat_buyers")
    ).select(
        "year",
        "buyers",
        "repeat_buyers",
        (F.col("repeat_buyers") / F.col("buyers")).cast("double").alias("rate"),
    )


def buyer_cohort_retention(orders: DataFrame, statuses: Sequence[str] = COUNTED_STATUSES) -> DataFrame:
    """Monthly buyer cohorts: of the buyers whose first counted order fell in a month, how many ordered k months later.

    Orders are first reduced to distinct (buyer, order month) pairs with
    partial aggregation, so even the busiest buyer holds at most one row per
    month; the first month per buyer is then a window over those few rows,
    and the cohort sizes a window over the small (cohort, offset) result.
    """
    pairs = (
        counted(orders, statuses)
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id", month_start(F.col("order_date")).alias("month"))
        .agg(F.count(F.lit(1)).alias("_orders"))
    )
    with_cohort = pairs.withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
    per_offset = with_cohort.groupBy(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since_first")
    ).agg(F.count(F.lit(1)).alias("buyers"))
    cohort_size = F.max(F.when(F.col("months_since_first") == 0, F.col("buyers"))).over(
        Window.partitionBy("cohort_month")
    )
    return per_offset.withColumn("cohort_buyers", cohort_size).select(
        "cohort_month",
        "months_since_first",
        "buyers",
        "cohort_buyers",
        (F.col("buyers") / F.col("cohort_buyers")).cast("double").alias("retention"),
    )


def _age_band(birthdate: F.Column, as_of: dt.date) -> F.Column:
    on = F.lit(as_of)
    birthday_pending = (F.month(on) < F.month(birthdate)) | (
        (F.month(on) == F.month(birthdate)) & (F.dayofmonth(on) < F.dayofmonth(birthdate))
    )
    age = F.year(on) - F.year(birthdate) - F.when(birthday_pending, 1).otherwise(0)
    return (
        F.when(birthdate.isNull() | (age < 18), "unknown")
        .when(age <= 24, "18-24")
        .when(age <= 34, "25-34")
        .when(age <= 44, "35-44")
        .when(age <= 54, "45-54")
        .when(age <= 64, "55-64")
        .otherwise("65+")
    )


def _frequency_band(n: F.Column) -> F.Column:
    return F.when(n == 1, "1").when(n <= 3, "2-3").when(n <= 9, "4-9").otherwise("10+")


def order_value_by_segment(
    orders: DataFrame,
    users: DataFrame,
    as_of=DEFAULT_AS_OF,
    statuses: Sequence[str] = COUNTED_STATUSES,
) -> DataFrame:
    """Average order value by buyer age band, state and purchase-frequency band.

    Orders are first reduced to one row per buyer (count, sum and count of
    known totals), which is then joined to the buyer table one-to-one; the
    three segmentations come from a single pass over that per-buyer table.
    """
    per_buyer = (
        counted(orders, statuses)
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("total_transaction_value").alias("value_sum"),
            F.count("total_transaction_value").alias("value_n"),
        )
    )
    buyers = per_buyer.join(users.select(F.col("id").alias("user_id"), "birthdate", "state"), "user_id", "inner")
    segments = F.array(
        F.struct(F.lit("age_band").alias("segment_type"), _age_band(F.col("birthdate"), _date(as_of)).alias("segment")),
        F.struct(F.lit("state").alias("segment_type"), F.coalesce("state", F.lit("unknown")).alias("segment")),
        F.struct(F.lit("frequency").alias("segment_type"), _frequency_band(F.col("n")).alias("segment")),
    )
    exploded = buyers.select("n", "value_sum", "value_n", F.explode(segments).alias("s"))
    return exploded.groupBy("s.segment_type", "s.segment").agg(
        F.sum("n").alias("orders"),
        F.try_divide(F.sum("value_sum").cast("double"), F.sum("value_n").cast("double")).alias("avg_order_value"),
    ).select("segment_type", "segment", F.col("orders").cast("bigint"), "avg_order_value")


# -- products and sellers ------------------------------------------------------


def top_products(lines_usd: DataFrame, k: int = 10, statuses: Sequence[str] = COUNTED_STATUSES) -> DataFrame:
    """Products ranked by units and by US-dollar revenue; those ranked within ``k`` on either."""
    per_product = counted(lines_usd, statuses).groupBy("product_id", "product_name").agg(
        F.count(F.lit(1)).alias("units"), F.sum("products_value_usd").cast(USD_TOTAL).alias("revenue_usd")
    )
    # Two rank passes read the per-product table several times; compute it once.
    per_product = per_product.checkpoint()
    ranked = competition_rank(competition_rank(per_product, "units", "rank_units"), "revenue_usd", "rank_revenue")
    return ranked.where((F.col("rank_units") <= k) | (F.col("rank_revenue") <= k)).select(
        "product_id", "product_name", "units", "revenue_usd", "rank_units", "rank_revenue"
    )


def top_sellers(lines_usd: DataFrame, k: int = 10, statuses: Sequence[str] = COUNTED_STATUSES) -> DataFrame:
    """Sellers (by id) ranked by US-dollar sales and by distinct delivered orders."""
    # Two levels in one pipeline: (seller, order) first, which also spreads a
    # very large seller over many tasks, then per seller.
    per_order = counted(lines_usd, statuses).groupBy("seller_id", "seller_name", "id").agg(
        F.sum("products_value_usd").alias("_usd"),
        F.max((F.col("status") == "Delivered").cast("int")).alias("_delivered"),
    )
    per_seller = per_order.groupBy("seller_id", "seller_name").agg(
        F.sum("_usd").cast(USD_TOTAL).alias("sales_usd"),
        F.count_if(F.col("_delivered") == 1).cast("bigint").alias("delivered_orders"),
    )
    # Two rank passes read the per-seller table several times; compute it once.
    per_seller = per_seller.checkpoint()
    ranked = competition_rank(competition_rank(per_seller, "sales_usd", "rank_sales"), "delivered_orders", "rank_orders")
    return ranked.where((F.col("rank_sales") <= k) | (F.col("rank_orders") <= k)).select(
        "seller_id", "seller_name", "sales_usd", "delivered_orders", "rank_sales", "rank_orders"
    )


def seller_receivables_by_id(lines_usd: DataFrame) -> DataFrame:
    """Payout calendar per seller id, in the seller's currency and in US dollars."""
    return (
        delivered_only(lines_usd)
        .groupBy("seller_id", "date_liquidation", "seller_name", "currency")
        .agg(
            F.count(F.lit(1)).alias("sales"),
            F.sum("products_value").cast(MONEY_TOTAL).alias("amount"),
            F.sum("products_value_usd").cast(USD_TOTAL).alias("amount_usd"),
            F.count_if(F.col("products_value_usd").isNull()).alias("unconverted"),
        )
        .select("seller_id", "date_liquidation", "seller_name", "currency", "sales", "amount", "amount_usd", "unconverted")
    )


def outstanding_payables(lines: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """What each seller is still owed after ``as_of`` from delivered sales not yet liquidated."""
    due = delivered_only(lines).where(F.col("date_liquidation") > F.lit(_date(as_of)))
    return due.groupBy("seller_id", "currency").agg(
        F.count(F.lit(1)).alias("sales"),
        F.sum("products_value").cast(MONEY_TOTAL).alias("amount_due"),
        F.min("date_liquidation").alias("next_date"),
        F.max("date_liquidation").alias("last_date"),
    )


def payables_fx_exposure(lines: DataFrame, rates: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Payouts still owed after ``as_of`` per seller currency, valued at the latest rate on or before it.

    Delivered sales with a payout date after ``as_of`` are summed per stored
    currency code (one row per code, a small set); 'USD' is taken at 1, any
    other code at its latest known rate, and a code without one stays
    unvalued. The per-currency rate table is broadcast after a row-count check.
    """
    due = delivered_only(lines).where(F.col("date_liquidation") > F.lit(_date(as_of)))
    per_currency = due.groupBy("currency").agg(
        F.count(F.lit(1)).alias("sales"),
        F.sum("products_value").cast(MONEY_TOTAL).alias("amount_due"),
        F.min("date_liquidation").alias("next_date"),
        F.max("date_liquidation").alias("last_date"),
    )
    latest = base_rates(rates, as_of).withColumnRenamed("base_rate", "rate_to_usd")
    valued = per_currency.join(latest, "currency", "left")
    rate = F.when(F.col("currency") == "USD", F.lit(1).cast("decimal(9,4)")).otherwise(F.col("rate_to_usd"))
    return valued.select(
        "currency",
        "sales",
        "amount_due",
        rate.alias("rate_to_usd"),
        (F.col("amount_due") * rate).cast(USD_TOTAL).alias("amount_due_usd"),
        "next_date",
        "last_date",
    )


def seller_terms_correlation(
    lines_usd: DataFrame,
    sellers: DataFrame,
    ratings: DataFrame,
    statuses: Sequence[str] = COUNTED_STATUSES,
) -> DataFrame:
    """Pearson correlation across sellers of fee and payout delay with sales, units and mean rating.

    Correlation is covariance over the product of standard deviations, with
    ``try_divide`` so that a constant column gives NULL instead of an error.
    """
    # Ratings are reduced to one row per item first, so joining them to the
    # sales keeps one row per sale and the sales pipeline is read once.
    live = ratings.where(F.col("deleted_at").isNull() & F.col("rating").between(1, 5))
    per_item = live.groupBy(F.col("order_item_id").alias("item_id")).agg(
        F.sum(F.col("rating").cast("double")).alias("_rating_sum"), F.count(F.lit(1)).alias("_rating_n")
    )
    per_seller = (
        counted(lines_usd, statuses)
        .join(per_item, "item_id", "left")
        .groupBy("seller_id")
        .agg(
            F.sum("products_value_usd").cast("double").alias("sales_usd"),
            F.count(F.lit(1)).cast("double").alias("units"),
            F.try_divide(F.sum("_rating_sum"), F.sum("_rating_n").cast("double")).alias("mean_rating"),
        )
    )
    terms = sellers.select(
        F.col("id").alias("seller_id"),
        F.col("fee_percentage").cast("double").alias("fee_percentage"),
        F.col("days_until_liquidation").cast("double").alias("days_until_liquidation"),
    )
    table = per_seller.join(terms, "seller_id", "left")
    pairs = [(t, m) for t in ("fee_percentage", "days_until_liquidation") for m in ("sales_usd", "units", "mean_rating")]
    aggs = []
    for i, (term, metric) in enumerate(pairs):
        both = F.col(term).isNotNull() & F.col(metric).isNotNull()
        x, y = F.when(both, F.col(term)), F.when(both, F.col(metric))
        aggs += [
            F.count(x).alias(f"n{i}"),
            F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y)).alias(f"r{i}"),
        ]
    one_row = table.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(term).alias("term"),
                F.lit(metric).alias("metric"),
                F.col(f"n{i}").alias("n"),
                F.col(f"r{i}").alias("correlation"),
            )
            for i, (term, metric) in enumerate(pairs)
        ]
    )
    return one_row.select(F.explode(rows).alias("p")).select(
        "p.term",
        "p.metric",
        F.col("p.n").cast("bigint").alias("n"),
        F.when(F.col("p.n") >= 2, F.col("p.correlation")).cast("double").alias("correlation"),
    )


# -- currencies ---------------------------------------------------------------


def currency_mix(lines_usd: DataFrame, statuses: Sequence[str] = COUNTED_STATUSES) -> DataFrame:
    """US-dollar sales, share and rank per seller currency code, with unconverted line counts.

    The result has one row per stored currency code, a small bounded set, so
    share and rank use plain windows over it.
    """
    per_currency = counted(lines_usd, statuses).groupBy("currency").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("products_value_usd").cast(USD_TOTAL).alias("usd_sales"),
        F.count_if(F.col("products_value_usd").isNull()).alias("unconverted"),
    )
    everything = F.sum("usd_sales").over(Window.partitionBy(F.lit(1)))
    shared = per_currency.withColumn(
        "share", F.try_divide(F.col("usd_sales").cast("double"), everything.cast("double"))
    )
    return small_rank(shared, "usd_sales", "rank").select("currency", "lines", "usd_sales", "share", "rank", "unconverted")


def monthly_fee_revenue(lines_usd: DataFrame, statuses: Sequence[str] = COUNTED_STATUSES) -> DataFrame:
    """Platform fee per order month and seller currency, in that currency and in US dollars."""
    return (
        counted(lines_usd, statuses)
        .groupBy(month_start(F.col("order_date")).alias("order_month"), "currency")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("item_fee_value").cast(MONEY_TOTAL).alias("fee"),
            F.sum("item_fee_value_usd").cast(USD_TOTAL).alias("fee_usd"),
            F.coalesce(
                F.sum(F.when(F.col("item_fee_value_usd").isNull(), F.col("item_fee_value"))),
                F.lit(0),
            )
            .cast(MONEY_TOTAL)
            .alias("unconverted_fee"),
        )
    )


def usd_conversion_gaps(lines_usd: DataFrame) -> DataFrame:
    """Sales without a US-dollar value, by stored currency code and order month."""
    return (
        lines_usd.where(F.col("products_value_usd").isNull())
        .groupBy("currency", month_start(F.col("order_date")).alias("order_month"))
        .agg(
            F.count(F.lit(1)).alias("sales"),
            F.sum("products_value").cast(MONEY_TOTAL).alias("products_value"),
            F.count_distinct("order_date").alias("missing_dates"),
        )
    )


def base_rates(rates: DataFrame, base_date) -> DataFrame:
    """Per currency, the rate on ``base_date`` or on the latest earlier date that has one."""
    return (
        rates.where(F.col("date") <= F.lit(_date(base_date)))
        .groupBy("currency")
        .agg(F.max_by("exchange_rate_to_usd", "date").alias("base_rate"))
    )


def fx_impact(
    lines_usd: DataFrame,
    rates: DataFrame,
    base_date=dt.date(2023, 1, 2),
    statuses: Sequence[str] = COUNTED_STATUSES,
) -> DataFrame:
    """Actual US-dollar sales and fees against the same at a fixed base-date rate, per currency and month."""
    lines = counted(lines_usd, statuses).where(F.col("currency") != "USD")
    base = base_rates(rates, base_date)
    valued = lines.join(base, "currency", "left").select(
        "currency",
        month_start(F.col("order_date")).alias("order_month"),
        (F.col("products_value_usd") + F.col("item_fee_value_usd")).alias("actual_usd"),
        ((F.col("products_value") + F.col("item_fee_value")) * F.col("base_rate")).alias("base_usd"),
    ).where(F.col("actual_usd").isNotNull() & F.col("base_usd").isNotNull())
    per_month = valued.groupBy("currency", "order_month").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("actual_usd").cast(USD_TOTAL).alias("actual_usd"),
        F.sum("base_usd").cast(USD_TOTAL).alias("base_usd"),
    )
    spread = rates.groupBy("currency", month_start(F.col("date")).alias("order_month")).agg(
        F.stddev_samp(F.col("exchange_rate_to_usd").cast("double")).alias("rate_stddev")
    )
    return per_month.join(spread, ["currency", "order_month"], "left").select(
        "currency",
        "order_month",
        "lines",
        "actual_usd",
        "base_usd",
        (F.col("actual_usd") - F.col("base_usd")).cast(USD_TOTAL).alias("impact_usd"),
        "rate_stddev",
    )


# -- cash flow ----------------------------------------------------------------


def _cents(value: F.Column) -> F.Column:
    """A money amount as a whole number of cents (exact for two-place decimals)."""
    return (value * F.lit(100)).cast("long")


def _from_cents(cents: F.Column) -> F.Column:
    return (cents.cast("decimal(28,0)") / F.lit(100)).cast(MONEY_TOTAL)


CASH_COLUMNS = [
    "status",
    "currency",
    "order_date",
    "date_liquidation",
    "installments",
    "products_value",
    "item_fee_value",
]


def spread_before_fan_out(sales: DataFrame, *extra: str) -> DataFrame:
    """Spread the few columns a fan-out needs over the configured shuffle width.

    Each sale becomes several cash events (and several scenarios); adaptive
    execution sizes partitions before that growth, so a small pre-fan-out
    input can end up in very few tasks. A round-robin spread over
    ``max(cores, spark.sql.shuffle.partitions)`` partitions, on the projected
    columns only, keeps every core busy and follows the cluster's own
    sizing of shuffle partitions.
    """
    spark = sales.sparkSession
    width = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return sales.select(*extra, *CASH_COLUMNS).repartition(width)


def _cash_events(sales: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Dated cash movements of ``sales`` in one pass, in cents: installments in, the seller payout out.

    Each sale explodes into positions 0..n: position 0 is the payout to the
    seller, positions 1..n its installments, split once per sale exactly as
    ``split_installments`` does and carried as whole cents, so the
    per-event work and the daily sums are long arithmetic in generated code. The sales pipeline is read once,
    with no union of two branches. A sale whose status is known and outside
    the cash-in statuses has only its payout.
    """
    n = F.coalesce(F.col("installments"), F.lit(0))
    total = F.col("products_value") + F.col("item_fee_value")
    regular_money = round_money(F.try_divide(total, n.cast("decimal(10,0)")))
    regular = _cents(regular_money)
    last = _cents(total - regular_money * (n - F.lit(1)).cast("decimal(10,0)"))
    collects = ~F.coalesce(~F.col("status").isin(*CASH_IN_STATUSES), F.lit(False)) & (n >= 1)
    positions = F.sequence(F.lit(0), F.when(collects, n).otherwise(F.lit(0)))
    exploded = sales.select(
        *keys,
        "currency",
        "order_date",
        "date_liquidation",
        _cents(F.col("products_value")).alias("_payout"),
        n.alias("_n"),
        regular.alias("_regular"),
        last.alias("_last"),
        F.explode(positions).alias("_k"),
    )
    k = F.col("_k")
    events = exploded.select(
        *keys,
        "currency",
        F.when(k == 0, F.col("date_liquidation"))
        .otherwise(installment_due_date(F.col("order_date"), k))
        .alias("date"),
        F.when(k == 0, F.lit(None).cast("long"))
        .when(k == F.col("_n"), F.col("_last"))
        .otherwise(F.col("_regular"))
        .alias("inflow_cents"),
        F.when(k == 0, F.col("_payout")).alias("outflow_cents"),
    )
    return events.where(F.col("date").isNotNull() & F.coalesce("inflow_cents", "outflow_cents").isNotNull())


def _daily_balance(events: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per key, currency and date: inflow, outflow, net and the running balance.

    Events are summed per day first (in cents); the running sum then walks
    one row per day of each currency, a calendar-bounded window.
    """
    daily = events.groupBy(*keys, "currency", "date").agg(
        F.coalesce(F.sum("inflow_cents"), F.lit(0)).alias("_in"),
        F.coalesce(F.sum("outflow_cents"), F.lit(0)).alias("_out"),
    )
    running = Window.partitionBy(*keys, "currency").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    with_balance = daily.withColumn("_balance", F.sum(F.col("_in") - F.col("_out")).over(running))
    return with_balance.select(
        *keys,
        "currency",
        "date",
        _from_cents(F.col("_in")).alias("inflow"),
        _from_cents(F.col("_out")).alias("outflow"),
        _from_cents(F.col("_in") - F.col("_out")).alias("net"),
        _from_cents(F.col("_balance")).alias("balance"),
    )


def cash_flow_gap(lines: DataFrame, statuses: Sequence[str] = COUNTED_STATUSES) -> DataFrame:
    """Daily cash in from buyer installments against cash out to sellers, with running balance per currency."""
    sales = spread_before_fan_out(counted(lines, statuses))
    return _daily_balance(_cash_events(sales)).select("currency", "date", "inflow", "outflow", "net", "balance")


DEFAULT_SCENARIOS = ((1, 12, 0), (2, 6, 0), (3, 3, 0), (4, 12, 7), (5, 6, 7))


def cash_flow_scenarios(
    lines: DataFrame,
    scenarios: DataFrame,
    statuses: Sequence[str] = COUNTED_STATUSES,
) -> DataFrame:
    """Cash-flow gap under installment caps and later payouts; worst and final balance per scenario.

    ``scenarios`` has (scenario_id, max_installments, extra_days). The
    handful of scenario rows is crossed with the sales, so every scenario is
    evaluated in the same jobs.
    """
    sales = spread_before_fan_out(counted(lines, statuses)).crossJoin(scenarios)
    adjusted = sales.withColumn("installments", F.least(F.col("installments"), F.col("max_installments"))).withColumn(
        "date_liquidation", F.date_add(F.col("date_liquidation"), F.col("extra_days").cast("int"))
    )
    balance = _daily_balance(_cash_events(adjusted, ["scenario_id"]), ["scenario_id"])
    return balance.groupBy("scenario_id", "currency").agg(
        F.min(F.struct("balance", "date")).alias("_worst"), F.max_by("balance", "date").alias("final_balance")
    ).select(
        F.col("scenario_id").cast("int").alias("scenario_id"),
        "currency",
        F.col("_worst.balance").alias("worst_balance"),
        F.col("_worst.date").alias("worst_date"),
        "final_balance",
    )


def interest_coverage(
    orders: DataFrame,
    lines: DataFrame,
    statuses: Sequence[str] = COUNTED_STATUSES,
    annual_rate: float = 0.10,
) -> DataFrame:
    """Interest charged to buyers against the cost of paying sellers before installments arrive.

    Cost per installment = value x rate x max(0, days from payout to due
    date) / 365; costs are summed per order before grouping by installments.
    """
    sales = counted(lines, statuses)
    due = split_installments(cash_in_only(sales)).select(
        "id",
        "installment_value",
        "date_liquidation",
        installment_due_date(F.col("order_date"), F.col("installment_number")).alias("due"),
    )
    days = F.greatest(F.datediff("due", "date_liquidation"), F.lit(0))
    cost = F.col("installment_value").cast("double") * F.lit(float(annual_rate)) * days / F.lit(365.0)
    per_order = due.groupBy("id").agg(F.coalesce(F.sum(cost), F.lit(0.0)).alias("cost"))
    orders_cost = counted(orders, statuses).join(per_order, "id", "left")
    grouped = orders_cost.groupBy("installments").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("interest_fee").cast(MONEY_TOTAL).alias("interest_earned"),
        F.coalesce(F.sum("cost"), F.lit(0.0)).alias("financing_cost"),
    )
    return grouped.select(
        "installments",
        "orders",
        "interest_earned",
        "financing_cost",
        F.when(F.col("financing_cost") != 0, F.col("interest_earned").cast("double") / F.col("financing_cost")).alias(
            "coverage"
        ),
    )


def installments_outstanding(
    lines: DataFrame, as_of=DEFAULT_AS_OF, statuses: Sequence[str] = COUNTED_STATUSES
) -> DataFrame:
    """Installments still to collect after ``as_of``, by seller currency and due month."""
    rows = split_installments(cash_in_only(counted(lines, statuses))).withColumn(
        "due", installment_due_date(F.col("order_date"), F.col("installment_number"))
    )
    later = rows.where(F.col("due") > F.lit(_date(as_of)))
    return later.groupBy("currency", month_start(F.col("due")).alias("due_month")).agg(
        F.count(F.lit(1)).alias("installments"),
        F.sum("installment_value").cast(MONEY_TOTAL).alias("amount"),
        F.count_distinct("unique_id").alias("sales"),
    )


# -- ratings ------------------------------------------------------------------


def product_rating_summary(ratings: DataFrame, items: DataFrame) -> DataFrame:
    """Per product: live valid ratings and their mean, plus deleted and invalid counts."""
    tied = ratings.join(items.select(F.col("id").alias("order_item_id"), "product_id"), "order_item_id", "inner")
    live = F.col("deleted_at").isNull()
    valid = F.col("rating").between(1, 5)
    return tied.groupBy("product_id").agg(
        F.count_if(live & valid).alias("ratings"),
        F.avg(F.when(live & valid, F.col("rating").cast("double"))).alias("mean_rating"),
        F.count_if(~live).alias("deleted"),
        F.count_if(live & ~F.coalesce(valid, F.lit(False))).alias("invalid"),
    )


# -- late rows ----------------------------------------------------------------


def late_orders(current_orders: DataFrame, max_delay: int = 7) -> DataFrame:
    """Flag orders entered more than ``max_delay`` days after their order date."""
    delay = F.datediff(F.to_date("created_at"), F.col("order_date"))
    return current_orders.withColumn("delay_days", delay.cast("int")).withColumn(
        "is_late", F.coalesce(F.col("delay_days") > F.lit(max_delay), F.lit(False))
    )


# DuckDB statements over the raw tables that state what the analyses return with their default parameters.
COUNTED_SQL = "status IN ('Approved', 'Delivered')"

INSTALLMENT_ROWS_CTE = f"""{SALES_LINES_CTE},
sales_for_cash AS (
  SELECT *, CAST((products_value + item_fee_value) * 100 AS BIGINT) AS cents
  FROM sales_lines WHERE {COUNTED_SQL} AND installments >= 1
),
sales_cash_split AS (
  SELECT *, CASE WHEN cents >= 0 THEN (2 * cents + installments) // (2 * installments)
                 ELSE -((2 * (-cents) + installments) // (2 * installments)) END AS regular_cents,
         unnest(generate_series(1, installments)) AS k
  FROM sales_for_cash
),
installment_rows AS (
  SELECT unique_id, id, currency, order_date, date_liquidation, CAST(k AS INTEGER) AS installment_number,
         CAST(order_date + to_months(k - 1) AS DATE) AS due,
         CAST(CAST(CASE WHEN k = installments THEN cents - regular_cents * (installments - 1)
                        ELSE regular_cents END AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS installment_value
  FROM sales_cash_split
)"""

REVENUE_TREND_SQL = f"""WITH {SALES_LINES_CTE},
counted AS (
  SELECT * FROM bronze_orders
  WHERE {COUNTED_SQL} AND order_date >= DATE '2025-01-01' AND order_date <= DATE '2025-12-31'
),
monthly AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS orders,
         sum(total_transaction_value) AS revenue
  FROM counted GROUP BY 1
),
periods AS (
  SELECT 'month' AS grain, greatest(month, DATE '2025-01-01') AS period_start, sum(orders) AS orders,
         sum(revenue) AS revenue FROM monthly GROUP BY 1, 2
  UNION ALL
  SELECT 'quarter', greatest(CAST(date_trunc('quarter', month) AS DATE), DATE '2025-01-01'), sum(orders),
         sum(revenue) FROM monthly GROUP BY 1, 2
  UNION ALL
  SELECT 'total', DATE '2025-01-01', sum(orders), sum(revenue) FROM monthly
),
with_prev AS (
  SELECT *, CASE WHEN grain <> 'total' AND lag(period_start) OVER in_turn
                      = period_start - CASE grain WHEN 'month' THEN INTERVAL 1 MONTH ELSE INTERVAL 3 MONTH END
                 THEN lag(revenue) OVER in_turn END AS prev
  FROM periods WINDOW in_turn AS (PARTITION BY grain ORDER BY period_start)
)
SELECT grain, period_start, CAST(coalesce(orders, 0) AS BIGINT) AS orders, CAST(revenue AS DECIMAL(28,2)) AS revenue,
       CAST(revenue - prev AS DECIMAL(28,2)) AS change,
       CASE WHEN prev <> 0 THEN CAST(revenue - prev AS DOUBLE) / CAST(prev AS DOUBLE) END AS change_pct
FROM with_prev"""

TOP_PRODUCTS_SQL = f"""WITH {SALES_LINES_CTE},
per_product AS (
  SELECT product_id, product_name, count(*) AS units,
         CAST(sum(products_value_usd) AS DECIMAL(38,6)) AS revenue_usd
  FROM sales_lines_usd WHERE {COUNTED_SQL} GROUP BY product_id, product_name
),
ranked AS (
  SELECT *, CAST(rank() OVER (ORDER BY units DESC) AS INTEGER) AS rank_units,
         CAST(rank() OVER (ORDER BY revenue_usd DESC NULLS LAST) AS INTEGER) AS rank_revenue
  FROM per_product
)
SELECT product_id, product_name, units, revenue_usd, rank_units, rank_revenue FROM ranked
WHERE rank_units <= 10 OR rank_revenue <= 10"""

TOP_SELLERS_SQL = f"""WITH {SALES_LINES_CTE},
per_seller AS (
  SELECT seller_id, seller_name, CAST(sum(products_value_usd) AS DECIMAL(38,6)) AS sales_usd,
         count(DISTINCT CASE WHEN status = 'Delivered' THEN id END) AS delivered_orders
  FROM sales_lines_usd WHERE {COUNTED_SQL} GROUP BY seller_id, seller_name
),
ranked AS (
  SELECT *, CAST(rank() OVER (ORDER BY sales_usd DESC NULLS LAST) AS INTEGER) AS rank_sales,
         CAST(rank() OVER (ORDER BY delivered_orders DESC) AS INTEGER) AS rank_orders
  FROM per_seller
)
SELECT seller_id, seller_name, sales_usd, delivered_orders, rank_sales, rank_orders FROM ranked
WHERE rank_sales <= 10 OR rank_orders <= 10"""

REPEAT_PURCHASE_RATE_SQL = f"""WITH {SALES_LINES_CTE},
counted AS (
  SELECT user_id, CAST(year(order_date) AS INTEGER) AS yr FROM bronze_orders
  WHERE {COUNTED_SQL} AND user_id IS NOT NULL
),
per_buyer AS (
  SELECT yr, user_id, count(*) AS n FROM counted GROUP BY yr, user_id
  UNION ALL
  SELECT CAST(NULL AS INTEGER), user_id, count(*) FROM counted GROUP BY user_id
)
SELECT yr AS year, count(*) AS buyers, count(*) FILTER (WHERE n >= 2) AS repeat_buyers,
       CAST(count(*) FILTER (WHERE n >= 2) AS DOUBLE) / count(*) AS rate
FROM per_buyer GROUP BY yr"""

ORDER_VALUE_BY_SEGMENT_SQL = f"""WITH {SALES_LINES_CTE}, {BRONZE_USERS_CTE},
per_buyer AS (
  SELECT user_id, count(*) AS n, sum(total_transaction_value) AS value_sum,
         count(total_transaction_value) AS value_n
  FROM bronze_orders WHERE {COUNTED_SQL} GROUP BY user_id
),
buyers AS (
  SELECT p.*, u.birthdate, u.state,
         2025 - year(u.birthdate)
           - CASE WHEN 12 < month(u.birthdate) OR (12 = month(u.birthdate) AND 31 < day(u.birthdate))
                  THEN 1 ELSE 0 END AS age
  FROM per_buyer p JOIN bronze_users u ON u.id = p.user_id
),
segments AS (
  SELECT 'age_band' AS segment_type,
         CASE WHEN birthdate IS NULL OR age < 18 THEN 'unknown' WHEN age <= 24 THEN '18-24'
              WHEN age <= 34 THEN '25-34' WHEN age <= 44 THEN '35-44' WHEN age <= 54 THEN '45-54'
              WHEN age <= 64 THEN '55-64' ELSE '65+' END AS segment, n, value_sum, value_n FROM buyers
  UNION ALL
  SELECT 'state', coalesce(state, 'unknown'), n, value_sum, value_n FROM buyers
  UNION ALL
  SELECT 'frequency', CASE WHEN n = 1 THEN '1' WHEN n <= 3 THEN '2-3' WHEN n <= 9 THEN '4-9' ELSE '10+' END,
         n, value_sum, value_n FROM buyers
)
SELECT segment_type, segment, CAST(sum(n) AS BIGINT) AS orders,
       CASE WHEN sum(value_n) > 0 THEN CAST(sum(value_sum) AS DOUBLE) / sum(value_n) END AS avg_order_value
FROM segments GROUP BY segment_type, segment"""

INSTALLMENT_DISTRIBUTION_SQL = f"""WITH {SALES_LINES_CTE}
SELECT installments, count(*) AS orders, CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () AS share,
       CAST(sum(interest_fee) AS DECIMAL(28,2)) AS interest_total,
       avg(CAST(interest_fee AS DOUBLE)) AS interest_avg
FROM bronze_orders WHERE {COUNTED_SQL} GROUP BY installments"""

CASH_FLOW_GAP_SQL = f"""WITH {INSTALLMENT_ROWS_CTE},
events AS (
  SELECT currency, due AS date, installment_value AS inflow, CAST(NULL AS DECIMAL(18,2)) AS outflow
  FROM installment_rows
  UNION ALL
  SELECT currency, date_liquidation, NULL, products_value FROM sales_lines WHERE {COUNTED_SQL}
),
daily AS (
  SELECT currency, date, coalesce(sum(inflow), 0) AS inflow, coalesce(sum(outflow), 0) AS outflow
  FROM events WHERE date IS NOT NULL AND coalesce(inflow, outflow) IS NOT NULL GROUP BY currency, date
)
SELECT currency, date, CAST(inflow AS DECIMAL(28,2)) AS inflow, CAST(outflow AS DECIMAL(28,2)) AS outflow,
       CAST(inflow - outflow AS DECIMAL(28,2)) AS net,
       CAST(sum(inflow - outflow) OVER (PARTITION BY currency ORDER BY date ROWS UNBOUNDED PRECEDING)
            AS DECIMAL(28,2)) AS balance
FROM daily"""

INTEREST_COVERAGE_SQL = f"""WITH {INSTALLMENT_ROWS_CTE},
costs AS (
  SELECT id, sum(CAST(installment_value AS DOUBLE) * 0.10 * greatest(date_diff('day', date_liquidation, due), 0)
                 / 365.0) AS cost
  FROM installment_rows GROUP BY id
)
SELECT o.installments, count(*) AS orders, CAST(sum(o.interest_fee) AS DECIMAL(28,2)) AS interest_earned,
       coalesce(sum(coalesce(c.cost, 0)), 0) AS financing_cost,
       CASE WHEN coalesce(sum(coalesce(c.cost, 0)), 0) <> 0
            THEN CAST(sum(o.interest_fee) AS DOUBLE) / sum(coalesce(c.cost, 0)) END AS coverage
FROM bronze_orders o LEFT JOIN costs c ON c.id = o.id
WHERE o.{COUNTED_SQL}
GROUP BY o.installments"""

FX_IMPACT_SQL = f"""WITH {SALES_LINES_CTE},
base AS (
  SELECT currency, arg_max(exchange_rate_to_usd, date) AS base_rate FROM exchange_rates
  WHERE date <= DATE '2023-01-02' GROUP BY currency
),
valued AS (
  SELECT l.currency, CAST(date_trunc('month', l.order_date) AS DATE) AS order_month,
         l.products_value_usd + l.item_fee_value_usd AS actual_usd,
         (l.products_value + l.item_fee_value) * b.base_rate AS base_usd
  FROM sales_lines_usd l LEFT JOIN base b ON b.currency = l.currency
  WHERE l.{COUNTED_SQL} AND l.currency <> 'USD'
),
per_month AS (
  SELECT currency, order_month, count(*) AS lines, CAST(sum(actual_usd) AS DECIMAL(38,6)) AS actual_usd,
         CAST(sum(base_usd) AS DECIMAL(38,6)) AS base_usd
  FROM valued WHERE actual_usd IS NOT NULL AND base_usd IS NOT NULL GROUP BY currency, order_month
),
spread AS (
  SELECT currency, CAST(date_trunc('month', date) AS DATE) AS order_month,
         stddev_samp(CAST(exchange_rate_to_usd AS DOUBLE)) AS rate_stddev
  FROM exchange_rates GROUP BY 1, 2
)
SELECT p.currency, p.order_month, p.lines, p.actual_usd, p.base_usd,
       CAST(p.actual_usd - p.base_usd AS DECIMAL(38,6)) AS impact_usd, s.rate_stddev
FROM per_month p LEFT JOIN spread s ON s.currency = p.currency AND s.order_month = p.order_month"""

CURRENCY_MIX_SQL = f"""WITH {SALES_LINES_CTE},
per_currency AS (
  SELECT currency, count(*) AS lines, CAST(sum(products_value_usd) AS DECIMAL(38,6)) AS usd_sales,
         count(*) FILTER (WHERE products_value_usd IS NULL) AS unconverted
  FROM sales_lines_usd WHERE {COUNTED_SQL} GROUP BY currency
)
SELECT currency, lines, usd_sales, CAST(usd_sales AS DOUBLE) / CAST(sum(usd_sales) OVER () AS DOUBLE) AS share,
       CAST(rank() OVER (ORDER BY usd_sales DESC NULLS LAST) AS INTEGER) AS rank, unconverted
FROM per_currency"""

SELLER_TERMS_CORRELATION_SQL = f"""WITH {SALES_LINES_CTE},
lines AS (SELECT * FROM sales_lines_usd WHERE {COUNTED_SQL}),
per_seller AS (
  SELECT seller_id, CAST(sum(products_value_usd) AS DOUBLE) AS sales_usd, CAST(count(*) AS DOUBLE) AS units
  FROM lines GROUP BY seller_id
),
current_ratings AS (
  SELECT * FROM ratings QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST) = 1
),
rated AS (
  SELECT l.seller_id, avg(CAST(r.rating AS DOUBLE)) AS mean_rating
  FROM lines l JOIN current_ratings r ON r.order_item_id = l.item_id
  WHERE r.deleted_at IS NULL AND r.rating BETWEEN 1 AND 5
  GROUP BY l.seller_id
),
t AS (
  SELECT p.sales_usd, p.units, r.mean_rating, CAST(s.fee_percentage AS DOUBLE) AS fee_percentage,
         CAST(s.days_until_liquidation AS DOUBLE) AS days_until_liquidation
  FROM per_seller p LEFT JOIN rated r ON r.seller_id = p.seller_id
  LEFT JOIN seller_conditions s ON s.id = p.seller_id
),
pairs AS (
  SELECT 'fee_percentage' AS term, 'sales_usd' AS metric, fee_percentage AS x, sales_usd AS y FROM t
  UNION ALL SELECT 'fee_percentage', 'units', fee_percentage, units FROM t
  UNION ALL SELECT 'fee_percentage', 'mean_rating', fee_percentage, mean_rating FROM t
  UNION ALL SELECT 'days_until_liquidation', 'sales_usd', days_until_liquidation, sales_usd FROM t
  UNION ALL SELECT 'days_until_liquidation', 'units', days_until_liquidation, units FROM t
  UNION ALL SELECT 'days_until_liquidation', 'mean_rating', days_until_liquidation, mean_rating FROM t
),
both_known AS (SELECT term, metric, x, y FROM pairs WHERE x IS NOT NULL AND y IS NOT NULL),
stats AS (
  SELECT term, metric, count(*) AS n, covar_samp(x, y) AS cov, stddev_samp(x) AS sx, stddev_samp(y) AS sy
  FROM both_known GROUP BY term, metric
),
terms AS (SELECT DISTINCT term, metric FROM pairs)
SELECT t.term, t.metric, coalesce(s.n, 0) AS n,
       CASE WHEN s.n >= 2 AND s.sx * s.sy <> 0 THEN s.cov / (s.sx * s.sy) END AS correlation
FROM terms t LEFT JOIN stats s ON s.term = t.term AND s.metric = t.metric"""

CASH_FLOW_SCENARIOS_SQL = f"""WITH {SALES_LINES_CTE},
scenarios AS (
  SELECT * FROM (VALUES (1, 12, 0), (2, 6, 0), (3, 3, 0), (4, 12, 7), (5, 6, 7))
    AS s(scenario_id, max_installments, extra_days)
),
sales AS (
  SELECT l.*, s.scenario_id, least(l.installments, s.max_installments) AS n,
         CAST(l.date_liquidation + s.extra_days AS DATE) AS paid_on,
         CAST((l.products_value + l.item_fee_value) * 100 AS BIGINT) AS cents
  FROM sales_lines l CROSS JOIN scenarios s WHERE l.{COUNTED_SQL}
),
split AS (
  SELECT *, CASE WHEN cents >= 0 THEN (2 * cents + n) // (2 * n) ELSE -((2 * (-cents) + n) // (2 * n)) END
           AS regular_cents, unnest(generate_series(1, n)) AS k
  FROM sales WHERE n >= 1
),
events AS (
  SELECT scenario_id, currency, CAST(order_date + to_months(k - 1) AS DATE) AS date,
         CAST(CAST(CASE WHEN k = n THEN cents - regular_cents * (n - 1) ELSE regular_cents END AS DECIMAL(18,0))
              * 0.01 AS DECIMAL(18,2)) AS inflow, CAST(NULL AS DECIMAL(18,2)) AS outflow
  FROM split
  UNION ALL
  SELECT scenario_id, currency, paid_on, NULL, products_value FROM sales
),
daily AS (
  SELECT scenario_id, currency, date, coalesce(sum(inflow), 0) - coalesce(sum(outflow), 0) AS net
  FROM events WHERE date IS NOT NULL AND coalesce(inflow, outflow) IS NOT NULL
  GROUP BY scenario_id, currency, date
),
balances AS (
  SELECT *, sum(net) OVER (PARTITION BY scenario_id, currency ORDER BY date ROWS UNBOUNDED PRECEDING) AS balance
  FROM daily
),
marked AS (
  SELECT *, min(balance) OVER (PARTITION BY scenario_id, currency) AS lowest,
         max(date) OVER (PARTITION BY scenario_id, currency) AS last_day
  FROM balances
)
SELECT CAST(scenario_id AS INTEGER) AS scenario_id, currency, CAST(min(lowest) AS DECIMAL(28,2)) AS worst_balance,
       min(date) FILTER (WHERE balance = lowest) AS worst_date,
       CAST(max(balance) FILTER (WHERE date = last_day) AS DECIMAL(28,2)) AS final_balance
FROM marked GROUP BY scenario_id, currency"""

SELLER_RECEIVABLES_BY_ID_SQL = f"""WITH {SALES_LINES_CTE}
SELECT seller_id, date_liquidation, seller_name, currency, count(*) AS sales,
       CAST(sum(products_value) AS DECIMAL(28,2)) AS amount,
       CAST(sum(products_value_usd) AS DECIMAL(38,6)) AS amount_usd,
       count(*) FILTER (WHERE products_value_usd IS NULL) AS unconverted
FROM sales_lines_usd WHERE status = 'Delivered' OR status IS NULL
GROUP BY seller_id, date_liquidation, seller_name, currency"""

OUTSTANDING_PAYABLES_SQL = f"""WITH {SALES_LINES_CTE}
SELECT seller_id, currency, count(*) AS sales, CAST(sum(products_value) AS DECIMAL(28,2)) AS amount_due,
       min(date_liquidation) AS next_date, max(date_liquidation) AS last_date
FROM delivered_lines WHERE date_liquidation > DATE '2025-12-31'
GROUP BY seller_id, currency"""

INSTALLMENTS_OUTSTANDING_SQL = f"""WITH {INSTALLMENT_ROWS_CTE}
SELECT currency, CAST(date_trunc('month', due) AS DATE) AS due_month, count(*) AS installments,
       CAST(sum(installment_value) AS DECIMAL(28,2)) AS amount, count(DISTINCT unique_id) AS sales
FROM installment_rows WHERE due > DATE '2025-12-31'
GROUP BY 1, 2"""

MONTHLY_FEE_REVENUE_SQL = f"""WITH {SALES_LINES_CTE}
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, currency, count(*) AS lines,
       CAST(sum(item_fee_value) AS DECIMAL(28,2)) AS fee, CAST(sum(item_fee_value_usd) AS DECIMAL(38,6)) AS fee_usd,
       CAST(coalesce(sum(item_fee_value) FILTER (WHERE item_fee_value_usd IS NULL), 0) AS DECIMAL(28,2))
         AS unconverted_fee
FROM sales_lines_usd WHERE {COUNTED_SQL}
GROUP BY 1, 2"""

USD_CONVERSION_GAPS_SQL = f"""WITH {SALES_LINES_CTE}
SELECT currency, CAST(date_trunc('month', order_date) AS DATE) AS order_month, count(*) AS sales,
       CAST(sum(products_value) AS DECIMAL(28,2)) AS products_value, count(DISTINCT order_date) AS missing_dates
FROM sales_lines_usd WHERE products_value_usd IS NULL
GROUP BY 1, 2"""

PRODUCT_RATING_SUMMARY_SQL = f"""WITH {SALES_LINES_CTE},
current_ratings AS (
  SELECT * FROM ratings QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST) = 1
),
tied AS (SELECT r.*, i.product_id FROM current_ratings r JOIN bronze_order_items i ON i.id = r.order_item_id)
SELECT product_id,
       count(*) FILTER (WHERE deleted_at IS NULL AND rating BETWEEN 1 AND 5) AS ratings,
       avg(CAST(rating AS DOUBLE)) FILTER (WHERE deleted_at IS NULL AND rating BETWEEN 1 AND 5) AS mean_rating,
       count(*) FILTER (WHERE deleted_at IS NOT NULL) AS deleted,
       count(*) FILTER (WHERE deleted_at IS NULL AND (rating IS NULL OR rating NOT BETWEEN 1 AND 5)) AS invalid
FROM tied GROUP BY product_id"""

ORDER_STATUS_MIX_SQL = f"""WITH {SALES_LINES_CTE},
per_status AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, status, count(*) AS orders
  FROM bronze_orders GROUP BY 1, 2
)
SELECT order_month, status, orders,
       CAST(orders AS DOUBLE) / sum(orders) OVER (PARTITION BY order_month) AS share
FROM per_status"""

LATE_ORDER_QUARANTINE_SQL = """
WITH current_orders AS (
  SELECT * FROM order_headers
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST) = 1
)
SELECT id, user_id, order_date, created_at,
       CAST(date_diff('day', order_date, CAST(created_at AS DATE)) AS INTEGER) AS delay_days,
       CAST(date_trunc('month', order_date) AS DATE) AS order_month
FROM current_orders WHERE date_diff('day', order_date, CAST(created_at AS DATE)) > 7"""

ADDRESS_PARSE_FAILURES_SQL = f"""WITH {BRONZE_USERS_CTE}
SELECT id, address, city IS NOT NULL AS city_found, state IS NOT NULL AS state_found,
       zipcode IS NOT NULL AS zipcode_found
FROM bronze_users WHERE city IS NULL OR state IS NULL OR zipcode IS NULL"""

BUYER_COHORT_RETENTION_SQL = f"""WITH {SALES_LINES_CTE},
pairs AS (
  SELECT DISTINCT user_id, CAST(date_trunc('month', order_date) AS DATE) AS month
  FROM bronze_orders WHERE {COUNTED_SQL} AND user_id IS NOT NULL
),
cohorts AS (SELECT user_id, min(month) AS cohort_month FROM pairs GROUP BY user_id),
per_offset AS (
  SELECT c.cohort_month,
         CAST(date_diff('month', c.cohort_month, p.month) AS INTEGER) AS months_since_first,
         count(*) AS buyers
  FROM pairs p JOIN cohorts c ON c.user_id = p.user_id
  GROUP BY 1, 2
)
SELECT cohort_month, months_since_first, buyers,
       max(buyers) FILTER (WHERE months_since_first = 0) OVER (PARTITION BY cohort_month) AS cohort_buyers,
       CAST(buyers AS DOUBLE)
         / max(buyers) FILTER (WHERE months_since_first = 0) OVER (PARTITION BY cohort_month) AS retention
FROM per_offset"""

PAYABLES_FX_EXPOSURE_SQL = f"""WITH {SALES_LINES_CTE},
latest AS (
  SELECT currency, arg_max(exchange_rate_to_usd, date) AS rate_to_usd FROM exchange_rates
  WHERE date <= DATE '2025-12-31' GROUP BY currency
),
per_currency AS (
  SELECT currency, count(*) AS sales, CAST(sum(products_value) AS DECIMAL(28,2)) AS amount_due,
         min(date_liquidation) AS next_date, max(date_liquidation) AS last_date
  FROM delivered_lines WHERE date_liquidation > DATE '2025-12-31' GROUP BY currency
)
SELECT p.currency, p.sales, p.amount_due,
       CASE WHEN p.currency = 'USD' THEN CAST(1 AS DECIMAL(9,4)) ELSE l.rate_to_usd END AS rate_to_usd,
       CAST(p.amount_due * CASE WHEN p.currency = 'USD' THEN CAST(1 AS DECIMAL(9,4)) ELSE l.rate_to_usd END
            AS DECIMAL(38,6)) AS amount_due_usd,
       p.next_date, p.last_date
FROM per_currency p LEFT JOIN latest l ON l.currency = p.currency"""
