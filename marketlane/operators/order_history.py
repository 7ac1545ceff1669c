"""Analyses of an order's versions over time: month closes, refunds after payouts and the daily backlog."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlane.functions import MONEY_TOTAL, month_start
from marketlane.operators.analytics import COUNTED_STATUSES
from marketlane.operators.pricing import PRICE_ORDERS_SQL, price_orders
from marketlane.operators.silver import SALES_LINES_CTE

CLOSE_DAYS = 5
REFUNDED, DELIVERED = "Refunded", "Delivered"


def order_versions(headers: DataFrame, status: DataFrame) -> DataFrame:
    """Each version of an order once, with its status label and the versions around it.

    Adds ``status``, ``previous_status`` and ``next_update``, the stamp that
    ended the version. Copies go before the rows are sorted by order, so an
    order repeated very often stays small.
    """
    labels = status.select(F.col("id").alias("status_id"), F.col("status_name").alias("status"))
    versions = headers.dropDuplicates(["id", "updated_at"]).join(labels, "status_id", "left")
    history = Window.partitionBy("id").orderBy(F.col("updated_at").asc_nulls_first())
    return versions.withColumns(
        {
            "previous_status": F.lag("status").over(history),
            "next_update": F.lead("updated_at").over(history),
            "is_latest": F.lead(F.lit(False), 1, True).over(history),
        }
    )


def month_close_restatement(
    headers: DataFrame,
    status: DataFrame,
    items: DataFrame,
    products: DataFrame,
    sellers: DataFrame,
    statuses: Sequence[str] = COUNTED_STATUSES,
    close_days: int = CLOSE_DAYS,
) -> DataFrame:
    """Orders and revenue of each month as its books closed and as they are now.

    A month closes ``close_days`` days after its end. A version counts as
    reported if it was the order's latest at the close of its own month, so one
    pass over the versions serves all months. Revenue uses today's items and
    prices with the version's installment count; missing amounts add nothing.
    """
    closes = F.date_add(F.add_months(month_start(F.col("order_date")), 1), close_days).cast("timestamp_ntz")
    at_close = (F.col("updated_at") < closes) & (F.col("next_update").isNull() | (F.col("next_update") >= closes))
    chosen = (
        order_versions(headers, status)
        .where(F.col("status").isin(*statuses) & F.col("order_date").isNotNull())
        .withColumn("reported", F.coalesce(at_close, F.lit(False)))
        .where(F.col("reported") | F.col("is_latest"))
    )
    flags = chosen.select("id", "updated_at", "reported", "is_latest")
    priced = price_orders(chosen.select(*headers.columns), items, products, sellers)
    same = F.col("v.id").eqNullSafe(F.col("f.id")) & F.col("v.updated_at").eqNullSafe(F.col("f.updated_at"))
    found = priced.alias("v").join(flags.alias("f"), same).select("v.id", "order_date", "total_transaction_value", "reported", "is_latest")

    def revenue(flag: str):
        return F.sum(F.when(F.col(flag), F.col("total_transaction_value")))

    per_order = found.groupBy("id", month_start(F.col("order_date")).alias("order_month")).agg(
        F.max("reported").alias("reported"),
        F.max("is_latest").alias("current"),
        revenue("reported").alias("reported_revenue"),
        revenue("is_latest").alias("current_revenue"),
    )
    return per_order.groupBy("order_month").agg(
        F.count_if("reported").alias("reported_orders"),
        F.count_if("current").alias("current_orders"),
        F.count_if(F.col("current") & ~F.col("reported")).alias("added_orders"),
        F.count_if(F.col("reported") & ~F.col("current")).alias("dropped_orders"),
        *[F.coalesce(F.sum(f"{c}_revenue"), F.lit(0)).cast(MONEY_TOTAL).alias(f"{c}_revenue") for c in ("reported", "current")],
    )


def refunded_orders(headers: DataFrame, status: DataFrame) -> DataFrame:
    """(id, refund_date) of the orders that are refunded now and were delivered just before.

    Several refunded versions in a row are one refund, dated by the first.
    """
    turned = (F.col("status") == REFUNDED) & ~F.col("previous_status").eqNullSafe(F.lit(REFUNDED))
    last_turn = F.max(F.when(turned, F.struct("updated_at", "previous_status")))
    latest = F.max(F.when(F.col("is_latest"), F.col("status")))
    orders = order_versions(headers, status).groupBy("id").agg(last_turn.alias("turn"), latest.alias("latest"))
    return orders.where((F.col("latest") == REFUNDED) & (F.col("turn.previous_status") == DELIVERED)).select(
        "id", F.to_date("turn.updated_at").alias("refund_date")
    )


def refunds_after_payout(lines: DataFrame, headers: DataFrame, status: DataFrame) -> DataFrame:
    """What each seller was paid for orders that were refunded after the payout date.

    ``lines`` are silver sales with their ``seller_id``. Amounts are in the
    seller's own currency; sellers that share a name stay apart.
    """
    paid = lines.where(F.col("date_liquidation").isNotNull()).join(refunded_orders(headers, status), "id")
    return (
        paid.where(F.col("refund_date") > F.col("date_liquidation"))
        .groupBy("seller_id", "seller_name", "currency")
        .agg(
            F.count(F.lit(1)).alias("sales"),
            F.sum("products_value").cast(MONEY_TOTAL).alias("amount"),
            F.max("refund_date").alias("last_refund"),
        )
    )


def seller_payout_run(lines: DataFrame, headers: DataFrame, status: DataFrame) -> DataFrame:
    """What each seller is paid on each payout date, less what the seller owes for refunded orders.

    Delivered sales are due on their payout date. So are sales refunded after it,
    which are recovered from the refund date on. A seller who owes more than is due
    is paid nothing and carries the rest over. What is owed is how far the running
    sum of recoveries less dues stands above the lowest it has been, and each new
    low is paid out; so two running windows over a seller's dates replace a
    date-by-date calculation. Sales without a date or amount are left out.
    """
    sales = lines.join(refunded_orders(headers, status), "id", "left").where("date_liquidation IS NOT NULL AND products_value IS NOT NULL")
    refunded = F.coalesce(F.col("refund_date") > F.col("date_liquidation"), F.lit(False))
    delivered = F.coalesce(F.col("status") == DELIVERED, F.lit(True))
    none, value = F.lit(0).cast(MONEY_TOTAL), F.col("products_value").cast(MONEY_TOTAL)
    due = F.struct(F.col("date_liquidation").alias("payout_date"), value.alias("due"), none.alias("recovered"))
    recovery = F.struct(F.col("refund_date").alias("payout_date"), none.alias("due"), value.alias("recovered"))
    events = sales.where(delivered | refunded).select(
        "seller_id", "currency", F.inline(F.when(refunded, F.array(due, recovery)).otherwise(F.array(due)))
    )
    daily = events.groupBy("seller_id", "currency", "payout_date").agg(
        *[F.sum(side).cast(MONEY_TOTAL).alias(side) for side in ("due", "recovered")]
    )
    dates = Window.partitionBy("seller_id").orderBy("payout_date")
    so_far = dates.rowsBetween(Window.unboundedPreceding, 0)
    sums = daily.withColumn("sum", F.sum(F.col("recovered") - F.col("due")).over(so_far))
    lows = sums.withColumn("low", F.least(F.min("sum").over(so_far), F.lit(0)))
    return lows.select(
        "seller_id",
        "payout_date",
        "currency",
        "due",
        "recovered",
        (F.coalesce(F.lag("low").over(dates), F.lit(0)) - F.col("low")).cast(MONEY_TOTAL).alias("paid"),
        (F.col("sum") - F.col("low")).cast(MONEY_TOTAL).alias("owed"),
    )


def daily_order_backlog(headers: DataFrame, status: DataFrame) -> DataFrame:
    """Orders in each status at the end of every day, and how many entered and left it since the day before.

    Covers every day from the first version to the last and every status that a
    version has; unknown statuses form a group of their own. Only days on which an
    order changed its status are counted, and a running sum over days carries
    them forward, so no order is repeated for the days it stands still.
    Versions without a stamp belong to no day and are left out.
    """
    labels = status.select(F.col("id").alias("status_id"), F.col("status_name").alias("status"))
    stamped = headers.where(F.col("updated_at").isNotNull()).select("id", "status_id", "updated_at")
    versions = stamped.join(labels, "status_id", "left").withColumn("day", F.to_date("updated_at"))
    at_end = versions.groupBy("id", "day").agg(F.max(F.struct("updated_at", "status"))["status"].alias("status"))
    history = Window.partitionBy("id").orderBy("day")
    moved = at_end.withColumns(
        {"before": F.lag("status").over(history), "is_new": F.lag(F.lit(False), 1, True).over(history)}
    ).where(F.col("is_new") | ~F.col("status").eqNullSafe(F.col("before")))
    moves = moved.groupBy("day", "status", "before", "is_new").agg(F.count(F.lit(1)).alias("orders"))
    none = F.lit(0).cast("long")
    entered = F.struct("status", F.col("orders").alias("entered"), none.alias("departed"))
    departed = F.struct(F.col("before").alias("status"), none.alias("entered"), F.col("orders").alias("departed"))
    sides = F.when(F.col("is_new"), F.array(entered)).otherwise(F.array(entered, departed))
    changes = moves.select("day", F.inline(sides)).groupBy("day", "status").agg(
        F.sum("entered").alias("entered"), F.sum("departed").alias("departed")
    )

    seen = versions.groupBy("status").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    period = seen.agg(F.min("first").alias("first"), F.max("last").alias("last")).where("first IS NOT NULL")
    days = period.select(F.explode(F.sequence("first", "last")).alias("day"))
    grid = days.crossJoin(seen.select("status")).alias("g")
    same = (F.col("g.day") == F.col("c.day")) & F.col("g.status").eqNullSafe(F.col("c.status"))
    so_far = Window.partitionBy("status").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (
        grid.join(changes.alias("c"), same, "left")
        .select("g.day", "g.status", *[F.coalesce(f"c.{side}", none).alias(side) for side in ("entered", "departed")])
        .select("day", "status", F.sum(F.col("entered") - F.col("departed")).over(so_far).alias("orders"), "entered", "departed")
    )


# DuckDB statements over the raw tables that state what these analyses return.
MONTH_CLOSE_RESTATEMENT_SQL = f"""
WITH priced AS (SELECT DISTINCT * FROM ({PRICE_ORDERS_SQL})),
labelled AS (
  SELECT p.*, s.status_name AS status, date_trunc('month', order_date) AS order_month FROM priced p
  LEFT JOIN order_status s ON s.id = p.status_id
),
months AS (SELECT DISTINCT order_month, order_month + INTERVAL 1 MONTH + INTERVAL {CLOSE_DAYS} DAY AS closes FROM labelled),
as_reported AS (
  SELECT m.order_month AS month, l.* FROM months m JOIN labelled l ON l.updated_at < m.closes
  QUALIFY row_number() OVER (PARTITION BY m.order_month, l.id ORDER BY l.updated_at DESC) = 1
),
as_current AS (
  SELECT * FROM labelled QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST) = 1
),
reported AS (
  SELECT id, order_month, total_transaction_value AS value FROM as_reported
  WHERE month = order_month AND status IN ('Approved', 'Delivered')
),
present AS (
  SELECT id, order_month, total_transaction_value AS value FROM as_current WHERE status IN ('Approved', 'Delivered')
)
SELECT CAST(order_month AS DATE) AS order_month, count(r.id) AS reported_orders, count(c.id) AS current_orders,
       count(*) FILTER (WHERE r.id IS NULL) AS added_orders, count(*) FILTER (WHERE c.id IS NULL) AS dropped_orders,
       CAST(COALESCE(sum(r.value), 0) AS DECIMAL(28,2)) AS reported_revenue,
       CAST(COALESCE(sum(c.value), 0) AS DECIMAL(28,2)) AS current_revenue
FROM reported r FULL JOIN present c USING (id, order_month)
GROUP BY order_month"""

REFUNDS_CTE = f"""{SALES_LINES_CTE},
versions AS (
  SELECT DISTINCT h.id, h.updated_at, s.status_name AS status FROM order_headers h
  LEFT JOIN order_status s ON s.id = h.status_id
),
last_other AS (
  SELECT id, max(updated_at) AS at, arg_max(COALESCE(status, ''), updated_at) AS status
  FROM versions WHERE status IS DISTINCT FROM 'Refunded' GROUP BY id
),
refunds AS (
  SELECT v.id, CAST(min(v.updated_at) AS DATE) AS refund_date FROM versions v
  JOIN last_other o ON o.id = v.id AND o.status = 'Delivered' AND v.updated_at > o.at
  GROUP BY v.id
)"""

REFUNDS_AFTER_PAYOUT_SQL = f"""
WITH {REFUNDS_CTE}
SELECT seller_id, seller_name, currency, count(*) AS sales, CAST(sum(products_value) AS DECIMAL(28,2)) AS amount,
       max(refund_date) AS last_refund
FROM sales_lines JOIN refunds USING (id) WHERE refund_date > date_liquidation
GROUP BY seller_id, seller_name, currency"""

# Works the payouts out date by date.
SELLER_PAYOUT_RUN_SQL = f"""
WITH RECURSIVE {REFUNDS_CTE},
recovered_sales AS (SELECT * FROM sales_lines JOIN refunds USING (id) WHERE refund_date > date_liquidation),
events AS (
  SELECT seller_id, currency, date_liquidation AS payout_date, products_value AS due, CAST(0 AS DECIMAL(18,2)) AS recovered FROM delivered_lines
  UNION ALL
  SELECT seller_id, currency, date_liquidation, products_value, 0 FROM recovered_sales
  UNION ALL
  SELECT seller_id, currency, refund_date, 0, products_value FROM recovered_sales
  WHERE products_value IS NOT NULL
),
daily AS MATERIALIZED (
  SELECT seller_id, payout_date, currency, sum(due) AS due, sum(recovered) AS recovered,
         row_number() OVER (PARTITION BY seller_id ORDER BY payout_date) AS n
  FROM events WHERE payout_date IS NOT NULL AND due IS NOT NULL GROUP BY seller_id, payout_date, currency
),
run AS (
  SELECT seller_id, n, CAST(recovered - due AS DECIMAL(28,2)) AS open FROM daily WHERE n = 1
  UNION ALL
  SELECT d.seller_id, d.n, CAST(greatest(r.open, 0) + d.recovered - d.due AS DECIMAL(28,2))
  FROM run r JOIN daily d ON d.seller_id = r.seller_id AND d.n = r.n + 1
)
SELECT seller_id, payout_date, currency, CAST(due AS DECIMAL(28,2)) AS due, CAST(recovered AS DECIMAL(28,2)) AS recovered,
       greatest(-open, 0) AS paid, greatest(open, 0) AS owed
FROM daily JOIN run USING (seller_id, n)"""

DAILY_ORDER_BACKLOG_SQL = """
WITH versions AS (
  SELECT DISTINCT h.id, h.updated_at, s.status_name AS status FROM order_headers h
  LEFT JOIN order_status s ON s.id = h.status_id WHERE h.updated_at IS NOT NULL
),
spans AS (SELECT *, lead(updated_at) OVER (PARTITION BY id ORDER BY updated_at) AS ended FROM versions),
days AS (
  SELECT CAST(unnest(generate_series(CAST(min(updated_at) AS DATE), CAST(max(updated_at) AS DATE), INTERVAL 1 DAY)) AS DATE) AS day
  FROM versions
),
standing AS (
  SELECT d.day, v.id, v.status FROM days d
  JOIN spans v ON v.updated_at < d.day + INTERVAL 1 DAY AND (v.ended IS NULL OR v.ended >= d.day + INTERVAL 1 DAY)
),
compared AS (
  SELECT COALESCE(n.day, CAST(o.day + 1 AS DATE)) AS day, CASE WHEN n.id IS NULL THEN o.status ELSE n.status END AS status,
         n.id AS now_id, o.id AS before_id
  FROM standing n FULL JOIN standing o
    ON o.id = n.id AND o.day + 1 = n.day AND COALESCE(o.status, '') = COALESCE(n.status, '')
)
SELECT d.day, s.status, count(c.now_id) AS orders, count(c.now_id) FILTER (WHERE c.before_id IS NULL) AS entered,
       count(c.before_id) FILTER (WHERE c.now_id IS NULL) AS departed
FROM days d CROSS JOIN (SELECT DISTINCT status FROM versions) s
LEFT JOIN compared c ON c.day = d.day AND COALESCE(c.status, '') = COALESCE(s.status, '')
GROUP BY d.day, s.status"""
