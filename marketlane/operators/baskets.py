"""Which products are bought together."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlane.operators.analytics import COUNTED_STATUSES, counted
from marketlane.operators.silver import SALES_LINES_CTE

PARTNERS = 10


def order_baskets(orders: DataFrame, items: DataFrame, products: DataFrame, statuses: Sequence[str]) -> DataFrame:
    """(id, products) of each counted order: its known products once each, in order."""
    sold = items.select(F.col("order_id").alias("id"), "product_id").join(
        products.select(F.col("id").alias("product_id")), "product_id", "left_semi"
    )
    return counted(orders, statuses).select("id").join(sold, "id").groupBy("id").agg(
        F.array_sort(F.collect_set("product_id")).alias("products")
    )


def products_bought_together(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    k: int = PARTNERS,
    statuses: Sequence[str] = COUNTED_STATUSES,
) -> DataFrame:
    """The ``k`` products most often in the same order as each product.

    Two products are counted once per order that holds both, in one direction
    only, and counts are summed on every task before they move. Ranking sends at
    most ``k`` partners per product and task, so a product in every tenth order
    does not gather its partners in one place. ``share`` is the share of the
    product's orders that hold the partner, and ``lift`` compares it with the
    partner's share of all orders.
    """
    baskets = order_baskets(orders, items, products, statuses)
    first = baskets.select("products", F.posexplode("products").alias("place", "first"))
    # A product paired with itself counts the orders that hold it.
    second = F.explode(F.slice("products", F.col("place") + 1, F.size("products"))).alias("second")
    pairs = first.select("first", second).groupBy("first", "second").agg(F.count(F.lit(1)).alias("orders_together"))
    holding = pairs.where(F.col("first") == F.col("second"))
    both = F.explode(F.array(F.struct("first", "second"), F.struct(F.col("second").alias("first"), F.col("first").alias("second"))))
    directed = pairs.where(F.col("first") != F.col("second")).select(both.alias("pair"), "orders_together")
    known = directed.select(F.col("pair.first").alias("product_id"), F.col("pair.second").alias("partner_id"), "orders_together")
    for column, name in (("product_id", "_own"), ("partner_id", "_partner")):
        known = known.join(holding.select(F.col("first").alias(column), F.col("orders_together").alias(name)), column)
    best = Window.partitionBy("product_id").orderBy(F.col("orders_together").desc(), "_partner", "partner_id")
    ranked = known.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    share = F.col("orders_together") / F.col("_own")
    total = baskets.agg(F.count(F.lit(1)).alias("_all"))  # a single row
    return ranked.crossJoin(total).select(
        "product_id",
        "rank",
        "partner_id",
        "orders_together",
        share.alias("share"),
        (share / (F.col("_partner") / F.col("_all"))).alias("lift"),
    )


# DuckDB statement over the raw tables that states what the analysis returns.
PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH {SALES_LINES_CTE},
basket AS (
  SELECT DISTINCT o.id, i.product_id FROM bronze_orders o JOIN bronze_order_items i ON i.order_id = o.id
  JOIN products p ON p.id = i.product_id WHERE o.status IN ('Approved', 'Delivered')
),
holding AS (SELECT product_id, count(*) AS n FROM basket GROUP BY product_id),
pairs AS (
  SELECT a.product_id, b.product_id AS partner_id, count(*) AS together
  FROM basket a JOIN basket b ON a.id = b.id AND a.product_id <> b.product_id GROUP BY ALL
)
SELECT p.product_id, CAST(row_number() OVER (
         PARTITION BY p.product_id ORDER BY together DESC, q.n, partner_id) AS INTEGER) AS rank,
       partner_id, together AS orders_together, together / h.n AS share,
       (together / h.n) / (q.n / (SELECT count(DISTINCT id) FROM basket)) AS lift
FROM pairs p JOIN holding h ON h.product_id = p.product_id JOIN holding q ON q.product_id = p.partner_id
QUALIFY rank <= {PARTNERS}"""
