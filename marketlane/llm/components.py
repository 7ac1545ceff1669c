"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlane.llm.common import stored


def _to_smallest(links: DataFrame, only_smaller: bool) -> DataFrame:
    """Link each node's neighbours to the smallest of them and the node itself.

    With ``only_smaller``, a node looks at its smaller neighbours and moves along
    with them; otherwise it moves its larger neighbours only. Neither changes
    which nodes are connected.
    """
    seen = links.select("a", "b")
    if not only_smaller:
        seen = seen.union(links.select("b", "a"))
    # Here ``a`` is the node that looks and ``b`` its neighbour; links point from larger to smaller.
    lowest = seen.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
    lowest = lowest.select("node", F.least("node", "low").alias("low"))
    moved = seen.join(lowest, F.col("a") == F.col("node"))
    if only_smaller:
        pairs = moved.select(F.col("b").alias("a"), "low").union(lowest.select("node", "low"))
    else:
        pairs = moved.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), "low")
    return pairs.where(F.col("a") != F.col("low")).select("a", F.col("low").alias("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is named by its smallest node.

    Repeatedly links all nodes to the smallest one nearby, in turns over larger
    and over smaller neighbours, until every component is a star. The number of
    turns grows with the logarithm of a component's size. Nodes with very many
    links are combined before the shuffle, or split by Spark's skew handling.
    Loops and repeated links are ignored.
    """
    larger, smaller = F.greatest("a", "b"), F.least("a", "b")
    links = stored(links.where("a != b").select(larger.alias("a"), smaller.alias("b")).distinct(), "links")
    state = None
    while True:
        # The same links again mean that nothing moved.
        now = links.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct()
            )
        state = now
        links = stored(_to_smallest(_to_smallest(links, only_smaller=False), only_smaller=True), "links")
