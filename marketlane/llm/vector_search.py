"""Exact top-k search by inner product over an impact-ordered index.

Components are whole numbers. Vectors are dealt to shards of bounded size. For
each dimension, a shard lists its vectors by component, cut into segments of
neighbouring values.

A query knows the most that each segment can add to a score, its impact, and
reads the segments of all dimensions by falling impact. An accumulator per
vector then gives an upper bound: what was read, plus at most the next impact
for each dimension not yet read. Vectors whose bound lies below the k-th best
exact score seen so far are out, by proof. Reading stops once few are left, and
those are scored exactly.

Every vector moves to its shard once. The queries follow in blocks, of which a
task holds a few at a time next to its shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlane.llm.common import stored, table

SCALE = 256
TOP = 5
QUERY_EVERY = 50
SHARD_VECTORS = 8192
BLOCK_QUERIES = 128
LEVEL_WIDTH = 16  # component values per segment

ROUNDS = 8  # parts in which the segments are read, with a test after each
FEW = 0.3  # share of a shard's vectors left at which exact scores are cheaper than further reading


def whole_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """(vec_id, vector) with components ``floor(SCALE * x)``; vectors with a missing or non-finite component go."""
    component = F.col(vector_column)

    def whole(x):
        scaled = x.cast("double") * SCALE
        # From 2^52 on every double is a whole number, and the largest do not fit into a long.
        return F.when(F.abs(scaled) < 2.0**52, F.floor(scaled).cast("double")).otherwise(scaled)

    finite = F.forall(component, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col(id_column).isNotNull() & component.isNotNull() & finite).select(
        F.col(id_column).cast("long").alias("vec_id"),
        F.transform(component, whole).alias("vector"),
    )


class Shard:
    """One shard of the index, ready for queries."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids = ids
        self.largest = np.abs(vectors).max(axis=0)
        # Larger numbers stay doubles, which hold them as they are.
        self.vectors = vectors.astype(np.int32) if self.largest.max(initial=0) < 2**31 else vectors
        listed = np.argsort(self.vectors, axis=0, kind="stable").T
        self.segments: list[np.ndarray] = []
        limits = []
        for dimension, order in enumerate(listed):
            values = self.vectors[order, dimension]
            starts = np.flatnonzero(np.diff(values // LEVEL_WIDTH, prepend=values[0] // LEVEL_WIDTH - 1))
            for start, end in zip(starts, [*starts[1:], len(values)]):
                self.segments.append(order[start:end])
                limits.append((dimension, values[start], values[end - 1]))
        self.dimension, self.lowest, self.highest = np.array(limits, np.float64).reshape(-1, 3).T
        self.dimension = self.dimension.astype(np.intp)
        self.sizes = np.array([len(segment) for segment in self.segments])

    def exact(self, rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Inner products of some of the vectors with ``weights``."""
        return self.vectors[rows].astype(np.int64) @ weights

    def ranked(self, rows: np.ndarray, scores: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
        best = np.lexsort((self.ids[rows], ~scores))[:top]
        return self.ids[rows][best], scores[best]

    def search_large(self, query_id: int, query: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
        """As :meth:`search`, for numbers of any size; scores beyond 64 bits become the nearest 64-bit number."""
        rows, weights = np.flatnonzero(self.ids != query_id), list(map(int, query.tolist()))
        scores = [sum(w * int(x) for w, x in zip(weights, vector)) for vector in self.vectors[rows].tolist()]
        return self.ranked(rows, np.array([min(max(s, -(2**63)), 2**63 - 1) for s in scores], np.int64), top)

    def search(self, query_id: int, query: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
        """(ids, scores) of the best vectors other than the query's own, ties to smaller ids."""
        # Impacts are at most twice as large as the scores, and are counted in the same number.
        with np.errstate(over="ignore"):
            reach = np.abs(query.astype(np.float64)) @ self.largest
        if not len(query) or reach * 4 * (len(query) + 1) >= 2**53:
            return self.search_large(query_id, query, top)
        weights = query.astype(np.int64)
        weight = weights[self.dimension]
        most = np.maximum(weight * self.lowest, weight * self.highest).astype(np.int64)
        # Each dimension adds at least its weakest segment's limit; impacts count from there.
        floor = np.full(len(weights), np.iinfo(np.int64).max)
        np.minimum.at(floor, self.dimension, most)
        impact = most - floor[self.dimension]
        order = np.argsort(-impact, kind="stable")
        read = np.cumsum(self.sizes[order])
        # The accumulator holds the impacts read and, in its lowest bits, how many dimensions they came from.
        counting = 1 << len(weights).bit_length()
        added = (impact * counting + 1)[order].astype(np.float64)
        found = np.zeros(len(self.ids))
        left, bar, done = np.flatnonzero(self.ids != query_id), -np.inf, 0
        for part in range(1, ROUNDS + 1):
            end = int(np.searchsorted(read, read[-1] * part / ROUNDS)) + 1
            if end == done:  # the last segment read was longer than this part
                continue
            chosen = order[done:end]
            postings = np.concatenate([self.segments[segment] for segment in chosen.tolist()])
            found += np.bincount(postings, np.repeat(added[done:end], self.sizes[chosen]), len(found))
            done = end
            following = int(impact[order[end]]) if end < len(order) else 0
            total, dimensions = np.divmod(found[left].astype(np.int64), counting)
            bound = floor.sum() + total + (len(weights) - dimensions) * following
            if len(left) > top:
                likely = left[np.argpartition(-bound, top - 1)[:top]]
                bar = max(bar, self.exact(likely, weights).min())
                left = left[bound >= bar]
            if len(left) <= FEW * len(self.ids) or done >= len(order):
                break
        return self.ranked(left, self.exact(left, weights), top)


def dealt(vectors: DataFrame, queries: DataFrame) -> DataFrame:
    """(own, asked): one partition per shard, with its share of ``vectors`` first and then all ``queries`` in blocks."""
    shards = max(1, -(-vectors.count() // SHARD_VECTORS))
    blocks = max(1, -(-queries.count() // BLOCK_QUERIES))
    # Vectors are dealt out in turn, so that ids do not matter.
    turn = F.pmod(F.monotonically_increasing_id(), F.lit(shards)).cast("int")
    own = vectors.select(turn.alias("shard"), F.struct("vec_id", "vector").alias("own"))
    asked = queries.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(blocks))).agg(
        F.collect_list(F.struct("vec_id", "vector")).alias("asked")
    )
    sent = asked.select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), "asked")
    both = own.unionByName(sent, allowMissingColumns=True)
    placed = both.repartitionById(shards, F.col("shard")).sortWithinPartitions(F.col("asked").isNotNull())
    return placed.select("own", "asked")


def search(vectors: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` best vectors of each query: (query_id, rank, vec_id, score).

    Both sides are (vec_id, vector) with whole components and are read more than
    once, so they should be stored. Only vectors as long as the query are compared.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        built: dict[int, Shard] = {}
        for batch in batches:
            ids, lists = batch.column(0).drop_null().flatten()
            lengths = lists.value_lengths().to_numpy()
            for length in np.unique(lengths).tolist():
                chosen = pa.array(np.flatnonzero(lengths == length))
                matrix = lists.take(chosen).flatten().to_numpy().reshape(len(chosen), length)
                held.setdefault(length, []).append((ids.take(chosen).to_numpy(), matrix))
            for block in batch.column(1).drop_null():
                built |= {length: Shard(*map(np.concatenate, zip(*parts))) for length, parts in held.items()}
                held.clear()
                found = []
                for query in block.as_py():
                    shard = built.get(len(query["vector"]))
                    if shard is not None:
                        best = shard.search(query["vec_id"], np.array(query["vector"], np.float64), top)
                        found.append((np.full(len(best[0]), query["vec_id"], np.int64), *best))
                if found:
                    columns = [pa.array(np.concatenate(values)) for values in zip(*found)]
                    yield pa.RecordBatch.from_arrays(columns, names=["query_id", "vec_id", "score"])

    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    found = dealt(vectors, queries).mapInArrow(run, "query_id long, vec_id long, score long")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_vectors(vectors: DataFrame, every: int = QUERY_EVERY, top: int = TOP, **columns: str) -> DataFrame:
    """Search all ``vectors`` for those whose id is divisible by ``every``.

    Returns (query_id, rank, vec_id, score), ranks from 1, ties to smaller ids.
    A query never finds its own id. Vectors that are null or hold null or
    non-finite components take no part; those without components score 0. Repeated rows are each found, but ask
    once. Without queries or other vectors the result is empty.
    """
    whole = stored(whole_vectors(vectors, **columns), "search-vectors")
    asked = whole.where(F.col("vec_id") % every == 0).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    return search(whole, stored(asked, "search-queries"), top)


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the nearest neighbours of every fiftieth vector of a folder."""
    return nearest_vectors(table(spark, folder, "embeddings"))
