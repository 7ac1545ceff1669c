"""Find hard negatives: vectors of another label that score nearly as high as an anchor's true neighbours.

Vectors are dealt to shards of bounded size, stored by dimension. An anchor reads
the dimensions in the order of its own largest components. What a vector has
scored so far, plus the least and the most that the dimensions left can add,
bounds its final score. Vectors that can't be among the results any more drop
out, so most are never read to the end. The few left are scored in full.

Anchors travel to the shards in blocks. The first pass finds each anchor's best
vectors of its own label. The second looks for those of other labels whose scores
lie in a window below each of these.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlane.llm.common import stored

SCALE = 256
ANCHOR_EVERY = 100
POSITIVES = 5
NEGATIVES = 5
LEAST_PERCENT = 80
MOST_PERCENT = 100
SHARD_COMPONENTS = 1 << 20
BLOCK_ANCHORS = 128
STEP = 8  # dimensions read between two looks at the bounds

LOWEST, HIGHEST = -(2**63), 2**63 - 1
EXACT = 2**53  # whole numbers up to here are exact as floating-point numbers


class Shard:
    """Vectors of one length, stored by dimension."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels = ids, labels
        self.columns = np.ascontiguousarray(np.floor(vectors.astype(np.float64) * SCALE).T)
        self.least, self.most = self.columns.min(axis=1), self.columns.max(axis=1)

    def scores(self, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        """Inner products with ``query`` as 64-bit numbers; any beyond that range become its nearest end."""
        if self.is_exact(query):
            return (query @ self.columns[:, rows]).astype(np.int64)
        weights = list(map(int, query))
        found = [sum(w * int(x) for w, x in zip(weights, column)) for column in self.columns[:, rows].T.tolist()]
        return np.array([min(max(score, LOWEST), HIGHEST) for score in found], np.int64)

    def is_exact(self, query: np.ndarray) -> bool:
        with np.errstate(over="ignore"):
            return float(np.abs(query) @ np.maximum(-self.least, self.most).clip(0)) < EXACT if len(query) else True

    def search(
        self, query: np.ndarray, rows: np.ndarray, windows: Sequence[tuple[int, int]], top: int
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """(ids, scores) of the ``top`` best of ``rows`` with a score in each window, ties to smaller ids."""
        if self.is_exact(query):
            rows = self.candidates(query, rows, windows, top)
        scores = self.scores(rows, query)
        found = []
        for low, high in windows:
            inside = np.flatnonzero((scores >= low) & (scores <= high))
            best = inside[np.lexsort((self.ids[rows[inside]], ~scores[inside]))[:top]]
            found.append((self.ids[rows[best]], scores[best]))
        return found

    def candidates(self, query: np.ndarray, rows: np.ndarray, windows: Sequence[tuple[int, int]], top: int) -> np.ndarray:
        """Drop the rows whose bounds show that they are in no result."""
        order = np.argsort(-np.abs(query), kind="stable")
        ends = np.stack([query * self.least, query * self.most])[:, order]
        # What the dimensions from each place in the order on can still add.
        least, most = (np.append(np.cumsum(end[::-1])[::-1], 0) for end in (ends.min(axis=0), ends.max(axis=0)))
        read = np.zeros(len(rows))
        for start in range(0, len(order) - STEP, STEP):
            if len(rows) <= top:
                break
            dimensions = order[start : start + STEP]
            read += query[dimensions] @ self.columns[np.ix_(dimensions, rows)]
            lower, upper = read + least[start + STEP], read + most[start + STEP]
            kept = np.zeros(len(rows), bool)
            for low, high in windows:
                sure = lower[(lower >= low) & (upper <= high)]
                bar = max(low, np.partition(sure, -top)[-top]) if len(sure) >= top else low
                kept |= (upper >= bar) & (lower <= high)
            if not kept.all():
                rows, read = rows[kept], read[kept]
        return rows


def usable(vectors: DataFrame, id_column: str, vector_column: str, label_column: str) -> DataFrame:
    """(vec_id, label, vector) of the rows that take part."""
    numbers = F.transform(vectors[vector_column], lambda x: x.cast("double"))
    finite = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(
        vectors[id_column].cast("long").alias("vec_id"), vectors[label_column].cast("long").alias("label"), numbers.alias("vector")
    ).where(vectors[id_column].isNotNull() & vectors[label_column].isNotNull() & finite)
    return stored(rows, "negatives-vectors")


def scan(vectors: DataFrame, anchors: DataFrame, same_label: bool, top: int, percents: tuple[int, int]) -> DataFrame:
    """Search every shard for every anchor: (anchor_id, bound, vec_id, score), the ``top`` best of each shard.

    ``anchors`` is (vec_id, label, vector, bounds). A score must lie between the
    ``percents`` of one of the ``bounds``; a null bound takes any score.
    """
    size = vectors.agg(F.count(F.lit(1)), F.sum(F.size("vector").cast("long") + 1)).first()
    shards = max(1, -(-(size[1] or 0) // SHARD_COMPONENTS))
    blocks = max(1, -(-anchors.count() // BLOCK_ANCHORS))
    # Rows are dealt out in turn, so that ids and labels do not matter.
    dealt = vectors.select(
        F.pmod(F.monotonically_increasing_id(), F.lit(shards)).cast("int").alias("shard"), F.struct("*").alias("own")
    )
    asked = anchors.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(blocks))).agg(F.collect_list(F.struct(*anchors.columns)).alias("asked"))
    sent = asked.select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), "asked")
    both = dealt.unionByName(sent, allowMissingColumns=True)
    # Each task first gets the vectors of its shard, then the anchors.
    placed = both.repartitionById(shards, F.col("shard")).sortWithinPartitions(F.col("asked").isNotNull())

    def windows(bounds: list[int | None]) -> list[tuple[int, int]]:
        least, most = percents
        return [(LOWEST, HIGHEST) if b is None else (-(-least * b // 100), most * b // 100) for b in bounds]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple]] = {}
        built: dict[int, Shard] = {}
        for batch in batches:
            own = batch.column(0).drop_null()
            ids, labels, lists = (own.field(i) for i in range(3))
            lengths = lists.value_lengths().to_numpy()
            for length in np.unique(lengths).tolist():
                chosen = pa.array(np.flatnonzero(lengths == length))
                matrix = lists.take(chosen).flatten().to_numpy().reshape(len(chosen), length)
                held.setdefault(length, []).append((ids.take(chosen).to_numpy(), labels.take(chosen).to_numpy(), matrix))
            for anchors in batch.column(1).drop_null():
                built |= {length: Shard(*map(np.concatenate, zip(*parts))) for length, parts in held.items()}
                held.clear()
                found = []
                for anchor in anchors.as_py():
                    shard = built.get(len(anchor["vector"]))
                    if shard is None:
                        continue
                    chosen = ((shard.labels == anchor["label"]) == same_label) & (shard.ids != anchor["vec_id"])
                    query = np.floor(np.array(anchor["vector"], np.float64) * SCALE)
                    results = shard.search(query, np.flatnonzero(chosen), windows(anchor["bounds"]), top)
                    for bound, (ids, scores) in zip(anchor["bounds"], results):
                        found += [(anchor["vec_id"], bound, *pair) for pair in zip(ids.tolist(), scores.tolist())]
                columns = [pa.array(values, pa.int64()) for values in (zip(*found) if found else [[]] * 4)]
                yield pa.RecordBatch.from_arrays(columns, names=["anchor_id", "bound", "vec_id", "score"])

    return placed.select("own", "asked").mapInArrow(run, "anchor_id long, bound long, vec_id long, score long")


def hard_negatives(
    vectors: DataFrame,
    every: int = ANCHOR_EVERY,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    percents: tuple[int, int] = (LEAST_PERCENT, MOST_PERCENT),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """Hard negatives of the vectors whose id is divisible by ``every``.

    Returns (anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score). Scores are inner products of components ``floor(SCALE * x)``.
    An anchor's positives are its ``positives`` best other vectors of the same
    label. Each gets its ``negatives`` best vectors of other labels that score
    between the two ``percents`` of the positive's score. Ties go to smaller ids.

    Rows without an id, label or vector, or with a missing or non-finite
    component, take no part. Only vectors of the same length are compared; those
    without components score 0. Repeated rows are each found, but only one row of
    an id is an anchor. Scores beyond 64 bits become the nearest 64-bit number.
    Other columns do not matter, and without anchors the result is empty.
    """
    rows = usable(vectors, id_column, vector_column, label_column)
    anchors = rows.where(F.col("vec_id") % every == 0).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("own"))
    anchors = stored(anchors.select("vec_id", "own.*"), "negatives-anchors")

    def best(found: DataFrame, top: int, *groups: str) -> DataFrame:
        order = Window.partitionBy(*groups).orderBy(F.col("score").desc(), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)

    whole = anchors.withColumn("bounds", F.array(F.lit(None).cast("long")))
    near = best(scan(rows, whole, True, positives, percents), positives, "anchor_id")
    near = stored(near.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("bound")), "negatives-positives")
    bounds = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("bound").alias("bounds"))
    found = best(scan(rows, anchors.join(bounds, "vec_id"), False, negatives, percents), negatives, "anchor_id", "bound")
    return found.join(near, ["anchor_id", "bound"]).select(
        "anchor_id",
        "positive_id",
        "rank",
        F.col("vec_id").alias("negative_id"),
        F.col("bound").alias("positive_score"),
        F.col("score").alias("negative_score"),
    )
