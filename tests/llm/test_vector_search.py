"""The index search against all inner products."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlane.llm import vector_search
from marketlane.llm.vector_search import embedding_neighbours, nearest_vectors


def brute_force(rows, every=50, top=5):
    usable = [(i, [int(np.floor(np.float64(x) * 256)) for x in v]) for i, v in rows if v is not None and i is not None
              and all(x is not None and np.isfinite(x) for x in v)]
    result = set()
    for query, vector in {i: v for i, v in usable if i % every == 0}.items():
        scored = [(-min(max(sum(a * b for a, b in zip(vector, v)), -(2**63)), 2**63 - 1), i) for i, v in usable if i != query and len(v) == len(vector)]
        result |= {(query, rank, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:top], 1)}
    return result


def test_sample_vectors(spark, data_root):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet").collect()]
    assert {tuple(r) for r in embedding_neighbours(spark, f"{data_root}/sf0.1").collect()} == brute_force(rows)


@pytest.mark.parametrize("shape", [(400, 8), (3, 4), (1, 4), (300, 1)])
def test_ties_and_odd_vectors(spark, shape, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_VECTORS", 64)
    rng = np.random.default_rng(5)
    vectors = rng.integers(-2, 3, shape) / 2
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    if len(rows) > 200:
        rows += [(1000, None), (1050, [None] * shape[1]), (1100, [float("nan")] * shape[1]), (1150, [float("inf")] * shape[1]),
                 (None, [1.0] * shape[1]), (1200, [0.0] * shape[1])]
        rows += [(1250, []), (1251, []), (1300, [1e9] * shape[1]), (1301, [-1e9] * shape[1]), (1350, [4e6] * shape[1]), (1400, [2.0**120] * shape[1])]
    frame = spark.createDataFrame([(*row, "x", 1) for row in rows], "vec_id long, embedding array<float>, score string, rank int")
    assert {tuple(r) for r in nearest_vectors(frame).collect()} == brute_force(rows)


def test_no_vectors(spark):
    assert nearest_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
    assert nearest_vectors(spark.createDataFrame([(1, [1.0])], "vec_id long, embedding array<float>")).count() == 0


def test_vectors_move_once_however_many_query_blocks_there_are(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_VECTORS", 100)
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 4)
    vectors = spark.range(0, 1000, 1, 1).selectExpr("id AS vec_id", "array(double(id), 1D) AS vector")
    queries = vectors.where("vec_id % 50 = 0")
    placed = vector_search.dealt(vectors, queries)
    parts = placed.groupBy(F.spark_partition_id()).agg(F.count("own"), F.sum(F.size("asked"))).collect()
    assert [tuple(part)[1:] for part in sorted(parts)] == [(100, 20)] * 10
