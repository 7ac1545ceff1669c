"""Hard negatives against all inner products."""

from __future__ import annotations

import math

import numpy as np
import pytest

from marketlane.llm import hard_negatives as module
from marketlane.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def brute_force(rows, every=100, positives=5, negatives=5):
    usable = [
        (i, [math.floor(x * 256) for x in vector], label)
        for i, vector, label in rows
        if None not in (i, vector, label) and all(x is not None and math.isfinite(x) for x in vector)
    ]
    anchors = {}
    for i, vector, label in usable:
        if i % every == 0:
            anchors[i] = min(anchors.get(i, (label, vector)), (label, vector))
    result = []
    for anchor, (own, query) in anchors.items():
        scored = sorted(
            (-min(max(sum(a * b for a, b in zip(query, vector)), -(2**63)), 2**63 - 1), i, label)
            for i, vector, label in usable
            if i != anchor and len(vector) == len(query)
        )
        for score, positive, _ in [row for row in scored if row[2] == own][:positives]:
            near = [row for row in scored if row[2] != own and -80 * score <= -100 * row[0] <= -100 * score][:negatives]
            result += [(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(near, 1)]
    return sorted(result)


def test_sample_vectors(spark, data_root):
    vectors = spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet")
    want = brute_force([(r.vec_id, r.embedding, r.label) for r in vectors.collect()])
    assert want and sorted(map(tuple, hard_negatives(vectors).collect())) == want


@pytest.mark.parametrize("shape, labels", [((600, 24), 3), ((300, 2), 2), ((200, 1), 2), ((250, 40), 250)])
def test_ties_and_odd_vectors(spark, monkeypatch, shape, labels):
    monkeypatch.setattr(module, "SHARD_COMPONENTS", 1500)
    monkeypatch.setattr(module, "BLOCK_ANCHORS", 2)
    rng = np.random.default_rng(8)
    vectors = np.round(rng.normal(0.2, 0.5, shape) * 4) / 4
    rows = [(i, vector.tolist(), int(rng.integers(labels))) for i, vector in enumerate(vectors)]
    width = shape[1]
    rows += [(1000, None, 1), (1100, [None] * width, 1), (1200, [float("nan")] * width, 0), (1300, [float("-inf")] * width, 0)]
    rows += [(None, [1.0] * width, 0), (1400, [1.0] * width, None), (1500, [], 0), (1501, [], 0), (1502, [], 1), (0, [1.0] * width, 1)]
    rows += [(1600, [1e9] * width, 0), (1601, [1e9] * width, 0), (1602, [0.9e9] * width, 1), (1700, [3e38] * width, 1), (1701, [1.0] * 3, 1)]
    rows += [(1702 + i, [2.0] * width, i % 2) for i in range(40)]
    frame = spark.createDataFrame([(*row, "x") for row in rows], SCHEMA)
    assert sorted(map(tuple, hard_negatives(frame).collect())) == brute_force([(i, v and [x if x is None else float(np.float32(x)) for x in v] if v else v, n) for i, v, n in rows])


def test_no_vectors(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA)).collect() == []
    assert hard_negatives(spark.createDataFrame([(100, [1.0], 1, "x")], SCHEMA)).collect() == []
