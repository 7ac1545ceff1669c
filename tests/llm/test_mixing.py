"""Source mixing: targets against repeated sharing, and words taken against targets."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from marketlane.llm.mixing import mix_documents, mix_plan, mixed_sources


def shared_out(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Give every source its share by weight; cut it at twice its size and share the rest again."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {name: (3, 1, 2)[i % 3] for i, name in enumerate(names)}
    target, left, open_ = {}, 1.5 * sum(sizes.values()), set(names)
    while open_:
        total = sum(weight[name] for name in open_)
        above = {name for name in open_ if left * weight[name] / total > 2 * sizes[name]}
        if not above:
            return target | {name: left * weight[name] / total for name in open_}
        for name in above:
            target[name] = 2.0 * sizes[name]
        left -= sum(target[name] for name in above)
        open_ -= above
    return target


def check(rows, docs):
    sizes = {doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for doc_id, text, _ in docs}
    by_source, taken = Counter(), defaultdict(int)
    for doc_id, _, source in docs:
        by_source[source] += sizes[doc_id]
    source = {doc_id: s for doc_id, _, s in docs}
    targets = shared_out(dict(by_source))
    assert len(rows) == len(docs)
    for row in rows:
        assert row["size"] == sizes[row.doc_id] and row.source_size == by_source[source[row.doc_id]]
        assert row.target == pytest.approx(targets[source[row.doc_id]], rel=1e-9, abs=1e-6)
        assert row.taken % max(1, row["size"]) == 0 and 0 <= row.taken <= 2 * row["size"]
        taken[source[row.doc_id]] += row.taken
    return targets, taken


def test_sample_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = [(r.doc_id, r.text, r.source) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    first, again = mixed_sources(spark, folder).collect(), mixed_sources(spark, folder).collect()
    assert sorted(first) == sorted(again)
    targets, taken = check(first, docs)
    for source, target in targets.items():
        assert taken[source] == pytest.approx(target, rel=0.1)


def test_odd_rows(spark):
    docs = [(1, None, "a"), (2, "", None), (3, "x y z", None), (4, "one " * 50, "é"), (5, "two " * 3, "Z"), (6, "", "b"), (7, "w", "z")]
    frame = spark.createDataFrame([(*d, 1, "x", 2) for d in docs], "doc_id long, text string, source string, size int, rate string, seed int")
    check(mix_plan(frame).collect(), docs)
    assert mix_plan(frame.limit(0)).count() == 0
    assert mix_documents(frame.limit(0)).count() == 0
    only_empty = frame.where("text IS NULL OR text = ''")
    assert [r.taken for r in mix_plan(only_empty).collect()] == [0, 0, 0]


def test_documents_are_repeated_as_planned(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").selectExpr("*", "1 AS rate", "2 AS mix_rate", "3 AS of")
    mixed = mix_documents(docs)
    assert mixed.schema == docs.schema
    copies = Counter(r.doc_id for r in mixed.collect())
    for row in mix_plan(docs).where("size > 0").collect():
        assert copies[row.doc_id] * row["size"] == row.taken
