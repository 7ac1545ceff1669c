"""Near-duplicate groups against all-pairs comparison, on made-up texts and on the sample documents."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlane.llm.components import components
from marketlane.llm.near_duplicates import (
    allowed_misses,
    allowed_parity_difference,
    drop_near_duplicates,
    near_duplicates,
    parity_sketch,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {upper: upper + 32 for upper in range(65, 91)}


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = WORD.findall((text or "").translate(LOWER))
    size = min(5, len(words))
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if size else set()


def smallest_reachable(nodes, links) -> dict[int, int]:
    group = {node: node for node in nodes}

    def top(node):
        while group[node] != node:
            node = group[node]
        return node

    for a, b in links:
        low, high = sorted((top(a), top(b)))
        group[high] = low
    return {node: top(node) for node in nodes}


def expected(rows: list[tuple[int, str | None]]) -> dict[int, tuple[int, int]]:
    """(size of the shingle set, group) of each document, found by comparing all pairs."""
    sets = {doc_id: shingles(text) for doc_id, text in rows}
    links = [
        (a, b) for a, b in combinations(sorted(sets), 2)
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    ]
    groups = smallest_reachable(sets, links)
    return {doc_id: (len(sets[doc_id]), groups[doc_id]) for doc_id in sets}


def found(result) -> dict[int, tuple[int, int]]:
    rows = result.collect()
    assert all(row.kept == (row.doc_id == row.component_id) for row in rows)
    return {row.doc_id: (row.n_shingles, row.component_id) for row in rows}


def made_up_texts() -> list[tuple[int, str | None]]:
    """Chains of edits, copies, short texts and texts of no words."""
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]
    texts: list[str | None] = [None, "", " \t\n", "One two", "one TWO", "one two three", "É é", "é é", "a b c d e", "A b  c\nd e"]
    for _ in range(12):
        words = rng.choices(vocabulary, k=rng.randint(20, 150))
        for _ in range(rng.randint(1, 12)):
            texts.append(" ".join(words))
            words = list(words)
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
    ids = rng.sample(range(1000), len(texts))
    return list(zip(ids, texts))


def test_groups_equal_those_of_all_pairs(spark):
    rows = made_up_texts()
    assert found(near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))) == expected(rows)


def test_groups_of_the_sample_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    rows = [(row.doc_id, row.text) for row in docs.collect()]
    assert found(near_duplicates(docs)) == expected(rows)


def test_a_large_group_of_near_copies_is_one_group(spark):
    """Every copy differs from every other one, so none falls into another's class."""
    text = " ".join(f"w{i}" for i in range(120))
    rows = [(i, f"{text} x{i}") for i in range(3000)] + [(9000, text.replace("w60", "y"))]
    groups = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).groupBy("component_id").count()
    assert [tuple(row) for row in groups.collect()] == [(0, 3001)]


def test_edited_copies_without_their_original(spark):
    """Most pairs lie close to the limit, and some copies are linked with no other."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(150)]
    rows = []
    for i in range(300):
        edited = list(words)
        for place in rng.sample(range(150), rng.randint(1, 7)):
            edited[place] = f"x{rng.randrange(10**6)}"
        rows.append((i, " ".join(edited)))
    result = found(near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")))
    assert result == expected(rows)
    assert 1 < len({group for _, group in result.values()}) < 300


@pytest.mark.parametrize("size", [1, 30, 400, 3000, 40_000])
def test_odd_sketches_of_linked_sets_stay_within_the_limit(spark, size):
    rng = np.random.default_rng(size)
    found = []
    for _ in range(50):
        shared, left, right = np.split(rng.integers(0, 2**64, 8 * size, np.uint64), [6 * size, 7 * size])
        both = [np.concatenate([shared, own]) for own in (left, right)]  # a similarity of exactly 0.75
        differing = parity_sketch(both[0]) ^ parity_sketch(both[1])
        found.append(int(np.unpackbits(differing.view(np.uint8)).sum()))
    limit = spark.range(1).select(allowed_parity_difference(F.lit(14 * size))).first()[0]
    assert max(found) <= limit <= 2 * size + 1


def test_odd_rows(spark):
    schema = "text string, doc_id long, band string, component_id int, kept string, id long, shingles int"
    rows = [
        ("a b c d e f", 5, "x", 1, "y", 2, 3),
        ("a b c d e f", 5, "x", 1, "y", 2, 3),
        ("a b c d e f", None, "x", 1, "y", 2, 3),
        (None, 7, None, None, None, None, None),
        ("A b c d e f", 3, None, None, None, None, None),
        ("word " * 200_000, 8, None, None, None, None, None),
    ]
    docs = spark.createDataFrame(rows, schema)
    result = sorted(map(tuple, near_duplicates(docs).collect()), key=str)
    assert result == sorted(
        [(5, 2, 3, False), (5, 2, 3, False), (None, 2, None, True), (7, 0, 7, True), (3, 2, 3, True), (8, 1, 8, True)], key=str
    )
    kept = drop_near_duplicates(docs)
    assert kept.schema == docs.schema
    assert sorted((row.doc_id for row in kept.collect()), key=str) == [3, 7, 8, None]
    assert near_duplicates(docs.limit(0)).count() == 0
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_one_row_of_a_repeated_id_stays(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (2, None), (2, None), (3, "c")], "doc_id long, text string")
    assert sorted(row.doc_id for row in drop_near_duplicates(docs).collect()) == [1, 2, 3]


@pytest.mark.parametrize("trials", [16, 64, 208])
def test_the_limit_of_misses_rises_with_the_trials_and_leaves_room(trials):
    limit = allowed_misses(trials)
    assert trials * 0.25 < limit < trials
    assert allowed_misses(trials, miss=1e-9) >= limit


def test_components_of_long_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(300)] + [(1000, i) for i in range(1001, 1500)] + [(2001, 2000), (2000, 2000)]
    result = components(spark.createDataFrame(links, "a long, b long"))
    nodes = {node for link in links for node in link}
    assert {row.node: row.component for row in result.collect()} == smallest_reachable(nodes, links)
    assert result.groupBy("node").count().where(F.col("count") > 1).count() == 0
