"""Phrase mining against counting every phrase in plain Python, and the filters as an exact round trip."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketlane.llm import collocations as module
from marketlane.llm.collocations import collocations, document_collocations
from marketlane.llm.quotient_filter import merged, pack_counts, pack_keys, permuted, restored, unpack_counts, unpack_keys

COLUMNS = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


@settings(max_examples=200, deadline=None)
@given(st.integers(2, 64), st.data())
def test_keys_and_counts_come_back(bits, data):
    numbers = st.dictionaries(st.integers(0, 2**bits - 1), st.integers(1, 2**40), min_size=1, max_size=50)
    filters = []
    for found in data.draw(st.lists(numbers, min_size=1, max_size=4)):
        values = permuted(np.array(list(found), np.uint64), bits)
        assert restored(values, bits).tolist() == list(found)
        order = np.argsort(values)
        counts = np.array(list(found.values()))[order]
        keys = unpack_keys(pack_keys(values[order]))
        assert keys.tolist() == values[order].tolist()
        assert unpack_counts(pack_counts(counts), len(counts)).tolist() == counts.tolist()
        filters.append((found, (keys, counts)))
    values, counts = merged([made for _, made in filters])
    want = sum((Counter(found) for found, _ in filters), Counter())
    assert dict(zip(restored(values, bits).tolist(), counts.tolist())) == want


def brute_force(rows, min_count=100, longest=5, top=2000):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts, sizes = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            counts.update((lang, *words[i:j]) for i in range(len(words)) for j in range(i + 1, min(i + longest, len(words)) + 1))
    found = {key: a for key, a in counts.items() if len(key) > 2 and a >= min_count}
    inside = {
        (key[0], *key[i:j])
        for key, a in found.items()
        for i in range(1, len(key))
        for j in range(i + 2, len(key) + 1)
        if j - i < len(key) - 1 and a >= counts[(key[0], *key[i:j])]
    }
    best = {}
    for key, a in found.items():
        if key not in inside:
            lang, words = key[0], key[1:]
            cuts = [(counts[lang, *words[:k]], counts[lang, *words[k:]]) for k in range(1, len(words))]
            left, right = min(cuts, key=lambda c: 1000 * a * sizes[lang] // (c[0] * c[1]))
            score = 1000 * a * sizes[lang] // (left * right)
            best.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), left, right))
    return [
        (lang, rank, phrase.decode(), -a, left, right, sizes[lang], -score)
        for lang in sorted(best)
        for rank, (score, a, phrase, left, right) in enumerate(sorted(best[lang])[:top], 1)
    ]


def rows_of(frame):
    return sorted(map(tuple, frame.select(COLUMNS).collect()))


def test_sample_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("lang", "text")
    want = brute_force(docs.collect())
    assert want and rows_of(document_collocations(spark, f"{data_root}/sf0.01")) == want


@pytest.mark.parametrize("min_count, longest, top", [(2, 5, 2000), (3, 4, 7), (1, 2, 50)])
def test_random_words_in_small_blocks(spark, monkeypatch, min_count, longest, top):
    monkeypatch.setattr(module, "BLOCK_WORDS", 40)
    monkeypatch.setattr(module, "PART_BYTES", 30)
    monkeypatch.setattr(module, "RANGE_WORDS", 16)
    rng = np.random.default_rng(3)
    words = ["a", "B", "b", "straße", "É", "é", " ", "don't", "x\u0000", "漢字"]
    ends = [" ", " ", " ", "\t ", ". ", "\n", "?!", "\r\n", ",", "\x0b"]
    texts = ["".join(rng.choice(words) + rng.choice(ends) for _ in range(rng.integers(0, 60))) for _ in range(80)]
    rows = [(["en", "de", None, ""][i % 4], text, i) for i, text in enumerate(texts)]
    rows += [("en", None, 1), (None, "", 2), ("fr", " \t", 3), ("fr", "lone", 4), ("en", "again and again " * 300, 5)] + [("en", "same words here", 6)] * 9
    frame = spark.createDataFrame(rows, "lang string, text string, n long").repartition(5)
    assert rows_of(collocations(frame, min_count, longest, top)) == brute_force([r[:2] for r in rows], min_count, longest, top)


def test_no_phrases(spark):
    schema = "lang string, text string"
    assert collocations(spark.createDataFrame([], schema)).collect() == []
    assert collocations(spark.createDataFrame([("en", "a few words"), ("en", None)], schema)).collect() == []
