"""Token files against the tokenizer's own output, and bit packing as an exact round trip."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from marketlane.llm import token_files
from marketlane.llm.bit_packing import bits_for, pack_bits, unpack_bits
from marketlane.llm.packing import tokenizer_definition
from marketlane.llm.token_files import TokenFile, file_bytes, read_documents, read_range, token_file_documents, write_token_files


@settings(max_examples=200, deadline=None)
@given(st.integers(1, 64), st.data())
def test_packed_numbers_come_back(bits, data):
    values = data.draw(st.lists(st.integers(0, 2**bits - 1), max_size=40))
    packed = pack_bits(np.array(values, np.uint64), bits)
    assert len(packed) == (len(values) * bits + 7) // 8
    assert unpack_bits(packed, bits, len(values)).tolist() == values


def test_long_runs_of_packed_numbers():
    values = np.random.default_rng(1).integers(0, 2**13, 200_003)
    assert (unpack_bits(pack_bits(values, 13), 13, len(values)) == values).all()
    assert [bits_for(n) for n in (0, 1, 2, 255, 256, 49_407)] == [1, 1, 2, 8, 9, 16]


def test_any_range_of_a_file(monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 64)
    documents = [np.arange(n, dtype="<u4") % 1000 for n in (1, 700, 63, 64, 2)]
    held = TokenFile(file_bytes([4, 5, None, 7, 8], documents, 10) + token_files.END_MARK.encode())
    ids = np.concatenate(documents)
    assert held.has_id.tolist() == [True, True, False, True, True]
    for start, end in [(0, 1), (0, 830), (63, 65), (64, 128), (700, 5000), (829, 830), (9, 9), (-5, 3)]:
        assert held.ids(start, end).tolist() == ids[max(0, start) : end].tolist()
    with pytest.raises(ValueError):
        TokenFile(file_bytes([4], documents[:1], 10))


def expected(rows):
    """(doc_id, start, n_tokens, crc32) by tokenizing whole texts one after another."""
    tokenizer, start, found = Tokenizer.from_str(tokenizer_definition()), 0, []
    for doc_id, text in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        found.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    return found


def test_sample_documents(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text").collect()
    found = token_file_documents(spark, f"{data_root}/sf0.01").collect()
    assert sorted(map(tuple, found)) == expected(sorted(map(tuple, rows)))


def test_odd_rows_small_files_and_ranges(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "FILE_IDS", 50)
    monkeypatch.setattr(token_files, "RETURNED_BYTES", 64)
    rows = [(9, None, 1), (3, "", 2), (-4, "two words", 3), (7, "long " * 3000, 4), (5, "Ünïcode 漢字 \u0000", 5), (8, "same", 6)]
    rows += [(8, "same", 7), (None, "no id", 8)] + [(100 + i, f"text number {i}", 0) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int").repartition(5)
    path = str(tmp_path / "files")
    write_token_files(docs, tokenizer_definition(), path)
    found = read_documents(spark, path).collect()
    want = expected(sorted([r[:2] for r in rows], key=lambda r: (r[0] is not None, r[0] or 0)))
    assert sorted((r.start, r.doc_id, r.n_tokens, zlib.crc32(r.ids)) for r in found) == [(s, d, n, c) for d, s, n, c in want]
    stream = b"".join(bytes(r.ids) for r in sorted(found, key=lambda r: r.start))
    for start, end in [(0, 5), (40, 3100), (0, len(stream) // 4), (len(stream), len(stream) + 5)]:
        parts = sorted(read_range(spark, path, start, end).collect())
        assert b"".join(bytes(p.ids) for p in parts) == stream[4 * start : 4 * end]


def test_no_documents(spark, tmp_path):
    path = str(tmp_path / "none")
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), tokenizer_definition(), path)
    assert read_documents(spark, path).collect() == []
