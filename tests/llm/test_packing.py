"""Packing: tokens as the tokenizer gives them for whole texts, and an exact round trip."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from marketlane.llm.packing import TOKENIZER, WordTokenizer, pack, packed_documents, packed_sequences, tokenizer_definition


@pytest.fixture(scope="module")
def whole_texts():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


# Made up to try the limits between words.
ODD_TEXTS = [
    None, "", " ", "\n\n", "a", "Don't stop. It's 5.30, isn't it?", "end.\nNew line,\tand tab", "a.b.c ... d . , e",
    "x\x00y \x0b z q r", "ÄÖÜ ß İstanbul ǅ ſ K", "漢字 かな 한국어 🙂🙂 é", "<|endoftext|> <|endoftext|>.",
    "<|EndOfText|> a<|startoftext|>b", "1,234.56 3. 4,", "''' \"quoted.\" (paren.) [x].", "word.\r\nword", "a" * 5000, "!" * 999,
    "l'été. d'où, 'll 're. we're, I'm.", "²³ ½. x², 5º. ª,", "  a.  b", "Ȧ. İ.", "end.", "end,", "a_. _, __.",
]


def test_word_by_word_tokens_are_those_of_whole_texts(whole_texts, spark, data_root):
    tokenizer = WordTokenizer(tokenizer_definition())
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("text").collect()
    texts = ODD_TEXTS + [row.text for row in docs]
    for text, ids in zip(texts, tokenizer.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == whole_texts(text), text


def test_pieces_join_to_documents_and_sequences_are_full(spark, whole_texts):
    rows = [(i, text) for i, text in enumerate(ODD_TEXTS)] + [(3, "twice the same id"), (None, "no id"), (99, "long " * 9000)]
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], "doc_id long, text string, start int, ids string")
    pieces = pack(docs, tokenizer_definition(), 64).collect()
    stream = sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset))
    at, texts, ids = 0, [], []
    for piece in stream:
        assert piece.sequence_id * 64 + piece.offset == at
        assert 0 < piece.length == len(piece.ids) // 4 <= 64 - piece.offset
        assert piece.start == len(ids)
        at += piece.length
        ids += np.frombuffer(piece.ids, "<u4").tolist()
        if len(ids) == piece.doc_tokens:
            texts.append((piece.doc_id, ids))
            ids = []
    assert not ids
    assert sorted(texts, key=str) == sorted([(doc_id, [*whole_texts(text), 1]) for doc_id, text in rows], key=str)

    sequences = packed_sequences(docs, tokenizer_definition(), 64).orderBy("sequence_id").collect()
    assert [row.sequence_id for row in sequences] == list(range(len(sequences)))
    assert all(len(row.ids) == 64 for row in sequences[:-1])
    tokens = [token for piece in stream for token in np.frombuffer(piece.ids, "<u4").tolist()]
    assert [token for row in sequences for token in row.ids] == tokens
    assert [(d, o) for row in sequences for d, o in zip(row.doc_ids, row.doc_offsets)] == [(p.doc_id, p.offset) for p in stream]


def test_sample_documents_are_packed_whole(spark, small_dir, whole_texts):
    docs = {row.doc_id: [*whole_texts(row.text), 1] for row in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    pieces = packed_documents(spark, small_dir).collect()
    for piece in pieces:
        part = docs[piece.doc_id][piece.start : piece.start + piece.length]
        assert piece.doc_tokens == len(docs[piece.doc_id])
        assert piece.ids_crc32 == zlib.crc32(np.array(part, "<u4").tobytes())
    assert sum(piece.length for piece in pieces) == sum(map(len, docs.values()))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack(docs, tokenizer_definition()).count() == 0
    assert packed_sequences(docs, tokenizer_definition()).count() == 0
