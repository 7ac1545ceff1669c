"""Pack documents into token sequences of a fixed length by concatenating and cutting.

All documents are laid end to end, each closed by a separator token, and the
stream is cut every ``length`` tokens. Only the very last sequence is not full.

Each task writes the tokens of its documents with their offsets inside the task.
A running sum over the tasks' totals, one row per task, turns these into offsets
in the whole stream. From its own offset alone, every document then knows which
sequences it lies in and where it is cut. Complete sequences are put together
where their tokens already are. Only the pieces at the ends of a run of
documents, the boundary records, travel to meet their neighbours.
"""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlane.llm.common import map_texts, stored, table

SEQUENCE_TOKENS = 2048
SEPARATOR_ID = 1
TOKENIZER = "word_bpe_49k.json"
PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
# Letters and digits that stay one character in lower case and in every normal form.
PLAIN = "0-9A-Za-zÀ-ÖØ-öø-ÿ"
# A full stop or comma behind one of them and before white space. A space put before it changes no token.
LAST_MARK = re.compile(rf"[.,](?<=[{PLAIN}][.,])(?=[ \n])")
ENDS_PLAIN = re.compile(rf"[{PLAIN}]\Z")
# Words whose tokens a Python worker remembers; beyond that it starts over.
REMEMBERED_WORDS = 500_000


class WordTokenizer:
    """Tokenizes texts word by word and remembers the tokens of each word.

    Only for tokenizers that drop spaces and new lines, never join characters
    across them nor a letter or digit with the punctuation behind it, ignore case
    and mark the ends of words. The result is then the same as for whole texts.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the tasks already use every core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        suffix = json.loads(definition)["model"]["end_of_word_suffix"]
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size() + 1, bool)
        self.ends_word[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(suffix)]] = True
        self.special = [token["content"] for token in json.loads(definition)["added_tokens"]]
        self.known: dict[str, bytes] = {"": b""}

    def has_special(self, text: str) -> bool:
        return any(token in text for token in self.special)

    def lowered(self, text: str) -> str:
        """The text in lower case, which makes for fewer words, or as it is where the tokenizer might see another text."""
        lower = text.lower()
        return lower if is_latin(text) and not self.has_special(lower) else text

    def learn(self, words: list[str]) -> None:
        """Remember the tokens of ``words``.

        Those of plain letters are one word each to the tokenizer, so they share one call.
        """
        plain = [word for word in words if word.isalpha() and is_latin(word)]
        other = list(set(words).difference(plain))
        for word, found in zip(other, self.tokenizer.encode_batch_fast(other, add_special_tokens=False)):
            self.known[word] = np.array(found.ids, "<u4").tobytes()
        if plain:
            joined = self.tokenizer.encode_batch_fast([" ".join(plain)], add_special_tokens=False)[0]
            ids = np.array(joined.ids, "<u4")
            ends = (4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist()
            data = ids.tobytes()
            self.known.update(zip(plain, (data[a:b] for a, b in zip([0, *ends], ends)), strict=True))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit numbers."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known = {"": b""}
        split = [LAST_MARK.sub(r" \g<0>", self.lowered(text or "")).replace("\n", " ").split(" ") for text in texts]
        new = {word for words in split for word in words}.difference(self.known)
        stems = {
            word: stem
            for word in new
            if (stem := word.rstrip(PUNCTUATION)) != word and ENDS_PLAIN.search(stem) and not self.has_special(word)
        }
        tails = {word[len(stem) :] for word, stem in stems.items()}
        self.learn(list((new - stems.keys() | set(stems.values()) | tails).difference(self.known)))
        for word, stem in stems.items():
            self.known[word] = self.known[stem] + self.known[word[len(stem) :]]
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


def is_latin(text: str) -> bool:
    """Whether all characters are below U+0100."""
    if text.isascii():
        return True
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


@functools.lru_cache(maxsize=1)
def word_tokenizer(definition: str) -> WordTokenizer:
    """The tokenizer of this Python worker, kept with its words from task to task."""
    return WordTokenizer(definition)


def tokenized(docs: DataFrame, definition: str, **columns: str) -> DataFrame:
    """Write the tokens of each document: (doc_id, task, task_start, n_tokens, ids).

    ``definition`` is the tokenizer's JSON text, which travels with the tasks.
    ``task_start`` counts the task's tokens before the document. It is written
    with the tokens, so a task that runs again replaces both together.
    """
    separator = np.array([SEPARATOR_ID], "<u4").tobytes()

    def prepare():
        tokenizer, task, done = word_tokenizer(definition), TaskContext.get().partitionId(), 0

        def work(texts):
            nonlocal done
            ids = [found + separator for found in tokenizer.encode(texts)]
            counts = [len(found) // 4 for found in ids]
            starts = [done + before for before in np.cumsum([0, *counts[:-1]]).tolist()]
            done += sum(counts)
            return [task] * len(texts), starts, counts, ids

        return work

    return stored(
        map_texts(docs, prepare, "task int, task_start long, n_tokens long, ids binary", **columns), "packing-tokens"
    )


def placed(tokens: DataFrame) -> DataFrame:
    """Add ``stream_start``, each document's offset in the whole stream, to the rows of :func:`tokenized`."""
    totals = tokens.groupBy("task").agg(F.sum("n_tokens").alias("total"))
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored(
        totals.select(F.col("task").alias("of"), F.coalesce(F.sum("total").over(before), F.lit(0)).alias("before")),
        "packing-offsets",
    )
    return tokens.join(starts, F.col("task") == F.col("of")).select(
        "doc_id", "n_tokens", (F.col("before") + F.col("task_start")).alias("stream_start"), "ids"
    )


def cut(begin: int, ids: bytes, length: int) -> list[tuple[int, int, int, bytes]]:
    """(sequence_id, offset, start, ids) of each piece of a document whose tokens begin at ``begin`` in the stream."""
    total = len(ids) // 4
    inner = range((begin // length + 1) * length - begin, total, length)
    return [
        ((begin + start) // length, (begin + start) % length, start, ids[4 * start : 4 * end])
        for start, end in zip([0, *inner], [*inner, total])
    ]


def pack(docs: DataFrame, definition: str, length: int = SEQUENCE_TOKENS, **columns: str) -> DataFrame:
    """The pieces into which packing cuts the documents.

    Returns (doc_id, start, length, doc_tokens, sequence_id, offset, ids), one
    row per piece. ``start`` is the piece's offset in its document, ``offset``
    that in its sequence; ``ids`` holds its tokens as little-endian unsigned
    32-bit numbers. A null or empty text is its separator alone. Repeated rows
    are each packed, and an empty table has no pieces.
    """
    rows = placed(tokenized(docs, definition, **columns))
    names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            source, pieces = [], []
            for row, (total, begin, ids) in enumerate(zip(*[batch.column(i).to_pylist() for i in (1, 2, 3)])):
                for sequence, offset, start, part in cut(begin, ids, length):
                    source.append(row)
                    pieces.append((start, len(part) // 4, total, sequence, offset, part))
            kinds = [pa.int64()] * 5 + [pa.binary()]
            arrays = [pa.array(values, kind) for values, kind in zip(list(zip(*pieces)) or [[]] * 6, kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(source, pa.int64())), *arrays], names=names)

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(
        run, f"doc_id {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    )


def packed_sequences(docs: DataFrame, definition: str, length: int = SEQUENCE_TOKENS, **columns: str) -> DataFrame:
    """The packed sequences themselves: (sequence_id, ids, doc_ids, doc_offsets), one row per sequence.

    ``ids`` has ``length`` tokens, fewer in the last sequence only. ``doc_ids``
    names the documents in the sequence in turn, and ``doc_offsets`` says where
    in the sequence each one's tokens begin.
    """
    rows = placed(tokenized(docs, definition, **columns))
    kind = rows.schema["doc_id"].dataType.simpleString()
    names = ["sequence_id", "offset", "ids", "doc_ids", "doc_offsets"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Join pieces that follow each other; what a sequence lacks at either end comes from other tasks."""

        def record() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(parts), "<i4")
            values = [[sequence], [first], [ids], [doc_ids], [offsets]]
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, types)], names=names)

        types, sequence, following = None, None, None
        for batch in batches:
            types = [pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(batch.schema.types[0]), pa.list_(pa.int64())]
            for doc_id, begin, ids in zip(*[batch.column(i).to_pylist() for i in (0, 2, 3)]):
                for found, offset, _, part in cut(begin, ids, length):
                    if (found, offset) != (sequence, following):
                        if sequence is not None:
                            yield record()
                        sequence, first, parts, doc_ids, offsets = found, offset, [], [], []
                    parts.append(part)
                    doc_ids.append(doc_id)
                    offsets.append(offset)
                    following = offset + len(part) // 4
        if sequence is not None:
            yield record()

    found = stored(
        rows.mapInArrow(
            run, f"sequence_id long, offset long, ids array<int>, doc_ids array<{kind}>, doc_offsets array<long>"
        ),
        "packing-sequences",
    )
    whole = F.size("ids") == length
    parts = found.where(~whole).groupBy("sequence_id")
    joined = parts.agg(F.sort_array(F.collect_list(F.struct("offset", "ids", "doc_ids", "doc_offsets"))).alias("parts"))
    met = [F.flatten(F.col("parts")[name]).alias(name) for name in ("ids", "doc_ids", "doc_offsets")]
    return found.where(whole).drop("offset").unionByName(joined.select("sequence_id", *met))


def tokenizer_definition(tokenizer_dir: str | None = None) -> str:
    """The tokenizer's JSON text, from ``tokenizer_dir`` or else the folder that ``TOKENIZER_DIR`` names."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER).read_text()


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents of a folder; each piece's tokens are given by their CRC-32."""
    pieces = pack(table(spark, folder, "documents"), tokenizer_definition())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
