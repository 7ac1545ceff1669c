"""Token ids of documents in binary files, each id in as few bits as the vocabulary needs.

A folder of token files holds the ids of all documents end to end, in ascending
order of document id. A file is one run of documents:

========================  =====================================================
``MAGIC``                 8 bytes
bits, documents, ids,     five unsigned 64-bit numbers
ids per block, blocks
document ids              signed 64-bit, one per document
has an id                 one byte per document, 0 where the document id is null
ends                      unsigned 64-bit: ids up to the end of each document
block offsets             unsigned 64-bit, one per block: first byte after them
blocks                    ids of ``bits`` bits each
``END_MARK``              8 bytes
========================  =====================================================

Numbers are little-endian. Every block but the last has the same number of ids,
so any range of ids is unpacked from the few blocks it lies in. Folders carry a
file's number and its count of ids in their names. Readers learn from the names
alone where in the whole stream of ids each file begins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlane.llm.bit_packing import bits_for, pack_bits, unpack_bits
from marketlane.llm.common import stored, table
from marketlane.llm.packing import SEPARATOR_ID, tokenizer_definition, word_tokenizer
from marketlane.sources.tables import new_run_root

MAGIC = b"MLTOKEN1"
END_MARK = "MLTKEND\n"
BLOCK_IDS = 1 << 16
FILE_IDS = 1 << 23  # a file is closed once it has this many ids, so it is longer by one document at most
TEXTS_AT_A_TIME = 256
RETURNED_BYTES = 1 << 22  # ids handed back to Spark at a time


def file_bytes(doc_ids: list[int | None], documents: list[np.ndarray], bits: int) -> bytes:
    """One file without its end mark."""
    ids = np.concatenate(documents)
    blocks = [pack_bits(ids[start : start + BLOCK_IDS], bits) for start in range(0, len(ids), BLOCK_IDS)]
    parts = [
        np.array([bits, len(doc_ids), len(ids), BLOCK_IDS, len(blocks)], "<u8"),
        np.array([doc_id or 0 for doc_id in doc_ids], "<i8"),
        np.array([doc_id is not None for doc_id in doc_ids], np.uint8),
        np.cumsum([len(document) for document in documents]).astype("<u8"),
        np.cumsum([0, *map(len, blocks[:-1])]).astype("<u8"),
    ]
    return b"".join([MAGIC, *[part.tobytes() for part in parts], *blocks])


class TokenFile:
    """Reads one token file from its bytes, unpacking only the blocks asked for."""

    def __init__(self, content: bytes):
        end = END_MARK.encode()
        if not (content.startswith(MAGIC) and content.endswith(end)):
            raise ValueError("not a whole token file")
        self.bits, documents, self.size, self.block_ids, blocks = np.frombuffer(content, "<u8", 5, len(MAGIC)).tolist()
        at = len(MAGIC) + 40
        self.doc_ids = np.frombuffer(content, "<i8", documents, at)
        self.has_id = np.frombuffer(content, np.uint8, documents, at + 8 * documents).astype(bool)
        ends = np.frombuffer(content, "<u8", documents, at + 9 * documents).astype(np.int64)
        self.starts = np.concatenate([[0], ends])
        self.offsets = np.frombuffer(content, "<u8", blocks, at + 17 * documents).tolist()
        self.blocks = memoryview(content)[at + 17 * documents + 8 * blocks : len(content) - len(end)]

    def ids(self, start: int, end: int) -> np.ndarray:
        """Ids ``start`` to ``end`` (exclusive) of the file."""
        start, end = max(0, start), min(end, self.size)
        if start >= end:
            return np.zeros(0, "<u4")
        first, last = start // self.block_ids, (end - 1) // self.block_ids
        found = [
            unpack_bits(self.blocks[self.offsets[i] :], self.bits, min(self.block_ids, self.size - i * self.block_ids))
            for i in range(first, last + 1)
        ]
        return np.concatenate(found)[start - first * self.block_ids : end - first * self.block_ids].astype("<u4")


def range_ends(docs: DataFrame, id_column: str, parts: int) -> np.ndarray:
    """Up to ``parts - 1`` ids that cut the documents into runs of about equal number."""
    if parts < 2:
        return np.zeros(0, np.int64)
    shares = [i / parts for i in range(1, parts)]
    found = docs.agg(F.percentile_approx(F.col(id_column).cast("long"), shares, 50 * parts)).first()[0]
    return np.unique(np.array(found or [], np.int64))


def write_token_files(
    docs: DataFrame, definition: str, path: str, id_column: str = "doc_id", text_column: str = "text"
) -> None:
    """Tokenize all documents and write their ids, each document closed by ``SEPARATOR_ID``, to the new folder ``path``.

    ``definition`` is the tokenizer's JSON text. A null or empty text is its
    separator alone. Documents without an id come first; rows that share an id
    are all kept, ordered by their tokens. An empty table makes no files.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ends = range_ends(docs, id_column, parts)

    def tokenized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(definition)
        bits = bits_for(max(SEPARATOR_ID, tokenizer.tokenizer.get_vocab_size() - 1))
        separator = np.array([SEPARATOR_ID], "<u4").tobytes()
        for whole in batches:
            for start in range(0, whole.num_rows, TEXTS_AT_A_TIME):
                batch = whole.slice(start, TEXTS_AT_A_TIME)
                ids = [np.frombuffer(i + separator, "<u4") for i in tokenizer.encode(batch.column(1).to_pylist())]
                part = np.searchsorted(ends, batch.column(0).fill_null(np.iinfo(np.int64).min).to_numpy())
                columns = [
                    pa.array(part, pa.int32()),
                    batch.column(0),
                    pa.array([len(i) for i in ids], pa.int64()),
                    pa.array([pack_bits(i, bits) for i in ids], pa.binary()),
                    pa.array([bits] * len(ids), pa.int32()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["part", "doc_id", "n_tokens", "packed", "bits"])

    def files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_ids, documents, held, written = [], [], 0, 0

        def closed() -> pa.RecordBatch:
            number = TaskContext.get().partitionId() << 32 | written
            values = [[number], [held], [file_bytes(doc_ids, documents, bits)]]
            return pa.RecordBatch.from_arrays(list(map(pa.array, values)), names=["file", "ids", "content"])

        for batch in batches:
            for _, doc_id, count, packed, bits in zip(*[column.to_pylist() for column in batch.columns]):
                doc_ids.append(doc_id)
                documents.append(unpack_bits(packed, bits, count))
                held += count
                if held >= FILE_IDS:
                    yield closed()
                    doc_ids, documents, held, written = [], [], 0, written + 1
        if doc_ids:
            yield closed()

    narrow = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    rows = narrow.mapInArrow(tokenized, "part int, doc_id long, n_tokens long, packed binary, bits int")
    ordered = rows.repartitionById(parts, F.col("part")).sortWithinPartitions(F.col("doc_id").asc_nulls_first(), "packed")
    built = ordered.mapInArrow(files, "file long, ids long, content binary")
    # The text writer puts the bytes down as they are and ends each file with the separator.
    out = built.select("file", "ids", F.col("content").cast("string").alias("value"))
    out.write.option("lineSep", END_MARK).option("maxRecordsPerFile", 1).partitionBy("file", "ids").text(path)


def placed_files(spark: SparkSession, path: str) -> DataFrame:
    """(file, first, path, content) of every token file; ``first`` counts the ids in the files before it."""
    files = spark.read.format("binaryFile").load(path)
    # Without any file there are no names to read these from.
    named = [F.col(name) if name in files.columns else F.lit(None) for name in ("file", "ids")]
    files = files.select(*[c.cast("long").alias(name) for c, name in zip(named, ("file", "ids"))], "content")
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    first = F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("first")
    # One small row per file, from the names alone.
    starts = stored(files.select("file", first), "token-file-starts")
    return files.join(starts, "file").select("file", "first", "ids", "content")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document in a folder of token files.

    ``start`` counts the ids of all documents before it, and ``ids`` holds its
    own as little-endian unsigned 32-bit numbers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                held = TokenFile(content.as_py())
                at = 0
                while at < len(held.doc_ids):
                    limit = held.starts[at] + RETURNED_BYTES // 4
                    end = max(at + 1, int(np.searchsorted(held.starts, limit, "right")) - 1)
                    starts = held.starts[at : end + 1]
                    ids = held.ids(int(starts[0]), int(starts[-1])).tobytes()
                    bounds = (4 * (starts - starts[0])).tolist()
                    columns = [
                        pa.array(held.doc_ids[at:end], pa.int64(), mask=~held.has_id[at:end]),
                        pa.array(first + starts[:-1]),
                        pa.array(np.diff(starts)),
                        pa.array([ids[a:b] for a, b in zip(bounds, bounds[1:])], pa.binary()),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "n_tokens", "ids"])
                    at = end

    files = placed_files(spark, path).select("first", "content")
    return files.mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")


def read_range(spark: SparkSession, path: str, start: int, end: int) -> DataFrame:
    """(start, ids) of the parts of the whole stream's ids ``start`` to ``end`` (exclusive), one row per file they lie in.

    Only files in that range are read, and only the blocks in it are unpacked.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = TokenFile(content.as_py()).ids(start - first, end - first).tobytes()
                yield pa.RecordBatch.from_arrays([pa.array([max(start, first)]), pa.array([ids])], names=["start", "ids"])

    files = placed_files(spark, path).where((F.col("first") < end) & (F.col("first") + F.col("ids") > start))
    return files.select("first", "content").mapInArrow(run, "start long, ids binary")


def token_file_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents of a folder to files and read them back; ids are given by their CRC-32."""
    path = new_run_root(spark, "token-files")
    write_token_files(table(spark, folder, "documents"), tokenizer_definition(), path)
    return read_documents(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
