"""Keep or reject documents by word counts, repetition and how well they compress.

A text that repeats itself compresses far better than prose of its length, and
encoded or random data far worse. Each document is therefore compressed with
zstandard, once as a whole and once in fixed chunks. A chunk shows repetition
that only part of a long text has. Short texts compress worse than long ones,
so the accepted band of ratios depends on the length.
"""

from __future__ import annotations

import numpy as np
import zstandard
from pyspark.sql import DataFrame, SparkSession

from marketlane.llm.common import map_texts, table

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"

# Bytes from which a band applies, then its lowest and highest ratio of size to compressed size.
BANDS = (
    (0, 1.18, 2.5),
    (256, 1.2, 2.5),
    (320, 1.25, 2.5),
    (448, 1.3, 2.5),
    (512, 1.38, 2.5),
    (768, 1.42, 2.5),
    (1024, 1.6, 2.7),
    (4096, 1.6, 3.0),
    (32768, 1.6, 3.3),
)
CHUNK_BYTES = 4096
# Rejected if more than this share of a text's chunks lies outside their band.
MAX_ODD_CHUNKS = 0.2
ZSTD_LEVEL = 3


def repeated_words(words: list[bytes]) -> int:
    """Words inside a window of three words that occurs twice or more, its first occurrence included."""
    if len(words) < 4:
        return 0
    seen: dict[bytes, int] = {}
    ids = np.fromiter((seen.setdefault(word, len(seen)) for word in words), np.int64, len(words))
    pairs = np.unique(ids[:-1] * len(seen) + ids[1:], return_inverse=True)[1]
    _, window, count = np.unique(pairs[:-1] * len(seen) + ids[2:], return_inverse=True, return_counts=True)
    repeated = count[window] > 1
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift : shift + len(repeated)] |= repeated
    return int(covered.sum())


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return len(lines) - len(set(lines))


def in_band(size: int, compressed: int) -> bool:
    _, low, high = next(band for band in reversed(BANDS) if size >= band[0])
    return low <= size / compressed <= high


def compression(data: bytes, compressor: zstandard.ZstdCompressor) -> tuple[float, float, bool]:
    """(ratio of the whole, share of chunks outside their band, verdict) of a text's bytes.

    A last chunk shorter than half the chunk size is joined to the one before.
    """
    if not data:
        return 0.0, 0.0, False
    whole = len(compressor.compress(data))
    starts = range(0, max(1, len(data) - CHUNK_BYTES // 2), CHUNK_BYTES)
    chunks = [data[a : a + CHUNK_BYTES] if a != starts[-1] else data[a:] for a in starts]
    odd = sum(not in_band(len(chunk), len(compressor.compress(chunk))) for chunk in chunks) / len(chunks)
    return len(data) / whole, odd, in_band(len(data), whole) and odd <= MAX_ODD_CHUNKS


def quality_rules(docs: DataFrame, **columns: str) -> DataFrame:
    """Counts and verdict for each document, one row per input row.

    Returns (doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, ratio, odd_chunks). ``base_failed`` marks
    texts of fewer than ``MIN_WORDS`` words or with more than
    ``MAX_REPEAT_PERCENT`` percent of their words in repeated windows;
    ``kept`` also needs both compression checks to pass. Null and empty texts
    count nothing and are not kept. Repeated rows are each judged.
    """

    def prepare():
        compressor = zstandard.ZstdCompressor(level=ZSTD_LEVEL)

        def judge(text: str) -> tuple:
            data = text.encode()
            words = data.split()
            n_words, n_repeat = len(words), repeated_words(words)
            failed = n_words < MIN_WORDS or 100 * n_repeat > MAX_REPEAT_PERCENT * n_words
            ratio, odd, fits = compression(data, compressor)
            word_chars = len(text) - sum(map(text.count, SPACES))
            counts = (n_words, word_chars, sum(map(text.count, SYMBOLS)), repeated_lines(text), n_repeat)
            return *counts, failed, fits and not failed, ratio, odd

        return lambda texts: list(zip(*[judge(text or "") for text in texts]))

    counts = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    return map_texts(docs, prepare, f"{counts}, base_failed boolean, kept boolean, ratio double, odd_chunks double", **columns)


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the quality rules to every document of a folder."""
    return quality_rules(table(spark, folder, "documents"))
