"""Find word groups that occur together far more often than their parts would by chance.

Texts are cut into blocks of about a million words. Phrases are counted from
short to long. Each block packs the phrases of one length into a counting
quotient filter. The filters are merged by ranges of their sorted keys, which
gives exact counts over all blocks. The phrases found often enough get numbers,
and each block learns those of its own. A longer phrase can only be frequent if
its first and its last words without one are, so two numbers are its packed key,
and most of the text drops out early.

No filter or dictionary of the whole corpus is ever held in one place: a task
sees one range of keys or one block at a time.
"""

from __future__ import annotations

import functools
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlane.llm.bit_packing import bits_for, pack_bits, unpack_bits
from marketlane.llm.common import stored, table
from marketlane.llm.quotient_filter import merged, pack_counts, pack_keys, permuted, restored, unpack_counts, unpack_keys

MIN_COUNT = 100
LONGEST = 5
TOP = 2000
UNKNOWN = "und"
BLOCK_WORDS = 1 << 20
RANGE_WORDS = 1 << 21  # a range of keys gets about as many entries at most
PART_BYTES = 1 << 20  # a long text is taken apart at the next end of a phrase after as many bytes

# A-Z in lower case; a tab ends a word; punctuation and line ends end a phrase too.
_PLAIN = bytes.maketrans(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + b"\n" * 10
)


class WordNumbers(dict):
    """Numbers words from 1 in the order of their first use, over all languages of a block."""

    def __init__(self, lang: str, terms: list[bytes]):
        super().__init__({b"": -1, b"\n": 0})
        self.lang, self.terms = lang.encode() + b"\n", terms

    def __missing__(self, word: bytes) -> int:
        self.terms.append(self.lang + word)  # a word has no line end, so the last one parts the two
        self[word] = len(self.terms)
        return len(self.terms)


def text_parts(text: bytes) -> Iterator[bytes]:
    """A text ready to be split at spaces, in parts that end where phrases do."""
    text, start = text.translate(_PLAIN), 0
    while start < len(text):
        end = text.find(b"\n", start + PART_BYTES) + 1 or len(text)
        yield text[start:end].replace(b"\n", b" \n ")
        start = end


def text_row(block: int, numbers: np.ndarray) -> list[pa.Array]:
    """The columns (block, width, numbers) of a block's text: one number per word, of ``width`` bits each."""
    width = bits_for(numbers.max(initial=0))
    return [pa.array([block], pa.int64()), pa.array([width], pa.int32()), pa.array([pack_bits(numbers, width)])]


def text_numbers(width: int, packed: bytes) -> np.ndarray:
    """The numbers of :func:`text_row`; a few zeros may follow."""
    return unpack_bits(packed, width, 8 * len(packed) // width).astype(np.int64)


def word_blocks(docs: DataFrame, lang_column: str, text_column: str) -> DataFrame:
    """(block, width, numbers, langs, terms, counts) of each block of text.

    ``numbers`` points into the block's own ``terms``, language and word each,
    and is 0 where a phrase must end. ``counts`` counts each term, and ``langs``
    the words of each language.
    """

    def block(number: int, terms: list[bytes], places: list[np.ndarray], langs: dict[str, int]) -> pa.RecordBatch:
        numbers = np.concatenate(places)
        counts = np.bincount(numbers, minlength=len(terms) + 1)[1:]
        columns = [
            *text_row(TaskContext.get().partitionId() << 32 | number, numbers),
            pa.array([list(langs.items())], pa.map_(pa.string(), pa.int64())),
            pa.array([terms], pa.list_(pa.binary())),
            pa.array([pack_counts(counts)]),
        ]
        return pa.RecordBatch.from_arrays(columns, names=["block", "width", "numbers", "langs", "terms", "counts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, terms, places, langs, known = 0, [], [], {}, {}
        for batch in batches:
            for lang, text in zip(*batch.columns):
                lang = lang.as_py()
                for part in text_parts(text.as_py()):
                    if lang not in known:
                        known[lang] = WordNumbers(lang, terms)
                    words = part.split(b" ")
                    found = np.fromiter(map(known[lang].__getitem__, words), np.int32, len(words))
                    found = found[found >= 0]
                    places += [found, np.zeros(1, np.int32)]
                    langs[lang] = langs.get(lang, 0) + np.count_nonzero(found)
                    if sum(langs.values()) >= BLOCK_WORDS:
                        yield block(number, terms, places, langs)
                        number, terms, places, langs, known = number + 1, [], [], {}, {}
        if places:
            yield block(number, terms, places, langs)

    texts = docs.select(
        F.coalesce(docs[lang_column].cast("string"), F.lit(UNKNOWN)).alias("lang"),
        F.coalesce(docs[text_column].cast("string"), F.lit("")).cast("binary").alias("text"),
    )
    schema = "block long, width int, numbers binary, langs map<string, long>, terms array<binary>, counts binary"
    return stored(texts.mapInArrow(run, schema), "phrase-words")


def first_numbers(sizes: DataFrame) -> DataFrame:
    """(range, before) from (range, size): the sum of the sizes of the ranges before each."""
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    return stored(sizes.select("range", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before")), "phrase-ranges")


def phrase_keys(numbers: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """(places, permuted keys) of the phrases made of two frequent ones that begin one word apart."""
    places = np.flatnonzero((numbers[:-1] > 0) & (numbers[1:] > 0))
    keys = numbers[places] << bits | numbers[places + 1]
    return places, permuted(keys.view(np.uint64), 2 * bits)


def range_of(values: np.ndarray, bits: int, ranges: int) -> np.ndarray:
    """Cut all values of ``bits`` bits into ``ranges`` ranges of equal width."""
    kept = min(bits, 32)
    return ((values >> np.uint64(bits - kept)) * np.uint64(ranges) >> np.uint64(kept)).astype(np.int64)


def phrase_filters(texts: DataFrame, bits: int, ranges: int) -> DataFrame:
    """(range, block, keys, numbers): the filter of each block's phrases, cut at the ends of the ranges."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block, width, numbers = (column[row].as_py() for column in batch.columns)
                values, counts = np.unique(phrase_keys(text_numbers(width, numbers), bits)[1], return_counts=True)
                found = range_of(values, 2 * bits, ranges)
                starts = np.flatnonzero(np.diff(found, prepend=-1))
                cuts = list(zip(starts, [*starts[1:], len(values)]))
                columns = [
                    pa.array(found[starts]),
                    pa.array([block] * len(cuts), pa.int64()),
                    pa.array([pack_keys(values[a:b]) for a, b in cuts], pa.binary()),
                    pa.array([pack_counts(counts[a:b]) for a, b in cuts], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["range", "block", "keys", "numbers"])

    return texts.mapInArrow(run, "range long, block long, keys binary, numbers binary")


def in_ranges(filters: DataFrame, parts: int) -> DataFrame:
    """Bring the filters of each range together, one range after another in each task."""
    return filters.repartitionById(parts, (F.col("range") % parts).cast("int")).sortWithinPartitions("range", "block")


def range_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[tuple]]]:
    """(range, rows) of the batches of :func:`in_ranges`; rows come without their range."""
    rows = (row for batch in batches for row in zip(*[column.to_pylist() for column in batch.columns]))
    for part, members in groupby(rows, key=lambda row: row[0]):
        yield part, [row[1:] for row in members]


def frequent_phrases(filters: DataFrame, min_count: int, parts: int) -> DataFrame:
    """Merge the filters of each range and keep the keys counted at least ``min_count`` times.

    Rows are (range, block, size, keys, numbers), with ``size`` keys. Without a
    block, ``numbers`` holds the counts of a range's frequent keys. With one,
    ``keys`` are those that the block has, and ``numbers`` says which of the
    range's frequent keys each is.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, members in range_rows(batches):
            filters = [(block, unpack_keys(keys), numbers) for block, keys, numbers in members]
            values, counts = merged([(keys, unpack_counts(numbers, len(keys))) for _, keys, numbers in filters])
            values, counts = values[counts >= min_count], counts[counts >= min_count]
            if not len(values):
                continue
            found = [(None, len(values), pack_keys(values), pack_counts(counts))]
            for block, keys, _ in filters:
                at = np.minimum(np.searchsorted(values, keys), len(values) - 1)
                own = values[at] == keys
                if own.any():
                    found.append((block, int(own.sum()), pack_keys(keys[own]), at[own].astype("<u4").tobytes()))
            kinds = [pa.int64(), pa.int64(), pa.binary(), pa.binary()]
            columns = [pa.array([part] * len(found), pa.int64()), *map(pa.array, zip(*found), kinds)]
            yield pa.RecordBatch.from_arrays(columns, names=["range", "block", "size", "keys", "numbers"])

    schema = "range long, block long, size long, keys binary, numbers binary"
    return stored(in_ranges(filters, parts).mapInArrow(run, schema), "phrase-counts")


def word_filters(blocks: DataFrame, ranges: int) -> DataFrame:
    """(range, block, places, terms, counts): the terms of each block, dealt to ranges by a hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                terms = batch.column(1)[row].values
                counts = unpack_counts(batch.column(2)[row].as_py(), len(terms))
                part = range_of(np.fromiter(map(zlib.crc32, terms.to_pylist()), np.uint64, len(terms)), 32, ranges)
                places = np.argsort(part, kind="stable")
                starts = np.flatnonzero(np.diff(part[places], prepend=-1))
                ends = pa.array([*starts, len(terms)], pa.int32())
                cuts = list(zip(starts, [*starts[1:], len(terms)]))
                columns = [
                    pa.array(part[places[starts]]),
                    pa.array([batch.column(0)[row].as_py()] * len(cuts), pa.int64()),
                    pa.array([places[a:b].astype("<u4").tobytes() for a, b in cuts], pa.binary()),
                    pa.ListArray.from_arrays(ends, terms.take(pa.array(places))),
                    pa.array([pack_counts(counts[places[a:b]]) for a, b in cuts], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["range", "block", "places", "terms", "counts"])

    schema = "range long, block long, places binary, terms array<binary>, counts binary"
    return blocks.select("block", "terms", "counts").mapInArrow(run, schema)


def frequent_words(filters: DataFrame, min_count: int, parts: int) -> DataFrame:
    """As :func:`frequent_phrases` for the rows of :func:`word_filters`.

    ``keys`` holds the places of the words in a block's list. The frequent terms
    themselves are in ``terms``, in the row without a block.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, filters in range_rows(batches):
            totals: Counter[bytes] = Counter()
            for _, _, terms, counts in filters:
                for term, count in zip(terms, unpack_counts(counts, len(terms)).tolist()):
                    totals[term] += count
            frequent = sorted(term for term, count in totals.items() if count >= min_count)
            if not frequent:
                continue
            numbers = {term: i for i, term in enumerate(frequent)}
            counts = pack_counts(np.array([totals[term] for term in frequent]))
            found = [(None, len(frequent), b"", counts, frequent)]
            for block, places, terms, _ in filters:
                at = np.array([numbers.get(term, -1) for term in terms])
                if (at >= 0).any():
                    keys = np.frombuffer(places, "<u4")[at >= 0].tobytes()
                    found.append((block, int((at >= 0).sum()), keys, at[at >= 0].astype("<u4").tobytes(), None))
            kinds = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.binary())]
            columns = [pa.array([part] * len(found), pa.int64()), *map(pa.array, zip(*found), kinds)]
            yield pa.RecordBatch.from_arrays(columns, names=["range", "block", "size", "keys", "numbers", "terms"])

    schema = "range long, block long, size long, keys binary, numbers binary, terms array<binary>"
    return stored(in_ranges(filters, parts).mapInArrow(run, schema), "phrase-frequent-words")


def listed_words(found: DataFrame, before: DataFrame) -> DataFrame:
    """(id, lang, phrase, last, a) of every frequent word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, counts, terms in zip(*[column.to_pylist() for column in batch.columns]):
                langs, words = zip(*[term.rsplit(b"\n", 1) for term in terms])
                columns = [
                    pa.array(start + 1 + np.arange(len(terms))),
                    pa.array([lang.decode() for lang in langs]),
                    pa.array(words, pa.binary()),
                    pa.array(words, pa.binary()),
                    pa.array(unpack_counts(counts, len(terms))),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "lang", "phrase", "last", "a"])

    rows = found.where(F.col("block").isNull()).join(before, "range").select("before", "numbers", "terms")
    return rows.mapInArrow(run, "id long, lang string, phrase binary, last binary, a long")


def listed_phrases(found: DataFrame, before: DataFrame, bits: int) -> DataFrame:
    """(id, left, right, a) of every frequent phrase: its number, those of its two parts and its count."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, packed, numbers in zip(*[column.to_pylist() for column in batch.columns]):
                values = unpack_keys(packed)
                keys = restored(values, 2 * bits)
                ids = start + 1 + np.arange(len(keys))
                parts = [keys >> np.uint64(bits), keys & np.uint64((1 << bits) - 1)]
                columns = [ids, *[part.astype(np.int64) for part in parts], unpack_counts(numbers, len(keys))]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["id", "left", "right", "a"])

    rows = found.where(F.col("block").isNull()).join(before, "range")
    return rows.select("before", "keys", "numbers").mapInArrow(run, "id long, left long, right long, a long")


def word_numbers(old: np.ndarray, keys: list[bytes], ids: np.ndarray) -> np.ndarray:
    """Replace the places of words in the block's own list by the words' ``ids``."""
    new = np.zeros(old.max(initial=0) + 1, np.int64)
    new[np.frombuffer(b"".join(keys), "<u4").astype(np.int64) + 1] = ids
    return new[old]


def phrase_numbers(bits: int, old: np.ndarray, keys: list[bytes], ids: np.ndarray) -> np.ndarray:
    """Replace the number of the phrase at each place by the one of the phrase that is a word longer."""
    values = np.concatenate([unpack_keys(part) for part in keys])
    places, own = phrase_keys(old, bits)
    at = np.minimum(np.searchsorted(values, own), len(values) - 1)
    new = np.zeros(len(old), np.int64)
    new[places] = np.where(values[at] == own, ids[at], 0)
    return new


def renumbered(texts: DataFrame, found: DataFrame, before: DataFrame, replaced: Callable) -> DataFrame:
    """(block, width, numbers) with the number of the frequent phrase that begins at each word, or 0.

    ``replaced`` is given a block's old numbers, its keys by rising range and the ids of these.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block, width, numbers, own = (column[row].as_py() for column in batch.columns)
                own.sort(key=lambda part: part["range"])
                ids = [np.frombuffer(part["numbers"], "<u4") + (part["before"] + 1) for part in own]
                new = replaced(text_numbers(width, numbers), [part["keys"] for part in own], np.concatenate(ids))
                yield pa.RecordBatch.from_arrays(text_row(block, new), names=["block", "width", "numbers"])

    own = found.where(F.col("block").isNotNull()).join(before, "range")
    own = own.groupBy("block").agg(F.collect_list(F.struct("range", "before", "keys", "numbers")).alias("own"))
    rows = texts.join(own, "block").select("block", "width", "numbers", "own")
    return stored(rows.mapInArrow(run, "block long, width int, numbers binary"), "phrase-texts")


def collocations(
    docs: DataFrame,
    min_count: int = MIN_COUNT,
    longest: int = LONGEST,
    top: int = TOP,
    lang_column: str = "lang",
    text_column: str = "text",
) -> DataFrame:
    """The ``top`` phrases of each language whose words attract each other most.

    Returns (lang, rank, phrase, a, l, r, n, score). ``a`` counts the phrase, of
    2 to ``longest`` words, in its language, where it occurs ``min_count`` times
    or more; ``n`` counts all words. Cut in two, its parts occur ``l`` and ``r``
    times, and ``score`` is ``floor(1000 * a * n / (l * r))`` at the cut where
    that is lowest, the first such cut if several are. Phrases that only occur
    as part of one longer phrase are left out.

    Words are in lower case (A-Z only) and never reach over punctuation or line
    ends. A null language is ``und``; null and empty texts have no words, and
    repeated rows count each time. Other columns do not matter. Without frequent
    phrases the result is empty. More than ``2**32`` frequent phrases of one
    length raise an error; a higher ``min_count`` avoids that.
    """
    blocks = word_blocks(docs, lang_column, text_column)
    sizes = stored(blocks.select(F.explode("langs").alias("lang", "n")).groupBy("lang").agg(F.sum("n").alias("n")), "phrase-sizes")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    words = sizes.agg(F.sum("n")).first()[0] or 0
    ranges = parts * -(-max(1, words) // (parts * RANGE_WORDS))
    found = frequent_words(word_filters(blocks, ranges), min_count, parts)
    before = first_numbers(found.where(F.col("block").isNull()).select("range", "size"))
    texts = renumbered(blocks, found, before, word_numbers)
    lengths = [stored(listed_words(found, before), "phrases")]
    candidates = []
    for _ in range(2, longest + 1):
        shorter = lengths[-1]
        bits = bits_for(shorter.agg(F.max("id")).first()[0] or 0)
        if bits > 32:
            raise OverflowError("too many frequent phrases; raise min_count")
        found = frequent_phrases(phrase_filters(texts, bits, ranges), min_count, parts)
        before = first_numbers(found.where(F.col("block").isNull()).select("range", "size"))
        listed = listed_phrases(found, before, bits)
        first = shorter.select(F.col("id").alias("left"), "lang", F.col("phrase").alias("begun"))
        second = shorter.select(F.col("id").alias("right"), "last")
        phrase = F.concat("begun", F.lit(b" "), "last").alias("phrase")
        named = listed.join(first, "left").join(second, "right")
        lengths.append(stored(named.select("id", "lang", phrase, "last", "a", "left", "right"), "phrases"))
        texts = renumbered(texts, found, before, functools.partial(phrase_numbers, bits))
    for shorter, longer in zip(lengths[1:], [*lengths[2:], None]):
        if longer is not None:
            inside = [longer.select(F.col(part).alias("id"), "a") for part in ("left", "right")]
            shorter = shorter.join(inside[0].unionByName(inside[1]), ["id", "a"], "left_anti")
        candidates.append(shorter.select("lang", "phrase", "a"))
    counts = functools.reduce(DataFrame.unionByName, [length.select("lang", "phrase", "a") for length in lengths])
    return scored(functools.reduce(DataFrame.unionByName, candidates), counts, sizes, top)


def scored(candidates: DataFrame, counts: DataFrame, sizes: DataFrame, top: int) -> DataFrame:
    """Score each candidate at its weakest cut and rank the best of each language."""
    words = F.split(F.col("phrase").cast("string"), " ", -1)
    cuts = candidates.select("lang", F.col("phrase").cast("string").alias("phrase"), "a", words.alias("words")).select(
        "*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut")
    )
    parts = {"first": F.slice("words", F.lit(1), F.col("cut")), "rest": F.slice("words", F.col("cut") + 1, F.size("words"))}
    cuts = cuts.withColumns({name: F.array_join(part, " ") for name, part in parts.items()})
    for part, name in (("first", "l"), ("rest", "r")):
        known = counts.select(F.col("lang"), F.col("phrase").cast("string").alias(part), F.col("a").alias(name))
        cuts = cuts.join(known, ["lang", part])
    exact = {name: f"cast({name} as decimal(19, 0))" for name in "anlr"}
    score = F.expr("1000BD * {a} * {n} div ({l} * {r})".format(**exact))
    weakest = F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest")
    best = Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc(), "phrase")
    ranked = (
        cuts.join(sizes, "lang").groupBy("lang", "phrase", "a", "n").agg(weakest)
        .select("lang", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score")
        .withColumn("rank", F.row_number().over(best).cast("long"))
    )
    return ranked.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of each language over all documents of a folder."""
    return collocations(table(spark, folder, "documents"))
