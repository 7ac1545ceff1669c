"""Find near-duplicate documents: MinHash candidates, Bayesian pruning, exact confirmation.

Two documents are linked if their sets of word shingles have a Jaccard similarity
of at least ``SIMILARITY``; documents that links connect form a group.

1. Documents with equal shingle sets form a class, and one of them stands for it.
2. A MinHash signature of each class is cut into bands. Classes that agree in a
   band are candidates.
3. A candidate pair is compared by batches of its signatures. After each batch,
   the share of equal values bounds how likely a similarity of ``SIMILARITY``
   still is. Below ``MISS_PROBABILITY`` the pair is dropped. The last batch is an
   odd sketch: which of many buckets hold an odd number of a set's shingles. Two
   sets differ by at least as many shingles as their sketches differ by bits, which
   tells a similarity just below ``SIMILARITY`` from one just above it.
4. The remaining pairs are confirmed on their full shingle sets.

A band shared by many documents is never expanded into all its pairs. First,
each member is compared with two leaders of the band only. One is the member whose
bands are the commonest over all: the text that others were copied from shares
more bands with them than they do with each other. The other is chosen by chance,
anew in each band, so each document meets several. That links most large groups
of copies. Then only members that are still in different groups are
compared with each other, so no group is split for want of a comparison. The
pruning happens inside the join, which hands on only pairs that may be links.
"""

from __future__ import annotations

import math

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlane.llm.common import free_name, map_texts, stored, table
from marketlane.llm.components import components
from marketlane.llm.shingles import MinHasher, shingle_set

SIMILARITY = 0.75
BAND_ROWS = 5
BANDS = 40  # two documents of that similarity miss each other in all bands with probability 2e-5
MISS_PROBABILITY = 1e-4

BITS = 4  # kept of each signature value for the comparison
BATCH = 64 // BITS  # values compared at a time: those that fit into one long
BATCHES = 13
CHECKED_AFTER = (1, 2, 4, 7, 10, 13)  # batches after which a pair may be dropped

PARITY_BITS = 1024  # buckets of the odd sketch
PARITY_DEVIATIONS = 5  # a pair's sketches may differ by this much more than expected: missed with probability 3e-7


def _at_most(successes: int, trials: int, chance: float) -> float:
    """Probability of at most ``successes`` in ``trials``."""
    return sum(math.comb(trials, k) * chance**k * (1 - chance) ** (trials - k) for k in range(successes + 1))


def allowed_misses(trials: int, similarity: float = SIMILARITY, miss: float = MISS_PROBABILITY) -> int:
    """Most unequal values among ``trials`` at which ``similarity`` is still likelier than ``miss``.

    Values of documents with similarity s agree with probability s, or else by
    chance in their few bits. With all similarities equally likely beforehand,
    the posterior of the agreement is a beta distribution, whose tail is a
    binomial sum.
    """
    chance = 2.0**-BITS
    needed = similarity + (1 - similarity) * chance
    for equal in range(trials + 1):
        if _at_most(equal, trials + 1, needed) >= miss * _at_most(equal, trials + 1, chance):
            return trials - equal
    return -1


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """One bit per bucket: whether it holds an odd number of the shingles."""
    held = np.bincount((shingles % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS)
    return np.packbits((held & 1).astype(np.uint8)).view(np.int64)


def allowed_parity_difference(total: F.Column) -> F.Column:
    """Most bits by which the odd sketches of two linked sets with ``total`` shingles together may differ.

    Linked sets differ by a bounded number of shingles, and their sketches by no
    more bits than that. In large sets many differences meet in one bucket, so
    fewer bits differ; the expected number and its spread then give the limit.
    """
    differing = total * (1 - SIMILARITY) / (1 + SIMILARITY)
    odd = (1 - F.exp(differing * math.log1p(-2 / PARITY_BITS))) / 2
    spread = F.sqrt(PARITY_BITS * odd * (1 - odd))
    return F.least(differing + 1e-6, PARITY_BITS * odd + PARITY_DEVIATIONS * spread)


def may_be_linked(left: str, right: str) -> F.Column:
    """Whether two classes, given by the names of their (n_shingles, sketch, parity) structs, can still be linked.

    Tests the sizes of the sets first, which bound the similarity exactly, then
    the signatures batch by batch and the odd sketches. A condition that fails
    ends the evaluation.
    """
    sizes = F.col(f"{left}.n_shingles"), F.col(f"{right}.n_shingles")
    passed = F.least(*sizes) >= F.lit(SIMILARITY) * F.greatest(*sizes)
    ones = F.lit(sum(1 << shift for shift in range(0, 64, BITS)))

    def unequal(batch: int) -> F.Column:
        differing = F.col(f"{left}.sketch")[batch].bitwiseXOR(F.col(f"{right}.sketch")[batch])
        folded = differing
        for shift in range(1, BITS):
            folded = folded.bitwiseOR(F.shiftrightunsigned(differing, shift))
        return F.bit_count(folded.bitwiseAND(ones))

    for batches in CHECKED_AFTER:
        total = sum((unequal(batch) for batch in range(1, batches)), unequal(0))
        passed = passed & (total <= allowed_misses(batches * BATCH))

    def differing(part: int) -> F.Column:
        return F.bit_count(F.col(f"{left}.parity")[part].bitwiseXOR(F.col(f"{right}.parity")[part]))

    bits = sum((differing(part) for part in range(1, PARITY_BITS // 64)), differing(0))
    return passed & (bits <= allowed_parity_difference(sizes[0] + sizes[1]))


def features(docs: DataFrame, **columns: str) -> DataFrame:
    """(doc_id, n_shingles, set_key, sketch, parity, bands) of each document.

    ``set_key`` is the same for equal shingle sets only. ``sketch`` packs a few
    bits of each signature value, ``parity`` is the odd sketch, and ``bands`` has
    one key per band.
    """

    def prepare():
        hasher = MinHasher(BATCH * BATCHES)
        shifts = np.arange(0, 64, BITS, dtype=np.uint64)

        def work(texts):
            rows = []
            for text in texts:
                shingles = shingle_set(text)
                if not len(shingles):
                    rows.append((0, None, None, None, None))
                    continue
                signature = hasher.signature(shingles)
                low = (signature & np.uint32(2**BITS - 1)).astype(np.uint64).reshape(BATCHES, BATCH)
                sketch = np.bitwise_or.reduce(low << shifts, axis=1)
                banded = signature[: BANDS * BAND_ROWS].reshape(BANDS, BAND_ROWS)
                looks = sketch.view(np.int64), parity_sketch(shingles)
                rows.append((len(shingles), set_key(shingles), *looks, band_keys(banded)))
            return list(zip(*rows))

        return work

    found = "n_shingles long, set_key binary, sketch array<long>, parity array<long>, bands array<long>"
    return map_texts(docs, prepare, found, **columns)


def set_key(shingles: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(shingles.tobytes())


def band_keys(banded: np.ndarray) -> np.ndarray:
    """One 64-bit key per row of ``banded``, different for different bands."""
    keys = [xxhash.xxh3_64_intdigest(row.tobytes(), seed=band) for band, row in enumerate(banded)]
    return np.array(keys, np.uint64).view(np.int64)


def confirmed(pairs: DataFrame, docs: DataFrame, **columns: str) -> DataFrame:
    """Those of the pairs (a, b) whose full shingle sets are similar enough."""
    pairs = stored(pairs, "candidate-pairs")
    named = pairs.select(F.explode(F.array("a", "b")).alias("named")).distinct()
    text = docs.select(
        docs[columns.get("id_column", "doc_id")].alias("doc_id"), docs[columns.get("text_column", "text")].alias("text")
    )
    wanted = text.join(stored(named, "candidate-ids"), F.col("doc_id") == F.col("named"), "left_semi")

    def work(texts):
        return [[shingle_set(t).view(np.int64) for t in texts]]

    sets = stored(map_texts(wanted, lambda: work, "shingles array<long>"), "candidate-sets")
    first = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a"))
    second = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    similar = shared >= F.lit(SIMILARITY) * (F.size("of_a") + F.size("of_b") - shared)
    return pairs.join(first, "a").join(second, "b").where(similar).select("a", "b")


def near_duplicates(docs: DataFrame, **columns: str) -> DataFrame:
    """Group of each document: (doc_id, n_shingles, component_id, kept), one row per input row.

    ``component_id`` is the smallest id in the document's group and ``kept``
    marks the document that has it. Null and empty texts and texts of white
    space have no shingles and are groups of their own. Rows that repeat an id
    count as one document. Rows without an id are in no group and are kept.
    """
    found = stored(features(docs, **columns), "duplicate-features")
    known = found.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = stored(known.groupBy("set_key").agg(F.min("doc_id").alias("id")), "duplicate-classes")
    texts = stored(
        known.join(classes, (known["doc_id"] == classes["id"]) & (known["set_key"] == classes["set_key"])).select(
            "id", F.struct("n_shingles", "sketch", "parity").alias("look"), "bands"
        ),
        "duplicate-texts",
    )
    looks = texts.select("id", "look")

    # Bands that at least two classes share, with all their members.
    banded = texts.select(F.explode("bands").alias("band"), "id")
    shared = banded.groupBy("band").agg(F.count(F.lit(1)).alias("shared_by")).where("shared_by > 1")
    members = stored(banded.join(shared, "band").select("band", "id", "shared_by"), "duplicate-bands")

    # First round: each member with the leaders of its bands.
    common = members.groupBy("id").agg(F.sum("shared_by").alias("common"))
    leaders = F.array(F.max_by("id", F.struct("common", "id")), F.min_by("id", F.xxhash64("id", "band"))).alias("leaders")
    chosen = members.join(common, "id").groupBy("band").agg(leaders)
    near = members.join(chosen, "band").select("id", F.explode("leaders").alias("leader")).where("id != leader")
    near = near.select(F.least("id", "leader").alias("a"), F.greatest("id", "leader").alias("b")).distinct()
    for end, look in (("a", "left"), ("b", "right")):
        near = near.join(looks.select(F.col("id").alias(end), F.col("look").alias(look)), end)
    pairs = near.where(may_be_linked("left", "right")).select("a", "b")
    groups = stored(components(confirmed(pairs, docs, **columns)), "duplicate-groups")

    # Second round: members of bands that still hold several groups. All but those of the
    # band's largest group are compared with everyone outside their own group.
    sizes = groups.groupBy("component").agg(F.count("node").alias("size"))
    grouped = stored(groups.join(sizes, "component"), "duplicate-group-sizes")
    placed = members.join(grouped, F.col("id") == F.col("node"), "left").select(
        "band", "id", F.coalesce("component", "id").alias("group"), F.coalesce("size", F.lit(1)).alias("size")
    )
    placed = stored(placed, "duplicate-members")
    split = (
        placed.groupBy("band")
        .agg(F.min("group").alias("low"), F.max("group").alias("high"), F.max(F.struct("size", "group")).alias("top"))
        .where("low < high")
        .select("band", F.col("top.group").alias("largest"))
    )
    open_members = stored(placed.join(split, "band").join(looks, "id"), "duplicate-open")
    left = open_members.where("group != largest").select(
        "band", F.col("id").alias("a"), F.col("group").alias("group_a"), F.col("look").alias("left")
    )
    right = open_members.select(
        "band", F.col("id").alias("b"), F.col("group").alias("group_b"), F.col("look").alias("right"), "largest"
    )
    # Where neither is in the largest group, both orders would meet.
    once = (F.col("group_b") == F.col("largest")) | (F.col("a") < F.col("b"))
    apart = (F.col("group_a") != F.col("group_b")) & once
    pairs = (
        left.join(right, (left["band"] == right["band"]) & apart & may_be_linked("left", "right"))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )
    bridges = confirmed(pairs, docs, **columns)
    for end in ("a", "b"):
        bridges = (
            bridges.join(groups, F.col(end) == F.col("node"), "left")
            .withColumn(end, F.coalesce("component", end))
            .select("a", "b")
        )
    merged = components(bridges).select(F.col("node").alias("old"), F.col("component").alias("new"))

    final = (
        classes.join(groups, F.col("id") == F.col("node"), "left")
        .withColumn("group", F.coalesce("component", "id"))
        .join(merged, F.col("group") == F.col("old"), "left")
        .select("set_key", F.coalesce("new", "group").alias("group"))
    )
    result = found.select("doc_id", "n_shingles", "set_key").join(stored(final, "duplicate-final"), "set_key", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("group", "doc_id"))
    return result.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One document of each group, with all columns of ``docs``; repeated rows are reduced to one."""
    groups = near_duplicates(docs, id_column=id_column, text_column=text_column)
    kept = groups.where("kept AND doc_id IS NOT NULL").select(F.col("doc_id").alias(id_column)).distinct()
    one = Window.partitionBy(id_column).orderBy(F.xxhash64(text_column), F.length(text_column))
    row = free_name(docs, "kept_row")
    unique = docs.join(kept, id_column, "left_semi").withColumn(row, F.row_number().over(one)).where(F.col(row) == 1)
    return unique.select(docs.columns).unionByName(docs.where(F.col(id_column).isNull()))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find the near-duplicates among all documents of a folder."""
    return near_duplicates(table(spark, folder, "documents"))
