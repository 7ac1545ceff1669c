"""Mix document sources to target weights by repeating and sampling documents.

1. Sum the words of each source.
2. Share a word budget over the sources by weight. No source may be repeated
   more than ``max_repeats`` times; what it cannot take goes to the others.
3. A source's repetition rate is its target over its words. Each document is
   taken ``floor(rate)`` times, plus once more with probability
   ``rate - floor(rate)``, drawn from a hash of its id and a seed.

The draws of a small source can miss its target by a few long documents. So
several seeds are totalled in the same pass, and each source keeps the seed
that comes nearest. Reruns on the same rows choose the same seeds and copies.

Everything runs as DataFrame expressions. Only the per-source summary, one row
per source, is ever sorted as a whole; documents are never grouped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlane.llm.common import WORD_PATTERN, free_name, stored, table

WEIGHTS = (3, 1, 2)
BUDGET = 1.5
MAX_REPEATS = 2.0
SEEDS = 16


def word_count(text: F.Column) -> F.Column:
    """Words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def copies(rate: F.Column, doc_id: F.Column, seed: F.Column) -> F.Column:
    """``floor(rate)`` copies and one more with the remaining probability."""
    draw = F.shiftrightunsigned(F.xxhash64(doc_id, seed), 11).cast("double") / F.lit(float(2**53))
    whole = F.floor(rate)
    return (whole + F.when(draw < rate - whole, 1).otherwise(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = WEIGHTS, budget: float = BUDGET, max_repeats: float = MAX_REPEATS
) -> DataFrame:
    """Word target of each source: (source, source_size, target).

    ``sizes`` has one row (source, source_size) per source. Sources take
    ``weights`` in turn, ordered by code point with null last, and share
    ``budget`` times all words. With every source at most at its limit, the
    target is ``min(limit, weight * level)``. Sources are sorted by the level at
    which they fill up; a running sum then tells which ones are full.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    weighted = sizes.select(
        "source",
        "source_size",
        F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int")).alias("weight"),
        (F.col("source_size") * F.lit(float(max_repeats))).alias("limit"),
    )
    everything = Window.partitionBy()
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onward = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) * budget - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    levels = weighted.withColumn("level", left / F.sum("weight").over(onward)).withColumn(
        "full", F.col("limit") <= F.col("weight") * F.col("level")
    )
    water = F.max(F.when(~F.col("full"), F.col("level"))).over(everything)
    return levels.select(
        "source",
        "source_size",
        F.when(F.col("full"), F.col("limit")).otherwise(F.least("limit", F.col("weight") * water)).alias("target"),
    )


def source_rates(sized: DataFrame, seeds: int = SEEDS, **shares) -> DataFrame:
    """Repetition rate and seed of each source: (source, source_size, target, rate, seed).

    ``sized`` has one row (doc_id, source, size) per document and is read twice.
    ``shares`` go to :func:`source_targets`.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = stored(source_targets(totals, **shares).withColumn("rate", rate), "mixing-targets")
    drawn = sized.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
    tried = drawn.groupBy("source").agg(
        *[
            F.sum(F.col("size") * copies(F.col("rate"), F.col("doc_id"), F.lit(seed))).alias(f"taken_{seed}")
            for seed in range(seeds)
        ]
    )
    misses = [
        F.struct(F.abs(F.col(f"taken_{seed}") - F.col("target")).alias("miss"), F.lit(seed).alias("seed"))
        for seed in range(seeds)
    ]
    nearest = F.array_min(F.array(*misses))["seed"]
    return stored(
        targets.join(tried.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).select(
            *targets.columns, nearest.alias("seed")
        ),
        "mixing-rates",
    )


def document_sizes(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source"
) -> DataFrame:
    """(doc_id, source, size) of each document, written once so that texts are read once."""
    return stored(
        docs.select(
            F.col(id_column).alias("doc_id"),
            F.col(source_column).alias("source"),
            word_count(F.col(text_column)).alias("size"),
        ),
        "mixing-sizes",
    )


def mix_plan(docs: DataFrame, seeds: int = SEEDS, **columns) -> DataFrame:
    """How many words the mix takes from each document.

    Returns (doc_id, size, source_size, target, taken), one row per input row.
    A null text has size 0. Documents without a source form a source of their
    own. Rows that repeat an id are drawn alike. An empty table gives an empty
    result; further columns of ``docs`` are ignored.
    """
    sized = document_sizes(docs, **columns)
    rates = source_rates(sized, seeds).withColumnRenamed("source", "of")
    return sized.join(rates, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * copies(F.col("rate"), F.col("doc_id"), F.col("seed"))).alias("taken"),
    )


def mix_documents(docs: DataFrame, seeds: int = SEEDS, **columns) -> DataFrame:
    """The mixed documents: rows of ``docs``, each repeated as often as the mix takes it.

    Keeps the columns of ``docs``. Texts are not shuffled as long as the
    per-source rates are small enough for Spark to broadcast them.
    """
    rates = source_rates(document_sizes(docs, **columns), seeds)
    source, rate, seed = free_name(docs, "mix_source"), free_name(docs, "mix_rate"), free_name(docs, "mix_seed")
    rates = rates.select(F.col("source").alias(source), F.col("rate").alias(rate), F.col("seed").alias(seed))
    doc_id = docs[columns.get("id_column", "doc_id")]
    drawn = docs.join(rates, docs[columns.get("source_column", "source")].eqNullSafe(rates[source]))
    repeat = F.array_repeat(F.lit(0), copies(F.col(rate), doc_id, F.col(seed)).cast("int"))
    return drawn.select(*[docs[c] for c in docs.columns], F.explode(repeat).alias(rate)).drop(rate)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents of a folder with the default weights and budget."""
    return mix_plan(table(spark, folder, "documents"))
