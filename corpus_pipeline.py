"""Turn a table of crawled documents into packed training sequences.

The stages run in order, each on what the one before it kept:

1. ``language``: documents whose language cannot be told go.
2. ``near_duplicates``: one document of each group of near-duplicates stays.
3. ``personal_data``: personal data in the texts is masked.
4. ``mix``: sources are repeated or thinned to their target weights.
5. ``pack``: the documents become token sequences of equal length.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from marketlane.llm import language_id, mixing, near_duplicates, packing, personal_data
from marketlane.llm.common import stored, table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents whose language a model trained on a sample of them recognises."""
    return language_id.keep_identified(docs, language_id.train_on(docs))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask the personal data in all texts."""
    return personal_data.mask_personal_data(docs)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and sample documents so that each source gets its share of the words."""
    return mixing.mix_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack all documents into token sequences."""
    return packing.packed_sequences(docs, packing.tokenizer_definition())


STAGES: list[tuple[str, Stage]] = [
    ("language", language),
    ("near_duplicates", one_of_each_group),
    ("personal_data", without_personal_data),
    ("mix", mixed),
    ("pack", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder, writing each stage's result before the next reads it."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"pipeline-{name}")
    return docs
