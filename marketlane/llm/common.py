"""Helpers the text operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketlane.sources.tables import new_run_root

# A word is a run of anything but ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder below ``spark.checkpoint.dir`` and read it back.

    Cuts the lineage: later steps reread the files, also after an executor is
    lost. File sizes are known from then on, so Spark can plan joins by them.
    """
    path = new_run_root(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, base: str) -> str:
    """``base``, lengthened until no column of ``df`` has that name."""
    taken = {name.lower() for name in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, so that few texts are held as Python strings."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def map_texts(
    docs: DataFrame,
    prepare: Callable[[], Callable[[list[str | None]], Sequence[Sequence]]],
    columns: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    carried: Sequence[str] = (),
    rows: int = 256,
) -> DataFrame:
    """(doc_id, *carried, *columns) of every row, worked out from its text in Arrow batches.

    ``prepare`` runs once in each task and returns the function that turns a
    list of texts into one list per column of ``columns`` (a DDL string). At
    most ``rows`` texts are held as Python strings at a time. Only the id,
    the text and the ``carried`` columns leave the JVM, so others cannot clash.
    """
    text = docs[text_column].cast("string").alias("text")
    narrow = docs.select(text, docs[id_column].alias("doc_id"), *[docs[name] for name in carried])
    result = StructType([*narrow.schema.fields[1:], *StructType.fromDDL(columns).fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = prepare()
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows)
                kept = part.columns[1:]
                found = work(part.column(0).to_pylist())
                arrays = [pa.array(values, type=kind) for values, kind in zip(found, kinds[len(kept) :], strict=True)]
                yield pa.RecordBatch.from_arrays([*kept, *arrays], names=names)

    schema = to_arrow_schema(result)
    names, kinds = schema.names, schema.types
    return narrow.mapInArrow(run, result)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a folder that holds ``<name>.parquet`` per table."""
    return spark.read.parquet(f"{folder}/{name}.parquet")
