"""Small literal tables built inside the JVM.

``spark.createDataFrame`` on Python rows ships pickled rows through Python
workers every time the table is read; literal rows do not. Use this for the
handful of rows a job defines itself (scenarios, row-count reports).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def literal_frame(spark: SparkSession, rows: Sequence[Sequence], schema: str | T.StructType) -> DataFrame:
    """A DataFrame of ``rows`` with ``schema`` (a StructType or a DDL string)."""
    struct = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in struct.fields])
    structs = [
        F.struct(*[F.lit(value).cast(f.dataType).alias(f.name) for value, f in zip(row, struct.fields)])
        for row in rows
    ]
    return spark.range(1).select(F.inline(F.array(*structs))).select(*[f.name for f in struct.fields])
