"""Change-extract handling: pick the current version of each key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_version(df: DataFrame, keys: str | Sequence[str] = "id", stamp: str = "updated_at") -> DataFrame:
    """One row per key: the version with the latest ``stamp``.

    Rows sharing a key and a stamp are exact copies in a change extract, so
    any of them may stand for the version. A ``row_number() = 1`` filter lets
    Catalyst insert a partial group limit before the shuffle, so an id with
    many versions or repeats is cut down to one row per map task before it
    moves. NULL stamps sort last and only win when nothing else is known.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    window = Window.partitionBy(*keys).orderBy(F.col(stamp).desc_nulls_last())
    return df.withColumn("_version_rank", F.row_number().over(window)).where("_version_rank = 1").drop(
        "_version_rank"
    )
