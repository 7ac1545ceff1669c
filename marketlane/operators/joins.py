"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_unless(df: DataFrame, predicate) -> DataFrame:
    """Remove rows for which ``predicate`` is TRUE; rows where it is NULL stay.

    This is the SQL ``DELETE ... WHERE`` rule: a NULL status is neither
    deleted by ``status <> 'Delivered'`` nor by ``status NOT IN (...)``.
    """
    return df.where(~F.coalesce(predicate, F.lit(False)))
