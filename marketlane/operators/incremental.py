"""Incremental table maintenance as pure DataFrame functions.

A refresh computes the next version of a table as a DataFrame; the caller
writes it to a new location. Parquet has no MERGE or DELETE, so an upsert is
an anti-join of the old table with the changed keys plus the new rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

EMPTY_TARGET_MARK = dt.datetime(1900, 1, 1)

# A key sheet has one bit per hashed key: rows of 32 words, 32 MB when every bit is in use.
SHEET_BITS = 2**28
WORDS = 32


def stamp_literal(value: dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal, so the comparison reaches the Parquet reader as a pushed filter."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def changed_rows(source: DataFrame, mark: dt.datetime | None, stamp: str = "updated_at") -> DataFrame:
    """Rows stamped at or after ``mark``; a NULL stamp never qualifies. ``mark=None`` keeps every row."""
    if mark is None:
        return source
    return source.where(F.col(stamp) >= stamp_literal(mark))


def changed_joined_rows(joined: DataFrame, mark: dt.datetime | None, stamp: str = "updated_at") -> DataFrame:
    """As ``changed_rows`` on the latest-of-several stamp of a joined row (NULL if any input's is NULL)."""
    return changed_rows(joined, mark, stamp)


def _place(table: DataFrame, keys: Sequence[str]) -> Column:
    """The bit of a row's key; as text, so that an integer has the same bit whatever its width."""
    return F.pmod(F.xxhash64(*[table[key].cast("string") for key in keys]), F.lit(SHEET_BITS)).cast("int")


def _row(place: Column) -> Column:
    return F.floor(place / (64 * WORDS))


def key_sheet(keys: DataFrame) -> DataFrame:
    """The hashed keys of a table as bits, small enough to broadcast however many keys there are.

    A key whose bit is clear is not in the table; one whose bit is set may be.
    """
    place = F.col("_place")
    row, word = _row(place), F.floor(place / 64 % WORDS)
    bit = F.expr("shiftleft(1L, _place % 64)")
    words = [F.bit_or(F.when(word == i, bit).otherwise(F.lit(0).cast("bigint"))) for i in range(WORDS)]
    # Single bits move, not the wide and mostly empty rows that each task would make of its own keys.
    placed = keys.select(_place(keys, keys.columns).alias("_place")).repartition(row)
    return placed.groupBy(row.alias("_sheet_row")).agg(F.array(*words).alias("_words"))


def may_be_listed(table: DataFrame, sheet: DataFrame, keys: Sequence[str], listed: bool = True) -> DataFrame:
    """Rows whose key may be on the sheet, or with ``listed=False`` those whose key is certainly not; nothing is shuffled."""
    place = _place(table, keys)
    word = F.get(sheet["_words"], F.floor(place / 64 % WORDS).cast("int"))
    found = (_row(place) == sheet["_sheet_row"]) & (F.getbit(word, place % 64) == 1)
    return table.join(F.broadcast(sheet), found, "left_semi" if listed else "left_anti")


def rows_of_keys(table: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` is in the one column of ``keys``; hardly any others are moved to find them."""
    return may_be_listed(table, key_sheet(keys), [key]).join(keys.toDF(key), key, "left_semi")


def upsert(
    target: DataFrame,
    delta: DataFrame,
    keys: str | Sequence[str],
    changed: DataFrame | None = None,
) -> DataFrame:
    """Replace target rows whose key is changed, insert the delta; never removes other keys.

    ``changed`` lists the keys that leave the target (default: the delta's
    keys). Passing the keys of every changed source row, taken before a
    status filter, removes rows that the filtered delta no longer holds; and
    every row of a changed key goes, so a shortened installment plan leaves
    no stale rows.

    Only rows that may have a changed key are compared with the changed keys;
    the rest of the target stays where it is, so a refresh moves about as much
    as has changed, not the whole table.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    leaving = (changed if changed is not None else delta).select(*keys)
    sheet = key_sheet(leaving)
    compared = may_be_listed(target, sheet, keys).join(leaving, keys, "left_anti")
    return may_be_listed(target, sheet, keys, listed=False).unionByName(compared).unionByName(delta)


def append(target: DataFrame, delta: DataFrame) -> DataFrame:
    """Insert without matching keys (the effective behaviour of a misconfigured incremental model)."""
    return target.unionByName(delta)


def sync_columns(target: DataFrame, schema: T.StructType) -> DataFrame:
    """Make a stored table follow a model's schema.

    Columns the model lacks are dropped, new ones are NULL in old rows, and
    retyped ones are cast (an ISO date string becomes a date).
    """
    present = set(target.columns)
    return target.select(
        *[
            (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
    )


def schema_changes(stored: T.StructType, model: T.StructType) -> dict[str, list[str]]:
    """Columns to add, drop and retype to move ``stored`` to ``model``."""
    old = {f.name: f.dataType for f in stored.fields}
    new = {f.name: f.dataType for f in model.fields}
    return {
        "add": [c for c in new if c not in old],
        "drop": [c for c in old if c not in new],
        "retype": [c for c in new if c in old and old[c] != new[c]],
    }
