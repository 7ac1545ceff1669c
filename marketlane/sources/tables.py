"""Reading raw extracts and keeping model tables.

``RawTables`` reads the nine extracts of one folder with their declared
schemas. ``TableStore`` keeps model tables as versioned Parquet folders under
one shared root: every write lands in a fresh folder and becomes the table's
current version only when a one-row entry is appended to the store's commit
log afterwards. A job that dies mid-write therefore never exposes a partial
table, and a rerun simply writes and commits again. Old versions are left in
place; readers only ever see committed ones.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from marketlane.sources.literals import literal_frame
from marketlane.sources.schemas import RAW_SCHEMAS, RAW_TABLES, check_schema


DATE_COLUMNS = ("order_date", "birthdate", "date")
STAMP_COLUMNS = ("created_at", "updated_at", "deleted_at")


def coerce_temporal(df: DataFrame) -> DataFrame:
    """Type the temporal columns that are present: dates as DATE, audit stamps as TIMESTAMP_NTZ.

    Text such as '2024-03-01' or '2024-03-01 10:00:00' is parsed; columns
    already of the right type pass unchanged, so the step is idempotent.
    """
    casts = {}
    for field in df.schema.fields:
        if field.name in DATE_COLUMNS and not isinstance(field.dataType, T.DateType):
            casts[field.name] = F.to_date(F.col(field.name))
        elif field.name in STAMP_COLUMNS and not isinstance(field.dataType, T.TimestampNTZType):
            casts[field.name] = F.to_timestamp_ntz(F.col(field.name).cast("string"))
    return df.withColumns(casts) if casts else df


def read_source(spark: SparkSession, base_dir: str, name: str, validate: bool = False) -> DataFrame:
    """Scan one raw extract, ``<base_dir>/<name>.parquet``, with its declared schema.

    With ``validate`` the file's own footer schema is read, and any difference
    from the declared one raises ``SchemaMismatch``, a date stored as text too.
    Without it the declared schema is imposed, which skips footer inference.
    """
    path = f"{base_dir.rstrip('/')}/{name}.parquet"
    if validate:
        found = spark.read.parquet(path)
        check_schema(name, found.schema)
        return found
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(path)


class RawTables:
    """The raw extracts of one folder, each read once and on first use."""

    def __init__(self, spark: SparkSession, base_dir: str, validate: bool = False):
        self.spark = spark
        self.base_dir = base_dir
        self.validate = validate
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name not in RAW_SCHEMAS:
            raise AttributeError(name)
        if name not in self._frames:
            self._frames[name] = read_source(self.spark, self.base_dir, name, self.validate)
        return self._frames[name]

    def override(self, **frames: DataFrame) -> RawTables:
        """A copy whose named tables are replaced, e.g. by a filtered extract."""
        other = RawTables(self.spark, self.base_dir, self.validate)
        other._frames = {**self._frames, **frames}
        return other

    def all(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in RAW_TABLES}


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Model tables and lineage cuts go there, never to a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for model tables")
    return root.rstrip("/")


def new_run_root(spark: SparkSession, label: str) -> str:
    """A fresh folder below the shared root for one run of a job."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_root(spark)}/marketlane/{label}-{stamp}-{uuid.uuid4().hex[:8]}"


_COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("table", T.StringType()),
        T.StructField("part", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("schema", T.StringType()),
        T.StructField("part_column", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("tag", T.StringType()),
    ]
)

WHOLE = ""  # the part name of an unpartitioned table


class TableStore:
    """Versioned Parquet tables under ``root`` with an append-only commit log."""

    def __init__(self, spark: SparkSession, root: str, fresh: bool = False):
        """``fresh`` marks a root this run has just chosen, so there is no log to read yet."""
        self.spark = spark
        self.root = root.rstrip("/")
        self._log: list[dict] | None = [] if fresh else None

    # -- commit log -------------------------------------------------------
    @property
    def _log_path(self) -> str:
        return f"{self.root}/_commits"

    def _entries(self) -> list[dict]:
        if self._log is None:
            try:
                rows = self.spark.read.schema(_COMMIT_SCHEMA).json(self._log_path).collect()
                self._log = [r.asDict() for r in rows]
            except AnalysisException:
                self._log = []
        return self._log

    def _commit(self, entries: list[dict]) -> None:
        # One small append job: its output files appear only when the job commits.
        # The rows are literals, so no Python worker is involved.
        rows = [[entry[f.name] for f in _COMMIT_SCHEMA.fields] for entry in entries]
        literal_frame(self.spark, rows, _COMMIT_SCHEMA).coalesce(1).write.mode("append").json(self._log_path)
        self._entries().extend(entries)

    def _current(self, table: str) -> dict[str, dict]:
        parts: dict[str, dict] = {}
        for entry in sorted((e for e in self._entries() if e["table"] == table), key=lambda e: e["seq"]):
            parts[entry["part"]] = entry
        return parts

    def exists(self, table: str) -> bool:
        return bool(self._current(table))

    def tables(self) -> list[str]:
        return sorted({e["table"] for e in self._entries()})

    # -- reads --------------------------------------------------------------
    def schema(self, table: str) -> T.StructType:
        parts = self._current(table)
        if not parts:
            raise KeyError(f"no committed table {table!r} under {self.root}")
        last = max(parts.values(), key=lambda e: e["seq"])
        return T.StructType.fromJson(json.loads(last["schema"]))

    def read(self, table: str) -> DataFrame:
        parts = self._current(table)
        if not parts:
            raise KeyError(f"no committed table {table!r} under {self.root}")
        schema = self.schema(table)
        live = [e for e in parts.values() if e["path"] is not None]
        part_column = next((e["part_column"] for e in parts.values() if e["part_column"]), None)
        if not live:
            return literal_frame(self.spark, [], schema)
        if part_column is None:
            return self.spark.read.schema(schema).parquet(live[0]["path"])
        # Partitioned: read each version folder once, naming its live partition folders.
        by_version: dict[str, list[str]] = {}
        for entry in live:
            base, _, _ = entry["path"].rpartition("/")
            by_version.setdefault(base, []).append(entry["path"])
        frames = [
            self.spark.read.schema(schema).option("basePath", base).parquet(*paths)
            for base, paths in sorted(by_version.items())
        ]
        out = frames[0]
        for frame in frames[1:]:
            out = out.unionByName(frame)
        return out.select(*schema.fieldNames())

    def live_parts(self, table: str) -> list[str]:
        return sorted(p for p, e in self._current(table).items() if e["path"] is not None)

    def high_water_mark(self, table: str, column: str = "updated_at"):
        """Latest ``column`` in a committed table, or None when it is absent or empty."""
        if not self.exists(table):
            return None
        return self.read(table).agg(F.max(column)).first()[0]

    # -- writes -------------------------------------------------------------
    def staged(self, table: str, changes: DataFrame) -> DataFrame:
        """Write the rows about to change ``table`` to a folder of their own and read them back.

        They are then worked out once, however often a refresh uses them. Spark
        also knows their size, so few of them never make it move the whole table.
        """
        folder, _ = self._new_folder(f"_changes/{table}")
        changes.write.parquet(folder)
        return self.spark.read.schema(changes.schema).parquet(folder)

    def _new_folder(self, table: str) -> tuple[str, int]:
        seq = time.time_ns()
        return f"{self.root}/{table}/v{seq}-{uuid.uuid4().hex[:6]}", seq

    def tag_of(self, table: str) -> str | None:
        """The tag of the table's latest commit (e.g. the build run that wrote it)."""
        parts = self._current(table)
        return max(parts.values(), key=lambda e: e["seq"])["tag"] if parts else None

    def rows_of(self, table: str) -> int | None:
        parts = self._current(table)
        if len(parts) != 1 or WHOLE not in parts:
            return None
        return parts[WHOLE]["rows"]

    def write(
        self,
        table: str,
        df: DataFrame,
        sort_by: Sequence[str] | None = None,
        tag: str | None = None,
    ) -> int:
        """Replace ``table`` in full with ``df``; returns the number of rows written.

        The row count is observed while the rows are written, not by a
        second pass over the data.
        """
        folder, seq = self._new_folder(table)
        observation = Observation(f"rows_{table}_{seq}")
        out = df.observe(observation, F.count(F.lit(1)).alias("rows"))
        if sort_by:
            out = out.orderBy(*sort_by)
        out.write.mode("errorifexists").parquet(folder)
        rows = int(observation.get.get("rows", 0))
        self._commit(
            [
                {
                    "table": table,
                    "part": WHOLE,
                    "path": folder,
                    "seq": seq,
                    "schema": df.schema.json(),
                    "part_column": None,
                    "rows": rows,
                    "tag": tag,
                }
            ]
        )
        return rows

    def write_many(self, frames: dict[str, DataFrame], tag: str | None = None) -> dict[str, int]:
        """Replace several tables and make all of them current in one commit.

        Each table is written to its own new folder first; a single log entry
        append then switches them together, so readers never see one table
        updated without the others.
        """
        entries, counts = [], {}
        for table, df in frames.items():
            folder, seq = self._new_folder(table)
            observation = Observation(f"rows_{table}_{seq}")
            df.observe(observation, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(folder)
            counts[table] = int(observation.get.get("rows", 0))
            entries.append(
                {
                    "table": table,
                    "part": WHOLE,
                    "path": folder,
                    "seq": seq,
                    "schema": df.schema.json(),
                    "part_column": None,
                    "rows": counts[table],
                    "tag": tag,
                }
            )
        self._commit(entries)
        return counts

    def write_parts(
        self,
        table: str,
        df: DataFrame,
        part_column: str,
        parts: Iterable[str],
    ) -> list[str]:
        """Replace the named partitions of ``table`` with the rows of ``df``.

        ``parts`` lists every partition value being replaced (as ISO text);
        those that have no row in ``df`` are committed as removed, so a month
        left empty disappears while untouched months keep their files.
        """
        parts = sorted(set(parts))
        folder, seq = self._new_folder(table)
        df.write.mode("errorifexists").partitionBy(part_column).parquet(folder)
        stored = self.spark.read.schema(df.schema).parquet(folder)
        written = {str(r[0]) for r in stored.select(part_column).distinct().collect()}  # one value per partition, bounded
        entries = []
        for part in parts:
            path = f"{folder}/{part_column}={part}" if part in written else None
            entries.append(
                {
                    "table": table,
                    "part": part,
                    "path": path,
                    "seq": seq,
                    "schema": df.schema.json(),
                    "part_column": part_column,
                    "rows": None,
                    "tag": None,
                }
            )
        if entries:
            self._commit(entries)
        return [e["path"] for e in entries if e["path"]]
