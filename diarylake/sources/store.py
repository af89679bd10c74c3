"""A month-partitioned, versioned Parquet store of named tables.

Layout below the store root::

    <table>/run=<run id>/period=<yyyy-MM>/part-*.parquet   table data
    _manifest/<version>.json                               committed versions
    _pending/<run id>.json                                 a load in progress
    _rejects/                                              rejected documents, per batch

A store may also *adopt* flat Parquet tables as its base version: their rows
count for every month no load has rewritten yet, so a store can start from an
existing snapshot without copying it.

A load never rewrites files in place.  It writes the new contents of the
months it touches under a fresh ``run=`` folder and then commits a manifest
version that points those months at the new folder; every other month keeps
pointing at the files it had.  Readers only follow the latest manifest, so
they see either the old or the new version of the store, never a mixture of
one table's months.  Only the list of months (bounded by the calendar) and the
table schemas pass through the driver.

An interrupted load leaves a ``_pending`` record; when its data folders are
complete, the next writer commits it (:meth:`Store.recover`), so the load
finishes.  Readers never commit.  One writer at a time is assumed.
"""

from __future__ import annotations

import json
import uuid
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from diarylake.functions.dates import row_period
from diarylake.sources.files import Files

PERIOD = "period"


def with_period(df: DataFrame) -> DataFrame:
    """Add the storage month of each row (see :func:`row_period`)."""
    if PERIOD in df.columns:
        return df
    key = _day_key(df.columns)
    return df.withColumn(PERIOD, row_period(F.col("date"), F.col(key) if key else F.lit(None).cast("string")))


def _day_key(columns: Iterable[str]) -> str | None:
    """The column that begins with the day a row belongs to."""
    return next((c for c in ("diary_entry", "day_id", "id") if c in columns), None)


def merged_schema(old: T.StructType | None, new: T.StructType, fixed: list[str]) -> T.StructType:
    """Union of two table schemas: fixed columns first, then other columns by name."""
    fields = {}
    for s in [old, new]:
        if s is None:
            continue
        for f in s.fields:
            if f.name not in fields and f.name.lower() not in {k.lower() for k in fields}:
                fields[f.name] = f
    head = [fields[c] for c in fixed if c in fields]
    tail = sorted((f for n, f in fields.items() if n not in fixed and n != PERIOD), key=lambda f: f.name)
    return T.StructType(head + tail + [T.StructField(PERIOD, T.StringType())])


class Store:
    """Handle on a store folder; see the module documentation."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.files = Files(spark)
        self.version = 0
        self.tables: dict[str, dict] = {}
        self._own_folders: list[tuple[str, str]] = []

    # -- manifest ---------------------------------------------------------
    @classmethod
    def open(cls, spark: SparkSession, root: str) -> "Store":
        store = cls(spark, root)
        store._load_manifest()
        return store

    def _manifest_dir(self) -> str:
        return f"{self.root}/_manifest"

    def _load_manifest(self) -> None:
        names = [n for n in self.files.list_names(self._manifest_dir()) if n.endswith(".json")]
        if not names:
            self.version, self.tables = 0, {}
            return
        latest = max(names, key=lambda n: int(n.split(".")[0]))
        doc = json.loads(self.files.read_text(f"{self._manifest_dir()}/{latest}"))
        self.version, self.tables = doc["version"], doc["tables"]

    def recover(self) -> None:
        """Commit a load that was written in full but interrupted before its commit."""
        self._load_manifest()
        for name in self.files.list_names(f"{self.root}/_pending"):
            doc = json.loads(self.files.read_text(f"{self.root}/_pending/{name}"))
            if doc.get("base_version") != self.version:
                continue
            complete = all(
                self.files.exists(f"{self.root}/{t}/run={doc['run']}/_SUCCESS") for t in doc["schemas"]
            )
            if complete:
                self._commit(self._applied(doc))

    def _applied(self, doc: dict) -> dict:
        """The manifest tables after a written run: its months point at its folder."""
        tables = json.loads(json.dumps(self.tables))
        for name, schema in doc["schemas"].items():
            entry = tables.setdefault(name, {"periods": {}})
            entry["schema"] = schema
            if doc["periods"] is None:
                entry["periods"] = {}
                entry.pop("base", None)
                entry.pop("replaced", None)
            else:
                for p in doc["periods"]:
                    entry["periods"].pop(p, None)
                if entry.get("base"):
                    entry["replaced"] = sorted(set(entry.get("replaced", [])) | set(doc["periods"]))
            prefix = f"{PERIOD}="
            for folder in self.files.list_names(f"{self.root}/{name}/run={doc['run']}"):
                if folder.startswith(prefix):
                    entry["periods"][folder[len(prefix):]] = doc["run"]
        return tables

    def _commit(self, tables: dict) -> None:
        version = self.version + 1
        body = json.dumps({"version": version, "tables": tables}, sort_keys=True)
        path = f"{self._manifest_dir()}/{version:012d}.json"
        if not (self.files.exists(path) and self.files.read_text(path) == body):
            self.files.write_text(path, body)
        self.version, self.tables = version, tables

    # -- reading ----------------------------------------------------------
    def has(self, table: str) -> bool:
        return table in self.tables

    def schema(self, table: str) -> T.StructType:
        return T.StructType.fromJson(json.loads(self.tables[table]["schema"]))

    def periods(self, table: str) -> list[str]:
        """Months of ``table`` held in the store's own folders (not in an adopted base)."""
        return sorted(self.tables.get(table, {}).get("periods", {}))

    def read(self, table: str, periods: Iterable[str] | None = None, keep_period: bool = False) -> DataFrame:
        """The committed rows of ``table``, optionally only of some months.

        Only the month folders asked for are listed and scanned.
        """
        schema = self.schema(table)
        where = self.tables[table]["periods"]
        wanted = sorted(where) if periods is None else sorted(set(periods) & set(where))
        by_run: dict[str, list[str]] = {}
        for p in wanted:
            by_run.setdefault(where[p], []).append(p)
        parts = []
        for run, ps in sorted(by_run.items()):
            base = f"{self.root}/{table}/run={run}"
            parts.append(
                self.spark.read.schema(schema).option("basePath", base)
                .parquet(*[f"{base}/{PERIOD}={p}" for p in ps])
            )
        base = self.tables[table].get("base")
        if base:
            parts.append(self._read_base(table, schema, periods))
        if parts:
            out = parts[0]
            for p in parts[1:]:
                out = out.unionByName(p)
        else:
            out = self.spark.createDataFrame([], schema)
        return out if keep_period else out.drop(PERIOD)

    def _read_base(self, table: str, schema: T.StructType, periods: Iterable[str] | None) -> DataFrame:
        """Rows of an adopted snapshot whose month has not been rewritten since."""
        entry = self.tables[table]
        raw = self.spark.read.parquet(entry["base"])
        have = {c.lower() for c in raw.columns}
        rows = with_period(raw.select(
            *[(F.col(f.name) if f.name.lower() in have else F.lit(None)).cast(f.dataType).alias(f.name)
              for f in schema.fields if f.name != PERIOD]
        ))
        replaced = entry.get("replaced", [])
        if replaced:
            rows = rows.where(~F.col(PERIOD).isin(replaced))
        if periods is not None:
            months = sorted(set(periods))
            rows = rows.where(F.col(PERIOD).isin(months))
            if months:  # plain bounds on date and key let Parquet skip other months
                after = F.add_months(F.lit(f"{months[-1]}-01").cast("date"), 1)
                within = (F.col("date") >= F.lit(f"{months[0]}-01").cast("date")) & (F.col("date") < after)
                key = _day_key(rows.columns)
                if key:
                    within = within | ((F.col(key) >= months[0]) & (F.col(key) < f"{months[-1]}-99"))
                rows = rows.where(within)
        return rows.select(*[f.name for f in schema.fields])

    def adopt(self, paths: dict[str, str], fixed: dict[str, list[str]] | None = None) -> None:
        """Make flat Parquet tables the store's base version without copying them.

        Each later write of some months shadows those months of the base;
        :meth:`write` with ``periods=None`` replaces a table whole.  Months are
        derived from each row's date (or its key) when read.
        """
        fixed = fixed or {}
        tables = json.loads(json.dumps(self.tables))
        for name, path in paths.items():
            schema = merged_schema(None, self.spark.read.parquet(path).schema, fixed.get(name, []))
            tables[name] = {"schema": schema.json(), "periods": {}, "base": path, "replaced": []}
        self._commit(tables)

    # -- writing ----------------------------------------------------------
    def write(self, updates: dict[str, DataFrame], periods: Iterable[str] | None,
              fixed: dict[str, list[str]] | None = None, by_month: dict[str, DataFrame] | None = None) -> None:
        """Replace the given months of each table with the rows supplied.

        ``updates`` maps table names to the complete new contents of the
        months in ``periods`` (with or without a ``period`` column).  With
        ``periods=None`` the tables are replaced whole.  Months listed but
        absent from the new rows become empty.  Rows in ``by_month`` are added to those of
        ``updates`` and are not moved, as each month's lie together already.  Nothing is visible to readers
        until every table is written and the new manifest is committed.
        """
        run = uuid.uuid4().hex[:16]
        fixed = fixed or {}
        frames, schemas = {}, {}
        by_month = by_month or {}
        for name in {**updates, **by_month}:
            given = [with_period(rows[name]) if name in rows else None for rows in (updates, by_month)]
            schema = self.schema(name) if name in self.tables else None
            for df in given:
                schema = merged_schema(schema, df.schema, fixed.get(name, [])) if df is not None else schema
            frames[name] = [df if df is None else df.select(
                *[(F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                  for f in schema.fields]
            ) for df in given]
            schemas[name] = schema.json()
        doc = {"run": run, "base_version": self.version, "schemas": schemas,
               "periods": None if periods is None else sorted(set(periods))}
        self.files.write_text(f"{self.root}/_pending/{run}.json", json.dumps(doc))

        def write_one(name: str, df: DataFrame | None, placed: DataFrame | None) -> None:
            columns = (placed if df is None else df).columns
            key = next((c for c in ("token", "id", "user_id") if c in columns), PERIOD)
            # Range partitioning on (month, key) keeps each month in few files,
            # splits a month far larger than the rest over several tasks, and
            # leaves files sorted by key so Parquet statistics can skip files
            # on key lookups; postings are looked up by token.
            parts = [] if df is None else [df.repartitionByRange(F.col(PERIOD), F.col(key))]
            parts += [] if placed is None else [placed]
            laid_out = reduce(DataFrame.unionByName, parts).sortWithinPartitions(PERIOD, key)
            writer = laid_out.write.mode("errorifexists").option("compression", "zstd").partitionBy(PERIOD)
            writer.parquet(f"{self.root}/{name}/run={run}")
            self._own_folders.append((name, run))

        # The tables are written as concurrent Spark jobs so that their tasks
        # and file commits overlap; the version is committed only after all
        # of them succeeded.
        with ThreadPoolExecutor(max_workers=max(1, len(frames))) as pool:
            for done in [pool.submit(write_one, name, *given) for name, given in frames.items()]:
                done.result()
        self._commit(self._applied(doc))
        self.files.delete_own(f"{self.root}/_pending/{run}.json")

    def drop_old_versions(self) -> list[str]:
        """Delete the files that this handle wrote and that the current version no longer reads.

        Returns the folders of other runs that hold such files.  They are left
        alone, as whoever made them may still read them.
        """
        foreign = []
        for name, entry in self.tables.items():
            current = set(entry["periods"].items())
            for folder in self.files.list_names(f"{self.root}/{name}"):
                run = folder.removeprefix("run=")
                for month in self.files.list_names(f"{self.root}/{name}/{folder}"):
                    if not month.startswith(f"{PERIOD}=") or (month.removeprefix(f"{PERIOD}="), run) in current:
                        continue
                    path = f"{self.root}/{name}/{folder}/{month}"
                    if (name, run) in self._own_folders:
                        self.files.delete_own(path)
                    else:
                        foreign.append(path)
        return foreign
