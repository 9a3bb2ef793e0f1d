"""Versioned, all-or-nothing publication of a set of tables.

A table set lives in one folder:

    <root>/data/v<N>/<table>/      Parquet files written by run N
    <root>/_manifests/v<N>.json    what run N published

A run writes every table it changes into its own `data/v<N>` folder, then
writes one manifest that names, for every table, the folders that make it up.
The manifest is written last and appears atomically, so readers always see a
whole published version: a run that stops before its manifest leaves the
previous version in place, and a rerun takes a fresh version number.
Insert-only tables publish their new rows as one more segment instead of
rewriting the rows they already hold.

A table may be divided into parts, such as months.  The manifest then names the
folders of every part, so that a reader who asks for some parts opens only
their files, and a run adds to or rewrites only the parts it changes.
"""

from __future__ import annotations

import json
import re
from collections.abc import Collection
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from emporium.operators.quality import union_all
from emporium.sources import fs

# Takes about 40 % less room than Spark's default on tables of keys and amounts.
COMPRESSION = "zstd"

_VERSION = re.compile(r"^v(\d+)(?:\.json)?$")


class PublishStopped(RuntimeError):
    """Raised when a run is stopped on request before it publishes."""


@dataclass
class _Entry:
    paths: list[str]
    rows: int
    schema: str
    partitioned: bool = False
    parts: dict[str, dict] | None = None  # of a divided table: each part's `paths` and `rows`
    retired: int = 0  # keys of rows that were deleted since


def _entry_of(raw: dict) -> _Entry:
    parts = raw.get("parts")
    return _Entry(list(raw["paths"]), raw["rows"], raw["schema"], raw.get("partitioned", False),
                  {name: {"paths": list(p["paths"]), "rows": p["rows"]} for name, p in parts.items()}
                  if parts is not None else None, raw.get("retired", 0))


def _read(spark: SparkSession, entry: _Entry, parts: Collection[str] | None = None) -> DataFrame:
    if parts is None:
        return _read_paths(spark, entry.paths, entry.schema, entry.partitioned)
    if entry.parts is None:
        raise ValueError("the table isn't divided into parts")
    paths = [path for name in sorted(set(parts)) for path in entry.parts.get(name, {"paths": []})["paths"]]
    return _read_paths(spark, paths, entry.schema, False)


def _read_paths(spark: SparkSession, paths: list[str], schema_json: str, partitioned: bool) -> DataFrame:
    """The rows below `paths`.  Each folder of a partitioned table has its own partition
    folders, so it is read on its own; filters reach every part of the union."""
    schema = StructType.fromJson(json.loads(schema_json))
    if not paths:
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(schema)
    if not partitioned:
        return reader.parquet(*paths)
    columns = schema.fieldNames()
    return union_all([reader.parquet(path).select(*columns) for path in paths])


class TableSet:
    """A folder of tables published together as numbered versions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # reading -----------------------------------------------------------
    def _versions(self, sub: str) -> list[int]:
        found = []
        for name in fs.list_names(self.spark, f"{self.root}/{sub}"):
            match = _VERSION.match(name)
            if match:
                found.append(int(match.group(1)))
        return sorted(found)

    def current_version(self) -> int | None:
        """Number of the newest published version, or None before the first."""
        versions = self._versions("_manifests")
        return versions[-1] if versions else None

    def manifest(self) -> dict | None:
        version = self.current_version()
        if version is None:
            return None
        text = fs.read_text(self.spark, f"{self.root}/_manifests/v{version:08d}.json")
        return json.loads(text)

    def meta(self) -> dict:
        """What the newest version recorded about the run that published it."""
        current = self.manifest()
        return current.get("meta", {}) if current else {}

    def table_names(self) -> list[str]:
        current = self.manifest()
        return list(current["tables"]) if current else []

    def row_counts(self) -> dict[str, int]:
        current = self.manifest()
        if not current:
            return {}
        return {name: entry["rows"] for name, entry in current["tables"].items()}

    def keys_used(self) -> dict[str, int]:
        """The largest key of every table whose rows are numbered from 1, deleted rows included."""
        current = self.manifest()
        entries = current["tables"] if current else {}
        return {name: entry["rows"] + entry.get("retired", 0) for name, entry in entries.items()}

    def _entry(self, name: str) -> _Entry:
        current = self.manifest()
        if not current or name not in current["tables"]:
            raise KeyError(f"table {name!r} is not published in {self.root}")
        return _entry_of(current["tables"][name])

    def read(self, name: str, parts: Collection[str] | None = None) -> DataFrame:
        """The published rows of one table, or of some parts of a divided one."""
        return _read(self.spark, self._entry(name), parts)

    def part_rows(self, name: str) -> dict[str, int]:
        """Rows in every part of a divided table."""
        return {part: held["rows"] for part, held in (self._entry(name).parts or {}).items()}

    def tables(self) -> dict[str, DataFrame]:
        """Every table of the newest version."""
        current = self.manifest()
        entries = current["tables"] if current else {}
        return {name: _read(self.spark, _entry_of(entry)) for name, entry in entries.items()}

    # writing -----------------------------------------------------------
    def begin(self) -> "Staging":
        """Start a new version; nothing is visible until it is published."""
        taken = self._versions("data") + self._versions("_manifests")
        version = (max(taken) if taken else 0) + 1
        return Staging(self, version, self.manifest())


class Staging:
    """Tables written by one run, published together by `publish`."""

    def __init__(self, table_set: TableSet, version: int, base: dict | None):
        self.table_set = table_set
        self.version = version
        self.base = base
        self.entries: dict[str, _Entry] = {}

    def _folder(self, name: str) -> str:
        return f"{self.table_set.root}/data/v{self.version:08d}/{name}"

    def _write(self, name: str, df: DataFrame, partition_by: tuple[str, ...]) -> tuple[str, int]:
        path = self._folder(name)
        writer = df.write.mode("errorifexists").option("compression", COMPRESSION)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        rows = self.table_set.spark.read.schema(df.schema).parquet(path).count()
        return path, rows

    def replace(self, name: str, df: DataFrame, partition_by: tuple[str, ...] = ()) -> int:
        """Write the whole table anew; returns its row count."""
        path, rows = self._write(name, df, partition_by)
        self.entries[name] = _Entry([path], rows, df.schema.json(), bool(partition_by), retired=self._retired(name))
        return rows

    def append(self, name: str, df: DataFrame, partition_by: tuple[str, ...] = ()) -> int:
        """Add rows to the published table as a new segment; returns the table's row count."""
        previous = self._base_entry(name)
        path, rows = self._write(name, df, partition_by)
        paths = (previous.paths if previous else []) + ([path] if rows else [])
        total = (previous.rows if previous else 0) + rows
        partitioned = bool(partition_by) or bool(previous and previous.partitioned)
        self.entries[name] = _Entry(paths, total, df.schema.json(), partitioned, retired=self._retired(name))
        return total

    def write_parts(self, name: str, df: DataFrame, part: str, replaced: Collection[str] = ()) -> int:
        """Add rows to the parts that column `part` names; returns the table's row count.

        Parts in `replaced` lose their earlier rows first.  No other part is read
        or written.  The column says where rows lie and is not stored with them.
        """
        previous = self._base_entry(name)
        if previous and previous.rows and previous.parts is None:
            raise ValueError(f"{name} was published undivided")
        path = self._folder(name)
        # Large parts are spread over several tasks, small ones share a task.
        df.hint("rebalance", part).write.mode("errorifexists").option("compression", COMPRESSION).partitionBy(part).parquet(path)
        written = self.table_set.spark.read.schema(df.schema).parquet(path).groupBy(part).agg(F.count("*").alias("n"))
        parts = {k: v for k, v in (previous.parts if previous else {}).items() if k not in set(replaced)}
        for value, rows in written.collect():
            held = parts.get(str(value), {"paths": [], "rows": 0})
            parts[str(value)] = {"paths": [*held["paths"], f"{path}/{part}={value}"], "rows": held["rows"] + rows}
        rows = sum(held["rows"] for held in parts.values())
        self.entries[name] = _Entry([p for _, held in sorted(parts.items()) for p in held["paths"]], rows,
                                    df.drop(part).schema.json(), parts=parts, retired=self._retired(name))
        return rows

    def adopt(self, other: TableSet) -> None:
        """Take over the published tables of another set as they are; their files stay where they lie."""
        self.entries |= {name: other._entry(name) for name in other.table_names()}

    def retire_keys(self, name: str, deleted: int) -> None:
        """Note that a table this run wrote lost rows, so that no later row gets their keys."""
        self.entries[name].retired += deleted

    def _retired(self, name: str) -> int:
        previous = self._base_entry(name)
        return previous.retired if previous else 0

    def written_parts(self, name: str) -> list[str]:
        """Parts that got rows from this run."""
        folder = self._folder(name)
        parts = self.entries[name].parts if name in self.entries else None
        return sorted(k for k, held in (parts or {}).items() if any(p.startswith(f"{folder}/") for p in held["paths"]))

    def read(self, name: str, parts: Collection[str] | None = None) -> DataFrame:
        """A table as this run will publish it: earlier segments included, and the
        published table where this run wrote nothing."""
        entry = self.entries.get(name) or self._base_entry(name)
        if entry is None:
            raise KeyError(f"table {name!r} is neither written nor published")
        return _read(self.table_set.spark, entry, parts)

    def read_segment(self, name: str) -> DataFrame:
        """Only the rows this run wrote for a table."""
        entry = self.entries[name]
        if entry.parts is not None:
            own = [p for p in entry.paths if p.startswith(f"{self._folder(name)}/")]
            return _read_paths(self.table_set.spark, own, entry.schema, False)
        return _read_paths(self.table_set.spark, [self._folder(name)], entry.schema, entry.partitioned)

    def _base_entry(self, name: str) -> _Entry | None:
        if not self.base or name not in self.base["tables"]:
            return None
        return _entry_of(self.base["tables"][name])

    def publish(self, meta: dict | None = None) -> dict:
        """Make every table of this run visible at once; tables not written carry over.

        `meta` is stored with the version (a stream records its last batch there).
        """
        tables = {}
        if self.base:
            tables.update(self.base["tables"])
        for name, entry in self.entries.items():
            tables[name] = asdict(entry)
        manifest = {"version": self.version, "tables": tables, "meta": meta or {}}
        fs.write_text_atomic(
            self.table_set.spark,
            f"{self.table_set.root}/_manifests/v{self.version:08d}.json",
            json.dumps(manifest, indent=1, sort_keys=True),
        )
        return manifest
