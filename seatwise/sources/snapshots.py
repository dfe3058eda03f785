"""A versioned store of the audit tables.

Parquet tables cannot be updated in place, so every state change writes a new
snapshot version.  A version folder holds the tables it changed; a manifest,
written last, lists the location of every table (unchanged tables point to the
version that wrote them, so they are never copied) and marks the version
complete.  Readers only ever open complete versions, so a writer that stops
part way leaves nothing visible, and the previous version stays readable.
The store assumes a single writer at a time.
"""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from seatwise.schemas import AUDIT_TABLES, SCHEMAS
from seatwise.sources import files
from seatwise.sources.tables import table_path

_PREFIX = "v"


def _as_list(location) -> list[str]:
    return list(location) if isinstance(location, (list, tuple)) else [location]


def _version_name(version: int) -> str:
    return f"{_PREFIX}{version:08d}"


@dataclass(frozen=True)
class Snapshot:
    """A complete version of the store."""

    spark: SparkSession
    version: int
    folder: str
    locations: dict[str, str]
    meta: dict = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        paths = _as_list(self.locations[name])
        return self.spark.read.schema(SCHEMAS[name]).parquet(*paths)

    def tables(self, names=AUDIT_TABLES) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in names if name in self.locations}


class SnapshotWriter:
    """Writes one new version; nothing is visible until `commit`."""

    def __init__(self, store: "SnapshotStore", version: int, parent: Snapshot | None):
        self.store = store
        self.version = version
        self.parent = parent
        self.folder = f"{store.root}/{_version_name(version)}"
        self.locations: dict[str, str] = dict(parent.locations) if parent else {}

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        path = table_path(self.folder, name)
        writer = df.select(*SCHEMAS[name].fieldNames()).write
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self.locations[name] = path
        return path

    def append(self, name: str, df: DataFrame) -> str:
        """Add rows to a table: only the new rows are written, next to the old files."""
        path = table_path(f"{self.folder}/appended", name)
        df.select(*SCHEMAS[name].fieldNames()).write.parquet(path)
        self.locations[name] = _as_list(self.locations.get(name, [])) + [path]
        return path

    def written(self, name: str) -> DataFrame:
        """A table as the new version will hold it."""
        return self.store.spark.read.schema(SCHEMAS[name]).parquet(*_as_list(self.locations[name]))

    def keep(self, name: str, location) -> None:
        """Reference an existing table location instead of copying it."""
        self.locations[name] = location

    def commit(self, **meta) -> Snapshot:
        record = {
            "version": self.version,
            "parent": self.parent.version if self.parent else None,
            "created_at": dt.datetime.now(dt.timezone.utc).isoformat(),
            "locations": self.locations,
            "meta": meta,
        }
        spark = self.store.spark
        spark.createDataFrame([(json.dumps(record, sort_keys=True),)], "record string").coalesce(
            1
        ).write.text(f"{self.folder}/manifest")
        return Snapshot(spark, self.version, self.folder, dict(self.locations), meta)


class SnapshotStore:
    """A folder of snapshot versions `v00000001`, `v00000002`, ..."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _all_versions(self) -> list[int]:
        out = []
        for name in files.list_names(self.spark, self.root):
            if name.startswith(_PREFIX) and name[len(_PREFIX):].isdigit():
                out.append(int(name[len(_PREFIX):]))
        return sorted(out)

    def complete_versions(self) -> list[int]:
        return [
            v
            for v in self._all_versions()
            if files.is_committed(self.spark, f"{self.root}/{_version_name(v)}/manifest")
        ]

    def open(self, version: int) -> Snapshot:
        folder = f"{self.root}/{_version_name(version)}"
        manifest = f"{folder}/manifest"
        if not files.is_committed(self.spark, manifest):
            raise FileNotFoundError(f"snapshot {folder} is not complete")
        record = json.loads(self.spark.read.text(manifest).first()[0])
        return Snapshot(self.spark, version, folder, record["locations"], record.get("meta", {}))

    def latest(self) -> Snapshot | None:
        versions = self.complete_versions()
        return self.open(versions[-1]) if versions else None

    def begin(self, parent: Snapshot | None = None) -> SnapshotWriter:
        """Start a new version after every existing one, complete or not."""
        existing = self._all_versions()
        version = (existing[-1] + 1) if existing else 1
        return SnapshotWriter(self, version, parent)

    def adopt(self, root: str, names=AUDIT_TABLES, **meta) -> Snapshot:
        """Publish the tables of an existing table folder as a version, without copying."""
        writer = self.begin(self.latest())
        for name in names:
            writer.keep(name, table_path(root, name))
        return writer.commit(kind="adopted", source=root, **meta)

    def publish(self, tables: dict[str, DataFrame], parent: Snapshot | None = None, **meta) -> Snapshot:
        """Write the given tables as a new version (others kept from `parent`) and commit it."""
        writer = self.begin(parent)
        for name in [n for n in SCHEMAS if n in tables]:
            writer.write(name, tables[name])
        return writer.commit(**meta)
