"""Atomic publishing of Parquet tables.

Jobs write each table to a new directory and then publish a release: a small manifest that lists
the directories of each table. Readers use the latest release, so they never see a partial load,
and a rerun replaces a table without overwriting or deleting any files.

    <root>/tables/<table>/<part>/   immutable Parquet files
    <root>/releases/<number>.json   the parts of each table, and each stream's last batch id
    <root>/drafts/<load>/           per-table completion markers for an unfinished load
    <root>/streams/<name>/          streaming checkpoints
"""

import json
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from threading import Lock
from typing import NamedTuple
from urllib.parse import quote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from studymart.model import Model
from studymart.session import run_in_parallel
from studymart.sources import catalog
from studymart.sources.files import Folder
from studymart.sources.scratch import scratch_path

_RELEASE_FILE = "releases/{:010d}.json"

_publish_lock = Lock()


class ConflictError(RuntimeError):
    """A concurrent job published a new version of a table that this draft also writes."""


class StoredTable(NamedTuple):
    """A table's schema as DDL, and the names of its data directories."""

    schema: str
    parts: list[str]


@dataclass(frozen=True)
class Release:
    """A consistent snapshot of a warehouse. It remains readable after later releases."""

    warehouse: "Warehouse"
    number: int = 0
    tables: Mapping[str, StoredTable] = field(default_factory=dict)
    last_batches: Mapping[str, int] = field(default_factory=dict)

    def __contains__(self, table: str) -> bool:
        return table in self.tables

    def read(self, table: str) -> DataFrame:
        """Read a table as of this release."""
        return self.warehouse.read_parts(table, self._entry(table))

    def folders(self, table: str) -> list[str]:
        """Return a table's Parquet directories, for tools that import files."""
        return [
            self.warehouse.part_path(table, part) for part in self._entry(table).parts
        ]

    def path(self, table: str) -> str:
        """Return a single path covering the whole table: a directory, or a glob of several."""
        parts = self._entry(table).parts
        pattern = parts[0] if len(parts) == 1 else "{" + ",".join(parts) + "}"
        return self.warehouse.part_path(table, pattern)

    def model(self) -> Model:
        """Return a `Model` over the six normalized tables as of this release."""
        return Model(self.read)

    def _entry(self, table: str) -> StoredTable:
        if table not in self:
            raise KeyError(f"{table} has not been published in {self.warehouse.root}")
        return self.tables[table]


class Warehouse:
    """A directory of published tables, also exposed to SQL clients if `database` is set."""

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.folder = Folder(spark, root)
        self.root = self.folder.path
        self.database = database
        self._last_seen: Release | None = None

    def latest(self) -> Release:
        """Return the latest release, or an empty one if nothing has been published.

        Only the first call lists the manifests. Later calls probe for the next release numbers.
        """
        release = self._last_seen or self._parsed(
            self.folder.read_last("releases/*.json")
        )
        while manifest_json := self.folder.read(
            _RELEASE_FILE.format(release.number + 1)
        ):
            release = self._parsed(manifest_json)
        self._last_seen = release
        return release

    def read(self, table: str) -> DataFrame:
        """Read a table from the latest release."""
        return self.latest().read(table)

    def draft(
        self, load_id: str | None = None, replacing: Collection[str] = ()
    ) -> "Draft":
        """Start a draft of the next release, with the tables in `replacing` initially empty.

        A draft with a `load_id` is resumable: it reuses the tables completed by an earlier,
        unpublished attempt. The id must uniquely identify the input and the rules applied to it.
        """
        return Draft(self.latest(), load_id, replacing)

    def publish(self, **tables: DataFrame) -> Release:
        """Replace the given tables in one release."""
        draft = self.draft()
        draft.replace(**tables)
        return draft.publish()

    def part_path(self, table: str, part: str) -> str:
        """Return the path of a table part. External parts are URIs and are returned unchanged."""
        return part if ":/" in part else f"{self.root}/tables/{table}/{part}"

    def read_parts(self, table: str, entry: StoredTable) -> DataFrame:
        """Read the table parts listed in `entry`."""
        paths = [self.part_path(table, part) for part in entry.parts]
        return self.spark.read.schema(entry.schema).parquet(*paths)

    def expose(self, release: Release, changed_tables: Collection[str]) -> None:
        """Create any missing views for a release's tables and replace those of changed tables."""

        def sync_view(table: str) -> None:
            view = f"{self.database}.{table}"
            if table in changed_tables or not self.spark.catalog.tableExists(view):
                query = f"SELECT * FROM parquet.`{release.path(table)}`"
                catalog.create_view(self.spark, view, query)

        catalog.create_database(self.spark, self.database, f"{self.root}/database")
        run_in_parallel(
            self.spark, [partial(sync_view, table) for table in release.tables]
        )

    def _parsed(self, manifest_json: str | None) -> Release:
        if manifest_json is None:
            return Release(self)
        manifest = json.loads(manifest_json)
        tables = {
            table: StoredTable(*entry) for table, entry in manifest["tables"].items()
        }
        return Release(self, manifest["number"], tables, manifest["batches"])


class Draft:
    """Pending writes for the next release, at most one per table. Not visible until `publish`."""

    def __init__(self, base: Release, load_id: str | None, replacing: Collection[str]):
        self.base = base
        self.load_id = load_id
        self.spark = base.warehouse.spark
        self._warehouse = base.warehouse
        self._replacing = set(replacing)
        # Include the base release in the path, since writes based on another release are stale.
        self._progress = load_id and f"drafts/{quote(load_id, safe='')}-{base.number}"
        markers = (
            self._warehouse.folder.read_all(f"{self._progress}/*.json")
            if load_id
            else []
        )
        self._resumed = {
            table: StoredTable(*entry) for table, entry in map(json.loads, markers)
        }
        self._written = dict(self._resumed)

    def has_written(self, *tables: str) -> bool:
        """Return whether this draft, including earlier attempts, has written all given tables."""
        return all(table in self._written for table in tables)

    def stored(self, table: str) -> DataFrame | None:
        """Return the published rows this draft retains, or None if the table is new or replaced."""
        return self.base.read(table) if self._kept_parts(table) else None

    def added(self, table: str) -> DataFrame:
        """Return the rows this draft has written to a table."""
        return self._warehouse.read_parts(table, self._written[table])

    def read(self, table: str) -> DataFrame:
        """Read a table with this draft's pending writes applied."""
        if table not in self._written:
            return self.base.read(table)
        return self._warehouse.read_parts(table, self._outcome(table))

    def append(self, **tables: DataFrame) -> None:
        """Append rows to new or existing tables, skipping tables written by an earlier attempt."""
        pending = [table for table in tables if table not in self._resumed]
        run_in_parallel(
            self.spark,
            [partial(self._write, table, tables[table]) for table in pending],
        )

    def replace(self, **tables: DataFrame) -> None:
        """Replace the contents of the given tables."""
        self._replacing.update(tables)
        self.append(**tables)

    def rewrite(
        self,
        table: str,
        df: DataFrame,
        partition_col: str,
        retained_parts: Sequence[str],
    ) -> None:
        """Replace all parts except `retained_parts` with `df`, partitioned by `partition_col`."""
        self._replacing.add(table)
        self._write(table, df, partition_col)
        schema, (part,) = self._written[table]
        partition_dirs = self._warehouse.folder.names(
            f"tables/{table}/{part}/{partition_col}=*"
        )
        parts = [*retained_parts, *(f"{part}/{name}" for name in partition_dirs)]
        if parts:
            self._written[table] = StoredTable(schema, parts)
        else:
            # An empty partitioned write creates no file, but SQL clients need one for the schema.
            del self._written[table]
            self._write(table, df.drop(partition_col).limit(0))

    def refer(self, table: str, schema: str, uri: str) -> None:
        """Register an external table for read-only use, without copying its files."""
        self._replacing.add(table)
        self._written[table] = StoredTable(schema, [uri])

    def publish(self, last_batches: Mapping[str, int] | None = None) -> Release:
        """Atomically commit all writes, along with the streaming batch ids that produced them."""
        with _publish_lock:
            latest = self._warehouse.latest()
            for table in self._written:
                if latest.tables.get(table) != self.base.tables.get(table):
                    raise ConflictError(
                        f"{table} was changed by another job; run this one again"
                    )
            number = latest.number + 1
            tables = {
                **latest.tables,
                **{table: self._outcome(table) for table in self._written},
            }
            batch_ids = {**latest.last_batches, **(last_batches or {})}
            manifest_json = json.dumps(
                {"number": number, "tables": tables, "batches": batch_ids}, indent=1
            )
            self._warehouse.folder.create(_RELEASE_FILE.format(number), manifest_json)
            release = Release(self._warehouse, number, tables, batch_ids)
            if self._warehouse.database:
                self._warehouse.expose(release, self._written)
        return release

    def _kept_parts(self, table: str) -> list[str]:
        is_retained = table in self.base and table not in self._replacing
        return self.base.tables[table].parts if is_retained else []

    def _outcome(self, table: str) -> StoredTable:
        written = self._written[table]
        return StoredTable(written.schema, self._kept_parts(table) + written.parts)

    def _write(self, table: str, df: DataFrame, *partition_cols: str) -> None:
        if table in self._written:
            raise ValueError(f"this draft has already written {table}")
        part = f"{self.base.number + 1:010d}-{uuid4().hex[:12]}"
        df.write.parquet(
            self._warehouse.part_path(table, part),
            partitionBy=list(partition_cols) or None,
        )
        entry = StoredTable(
            df.drop(*partition_cols).schema.toNullable().toDDL(), [part]
        )
        if self._progress:
            marker = json.dumps([table, entry])
            self._warehouse.folder.create(f"{self._progress}/{table}.json", marker)
        self._written[table] = entry


def scratch_warehouse(spark: SparkSession, database: str | None = None) -> Warehouse:
    """Create an empty warehouse in the checkpoint directory."""
    return Warehouse(spark, scratch_path(spark, "warehouse"), database)
