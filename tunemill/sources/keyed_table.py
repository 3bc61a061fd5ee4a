"""Parquet tables with one row per key, for clusters without a table format that supports `MERGE`.

Spark's built-in writer cannot upsert: a failed overwrite has already deleted the old rows, and a
retried append writes duplicates. Each write therefore goes to a new folder under `data/`, and is
committed only once a versioned `Manifest` under `manifests/` references it. An upsert writes only
the incoming rows. In partitions written more than once, readers keep the latest row per key
(merge-on-read) until `compact` rewrites them. Any number of jobs may write concurrently.
"""

import json
import math
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from tunemill import files
from tunemill.operators.joins import prefilter_by_keys
from tunemill.operators.ranking import keep_latest
from tunemill.schemas import to_ddl
from tunemill.sources.batch_table import Batch
from tunemill.sources.manifest import PartitionFolders, Manifest

PARTITION_COLUMN = "part"
WRITE_NUMBER_COLUMN = "_write"
# Both the size ratio between tiers and the folder count that triggers compaction of a tier.
TIER_FOLDERS = 8


@dataclass(frozen=True)
class TableLayout:
    """A table's schema, key, partitioning and sort order.

    Among rows with the same `key`, the one with the highest `precedence` values wins, and ties go
    to the later write. `partition` is a SQL expression that yields a plain folder name, the same
    for all rows of a key. Files are sorted by the key, ascending except for `descending` columns.
    """

    columns: Mapping[str, str]
    key: Sequence[str]
    precedence: Sequence[str] = ()
    partition: str = "'all'"
    descending: Sequence[str] = ()


def _manifest_path(table_path: str, version: int) -> str:
    return f"{table_path}/manifests/{version:012d}.json"


def _latest_manifest_number(spark: SparkSession, table_path: str) -> int | None:
    names = files.list_names(spark, f"{table_path}/manifests")
    versions = [
        int(name.removesuffix(".json")) for name in names if name.endswith(".json")
    ]
    return max(versions, default=None)


def _save_manifest(spark: SparkSession, table_path: str, manifest: Manifest) -> None:
    manifest_json = json.dumps(asdict(manifest))
    files.create_text(spark, _manifest_path(table_path, manifest.number), manifest_json)


class KeyedTable:
    """An existing table at `path`; see `create`. Writes that pass a `batch` are idempotent."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        version = _latest_manifest_number(spark, self.path)
        if version is None:
            raise FileNotFoundError(f"no table at {path}")
        self._manifest = self._load(version)
        self._tiers: dict[tuple[str, str], int] = {}
        self.layout = TableLayout(**self._manifest.layout)

    @classmethod
    def create(
        cls, spark: SparkSession, path: str, layout: TableLayout
    ) -> "KeyedTable":
        """Create the table if it does not exist. An existing one must have the same schema and key."""
        if _latest_manifest_number(spark, path) is None:
            with suppress(FileExistsError):
                _save_manifest(spark, path, Manifest(asdict(layout)))
        table = cls(spark, path)
        existing = table.layout
        if to_ddl(existing.columns) != to_ddl(layout.columns) or list(
            existing.key
        ) != list(layout.key):
            raise ValueError(
                f"{path} holds a different table: {to_ddl(existing.columns)}"
            )
        return table

    def manifest(self) -> Manifest:
        """Return the latest manifest, including commits from other jobs."""
        version = self._manifest.number
        while files.exists(self.spark, _manifest_path(self.path, version + 1)):
            version += 1
        if version > self._manifest.number:
            self._manifest = self._load(version)
        return self._manifest

    def read(
        self, partitions: Collection[str] | None = None, as_of: Manifest | None = None
    ) -> DataFrame:
        """Read a snapshot of the latest row per key in the given partitions (all by default)."""
        return self._merged(as_of or self.manifest(), partitions).drop(
            WRITE_NUMBER_COLUMN
        )

    def read_matching(
        self, keys_df: DataFrame, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the latest rows that match `keys_df`, whose columns must be part of the table key.

        Nearly all unmatched rows are filtered out during the scan, before any shuffle.
        """
        join_keys = keys_df.columns
        keys_df = keys_df.select(
            *[col(name).cast(self.layout.columns[name]) for name in join_keys]
        )
        candidates_df = prefilter_by_keys(
            self._scan(self.manifest().select(partitions)), keys_df, join_keys
        )
        return (
            self._latest(candidates_df)
            .drop(WRITE_NUMBER_COLUMN)
            .join(keys_df.distinct(), join_keys, "left_semi")
        )

    def read_unmerged(self) -> DataFrame:
        """Read all stored rows, including those superseded by a later row with the same key."""
        return self._scan(self.manifest().folders).drop(WRITE_NUMBER_COLUMN)

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct partitions that the rows belong to."""
        return [
            name
            for (name,) in self._partitioned(rows)
            .select(PARTITION_COLUMN)
            .distinct()
            .collect()
        ]

    def append(self, rows: DataFrame, batch: Batch | None = None) -> None:
        """Append rows without a shuffle. Duplicate keys are resolved on read."""
        self._write(rows, batch, unique=False)

    def upsert(
        self, rows: DataFrame, batch: Batch | None = None, unique: bool = False
    ) -> None:
        """Upsert the latest row per key. If keys are already unique, set `unique` to skip a shuffle."""
        if not unique:
            rows = keep_latest(
                rows, self.layout.key, self.layout.precedence or self.layout.key
            )
        self._write(rows, batch)

    def replace(self, rows: DataFrame, batch: Batch | None = None) -> None:
        """Overwrite the whole table with `rows`, which must have one row per key."""
        self._write(rows, batch, replaced=self.manifest().folders)

    def retain(
        self,
        filter_fn: Callable[[DataFrame], DataFrame],
        partitions: Collection[str],
        batch: Batch | None = None,
        as_of: Manifest | None = None,
    ) -> None:
        """Rewrite partitions by applying `filter_fn` to their stored rows, including superseded ones.

        Rows written after `as_of` or by concurrent writers are unaffected.
        """
        manifest = as_of or self.manifest()
        if folders := manifest.select(partitions):
            unique = folders.keys().isdisjoint(manifest.unmerged)
            self._write(filter_fn(self._scan(folders)), batch, unique, replaced=folders)

    def compact(self, min_folders: int = 1) -> list[str]:
        """Compact unmerged partitions with at least `min_folders` folders and return their names.

        Query results do not change, and a stream may keep writing concurrently.
        """
        manifest = self.manifest()
        to_compact = [
            p for p in manifest.unmerged if len(manifest.folders[p]) >= min_folders
        ]
        if to_compact:
            self._merge(manifest.select(to_compact))
        return to_compact

    def merge_tiers(self) -> None:
        """Run size-tiered compaction once a partition has `TIER_FOLDERS` folders of similar size.

        Streams call this after each batch, so a partition's folder count and write amplification
        grow only logarithmically with its size.
        """
        while to_merge := self._full_tiers():
            self._merge(to_merge)

    def unused_folders(self) -> list[str]:
        """List folders from replaced, failed or in-progress writes for a retention policy to check."""
        folders = self.manifest().folders
        return [
            self._folder_path(name, partition)
            for name in files.list_names(self.spark, f"{self.path}/data")
            for partition in self._partitions_in(name)
            if name not in folders.get(partition, ())
        ]

    def _full_tiers(self) -> PartitionFolders:
        cached_tiers, self._tiers = self._tiers, {}
        folders_by_tier = defaultdict(list)
        for partition, names in self.manifest().folders.items():
            for name in names if len(names) >= TIER_FOLDERS else []:
                tier = cached_tiers.get((partition, name)) or self._tier_of(
                    name, partition
                )
                self._tiers[partition, name] = tier
                folders_by_tier[partition, tier].append(name)
        return {
            p: names
            for (p, _), names in folders_by_tier.items()
            if len(names) >= TIER_FOLDERS
        }

    def _tier_of(self, name: str, partition: str) -> int:
        size = files.size(self.spark, self._folder_path(name, partition))
        return int(math.log(size, TIER_FOLDERS))

    def _merge(self, folders: PartitionFolders) -> None:
        self._write(self._latest(self._scan(folders)), batch=None, replaced=folders)

    def _load(self, version: int) -> Manifest:
        manifest_json = files.read_text(self.spark, _manifest_path(self.path, version))
        return Manifest(**json.loads(manifest_json))

    def _folder_path(self, name: str, partition: str) -> str:
        return f"{self.path}/data/{name}/{PARTITION_COLUMN}={partition}"

    def _partitions_in(self, name: str) -> list[str]:
        entries = files.list_names(self.spark, f"{self.path}/data/{name}")
        return [
            entry.partition("=")[2]
            for entry in entries
            if entry.startswith(f"{PARTITION_COLUMN}=")
        ]

    def _partitioned(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(
            PARTITION_COLUMN, F.expr(self.layout.partition).cast("string")
        )

    def _scan(self, folders: PartitionFolders) -> DataFrame:
        paths = [
            self._folder_path(name, p) for p, names in folders.items() for name in names
        ]
        schema = to_ddl({**self.layout.columns, WRITE_NUMBER_COLUMN: "bigint"})
        return self.spark.read.schema(schema).parquet(*paths)

    def _latest(self, stored_df: DataFrame) -> DataFrame:
        return keep_latest(
            stored_df, self.layout.key, [*self.layout.precedence, WRITE_NUMBER_COLUMN]
        )

    def _merged(
        self, manifest: Manifest, partitions: Collection[str] | None
    ) -> DataFrame:
        merged = manifest.select(partitions)
        unmerged = {p: merged.pop(p) for p in manifest.unmerged if p in merged}
        if not unmerged:
            return self._scan(merged)
        latest_df = self._latest(self._scan(unmerged))
        return latest_df.union(self._scan(merged)) if merged else latest_df

    def _conformed(self, rows: DataFrame) -> DataFrame:
        """Select and cast columns to match the table schema. A null key column fails the write."""
        select_exprs = []
        for name, data_type in self.layout.columns.items():
            expr = f"CAST(`{name}` AS {data_type})"
            if name in self.layout.key:
                expr = f"coalesce({expr}, raise_error('key column {name} is null'))"
            select_exprs.append(f"{expr} AS `{name}`")
        # Compacted rows keep their write number so that concurrent writes still take precedence.
        write_number = (
            WRITE_NUMBER_COLUMN
            if WRITE_NUMBER_COLUMN in rows.columns
            else f"{self._manifest.number + 1}L"
        )
        return rows.selectExpr(
            *select_exprs, f"{write_number} AS {WRITE_NUMBER_COLUMN}"
        )

    def _write(
        self,
        rows: DataFrame,
        batch: Batch | None,
        unique: bool = True,
        replaced: PartitionFolders | None = None,
    ) -> None:
        if self.manifest().holds(batch):
            return
        rows = self._partitioned(self._conformed(rows))
        sort_keys = [
            desc(c) if c in self.layout.descending else c for c in self.layout.key
        ]
        # Range-partition long-lived files by key so that a lookup can skip all but one.
        # Micro-batches and appends skip this shuffle because they are compacted later.
        if unique and batch is None:
            rows = rows.repartitionByRange(PARTITION_COLUMN, *sort_keys)
        writer = rows.sortWithinPartitions(
            PARTITION_COLUMN, *sort_keys
        ).write.partitionBy(PARTITION_COLUMN)
        label = f"{self._manifest.number + 1:08d}"
        with files.new_folder(self.spark, f"{self.path}/data", label) as folder:
            writer.parquet(folder)
        self._commit(folder.rpartition("/")[2], batch, unique, replaced or {})

    def _commit(
        self, name: str, batch: Batch | None, unique: bool, replaced: PartitionFolders
    ) -> None:
        """Commit a written folder, retrying against the latest manifest on a version conflict."""
        partitions = self._partitions_in(name)
        while not (current_manifest := self.manifest()).holds(batch):
            next_manifest = current_manifest.without(replaced).after_write(
                name, partitions, unique, batch
            )
            with suppress(FileExistsError):
                _save_manifest(self.spark, self.path, next_manifest)
                self._manifest = next_manifest
                return
