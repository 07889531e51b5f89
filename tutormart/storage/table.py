"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet folder deletes it first, so an interrupted job would leave a partial table.
Instead, every write goes to a new folder, and a small numbered manifest then lists the folders that
make up the table::

    <table>/data/write=<id>/date_key=20260315/part-*.parquet
    <table>/versions/0000000007.json

Until the manifest exists, readers see the previous version. Small deletes avoid rewriting a large
partition by writing a folder of tombstones, each holding a deleted row's file and row index.
Unreferenced data may be expired; the manifests must be retained.
"""

import json
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass, field, replace
from functools import lru_cache
from hashlib import sha256
from typing import Any
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tutormart.operators.frames import align_schema, create_literal_df
from tutormart.operators.lookup import broadcast_if_small
from tutormart.session import get_parquet_codec, with_settings
from tutormart.storage.files import FileSystem

# Once a partition has this many folders, the next write compacts the small ones.
MAX_FOLDERS_PER_PARTITION = 8

# Each open file buffers several MB. A task that reaches this limit sorts its remaining rows.
MAX_OPEN_FILES = 16

# A row's physical location. Each takes about 170 bytes, which sets the tombstone broadcast limit.
ROW_LOCATION_COLUMNS = ("_file", "_row")
MAX_BROADCAST_TOMBSTONES = 200_000

# Above that limit, tombstones are grouped by blocks of this many rows, with one file name each.
_BLOCK_ROWS = 1024

_ROW_LOCATION_SCHEMA = "_file string, _row bigint"
_ROW_LOCATION_EXPRS = (
    "substring_index(_metadata.file_path, '/write=', -1) AS _file",
    "_metadata.row_index AS _row",
)
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Table:
    """An immutable snapshot of a stored table at one version.

    Write methods leave this version unchanged and return a draft of the next one. A draft can be
    read and validated like any other version, and is committed with ``publish``.
    """

    spark: SparkSession
    path: str
    partition_by: str | None = None
    version: int = 0
    schema: StructType | None = None
    folders: tuple[str, ...] = ()
    dropped_columns: tuple[str, ...] = ()
    notes: Mapping[str, Any] = field(default_factory=dict)
    tombstones: Mapping[str, int] = field(default_factory=dict)
    is_draft: bool = False

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        version: int | None = None,
    ) -> "Table":
        """Open the given version, or the latest. ``partition_by`` applies only to a new table."""
        fs = FileSystem(spark, path)
        if version is None:
            version = _find_latest_version(fs, path)
        if version == 0:
            return cls(spark, path, partition_by)
        manifest = json.loads(
            fs.read_text(f"{path}/versions/{_version_file_name(version)}")
        )
        return cls(
            spark,
            path,
            manifest["partition_by"],
            version,
            StructType.fromJson(manifest["schema"]),
            tuple(manifest["folders"]),
            tuple(manifest["dropped_columns"]),
            manifest["notes"],
            manifest.get("tombstones", {}),
        )

    @property
    def exists(self) -> bool:
        return self.schema is not None

    @property
    def partitions(self) -> set[str]:
        """The values of the partitions that contain data, as strings."""
        return {_parse_partition_value(folder) for folder in self.folders}

    def partition_digests(self) -> dict[str, str]:
        """Return a hash per partition that changes whenever its rows do, using metadata only."""
        digests = defaultdict(sha256)
        for folder in sorted(self._named):
            digests[_parse_partition_value(folder)].update(folder.encode())
        return {partition: digest.hexdigest() for partition, digest in digests.items()}

    def paths(self) -> list[str]:
        """Return the paths of the data and tombstone folders that this version references."""
        return [self._path_of(folder) for folder in (*self.folders, *self.tombstones)]

    def read(self, partitions: Iterable[Any] | None = None) -> DataFrame:
        """Read the whole table or the given partitions, without listing any other folder."""
        return self._rows_in(self._folders_in(partitions))

    def scan(self, partitions: Iterable[Any] | None = None) -> DataFrame:
        """Scan the data files of the given partitions, including tombstoned rows."""
        return self._scan(self._folders_in(partitions))

    def locate(
        self,
        filter_fn: Callable[[DataFrame], DataFrame],
        partitions: Iterable[Any] | None = None,
    ) -> DataFrame:
        """Apply ``filter_fn`` directly to the scan; return live rows with ``ROW_LOCATION_COLUMNS``."""
        folders = self._folders_in(partitions)
        return self._living(filter_fn(self._scan(folders, addressed=True)), folders)

    def grouped(self, df: DataFrame) -> DataFrame:
        """Rebalance rows for writing: one task for a small partition, many for a skewed one."""
        return df.hint("rebalance", self.partition_by) if self.partition_by else df

    def unsorted(self, df: DataFrame) -> DataFrame:
        """Enable concurrent output writers, one per partition, to write grouped rows unsorted.

        By default, Spark sorts each task's rows by partition and spills if they exceed its memory.
        """
        return with_settings(
            df, {"spark.sql.maxConcurrentOutputFileWriters": str(MAX_OPEN_FILES)}
        )

    def overwrite(self, df: DataFrame, is_grouped: bool = False) -> "Table":
        """Return a draft containing only the rows of ``df``. See ``append`` for ``is_grouped``."""
        folders = self._write(df, is_grouped)
        return self._draft(
            schema=df.schema, folders=folders, dropped_columns=(), tombstones={}
        )

    def append(
        self, df: DataFrame, replacing: Iterable[Any] = (), is_grouped: bool = False
    ) -> "Table":
        """Return a draft with the partitions in ``replacing`` dropped and ``df`` appended.

        The draft takes the schema of ``df``. Existing files need no rewrite for that: an added
        column reads as null, and a dropped one is no longer read. Set ``is_grouped`` to skip the
        shuffle when each partition's rows are already clustered in a few tasks.
        """
        if not self.exists:
            return self.overwrite(df, is_grouped)
        remaining_folders = self._folders_in(
            self.partitions - _format_partition_values(replacing)
        )
        folders_to_rewrite = set(
            remaining_folders
            if self._conflicts_with(df.schema)
            else self._crowded(remaining_folders)
        )
        if folders_to_rewrite:
            existing_rows = align_schema(self._rows_in(folders_to_rewrite), df.schema)
            df = df.unionByName(
                self.grouped(existing_rows) if is_grouped else existing_rows
            )
        retained_folders = tuple(
            folder for folder in remaining_folders if folder not in folders_to_rewrite
        )
        dropped_columns = (
            {*self.dropped_columns, *self.schema.names} - set(df.columns)
            if retained_folders
            else ()
        )
        return self._draft(
            schema=df.schema,
            folders=retained_folders + self._write(df, is_grouped),
            dropped_columns=tuple(sorted(dropped_columns)),
            tombstones=self._tombstones_of(retained_folders),
        )

    def without(self, rows_to_delete: DataFrame, counts: Mapping[Any, int]) -> "Table":
        """Return a draft that tombstones rows from ``locate``, given their per-partition counts."""
        tombstones_df = rows_to_delete.selectExpr(
            *ROW_LOCATION_COLUMNS, *filter(None, [self.partition_by])
        )
        totals = defaultdict(
            int,
            {_format_partition_value(value): count for value, count in counts.items()},
        )
        retained_tombstones = dict(self.tombstones)
        folders_to_compact = self._crowded(retained_tombstones)
        if folders_to_compact:
            tombstones_df = tombstones_df.union(
                self._parquet(folders_to_compact, tombstones_df.schema).selectExpr(
                    *tombstones_df.columns
                )
            )
        for folder in folders_to_compact:
            totals[_parse_partition_value(folder)] += retained_tombstones.pop(folder)
        new_tombstones = {
            folder: totals[_parse_partition_value(folder)]
            for folder in self._write(tombstones_df)
        }
        return self._draft(tombstones=retained_tombstones | new_tombstones)

    def tombstones_in(self, partition: Any) -> int:
        """Return the number of rows deleted from a partition since its last full rewrite."""
        partition_value = _format_partition_value(partition)
        return sum(
            count
            for f, count in self.tombstones.items()
            if _parse_partition_value(f) == partition_value
        )

    def compacted(self) -> "Table":
        """Return a draft with the same rows and no tombstones, so readers skip the anti join."""
        tombstoned_partitions = {
            _parse_partition_value(folder) for folder in self.tombstones
        }
        return (
            self.append(
                self.read(tombstoned_partitions), replacing=tombstoned_partitions
            )
            if tombstoned_partitions
            else self
        )

    def with_notes(self, **notes: Any) -> "Table":
        """Return a draft with progress metadata, such as a cursor, to commit along with the data."""
        return self._draft(notes={**self.notes, **notes})

    def publish(self) -> "Table":
        """Commit this draft. Fails if another writer has published since the table was opened."""
        if not self.is_draft:
            return self
        manifest = {
            "partition_by": self.partition_by,
            "schema": self.schema.jsonValue(),
            "folders": self.folders,
            "dropped_columns": self.dropped_columns,
            "notes": self.notes,
            "tombstones": self.tombstones,
        }
        FileSystem(self.spark, self.path).create_text(
            f"{self.path}/versions",
            _version_file_name(self.version),
            json.dumps(manifest),
        )
        return replace(self, is_draft=False)

    def partitions_changed_since(self, version: int) -> set[str]:
        """Return the partitions that were written or emptied after the given version."""
        previous = Table.open(self.spark, self.path, version=version)
        return {
            _parse_partition_value(folder) for folder in self._named ^ previous._named
        }

    def rows_changed_since(self, version: int) -> DataFrame:
        """Return rows inserted or deleted after the given version, plus any rewritten unchanged."""
        previous = Table.open(self.spark, self.path, version=version)
        changed_rows = self._scan(set(self.folders) ^ set(previous.folders))
        new_tombstones = {
            f: count
            for f, count in self.tombstones.items()
            if f not in previous.tombstones
        }
        if not new_tombstones:
            return changed_rows
        candidate_rows = self._scan(
            self._folders_in(map(_parse_partition_value, new_tombstones)),
            addressed=True,
        )
        return changed_rows.union(
            self._join_tombstones(candidate_rows, new_tombstones, "left_semi").drop(
                *ROW_LOCATION_COLUMNS
            )
        )

    def rows_gained_since(self, version: int) -> DataFrame:
        """Return rows added after the given version, reading only added or removed folders."""
        previous = Table.open(self.spark, self.path, version=version)
        written_rows = self._rows_in(set(self.folders) - set(previous.folders))
        if removed_folders := set(previous.folders) - set(self.folders):
            return written_rows.exceptAll(
                align_schema(previous._rows_in(removed_folders), self.schema)
            )
        return written_rows

    def version_stream(self) -> DataFrame:
        """Return a stream with one row per published ``version``, past and future."""
        manifests = self.spark.readStream.text(f"{self.path}/versions")
        return manifests.selectExpr(
            "int(substring_index(_metadata.file_name, '.', 1)) AS version"
        )

    def unused_paths(self) -> list[str]:
        """Return paths not referenced by this version, which a retention policy may expire."""
        fs = FileSystem(self.spark, self.path)
        stored_folders = {
            folder
            for write_dir in fs.names(f"{self.path}/data")
            for folder in self._folders_of(write_dir)
        }
        return [
            self._path_of(folder) for folder in sorted(stored_folders - self._named)
        ]

    @property
    def _named(self) -> set[str]:
        return {*self.folders, *self.tombstones}

    def _path_of(self, folder: str) -> str:
        return f"{self.path}/data/{folder}"

    def _folders_in(self, partitions: Iterable[Any] | None) -> list[str]:
        if not self.exists:
            raise FileNotFoundError(f"no table has been published at {self.path}")
        partition_values = (
            self.partitions
            if partitions is None
            else _format_partition_values(partitions)
        )
        return [
            folder
            for folder in self.folders
            if _parse_partition_value(folder) in partition_values
        ]

    def _tombstones_of(self, folders: Iterable[str]) -> dict[str, int]:
        partitions = set(map(_parse_partition_value, folders))
        return {
            f: count
            for f, count in self.tombstones.items()
            if _parse_partition_value(f) in partitions
        }

    def _parquet(self, folders: Iterable[str], schema: StructType | str) -> DataFrame:
        return _read_folders(self.spark, f"{self.path}/data", tuple(folders), schema)

    def _scan(self, folders: Collection[str], addressed: bool = False) -> DataFrame:
        if not folders:
            location_fields = (
                StructType.fromDDL(_ROW_LOCATION_SCHEMA) if addressed else []
            )
            return create_literal_df(
                self.spark, [], StructType([*self.schema, *location_fields])
            )
        location_exprs = _ROW_LOCATION_EXPRS if addressed else ()
        return self._parquet(folders, self.schema).selectExpr(
            *self.schema.names, *location_exprs
        )

    def _rows_in(self, folders: Collection[str]) -> DataFrame:
        if not self._tombstones_of(folders):
            return self._scan(folders)
        return self._living(self._scan(folders, addressed=True), folders).drop(
            *ROW_LOCATION_COLUMNS
        )

    def _living(
        self, rows_with_location: DataFrame, folders: Iterable[str]
    ) -> DataFrame:
        tombstones = self._tombstones_of(folders)
        return (
            self._join_tombstones(rows_with_location, tombstones, "left_anti")
            if tombstones
            else rows_with_location
        )

    def _join_tombstones(
        self, rows_with_location: DataFrame, tombstones: Mapping[str, int], how: str
    ) -> DataFrame:
        tombstones_df = self._parquet(tombstones, _ROW_LOCATION_SCHEMA).selectExpr(
            *ROW_LOCATION_COLUMNS
        )
        if sum(tombstones.values()) <= MAX_BROADCAST_TOMBSTONES:
            return rows_with_location.join(
                F.broadcast(tombstones_df), list(ROW_LOCATION_COLUMNS), how
            )
        block = f"_row DIV {_BLOCK_ROWS}"
        offset = f"int(_row % {_BLOCK_ROWS})"
        tombstone_blocks = (
            tombstones_df.selectExpr(
                "_file AS _marked", f"{block} AS _block", f"{offset} AS _offset"
            )
            .groupBy("_marked", "_block")
            .agg(F.collect_list("_offset").alias("_offsets"))
        )
        join_condition = f"_file = _marked AND {block} = _block AND array_contains(_offsets, {offset})"
        return rows_with_location.join(
            broadcast_if_small(tombstone_blocks), F.expr(join_condition), how
        )

    def _draft(self, **changes: Any) -> "Table":
        version = self.version if self.is_draft else self.version + 1
        return replace(self, version=version, is_draft=True, **changes)

    def _write(self, df: DataFrame, is_grouped: bool = False) -> tuple[str, ...]:
        write_dir = f"write=w{uuid4().hex}"
        writer = (df if is_grouped else self.grouped(df)).write
        if self.partition_by:
            writer = writer.partitionBy(self.partition_by)
        writer.parquet(
            f"{self.path}/data/{write_dir}", compression=get_parquet_codec(self.spark)
        )
        return self._folders_of(write_dir)

    def _folders_of(self, write_dir: str) -> tuple[str, ...]:
        if not self.partition_by:
            return (write_dir,)
        names = FileSystem(self.spark, self.path).names(f"{self.path}/data/{write_dir}")
        return tuple(f"{write_dir}/{name}" for name in names)

    def _crowded(self, folders: Iterable[str]) -> list[str]:
        """Select folders to compact, skipping leading ones larger than all later ones combined."""
        fs = FileSystem(self.spark, self.path)
        folders_to_compact = []
        folders_by_partition = defaultdict(list)
        for folder in folders:
            folders_by_partition[_parse_partition_value(folder)].append(folder)
        for partition_folders in folders_by_partition.values():
            if len(partition_folders) >= MAX_FOLDERS_PER_PARTITION:
                sizes = [fs.size(self._path_of(folder)) for folder in partition_folders]
                small_folder_indices = (
                    i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
                )
                folders_to_compact += partition_folders[
                    next(small_folder_indices, len(partition_folders)) :
                ]
        return folders_to_compact

    def _conflicts_with(self, schema: StructType) -> bool:
        """Return whether ``schema`` changes a column's type or re-adds a dropped column."""
        stored_types = {
            column.name: column.dataType.simpleString() for column in self.schema
        }
        return any(
            column.name in self.dropped_columns
            or stored_types.get(column.name)
            not in (None, column.dataType.simpleString())
            for column in schema
        )


@lru_cache(maxsize=32)
def _read_folders(
    spark: SparkSession, base: str, folders: tuple[str, ...], schema: StructType | str
) -> DataFrame:
    """Read Parquet folders. They are immutable, so memoizing avoids repeated file listing jobs."""
    reader = spark.read.schema(schema).option("basePath", base)
    return reader.parquet(*[f"{base}/{folder}" for folder in folders])


def _version_file_name(version: int) -> str:
    return f"{version:010d}.json"


def _find_latest_version(fs: FileSystem, path: str) -> int:
    """Find the latest version by exponential search, as versions are contiguous from 1.

    This avoids listing the many thousands of manifests that a streaming job can produce.
    """

    def is_missing(version: int) -> bool:
        return not fs.exists(f"{path}/versions/{_version_file_name(version)}")

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    return bisect_left(range(1, upper_bound), True, key=is_missing)


def _parse_partition_value(folder: str) -> str:
    """Return the folder's partition value. An unpartitioned table counts as one null partition."""
    _, _, partition = folder.partition("/")
    return unquote(partition.partition("=")[2]) or _NULL_PARTITION


def _format_partition_value(partition: Any) -> str:
    return _NULL_PARTITION if partition is None else str(partition)


def _format_partition_values(partitions: Iterable[Any]) -> set[str]:
    return set(map(_format_partition_value, partitions))
