"""Read the raw tables using their declared schemas."""

from collections.abc import Collection
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tutormart.functions.predicates import build_in_predicate
from tutormart.functions.times import timestamp_literal
from tutormart.operators.changes import Digests, compute_partition_digests
from tutormart.operators.frames import union_all
from tutormart.session import run_concurrently
from tutormart.sources.schemas import CONTENT_COLUMNS, SCHEMAS, require_declared_columns
from tutormart.storage.files import FileSystem
from tutormart.storage.table import Table
from tutormart.storage.warehouse import LOAD_DATE

EXTRACTION_DAY = "CAST(extracted_at AS DATE)"


@dataclass(frozen=True)
class RawTables:
    """Reader for the source tables in a directory.

    Each source is either ``<name>.parquet`` (a file or a directory of files) or a table published
    as ``<name>`` by a landing job, so a warehouse's raw layer is also a valid input directory.
    """

    spark: SparkSession
    folder: str
    extracted_until: datetime | None = None

    @property
    def location(self) -> str:
        """The fully qualified directory path, independent of the working directory."""
        return FileSystem(self.spark, self.folder).qualified(self.folder)

    def until(self, as_of: datetime) -> "RawTables":
        """Return a point-in-time view that excludes rows extracted after ``as_of``."""
        return replace(self, extracted_until=as_of)

    def read(self, name: str, since: datetime | None = None) -> DataFrame:
        """Read a source's declared columns, optionally only rows extracted at or after ``since``.

        Spark does not skip Parquet row groups on ``timestamp_ntz`` predicates. Instead, ``since``
        prunes the partitions of a landed table, or the files of a plain directory using an initial
        scan of only the extraction times.
        """
        time_filter = F.lit(True)
        if since is not None:
            time_filter &= F.col("extracted_at") >= timestamp_literal(since)
        if self.extracted_until is not None:
            time_filter &= F.col("extracted_at") <= timestamp_literal(
                self.extracted_until
            )

        landed_table = self.landed(name)
        path = self._path(name)
        if landed_table and since and landed_table.partition_by == LOAD_DATE:
            df = landed_table.read(
                day for day in landed_table.partitions if day >= str(since.date())
            )
        elif landed_table:
            df = landed_table.read()
        else:
            df = self.spark.read.schema(SCHEMAS[name]).parquet(path)
            if since and not FileSystem(self.spark, path).is_file(path):
                df = _prune_leading_files(df, time_filter)
        return df.filter(time_filter).selectExpr(*SCHEMAS[name].names)

    def read_days(self, name: str, days: Collection[str]) -> DataFrame:
        """Read the rows of a source that were extracted on the given days."""
        since = datetime.fromisoformat(min(days)) if days else None
        return self.read(name, since).filter(build_in_predicate(EXTRACTION_DAY, days))

    def seen_until(self, *names: str) -> datetime | None:
        """Return the high-water mark: ``extracted_until``, or else the latest extraction time."""
        if self.extracted_until:
            return self.extracted_until
        extraction_times = union_all(
            self.read(name).select("extracted_at") for name in names
        )
        return extraction_times.selectExpr("max(extracted_at)").first()[0]

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a source as a stream of the Parquet files that arrive under ``<name>.parquet``."""
        if self.landed(name):
            raise ValueError(
                f"{name} is a landed table, and this stream follows files only"
            )
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        path = self._path(name)
        if FileSystem(self.spark, path).is_file(path):
            # The streaming file source accepts a directory or a glob, but not a single file path.
            path = f"{self.folder}/{{{name}.parquet}}"
        return reader.parquet(path).selectExpr(*SCHEMAS[name].names)

    def landed(self, name: str) -> Table | None:
        """Return the table published by a landing job, or None if the source is plain files."""
        table = Table.open(self.spark, f"{self.folder}/{name}")
        return table if table.exists else None

    def verified(self, *names: str) -> "RawTables":
        """Validate the named tables against their declared schemas and return ``self``.

        Batch jobs call this before writing, because a missing Parquet column is read as all nulls.
        """
        run_concurrently(self.spark, *[partial(self._verify, name) for name in names])
        return self

    def _verify(self, name: str) -> None:
        source = self.landed(name) or self.spark.read.parquet(self._path(name))
        require_declared_columns(name, source.schema)

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"


def day_digests(source: DataFrame) -> Digests:
    """Compute a digest over all source columns for each extraction day."""
    # The hash skips nulls, so add null flags to detect values moving to an adjacent null column.
    null_flags = [F.isnull(name) for name in CONTENT_COLUMNS if name in source.columns]
    return compute_partition_digests(source.select("*", *null_flags), EXTRACTION_DAY)


def get_latest_extract(snapshots: DataFrame) -> DataFrame:
    """Return the latest full snapshot from a table that retains every snapshot."""
    return snapshots.filter(
        F.col("extracted_at") == snapshots.selectExpr("max(extracted_at)").scalar()
    )


def get_earliest_extract(snapshots: DataFrame) -> DataFrame:
    """Return the earliest full snapshot from a table that retains every snapshot."""
    return snapshots.filter(
        F.col("extracted_at") == snapshots.selectExpr("min(extracted_at)").scalar()
    )


def _prune_leading_files(df: DataFrame, condition: Column) -> DataFrame:
    """Prune files that sort, by modification time or path, before all files with matching rows."""
    mtime = F.unix_micros("_metadata.file_modification_time")
    path = F.col("_metadata.file_path")
    min_mtime, min_path = df.filter(condition).agg(F.min(mtime), F.min(path)).first()
    return df.filter((mtime >= min_mtime) & (path >= min_path))
