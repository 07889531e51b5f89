"""Warehouse layers and the partitioning of their large tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tutormart.operators.frames import create_literal_df
from tutormart.storage.files import FileSystem
from tutormart.storage.plain import refresh_plain_copy, list_replaced_copies
from tutormart.storage.scratch import new_scratch_path
from tutormart.storage.table import Table

# Each layer has its own folder so that access can be granted per layer. Only raw and
# quarantine contain PII or message text.
LAYERS = (
    "raw",
    "quarantine",
    "staging",
    "snapshots",
    "marts",
    "live",
    "exports",
    "tests",
)

LOAD_DATE = "load_date"


def with_load_date(df: DataFrame) -> DataFrame:
    """Add the extraction date, the partition column of landed and staged event tables."""
    return df.withColumn(LOAD_DATE, F.expr("CAST(extracted_at AS DATE)"))


class Warehouse:
    """The tables under one output folder, which defaults to a new folder on shared storage."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.is_lasting = folder is not None
        self.folder = (folder or new_scratch_path(spark, "warehouse")).rstrip("/")

    def table(self, layer: str, name: str, partition_by: str | None = None) -> Table:
        """Open the latest published version of a table."""
        if layer not in LAYERS:
            raise ValueError(
                f"unknown layer {layer!r}; expected one of {', '.join(LAYERS)}"
            )
        return Table.open(self.spark, f"{self.folder}/{layer}/{name}", partition_by)

    def fact_table(self) -> Table:
        """Open the message fact table, partitioned by day."""
        return self.table("marts", "fct_messages", partition_by="date_key")

    def model_history_table(self) -> Table:
        """Open the model price history, which is retained longer than its source extracts."""
        return self.table("snapshots", "models_snapshot")

    def price_corrections_table(self) -> Table:
        """Open the price overrides for model versions whose prices were entered incorrectly."""
        return self.table("snapshots", "price_corrections")

    def release(self, table: Table) -> Table:
        """Publish an analyst-facing table and refresh its plain copy.

        A warehouse created without a folder skips the copy, as no external reader knows its path.
        """
        table = table.publish()
        if self.is_lasting:
            refresh_plain_copy(table)
        return table

    def tables(self, layer: str) -> dict[str, Table]:
        """Return the published tables of a layer, keyed by name."""
        names = FileSystem(self.spark, self.folder).names(f"{self.folder}/{layer}")
        tables = {name: self.table(layer, name) for name in names}
        return {name: table for name, table in tables.items() if table.exists}

    def create_views(self, layer: str = "marts") -> None:
        """Register each table in a layer as a temp view of the same name for ``spark.sql``."""
        for name, table in self.tables(layer).items():
            table.read().createOrReplaceTempView(name)

    def data_folders(self) -> DataFrame:
        """List each published table's data folders and whether its latest version uses them."""
        folders = [
            (layer, name, folder, in_use)
            for layer in LAYERS
            for name, table in self.tables(layer).items()
            for in_use, paths in (
                (True, table.paths()),
                (False, table.unused_paths() + list_replaced_copies(table)),
            )
            for folder in paths
        ]
        schema = "layer string, table_name string, folder string, in_use boolean"
        return create_literal_df(self.spark, folders, schema)
