"""Helpers for writing a stream to a table with ``foreachBatch``."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tutormart.operators.frames import create_literal_df
from tutormart.sources.raw import RawTables
from tutormart.sources.schemas import SCHEMAS
from tutormart.storage.scratch import Scratch
from tutormart.storage.table import Table

# Takes the target table, a micro-batch and its batch ID, and returns a draft of the table.
BatchHandler = Callable[[Table, DataFrame, int], Table]


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and batch size settings for a streaming query.

    ``every`` is a processing-time interval such as ``"5 minutes"``. If it is unset, the query
    processes all available data and then stops.
    """

    every: str | None = None
    files_per_batch: int | None = 1000


AVAILABLE_NOW = TriggerConfig()


def run_stream(
    stream: DataFrame,
    table: Table,
    handler: BatchHandler,
    trigger_config: TriggerConfig,
    output_mode: str = "append",
    reread: bool = False,
) -> DataFrame:
    """Run ``handler`` on each micro-batch, publish each draft, and return the table's final rows.

    The checkpoint is stored in the table's directory. Spark replays an unfinished batch after a
    restart, so the handler must be idempotent. Set ``reread`` to materialize each batch once when
    the handler scans it multiple times.
    """

    def open_latest_table() -> Table:
        return Table.open(table.spark, table.path, table.partition_by)

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Scratch(table.spark) as scratch:
            handler(
                open_latest_table(),
                scratch.keep(batch_df) if reread else batch_df,
                batch_id,
            ).publish()

    trigger_options = (
        {"processingTime": trigger_config.every}
        if trigger_config.every
        else {"availableNow": True}
    )
    query = (
        stream.writeStream.foreachBatch(publish_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{table.path}/progress")
        .trigger(**trigger_options)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not open_latest_table().exists:
        publish_batch(create_literal_df(table.spark, [], stream.schema), -1)
    return open_latest_table().read()


def run_source_stream(
    raw: RawTables,
    source_name: str,
    table: Table,
    handler: BatchHandler,
    trigger_config: TriggerConfig,
) -> DataFrame:
    """Call ``run_stream`` on a source's new files, or on the rows added to its landing table.

    For a landing table, the stream carries only version numbers, so unpublished drafts are never
    read and a replayed batch contains the same rows.
    """
    landing_table = raw.landed(source_name)
    if not landing_table:
        return run_stream(
            raw.stream(source_name, trigger_config.files_per_batch),
            table,
            handler,
            trigger_config,
        )

    def process_new_versions(table: Table, versions: DataFrame, batch_id: int) -> Table:
        base_version, end_version = versions.selectExpr(
            f"nvl(min(version) - 1, {landing_table.version})",
            f"nvl(max(version), {landing_table.version})",
        ).first()
        added_rows = Table.open(
            raw.spark, landing_table.path, version=end_version
        ).rows_gained_since(base_version)
        return handler(table, added_rows.select(SCHEMAS[source_name].names), batch_id)

    return run_stream(
        landing_table.version_stream(), table, process_new_versions, trigger_config
    )


def append_once(table: Table, batch_df: DataFrame, batch_id: int) -> None:
    """Idempotently append a micro-batch to a side table, skipping batches already appended."""
    if not table.exists or table.notes["batch_number"] < batch_id:
        table.append(batch_df).with_notes(batch_number=batch_id).publish()
