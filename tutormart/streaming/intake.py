"""Streaming ingestion and staging of messages."""

from pyspark.sql import DataFrame, SparkSession

from tutormart.landing.events import land_records
from tutormart.operators.merge import append_distinct
from tutormart.session import run_concurrently
from tutormart.sources.feed import parse_records
from tutormart.sources.raw import RawTables
from tutormart.staging.messages import reject_messages, stage_messages
from tutormart.storage.table import Table
from tutormart.storage.warehouse import LOAD_DATE, Warehouse, with_load_date
from tutormart.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    append_once,
    run_stream,
    run_source_stream,
)


def ingest_feed_stream(
    raw: RawTables, warehouse: Warehouse, stream: str, pace: TriggerConfig
) -> DataFrame:
    """Ingest one feed stream into an initially empty table and return its final contents."""

    def land_batch(table: Table, batch_df: DataFrame, _: int) -> Table:
        quarantine = warehouse.table(
            "quarantine", f"live_unreadable_{stream}", LOAD_DATE
        )
        return land_records(table, quarantine, batch_df, stream)

    parsed_records = parse_records(
        raw.stream("sync_records", pace.files_per_batch), stream
    )
    landing_table = warehouse.table("raw", f"live_{stream}", LOAD_DATE)
    return run_stream(
        parsed_records, landing_table, land_batch, pace, reread=True
    ).drop(LOAD_DATE)


def stream_land_messages(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest the message stream, keeping the latest record per ID and quarantining malformed ones."""
    return ingest_feed_stream(
        RawTables(spark, input_dir), Warehouse(spark, output_dir), "messages", pace
    )


def stream_land_message_reviews(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest the review stream, keeping the latest record per ID and quarantining malformed ones."""
    raw = RawTables(spark, input_dir)
    warehouse = Warehouse(spark, output_dir)
    return ingest_feed_stream(raw, warehouse, "message_reviews", pace)


def stream_stage_messages(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Validate the message stream, deduplicating staged rows and quarantining rejected ones."""
    raw = RawTables(spark, input_dir)
    warehouse = Warehouse(spark, output_dir)

    def stage_batch(table: Table, raw_messages: DataFrame, batch_id: int) -> Table:
        quarantine = warehouse.table("quarantine", "live_rejected_messages", LOAD_DATE)
        draft, _ = run_concurrently(
            spark,
            lambda: append_distinct(
                table, with_load_date(stage_messages(raw_messages))
            ),
            lambda: append_once(
                quarantine, with_load_date(reject_messages(raw_messages)), batch_id
            ),
        )
        return draft

    staging_table = warehouse.table("live", "stg_messages", LOAD_DATE)
    return run_source_stream(
        raw, "raw_messages", staging_table, stage_batch, pace
    ).drop(LOAD_DATE)
