"""Land event tables from the JSON feed, keeping the latest record for each id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tutormart.functions.predicates import build_in_predicate
from tutormart.operators.changes import (
    Digests,
    find_changed_partitions,
    compute_partition_digests,
)
from tutormart.operators.merge import upsert_latest
from tutormart.session import run_concurrently
from tutormart.sources.feed import (
    STREAM_TABLES,
    parse_records,
    select_rejected_records,
    select_valid_rows,
)
from tutormart.sources.raw import RawTables, day_digests
from tutormart.storage.scratch import Scratch
from tutormart.storage.table import Table
from tutormart.storage.warehouse import LOAD_DATE, Warehouse, with_load_date


def upsert_latest_rows(table: Table, updates: DataFrame) -> Table:
    """Upsert the most recently extracted row for each id and return the unpublished draft.

    ``updates`` is scanned several times to avoid shuffling the text of ids that occur only once.
    """
    return upsert_latest(
        table, with_load_date(updates), "id", ["extracted_at"], is_stored=True
    )


def land_records(
    table: Table, quarantine: Table, parsed: DataFrame, stream: str
) -> Table:
    """Quarantine rejected records, upsert valid ones, and return the table's unpublished draft.

    ``parsed`` must be the materialized output of ``parse_records``. Both writes are idempotent.
    """
    rejected = with_load_date(select_rejected_records(parsed))
    draft, _ = run_concurrently(
        table.spark,
        lambda: upsert_latest_rows(table, select_valid_rows(parsed, stream)),
        lambda: upsert_latest(quarantine, rejected, "record_id", []).publish(),
    )
    return draft


def land_source_rows(raw: RawTables, warehouse: Warehouse, name: str) -> Table:
    """Upsert new or changed extraction days from a source's files, keeping one row per id."""
    table = warehouse.table("raw", name, LOAD_DATE)
    current_digests = day_digests(raw.read(name))
    changed_days = find_changed_partitions(current_digests, table.notes.get("days"))
    if table.exists and not changed_days:
        return table
    updates = raw.read_days(name, changed_days).filter("id IS NOT NULL")
    return upsert_latest_rows(table, updates).with_notes(days=current_digests).publish()


def land_feed(raw: RawTables, warehouse: Warehouse, stream: str) -> DataFrame:
    """Incrementally load one feed stream and its source files, and return the raw table.

    The sync cursor is committed atomically with the rows, so an interrupted run resumes from the
    last successful load.
    """
    name = STREAM_TABLES[stream]
    raw = raw.verified(name, "sync_records")
    stream_records = raw.read("sync_records").filter(F.col("stream_name") == stream)
    landed_syncs = warehouse.table("raw", name).notes.get("syncs")
    with Scratch(raw.spark) as scratch:

        def parse_pending_records() -> tuple[DataFrame | None, Digests]:
            pending, sync_digests = get_pending_records(stream_records, landed_syncs)
            return (
                pending and scratch.keep(parse_records(pending, stream)),
                sync_digests,
            )

        table, (parsed, sync_digests) = run_concurrently(
            raw.spark,
            lambda: land_source_rows(raw, warehouse, name),
            parse_pending_records,
        )
        if parsed is not None:
            draft = land_records(
                table, get_quarantine_table(warehouse, stream), parsed, stream
            )
            table = draft.with_notes(syncs=sync_digests).publish()
    return table.read().drop(LOAD_DATE)


def get_quarantine_table(warehouse: Warehouse, stream: str) -> Table:
    """Return a stream's quarantine table for records rejected during raw-layer ingestion."""
    return warehouse.table("quarantine", f"unreadable_{stream}", LOAD_DATE)


def get_pending_records(
    records: DataFrame, cursor: Digests | None
) -> tuple[DataFrame | None, Digests]:
    """Return the pending records (None if there are none) and the new cursor to commit with them.

    The cursor holds a digest of each sync's record ids, so a late-arriving record causes only its
    own sync to be reprocessed, and expired syncs trigger no reprocessing.
    """
    digests = compute_partition_digests(
        records.select("sync_id", "record_id"), "sync_id"
    )
    sync_ids = find_changed_partitions(digests, cursor)
    return (
        records.filter(build_in_predicate("sync_id", sync_ids)) if sync_ids else None
    ), digests


def land_messages(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land the messages feed in the raw layer, deduplicated by id."""
    return land_feed(
        RawTables(spark, input_dir), Warehouse(spark, output_dir), "messages"
    )


def land_message_reviews(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land the message reviews feed in the raw layer, deduplicated by id."""
    return land_feed(
        RawTables(spark, input_dir), Warehouse(spark, output_dir), "message_reviews"
    )
