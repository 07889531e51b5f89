"""Stream the feed through the raw layer into the fact table used by reports.

The fact table records the last processed version of each landed table. Rows inserted or deleted
since then identify the messages to recompute, so no changes are lost if the job stops between
landing and loading, or if a batch job lands data in between.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tutormart.functions.keys import surrogate_key
from tutormart.functions.money import cast_costs_to_double
from tutormart.landing.copies import copy_source
from tutormart.landing.events import (
    land_records,
    land_source_rows,
    get_quarantine_table,
)
from tutormart.marts.fact import FACT_COLUMNS, FACT_SOURCES
from tutormart.operators.frames import union_all
from tutormart.operators.key_filter import prefilter_by_keys
from tutormart.operators.merge import read_rows_by_keys, upsert
from tutormart.plans.fact_load import load_notes, rebuild_fact
from tutormart.plans.pricing import (
    build_star_with_published_prices,
    find_messages_to_reprice,
)
from tutormart.session import run_concurrently
from tutormart.sources.feed import STREAM_TABLES, parse_records
from tutormart.sources.raw import RawTables
from tutormart.staging.messages import stage_messages
from tutormart.storage.scratch import Scratch
from tutormart.storage.table import Table
from tutormart.storage.warehouse import Warehouse
from tutormart.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream


def refresh_fact_from_raw(warehouse: Warehouse) -> Table:
    """Return an incrementally refreshed fact draft, equivalent to a rebuild from the raw layer."""
    star = build_star_with_published_prices(
        RawTables(warehouse.spark, f"{warehouse.folder}/raw"), warehouse
    )
    source_tables = {name: warehouse.table("raw", name) for name in FACT_SOURCES}
    source_tables["raw_models"] = warehouse.model_history_table()
    current_versions = {name: table.version for name, table in source_tables.items()}
    fact = warehouse.fact_table()
    processed_versions = fact.notes.get("landed_versions")
    if processed_versions == current_versions:
        return fact
    if processed_versions is None:
        return rebuild_fact(fact, star).with_notes(landed_versions=current_versions)
    affected_ids = union_all(
        _find_affected_message_ids(name, table, processed_versions[name], warehouse)
        for name, table in source_tables.items()
        if table.version != processed_versions[name]
    )
    with Scratch(warehouse.spark) as scratch:
        message_ids = scratch.keep(affected_ids.filter("id IS NOT NULL").distinct())
        staged_messages = scratch.keep(
            stage_messages(
                read_rows_by_keys(source_tables["raw_messages"], message_ids, "id")
            )
        )
        updates = star.fact_of(staged_messages, FACT_COLUMNS, keys=staged_messages)
        merge_result = upsert(
            fact, updates, "message_id", deleting=message_ids.toDF("message_id")
        )
    return merge_result.draft.with_notes(**load_notes(star.raw)).with_notes(
        landed_versions=current_versions
    )


def stream_feed_to_marts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Continuously ingest the message and review feed, and keep the fact table up to date.

    The raw layer is bootstrapped from the fact table's four sources. A message's fact row is
    deleted if the record left after deduplication is invalid. If an update makes a review no longer
    apply, the message falls back to its latest remaining review.
    """
    raw = RawTables(spark, input_dir).verified(*FACT_SOURCES)
    warehouse = Warehouse(spark, output_dir)
    run_concurrently(
        spark,
        *[
            partial(land_source_rows, raw, warehouse, name)
            for name in STREAM_TABLES.values()
        ],
        partial(copy_source, raw, warehouse, "raw_conversations"),
        partial(copy_source, raw, warehouse, "raw_models"),
    )

    def land_batch(records: DataFrame, stream: str) -> None:
        table = warehouse.table("raw", STREAM_TABLES[stream])
        with Scratch(spark) as scratch:
            parsed_records = scratch.keep(parse_records(records, stream))
            land_records(
                table, get_quarantine_table(warehouse, stream), parsed_records, stream
            ).publish()

    def process_batch(_fact: Table, records: DataFrame, _batch_id: int) -> Table:
        run_concurrently(
            spark, *[partial(land_batch, records, stream) for stream in STREAM_TABLES]
        )
        return refresh_fact_from_raw(warehouse)

    records = raw.stream("sync_records", pace.files_per_batch)
    run_stream(records, warehouse.fact_table(), process_batch, pace, reread=True)
    return cast_costs_to_double(
        warehouse.release(refresh_fact_from_raw(warehouse)).read()
    )


def _find_affected_message_ids(
    name: str, table: Table, version: int, warehouse: Warehouse
) -> DataFrame:
    """Return the IDs of messages that changes to a source since ``version`` may have affected."""
    if name == "raw_models":
        last_extract = Table.open(table.spark, table.path, version=version).notes.get(
            "last_extract"
        )
        since = datetime.fromisoformat(last_extract) if last_extract else datetime.min
        messages = warehouse.table("raw", "raw_messages").read()
        return find_messages_to_reprice(messages, table, since).select("id")
    changed_rows = table.rows_changed_since(version)
    if name == "raw_conversations":
        keys = changed_rows.select(surrogate_key("id").alias("conversation_sk"))
        fact_rows = warehouse.fact_table().locate(
            lambda df: prefilter_by_keys(df, keys, "conversation_sk")
        )
        return fact_rows.selectExpr("message_id AS id")
    return changed_rows.selectExpr(
        "id" if name == "raw_messages" else "message_id AS id"
    )
