"""End-to-end tests from files and the sync feed to raw tables and marts. Payloads are synthetic."""

import json
from datetime import datetime
from decimal import Decimal

from tests.comparing import assert_results_equal, collect_sorted_rows, run_spec_query
from tests.samples import write_raw_tables, march, make_message, make_row
from tests.stopping import stopped_before_publishing
from tutormart.functions.keys import key_of
from tutormart.landing.copies import copy_source
from tutormart.plans.cycle import land_and_build
from tutormart.sources.feed import STREAM_TABLES
from tutormart.sources.raw import RawTables
from tutormart.sources.schemas import RAW_TABLES
from tutormart.streaming.feed_to_marts import stream_feed_to_marts


def make_sync_record(record_id, day, stream, values):
    payload = json.dumps(values, default=datetime.isoformat)
    sync_metadata = {
        "sync_id": day,
        "stream_name": stream,
        "extracted_at": march(day, 6),
    }
    return make_row("sync_records", record_id, payload=payload, **sync_metadata)


def test_each_run_lands_and_builds_data_as_of_run_time(
    spark, inbox, sound_dir, warehouse
):
    sync_records = [
        make_sync_record(1, 16, "messages", make_message("m3", created_at=march(16))),
        make_sync_record(
            2, 16, "messages", make_message("behind_the_lookback", created_at=march(2))
        ),
        make_sync_record(3, 16, "messages", make_message("m1", prompt_tokens=0)),
        make_sync_record(
            4,
            30,
            "message_reviews",
            make_row("raw_message_reviews", 2, message_id="m3"),
        ),
        make_sync_record(5, 16, "messages", "no object"),
    ]
    write_raw_tables(
        inbox,
        {
            "sync_records": sync_records,
            "raw_conversations": [make_row("raw_conversations", "c1")],
        },
    )
    first_run_at = march(15, 19)
    second_run_at = march(16, 19)
    report_df = land_and_build(
        spark, sound_dir, warehouse.folder, [first_run_at, second_run_at]
    )
    assert report_df.count() == 40 and warehouse.tables("raw").keys() == set(RAW_TABLES)
    assert collect_sorted_rows(report_df.filter("relation LIKE '%_messages'")) == [
        (first_run_at, "fct_messages", 2, 300, 0.004, 1),
        (first_run_at, "raw_messages", 2, None, None, None),
        (first_run_at, "stg_messages", 2, None, None, None),
        (second_run_at, "fct_messages", 3, 450, 0.006, 2),
        (second_run_at, "raw_messages", 4, None, None, None),
        (second_run_at, "stg_messages", 3, None, None, None),
    ]
    assert warehouse.table("quarantine", "unreadable_messages").read().count() == 1

    stale_run_df = land_and_build(spark, sound_dir, warehouse.folder, [first_run_at])
    assert (
        collect_sorted_rows(stale_run_df) == collect_sorted_rows(report_df)[:20]
        and warehouse.fact_table().version == 2
    )


def test_copy_source_preserves_duplicates_and_rows_from_expired_files(
    spark, tmp_path, warehouse
):
    def copy_and_read_ids(dir_name, *ids):
        rows = [make_row("raw_conversations", key) for key in ids]
        raw = RawTables(
            spark, write_raw_tables(tmp_path / dir_name, {"raw_conversations": rows})
        )
        landed_table = copy_source(raw, warehouse, "raw_conversations")
        return "".join(sorted(row.id for row in landed_table.read().collect()))

    assert copy_and_read_ids("early", "a", "a", "b") == "aab"
    assert copy_and_read_ids("early", "a") == "aaab"
    assert copy_and_read_ids("late", "b", "c") == "aaabc"


def test_streamed_fact_matches_full_rebuild_from_landed_rows(
    spark, inbox, tmp_path, warehouse, awkward
):
    def ingest_syncs(*sync_ids):
        sync_records = [r for r in awkward["sync_records"] if r["sync_id"] in sync_ids]
        return stream_feed_to_marts(
            spark,
            write_raw_tables(inbox, {"sync_records": sync_records}),
            warehouse.folder,
        )

    write_raw_tables(inbox, {name: awkward[name] for name in RAW_TABLES})
    ingest_syncs(3)
    with stopped_before_publishing("fct_messages"):
        ingest_syncs(0, 4)
    fact_df = ingest_syncs(1, 2)
    landed_tables = {
        table: run_spec_query(f"land_{s}", inbox).to_pylist()
        for s, table in STREAM_TABLES.items()
    }
    assert_results_equal(
        fact_df,
        run_spec_query(
            "fct_messages",
            write_raw_tables(tmp_path / "landed", awkward | landed_tables),
        ),
    )


def test_updates_remove_stale_rows_and_reviews_from_fact(
    spark, inbox, sound_dir, warehouse
):
    older_review = make_row(
        "raw_message_reviews", 2, rating="dislike", created_at=march(2)
    )
    extra_messages = [
        make_message("m3"),
        make_message("m4", conversation_id="c2"),
        make_message("m5", model_id="large"),
    ]
    write_raw_tables(
        inbox, {"raw_message_reviews": [older_review], "raw_messages": extra_messages}
    )
    stream_feed_to_marts(spark, sound_dir, warehouse.folder)
    sync_records = [
        make_sync_record(
            1,
            16,
            "message_reviews",
            make_row("raw_message_reviews", 1, message_id="m3"),
        ),
        make_sync_record(2, 16, "messages", make_message("m2", is_error=None)),
    ]
    model_catalog = [make_row("raw_models", "small"), make_row("raw_models", "large")]
    write_raw_tables(inbox, {"sync_records": sync_records, "raw_models": model_catalog})
    write_raw_tables(
        inbox, {"raw_conversations": [make_row("raw_conversations", "c2")]}
    )
    stream_feed_to_marts(spark, sound_dir, warehouse.folder)

    fact_df = spark.read.parquet(f"{warehouse.folder}/marts/fct_messages.parquet")
    expected_ratings = [("m1", "dislike"), ("m3", "like"), ("m4", None), ("m5", None)]
    assert (
        collect_sorted_rows(fact_df.select("message_id", "message_rating"))
        == expected_ratings
    )
    assert (
        collect_sorted_rows(fact_df.select("user_sk", "total_cost"))
        == [(key_of("1"), Decimal("0.002"))] * 4
    )
