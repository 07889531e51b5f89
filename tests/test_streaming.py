"""Tests that streams match batch results regardless of input order, batching or restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal

import pytest

from tests.comparing import assert_results_equal, collect_sorted_rows, run_spec_query
from tests.samples import write_raw_tables, march, make_message, make_row
from tutormart.jobs import JOBS
from tutormart.landing.copies import land_all
from tutormart.sources.raw import RawTables
from tutormart.streaming.intake import stream_stage_messages
from tutormart.streaming.marts import (
    stream_dim_users,
    stream_fct_messages,
    stream_models_snapshot,
)
from tutormart.streaming.monitors import stream_hourly_cost, stream_quality_monitor
from tutormart.streaming.runner import TriggerConfig

# Streaming job name -> (target table, source tables).
STREAMS = {
    "stream_land_messages": ("live_messages", ["sync_records"]),
    "stream_land_message_reviews": ("live_message_reviews", ["sync_records"]),
    "stream_stage_messages": ("stg_messages", ["raw_messages"]),
    "stream_fct_messages": ("fct_messages", ["raw_messages"]),
    "stream_models_snapshot": ("models_snapshot", ["raw_models"]),
    "stream_dim_users": ("dim_users", ["raw_user_subscriptions", "raw_app_reviews"]),
    "stream_hourly_cost": ("hourly_cost", ["raw_messages"]),
    "stream_review_matches": (
        "review_matches",
        ["raw_messages", "raw_message_reviews"],
    ),
    "stream_quality_monitor": ("quality_monitor", ["raw_messages"]),
}


def split_into_three_batches(source, rows):
    if source == "raw_models":
        batch_ids = [
            (r["extracted_at"] > march(4)) + (r["extracted_at"] > march(10))
            for r in rows
        ]
    else:
        batch_ids = random.Random(source).choices(range(3), k=len(rows))
    return [
        [r for r, batch_id in zip(rows, batch_ids, strict=True) if batch_id == i]
        for i in range(3)
    ]


def test_hourly_cost_retracts_revised_message_from_its_original_hour(
    spark, inbox, warehouse
):
    write_raw_tables(
        inbox, {"raw_messages": [make_message("m1", created_at=march(3, 9))]}
    )
    revision = make_message("m1", created_at=march(4, 10, 30), extracted_at=march(16))
    raw_dir = write_raw_tables(inbox, {"raw_messages": [revision]})
    totals = stream_hourly_cost(
        spark, raw_dir, warehouse.folder, TriggerConfig(files_per_batch=1)
    )
    assert collect_sorted_rows(totals) == [
        (march(4, 10), "unknown_model", 1, 0, 150, 0.0)
    ]
    assert warehouse.table("live", "hourly_cost").version == 2


def test_batch_limit_does_not_split_extract_and_late_file_fails_stream(
    spark, inbox, warehouse
):
    for day in (2, 3):
        for model in ("small", "large"):
            write_raw_tables(
                inbox,
                {
                    "raw_models": [
                        make_row("raw_models", model, extracted_at=march(day))
                    ]
                },
            )
    args = (spark, str(inbox), warehouse.folder, TriggerConfig(files_per_batch=1))
    history = stream_models_snapshot(*args).select("id", "valid_to")
    assert collect_sorted_rows(history) == [
        ("large", None),
        ("small", None),
        ("unknown_model", None),
    ]

    write_raw_tables(
        inbox, {"raw_models": [make_row("raw_models", "late", extracted_at=march(3))]}
    )
    with pytest.raises(Exception, match="came after it was applied"):
        stream_models_snapshot(*args)


def test_streamed_model_history_matches_batch_for_over_1000_files(
    spark, inbox, warehouse
):
    for day in (2, 3, 4):
        for model in range(350):
            write_raw_tables(
                inbox,
                {
                    "raw_models": [
                        make_row("raw_models", str(model), extracted_at=march(day))
                    ]
                },
            )
    history = stream_models_snapshot(spark, str(inbox), warehouse.folder)
    assert (
        collect_sorted_rows(history.select("version_no", "valid_to"))
        == [(1, None)] * 351
    )


def test_streams_read_landed_tables_incrementally(spark, inbox, sound_dir, warehouse):
    def land_and_run_streams(tables):
        land_all(RawTables(spark, write_raw_tables(inbox, tables)), warehouse)
        jobs = stream_models_snapshot, stream_stage_messages, stream_fct_messages
        return [job(spark, f"{warehouse.folder}/raw", warehouse.folder) for job in jobs]

    land_and_run_streams({"raw_messages": [make_message("invalid", prompt_tokens=0)]})
    # Landing the revision rewrites the date partition that contains the other messages.
    revision = make_message("m1", prompt_tokens=200, extracted_at=march(16))
    repriced_model = make_row(
        "raw_models", "small", updated_at=march(10), prompt_price_per_1k=Decimal("0.1")
    )
    history, staged_df, fact_df = land_and_run_streams(
        {"raw_messages": [revision], "raw_models": [repriced_model]}
    )

    assert collect_sorted_rows(history.filter("id = 'small'").select("valid_to")) == [
        (march(10),),
        (None,),
    ]
    assert collect_sorted_rows(staged_df.select("id", "prompt_tokens")) == [
        ("m1", 100),
        ("m1", 200),
        ("m2", 100),
    ]
    assert collect_sorted_rows(fact_df.select("message_id", "total_cost")) == [
        ("m1", 0.021),
        ("m2", 0.002),
    ]
    assert warehouse.table("quarantine", "live_rejected_messages").read().count() == 1
    hourly_costs = stream_hourly_cost(
        spark, f"{warehouse.folder}/raw", warehouse.folder
    )
    assert collect_sorted_rows(hourly_costs.select("total_cost")) == [
        (0.002,),
        (0.021,),
    ]


def test_reports_read_streamed_fact_table(spark, sound_dir, warehouse):
    stream_fct_messages(spark, sound_dir, warehouse.folder)
    report = JOBS["cost_by_model_version"](spark, warehouse.folder)
    assert any("/live/fct_messages/" in file for file in report.inputFiles())
    assert_results_equal(report, run_spec_query("cost_by_model_version", sound_dir))


def test_ratings_persist_across_micro_batches_without_reviews(spark, inbox, warehouse):
    def stream_and_collect_ratings():
        users = stream_dim_users(spark, str(inbox), warehouse.folder)
        return dict(users.select("user_id", "latest_rating").collect())

    anonymous_review = make_row("raw_app_reviews", 2, user_id=None, rating=1)
    write_raw_tables(
        inbox,
        {
            "raw_app_reviews": [
                make_row("raw_app_reviews", 1, rating=5),
                anonymous_review,
            ]
        },
    )
    assert stream_and_collect_ratings() == {"unknown_user": 1}
    write_raw_tables(
        inbox, {"raw_user_subscriptions": [make_row("raw_user_subscriptions", 1)]}
    )
    assert stream_and_collect_ratings() == {"unknown_user": 1, "1": 5}


def test_stream_with_processing_time_trigger_runs_until_stopped(
    spark, inbox, sound_dir, warehouse
):
    with ThreadPoolExecutor(max_workers=1) as pool:
        trigger = TriggerConfig(every="200 milliseconds")
        future = pool.submit(
            stream_quality_monitor, spark, sound_dir, warehouse.folder, trigger
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        for query in spark.streams.active:
            try:
                query.processAllAvailable()
                write_raw_tables(inbox, {"raw_messages": [make_message(None)] * 10})
                query.processAllAvailable()
            finally:
                query.stop()
        windows = future.result().select("raw_rows", "null_ids", "status")
    assert collect_sorted_rows(windows) == [(12, 10, "warn")] * 4
