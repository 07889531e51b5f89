"""Tests for daily files overwritten with only message content changed. All text is synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq

from tests.comparing import collect_sorted_rows
from tests.samples import write_raw_tables, make_df, make_message
from tutormart.landing.events import land_messages
from tutormart.plans.fact_repair import fct_late_message_merge
from tutormart.plans.publish import fct_messages
from tutormart.sources.raw import RawTables, day_digests
from tutormart.staging.by_day import restage


def test_day_digest_detects_any_content_change(spark):
    changes = [
        {},
        {"user_prompt": "another made-up question"},
        {"user_file_url": "made-up.png"},
        {"model_answer_text": None},
        {"model_answer_text": None, "model_answer_file_url": "made-up answer"},
    ]
    digests = [
        day_digests(make_df(spark, "raw_messages", [make_message("m", **c)]))
        for c in changes
    ]
    assert len({digest_by_day["2026-03-15"] for digest_by_day in digests}) == len(
        changes
    )


def test_backfilled_answer_propagates_to_landing_staging_and_fact(
    spark, inbox, sound_dir, warehouse
):
    write_raw_tables(
        inbox, {"raw_messages": [make_message("m3", model_answer_text=None)]}
    )
    raw = RawTables(spark, sound_dir)
    job_args = (spark, sound_dir, warehouse.folder)
    land_messages(*job_args)
    fct_messages(*job_args)
    assert (
        restage(raw, warehouse, "stg_messages")
        .publish()
        .read()
        .filter("id = 'm3'")
        .isEmpty()
    )

    parquet_path = inbox / "raw_messages.parquet" / "001.parquet"
    pq.write_table(
        pa.Table.from_pylist([make_message("m3")], pq.read_schema(parquet_path)),
        parquet_path,
    )

    landed_df = land_messages(*job_args).filter("id = 'm3'")
    assert collect_sorted_rows(landed_df.select("model_answer_text")) == [
        ("made-up answer",)
    ]
    staged_df = restage(raw, warehouse, "stg_messages").read().filter("id = 'm3'")
    assert collect_sorted_rows(staged_df.select("is_model_answer_text")) == [(True,)]
    assert collect_sorted_rows(fct_late_message_merge(*job_args)) == [
        ("m3", 20260315, None, "insert")
    ]
