"""Tests for landing batches too large for a full shuffle. All text and payloads are synthetic."""

import json
import random
from datetime import datetime

import pytest

from tests.comparing import assert_results_equal, collect_sorted_rows, run_spec_query
from tests.measuring import measure_shuffle_bytes, measure_spill_bytes
from tests.samples import write_raw_tables, march, make_message, make_row
from tutormart.landing.events import land_message_reviews, land_messages
from tutormart.operators.merge import upsert_latest
from tutormart.session import with_settings
from tutormart.storage.scratch import Scratch
from tutormart.storage.table import MAX_OPEN_FILES
from tutormart.streaming.feed_to_marts import stream_feed_to_marts

MESSAGES, TEXT_BYTES = 400, 10_000


@pytest.fixture(autouse=True)
def every_batch_is_large(monkeypatch, as_if_large):
    monkeypatch.setattr("tutormart.operators.merge.MAX_ROWS_SHUFFLED_WHOLE", 0)


@pytest.fixture
def long_answers_dir(inbox, sound_dir) -> str:
    """Write long answers split evenly between the raw table and the feed, which also updates ``m1``."""
    rng = random.Random(1)
    answers = [rng.randbytes(TEXT_BYTES // 2).hex() for _ in range(MESSAGES)]
    rows = [
        make_message(f"long{n}", model_answer_text=answer)
        for n, answer in enumerate(answers)
    ]
    feed_messages = [*rows[1::2], make_message("m1", prompt_tokens=7)]
    payloads = [
        json.dumps(message, default=datetime.isoformat) for message in feed_messages
    ]
    sync_records = [
        make_row("sync_records", n, payload=payload, extracted_at=march(16))
        for n, payload in enumerate(payloads)
    ]
    return write_raw_tables(
        inbox, {"raw_messages": [*rows[::2], rows[0]], "sync_records": sync_records}
    )


@pytest.fixture
def sorts_spill_early(spark):
    """Force sorts to spill to disk after 20 rows."""
    conf = spark.sparkContext._jsc.sc().conf()
    conf.set("spark.shuffle.spill.numElementsForceSpillThreshold", "20")
    yield
    conf.remove("spark.shuffle.spill.numElementsForceSpillThreshold")


def test_stream_feed_to_marts_does_not_shuffle_text_columns(
    spark, long_answers_dir, tmp_path
):
    def load_and_verify():
        fact_df = stream_feed_to_marts(spark, long_answers_dir)
        assert collect_sorted_rows(fact_df.select("prompt_tokens")) == [(7,)] + [
            (100,)
        ] * (MESSAGES + 1)

    assert (
        measure_shuffle_bytes(spark, load_and_verify, tmp_path / "log")
        < MESSAGES * TEXT_BYTES / 4
    )


def test_landing_shuffles_text_only_for_duplicate_ids(
    spark, long_answers_dir, tmp_path
):
    expected = run_spec_query("land_messages", long_answers_dir)

    def land_and_verify():
        assert_results_equal(land_messages(spark, long_answers_dir), expected)

    assert (
        measure_shuffle_bytes(spark, land_and_verify, tmp_path / "log")
        < MESSAGES * TEXT_BYTES / 10
    )


@pytest.mark.parametrize("job", [land_messages, land_message_reviews])
def test_large_batch_with_duplicates_and_ties_matches_spec(spark, awkward_dir, job):
    assert_results_equal(
        job(spark, awkward_dir), run_spec_query(job.__name__, awkward_dir)
    )


def test_writes_one_file_per_partition_when_every_task_spans_all_partitions(
    spark, warehouse
):
    df = spark.range(0, 800, 1, 8).selectExpr("id", "int(id % 5) AS day")
    table = upsert_latest(
        warehouse.table("raw", "sample", "day"), df, "id", [], is_stored=True
    )
    assert_results_equal(table.read(), df)
    assert len(table.read().inputFiles()) == 5


def test_landing_spills_text_only_for_duplicate_ids(
    spark, long_answers_dir, sorts_spill_early, tmp_path
):
    expected = run_spec_query("land_messages", long_answers_dir)

    def land_and_verify():
        assert_results_equal(land_messages(spark, long_answers_dir), expected)

    assert (
        measure_spill_bytes(spark, land_and_verify, tmp_path / "log")
        < MESSAGES * TEXT_BYTES / 10
    )


def test_writes_one_file_per_partition_when_partitions_exceed_max_open_files(
    spark, warehouse
):
    num_days = 2 * MAX_OPEN_FILES
    df = spark.range(0, 800, 1, 1).selectExpr(
        "id", f"nullif(int(id % {num_days}), 0) AS day"
    )
    table = upsert_latest(
        warehouse.table("raw", "sample", "day"), df, "id", [], is_stored=True
    )
    assert_results_equal(table.read(), df)
    assert len(table.read().inputFiles()) == num_days


def test_with_settings_inherits_session_config_without_mutating_it(spark):
    added_key = "spark.sql.files.maxRecordsPerFile"
    inherited_key = "spark.sql.autoBroadcastJoinThreshold"
    df = with_settings(spark.range(3), {added_key: "7"})
    assert_results_equal(df, spark.range(3))
    assert [df.sparkSession.conf.get(key) for key in (added_key, inherited_key)] == [
        "7",
        "-1",
    ]
    assert spark.conf.get(added_key) == "0"


def test_compression_defaults_to_zstd_unless_session_sets_codec(spark, warehouse):
    def write_and_get_codecs():
        with Scratch(spark) as scratch:
            materialized_df = scratch.keep(spark.range(3))
            stored_df = (
                warehouse.table("raw", "sample").overwrite(materialized_df).read()
            )
            return {
                path.split(".")[-2]
                for path in materialized_df.inputFiles() + stored_df.inputFiles()
            }

    assert write_and_get_codecs() == {"zstd"}
    spark.conf.set("spark.sql.parquet.compression.codec", "snappy")
    try:
        assert write_and_get_codecs() == {"snappy"}
    finally:
        spark.conf.unset("spark.sql.parquet.compression.codec")
