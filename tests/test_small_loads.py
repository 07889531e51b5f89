"""Tests that incremental shuffle and write volumes depend on batch size, not history size."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.measuring import measure_shuffle_rows
from tests.samples import (
    write_raw_tables,
    march,
    make_message,
    make_row,
    make_valid_tables,
)
from tutormart.jobs import JOBS
from tutormart.marts.star import Star
from tutormart.operators.merge import read_rows_by_keys
from tutormart.plans.fact_load import build_lookback_batch
from tutormart.plans.publish import fct_messages
from tutormart.sources.raw import RawTables
from tutormart.storage.warehouse import Warehouse

LATER_EXTRACT = {"extracted_at": march(16)}

# Job name -> (initial load job, target table, one input row that updates an existing row).
UPDATE_CASES = {
    "land_messages": (
        "land_messages",
        "raw/raw_messages",
        {
            "sync_records": [
                make_row("sync_records", 1, payload=json.dumps({"id": "m7"}))
            ]
        },
    ),
    "fct_late_message_merge": (
        "fct_messages",
        "marts/fct_messages",
        {"raw_messages": [make_message("m7", created_at=march(2), **LATER_EXTRACT)]},
    ),
    "fct_late_review_merge": (
        "fct_messages",
        "marts/fct_messages",
        {
            "raw_message_reviews": [
                make_row("raw_message_reviews", -1, rating="dislike", **LATER_EXTRACT)
            ]
        },
    ),
    "fct_late_owner_merge": (
        "fct_messages",
        "marts/fct_messages",
        {
            "raw_conversations": [
                make_row("raw_conversations", "c7", user_id=2, **LATER_EXTRACT)
            ]
        },
    ),
    "stream_dim_users": (
        "stream_dim_users",
        "live/dim_users",
        {
            "raw_app_reviews": [
                make_row("raw_app_reviews", 2, user_id=7, **LATER_EXTRACT)
            ]
        },
    ),
}

# Recurring job name -> (initial load job, options for the next day's run).
RECURRING_LOADS = {
    "fct_messages_incremental": ("fct_messages", {"as_of": march(16, 19), "runs": 1}),
    "fct_lookback_batch": ("fct_messages", {"as_of": march(16, 19)}),
    "stream_fct_messages": ("stream_fct_messages", {}),
}


def make_historical_tables(size: int) -> dict[str, list]:
    old_timestamps = {"created_at": march(3), "extracted_at": march(4)}
    ids = range(size)
    return make_valid_tables() | {
        "raw_messages": [
            make_message(f"m{n}", conversation_id=f"c{n}", **old_timestamps)
            for n in ids
        ],
        "raw_conversations": [
            make_row("raw_conversations", f"c{n}", **old_timestamps) for n in ids
        ],
        "raw_message_reviews": [
            make_row("raw_message_reviews", n, message_id=f"m{n}", **old_timestamps)
            for n in ids
        ],
        "raw_user_subscriptions": [
            make_row("raw_user_subscriptions", n, user_id=n) for n in ids
        ],
    }


def count_shuffled_rows(df) -> int:
    """Execute the query and return the total shuffle records written by its Exchange nodes."""

    def sum_shuffle_records(node) -> int:
        name = node.nodeName()
        if name.endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if name == "Exchange"
            else 0
        )
        children = node.children()
        return records_written + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan().executedPlan())


def test_shuffle_volume_is_constant_when_history_grows_tenfold(
    spark, tmp_path, as_if_large
):
    def measure_shuffle_volume(size):
        warehouse = Warehouse(spark, str(tmp_path / f"warehouse{size}"))
        inbox = tmp_path / f"inbox{size}"
        fct_messages(
            spark,
            write_raw_tables(inbox, make_historical_tables(size)),
            warehouse.folder,
        )
        revisions = [make_message(f"m{n}", conversation_id=f"c{n}") for n in range(20)]
        raw = RawTables(spark, write_raw_tables(inbox, {"raw_messages": revisions}))
        batch = build_lookback_batch(Star(raw), march(12))
        existing_df = read_rows_by_keys(warehouse.fact_table(), batch, "message_id")
        assert batch.count() == existing_df.count() == 20
        return count_shuffled_rows(batch), count_shuffled_rows(existing_df)

    assert (20, 20) < measure_shuffle_volume(300) == measure_shuffle_volume(3000)


@pytest.mark.parametrize("job", RECURRING_LOADS)
def test_end_to_end_shuffle_volume_does_not_grow_with_history(
    spark, tmp_path, as_if_large, job
):
    initial_job, options = RECURRING_LOADS[job]

    def measure_shuffle_volume(size):
        inbox = tmp_path / f"inbox{size}"
        warehouse_dir = str(tmp_path / f"warehouse{size}")
        write_raw_tables(inbox, make_historical_tables(size))
        JOBS[initial_job](
            spark,
            write_raw_tables(inbox, {"raw_messages": [make_message("newest")]}),
            warehouse_dir,
        )
        revisions = [
            make_message(f"m{n}", conversation_id=f"c{n}", **LATER_EXTRACT)
            for n in range(20)
        ]
        write_raw_tables(inbox, {"raw_messages": revisions})

        def run_load():
            result_df = JOBS[job](spark, str(inbox), warehouse_dir, **options)
            assert len(result_df.filter("date_key = 20260315").collect()) == 21

        return measure_shuffle_rows(spark, run_load, tmp_path / f"log{size}")

    small_history_volume = measure_shuffle_volume(300)
    large_history_volume = measure_shuffle_volume(3000)
    assert 20 < large_history_volume <= 1.1 * small_history_volume


@pytest.mark.parametrize("job", UPDATE_CASES)
def test_single_row_update_writes_one_row_and_one_tombstone(
    spark, inbox, warehouse, job
):
    initial_job, table_path, revision = UPDATE_CASES[job]

    def count_physical_rows():
        files = Path(warehouse.folder, table_path).glob("data/**/*.parquet")
        return sum(pq.read_metadata(file).num_rows for file in files)

    row_count = JOBS[initial_job](
        spark, write_raw_tables(inbox, make_historical_tables(200)), warehouse.folder
    ).count()
    physical_rows_before = count_physical_rows()
    JOBS[job](spark, write_raw_tables(inbox, revision), warehouse.folder)
    assert count_physical_rows() - physical_rows_before == 2
    assert warehouse.table(*table_path.split("/")).read().count() == row_count
