"""Tests for shuffle volume in jobs that process the full fact table. All messages are synthetic."""

import pytest

from tests.comparing import assert_results_equal, collect_sorted_rows, run_spec_query
from tests.measuring import measure_shuffle_rows
from tests.samples import write_raw_tables, march, make_message, make_row
from tutormart.plans.fact_audit import fct_incremental_drift
from tutormart.plans.publish import fct_messages
from tutormart.streaming.marts import stream_fct_messages

NUM_MESSAGES = 3000


@pytest.fixture
def busy_dir(inbox, sound_dir, as_if_large) -> str:
    """Write conversations with 100 messages each, omitting ``c0`` from ``raw_conversations``."""
    messages = [
        make_message(f"n{n}", conversation_id=f"c{n % 30}") for n in range(NUM_MESSAGES)
    ]
    conversations = [make_row("raw_conversations", f"c{n}") for n in range(2, 30)]
    return write_raw_tables(
        inbox, {"raw_messages": messages, "raw_conversations": conversations}
    )


def test_drift_detection_shuffles_each_side_once(
    spark, inbox, busy_dir, warehouse, tmp_path
):
    fct_messages(spark, busy_dir, warehouse.folder)
    overrides = {"extracted_at": march(16)}
    conversations = [
        make_row("raw_conversations", key, user_id=2, **overrides)
        for key in ("c0", "c2")
    ]
    messages = [
        make_message("n3", conversation_id="c2", **overrides),
        make_message("new", **overrides),
    ]
    write_raw_tables(
        inbox, {"raw_conversations": conversations, "raw_messages": messages}
    )
    expected = [
        (f"n{n}", "stale", "user_sk") for n in range(NUM_MESSAGES) if n % 30 in (0, 2)
    ]
    expected += [("n3", "stale", "conversation_sk,user_sk"), ("new", "missing", None)]

    def verify_drift():
        drift_df = fct_incremental_drift(spark, busy_dir, warehouse.folder)
        assert collect_sorted_rows(
            drift_df.select("message_id", "drift", "changed_columns")
        ) == sorted(expected)

    assert (
        measure_shuffle_rows(spark, verify_drift, tmp_path / "log") < 3 * NUM_MESSAGES
    )


def test_micro_batch_is_deduplicated_only_once(spark, busy_dir, tmp_path):
    def load_and_verify():
        assert_results_equal(
            stream_fct_messages(spark, busy_dir),
            run_spec_query("stream_fct_messages", busy_dir),
        )

    # Allow one shuffle each by message, conversation and day, plus one for the key filter.
    assert (
        measure_shuffle_rows(spark, load_and_verify, tmp_path / "log")
        < 4.5 * NUM_MESSAGES
    )
