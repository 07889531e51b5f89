"""Tests for fact table loads and repairs, including interrupted and repeated runs."""

from datetime import timedelta
from decimal import Decimal

from tests.comparing import assert_results_equal, collect_sorted_rows, run_spec_query
from tests.samples import (
    TICK,
    write_raw_tables,
    march,
    make_message,
    make_row,
    make_valid_tables,
)
from tests.stopping import stopped_before_publishing
from tutormart.analytics.costs import cost_by_model_version, message_prices
from tutormart.functions.keys import key_of
from tutormart.marts.star import Star
from tutormart.plans.fact_audit import fct_incremental_drift, fct_lookback_batch
from tutormart.plans.fact_load import (
    fct_backfill_runs,
    fct_messages_incremental,
    load_fact,
)
from tutormart.plans.fact_repair import (
    fct_late_message_merge,
    fct_late_owner_merge,
    fct_late_review_merge,
    fct_restate_prices,
)
from tutormart.plans.publish import fct_messages, models_snapshot
from tutormart.sources.raw import RawTables

CUTOFF = march(12, 12)


def make_price_change(price: str, day: int):
    changes = {"prompt_price_per_1k": Decimal(price), "updated_at": march(day)}
    return make_row("raw_models", "small", extracted_at=march(day, 18), **changes)


def test_message_is_priced_by_effective_model_version(spark, inbox, sound_dir):
    sent_at = {"early": march(1) - TICK, "old": march(10) - TICK, "new": march(10)}
    messages = [
        make_message(message_id, created_at=ts) for message_id, ts in sent_at.items()
    ]
    write_raw_tables(
        inbox, {"raw_models": [make_price_change("0.03", 10)], "raw_messages": messages}
    )
    fact_by_id = {r.message_id: r for r in fct_messages(spark, sound_dir).collect()}
    assert [
        (fact_by_id[message_id].model_id, fact_by_id[message_id].total_cost)
        for message_id in sent_at
    ] == [
        ("unknown_model", 0),
        ("small", 0.002),
        ("small", 0.004),
    ]


def test_snapshot_retains_prices_after_extracts_are_removed(
    spark, tmp_path, sound_dir, warehouse
):
    models_snapshot(spark, sound_dir, warehouse.folder)
    latest_tables = make_valid_tables() | {
        "raw_models": [make_price_change("0.03", 10)]
    }
    fact_df = fct_messages(
        spark, write_raw_tables(tmp_path / "later", latest_tables), warehouse.folder
    )
    assert collect_sorted_rows(fact_df.select("message_id", "total_cost")) == [
        ("m1", 0.004),
        ("m2", 0.002),
    ]


def test_daily_loads_miss_only_late_arrivals_outside_lookback(spark, inbox, sound_dir):
    messages, reviews = [], []
    for hours in range(0, 24 * 6, 5):
        sent_at = march(7) + timedelta(hours=hours)
        delay = timedelta(hours=hours * 7 % 60)
        messages.append(
            make_message(
                f"t{hours}", created_at=sent_at, extracted_at=sent_at + delay / 2
            )
        )
        messages.append(
            messages[-1] | {"prompt_tokens": 7, "extracted_at": sent_at + delay}
        )
        timestamps = {"created_at": sent_at, "extracted_at": sent_at + delay}
        reviews.append(
            make_row("raw_message_reviews", hours, message_id=f"t{hours}", **timestamps)
        )
    write_raw_tables(inbox, {"raw_messages": messages, "raw_message_reviews": reviews})
    write_raw_tables(
        inbox,
        {
            "raw_conversations": [
                make_row("raw_conversations", "c1", extracted_at=march(2))
            ]
        },
    )
    drift_df = fct_incremental_drift(spark, sound_dir)
    assert collect_sorted_rows(drift_df.select("message_id", "drift")) == [
        ("m2", "missing")
    ]


def test_interrupted_rebuild_preserves_existing_fact(
    spark, inbox, sound_dir, warehouse
):
    fct_messages(spark, sound_dir, warehouse.folder)
    write_raw_tables(inbox, {"raw_messages": [make_message("m3")]})
    with stopped_before_publishing("fct_messages"):
        fct_messages(spark, sound_dir, warehouse.folder)
    assert warehouse.fact_table().read().count() == 2


def test_lookback_cutoff_applies_to_latest_revision(spark, inbox, sound_dir, warehouse):
    fct_messages(spark, sound_dir, warehouse.folder)
    incoming_messages = [
        make_message("at_cutoff", created_at=CUTOFF),
        make_message("behind", created_at=CUTOFF - TICK),
        make_message("moved_behind", created_at=march(14), extracted_at=march(3)),
        make_message("moved_behind", created_at=march(2), extracted_at=march(4)),
        make_message("m2", created_at=None, extracted_at=march(16)),
    ]
    write_raw_tables(inbox, {"raw_messages": incoming_messages})
    preview_df = fct_lookback_batch(spark, sound_dir, warehouse.folder)
    assert collect_sorted_rows(preview_df) == [
        ("at_cutoff", 20260312, None, "insert", CUTOFF),
        ("m1", 20260315, 20260315, "unchanged", CUTOFF),
        ("m2", 20260316, 20260305, "update", CUTOFF),
    ]
    load_result = load_fact(warehouse.fact_table(), Star(RawTables(spark, sound_dir)))
    assert (load_result.cutoff, load_result.inserted, load_result.replaced) == (
        CUTOFF,
        1,
        2,
    )
    assert load_result.draft.partitions == {"20260312", "20260315", "20260316"}


def test_longer_lookback_reprocesses_older_partitions(
    spark, inbox, sound_dir, warehouse
):
    fct_messages(spark, sound_dir, warehouse.folder)
    write_raw_tables(inbox, {"raw_messages": [make_message("m3", created_at=march(4))]})
    fact_df = fct_messages_incremental(
        spark, sound_dir, warehouse.folder, runs=1, lookback=timedelta(days=14)
    )
    assert fact_df.count() == 3


def test_empty_fact_table_triggers_full_load(spark, empty_dir, sound_dir, warehouse):
    fct_messages(spark, empty_dir, warehouse.folder)
    assert (
        fct_messages_incremental(spark, sound_dir, warehouse.folder, runs=1).count()
        == 2
    )


def test_daily_loads_are_resumable_and_idempotent(spark, awkward_dir, warehouse):
    with stopped_before_publishing("fct_messages", after=1):
        fct_messages_incremental(spark, awkward_dir, warehouse.folder)
    expected = run_spec_query("fct_messages_incremental", awkward_dir)
    for _ in range(2):
        assert_results_equal(
            fct_messages_incremental(spark, awkward_dir, warehouse.folder), expected
        )


def test_backfill_resumes_after_interruption_between_fact_and_ledger_commits(
    spark, awkward_dir, warehouse
):
    with stopped_before_publishing("fct_backfill_runs", after=5):
        fct_backfill_runs(spark, awkward_dir, warehouse.folder)
    ledger_df = fct_backfill_runs(spark, awkward_dir, warehouse.folder)
    assert_results_equal(ledger_df, run_spec_query("fct_backfill_runs", awkward_dir))
    assert warehouse.fact_table().version == 6


def test_late_arrival_merges_resolve_drift(spark, inbox, sound_dir, warehouse):
    fct_messages(spark, sound_dir, warehouse.folder)
    late_review = make_row("raw_message_reviews", 2, message_id="m2", rating="dislike")
    outdated_review = make_row(
        "raw_message_reviews", 3, rating="dislike", created_at=march(2)
    )
    late_message = make_message("m3", created_at=march(3))
    write_raw_tables(inbox, {"raw_messages": [late_message]})
    write_raw_tables(inbox, {"raw_message_reviews": [late_review, outdated_review]})
    job_args = (spark, sound_dir, warehouse.folder)

    drift_df = fct_incremental_drift(*job_args).select(
        "message_id", "drift", "changed_columns"
    )
    assert collect_sorted_rows(drift_df) == [
        ("m2", "stale", "message_rating,message_review_category"),
        ("m3", "missing", None),
    ]
    expected_review_update = ("m2", 20260305, None, None, "dislike", "Speed")
    assert collect_sorted_rows(fct_late_review_merge(*job_args)) == [
        expected_review_update
    ]
    assert collect_sorted_rows(fct_late_message_merge(*job_args)) == [
        ("m3", 20260303, None, "insert")
    ]
    for job in (fct_late_review_merge, fct_late_message_merge, fct_incremental_drift):
        assert job(*job_args).isEmpty()


def test_late_conversation_backfills_user_key_on_existing_messages(
    spark, inbox, sound_dir, warehouse
):
    write_raw_tables(
        inbox,
        {
            "raw_messages": [
                make_message("m3", conversation_id="c2", created_at=march(3))
            ]
        },
    )
    job_args = (spark, sound_dir, warehouse.folder)
    fct_messages(*job_args)
    write_raw_tables(
        inbox, {"raw_conversations": [make_row("raw_conversations", "c2", user_id=7)]}
    )
    assert collect_sorted_rows(fct_late_owner_merge(*job_args)) == [
        ("m3", 20260303, None, key_of("7"))
    ]
    assert fct_incremental_drift(*job_args).isEmpty()


def test_restatement_updates_only_costs_of_mispriced_version(
    spark, inbox, sound_dir, warehouse
):
    write_raw_tables(
        inbox,
        {"raw_models": [make_price_change("30", 4), make_price_change("0.03", 6)]},
    )
    before_df = fct_messages(spark, sound_dir, warehouse.folder)
    restated_df = fct_restate_prices(spark, sound_dir, warehouse.folder)
    assert collect_sorted_rows(restated_df) == [
        ("m2", 20260305, "small", 3.001, 0.003, 0.001, 0.004)
    ]

    after_df = warehouse.fact_table().read()
    cost_columns = ("prompt_cost", "completion_cost", "total_cost")
    assert_results_equal(after_df.drop(*cost_columns), before_df.drop(*cost_columns))
    assert (
        collect_sorted_rows(after_df.select("total_cost")) == [(Decimal("0.004"),)] * 2
    )
    fct_restate_prices(spark, sound_dir, warehouse.folder)
    assert_results_equal(warehouse.fact_table().read(), after_df)


def test_later_loads_preserve_restated_costs(spark, inbox, sound_dir, warehouse):
    write_raw_tables(
        inbox,
        {"raw_models": [make_price_change("30", 4), make_price_change("0.03", 6)]},
    )
    job_args = (spark, sound_dir, warehouse.folder)
    fct_restate_prices(*job_args)
    write_raw_tables(inbox, {"raw_messages": [make_message("m3", created_at=march(5))]})
    assert collect_sorted_rows(fct_late_message_merge(*job_args)) == [
        ("m3", 20260305, None, "insert")
    ]
    fct_messages_incremental(*job_args, runs=1, lookback=timedelta(days=14))
    assert fct_incremental_drift(*job_args).isEmpty()
    prices_df = message_prices(spark, warehouse.folder).select(
        "prompt_price_per_1k", "total_cost"
    )
    assert collect_sorted_rows(prices_df) == [(Decimal("0.03"), 0.004)] * 3


def test_late_message_merge_delayed_ten_days_leaves_no_drift(
    spark, inbox, sound_dir, warehouse
):
    job_args = (spark, sound_dir, warehouse.folder)
    fct_messages(*job_args)
    late_messages = [
        make_message(f"t{day}", created_at=march(2), extracted_at=march(day))
        for day in (3, 16)
    ]
    backdated_price = make_price_change("0.03", 10) | {"extracted_at": march(17)}
    write_raw_tables(
        inbox, {"raw_messages": late_messages, "raw_models": [backdated_price]}
    )
    merged_df = fct_late_message_merge(*job_args, as_of=march(15) + timedelta(days=17))
    expected_inserts = [
        (message_id, 20260302, None, "insert") for message_id in ("t16", "t3")
    ]
    assert collect_sorted_rows(merged_df) == [
        ("m1", 20260315, 20260315, "update"),
        *expected_inserts,
    ]
    assert fct_incremental_drift(*job_args).isEmpty()


def test_incremental_load_after_rebuild_does_not_restore_stale_revision(
    spark, inbox, warehouse
):
    revisions = [
        make_message(
            "m1", prompt_tokens=1, created_at=march(13), extracted_at=march(13, 6)
        ),
        make_message(
            "m1", prompt_tokens=999, created_at=march(8), extracted_at=march(15, 6)
        ),
        make_message("m2", created_at=march(14)),
    ]
    job_args = (
        spark,
        write_raw_tables(inbox, {"raw_messages": revisions}),
        warehouse.folder,
    )
    fct_messages(*job_args)
    fact_df = fct_messages_incremental(*job_args).select("date_key", "prompt_tokens")
    assert collect_sorted_rows(fact_df) == [(20260308, 999), (20260314, 100)]


def test_rerun_with_longer_lookback_is_treated_as_new_run(
    spark, inbox, sound_dir, warehouse
):
    job_args = (spark, sound_dir, warehouse.folder)
    fct_messages_incremental(*job_args, runs=1)
    write_raw_tables(inbox, {"raw_messages": [make_message("m3", created_at=march(4))]})
    assert fct_messages_incremental(*job_args, runs=1).count() == 2
    assert fct_messages_incremental(*job_args, lookback=timedelta(days=14)).count() == 3


def test_incremental_load_ignores_history_extracted_after_run_time(
    spark, inbox, sound_dir, warehouse
):
    models = [make_row("raw_models", "large", extracted_at=march(16))]
    write_raw_tables(
        inbox,
        {"raw_models": models, "raw_messages": [make_message("m3", model_id="large")]},
    )
    models_snapshot(spark, sound_dir, warehouse.folder)
    fact_df = fct_messages_incremental(spark, sound_dir, warehouse.folder, runs=1)
    assert collect_sorted_rows(fact_df.select("model_id")) == [
        ("small",),
        ("small",),
        ("unknown_model",),
    ]


def test_new_model_is_published_before_dependent_fact_rows(
    spark, inbox, sound_dir, warehouse
):
    fct_messages(spark, sound_dir, warehouse.folder)
    models = [make_row("raw_models", model_id) for model_id in ("small", "large")]
    write_raw_tables(
        inbox,
        {"raw_models": models, "raw_messages": [make_message("m3", model_id="large")]},
    )
    fct_messages_incremental(spark, sound_dir, warehouse.folder)
    costs_df = cost_by_model_version(spark, warehouse.folder).filter("messages > 0")
    assert collect_sorted_rows(costs_df.select("model_id", "messages")) == [
        ("large", 1),
        ("small", 2),
    ]
