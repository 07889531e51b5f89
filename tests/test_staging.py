"""Tests for the staging rules, using hand-written input rows."""

from tests.comparing import collect_sorted_rows
from tests.samples import write_raw_tables, make_df, march, make_message, make_row
from tutormart.functions.keys import UNKNOWN_USER_SK, key_of
from tutormart.staging.messages import rejected_messages, stg_messages
from tutormart.staging.models import stage_models
from tutormart.staging.reviews import stage_app_reviews, stage_message_reviews
from tutormart.staging.users import stage_users


def test_stages_valid_messages_and_quarantines_invalid_ones_unchanged(
    spark, inbox, warehouse
):
    rejected_by_reason = {
        "null_id": make_message(None, is_error=None),
        "null_is_error": make_message("m", is_error=None, prompt_tokens=0),
        "bad_prompt_tokens": make_message(
            "m", prompt_tokens=None, completion_tokens=-1
        ),
        "bad_completion_tokens": make_message("m", completion_tokens=-1),
        "error_with_answer": make_message("m", is_error=True, model_answer_text=""),
        "success_without_answer": make_message("m", model_answer_text=None),
    }
    valid_rows = [
        make_message("blank", model_answer_text="", completion_tokens=0),
        make_message("failed", is_error=True, model_answer_text=None),
    ]
    raw_dir = write_raw_tables(
        inbox, {"raw_messages": [*rejected_by_reason.values(), *valid_rows]}
    )
    rejected_messages(spark, raw_dir, warehouse.folder)
    quarantined_rows = (
        warehouse.table("quarantine", "rejected_messages").read().toArrow().to_pylist()
    )
    assert {row.pop("reason"): row for row in quarantined_rows} == rejected_by_reason
    assert collect_sorted_rows(stg_messages(spark, raw_dir).select("id")) == [
        ("blank",),
        ("failed",),
    ]


def test_newer_invalid_subscription_does_not_override_valid_one(spark):
    table = "raw_user_subscriptions"
    rows = [
        make_row(table, 1, plan_id="plan_basic"),
        make_row(
            table, 2, plan_id="plan_ultra", start_time=march(5), end_time=march(4)
        ),
        make_row(table, 3, user_id=2, plan_id=None),
        make_row(table, 4, user_id=2, plan_id="plan_ultra"),
    ]
    users = stage_users(make_df(spark, table, rows)).select("user_id", "newest_plan_id")
    assert dict(users.collect()) == {
        "1": "plan_basic",
        "2": "unknown_plan",
        "unknown_user": "unknown_plan",
    }


def test_null_app_rating_defaults_to_neutral_instead_of_previous_rating(spark):
    table = "raw_app_reviews"
    rows = [
        make_row(table, 1, rating=5, created_at=march(1)),
        make_row(table, 2, rating=None, created_at=march(2)),
        make_row(table, 3, rating=9, created_at=march(3)),
        make_row(table, 4, user_id=None, rating=2),
        make_row(table, 5, user_id=None, rating=1),
    ]
    ratings = dict(stage_app_reviews(make_df(spark, table, rows)).collect())
    assert ratings == {key_of("1"): 3, UNKNOWN_USER_SK: 1}


def test_review_with_null_created_at_falls_back_to_extracted_at(spark):
    table = "raw_message_reviews"
    rows = [
        make_row(table, 3),
        make_row(table, 2, rating="1_star", created_at=None),
        make_row(table, 1, rating="Like", created_at=march(20)),
    ]
    staged_df = stage_message_reviews(make_df(spark, table, rows))
    assert collect_sorted_rows(staged_df) == [(2, "m1", "1_star", "Speed")]


def test_models_get_defaults_and_surrogate_key_per_version(spark):
    minimal_row = {"id": "bare", "extracted_at": march(15, 18)}
    catalog = make_df(
        spark,
        "raw_models",
        [minimal_row, make_row("raw_models", "old", extracted_at=march(2))],
    )
    staged_model, unknown_model = collect_sorted_rows(stage_models(catalog))
    expected_key = key_of("bare - 2026-03-15 18:00:00.000000")
    assert staged_model == (
        "bare",
        expected_key,
        "bare",
        False,
        march(15, 18),
        0,
        0,
        march(15, 18),
    )
    assert unknown_model[:3] == (
        "unknown_model",
        key_of("unknown_model"),
        "unknown_provider",
    )
