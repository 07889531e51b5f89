"""Data quality checks for the warehouse, grouped into four suites.

Entity and derived tables allow no failures: one invalid entity affects many users, and one invalid
derived row indicates a transformation bug. Raw event tables tolerate a small number of failures.
"""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import functions as F

from tutormart import domain
from tutormart.functions.predicates import (
    is_outside_tolerance,
    is_price_out_of_range,
    is_recently_extracted,
)
from tutormart.quality.checks import (
    WHOLE_ROW,
    AcceptedValues,
    Check,
    EqualRowCount,
    QueryCheck,
    Relationship,
    keys,
    non_negative,
    not_null,
    rule,
)
from tutormart.quality.rules import (
    has_invalid_token_counts,
    messages_before_conversation,
    uses_fallback_time,
)
from tutormart.quality.status import NO_TOLERANCE, FailureThresholds
from tutormart.sources.schemas import RAW_TABLES

SUITES = ("source", "staging", "marts", "rules")

# Warning and error thresholds for the checks that tolerate failures.
KEY_LIMITS = {
    "raw_conversations": FailureThresholds(1, 25),
    "raw_messages": FailureThresholds(10, 100),
    "raw_message_reviews": FailureThresholds(1, 100),
    "raw_app_reviews": FailureThresholds(1, 100),
}
TIME_FALLBACK_LIMITS = {
    "stg_conversations": FailureThresholds(5, 50),
    "stg_messages": FailureThresholds(10, 100),
    "stg_models": FailureThresholds(1, 2),
    "stg_users": FailureThresholds(10, 100),
}
TOKEN_LIMITS = FailureThresholds(5, 10)
BEFORE_CONVERSATION_LIMITS = FailureThresholds(5, 50)
PLAN_RANGE_LIMITS = FailureThresholds(1, 5)

# Columns reported for rows whose business time fell back to the extraction time.
TIME_FALLBACK_COLUMNS = {
    "stg_conversations": ("id AS conversation_id", "extracted_at"),
    "stg_messages": ("id AS message_id", "extracted_at"),
    "stg_models": ("id AS model_id", "extracted_at"),
    "stg_users": ("user_id", "start_of_newest_plan", "extracted_at"),
}


def source_checks() -> list[Check]:
    """Return the primary key checks for the raw tables."""
    checks = [AcceptedValues("raw_plans", "id", domain.PLAN_IDS)]
    for table in RAW_TABLES:
        checks += keys(table, "id", limits=KEY_LIMITS.get(table, NO_TOLERANCE))
    return _assign_suite("source", *checks)


def staging_checks() -> list[Check]:
    """Return the key, not-null, accepted-value and referential integrity checks for staging."""
    plan_ids = (*domain.PLAN_IDS, domain.UNKNOWN_PLAN)
    return _assign_suite(
        "staging",
        *keys("stg_plans", "id"),
        *not_null("stg_plans", "plan_type"),
        AcceptedValues("stg_plans", "id", plan_ids),
        AcceptedValues(
            "stg_plans", "plan_type", (*domain.PLAN_TYPES, domain.UNKNOWN_PLAN_TYPE)
        ),
        *keys("stg_users", "user_id", "user_sk"),
        *not_null("stg_users", "newest_plan_id", "start_of_newest_plan"),
        AcceptedValues("stg_users", "newest_plan_id", plan_ids),
        Relationship("stg_users", "newest_plan_id", "stg_plans", "id"),
        *keys("stg_models", "id", "model_sk"),
        *not_null("stg_models", "provider", "is_active", "updated_at"),
        *not_null("stg_models", "prompt_price_per_1k", "completion_price_per_1k"),
        *keys("stg_conversations", "id", "conversation_sk"),
        *not_null("stg_conversations", "user_sk", "created_at"),
        Relationship("stg_conversations", "user_sk", "stg_users", "user_sk"),
        *keys("stg_messages", "id"),
        *not_null(
            "stg_messages", "conversation_sk", "model_id", "is_error", "created_at"
        ),
        *not_null("stg_messages", "prompt_tokens", "completion_tokens"),
        Relationship(
            "stg_messages", "conversation_sk", "stg_conversations", "conversation_sk"
        ),
        Relationship("stg_messages", "model_id", "stg_models", "id"),
        *keys("stg_message_reviews", "id", "message_id"),
        *not_null("stg_message_reviews", "rating", "review_category"),
        AcceptedValues("stg_message_reviews", "rating", domain.MESSAGE_RATINGS),
        AcceptedValues(
            "stg_message_reviews", "review_category", domain.REVIEW_CATEGORIES
        ),
        Relationship("stg_message_reviews", "message_id", "stg_messages", "id"),
        *keys("stg_app_reviews", "user_sk"),
        *not_null("stg_app_reviews", "latest_rating"),
        AcceptedValues("stg_app_reviews", "latest_rating", domain.APP_RATINGS),
        Relationship("stg_app_reviews", "user_sk", "stg_users", "user_sk"),
    )


def mart_checks() -> list[Check]:
    """Return the key, referential integrity and row count checks for the marts."""
    return _assign_suite(
        "marts",
        *keys("dim_date", "date_key"),
        *keys("dim_users", "user_sk", "user_id"),
        EqualRowCount("dim_users", WHOLE_ROW, "stg_users"),
        *keys("dim_models", "model_sk"),
        *not_null("dim_models", "model_id"),
        *keys("fct_messages", "message_id"),
        *not_null("fct_messages", "date_key", "conversation_sk", "user_sk", "model_sk"),
        *not_null("fct_messages", "total_tokens", "total_cost", "created_at"),
        *non_negative("fct_messages", "total_tokens", "total_cost"),
        Relationship("fct_messages", "date_key", "dim_date", "date_key"),
        Relationship(
            "fct_messages", "conversation_sk", "stg_conversations", "conversation_sk"
        ),
        Relationship("fct_messages", "user_sk", "dim_users", "user_sk"),
        Relationship("fct_messages", "model_sk", "dim_models", "model_sk"),
        EqualRowCount("fct_messages", WHOLE_ROW, "stg_messages"),
    )


def business_rules(as_of: datetime) -> list[Check]:
    """Return the sum, time order and range checks. Most cover only the day before ``as_of``."""
    is_recent = is_recently_extracted(as_of)
    is_invalid_unknown_model = f"id = '{domain.UNKNOWN_MODEL}' AND (is_active OR provider <> '{domain.UNKNOWN_PROVIDER}')"
    has_invalid_plan_range = F.expr("start_of_newest_plan > end_of_newest_plan")
    return _assign_suite(
        "rules",
        rule(
            "raw_messages",
            "token_bounds",
            is_recent & has_invalid_token_counts(),
            TOKEN_LIMITS,
            shown=("id", "prompt_tokens", "completion_tokens", "extracted_at"),
        ),
        *[
            rule(
                relation,
                "time_fallback",
                is_recent & uses_fallback_time(relation),
                thresholds,
                shown=TIME_FALLBACK_COLUMNS[relation],
            )
            for relation, thresholds in TIME_FALLBACK_LIMITS.items()
        ],
        rule(
            "stg_users",
            "plan_range",
            is_recent & has_invalid_plan_range,
            PLAN_RANGE_LIMITS,
            shown=("user_id", "start_of_newest_plan", "end_of_newest_plan"),
        ),
        rule(
            "stg_models",
            "price_range",
            is_recent & is_price_out_of_range(),
            shown=("id", "prompt_price_per_1k", "completion_price_per_1k"),
        ),
        rule(
            "stg_models",
            "sentinel",
            is_invalid_unknown_model,
            shown=("id", "extracted_at"),
        ),
        QueryCheck(
            "stg_messages",
            WHOLE_ROW,
            messages_before_conversation,
            others=["stg_conversations"],
            name="before_conversation",
            limits=BEFORE_CONVERSATION_LIMITS,
            shown=("message_id", "created_at", "extracted_at"),
        ),
        _sum_rule("cost_sum", "total_cost", "prompt_cost + completion_cost", "0.00001"),
        _sum_rule(
            "token_sum",
            "total_tokens",
            "BIGINT(prompt_tokens) + completion_tokens",
            "1",
        ),
    )


def all_checks(as_of: datetime) -> list[Check]:
    """Return the checks from all four suites."""
    return [*source_checks(), *staging_checks(), *mart_checks(), *business_rules(as_of)]


def _sum_rule(name: str, total_column: str, sum_expr: str, tolerance: str) -> Check:
    report_columns = (
        "message_id",
        total_column,
        f"{sum_expr} AS calculated_{total_column}",
    )
    return rule(
        "fct_messages",
        name,
        is_outside_tolerance(total_column, sum_expr, tolerance),
        shown=report_columns,
    )


def _assign_suite(name: str, *checks: Check) -> list[Check]:
    return [replace(check, suite=name) for check in checks]
