"""Diagnostics for failed checks: duplicate keys, orphan foreign keys and unaccepted values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tutormart import domain
from tutormart.marts.star import Star
from tutormart.operators.frames import union_all
from tutormart.quality.checks import AcceptedValues, Relationship
from tutormart.quality.evaluation import find_failing_values
from tutormart.quality.report import get_checked_relations
from tutormart.quality.suites import KEY_LIMITS, mart_checks, staging_checks

RAW_ACCEPTED_VALUES_CHECKS = (
    AcceptedValues("raw_plans", "id", domain.PLAN_IDS),
    AcceptedValues("raw_plans", "plan_type", domain.PLAN_TYPES),
    AcceptedValues("raw_user_subscriptions", "plan_id", domain.PLAN_IDS),
    AcceptedValues("raw_app_reviews", "rating", domain.APP_RATINGS),
    AcceptedValues("raw_message_reviews", "rating", domain.MESSAGE_RATINGS),
    AcceptedValues("raw_message_reviews", "category", domain.REVIEW_CATEGORIES),
)


def find_duplicate_keys(raw_df: DataFrame) -> DataFrame:
    """Return each duplicate ``id`` with its row count, variant count and extraction time range.

    String columns are compared through one SHA-256 digest per row, which keeps them out of the
    shuffle. Each string is length-prefixed so that different values never produce the same hash
    input.
    """
    compared_dtypes = {
        name: dtype
        for name, dtype in raw_df.dtypes
        if name not in ("id", "extracted_at")
    }
    group_columns = [
        name for name, dtype in compared_dtypes.items() if dtype != "string"
    ]
    string_exprs = [
        f"string(coalesce(octet_length({c}), -1)), {c}"
        for c in compared_dtypes
        if c not in group_columns
    ]
    if string_exprs:
        group_columns.append(
            F.expr(f"unhex(sha2(concat_ws(':', {', '.join(string_exprs)}), 256))")
        )
    return (
        raw_df.filter("id IS NOT NULL")
        .groupBy("id", *group_columns)
        .agg(
            F.expr("count(*) AS copies"),
            F.expr("min(extracted_at) AS first_extracted_at"),
            F.expr("max(extracted_at) AS last_extracted_at"),
        )
        .groupBy("id")
        .agg(
            F.expr("sum(copies) AS copies"),
            F.expr("count(*) AS variants"),
            F.expr("min(first_extracted_at) AS first_extracted_at"),
            F.expr("max(last_extracted_at) AS last_extracted_at"),
        )
        .filter("copies > 1")
    )


def dq_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys in the event tables.

    A single variant indicates a redelivery; multiple variants indicate updates.
    """
    star = Star.open(spark, data_dir)
    return union_all(
        find_duplicate_keys(star[name])
        .withColumn("id", F.expr("CAST(id AS STRING)"))
        .selectExpr(f"'{name}' AS source_name", "*")
        for name in KEY_LIMITS
    )


def dq_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the orphan foreign keys that fail the staging and mart relationship checks."""
    checks = [
        c for c in (*staging_checks(), *mart_checks()) if isinstance(c, Relationship)
    ]
    orphans = find_failing_values(
        get_checked_relations(Star.open(spark, data_dir), checks), checks
    )
    return orphans.selectExpr(
        "relation", "column_name", "value AS orphan_value", "row_count"
    )


def dq_unaccepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report raw plans, ratings and categories outside the accepted values, with row counts."""
    relations = get_checked_relations(
        Star.open(spark, data_dir), RAW_ACCEPTED_VALUES_CHECKS
    )
    return find_failing_values(relations, RAW_ACCEPTED_VALUES_CHECKS).selectExpr(
        "relation AS source_name", "column_name", "value AS bad_value", "row_count"
    )
