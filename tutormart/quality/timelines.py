"""Temporal consistency audits for the model catalog, its version history and subscriptions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tutormart.functions.predicates import is_price_out_of_range
from tutormart.functions.times import seconds_between
from tutormart.marts.star import Star
from tutormart.operators.ordered import Timeline
from tutormart.staging.users import with_start_at


def find_catalog_issues(raw_models: DataFrame) -> DataFrame:
    """Return one row for each issue found in each catalog row.

    Each model has one row per extract, so the window partitions are not skewed.
    """
    attributes = (
        "struct(provider, is_active, prompt_price_per_1k, completion_price_per_1k)"
    )
    window = "OVER (PARTITION BY id ORDER BY extracted_at)"
    issue_conditions = {
        "price_range": is_price_out_of_range(),
        "price_missing": F.expr(
            "prompt_price_per_1k IS NULL OR completion_price_per_1k IS NULL"
        ),
        "time_fallback": F.expr("updated_at IS NULL OR updated_at = extracted_at"),
        "time_went_back": F.expr(f"updated_at < lag(updated_at) {window}"),
        "silent_change": F.expr(
            f"updated_at = lag(updated_at) {window} AND {attributes} <> lag({attributes}) {window}"
        ),
    }
    return (
        raw_models.withColumns(issue_conditions)
        .unpivot(["id", "extracted_at"], list(issue_conditions), "issue", "applies")
        .filter("applies")
        .drop("applies")
    )


def audit_version_history(dim_models: DataFrame) -> DataFrame:
    """Count each model's versions, validity gaps, overlaps and duplicate surrogate keys."""
    previous_valid_to = "lag(valid_to) OVER (PARTITION BY model_id ORDER BY version_no)"
    return (
        dim_models.withColumn("pause", seconds_between(previous_valid_to, "valid_from"))
        .groupBy("model_id")
        .agg(
            F.expr("count(*) AS versions"),
            F.expr("count_if(pause > 0) AS gap_count"),
            F.expr("CAST(sum(greatest(pause, 0)) AS DOUBLE) / 3600 AS gap_hours"),
            F.expr("count_if(pause < 0) AS overlap_count"),
            F.expr("count(*) - count(DISTINCT model_sk) AS repeated_keys"),
            F.expr("bool_or(is_current) AS is_listed"),
        )
    )


def find_subscription_issues(raw_subscriptions: DataFrame) -> DataFrame:
    """Return subscriptions that are reversed, overlap the user's earlier ones or follow a gap."""
    # Sort key for the interval end: open-ended intervals rank above any timestamp, and reversed
    # intervals (end before start) are null so that the running max ignores them.
    interval_end = (
        "if(end_time < start_at, NULL, struct(end_time IS NULL AS is_open, end_time))"
    )
    subscriptions = with_start_at(
        raw_subscriptions.filter("user_id IS NOT NULL")
    ).selectExpr("id", "user_id", "start_at", f"{interval_end} AS reach")
    return (
        Timeline(["user_id"], "start_at", tie_break=["id"])
        .with_max_before(subscriptions, "covered", "reach")
        .selectExpr(
            "id",
            "user_id",
            "start_at",
            "if(reach IS NULL, NULL, covered.end_time) AS covered_until",
            """CASE WHEN reach IS NULL THEN 'reversed'
                    WHEN covered.is_open OR covered.end_time > start_at THEN 'overlap'
                    WHEN covered.end_time < start_at THEN 'gap' END AS issue""",
        )
        .filter("issue IS NOT NULL")
    )


def dq_model_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return issues in any catalog extract that would corrupt or be missed by the price history."""
    return find_catalog_issues(Star.open(spark, data_dir)["raw_models"])


def models_history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit whether each model's version history is safe for point-in-time joins."""
    return audit_version_history(Star.open(spark, data_dir).dim_models)


def dq_subscription_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return subscriptions that end before they start, overlap earlier ones or follow a gap."""
    return find_subscription_issues(
        Star.open(spark, data_dir)["raw_user_subscriptions"]
    )
