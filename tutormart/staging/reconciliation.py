"""Row count reconciliation between the raw and staging layers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tutormart.operators.frames import union_all
from tutormart.sources.raw import RawTables
from tutormart.staging import messages, models, reviews, users


def staging_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the raw, rejected, superseded, added and staged rows for each staging relation."""
    read_raw = RawTables(spark, input_dir).read
    subscriptions = read_raw("raw_user_subscriptions")
    catalog = read_raw("raw_models")
    message_reviews = read_raw("raw_message_reviews")
    app_reviews = read_raw("raw_app_reviews")
    row_counts = [
        _reconcile_row_counts(
            "stg_messages", read_raw("raw_messages"), messages.is_valid_message()
        ),
        _reconcile_row_counts(
            "stg_conversations",
            read_raw("raw_conversations"),
            F.col("id").isNotNull(),
            added=1,
        ),
        _reconcile_row_counts(
            "stg_plans", read_raw("raw_plans"), users.is_supported_plan(), added=1
        ),
        _reconcile_row_counts(
            "stg_models",
            catalog,
            F.lit(True),
            added=1,
            winners=models.stage_models(catalog),
        ),
        _reconcile_row_counts(
            "stg_users",
            subscriptions,
            users.is_valid_subscription(),
            added=1,
            winners=users.stage_users(subscriptions),
        ),
        _reconcile_row_counts(
            "stg_message_reviews",
            message_reviews,
            reviews.is_valid_message_review(),
            winners=reviews.stage_message_reviews(message_reviews),
        ),
        _reconcile_row_counts(
            "stg_app_reviews",
            app_reviews,
            reviews.is_valid_app_review(),
            winners=reviews.stage_app_reviews(app_reviews),
        ),
    ]
    return union_all(row_counts).selectExpr(
        "relation",
        "raw_rows",
        "raw_rows - valid_rows AS rejected",
        "valid_rows + added - staged_rows AS superseded",
        "added",
        "staged_rows",
    )


def _reconcile_row_counts(
    relation: str,
    raw_df: DataFrame,
    is_valid: Column,
    added: int = 0,
    winners: DataFrame | None = None,
) -> DataFrame:
    """Count one relation's rows. If staging deduplicates it, pass the result as ``winners``."""
    valid_flag = F.when(is_valid, 1).otherwise(0)
    flags_df = raw_df.select(
        F.lit(1).alias("raw"),
        valid_flag.alias("valid"),
        (valid_flag if winners is None else F.lit(0)).alias("staged"),
    )
    if winners is not None:
        flags_df = flags_df.unionByName(
            winners.selectExpr("0 AS raw", "0 AS valid", "1 AS staged")
        )
    return flags_df.selectExpr(
        f"'{relation}' AS relation",
        "coalesce(sum(raw), 0) AS raw_rows",
        "coalesce(sum(valid), 0) AS valid_rows",
        f"{added}L AS added",
        f"coalesce(sum(staged), 0) + {added if winners is None else 0} AS staged_rows",
    )
