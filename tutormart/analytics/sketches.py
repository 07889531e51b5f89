"""Approximate metrics from bounded-size sketches, avoiding the shuffle cost of exact results."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tutormart.analytics.measures import message_count, filter_to_calendar, sum_columns
from tutormart.functions.predicates import known_user
from tutormart.functions.times import period_start
from tutormart.marts.star import Star
from tutormart.operators.frequent import find_frequent_values
from tutormart.storage.warehouse import Warehouse

# 2 ** 14 registers: about 8 KB per sketch, with a standard error of 0.8%.
USER_SKETCH_LG_K = 14

# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000

# Reporting threshold and count error bound for conversations, as fractions of all raw messages.
HEAVY_HITTER_SHARE = 0.001
HEAVY_HITTER_ERROR = 0.0005


def build_daily_user_sketches(fact: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of known users and count their messages, per day and model."""
    return (
        filter_to_calendar(fact)
        .filter(known_user())
        .groupBy("date_day", "model_id")
        .agg(
            message_count(),
            F.hll_sketch_agg("user_sk", USER_SKETCH_LG_K).alias("user_sketch"),
        )
    )


def estimate_distinct_users(sketches: DataFrame, *group_columns: str) -> DataFrame:
    """Merge daily sketches to estimate distinct users per group, by model and overall (``*``)."""
    return (
        sketches.groupingSets(
            [(*group_columns, "model_id"), group_columns], *group_columns, "model_id"
        )
        .agg(
            *sum_columns("messages"),
            F.hll_sketch_estimate(F.hll_union_agg("user_sketch")).alias("users"),
        )
        .selectExpr(
            *group_columns,
            "if(model_id IS NULL, 'all', 'model') AS scope",
            "coalesce(model_id, '*') AS model_id",
            "messages",
            "users",
        )
    )


def estimate_distinct_users_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate distinct users over an inclusive date range using only the stored sketches."""
    return estimate_distinct_users(
        sketches.filter(F.col("date_day").between(start_date, end_date))
    )


def estimate_token_percentiles(fact: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 token counts of successful messages for each model."""
    percentiles = F.percentile_approx(
        "total_tokens", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY
    )
    return (
        fact.filter("NOT is_error")
        .groupBy("model_id")
        .agg(message_count(), percentiles.alias("sizes"))
        .selectExpr(
            "model_id",
            "messages",
            "sizes[0] AS p50",
            "sizes[1] AS p90",
            "sizes[2] AS p99",
        )
    )


def approx_active_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the daily user sketches and estimate monthly active users from them."""
    fact = Star.open(spark, data_dir).fact(
        "date_key", "created_at", "model_id", "user_sk"
    )
    table = Warehouse(spark, output_dir).table("marts", "daily_user_sketches")
    stored_sketches = table.overwrite(build_daily_user_sketches(fact)).publish().read()
    sketches_with_month = stored_sketches.withColumn(
        "month_start", period_start("date_day", "month")
    )
    return estimate_distinct_users(sketches_with_month, "month_start")


def approx_token_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate tokens-per-message percentiles by model, for setting token allowances."""
    fact = Star.open(spark, data_dir).fact("model_id", "is_error", "total_tokens")
    return estimate_token_percentiles(fact)


def approx_heavy_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report heavy-hitter conversations in the raw messages, a sign of shared accounts and skew."""
    raw_messages = Star.open(spark, data_dir)["raw_messages"]
    return find_frequent_values(
        raw_messages, "conversation_id", HEAVY_HITTER_SHARE, HEAVY_HITTER_ERROR
    )
