"""Feedback reports: message ratings, model error rates and app ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tutormart.analytics.measures import message_count, filter_to_calendar
from tutormart.domain import UNKNOWN_PLAN_TYPE
from tutormart.functions.predicates import known_user
from tutormart.functions.times import period_start
from tutormart.marts.fact import REVIEW_COLUMNS
from tutormart.marts.star import Star


def count_ratings_by_model(fact: DataFrame) -> DataFrame:
    """Count reviewed messages by rating for each model and review category."""
    return (
        fact.filter("message_rating IS NOT NULL")
        .groupBy("model_id", F.expr("message_review_category AS review_category"))
        .agg(
            F.expr("count(*) AS reviews"),
            F.expr("count_if(message_rating = 'like') AS likes"),
            F.expr("count_if(message_rating = 'dislike') AS dislikes"),
            F.expr("count_if(message_rating = '1_star') AS one_stars"),
            F.expr("count_if(message_rating = '5_star') AS five_stars"),
        )
        .withColumn("positive_share", F.expr("(likes + five_stars) / reviews"))
    )


def compute_weekly_error_rates(fact: DataFrame) -> DataFrame:
    """Compute each model's weekly error count, rate, cost and rank (highest error rate first)."""
    error_rank = "rank() OVER (PARTITION BY week_start_date ORDER BY error_rate DESC)"
    return (
        filter_to_calendar(fact)
        .groupBy(period_start("date_day", "week").alias("week_start_date"), "model_id")
        .agg(
            message_count(),
            F.expr("count_if(is_error) AS errors"),
            F.expr("count_if(is_error) / count(*) AS error_rate"),
            F.expr("CAST(sum(if(is_error, total_cost, 0)) AS DOUBLE) AS error_cost"),
        )
        .withColumn("error_rank", F.expr(error_rank))
    )


def summarize_app_ratings_by_tier(dim_users: DataFrame) -> DataFrame:
    """Summarize known users' latest app ratings by plan tier."""
    return (
        dim_users.filter(known_user())
        .groupBy(
            F.expr(f"coalesce(newest_plan_type, '{UNKNOWN_PLAN_TYPE}') AS plan_type")
        )
        .agg(
            F.expr("count(*) AS users"),
            F.expr("count(latest_rating) AS rated_users"),
            F.expr("count_if(latest_rating <= 2) AS low_ratings"),
            F.expr("count_if(latest_rating >= 4) AS high_ratings"),
            F.expr("avg(latest_rating) AS mean_rating"),
        )
    )


def feedback_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report message feedback by model, category and rating."""
    return count_ratings_by_model(
        Star.open(spark, data_dir).fact("model_id", *REVIEW_COLUMNS)
    )


def model_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's weekly error rate and the cost of failed responses."""
    columns = ("date_key", "created_at", "model_id", "is_error", "total_cost")
    return compute_weekly_error_rates(Star.open(spark, data_dir).fact(*columns))


def app_ratings_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report app ratings by plan tier."""
    return summarize_app_ratings_by_tier(Star.open(spark, data_dir).dim_users)
