"""Staging models for message reviews and app reviews."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tutormart import domain
from tutormart.functions.keys import surrogate_key
from tutormart.operators.latest import get_latest_per_key, nulls_greatest
from tutormart.sources.raw import RawTables

# Sort keys for selecting the latest review per message and the latest app review per user.
MESSAGE_REVIEW_ORDER = ("reviewed_at", *nulls_greatest("id"), "rating", "category")
APP_REVIEW_ORDER = ("reviewed_at", *nulls_greatest("id", "rating"))

_REVIEWED_AT = "coalesce(created_at, extracted_at) AS reviewed_at"


def is_valid_message_review() -> Column:
    """True for a raw review with a non-null message ID and an accepted rating and category."""
    return (
        F.col("message_id").isNotNull()
        & F.col("rating").isin(*domain.MESSAGE_RATINGS)
        & F.col("category").isin(*domain.REVIEW_CATEGORIES)
    )


def get_valid_message_reviews(raw_reviews: DataFrame) -> DataFrame:
    """Return all valid message reviews with their ``reviewed_at`` timestamp."""
    return raw_reviews.filter(is_valid_message_review()).selectExpr(
        "id", "message_id", "rating", "category", _REVIEWED_AT
    )


def stage_message_reviews(raw_reviews: DataFrame) -> DataFrame:
    """Return the latest valid review for each message."""
    latest_reviews = get_latest_per_key(
        get_valid_message_reviews(raw_reviews), ["message_id"], MESSAGE_REVIEW_ORDER
    )
    return latest_reviews.selectExpr(
        "id", "message_id", "rating", "category AS review_category"
    )


def is_valid_app_review() -> Column:
    """True for a raw app review whose rating is null or an accepted value."""
    return F.col("rating").isNull() | F.col("rating").isin(*domain.APP_RATINGS)


def get_valid_app_reviews(raw_reviews: DataFrame) -> DataFrame:
    """Return all valid app reviews with their ``reviewed_at`` timestamp."""
    return raw_reviews.filter(is_valid_app_review()).selectExpr(
        "user_id", "id", "rating", _REVIEWED_AT
    )


def stage_app_reviews(raw_reviews: DataFrame) -> DataFrame:
    """Return each user's latest app rating. Null user IDs all map to the unknown user."""
    return to_app_ratings(
        get_latest_per_key(
            get_valid_app_reviews(raw_reviews), ["user_id"], APP_REVIEW_ORDER
        )
    )


def to_app_ratings(latest_app_reviews: DataFrame) -> DataFrame:
    """Select each review's user surrogate key and rating, defaulting null ratings to neutral."""
    return latest_app_reviews.select(
        surrogate_key("user_id", unknown=domain.UNKNOWN_USER).alias("user_sk"),
        F.expr(f"coalesce(rating, {domain.NEUTRAL_APP_RATING}) AS latest_rating"),
    )


def stg_message_reviews(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read raw message reviews and return the latest valid review for each message."""
    return stage_message_reviews(
        RawTables(spark, input_dir).read("raw_message_reviews")
    )


def stg_app_reviews(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read raw app reviews and return each user's latest rating."""
    return stage_app_reviews(RawTables(spark, input_dir).read("raw_app_reviews"))
