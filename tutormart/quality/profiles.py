"""Source data profiling, used to tune check thresholds and the lookback window."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tutormart.functions.keys import (
    UNKNOWN_CONVERSATION_SK,
    UNKNOWN_MODEL_SK,
    UNKNOWN_USER_SK,
)
from tutormart.marts.star import Star
from tutormart.operators.frames import union_all
from tutormart.operators.latest import get_latest_per_key
from tutormart.operators.lookup import find_hot_keys, lookup_join
from tutormart.sources.schemas import EVENT_TABLES, RAW_TABLES
from tutormart.storage.scratch import materialize
from tutormart.storage.warehouse import LOAD_DATE, with_load_date

# Longer arrival lags are capped at this value in the report.
MAX_LAG_DAYS = 30


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile each column in one scan: null count, plus blank count and max length for strings."""
    profile_exprs = []
    for field in df.schema:
        name = field.name
        blank_count_expr = "CAST(NULL AS BIGINT)"
        max_length_expr = "CAST(NULL AS INT)"
        if isinstance(field.dataType, StringType):
            blank_count_expr = rf"count_if(trim(LEADING ' \t\r\n' FROM {name}) = '')"
            max_length_expr = f"max(length({name}))"
        profile_exprs.append(
            f"struct('{name}' AS column_name, count_if({name} IS NULL) AS null_rows,"
            f" {blank_count_expr} AS blank_rows, {max_length_expr} AS max_length)"
        )
    return (
        df.selectExpr(
            "count(*) AS row_count", f"array({', '.join(profile_exprs)}) AS profiles"
        )
        .selectExpr("row_count", "inline(profiles)")
        .selectExpr(
            "column_name",
            "row_count",
            "null_rows",
            "try_divide(null_rows, row_count) AS null_share",
            "blank_rows",
            "max_length",
        )
    )


def compute_arrival_lags(
    staged_messages: DataFrame, raw_reviews: DataFrame
) -> DataFrame:
    """Count messages and reviews by arrival lag, in whole days since the message was sent."""
    messages = materialize(
        get_latest_per_key(
            staged_messages, ["id"], ["extracted_at"], arrived_at=F.min("extracted_at")
        ).selectExpr("id AS message_id", "created_at AS sent_at", "arrived_at")
    )
    reviews = lookup_join(
        raw_reviews.distinct().selectExpr(
            "id", "message_id", "extracted_at AS arrived_at"
        ),
        messages.drop("arrived_at"),
        "message_id",
        spread_by="id, arrived_at",
        hot=find_hot_keys(raw_reviews, "message_id"),
    ).filter("sent_at IS NOT NULL")
    days_expr = "(arrived_at - sent_at) div INTERVAL '1' DAY"
    lag_expr = (
        f"CAST(least(greatest({days_expr}, 0), {MAX_LAG_DAYS}) AS INT) AS lag_days"
    )
    cumulative_share_expr = (
        "sum(arrivals) OVER (PARTITION BY kind ORDER BY lag_days)"
        " / sum(arrivals) OVER (PARTITION BY kind)"
    )
    return (
        messages.selectExpr("'message' AS kind", lag_expr)
        .union(reviews.selectExpr("'review' AS kind", lag_expr))
        .groupBy("kind", "lag_days")
        .agg(F.expr("count(*) AS arrivals"))
        .withColumn("cumulative_share", F.expr(cumulative_share_expr))
    )


def count_unknown_members(fact: DataFrame) -> DataFrame:
    """Count messages per day that reference each unknown member or have a null user key."""
    return fact.groupBy("date_key").agg(
        F.expr("count(*) AS messages"),
        F.expr(
            f"count_if(conversation_sk = '{UNKNOWN_CONVERSATION_SK}') AS unknown_conversation"
        ),
        F.expr(f"count_if(user_sk = '{UNKNOWN_USER_SK}') AS unknown_user"),
        F.expr(f"count_if(model_sk = '{UNKNOWN_MODEL_SK}') AS unknown_model"),
        F.expr("count_if(user_sk IS NULL) AS missing_conversation"),
    )


def source_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily row counts per raw table, to detect stalled sources and volume spikes."""
    star = Star.open(spark, data_dir)
    arrivals = union_all(
        star[name].selectExpr(f"'{name}' AS source_name", "extracted_at")
        for name in RAW_TABLES
    )
    return (
        with_load_date(arrivals)
        .groupBy("source_name", LOAD_DATE)
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("max(extracted_at) AS last_extracted_at"),
        )
    )


def dq_unknown_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fact rows that fall back to an unknown member, which relationship checks miss."""
    fact = Star.open(spark, data_dir).fact(
        "date_key", "conversation_sk", "user_sk", "model_sk"
    )
    return count_unknown_members(fact)


def dq_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null counts, blank counts and max lengths for every column of the event tables."""
    star = Star.open(spark, data_dir)
    return union_all(
        profile_columns(star[name]).selectExpr(f"'{name}' AS source_name", "*")
        for name in EVENT_TABLES
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of messages and reviews that each lookback window length would capture."""
    star = Star.open(spark, data_dir)
    return compute_arrival_lags(star.stg_messages, star["raw_message_reviews"])
