"""Usage and cost reports by time period and message modality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tutormart.analytics.measures import (
    distinct_user_count,
    message_count,
    filter_to_calendar,
    sum_columns,
)
from tutormart.functions.money import cast_costs_to_double
from tutormart.functions.times import period_start
from tutormart.marts.fact import CONTENT_FLAGS
from tutormart.marts.star import Star
from tutormart.operators.calendar import get_date_range, build_date_spine
from tutormart.storage.scratch import materialize

GRAINS = ("week", "month", "quarter", "year")


def aggregate_daily_usage(fact: DataFrame) -> DataFrame:
    """Aggregate daily usage, with rolling 7-day tokens and month-to-date cost.

    The result covers every date from the first message to the last, including inactive days.
    """
    daily_totals = materialize(
        filter_to_calendar(fact)
        .groupBy("date_day")
        .agg(
            message_count(),
            F.expr("count_if(is_error) AS errors"),
            *sum_columns("total_tokens", "total_cost"),
        )
    )
    rolling_7d_tokens = (
        daily_totals.selectExpr(
            "explode(sequence(date_day, date_day + 6)) AS date_day", "total_tokens"
        )
        .groupBy("date_day")
        .agg(F.expr("sum(total_tokens) AS tokens_7d"))
    )
    month_to_date_cost = (
        "sum(total_cost) OVER (PARTITION BY trunc(date_day, 'month') ORDER BY date_day)"
    )
    return cast_costs_to_double(
        build_date_spine(fact.sparkSession, *get_date_range(daily_totals))
        .join(daily_totals, "date_day", "left")
        .join(rolling_7d_tokens, "date_day", "left")
        .fillna(0)
        .withColumn("cost_month_to_date", F.expr(month_to_date_cost).cast("double"))
    )


def aggregate_usage_by_period(fact: DataFrame) -> DataFrame:
    """Aggregate usage and distinct users by week, month, quarter and year.

    Messages are pre-aggregated by user, week and month, then rolled up to all four grains.
    """
    partial_totals = (
        filter_to_calendar(fact)
        .groupBy(
            "user_sk",
            *[period_start("date_day", grain).alias(grain) for grain in GRAINS],
        )
        .agg(
            message_count(),
            *sum_columns("prompt_tokens", "completion_tokens", "total_cost"),
        )
    )
    measure_columns = ["messages", "prompt_tokens", "completion_tokens", "total_cost"]
    message_sum, *amount_sums = sum_columns(*measure_columns)
    return cast_costs_to_double(
        partial_totals.unpivot(
            ["user_sk", *measure_columns], list(GRAINS), "grain", "period_start"
        )
        .groupBy("grain", "period_start")
        .agg(message_sum, distinct_user_count(), *amount_sums)
    )


def aggregate_usage_by_modality(fact: DataFrame) -> DataFrame:
    """Aggregate usage by input and answer modality, marking subtotals and grand total ``all``."""

    def build_modality_sql(text_flag: str, file_flag: str) -> str:
        return f"if({text_flag}, if({file_flag}, 'both', 'text'), if({file_flag}, 'file', 'none'))"

    # Pre-aggregate so the cube does not expand every message into four rows.
    modality_totals = fact.groupBy(
        F.expr(
            f"{build_modality_sql('is_user_prompt', 'is_user_uploaded_file')} AS input_kind"
        ),
        F.expr(
            f"{build_modality_sql('is_model_answer_text', 'is_model_answer_file')} AS answer_kind"
        ),
    ).agg(message_count(), *sum_columns("total_tokens", "total_cost"))
    return (
        modality_totals.cube("input_kind", "answer_kind")
        .agg(*sum_columns("messages", "total_tokens", "total_cost"))
        .selectExpr(
            "coalesce(input_kind, 'all') AS input_kind",
            "coalesce(answer_kind, 'all') AS answer_kind",
            "messages",
            "total_tokens / messages AS mean_tokens",
            "CAST(total_cost AS DOUBLE) AS total_cost",
        )
    )


def aggregate_usage_by_calendar_day(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Join daily message, user and token totals to ``dim_date``, omitting days with no messages."""
    daily_totals = fact.groupBy("date_key").agg(
        message_count(), distinct_user_count(), *sum_columns("total_tokens")
    )
    return dim_date.join(daily_totals, "date_key")


def usage_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily messages, tokens and cost on a continuous date spine."""
    columns = ("date_key", "created_at", "is_error", "total_tokens", "total_cost")
    return aggregate_daily_usage(Star.open(spark, data_dir).fact(*columns))


def usage_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report messages, users, tokens and cost by week, month, quarter and year."""
    fact = Star.open(spark, data_dir).fact(
        "date_key",
        "created_at",
        "user_sk",
        "prompt_tokens",
        "completion_tokens",
        "total_cost",
    )
    return aggregate_usage_by_period(fact)


def usage_by_calendar_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily usage with date attributes, for slicing by weekday, week, month or quarter."""
    star = Star.open(spark, data_dir)
    return aggregate_usage_by_calendar_day(
        star.fact("date_key", "user_sk", "total_tokens"), star.dim_date
    )


def modality_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report message volume and cost by input and answer modality (text, file, both or none)."""
    fact = Star.open(spark, data_dir).fact(*CONTENT_FLAGS, "total_tokens", "total_cost")
    return aggregate_usage_by_modality(fact)
