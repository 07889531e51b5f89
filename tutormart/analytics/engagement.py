"""Student engagement reports: conversations, study sessions, active users and retention."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tutormart.analytics.measures import message_count, filter_to_calendar, sum_columns
from tutormart.functions.keys import UNKNOWN_CONVERSATION_SK
from tutormart.functions.money import cast_costs_to_double
from tutormart.functions.predicates import known_user
from tutormart.functions.times import period_start, time_bucket
from tutormart.marts.star import Star
from tutormart.operators.calendar import get_date_range, build_date_spine
from tutormart.operators.ordered import Timeline
from tutormart.storage.scratch import materialize

SESSION_GAP = timedelta(minutes=30)
ACTIVITY_WINDOWS = (1, 7, 30)


def summarize_conversations(fact: DataFrame, owners: DataFrame) -> DataFrame:
    """Return each known conversation's owner, length, cost, model switches and final error status.

    Conversation size is unbounded, so each time slice is aggregated separately. The partial
    aggregates are then merged, adding a switch wherever a slice's first model differs from the
    previous slice's last model. The fact table is scanned twice.
    """
    timeline = Timeline(["conversation_sk"], "created_at", tie_break=["message_id"])
    slice_window = (
        "OVER (PARTITION BY conversation_sk, _slice ORDER BY created_at, message_id)"
    )
    slice_totals = (
        timeline.sliced(
            fact.filter(F.col("conversation_sk") != UNKNOWN_CONVERSATION_SK)
        )
        .selectExpr(
            "*",
            f"row_number() {slice_window} AS turn",
            f"lag(model_id) {slice_window} AS before",
        )
        .groupBy("conversation_sk", "_slice")
        .agg(
            message_count(),
            *sum_columns("total_tokens", "total_cost"),
            F.expr("min(created_at) AS first_at"),
            F.expr("max(created_at) AS last_at"),
            F.expr("min_by(model_id, turn) AS first_model"),
            F.expr("max_by(model_id, turn) AS last_model"),
            F.expr("count_if(model_id <> before) AS switches"),
            F.expr("max_by(is_error, turn) AS ended_in_error"),
        )
    )
    previous_model = (
        "lag(last_model) OVER (PARTITION BY conversation_sk ORDER BY _slice)"
    )
    totals = cast_costs_to_double(
        slice_totals.withColumn("before", F.expr(previous_model))
        .groupBy("conversation_sk")
        .agg(
            *sum_columns("messages", "total_tokens", "total_cost"),
            F.expr("min(first_at) AS first_at"),
            F.expr("max(last_at) AS last_at"),
            F.expr("min_by(first_model, _slice) AS first_model"),
            F.expr("sum(switches) + count_if(first_model <> before) AS model_switches"),
            F.expr("max_by(ended_in_error, _slice) AS ended_in_error"),
        )
    )
    return owners.join(totals, "conversation_sk", "right")


def sessionize(fact: DataFrame, session_gap: timedelta = SESSION_GAP) -> DataFrame:
    """Split each known user's messages into sessions at gaps of ``session_gap`` or longer.

    A time bucket of length ``session_gap`` cannot contain such a gap, so messages are
    pre-aggregated per bucket and only the buckets are sorted (at most 48 per user per day with
    the default gap).
    """
    bucket_totals = materialize(
        fact.filter(known_user())
        .groupBy(
            "user_sk",
            time_bucket("created_at", session_gap).alias("slice"),
            "conversation_sk",
        )
        .agg(
            F.expr("min(created_at) AS first_at"),
            F.expr("max(created_at) AS last_at"),
            message_count(),
            *sum_columns("total_tokens"),
        )
    )
    user_window = "OVER (PARTITION BY user_sk ORDER BY slice)"
    is_same_session = F.expr(f"first_at - lag(last_at) {user_window}") < F.lit(
        session_gap
    )
    session_starts = (
        bucket_totals.groupBy("user_sk", "slice")
        .agg(F.expr("min(first_at) AS first_at"), F.expr("max(last_at) AS last_at"))
        .withColumn(
            "opening", F.when(is_same_session, None).otherwise(F.col("first_at"))
        )
        .selectExpr("user_sk", "slice", f"max(opening) {user_window} AS started_at")
    )
    return (
        bucket_totals.join(session_starts, ["user_sk", "slice"])
        .groupBy("user_sk", "started_at")
        .agg(
            F.expr("max(last_at) AS ended_at"),
            *sum_columns("messages"),
            F.expr("count(DISTINCT conversation_sk) AS conversations"),
            *sum_columns("total_tokens"),
        )
    )


def count_active_users(fact: DataFrame) -> DataFrame:
    """Compute exact rolling 1-, 7- and 30-day active user counts for every day.

    To avoid double counting, each active day contributes only until the user's next active day.
    Users with the same active day and gap to the next one can therefore be pre-aggregated.
    """
    max_window_days = max(ACTIVITY_WINDOWS)
    next_active_day = "lead(date_day) OVER (PARTITION BY user_sk ORDER BY date_day)"
    activity_gaps = materialize(
        filter_to_calendar(fact)
        .filter(known_user())
        .select("user_sk", "date_day")
        .distinct()
        .withColumn(
            "pause",
            F.expr(f"least(datediff({next_active_day}, date_day), {max_window_days})"),
        )
        .groupBy("date_day", "pause")
        .agg(F.expr("count(*) AS users"))
    )
    counts = (
        activity_gaps.selectExpr("*", "explode(sequence(0, pause - 1)) AS age")
        .groupBy(F.expr("date_add(date_day, age) AS date_day"))
        .agg(
            *[
                F.expr(f"sum(if(age < {n}, users, 0)) AS users_{n}d")
                for n in ACTIVITY_WINDOWS
            ]
        )
    )
    return (
        build_date_spine(fact.sparkSession, *get_date_range(activity_gaps))
        .join(counts, "date_day", "left")
        .fillna(0)
        .withColumn("stickiness", F.try_divide("users_1d", "users_30d"))
    )


def compute_cohort_retention(fact: DataFrame) -> DataFrame:
    """Compute weekly active users and retention rate for cohorts defined by first active week."""
    return (
        filter_to_calendar(fact)
        .filter(known_user())
        .select("user_sk", period_start("date_day", "week").alias("week"))
        .distinct()
        .withColumn("cohort_week", F.expr("min(week) OVER (PARTITION BY user_sk)"))
        .withColumn(
            "weeks_since", F.expr("CAST(datediff(week, cohort_week) / 7 AS INT)")
        )
        .groupBy("cohort_week", "weeks_since")
        .agg(F.expr("count(*) AS active_users"))
        .selectExpr(
            "cohort_week",
            "weeks_since",
            "max(active_users) OVER (PARTITION BY cohort_week) AS cohort_users",
            "active_users",
        )
        .withColumn("retention", F.expr("active_users / cohort_users"))
    )


def conversation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the message fact table to one row per conversation."""
    star = Star.open(spark, data_dir)
    fact = star.fact(
        "message_id",
        "conversation_sk",
        "model_id",
        "created_at",
        "is_error",
        "total_tokens",
        "total_cost",
        reread=True,
    )
    return summarize_conversations(fact, star.owners)


def study_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each student's study sessions, which may span multiple conversations."""
    star = Star.open(spark, data_dir)
    return sessionize(
        star.fact("user_sk", "conversation_sk", "created_at", "total_tokens")
    )


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact daily, weekly and monthly active users (DAU, WAU, MAU) for every day."""
    return count_active_users(
        Star.open(spark, data_dir).fact("date_key", "created_at", "user_sk")
    )


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report student retention by weekly cohort."""
    return compute_cohort_retention(
        Star.open(spark, data_dir).fact("date_key", "created_at", "user_sk")
    )
