"""Subscription reports: active subscribers, plan transitions and usage by plan over time."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tutormart import domain
from tutormart.analytics.measures import distinct_user_count, message_count, sum_columns
from tutormart.functions.money import cast_costs_to_double
from tutormart.functions.predicates import known_user
from tutormart.functions.times import next_midnight, period_start, seconds_between
from tutormart.marts.star import Star
from tutormart.operators.lookup import broadcast_if_small
from tutormart.operators.ordered import Timeline
from tutormart.operators.point_in_time import JoinStrategy, point_in_time_join
from tutormart.staging.users import is_supported_plan, get_valid_subscriptions
from tutormart.storage.scratch import materialize

FREE_TOKENS_PER_DAY = 10_000


def count_daily_subscribers(
    subscriptions: DataFrame, plans: DataFrame, end_date: date
) -> DataFrame:
    """Count subscriptions active at the start of each day, and their distinct users, by tier.

    Rather than being exploded into days, each subscription emits +1 at its start and -1 at its
    end, and running sums of these deltas give the counts. After grouping, each window partition
    has at most one row per calendar day.
    """
    end_date_exclusive = F.lit(end_date + timedelta(days=1))
    tiers = plans.filter(is_supported_plan()).selectExpr("id AS plan_id", "plan_type")
    deltas = (
        subscriptions.join(broadcast_if_small(tiers), "plan_id", "left")
        .select(
            "user_id",
            F.expr(f"coalesce(plan_type, '{domain.UNKNOWN_PLAN_TYPE}') AS plan_type"),
            F.greatest(next_midnight("start_at"), F.lit(domain.CALENDAR_START)).alias(
                "first_day"
            ),
            F.least(next_midnight("end_time"), end_date_exclusive).alias("end_day"),
        )
        .filter("first_day < end_day")
        .selectExpr(
            "user_id", "plan_type", "stack(2, first_day, 1, end_day, -1) AS (day, step)"
        )
        .groupBy("user_id", "plan_type", "day")
        .agg(*sum_columns("step"))
    )
    user_subscription_count = (
        "sum(step) OVER (PARTITION BY user_id, plan_type ORDER BY day)"
    )
    tier_window = "OVER (PARTITION BY plan_type ORDER BY day)"
    return (
        deltas.withColumn("held", F.expr(user_subscription_count))
        .groupBy("plan_type", "day")
        .agg(
            *sum_columns("step"),
            F.expr("count_if(held > 0) - count_if(held - step > 0) AS user_step"),
        )
        .selectExpr(
            "*",
            f"sum(step) {tier_window} AS subscriptions",
            f"sum(user_step) {tier_window} AS subscribers",
            f"lead(day) {tier_window} AS next_change",
        )
        .filter("subscriptions > 0")
        .selectExpr(
            "explode(sequence(day, next_change - 1)) AS date_day",
            "plan_type",
            "subscriptions",
            "subscribers",
        )
    )


def summarize_plan_transitions(plan_history: DataFrame) -> DataFrame:
    """Return transitions, users and mean days on the previous plan, per month and plan pair."""
    previous_plan_seconds = seconds_between("before.valid_from", "valid_from")
    return (
        Timeline(["user_sk"], "valid_from")
        .with_previous(plan_history, "before", "struct(plan_id, valid_from)")
        .filter("before IS NOT NULL")
        .groupBy(
            period_start("valid_from", "month").alias("month_start"),
            F.expr("before.plan_id AS from_plan"),
            F.expr("plan_id AS to_plan"),
        )
        .agg(
            F.expr("count(*) AS moves"),
            F.expr("count(DISTINCT user_sk) AS users"),
            (F.sum(previous_plan_seconds).cast("double") / F.count("*") / 86_400).alias(
                "mean_days_before"
            ),
        )
    )


def with_plan_at_send_time(fact: DataFrame, plan_history: DataFrame) -> DataFrame:
    """Add the user's ``plan_id`` as of each message's send time.

    Plan history grows with the number of users, so it is not broadcast.
    """
    return point_in_time_join(
        fact, plan_history, "user_sk", "created_at", JoinStrategy.TIMELINE
    )


def aggregate_usage_by_plan_at_send_time(
    fact: DataFrame, plan_history: DataFrame
) -> DataFrame:
    """Aggregate monthly usage by the plan in effect when each message was sent."""
    return cast_costs_to_double(
        with_plan_at_send_time(fact, plan_history)
        .groupBy(
            period_start("created_at", "month").alias("month_start"),
            F.expr(f"coalesce(plan_id, '{domain.UNKNOWN_PLAN}') AS plan_id"),
        )
        .agg(
            message_count(),
            distinct_user_count(),
            *sum_columns("total_tokens", "total_cost"),
        )
    )


def find_quota_overruns(
    fact: DataFrame, plan_history: DataFrame, allowance: int = FREE_TOKENS_PER_DAY
) -> DataFrame:
    """Find days when a user's free-plan tokens exceeded ``allowance``.

    Each row identifies the first message to exceed the limit.
    """
    free_plan_messages = materialize(
        with_plan_at_send_time(fact.filter(known_user()), plan_history)
        .filter(F.col("plan_id") == domain.FREE_PLAN)
        .select("user_sk", "created_at", "message_id", "total_tokens")
    ).withColumn("date_day", F.expr("CAST(created_at AS DATE)"))
    return (
        Timeline(["user_sk", "date_day"], "created_at", tie_break=["message_id"])
        .with_sum_before(free_plan_messages, "used_before", "total_tokens")
        .withColumn("used", F.expr("used_before + total_tokens"))
        .filter(F.col("used") > allowance)
        .groupBy("user_sk", "date_day")
        .agg(
            F.expr("max(used) AS day_tokens"),
            F.expr("min_by(message_id, used) AS crossing_message_id"),
            F.expr("min(created_at) AS crossed_at"),
            F.expr("count(*) AS messages_over"),
        )
    )


def active_subscribers_by_day(
    spark: SparkSession, data_dir: str, as_of: datetime = domain.DEFAULT_AS_OF
) -> DataFrame:
    """Report daily active subscribers by plan tier, up to and including the ``as_of`` date."""
    star = Star.open(spark, data_dir)
    subscriptions = get_valid_subscriptions(star["raw_user_subscriptions"])
    return count_daily_subscribers(subscriptions, star["raw_plans"], as_of.date())


def plan_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly plan transitions and the mean time spent on the previous plan."""
    return summarize_plan_transitions(Star.open(spark, data_dir).user_plan_history)


def usage_by_plan_at_send_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly usage, attributing each message to the user's plan at send time."""
    star = Star.open(spark, data_dir)
    fact = star.fact(
        "user_sk", "created_at", "message_id", "total_tokens", "total_cost"
    )
    return aggregate_usage_by_plan_at_send_time(fact, star.user_plan_history)


def free_tier_overruns(
    spark: SparkSession, data_dir: str, allowance: int = FREE_TOKENS_PER_DAY
) -> DataFrame:
    """Report free-tier quota overruns by user and day, with the first message over the limit."""
    star = Star.open(spark, data_dir)
    fact = star.fact("user_sk", "created_at", "message_id", "total_tokens")
    return find_quota_overruns(fact, star.user_plan_history, allowance)
