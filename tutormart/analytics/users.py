"""Usage and cost reports by user and plan tier.

Messages are aggregated per user before joining the user dimension to avoid skew: even a shared
account with a third of all messages contributes only one row to the join.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tutormart.analytics.measures import message_count, filter_to_calendar, sum_columns
from tutormart.domain import NEGATIVE_RATINGS, UNKNOWN_PLAN_TYPE
from tutormart.functions.money import cast_costs_to_double
from tutormart.functions.predicates import known_user
from tutormart.functions.times import period_start
from tutormart.marts.star import Star


def aggregate_usage_by_tier(fact: DataFrame, user_tiers: DataFrame) -> DataFrame:
    """Aggregate users and usage by tier. Messages with no matching user go to the unknown tier."""
    is_tier_member = F.isnotnull("plan_type") & known_user()
    user_totals = fact.groupBy("user_sk").agg(
        message_count(), *sum_columns("total_tokens", "total_cost")
    )
    return cast_costs_to_double(
        user_totals.join(user_tiers, "user_sk", "full")
        .groupBy(F.expr(f"coalesce(plan_type, '{UNKNOWN_PLAN_TYPE}') AS plan_type"))
        .agg(
            F.count_if(is_tier_member).alias("users"),
            F.count_if(is_tier_member & F.isnotnull("messages")).alias("active_users"),
            *sum_columns("messages", "total_tokens", "total_cost"),
        )
        .withColumn("tokens_per_message", F.expr("total_tokens / messages"))
        .fillna(0, ["messages", "total_tokens", "total_cost"])
    )


def get_top_users_by_cost(
    fact: DataFrame, user_tiers: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` known users by cost for each month and tier."""
    rank_window = (
        "PARTITION BY month_start, plan_type ORDER BY total_cost DESC, user_sk"
    )
    return cast_costs_to_double(
        filter_to_calendar(fact)
        .filter(known_user())
        .groupBy(period_start("date_day", "month").alias("month_start"), "user_sk")
        .agg(message_count(), *sum_columns("total_cost"))
        .join(user_tiers, "user_sk")
        .withColumn("cost_rank", F.expr(f"row_number() OVER ({rank_window})"))
        .filter(F.col("cost_rank") <= top_n)
        .select(
            "month_start", "plan_type", "cost_rank", "user_sk", "messages", "total_cost"
        )
    )


def aggregate_lifetime_usage(fact: DataFrame, users: DataFrame) -> DataFrame:
    """Return lifetime activity, cost, feedback and most-used model per ``user_sk`` in ``users``.

    Uses grouping sets on (user, conversation), (user, day) and (user, model). Row counts from the
    first two give the distinct conversations and active days; the third supplies the other metrics.
    """
    measure_columns = ("messages", "negative_reviews", "total_tokens", "total_cost")
    dimension_keys = ("conversation_sk", "date_key", "model_id")
    time_range_aggs = [
        F.expr("min(first_at) AS first_at"),
        F.expr("max(last_at) AS last_at"),
    ]
    model_filter = "FILTER (WHERE model_id IS NOT NULL)"
    totals = (
        fact.groupBy("user_sk", *dimension_keys)
        .agg(
            message_count(),
            F.count_if(F.col("message_rating").isin(*NEGATIVE_RATINGS)).alias(
                "negative_reviews"
            ),
            *sum_columns("total_tokens", "total_cost"),
            F.expr("min(created_at) AS first_at"),
            F.expr("max(created_at) AS last_at"),
        )
        .groupingSets(
            [("user_sk", key) for key in dimension_keys], "user_sk", *dimension_keys
        )
        .agg(*sum_columns(*measure_columns), *time_range_aggs)
        .groupBy("user_sk")
        .agg(
            F.expr(f"sum(messages) {model_filter} AS messages"),
            F.expr("count(conversation_sk) AS conversations"),
            F.expr("count(date_key) AS active_days"),
            *[
                F.expr(f"sum({column}) {model_filter} AS {column}")
                for column in measure_columns[1:]
            ],
            *time_range_aggs,
            F.expr(
                f"min_by(model_id, struct(-messages, model_id)) {model_filter} AS top_model"
            ),
        )
    )
    return cast_costs_to_double(
        users.select("user_sk").join(totals, "user_sk", "left")
    ).fillna(0)


def usage_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report token usage, message volume and cost by users' current plan tier."""
    star = Star.open(spark, data_dir)
    return aggregate_usage_by_tier(
        star.fact("user_sk", "total_tokens", "total_cost"), star.user_tiers
    )


def top_users_by_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top ten users by cost for each month and plan tier."""
    star = Star.open(spark, data_dir)
    fact = star.fact("date_key", "created_at", "user_sk", "total_cost")
    return get_top_users_by_cost(fact, star.user_tiers)


def user_usage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each user's lifetime activity, cost, feedback and most-used model."""
    star = Star.open(spark, data_dir)
    users = star.dim_users if star.is_stored("dim_users") else star.stg_users
    return aggregate_lifetime_usage(star.fct_messages, users)
