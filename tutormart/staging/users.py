"""Staging models for users and plans.

Users are derived from their subscriptions, which keeps the accounts table and its PII out of the
star schema.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tutormart import domain
from tutormart.functions.keys import UNKNOWN_USER_SK, surrogate_key
from tutormart.functions.times import format_timestamp
from tutormart.operators.frames import add_unknown_member
from tutormart.operators.latest import get_latest_per_key, nulls_greatest
from tutormart.sources.raw import RawTables

# Sort keys for selecting a user's latest subscription. The ID is the final tiebreaker.
SUBSCRIPTION_ORDER = ("start_at", *nulls_greatest("plan_id", "end_time"), "id")


def is_valid_subscription() -> Column:
    """True for a raw subscription that has a user and does not end before it starts."""
    return F.expr(
        "user_id IS NOT NULL AND (end_time < coalesce(start_time, extracted_at)) IS NOT TRUE"
    )


def with_start_at(raw_subscriptions: DataFrame) -> DataFrame:
    """Replace ``start_time`` with ``start_at``, which falls back to the extraction time."""
    start_at = F.coalesce("start_time", "extracted_at")
    return raw_subscriptions.withColumn("start_at", start_at).drop("start_time")


def get_valid_subscriptions(raw_subscriptions: DataFrame) -> DataFrame:
    """Return all valid subscriptions with their ``start_at`` timestamp."""
    return with_start_at(raw_subscriptions.where(is_valid_subscription()))


def stage_users(raw_subscriptions: DataFrame) -> DataFrame:
    """Build one row per user from that user's latest valid subscription."""
    latest_subscriptions = get_latest_per_key(
        get_valid_subscriptions(raw_subscriptions), ["user_id"], SUBSCRIPTION_ORDER
    )
    return to_staged_users(latest_subscriptions)


def to_staged_users(latest_subscriptions: DataFrame) -> DataFrame:
    """Convert each user's latest subscription to a staged user row, and add the unknown user."""
    users = latest_subscriptions.withColumn(
        "user_sk", surrogate_key("user_id")
    ).selectExpr(
        "CAST(user_id AS STRING) AS user_id",
        "user_sk",
        f"coalesce(plan_id, '{domain.UNKNOWN_PLAN}') AS newest_plan_id",
        "start_at AS start_of_newest_plan",
        "end_time AS end_of_newest_plan",
        "extracted_at",
    )
    return add_unknown_member(
        users,
        {
            "user_id": domain.UNKNOWN_USER,
            "user_sk": UNKNOWN_USER_SK,
            "newest_plan_id": domain.UNKNOWN_PLAN,
            "start_of_newest_plan": domain.UNKNOWN_VALID_FROM,
            "end_of_newest_plan": domain.UNKNOWN_VALID_TO,
            "extracted_at": domain.UNKNOWN_EXTRACTED_AT,
        },
    )


def cast_plan_end_to_string(users: DataFrame) -> DataFrame:
    """Format the plan end as a string: the unknown user's year 9999 overflows pandas timestamps."""
    return users.withColumn(
        "end_of_newest_plan", format_timestamp("end_of_newest_plan")
    )


def is_supported_plan() -> Column:
    """True for a raw plan with a supported plan type."""
    return F.col("plan_type").isin(*domain.PLAN_TYPES)


def stage_plans(raw_plans: DataFrame) -> DataFrame:
    """Return the supported plans plus the unknown plan."""
    return add_unknown_member(
        raw_plans.where(is_supported_plan()).select("id", "plan_type"),
        {"id": domain.UNKNOWN_PLAN, "plan_type": domain.UNKNOWN_PLAN_TYPE},
    )


def pseudonymize_accounts(
    raw_users: DataFrame, raw_subscriptions: DataFrame
) -> DataFrame:
    """Return each account's hashed key, signup date, email domain and whether it is staged."""
    subscribers = (
        raw_subscriptions.where(is_valid_subscription())
        .selectExpr("user_id AS id")
        .distinct()
        .withColumn("subscribes", F.lit(True))
    )
    domain_expr = (
        "if(contains(email, '@'), trim(substring_index(email, '@', -1)), NULL)"
    )
    # Lowercase ASCII letters only, so that other characters in the domain are preserved.
    lowercase_domain_expr = f"translate({domain_expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    accounts = raw_users.selectExpr(
        "id",
        "CAST(coalesce(created_at, extracted_at) AS DATE) AS signup_date",
        f"nullif({lowercase_domain_expr}, '') AS email_domain",
    )
    return accounts.join(subscribers, "id", "left").select(
        surrogate_key("id").alias("user_sk"),
        "signup_date",
        "email_domain",
        F.expr("subscribes IS NOT NULL AS in_dimension"),
    )


def stg_users(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read raw subscriptions and return each subscriber's latest plan, plus the unknown user."""
    return cast_plan_end_to_string(
        stage_users(RawTables(spark, input_dir).read("raw_user_subscriptions"))
    )


def stg_plans(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read raw plans and return the supported plans plus the unknown plan."""
    return stage_plans(RawTables(spark, input_dir).read("raw_plans"))


def users_without_pii(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return accounts for analysts, without names, full email addresses or password hashes."""
    raw = RawTables(spark, input_dir)
    return pseudonymize_accounts(
        raw.read("raw_users"), raw.read("raw_user_subscriptions")
    )
