"""Model, user and date dimensions, and per-user plan history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tutormart import domain
from tutormart.functions.keys import surrogate_key
from tutormart.operators.calendar import with_calendar_attributes, build_date_spine
from tutormart.operators.history import cap_open_versions, build_history_from_changelog
from tutormart.operators.latest import get_latest_per_key
from tutormart.operators.lookup import broadcast_if_small
from tutormart.operators.ordered import Timeline
from tutormart.staging.users import SUBSCRIPTION_ORDER, get_valid_subscriptions


def build_date_dimension(spark: SparkSession) -> DataFrame:
    """Build one row per day of the business calendar (about 4,000, regardless of data volume)."""
    return with_calendar_attributes(
        build_date_spine(spark, domain.CALENDAR_START, domain.CALENDAR_END)
    )


def build_model_dimension(history: DataFrame) -> DataFrame:
    """Build one row per price version, capping open end dates and flagging the current version."""
    return cap_open_versions(history, domain.OPEN_VERSION_END).selectExpr(
        "model_sk",
        "id AS model_id",
        "version_no",
        "provider",
        "is_active AS is_model_active",
        "updated_at",
        "prompt_price_per_1k",
        "completion_price_per_1k",
        "valid_from",
        "valid_to",
        "is_current",
    )


def with_corrected_prices(dim_models: DataFrame, corrections: DataFrame) -> DataFrame:
    """Apply prompt and completion price corrections to the matching model versions."""
    price_cols = ("prompt_price_per_1k", "completion_price_per_1k")
    corrected = corrections.select(
        "model_id", "version_no", F.struct(*price_cols).alias("corrected")
    )
    return (
        dim_models.join(corrected, ["model_id", "version_no"], "left")
        .withColumns({col: F.coalesce(f"corrected.{col}", col) for col in price_cols})
        .select(dim_models.columns)
    )


def get_plan_tiers(plans: DataFrame) -> DataFrame:
    """Return a lookup table from ``plan_id`` to ``plan_type``, broadcast if small.

    Excludes source plans that reuse the unknown plan's id, which would duplicate users in the join.
    """
    valid_plans = plans.filter(
        f"id <> '{domain.UNKNOWN_PLAN}' OR plan_type = '{domain.UNKNOWN_PLAN_TYPE}'"
    )
    return broadcast_if_small(valid_plans.selectExpr("id AS plan_id", "plan_type"))


def build_user_dimension(
    users: DataFrame, plans: DataFrame, app_ratings: DataFrame
) -> DataFrame:
    """Enrich each staged user with their latest plan tier and latest app rating, if any."""
    return (
        users.join(get_plan_tiers(plans), F.expr("newest_plan_id = plan_id"), "left")
        .join(app_ratings, "user_sk", "left")
        .selectExpr(
            "user_id",
            "user_sk",
            "newest_plan_id",
            "plan_type AS newest_plan_type",
            "start_of_newest_plan",
            "end_of_newest_plan",
            "latest_rating",
        )
    )


def build_plan_history(raw_subscriptions: DataFrame) -> DataFrame:
    """Build each user's SCD2 plan history. A plan change opens a version; renewals extend it."""
    subscriptions = get_latest_per_key(
        get_valid_subscriptions(raw_subscriptions).drop("extracted_at"),
        ["user_id", "start_at"],
        SUBSCRIPTION_ORDER,
    ).selectExpr(
        "user_id", f"coalesce(plan_id, '{domain.UNKNOWN_PLAN}') AS plan_id", "start_at"
    )
    changes = (
        Timeline(["user_id"], "start_at")
        .with_previous(subscriptions, "previous_plan", "plan_id")
        .filter("plan_id IS DISTINCT FROM previous_plan")
        .drop("previous_plan")
    )
    return build_history_from_changelog(changes, "user_id", "start_at").select(
        surrogate_key("user_id").alias("user_sk"), "plan_id", "valid_from", "valid_to"
    )
