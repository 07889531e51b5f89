"""Denormalized message export for BI tools that do not support joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tutormart.functions.money import cast_costs_to_double
from tutormart.marts.star import Star
from tutormart.operators.lookup import broadcast_if_small, lookup_join
from tutormart.operators.point_in_time import JoinStrategy, point_in_time_join
from tutormart.storage.plain import refresh_plain_copy
from tutormart.storage.warehouse import Warehouse

EXTRACT_COLUMNS = (
    "message_id",
    "date_key",
    "week_start_date",
    "month_start_date",
    "user_sk",
    "newest_plan_type",
    "latest_rating",
    "model_id",
    "provider",
    "is_model_active",
    "is_error",
    "total_tokens",
    "total_cost",
    "message_rating",
)


def denormalize_messages(
    fact: DataFrame,
    dim_date: DataFrame,
    dim_users: DataFrame,
    dim_models: DataFrame,
    hot_users: Sequence[str] | None = None,
    price_strategy: JoinStrategy | None = None,
) -> DataFrame:
    """Enrich every fact row with attributes from the date, user and model dimensions.

    Models are joined by id and time, because a ``model_sk`` is reused when a model reappears.
    """
    users = dim_users.select("user_sk", "newest_plan_type", "latest_rating")
    dates = dim_date.select("date_key", "week_start_date", "month_start_date")
    models = dim_models.select(
        "model_id", "valid_from", "valid_to", "provider", "is_model_active"
    )
    enriched = lookup_join(
        fact, users, "user_sk", spread_by="message_id", hot=hot_users
    )
    enriched = enriched.join(broadcast_if_small(dates), "date_key", "left")
    enriched = point_in_time_join(
        enriched, models, "model_id", "created_at", price_strategy
    )
    return cast_costs_to_double(enriched.selectExpr(*EXTRACT_COLUMNS))


def bi_message_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replace the extract for reporting tools, at ``exports/bi_message_extract.parquet``.

    It holds no personal data and no message text.
    """
    star = Star.open(spark, data_dir)
    star.prepare("fct_messages", "dim_date", "dim_users")
    denormalized = denormalize_messages(
        star.fct_messages,
        star.dim_date,
        star.dim_users,
        star.dim_models,
        star.hot_users,
        star.price_strategy,
    )
    extract = Warehouse(spark, output_dir).table("exports", "bi_message_extract")
    extract = extract.overwrite(denormalized).publish()
    refresh_plain_copy(extract)
    return extract.read()
