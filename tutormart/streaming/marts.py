"""Streaming jobs that maintain the message fact, the user dimension and the model history."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tutormart.functions.money import cast_costs_to_double
from tutormart.functions.predicates import known_user
from tutormart.marts.dimensions import build_user_dimension
from tutormart.marts.fact import FACT_COLUMNS, REVISION_ORDER
from tutormart.marts.model_history import advance_snapshot
from tutormart.marts.star import Star
from tutormart.operators.history import EXTRACT_COLUMNS
from tutormart.operators.latest import build_ranking_struct
from tutormart.operators.merge import upsert, upsert_latest
from tutormart.plans.pricing import build_star_with_published_prices, publish_dim_models
from tutormart.sources.raw import RawTables
from tutormart.staging import reviews, users
from tutormart.staging.messages import stage_messages
from tutormart.storage.scratch import Scratch
from tutormart.storage.table import Table
from tutormart.storage.warehouse import Warehouse
from tutormart.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    run_stream,
    run_source_stream,
)


def merge_messages(
    table: Table, staged_messages: DataFrame, star: Star, columns: Sequence[str]
) -> Table:
    """Upsert messages into a live fact table, keeping the latest revision, and return the draft.

    The table stores ``columns`` plus the revision ordering columns. ``star`` provides the
    dimension lookups.
    """
    columns = list(dict.fromkeys([*columns, *REVISION_ORDER]))
    updates = star.fact_of(staged_messages, columns, keys=staged_messages)
    merged = upsert_latest(table, updates, "message_id", REVISION_ORDER, is_unique=True)
    return merged.with_notes(input_dir=star.raw.location)


def stream_fct_messages(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Load the message fact table continuously, with no lookback limit."""
    raw = RawTables(spark, input_dir)
    warehouse = Warehouse(spark, output_dir)

    def merge_batch(table: Table, raw_messages: DataFrame, _: int) -> Table:
        with Scratch(spark) as scratch:
            staged = scratch.keep(stage_messages(raw_messages))
            return merge_messages(
                table,
                staged,
                build_star_with_published_prices(raw, warehouse),
                FACT_COLUMNS,
            )

    fact_table = warehouse.table("live", "fct_messages", "date_key")
    result_df = run_source_stream(raw, "raw_messages", fact_table, merge_batch, pace)
    return cast_costs_to_double(result_df.selectExpr(*FACT_COLUMNS))


def stream_models_snapshot(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Apply incoming extracts to the price history that all fact jobs use to compute costs.

    Extracts must arrive complete and in chronological order; late rows for an already applied
    extract fail the stream. Each batch reads all new files, since a file limit could split an
    extract across batches.
    """
    raw = RawTables(spark, input_dir)
    warehouse = Warehouse(spark, output_dir)

    def apply_extracts(snapshot: Table, extracts: DataFrame, batch_id: int) -> Table:
        min_extracted_at, max_extracted_at = extracts.selectExpr(
            "min(extracted_at)", "max(extracted_at)"
        ).first()
        last_batch = snapshot.notes.get("last_batch")
        is_later_batch = (
            min_extracted_at and last_batch and last_batch["number"] < batch_id
        )
        if is_later_batch and min_extracted_at <= datetime.fromisoformat(
            last_batch["newest"]
        ):
            raise ValueError(
                f"rows of the extract of {min_extracted_at} came after it was applied"
            )
        snapshot = advance_snapshot(snapshot, extracts)
        if max_extracted_at:
            last_batch = {"number": batch_id, "newest": max_extracted_at.isoformat()}
        snapshot = snapshot.with_notes(last_batch=last_batch).publish()
        publish_dim_models(warehouse, snapshot)
        return snapshot

    history_table = warehouse.model_history_table()
    unlimited_trigger = replace(pace, files_per_batch=None)
    return run_source_stream(
        raw, "raw_models", history_table, apply_extracts, unlimited_trigger
    ).drop(*EXTRACT_COLUMNS)


def stream_dim_users(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Update the user dimension from the subscription and app review streams.

    The state store holds the latest subscription and the latest review per user, so a review that
    arrives first is buffered until its user subscribes.
    """
    raw = RawTables(spark, input_dir)

    def select_ranking_struct(
        df: DataFrame, alias: str, order_by: Sequence[str]
    ) -> DataFrame:
        value_columns = [column for column in df.columns if column != "user_id"]
        return df.select(
            "user_id", build_ranking_struct(value_columns, order_by).alias(alias)
        )

    def upsert_users(table: Table, updates: DataFrame, _: int) -> Table:
        latest_subscriptions = updates.filter("subscription IS NOT NULL").select(
            "user_id", "subscription.*"
        )
        latest_reviews = updates.filter("review IS NOT NULL").select(
            "user_id", "review.*"
        )
        plans = users.stage_plans(raw.read("raw_plans"))
        users_df = build_user_dimension(
            users.to_staged_users(latest_subscriptions),
            plans,
            reviews.to_app_ratings(latest_reviews),
        )
        if table.exists:
            # The unknown user appears in every batch, but only needs updating when it has a rating.
            users_df = users_df.filter(known_user() | F.isnotnull("latest_rating"))
        return upsert(table, users_df, "user_sk").draft

    subscriptions = raw.stream("raw_user_subscriptions", pace.files_per_batch)
    app_reviews = raw.stream("raw_app_reviews", pace.files_per_batch)
    latest_per_user = (
        select_ranking_struct(
            users.get_valid_subscriptions(subscriptions),
            "subscription",
            users.SUBSCRIPTION_ORDER,
        )
        .unionByName(
            select_ranking_struct(
                reviews.get_valid_app_reviews(app_reviews),
                "review",
                reviews.APP_REVIEW_ORDER,
            ),
            allowMissingColumns=True,
        )
        .groupBy("user_id")
        .agg(
            F.max("subscription").alias("subscription"), F.max("review").alias("review")
        )
    )
    dimension_table = Warehouse(spark, output_dir).table("live", "dim_users")
    result_df = run_stream(
        latest_per_user,
        dimension_table,
        upsert_users,
        pace,
        output_mode="update",
        reread=True,
    )
    return users.cast_plan_end_to_string(result_df)
