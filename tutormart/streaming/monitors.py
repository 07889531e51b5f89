"""Streaming monitors for cost, feedback and data quality."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tutormart.functions.money import cast_costs_to_double
from tutormart.functions.times import hour_start, time_bucket
from tutormart.operators.lookup import find_hot_keys, lookup_join
from tutormart.operators.merge import append_distinct, count_rows_by_partition, upsert
from tutormart.plans.pricing import build_star_with_published_prices
from tutormart.quality.load_gate import FAULT_LIMITS, message_fault_conditions
from tutormart.quality.status import status_from_thresholds
from tutormart.session import run_concurrently
from tutormart.sources.raw import RawTables
from tutormart.staging.messages import stage_messages
from tutormart.staging.reviews import get_valid_message_reviews
from tutormart.storage.table import Table
from tutormart.storage.warehouse import Warehouse
from tutormart.streaming.marts import merge_messages
from tutormart.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    append_once,
    run_stream,
    run_source_stream,
)

# Reviews submitted more than this long after a message was sent are not matched to it.
REVIEW_WINDOW = timedelta(days=3)

_BILLED_COLUMNS = ("message_id", "date_key", "model_id", "total_tokens", "total_cost")


def aggregate_hourly_totals(messages: DataFrame) -> DataFrame:
    """Aggregate message count, error count, tokens and cost by hour and model."""
    hour = hour_start("created_at").alias("hour_start")
    return messages.groupBy("date_key", hour, "model_id").agg(
        F.expr("count(*) AS messages"),
        F.expr("count_if(is_error) AS errors"),
        F.expr("sum(total_tokens) AS total_tokens"),
        F.expr("sum(total_cost) AS total_cost"),
    )


def refresh_totals(totals: Table, messages: Table) -> Table:
    """Recompute the hourly totals for changed date partitions and return the draft.

    The totals table records which version of the messages table it reflects. When a revision moves
    a message to another date, this identifies both the old and the new partition, even if the job
    stopped between publishing the two tables.
    """
    changed_partitions = messages.partitions_changed_since(
        totals.notes.get("messages_version", 0)
    )
    totals_df = aggregate_hourly_totals(messages.read(changed_partitions))
    if totals.exists:
        totals_df = totals_df.unionByName(
            totals.read().filter(~F.col("date_key").isin(*map(int, changed_partitions)))
        )
    return totals.overwrite(totals_df).with_notes(messages_version=messages.version)


def match_reviews(messages: DataFrame, reviews: DataFrame) -> DataFrame:
    """Join messages to their reviews submitted within ``REVIEW_WINDOW`` of the send time.

    The join key is the message ID plus a time bucket as wide as the window: a review can only match
    a message in the same or the previous bucket. Both sides are deduplicated first so redelivered
    rows do not fan out, and hot message IDs are salted to reduce skew.
    """
    review_bucket = time_bucket("reviewed_at", REVIEW_WINDOW)
    candidates = lookup_join(
        reviews.distinct().withColumn(
            "reached", F.explode(F.array(review_bucket, review_bucket - 1))
        ),
        messages.distinct().withColumn("slice", time_bucket("sent_at", REVIEW_WINDOW)),
        "message_id",
        spread_by="review_id, reviewed_at",
        hot=find_hot_keys(reviews, "message_id"),
    )
    is_within_window = F.col("reviewed_at").between(
        F.col("sent_at"), F.col("sent_at") + REVIEW_WINDOW
    )
    return candidates.filter(F.expr("slice = reached") & is_within_window).selectExpr(
        *dict.fromkeys(messages.columns + reviews.columns)
    )


def stream_hourly_cost(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain hourly message, error, token and cost totals per model, accounting for revisions."""
    raw = RawTables(spark, input_dir)
    warehouse = Warehouse(spark, output_dir)

    def process_batch(totals: Table, raw_messages: DataFrame, _: int) -> Table:
        staged = stage_messages(raw_messages)
        billed_table = warehouse.table("live", "billed_messages", "date_key")
        billed_table = merge_messages(
            billed_table,
            staged,
            build_star_with_published_prices(raw, warehouse),
            _BILLED_COLUMNS,
        )
        return refresh_totals(totals, billed_table.publish())

    totals = warehouse.table("live", "hourly_cost")
    result_df = run_source_stream(raw, "raw_messages", totals, process_batch, pace)
    return cast_costs_to_double(result_df.drop("date_key"))


def stream_review_matches(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Join the review stream to the message stream, regardless of arrival order.

    Events from both streams are stored in a table partitioned by day. Each batch reads only the
    partitions within ``REVIEW_WINDOW`` of its own event dates.
    """
    raw = RawTables(spark, input_dir)
    warehouse = Warehouse(spark, output_dir)
    day_offsets = [
        timedelta(days) for days in range(-REVIEW_WINDOW.days, REVIEW_WINDOW.days + 1)
    ]

    def join_events(message_events: DataFrame, review_events: DataFrame) -> DataFrame:
        return match_reviews(
            message_events.filter("message IS NOT NULL").select("message.*", "day"),
            review_events.filter("review IS NOT NULL").select("review.*"),
        )

    def process_batch(
        matches_table: Table, batch_df: DataFrame, batch_id: int
    ) -> Table:
        events_table = warehouse.table("live", "messages_and_reviews", "day")
        matches = join_events(batch_df, batch_df)
        if events_table.exists:
            row_counts_by_day = count_rows_by_partition(events_table, batch_df)
            history_df = events_table.read(
                day + offset for day in row_counts_by_day for offset in day_offsets
            )
            matches = matches.union(join_events(batch_df, history_df)).union(
                join_events(history_df, batch_df)
            )
        draft, _ = run_concurrently(
            spark,
            lambda: append_distinct(matches_table, matches),
            lambda: append_once(events_table, batch_df, batch_id),
        )
        return draft

    message_stream = stage_messages(
        raw.stream("raw_messages", pace.files_per_batch)
    ).selectExpr(
        "CAST(created_at AS DATE) AS day",
        "struct(id AS message_id, model_id, created_at AS sent_at) AS message",
    )
    raw_reviews = raw.stream("raw_message_reviews", pace.files_per_batch)
    review_stream = get_valid_message_reviews(raw_reviews).selectExpr(
        "CAST(reviewed_at AS DATE) AS day",
        "struct(message_id, id AS review_id, rating, category, reviewed_at) AS review",
    )
    event_stream = message_stream.unionByName(review_stream, allowMissingColumns=True)
    table = warehouse.table("live", "review_matches", "day")
    return run_stream(event_stream, table, process_batch, pace, reread=True).drop("day")


def stream_quality_monitor(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Check messages against the daily fault thresholds in 24-hour windows sliding by six hours.

    The state store holds four counters per window, and four windows open each day.
    """
    window_metrics = (
        RawTables(spark, input_dir)
        .stream("raw_messages", pace.files_per_batch)
        .withColumns(message_fault_conditions())
        .groupBy(F.window("extracted_at", "24 hours", "6 hours"))
        .agg(
            F.count("*").alias("raw_rows"),
            *[F.count_if(fault).alias(fault) for fault in FAULT_LIMITS],
        )
        .select(
            F.col("window.start").alias("window_start"),
            "raw_rows",
            *FAULT_LIMITS,
            status_from_thresholds(FAULT_LIMITS).alias("status"),
        )
    )
    return run_stream(
        window_metrics,
        Warehouse(spark, output_dir).table("live", "quality_monitor"),
        lambda table, updates, _: upsert(table, updates, "window_start").draft,
        pace,
        output_mode="update",
    )
