"""Jobs that publish the star schema tables, individually or together."""

import logging
from collections.abc import Iterator
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tutormart.domain import DEFAULT_AS_OF
from tutormart.functions.money import cast_costs_to_double
from tutormart.functions.predicates import is_in_calendar
from tutormart.functions.times import date_key
from tutormart.marts.fact import FACT_SOURCES
from tutormart.marts.model_history import advance_snapshot
from tutormart.marts.star import Star
from tutormart.operators.frames import create_literal_df
from tutormart.operators.history import EXTRACT_COLUMNS
from tutormart.plans.fact_load import rebuild_and_publish_fact, rebuild_fact
from tutormart.plans.pricing import publish_prices
from tutormart.session import run_concurrently
from tutormart.sources.raw import RawTables
from tutormart.staging.users import cast_plan_end_to_string
from tutormart.storage.plain import get_plain_copy_path
from tutormart.storage.scratch import new_scratch_path
from tutormart.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

USER_SOURCES = ("raw_user_subscriptions", "raw_plans", "raw_app_reviews")

# Join key between the fact table and each mart.
MART_JOIN_KEYS = {
    "dim_users": "user_sk",
    "dim_models": "model_sk",
    "dim_date": "date_key",
    "fct_messages": "message_id",
}

_PUBLICATION_SCHEMA = (
    "publication int, relation string, column_names string, row_count bigint,"
    " distinct_keys bigint, messages bigint, total_cost double"
)


def models_snapshot(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply new extracts to the stored model catalog history."""
    raw_models = RawTables(spark, input_dir).verified("raw_models").read("raw_models")
    snapshot = Warehouse(spark, output_dir).model_history_table()
    return (
        advance_snapshot(snapshot, raw_models).publish().read().drop(*EXTRACT_COLUMNS)
    )


def dim_models(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the model history and rebuild the model dimension from it."""
    raw = RawTables(spark, input_dir).verified("raw_models")
    return publish_prices(raw, Warehouse(spark, output_dir)).read()


def dim_date(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the date dimension and count the staged messages outside its date range.

    The count is logged and written to ``tests/calendar_coverage``; it never fails the job.
    """
    star = Star(RawTables(spark, input_dir).verified("raw_messages"))
    warehouse = Warehouse(spark, output_dir)
    calendar = warehouse.release(
        warehouse.table("marts", "dim_date").overwrite(star.dim_date)
    )
    coverage = star.stg_messages.withColumn("date_key", date_key("created_at")).agg(
        F.count_if(~is_in_calendar()).alias("outside_calendar"),
        F.count("*").alias("messages"),
    )
    coverage_table = (
        warehouse.table("tests", "calendar_coverage").overwrite(coverage).publish()
    )
    out_of_range_count, message_count = coverage_table.read().first()
    level = logging.WARNING if out_of_range_count else logging.INFO
    log.log(
        level,
        "%d of %d staged messages are dated outside the calendar",
        out_of_range_count,
        message_count,
    )
    return calendar.read()


def dim_users(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the user dimension without reading the accounts table, which contains PII."""
    star = Star(RawTables(spark, input_dir).verified(*USER_SOURCES))
    warehouse = Warehouse(spark, output_dir)
    users = warehouse.release(
        warehouse.table("marts", "dim_users").overwrite(star.dim_users)
    )
    return cast_plan_end_to_string(users.read())


def user_plan_history(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the plan history table for all users."""
    star = Star(RawTables(spark, input_dir).verified("raw_user_subscriptions"))
    table = Warehouse(spark, output_dir).table("snapshots", "user_plan_history")
    return table.overwrite(star.user_plan_history).publish().read()


def fct_messages(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fully rebuild the message fact table with user, latest review and point-in-time cost."""
    warehouse = Warehouse(spark, output_dir)
    fact = rebuild_and_publish_fact(
        RawTables(spark, input_dir).verified(*FACT_SOURCES), warehouse
    )
    return cast_costs_to_double(warehouse.release(fact).read())


def publish_marts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Rebuild the four marts at ``marts/<name>.parquet`` and return stats on the published data.

    The marts are published twice: first as of the day before ``as_of``, then overwritten from the
    full source tables. Each publication reports every mart's columns, row count and distinct key
    count, plus the count and total cost of the messages that join to it.
    """
    raw = RawTables(spark, input_dir).verified(*FACT_SOURCES, *USER_SOURCES)
    warehouse = Warehouse(spark, output_dir or new_scratch_path(spark, "warehouse"))
    stats = []
    for publication_no, sources in enumerate(
        [raw.until(as_of - timedelta(days=1)), raw], start=1
    ):
        snapshot = advance_snapshot(
            warehouse.model_history_table(), sources.read("raw_models")
        )
        star = Star(sources, warehouse)
        star.use_history(snapshot.publish())
        # Plans are loaded by full refresh, so no earlier state is available.
        star.use("stg_plans", Star(raw).stg_plans)
        _rebuild_marts(star, warehouse)
        stats += [
            (publication_no, *mart_stats)
            for mart_stats in _iter_published_mart_stats(warehouse)
        ]
    return create_literal_df(spark, stats, _PUBLICATION_SCHEMA)


def _rebuild_marts(star: Star, warehouse: Warehouse) -> None:
    """Write the marts concurrently, then publish the dimensions before the fact table."""
    models = warehouse.table("marts", "dim_models").with_notes(snapshot_version=None)
    drafts = run_concurrently(
        star.spark,
        lambda: models.overwrite(star.dim_models),
        lambda: warehouse.table("marts", "dim_date").overwrite(star.dim_date),
        lambda: warehouse.table("marts", "dim_users").overwrite(star.dim_users),
        lambda: rebuild_fact(warehouse.fact_table(), star),
    )
    for draft in drafts:
        warehouse.release(draft)


def _iter_published_mart_stats(warehouse: Warehouse) -> Iterator[tuple]:
    marts = {
        name: warehouse.spark.read.parquet(
            get_plain_copy_path(warehouse.table("marts", name))
        )
        for name in MART_JOIN_KEYS
    }
    for name, join_key in MART_JOIN_KEYS.items():
        key_counts = marts[name].groupBy(join_key).agg(F.count("*").alias("rows"))
        fact_by_key = marts["fct_messages"].groupBy(join_key)
        fact_by_key = fact_by_key.agg(
            F.count("*").alias("messages"), F.sum("total_cost").alias("cost")
        )
        totals = key_counts.join(fact_by_key, join_key, "left").selectExpr(
            "nvl(sum(rows), 0)",
            f"count({join_key})",
            "nvl(sum(messages), 0)",
            "CAST(nvl(sum(cost), 0) AS DOUBLE)",
        )
        yield name, ",".join(sorted(marts[name].columns)), *totals.first()
