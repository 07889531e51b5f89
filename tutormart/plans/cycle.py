"""Scheduled pipeline: ingest all sources into the raw layer, then build the star schema from it."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tutormart.domain import DEFAULT_AS_OF
from tutormart.functions.times import timestamp_literal
from tutormart.landing.copies import land_all
from tutormart.operators.frames import union_all
from tutormart.plans.build import daily_build
from tutormart.sources.raw import RawTables
from tutormart.sources.schemas import RAW_TABLES
from tutormart.storage.warehouse import Warehouse

# An initial run, followed by runs one day and one week later.
DEFAULT_RUN_TIMES = tuple(DEFAULT_AS_OF + timedelta(days) for days in (0, 1, 7))


def scheduled_run(
    spark: SparkSession, input_dir: str, output_dir: str, as_of: datetime
) -> DataFrame:
    """Ingest rows extracted by ``as_of`` into the raw layer, then build and test the star schema.

    Returns each relation's row count, plus token, cost and review totals for the fact table.
    """
    return _run_cycle(
        RawTables(spark, input_dir).until(as_of), Warehouse(spark, output_dir), as_of
    )


def land_and_build(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_times: Sequence[datetime] = DEFAULT_RUN_TIMES,
) -> DataFrame:
    """Ingest and build at each of ``run_times``, and return metrics per run and relation.

    Each run reads the rows extracted by its run time, except the last, which reads all rows.
    """
    raw = RawTables(spark, input_dir)
    warehouse = Warehouse(spark, output_dir)
    *earlier_run_times, last_run_at = sorted(run_times)
    reports = [
        _run_cycle(raw.until(run_at), warehouse, run_at) for run_at in earlier_run_times
    ]
    return union_all([*reports, _run_cycle(raw, warehouse, last_run_at)])


def _run_cycle(raw: RawTables, warehouse: Warehouse, run_at: datetime) -> DataFrame:
    """Ingest and build unless a later run is logged. Return the logged metrics for ``run_at``."""
    run_log = warehouse.table("tests", "scheduled_runs")
    is_this_run = F.col("run_at") == timestamp_literal(run_at)
    if (
        not run_log.exists
        or datetime.fromisoformat(run_log.notes["last_run"]) <= run_at
    ):
        land_all(raw, warehouse)
        raw_layer = RawTables(raw.spark, f"{warehouse.folder}/raw")
        build_report = daily_build(
            raw.spark, raw_layer.folder, warehouse.folder, run_at
        )
        entries = _build_run_metrics(
            raw_layer, build_report, warehouse.fact_table().read(), run_at
        )
        if run_log.exists:
            entries = entries.union(run_log.read().filter(~is_this_run))
        run_log = (
            run_log.overwrite(entries).with_notes(last_run=run_at.isoformat()).publish()
        )
    return run_log.read().filter(is_this_run)


def _build_run_metrics(
    raw_layer: RawTables, build_report: DataFrame, fact: DataFrame, run_at: datetime
) -> DataFrame:
    source_counts = [
        raw_layer.read(name).selectExpr(
            f"'{name}' AS relation", "count(*) AS row_count"
        )
        for name in RAW_TABLES
    ]
    totals = fact.selectExpr(
        "'fct_messages' AS relation",
        "nvl(sum(total_tokens), 0) AS total_tokens",
        "CAST(nvl(sum(total_cost), 0) AS DOUBLE) AS total_cost",
        "count(message_rating) AS reviewed",
    )
    return (
        union_all([*source_counts, build_report.select("relation", "row_count")])
        .join(totals, "relation", "left")
        .select(timestamp_literal(run_at).alias("run_at"), "*")
    )
