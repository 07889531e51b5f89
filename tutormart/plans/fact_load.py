"""Message fact table loads: full rebuilds and incremental upserts over a lookback window."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tutormart.domain import DEFAULT_AS_OF, LOOKBACK
from tutormart.functions.money import cast_costs_to_double
from tutormart.functions.times import timestamp_literal
from tutormart.marts.fact import FACT_COLUMNS, FACT_SOURCES
from tutormart.marts.star import Star
from tutormart.operators.frames import create_literal_df
from tutormart.operators.merge import upsert
from tutormart.plans.pricing import build_star_with_published_prices, publish_prices
from tutormart.session import run_concurrently
from tutormart.sources.raw import RawTables, day_digests
from tutormart.storage.table import Table
from tutormart.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

DAILY_RUNS = 3

_RUN_LOG_SCHEMA = (
    "run_at timestamp_ntz, cutoff timestamp_ntz, inserted bigint, replaced bigint,"
    " table_rows bigint, total_cost double"
)

# Columns of the narrow fact table before and after is_error was replaced by total_cost.
USAGE_FACT_COLUMNS = (
    "message_id",
    "date_key",
    "model_id",
    "is_error",
    "total_tokens",
    "created_at",
)
COST_FACT_COLUMNS = (
    "message_id",
    "date_key",
    "model_id",
    "total_tokens",
    "total_cost",
    "created_at",
)


@dataclass(frozen=True)
class FactLoadResult:
    """The draft fact table, cutoff and row counts of one incremental load."""

    draft: Table
    cutoff: datetime | None
    inserted: int
    replaced: int


def rebuild_fact(fact: Table, star: Star) -> Table:
    """Rebuild the fact table as a draft, marking all source days as processed for catch-up jobs."""
    # List source files before the rebuild does, so a file arriving in between is treated as late.
    sources = [star[name] for name in FACT_SOURCES]
    draft, metadata, *digests = run_concurrently(
        star.spark,
        lambda: fact.overwrite(star.fact(*FACT_COLUMNS)),
        partial(load_notes, star.raw),
        *[partial(day_digests, df) for df in sources],
    )
    return draft.with_notes(
        **metadata, covered=dict(zip(FACT_SOURCES, digests, strict=True))
    )


def load_notes(raw: RawTables) -> dict[str, str | None]:
    """Return the metadata recorded with every fact write: input location and high-water mark.

    Also resets the previous job's ``last_run`` and ``landed_versions``, which become stale.
    """
    high_water_mark = raw.seen_until(*FACT_SOURCES)
    return {
        "input_dir": raw.location,
        "loaded_until": high_water_mark and high_water_mark.isoformat(),
        "last_run": None,
        "landed_versions": None,
    }


def get_lookback_cutoff(fact: Table, lookback: timedelta = LOOKBACK) -> datetime | None:
    """Return the latest stored ``created_at`` minus ``lookback``, or None if the table is empty.

    Only the latest date partition is read.
    """
    if not fact.folders:
        return None
    latest_partition = max(fact.partitions, key=int)
    (max_created_at,) = (
        fact.read([latest_partition]).selectExpr("max(created_at)").first()
    )
    return max_created_at - lookback


def build_lookback_batch(
    star: Star, cutoff: datetime | None, columns: Sequence[str] = FACT_COLUMNS
) -> DataFrame:
    """Build the fact rows with ``created_at >= cutoff``, or all rows if ``cutoff`` is None.

    Filtering on ``created_at`` before deduplication would be wrong, since a newer revision may
    move a message before the cutoff. However, a revision is never extracted earlier than the one it
    supersedes, so everything extracted before the first candidate can be skipped. Finding that
    candidate reads only the two timestamp columns.
    """
    if cutoff is None:
        return star.fact_of(star.stg_messages, columns)
    cutoff_lit = timestamp_literal(cutoff)
    messages = star[
        "stg_messages" if star.is_stored("stg_messages") else "raw_messages"
    ]
    candidates = messages.filter(F.coalesce("created_at", "extracted_at") >= cutoff_lit)
    (min_extracted_at,) = candidates.selectExpr("min(extracted_at)").first()
    recent = star.fact_extracted_since(min_extracted_at or datetime.max, columns)
    return recent.filter(F.col("created_at") >= cutoff_lit)


def load_fact(
    fact: Table, star: Star, lookback: timedelta = LOOKBACK
) -> FactLoadResult:
    """Upsert the lookback batch into the fact table.

    An empty table gets a full load. Late-arriving rows and reviews outside the lookback window are
    missed; see ``tutormart.plans.fact_repair`` for the catch-up jobs.
    """
    cutoff = get_lookback_cutoff(fact, lookback)
    result = upsert(fact, build_lookback_batch(star, cutoff), "message_id")
    draft = result.draft.with_notes(**load_notes(star.raw))
    return FactLoadResult(draft, cutoff, result.inserted, result.replaced)


def rebuild_and_publish_fact(raw: RawTables, warehouse: Warehouse) -> Table:
    """Rebuild the fact table and publish prices concurrently, then publish the fact table."""
    star = Star(raw, warehouse)
    # List the extracts for the fact first, so it never uses a price missing from those published.
    star.prepare("price_list")
    draft, _ = run_concurrently(
        raw.spark,
        lambda: rebuild_fact(warehouse.fact_table(), star),
        lambda: publish_prices(raw, warehouse),
    )
    return draft.publish()


def get_or_build_fact(raw: RawTables, warehouse: Warehouse) -> Table:
    """Return the fact table, building it from the raw tables if it does not exist."""
    fact = warehouse.fact_table()
    return fact if fact.exists else rebuild_and_publish_fact(raw, warehouse)


def generate_run_times(
    end_time: datetime, runs: int, interval: timedelta
) -> list[datetime]:
    """Return evenly spaced run times ending at ``end_time``, oldest first."""
    return [end_time - offset * interval for offset in reversed(range(runs))]


def run_daily_loads(
    raw: RawTables,
    warehouse: Warehouse,
    as_of: datetime,
    runs: int = DAILY_RUNS,
    lookback: timedelta = LOOKBACK,
) -> None:
    """Publish prices up to ``as_of``, then run and publish the last ``runs`` daily loads."""
    publish_prices(raw.verified(*FACT_SOURCES).until(as_of), warehouse)
    for run_at in generate_run_times(as_of, runs, timedelta(days=1)):
        _run_once(raw, warehouse, run_at, lookback)


def fct_messages_incremental(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    runs: int = DAILY_RUNS,
    lookback: timedelta = LOOKBACK,
) -> DataFrame:
    """Run the daily load for the last ``runs`` days up to ``as_of`` and return the fact table.

    Each run reads only the raw rows extracted by its run time, and is skipped if any job has
    already loaded the table past that time. On a daily schedule one run is enough; a longer
    ``lookback`` restates that entire window.
    """
    warehouse = Warehouse(spark, output_dir)
    run_daily_loads(RawTables(spark, input_dir), warehouse, as_of, runs, lookback)
    return cast_costs_to_double(warehouse.release(warehouse.fact_table()).read())


def fct_backfill_runs(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    runs: int = 6,
    days_apart: int = 21,
) -> DataFrame:
    """Backfill the fact table in a series of incremental runs and return the log of completed runs.

    Runs already in the log are skipped, so rerunning an interrupted backfill resumes it.
    """
    raw = RawTables(spark, input_dir).verified(*FACT_SOURCES)
    warehouse = Warehouse(spark, output_dir)
    publish_prices(raw.until(as_of), warehouse)
    run_log = warehouse.table("tests", "fct_backfill_runs")
    last_run_at = (
        run_log.read().selectExpr("max(run_at)").first()[0] if run_log.exists else None
    )
    for run_at in generate_run_times(as_of, runs, timedelta(days=days_apart)):
        if last_run_at is None or run_at > last_run_at:
            fact = _run_once(raw, warehouse, run_at, LOOKBACK)
            run_log = run_log.append(_build_run_log_entry(fact, run_at)).publish()
    warehouse.release(warehouse.fact_table())
    return run_log.read()


def fct_schema_sync(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    old_layout: Sequence[str] = USAGE_FACT_COLUMNS,
    new_layout: Sequence[str] = COST_FACT_COLUMNS,
) -> DataFrame:
    """Evolve the schema of the narrow fact table during its daily load, without a rebuild.

    If the table does not exist, it is first built with the old schema as of the previous day. Rows
    outside the lookback window keep their values and have nulls in the new columns.
    """
    raw = RawTables(spark, input_dir).verified("raw_messages", "raw_models")
    warehouse = Warehouse(spark, output_dir)
    table = warehouse.table("marts", "fct_messages_narrow", "date_key")
    current_star = build_star_with_published_prices(raw, warehouse)
    if not table.exists:
        previous_star = build_star_with_published_prices(
            raw.until(as_of - timedelta(days=1)), warehouse
        )
        table = table.overwrite(previous_star.fact(*old_layout)).publish()
    batch = build_lookback_batch(current_star, get_lookback_cutoff(table), new_layout)
    return cast_costs_to_double(
        warehouse.release(upsert(table, batch, "message_id").draft).read()
    )


def _run_once(
    raw: RawTables, warehouse: Warehouse, run_at: datetime, lookback: timedelta
) -> Table:
    """Run and publish one load, unless it was already applied or later data has been loaded.

    An out-of-order run would restore outdated revisions. Run metadata is committed atomically with
    the rows, so a crash cannot leave them inconsistent. Prices up to ``run_at`` must already be
    published.
    """
    fact = warehouse.fact_table()
    run_metadata = {"run_at": run_at.isoformat(), "lookback": str(lookback)}
    loaded_until = fact.notes.get("loaded_until")
    is_superseded = loaded_until and datetime.fromisoformat(loaded_until) > run_at
    if (
        is_superseded
        or run_metadata.items() <= (fact.notes.get("last_run") or {}).items()
    ):
        log.info(
            "skipped the run of %s: the fact is loaded up to %s", run_at, loaded_until
        )
        return fact
    star = Star(raw.until(run_at), warehouse)
    star.use_history(warehouse.model_history_table())
    result = load_fact(fact, star, lookback)
    run_metadata |= {
        "cutoff": result.cutoff and result.cutoff.isoformat(),
        "inserted": result.inserted,
        "replaced": result.replaced,
    }
    return result.draft.with_notes(last_run=run_metadata).publish()


def _build_run_log_entry(fact: Table, run_at: datetime) -> DataFrame:
    last_run = fact.notes["last_run"]
    if not last_run or datetime.fromisoformat(last_run["run_at"]) != run_at:
        loaded_until = fact.notes["loaded_until"]
        raise ValueError(
            f"cannot backfill {run_at}: the fact is loaded up to {loaded_until}"
        )
    row_count, cost = (
        fact.read().selectExpr("count(*)", "coalesce(sum(total_cost), 0)").first()
    )
    cutoff = last_run["cutoff"] and datetime.fromisoformat(last_run["cutoff"])
    entry = (
        run_at,
        cutoff,
        last_run["inserted"],
        last_run["replaced"],
        row_count,
        float(cost),
    )
    return create_literal_df(fact.spark, [entry], _RUN_LOG_SCHEMA)
