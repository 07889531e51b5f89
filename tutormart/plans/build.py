"""Star schema builds with either report-only or blocking data quality checks."""

import logging
from collections.abc import Iterable, Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tutormart.domain import DEFAULT_AS_OF
from tutormart.marts.model_history import advance_snapshot
from tutormart.marts.star import MARTS, STAGING_RELATIONS, Star
from tutormart.operators.frames import create_literal_df, union_all
from tutormart.plans.fact_load import load_fact, rebuild_fact
from tutormart.quality.evaluation import find_failing_rows, summarize_checks
from tutormart.quality.freshness import check_source_freshness
from tutormart.quality.report import get_checked_relations, run_checks, store_results
from tutormart.quality.status import ERROR, PASS, SKIPPED, WARN, get_worst_status
from tutormart.quality.suites import SUITES, all_checks
from tutormart.session import run_concurrently
from tutormart.sources.raw import RawTables
from tutormart.sources.schemas import RAW_TABLES
from tutormart.staging.by_day import STAGED_BY_DAY, restage
from tutormart.storage.scratch import Scratch
from tutormart.storage.table import Table
from tutormart.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

LAYER_BY_RELATION = {
    **dict.fromkeys(STAGING_RELATIONS, "staging"),
    "models_snapshot": "snapshots",
    **dict.fromkeys(MARTS, "marts"),
}

UPSTREAM_RELATIONS = {
    "stg_users": ("raw_user_subscriptions",),
    "stg_plans": ("raw_plans",),
    "stg_models": ("raw_models",),
    "stg_conversations": ("raw_conversations",),
    "stg_messages": ("raw_messages",),
    "stg_message_reviews": ("raw_message_reviews",),
    "stg_app_reviews": ("raw_app_reviews",),
    "models_snapshot": ("stg_models",),
    "dim_models": ("models_snapshot",),
    "dim_users": ("stg_users", "stg_plans", "stg_app_reviews"),
    "fct_messages": (
        "stg_messages",
        "stg_conversations",
        "stg_message_reviews",
        "dim_models",
        "dim_date",
    ),
}

# Relations within a step depend only on earlier steps and are built concurrently.
BUILD_STEPS = (
    (*STAGING_RELATIONS, "dim_date"),
    ("models_snapshot",),
    ("dim_models", "dim_users"),
    ("fct_messages",),
)


class StarBuilder:
    """Materializes star schema relations so downstream relations and checks read the stored rows.

    Small staging relations are written to scratch storage. The rest are written as drafts, which
    are not visible to other readers until published.
    """

    def __init__(
        self, star: Star, warehouse: Warehouse, scratch: Scratch, full_refresh: bool
    ):
        self._star = star
        self._warehouse = warehouse
        self._scratch = scratch
        self._full_refresh = full_refresh
        self._drafts: dict[str, Table] = {}

    def build(self, names: Iterable[str]) -> None:
        run_concurrently(
            self._star.spark, *[partial(self._build, name) for name in names]
        )

    def publish(self, names: Iterable[str]) -> None:
        for name in names:
            if name in self._drafts:
                table = self._drafts.pop(name).publish()
                if name in MARTS:
                    self._warehouse.release(table)
                log.info("published %s", name)

    def _build(self, name: str) -> None:
        star, warehouse = self._star, self._warehouse
        if name in STAGED_BY_DAY:
            self._drafts[name] = restage(star.raw, warehouse, name, self._full_refresh)
            star.use_staged(name, self._drafts[name])
        elif name in STAGING_RELATIONS:
            star.use(name, self._scratch.keep(star[name]))
        elif name == "models_snapshot":
            history = warehouse.model_history_table()
            self._drafts[name] = advance_snapshot(history, star["raw_models"])
            star.use_history(self._drafts[name])
        elif name in MARTS:
            self._drafts[name] = self._mart(name)
            star.use(name, self._drafts[name].read())

    def _mart(self, name: str) -> Table:
        if name != "fct_messages":
            return self._warehouse.table("marts", name).overwrite(self._star[name])
        fact = self._warehouse.fact_table()
        if self._full_refresh or not fact.exists:
            return rebuild_fact(fact, self._star)
        return load_fact(fact, self._star).draft


def daily_build(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    full_refresh: bool = False,
) -> DataFrame:
    """Validate the sources, build and publish the star schema, then run report-only checks.

    Incremental runs stage new days, update the model history, overwrite the dimensions and upsert
    into the fact table. ``full_refresh`` rebuilds everything except the model history, which cannot
    be recovered once old extracts have expired. Returns row, warning and error counts per relation.
    """
    warehouse = Warehouse(spark, output_dir)
    star = _validate_sources(RawTables(spark, input_dir), warehouse, as_of)
    with Scratch(spark) as scratch:
        builder = StarBuilder(star, warehouse, scratch, full_refresh)
        for step in BUILD_STEPS:
            builder.build(step)
        builder.publish(name for step in BUILD_STEPS for name in step)
        report, row_counts = run_concurrently(
            spark,
            lambda: run_checks(star, all_checks(as_of), warehouse),
            lambda: _row_counts(star, LAYER_BY_RELATION),
        )
    relations = create_literal_df(
        spark,
        [(name, layer, row_counts[name]) for name, layer in LAYER_BY_RELATION.items()],
        "relation string, layer string, row_count bigint",
    )
    return (
        relations.join(report, "relation", "left")
        .groupBy(*relations.columns)
        .agg(
            F.count_if(F.col("status") == WARN).alias("warnings"),
            F.count_if(F.col("status") == ERROR).alias("errors"),
        )
    )


def gated_build(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    full_refresh: bool = False,
) -> DataFrame:
    """Build the star schema, skipping everything downstream of a relation with a check error.

    Uses write-audit-publish, so a failed or skipped table keeps its last published version.
    Returns the status, blocking upstream relation and row count of each relation.
    """
    warehouse = Warehouse(spark, output_dir)
    star = _validate_sources(RawTables(spark, input_dir), warehouse, as_of)
    checks = all_checks(as_of)
    status: dict[str, str] = {}
    with Scratch(spark) as scratch:
        builder = StarBuilder(star, warehouse, scratch, full_refresh)
        failures = []
        for step in (RAW_TABLES, *BUILD_STEPS):
            status |= {
                name: SKIPPED if _find_blocking_upstream(name, status) else PASS
                for name in step
            }
            runnable = [name for name in step if status[name] != SKIPPED]
            builder.build(runnable)
            step_checks = [check for check in checks if check.relation in runnable]
            if step_checks:
                failures.append(
                    scratch.keep(
                        find_failing_rows(
                            get_checked_relations(star, step_checks), step_checks
                        )
                    )
                )
                for result in summarize_checks(failures[-1], step_checks).collect():
                    status[result.relation] = get_worst_status(
                        status[result.relation], result.status
                    )
            builder.publish(name for name in runnable if status[name] != ERROR)
        built_relations = [name for name in status if status[name] != SKIPPED]
        executed_checks = [
            check for check in checks if check.relation in built_relations
        ]
        row_counts, _ = run_concurrently(
            spark,
            lambda: _row_counts(star, built_relations),
            lambda: store_results(
                warehouse, union_all(failures), executed_checks, SUITES
            ),
        )
    summary = create_literal_df(
        spark,
        [
            (
                name,
                status[name],
                _find_blocking_upstream(name, status),
                row_counts.get(name),
            )
            for name in status
        ],
        "relation string, status string, blocked_by string, row_count bigint",
    )
    return warehouse.table("tests", "gated_build").overwrite(summary).publish().read()


def _validate_sources(raw: RawTables, warehouse: Warehouse, as_of: datetime) -> Star:
    """Raise on missing or mistyped columns and report source freshness, which is non-blocking."""
    freshness = check_source_freshness(raw.verified(*RAW_TABLES), as_of)
    freshness_table = (
        warehouse.table("tests", "source_freshness").overwrite(freshness).publish()
    )
    for source in freshness_table.read().collect():
        level = logging.INFO if source.status == PASS else logging.WARNING
        log.log(
            level, "%s was last loaded at %s", source.source_name, source.max_loaded_at
        )
    return Star(raw, warehouse)


def _find_blocking_upstream(name: str, status: Mapping[str, str]) -> str | None:
    """Return the alphabetically first direct upstream that failed or was skipped, if any."""
    return min(
        (p for p in UPSTREAM_RELATIONS.get(name, ()) if status[p] in (ERROR, SKIPPED)),
        default=None,
    )


def _row_counts(star: Star, names: Iterable[str]) -> dict[str, int]:
    labeled_dfs = {
        name: star[name].selectExpr(f"'{name}' AS relation") for name in names
    }
    counts = union_all(labeled_dfs.values()).groupBy("relation").count().collect()
    return dict.fromkeys(labeled_dfs, 0) | dict(counts)
