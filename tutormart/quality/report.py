"""Run check suites and store their results in the tests layer.

Reports are returned regardless of status; ``raise_on_errors`` and the CLI turn an error status
into a job failure.
"""

from collections.abc import Iterable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tutormart.domain import DEFAULT_AS_OF
from tutormart.marts.star import MARTS, STAGING_RELATIONS, Star
from tutormart.quality import suites
from tutormart.quality.checks import Check, RowCheck
from tutormart.quality.evaluation import Relations, find_failing_rows, summarize_checks
from tutormart.session import run_concurrently
from tutormart.sources.raw import get_latest_extract
from tutormart.staging.by_day import STAGED_BY_DAY, restage
from tutormart.storage.scratch import Scratch
from tutormart.storage.warehouse import Warehouse


def get_checked_relations(star: Star, checks: Sequence[Check]) -> Relations:
    """Return the relations the checks read, limiting ``raw_models`` to its latest extract."""
    return {
        name: get_latest_extract(star[name]) if name == "raw_models" else star[name]
        for name in _required_relation_names(checks)
    }


def materialize_relations(
    star: Star, names: Iterable[str], warehouse: Warehouse, scratch: Scratch
) -> Star:
    """Return a copy of ``star`` with the named relations materialized.

    The copy is valid only while ``scratch`` is open.
    """
    star = star.copy()

    def materialize_relation(name: str) -> None:
        if name in STAGED_BY_DAY and warehouse.is_lasting:
            star.use_staged(name, restage(star.raw, warehouse, name).publish())
        else:
            star.use(name, scratch.keep(star[name]))

    to_materialize = {name for name in names if not star.is_stored(name)}
    for layer in (STAGING_RELATIONS, MARTS):
        run_concurrently(
            star.spark,
            *[
                partial(materialize_relation, name)
                for name in layer
                if name in to_materialize
            ]
        )
    return star


def run_checks(star: Star, checks: Sequence[Check], warehouse: Warehouse) -> DataFrame:
    """Run the checks, overwrite their suites' previous results and return the report."""
    # Row checks scan a relation once; materialize the inputs of other checks to avoid recomputation.
    reused_relations = _required_relation_names(
        [check for check in checks if not isinstance(check, RowCheck)]
    )
    with Scratch(star.spark) as scratch:
        star = materialize_relations(star, reused_relations, warehouse, scratch)
        failures = find_failing_rows(get_checked_relations(star, checks), checks)
        return store_results(
            warehouse, failures, checks, {check.suite for check in checks}
        )


def store_results(
    warehouse: Warehouse,
    failures: DataFrame,
    checks: Sequence[Check],
    suite_names: Iterable[str],
) -> DataFrame:
    """Overwrite the given suites' failure and report partitions, and return the report."""
    failures_table = warehouse.table("tests", "check_failures", partition_by="suite")
    report_table = warehouse.table("tests", "quality_report", partition_by="suite")
    stored_failures = (
        failures_table.append(failures, suite_names).publish().read(suite_names)
    )
    report = summarize_checks(stored_failures, checks)
    return report_table.append(report, suite_names).publish().read(suite_names)


def quality_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Run all checks on sources, staging and marts, and store the failing rows."""
    return _open_and_run_checks(spark, data_dir, output_dir, suites.all_checks(as_of))


def dq_failing_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Return the last run's failing rows and values, running the checks if there is no prior run."""
    warehouse = Warehouse(spark, output_dir)
    if not warehouse.table("tests", "check_failures").exists:
        quality_report(spark, data_dir, warehouse.folder, as_of)
    return warehouse.table("tests", "check_failures").read()


def dq_source_checks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check raw table keys, with zero tolerance for entities and failure thresholds for events."""
    return _open_and_run_checks(
        spark, data_dir, output_dir, suites.source_checks()
    ).drop("suite")


def dq_staging_checks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check the staging relations for nulls, duplicate keys, unaccepted values and orphan keys."""
    return _open_and_run_checks(
        spark, data_dir, output_dir, suites.staging_checks()
    ).drop("suite")


def dq_mart_checks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check the dimension and fact tables."""
    return _open_and_run_checks(spark, data_dir, output_dir, suites.mart_checks()).drop(
        "suite"
    )


def dq_business_rules(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Check rules on costs, tokens, timestamp order and fallbacks, prices and the unknown model."""
    return _open_and_run_checks(
        spark, data_dir, output_dir, suites.business_rules(as_of)
    ).drop("suite")


def _open_and_run_checks(
    spark: SparkSession, data_dir: str, output_dir: str | None, checks: Sequence[Check]
) -> DataFrame:
    return run_checks(Star.open(spark, data_dir), checks, Warehouse(spark, output_dir))


def _required_relation_names(checks: Sequence[Check]) -> set[str]:
    return {name for check in checks for name in check.reads}
