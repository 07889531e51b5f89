"""Write each check's failures to a separate Parquet directory with typed columns."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tutormart.domain import DEFAULT_AS_OF
from tutormart.marts.star import MARTS, STAGING_RELATIONS, Star
from tutormart.operators.frames import create_literal_df
from tutormart.operators.key_filter import prefilter_by_keys
from tutormart.operators.lookup import lookup_join
from tutormart.quality.checks import (
    WHOLE_ROW,
    AcceptedValues,
    Check,
    EqualRowCount,
    QueryCheck,
    Relationship,
    RowCheck,
    Unique,
)
from tutormart.quality.evaluation import Relations, find_row_count_mismatch
from tutormart.quality.report import (
    get_checked_relations,
    materialize_relations,
    run_checks,
)
from tutormart.quality.suites import all_checks
from tutormart.session import run_concurrently
from tutormart.sources.schemas import PERSONAL_COLUMNS
from tutormart.storage.plain import replace_folder
from tutormart.storage.scratch import Scratch
from tutormart.storage.warehouse import Warehouse

_SUMMARY_SCHEMA = (
    "relation string, column_name string, check_name string, stored_columns string,"
    " stored_rows bigint, affected_rows bigint"
)


def get_failure_table_path(warehouse: Warehouse, check: Check) -> str:
    """Return the failure table's path, e.g. ``tests/failures/raw_users/unique_id.parquet``."""
    name = check.name if check.column == WHOLE_ROW else f"{check.name}_{check.column}"
    return f"{warehouse.folder}/tests/failures/{check.relation}/{name}.parquet"


def get_check_failures(check: Check, relations: Relations) -> DataFrame:
    """Return one check's failing values with their ``row_count``, or its failing rows."""
    df = relations[check.relation]
    column = F.col(check.column)
    match check:
        case Unique():
            failures = _value_counts(df.filter(column.isNotNull()), check).filter(
                "row_count > 1"
            )
        case AcceptedValues():
            failures = _value_counts(df.filter(~column.isin(*check.values)), check)
        case EqualRowCount():
            failures = find_row_count_mismatch(relations, check)
        case Relationship():
            parent_keys = relations[check.parent].select(check.parent_column)
            failures = _find_orphan_rows(df, parent_keys, check.column)
        case QueryCheck():
            failures = check.query(*[relations[name] for name in check.reads])
        case RowCheck():
            failures = df.filter(check.fails)
        case _:
            raise TypeError(f"cannot run a {type(check).__name__}")
    return (
        failures.selectExpr(*check.shown)
        if check.shown
        else failures.drop(*PERSONAL_COLUMNS)
    )


def dq_failure_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Write each check's failures under ``tests/failures`` and return a summary of each table.

    All checks first run as one job, and only those with failures rescan their relation.
    Failing raw messages include their text, so this directory needs the same access controls as
    the raw layer.
    """
    checks = all_checks(as_of)
    warehouse = Warehouse(spark, output_dir)
    with Scratch(spark) as scratch:
        star = Star.open(spark, data_dir)
        star = materialize_relations(
            star, [*STAGING_RELATIONS, *MARTS], warehouse, scratch
        )
        report = run_checks(star, checks, warehouse).filter("failures > 0")
        failed_checks = set(
            report.select("relation", "column_name", "check_name").collect()
        )
        relations = get_checked_relations(star, checks)
        empty_relations = {
            name: create_literal_df(spark, [], df.schema)
            for name, df in relations.items()
        }

        def write_failure_table(check: Check) -> tuple:
            check_key = (check.relation, check.column, check.name)
            failures = get_check_failures(
                check, relations if check_key in failed_checks else empty_relations
            )
            path = get_failure_table_path(warehouse, check)
            replace_folder(
                failures, path, aside=f"{warehouse.folder}/tests/replaced_failures"
            )
            return *check_key, *_summarize_failure_table(
                spark.read.schema(failures.schema).parquet(path), check
            )

        summaries = run_concurrently(
            spark, *[partial(write_failure_table, check) for check in checks]
        )
    return create_literal_df(spark, summaries, _SUMMARY_SCHEMA)


def _value_counts(df: DataFrame, check: Check) -> DataFrame:
    return df.groupBy(check.column).agg(F.count("*").alias("row_count"))


def _find_orphan_rows(
    df: DataFrame, parent_keys: DataFrame, foreign_key: str
) -> DataFrame:
    """Return rows with no parent, finding orphan keys first to avoid shuffling full valid rows."""
    orphan_keys = df.select(foreign_key).dropna().distinct().subtract(parent_keys)
    candidates_df = prefilter_by_keys(df, orphan_keys, foreign_key)
    flagged_df = lookup_join(
        candidates_df,
        orphan_keys.withColumn("_dangles", F.lit(True)),
        foreign_key,
        spread_by="*",
    )
    return flagged_df.filter("_dangles").drop("_dangles")


def _summarize_failure_table(failures: DataFrame, check: Check) -> tuple[str, int, int]:
    match check:
        case Unique() | AcceptedValues():
            affected_rows_expr = "row_count"
        case EqualRowCount():
            affected_rows_expr = "abs(row_count - expected_rows)"
        case _:
            affected_rows_expr = "1"
    counts = failures.selectExpr(
        "count(*)", f"nvl(sum({affected_rows_expr}), 0)"
    ).first()
    return ",".join(sorted(failures.columns)), *counts
