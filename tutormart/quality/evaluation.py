"""Evaluate multiple checks in a single Spark job.

Each relation is scanned once for all its row checks, with no shuffle, and once for all its value
checks. Value checks share one aggregation across all relations: uniqueness, accepted values and
referential integrity are all derived from the value counts on each side. Relationship checks
therefore need no join, and hot keys are partially aggregated before the shuffle.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tutormart.functions.predicates import build_in_predicate
from tutormart.operators.frames import create_literal_df, union_all
from tutormart.quality.checks import (
    AcceptedValues,
    Check,
    EqualRowCount,
    QueryCheck,
    Relationship,
    RowCheck,
    Unique,
)
from tutormart.quality.status import status_from_conditions
from tutormart.sources.schemas import CONTENT_COLUMNS, PERSONAL_COLUMNS

Relations = Mapping[str, DataFrame]

CHECK_COLUMNS = ("suite", "relation", "column_name", "check_name")

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def find_failing_rows(relations: Relations, checks: Sequence[Check]) -> DataFrame:
    """Return one row per violation, with its check, ``failures`` count and JSON details.

    For value checks, ``failing_row`` holds the value and its row count. For other checks it holds
    the row itself, excluding PII and message text.
    """
    failure_dfs = []
    row_checks, value_checks = defaultdict(dict), {}
    for check_no, check in enumerate(checks):
        match check:
            case RowCheck():
                row_checks[check.relation][check_no] = check
            case Unique() | AcceptedValues() | Relationship():
                value_checks[check_no] = check
            case EqualRowCount():
                mismatch_df = find_row_count_mismatch(relations, check)
                diff_expr = "abs(row_count - expected_rows)"
                failure_dfs.append(
                    _format_failures(
                        mismatch_df, F.lit(check_no), diff_expr, mismatch_df.columns
                    )
                )
            case QueryCheck():
                query_df = check.query(*[relations[name] for name in check.reads])
                failure_dfs.append(
                    _format_failures(query_df, F.lit(check_no), "1L", query_df.columns)
                )
            case _:
                raise TypeError(f"cannot run a {type(check).__name__}")
    failure_dfs += [
        _evaluate_row_checks(relations[name], group)
        for name, group in row_checks.items()
    ]
    if value_checks:
        failing_values = _evaluate_value_checks(relations, value_checks)
        failure_dfs.append(
            _format_failures(
                failing_values, F.col("check_no"), "failures", ["value", "row_count"]
            )
        )
    return _named(union_all(failure_dfs), checks)


def find_failing_values(relations: Relations, checks: Sequence[Check]) -> DataFrame:
    """Return values that fail uniqueness, accepted-values or relationship checks, as strings."""
    return _named(_evaluate_value_checks(relations, dict(enumerate(checks))), checks)


def summarize_checks(failures: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check with its total ``failures`` and its ``status``."""
    totals = failures.groupBy(*CHECK_COLUMNS).agg(F.sum("failures").alias("failures"))
    return (
        _build_check_metadata(failures.sparkSession, checks)
        .join(totals, list(CHECK_COLUMNS), "left")
        .fillna({"failures": 0})
        .withColumn(
            "status",
            status_from_conditions("failures >= error_limit", "failures >= warn_limit"),
        )
        .select(*CHECK_COLUMNS, "failures", "status")
    )


def find_row_count_mismatch(relations: Relations, check: EqualRowCount) -> DataFrame:
    """Return one row with ``row_count`` and ``expected_rows`` if they differ, otherwise no rows."""
    actual_df = relations[check.relation].selectExpr("true AS own")
    expected_df = relations[check.other].selectExpr("false AS own")
    return (
        actual_df.union(expected_df)
        .selectExpr("count_if(own) AS row_count", "count_if(NOT own) AS expected_rows")
        .filter("row_count <> expected_rows")
    )


def _evaluate_row_checks(df: DataFrame, checks: Mapping[int, RowCheck]) -> DataFrame:
    failure_flags = {
        f"_fails_{check_no}": (
            F.expr(check.fails) if isinstance(check.fails, str) else check.fails
        )
        for check_no, check in checks.items()
    }
    failed_checks_sql = ", ".join(
        f"if(_fails_{check_no}, {check_no}, NULL)" for check_no in checks
    )
    failing_df = df.withColumns(failure_flags).filter(" OR ".join(failure_flags))
    return _format_failures(
        failing_df,
        F.expr(f"explode(array_compact(array({failed_checks_sql})))"),
        "1L",
        df.columns,
    )


def _evaluate_value_checks(
    relations: Relations, checks: Mapping[int, Check]
) -> DataFrame:
    """Evaluate checks from value counts of each tested column (side 0) and those referencing it."""
    column_groups: dict[tuple[str, str], list[tuple[str, str]]] = {}
    failure_conditions = {}
    for check_no, check in checks.items():
        check_column = (check.relation, check.column)
        tested_column = (
            (check.parent, check.parent_column)
            if isinstance(check, Relationship)
            else check_column
        )
        group = column_groups.setdefault(tested_column, [tested_column])
        failure_count_expr = "1L"
        row_count_expr = "rows_0"
        if isinstance(check, Relationship):
            group.append(check_column)
            failure_count_expr = row_count_expr = f"rows_{len(group) - 1}"
            condition = f"rows_0 = 0 AND {row_count_expr} > 0"
        elif isinstance(check, AcceptedValues):
            condition = (
                f"rows_0 > 0 AND NOT {build_in_predicate('value', check.values)}"
            )
        else:
            condition = "rows_0 > 1"
        failure_conditions[
            f"struct({check_no} AS check_no, {failure_count_expr} AS failures, {row_count_expr} AS row_count)"
        ] = f"(tested = {list(column_groups).index(tested_column)} AND {condition})"
    failed_checks_sql = ", ".join(
        f"if({condition}, {struct_expr}, NULL)"
        for struct_expr, condition in failure_conditions.items()
    )
    return (
        _value_counts(relations, list(column_groups.values()))
        .filter(" OR ".join(failure_conditions.values()))
        .selectExpr("value", f"inline(array_compact(array({failed_checks_sql})))")
    )


def _value_counts(
    relations: Relations, column_groups: Sequence[Sequence[tuple[str, str]]]
) -> DataFrame:
    """Count the rows on each side (``rows_<side>``) per column group (``tested``) and ``value``."""
    stack_args = defaultdict(list)
    for group_index, group in enumerate(column_groups):
        for side, (relation, column) in enumerate(group):
            stack_args[relation].append(
                f"{group_index}, {side}, CAST({column} AS STRING)"
            )
    unpivoted_df = union_all(
        relations[name].selectExpr(
            f"stack({len(args)}, {', '.join(args)}) AS (tested, side, value)"
        )
        for name, args in stack_args.items()
    )
    counts = [
        F.expr(f"count_if(side = {s}) AS rows_{s}")
        for s in range(max(map(len, column_groups)))
    ]
    return (
        unpivoted_df.filter("value IS NOT NULL").groupBy("tested", "value").agg(*counts)
    )


def _format_failures(
    df: DataFrame, check_no: Column, failure_count_expr: str, columns: Sequence[str]
) -> DataFrame:
    non_sensitive_columns = [
        column for column in columns if column not in PERSONAL_COLUMNS + CONTENT_COLUMNS
    ]
    return df.select(
        check_no.alias("check_no"),
        F.expr(f"{failure_count_expr} AS failures"),
        F.to_json(
            F.expr(f"struct({', '.join(non_sensitive_columns)})"), _JSON_OPTIONS
        ).alias("failing_row"),
    )


def _build_check_metadata(spark: SparkSession, checks: Sequence[Check]) -> DataFrame:
    return create_literal_df(
        spark,
        [
            (n, c.suite, c.relation, c.column, c.name, *c.limits)
            for n, c in enumerate(checks)
        ],
        "check_no int, suite string, relation string, column_name string, check_name string,"
        " warn_limit bigint, error_limit bigint",
    )


def _named(failures: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Replace ``check_no`` with ``CHECK_COLUMNS``. The broadcast side has one row per check."""
    detail_columns = [column for column in failures.columns if column != "check_no"]
    check_metadata = F.broadcast(_build_check_metadata(failures.sparkSession, checks))
    return failures.join(check_metadata, "check_no").select(
        *CHECK_COLUMNS, *detail_columns
    )
