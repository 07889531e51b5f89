"""Tests for data quality checks on custom tables, stored failures and the daily load gate."""

import json
from datetime import date

import pytest

from tests.comparing import collect_sorted_rows, run_spec_query
from tests.samples import write_raw_tables, march, make_message
from tutormart.operators.frames import create_literal_df
from tutormart.quality import checks
from tutormart.quality.evaluation import find_failing_rows, summarize_checks
from tutormart.quality.load_gate import daily_load_gate
from tutormart.quality.report import dq_failing_rows, dq_source_checks
from tutormart.quality.status import FailureThresholds, QualityError, raise_on_errors


@pytest.fixture
def relations(spark):
    orders = [
        (1, "it's", 5),
        (1, "a\\b", -1),
        (1, "x", None),
        (None, "x", -2),
        (None, None, 0),
    ]
    return {
        "orders": create_literal_df(spark, orders, "id int, shop string, amount int"),
        "shops": create_literal_df(
            spark, [("it's",), ("it's",), (None,)], "code string"
        ),
    }


def test_failure_counts_per_check_type(relations):
    suite = [
        *checks.keys("orders", "id"),
        *checks.non_negative("orders", "amount"),
        checks.AcceptedValues("orders", "shop", ["it's", "a\\b"]),
        checks.Relationship("orders", "shop", "shops", "code"),
        checks.EqualRowCount("shops", checks.WHOLE_ROW, "orders"),
        checks.QueryCheck(
            "orders", checks.WHOLE_ROW, lambda df: df.filter("id = 1"), name="ones"
        ),
        checks.rule("orders", "huge", "amount > 100"),
    ]
    failures_df = find_failing_rows(relations, suite)
    assert dict(
        summarize_checks(failures_df, suite).select("check_name", "failures").collect()
    ) == {
        "not_null": 2,
        "unique": 1,
        "non_negative": 2,
        "accepted_values": 1,
        "relationships": 3,
        "equal_rowcount": 2,
        "ones": 3,
        "huge": 0,
    }
    failing_rows = [
        (r.check_name, json.loads(r.failing_row)) for r in failures_df.collect()
    ]
    assert ("unique", {"value": "1", "row_count": 3}) in failing_rows
    assert ("non_negative", {"id": None, "shop": "x", "amount": -2}) in failing_rows


def test_failure_thresholds_are_inclusive(relations):
    thresholds = {
        "pass": FailureThresholds(3, 4),
        "warn": FailureThresholds(2, 3),
        "error": FailureThresholds(1, 2),
    }
    suite = [
        checks.rule("orders", name, "id IS NULL", threshold)
        for name, threshold in thresholds.items()
    ]
    report_df = summarize_checks(find_failing_rows(relations, suite), suite)
    assert all(result.status == result.check_name for result in report_df.collect())
    raise_on_errors(report_df.filter("check_name <> 'error'"))
    with pytest.raises(QualityError):
        raise_on_errors(report_df)


def test_suite_overwrites_only_its_own_stored_failures(
    spark, awkward_dir, sound_dir, warehouse
):
    def get_failure_counts():
        failures_df = dq_failing_rows(spark, awkward_dir, warehouse.folder)
        return collect_sorted_rows(
            failures_df.groupBy("suite", "relation", "column_name", "check_name").sum()
        )

    expected = [
        r[:5]
        for r in collect_sorted_rows(run_spec_query("quality_report", awkward_dir))
        if r[4] > 0
    ]
    assert get_failure_counts() == expected
    dq_source_checks(spark, sound_dir, warehouse.folder)
    assert get_failure_counts() == [
        result for result in expected if result[0] != "source"
    ]
    assert warehouse.table("tests", "quality_report").read().count() == 107


def test_newly_failing_partition_moves_from_staging_to_quarantine(
    spark, inbox, warehouse
):
    def count_by_load_date(layer, table_name):
        return dict(
            warehouse.table(layer, table_name)
            .read()
            .groupBy("load_date")
            .count()
            .collect()
        )

    first_day = date(2026, 3, 1)
    second_day = date(2026, 3, 2)
    valid_messages = [
        make_message(f"m{day}", extracted_at=march(day, 23, 59)) for day in (1, 2)
    ]
    input_dir = write_raw_tables(inbox, {"raw_messages": valid_messages})
    for _ in range(2):
        daily_load_gate(spark, input_dir, warehouse.folder)
        assert count_by_load_date("staging", "gated_messages") == {
            first_day: 1,
            second_day: 1,
        }

    invalid_messages = [
        make_message(f"bad{n}", prompt_tokens=0, extracted_at=march(2))
        for n in range(10)
    ]
    write_raw_tables(inbox, {"raw_messages": invalid_messages})
    audit_df = daily_load_gate(spark, input_dir, warehouse.folder, days=[second_day])
    assert collect_sorted_rows(audit_df) == [(second_day, 11, 0, 0, 10, 0, "error", 0)]
    assert count_by_load_date("staging", "gated_messages") == {first_day: 1}
    assert count_by_load_date("quarantine", "held_messages") == {second_day: 11}
