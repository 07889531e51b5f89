"""Tests for reading warehouse tables from their stable paths with a plain Parquet reader."""

import pyarrow.parquet as pq

from tests.comparing import collect_sorted_rows, run_spec_query
from tests.samples import write_raw_tables, march, make_message
from tutormart.plans.export import bi_message_extract
from tutormart.plans.fact_load import fct_messages_incremental
from tutormart.plans.publish import dim_date, publish_marts
from tutormart.quality.failure_tables import dq_failure_tables


def test_mart_paths_are_stable_across_rebuilds_and_merges(
    spark, inbox, sound_dir, warehouse
):
    early_message = make_message(
        "m0", conversation_id="gone", created_at=march(3), extracted_at=march(4)
    )
    summary_df = publish_marts(
        spark,
        write_raw_tables(inbox, {"raw_messages": [early_message]}),
        warehouse.folder,
    )
    assert collect_sorted_rows(summary_df.drop("column_names")) == [
        (1, "dim_date", 4018, 4018, 1, 0.002),
        (1, "dim_models", 2, 2, 1, 0.002),
        (1, "dim_users", 1, 1, 0, 0.0),
        (1, "fct_messages", 1, 1, 1, 0.002),
        (2, "dim_date", 4018, 4018, 3, 0.006),
        (2, "dim_models", 2, 2, 3, 0.006),
        (2, "dim_users", 2, 2, 2, 0.004),
        (2, "fct_messages", 3, 3, 3, 0.006),
    ]
    for mart in summary_df.collect():
        assert mart.column_names.split(",") == sorted(
            run_spec_query(mart.relation, inbox).column_names
        )

    write_raw_tables(
        inbox, {"raw_messages": [make_message("m0", created_at=march(14))]}
    )
    fct_messages_incremental(spark, sound_dir, warehouse.folder)
    fact_rows = pq.read_table(
        f"{warehouse.folder}/marts/fct_messages.parquet"
    ).to_pylist()
    expected = [("m0", 20260314), ("m1", 20260315), ("m2", 20260305)]
    assert sorted((row["message_id"], row["date_key"]) for row in fact_rows) == expected


def test_bi_extract_overwrites_previous_extract(spark, inbox, sound_dir, warehouse):
    bi_message_extract(spark, sound_dir, warehouse.folder)
    bi_message_extract(
        spark,
        write_raw_tables(inbox, {"raw_messages": [make_message("m3")]}),
        warehouse.folder,
    )
    extract = pq.read_table(f"{warehouse.folder}/exports/bi_message_extract.parquet")
    assert sorted(extract["message_id"].to_pylist()) == ["m1", "m2", "m3"]


def test_reports_messages_outside_date_dimension(spark, inbox, sound_dir, warehouse):
    write_raw_tables(
        inbox,
        {"raw_messages": [make_message("m3", created_at=march(1).replace(year=2031))]},
    )
    assert dim_date(spark, sound_dir, warehouse.folder).count() == 4018
    assert collect_sorted_rows(
        warehouse.table("tests", "calendar_coverage").read()
    ) == [(1, 3)]


def test_each_check_writes_failure_table_with_its_own_schema(
    spark, awkward_dir, warehouse
):
    summary_df = dq_failure_tables(spark, awkward_dir, warehouse.folder)
    summary_by_check = {row[:3]: row for row in summary_df.collect()}
    expected_report = run_spec_query("quality_report", awkward_dir).to_pylist()
    assert len(summary_by_check) == len(expected_report) == 107
    for check in expected_report:
        summary = summary_by_check[
            check["relation"], check["column_name"], check["check_name"]
        ]
        counts_distinct_values = check["check_name"] in ("unique", "accepted_values")
        assert (
            summary.stored_rows if counts_distinct_values else summary.affected_rows
        ) == check["failures"]

    expected_columns = {
        ("raw_users", "id", "not_null"): "created_at,extracted_at,id",
        ("raw_messages", "id", "unique"): "id,row_count",
        ("fct_messages", "*", "equal_rowcount"): "expected_rows,row_count",
        (
            "fct_messages",
            "*",
            "cost_sum",
        ): "calculated_total_cost,message_id,total_cost",
        ("stg_models", "*", "time_fallback"): "extracted_at,model_id",
    }
    assert {
        key: summary_by_check[key].stored_columns for key in expected_columns
    } == expected_columns
    plan_failures = pq.read_table(
        f"{warehouse.folder}/tests/failures/raw_plans/accepted_values_id.parquet"
    )
    assert collect_sorted_rows(plan_failures) == [
        ("plan_old", 1),
        ("plan_promo", 1),
        ("unknown_plan", 1),
    ]
