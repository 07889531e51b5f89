"""Tests for the daily and gated builds across multiple runs, and for the CLI."""

import inspect

import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_results_equal, collect_sorted_rows, run_spec_query
from tests.samples import write_raw_tables, march, make_message, make_row
from tests.stopping import stopped_before_publishing
from tutormart.jobs import JOBS
from tutormart.marts.star import MARTS
from tutormart.plans.build import daily_build, gated_build
from tutormart.sources.raw import RawTables
from tutormart.sources.schemas import SchemaMismatchError
from tutormart.staging.by_day import restage
from tutormart.storage.warehouse import LAYERS, LOAD_DATE, Warehouse


def snapshot_warehouse(warehouse: Warehouse) -> dict[str, list[tuple]]:
    return {
        f"{layer}/{name}": collect_sorted_rows(table.read())
        for layer in LAYERS
        for name, table in warehouse.tables(layer).items()
    }


@pytest.fixture(scope="module")
def built(spark, awkward_dir, tmp_path_factory) -> Warehouse:
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("built")))
    daily_build(spark, awkward_dir, warehouse.folder)
    return warehouse


def test_build_stores_no_pii_or_message_text(built):
    snapshot = snapshot_warehouse(built)
    assert {f"marts/{name}" for name in MARTS} | {
        "snapshots/models_snapshot"
    } <= snapshot.keys()
    assert (
        snapshot["tests/check_failures"]
        and len(snapshot["tests/source_freshness"]) == 6
    )
    for sensitive_marker in ("made-up", "Made Up", "fake$", "https:", "@"):
        assert sensitive_marker not in repr(snapshot)


def test_rerun_after_interrupted_build_is_idempotent(spark, built, awkward_dir):
    before = snapshot_warehouse(built)
    with stopped_before_publishing("fct_messages"):
        daily_build(spark, awkward_dir, built.folder)
    assert_results_equal(
        daily_build(spark, awkward_dir, built.folder),
        run_spec_query("daily_build", awkward_dir),
    )
    assert snapshot_warehouse(built) == before


@pytest.mark.parametrize(
    "job",
    [
        "usage_by_plan",
        "user_usage_summary",
        "cost_by_model_version",
        "free_tier_overruns",
        "bi_message_extract",
        "dq_mart_checks",
    ],
)
def test_reports_read_published_marts(spark, built, awkward_dir, job):
    result_df = JOBS[job](spark, built.folder)
    assert not any("raw_messages" in path for path in result_df.inputFiles())
    assert_results_equal(result_df, run_spec_query(job, awkward_dir))


def test_subsequent_builds_are_incremental_unless_full_refresh(
    spark, inbox, sound_dir, warehouse
):
    def run_build(**options):
        summary = daily_build(spark, sound_dir, warehouse.folder, **options).collect()
        return {r.relation: (r.row_count, r.errors) for r in summary}

    assert run_build()["fct_messages"] == (2, 0)
    updated_model = make_row("raw_models", "small", updated_at=march(15))
    new_messages = [
        make_message("recent"),
        make_message("behind_the_lookback", created_at=march(2)),
    ]
    write_raw_tables(
        inbox, {"raw_models": [updated_model], "raw_messages": new_messages}
    )
    merged_counts = run_build()
    assert (merged_counts["fct_messages"], merged_counts["dim_models"]) == (
        (3, 1),
        (3, 0),
    )
    assert run_build(full_refresh=True)["fct_messages"] == (4, 0)


def test_restages_only_new_and_changed_partitions(spark, inbox, warehouse):
    raw = RawTables(spark, str(inbox))
    write_raw_tables(
        inbox,
        {
            "raw_messages": [
                make_message("m", extracted_at=march(day)) for day in (1, 2)
            ]
        },
    )
    first = restage(raw, warehouse, "stg_messages").publish()
    write_raw_tables(
        inbox,
        {
            "raw_messages": [
                make_message("t", extracted_at=march(day)) for day in (2, 3)
            ]
        },
    )
    second = restage(raw, warehouse, "stg_messages").publish()
    assert second.partitions_changed_since(first.version) == {
        "2026-03-02",
        "2026-03-03",
    }
    assert_results_equal(
        second.read().drop(LOAD_DATE), run_spec_query("stg_messages", inbox)
    )
    assert restage(raw, warehouse, "stg_messages") == second
    assert restage(raw.until(march(1)), warehouse, "stg_messages").partitions == {
        "2026-03-01"
    }


def test_build_fails_on_schema_mismatch(spark, inbox, sound_dir, warehouse):
    path = inbox / "raw_app_reviews.parquet" / "000.parquet"
    reviews = pq.read_table(path).drop_columns("created_at")
    pq.write_table(
        reviews.set_column(2, "rating", reviews["rating"].cast("string")), path
    )
    with pytest.raises(
        SchemaMismatchError, match="rating is string.*created_at is missing"
    ):
        daily_build(spark, sound_dir, warehouse.folder)
    assert snapshot_warehouse(warehouse) == {}


def test_gated_build_keeps_last_valid_mart_versions(spark, inbox, sound_dir, warehouse):
    def build_and_get_issues():
        result_df = gated_build(spark, sound_dir, warehouse.folder)
        assert_results_equal(result_df, run_spec_query("gated_build", sound_dir))
        non_passing_rows = result_df.filter("status <> 'pass'").collect()
        return {r.relation: (r.status, r.blocked_by) for r in non_passing_rows}

    def get_mart_versions():
        return {
            name: table.version for name, table in warehouse.tables("marts").items()
        }

    write_raw_tables(
        inbox, {"raw_conversations": [make_row("raw_conversations", None)]}
    )
    warning = {"raw_conversations": ("warn", None)}
    assert build_and_get_issues() == warning
    assert get_mart_versions() == dict.fromkeys(MARTS, 1)

    write_raw_tables(
        inbox,
        {
            "raw_messages": [
                make_message("far_off", created_at=march(1).replace(year=2040))
            ]
        },
    )
    expected_issues = warning | {"fct_messages": ("error", None)}
    assert build_and_get_issues() == expected_issues
    assert get_mart_versions() == dict.fromkeys(MARTS, 2) | {"fct_messages": 1}

    write_raw_tables(inbox, {"raw_plans": [make_row("raw_plans", "plan_secret")]})
    assert build_and_get_issues() == expected_issues | {
        "raw_plans": ("error", None),
        "stg_plans": ("skipped", "raw_plans"),
        "dim_users": ("skipped", "stg_plans"),
    }
    assert get_mart_versions() == {
        "dim_date": 3,
        "dim_models": 3,
        "dim_users": 2,
        "fct_messages": 1,
    }
    failures_df = warehouse.table("tests", "check_failures").read()
    assert {r.relation for r in failures_df.collect()} == {
        *expected_issues,
        "raw_plans",
    }
