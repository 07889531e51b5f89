"""Tests comparing SCD Type 2 history to a reference implementation that applies one extract at a time."""

import random

import pytest

from tests.comparing import assert_results_equal, collect_sorted_rows, run_spec_query
from tests.samples import write_raw_tables, march, make_row
from tests.stopping import stopped_before_publishing
from tutormart.operators.frames import create_literal_df
from tutormart.operators.history import (
    EXTRACT_COLUMNS,
    apply_scd2_extracts,
    get_history_as_of,
)
from tutormart.plans.publish import dim_models, models_snapshot

EXTRACTS_SCHEMA = (
    "id int, updated_at timestamp_ntz, price int, extracted_at timestamp_ntz"
)


def reference_scd2_versions(rows):
    versions = {}
    for extract_ts in sorted({extracted_at for *_, extracted_at in rows}):
        extract = {
            key: (updated_at, price)
            for key, updated_at, price, ts in rows
            if ts == extract_ts
        }
        for key in extract.keys() | versions.keys():
            latest = versions[key][-1] if key in versions else None
            is_current = latest is not None and latest["to"] is None
            if key not in extract:
                latest["to"] = latest["to"] or max(extract_ts, latest["from"])
            elif not is_current or extract[key][0] > latest["edited"]:
                updated_at, price = extract[key]
                valid_from = (
                    max(updated_at, latest["to"] or latest["from"])
                    if latest
                    else updated_at
                )
                if is_current:
                    latest["to"] = valid_from
                version = {
                    "edited": updated_at,
                    "price": price,
                    "from": valid_from,
                    "to": None,
                }
                versions.setdefault(key, []).append(version)
    return [
        (key, version_no, *version.values())
        for key in sorted(versions)
        for version_no, version in enumerate(versions[key], start=1)
    ]


@pytest.mark.parametrize("extracts_per_run", [12, 5, 1])
def test_history_is_independent_of_extract_batch_size(spark, extracts_per_run):
    rng = random.Random(7)
    rows = [
        (key, march(rng.randint(1, day + 3)), rng.randrange(100), march(day))
        for day in range(1, 13)
        for key in range(150)
        if rng.random() < 0.7
    ]
    history_df = None
    for start_day in range(1, 13, extracts_per_run):
        batch = [
            r for r in rows if start_day <= r[-1].day < start_day + extracts_per_run
        ]
        updated_df = apply_scd2_extracts(
            create_literal_df(spark, batch, EXTRACTS_SCHEMA), "id", history_df
        )
        history_df = create_literal_df(
            spark, collect_sorted_rows(updated_df), updated_df.schema
        )
    assert collect_sorted_rows(
        history_df.drop(*EXTRACT_COLUMNS)
    ) == reference_scd2_versions(rows)
    as_of_df = get_history_as_of(history_df, march(7)).drop(*EXTRACT_COLUMNS)
    assert collect_sorted_rows(as_of_df) == reference_scd2_versions(
        [r for r in rows if r[-1] <= march(7)]
    )


def test_reinserted_model_reuses_surrogate_key_without_overlapping_validity(
    spark, inbox, warehouse
):
    extracts = [("small", 2), ("large", 3), ("small", 4)]
    models = [
        make_row("raw_models", model_id, extracted_at=march(day))
        for model_id, day in extracts
    ]
    versions_df = dim_models(
        spark, write_raw_tables(inbox, {"raw_models": models}), warehouse.folder
    )
    first, second = (
        versions_df.filter("model_id = 'small'").orderBy("version_no").collect()
    )
    assert first.model_sk == second.model_sk
    assert (first.valid_from, first.valid_to, second.valid_from) == (
        march(1),
        march(3),
        march(3),
    )
    assert (first.is_current, second.is_current, second.valid_to.year) == (
        False,
        True,
        2100,
    )


def test_snapshot_does_not_require_earlier_extracts(
    spark, tmp_path, warehouse, awkward, awkward_dir
):
    early_rows = [r for r in awkward["raw_models"] if r["extracted_at"] < march(9)]
    late_rows = [r for r in awkward["raw_models"] if r not in early_rows]
    early_dir = write_raw_tables(tmp_path / "early", {"raw_models": early_rows})
    late_dir = write_raw_tables(tmp_path / "late", {"raw_models": late_rows})
    before_df = models_snapshot(spark, early_dir, warehouse.folder)

    with stopped_before_publishing("models_snapshot"):
        models_snapshot(spark, late_dir, warehouse.folder)
    assert_results_equal(
        warehouse.model_history_table().read().drop(*EXTRACT_COLUMNS), before_df
    )

    for _ in range(2):
        history_df = models_snapshot(spark, late_dir, warehouse.folder)
        assert_results_equal(history_df, run_spec_query("models_snapshot", awkward_dir))
    assert warehouse.table("snapshots", "models_snapshot").version == 2
