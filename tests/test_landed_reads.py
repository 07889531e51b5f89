"""Tests that reading and staging a landed table do not shuffle its rows. All messages are synthetic."""

from pathlib import Path
from urllib.parse import urlparse

from tests.comparing import assert_results_equal, collect_sorted_rows
from tests.measuring import measure_shuffle_rows
from tests.samples import make_df, march, make_message
from tutormart.landing.events import upsert_latest_rows
from tutormart.operators.merge import upsert
from tutormart.sources.raw import RawTables
from tutormart.staging.by_day import restage
from tutormart.staging.messages import stage_messages
from tutormart.storage.warehouse import LOAD_DATE


def test_read_with_many_tombstones_does_not_shuffle_stored_rows(
    spark, warehouse, tmp_path, monkeypatch, as_if_large
):
    stored_df = spark.range(20_000).selectExpr(
        "id", "int(id % 2) AS day", "false AS is_revised"
    )
    updates_df = stored_df.filter("id % 37 = 0").selectExpr(
        "id", "day", "true AS is_revised"
    )
    table = warehouse.table("marts", "sample", "day").overwrite(stored_df).publish()
    table = upsert(table, updates_df, "id").draft.publish()
    monkeypatch.setattr("tutormart.storage.table.MAX_BROADCAST_TOMBSTONES", 100)

    def read_and_verify():
        assert collect_sorted_rows(table.read()) == [
            (n, n % 2, n % 37 == 0) for n in range(20_000)
        ]

    assert measure_shuffle_rows(spark, read_and_verify, tmp_path / "log") < 100
    assert_results_equal(
        table.rows_changed_since(1), updates_df.union(stored_df.filter("id % 37 = 0"))
    )


def test_restage_avoids_shuffle_and_skips_unchanged_partitions(
    spark, warehouse, tmp_path
):
    raw = RawTables(spark, f"{warehouse.folder}/raw")

    def land(rows):
        table = warehouse.table("raw", "raw_messages", LOAD_DATE)
        return upsert_latest_rows(table, make_df(spark, "raw_messages", rows)).publish()

    def stage():
        return restage(raw, warehouse, "stg_messages").publish()

    land([make_message(f"m{n}", extracted_at=march(1 + n % 3)) for n in range(60)])
    assert measure_shuffle_rows(spark, stage, tmp_path / "log") == 0

    landed_table = land(
        [make_message("m0", prompt_tokens=7), make_message("m3", prompt_tokens=0)]
    )
    expected = stage_messages(raw.read("raw_messages")).toArrow()
    # Corrupt an unchanged partition so the test fails if it is read again.
    Path(urlparse(landed_table.read(["2026-03-02"]).inputFiles()[0]).path).write_text(
        "no longer Parquet"
    )
    staged_table = stage()
    assert_results_equal(staged_table.read().drop(LOAD_DATE), expected)
    assert staged_table.partitions_changed_since(1) == {"2026-03-01", "2026-03-15"}
    assert stage().version == staged_table.version
