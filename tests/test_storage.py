"""Tests for table storage, merge operations and scratch space."""

import random
from itertools import count
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tests.comparing import collect_sorted_rows
from tutormart.operators.frames import create_literal_df
from tutormart.operators.merge import (
    KeyViolationError,
    append_distinct,
    update_columns,
    upsert,
    upsert_latest,
)
from tutormart.storage.files import FileSystem
from tutormart.storage.plain import get_plain_copy_path, refresh_plain_copy
from tutormart.storage.scratch import Scratch, get_shared_folder
from tutormart.storage.table import MAX_FOLDERS_PER_PARTITION, Table

TABLE_SCHEMA = "id string, day int, value int"
INITIAL_ROWS = [("a", 1, 10), ("b", 2, 20), ("c", 2, 30), ("d", 3, None)]


@pytest.fixture
def rows(spark):
    return lambda *values, schema=TABLE_SCHEMA: create_literal_df(spark, values, schema)


@pytest.fixture
def table(warehouse, rows) -> Table:
    return (
        warehouse.table("marts", "sample", "day")
        .overwrite(rows(*INITIAL_ROWS))
        .publish()
    )


def reopen_table(table: Table) -> Table:
    return Table.open(table.spark, table.path)


def test_draft_is_invisible_until_published(table, rows):
    snapshot_df = table.read()
    draft = table.overwrite(rows(("z", None, 0))).with_notes(cursor=5)
    assert collect_sorted_rows(draft.read()) == [("z", None, 0)]
    assert (
        collect_sorted_rows(reopen_table(table).read()),
        reopen_table(table).notes,
    ) == (INITIAL_ROWS, {})

    draft.publish()
    assert collect_sorted_rows(reopen_table(table).read([None])) == [("z", None, 0)]
    assert reopen_table(table).notes == {"cursor": 5}
    assert collect_sorted_rows(snapshot_df) == INITIAL_ROWS
    assert reopen_table(table).unused_paths() == table.paths()


def test_second_concurrent_writer_fails_to_publish(table):
    first_draft = table.with_notes(writer=1)
    second_draft = table.with_notes(writer=2)
    first_draft.publish()
    with pytest.raises(FileExistsError):
        second_draft.publish()
    assert reopen_table(table).notes == {"writer": 1}


def test_read_raises_for_missing_table_but_not_for_empty_table(warehouse, rows):
    missing_table = warehouse.table("marts", "sample", "day")
    with pytest.raises(FileNotFoundError):
        missing_table.read()
    assert missing_table.overwrite(rows()).publish().read().dtypes == rows().dtypes


def test_small_appends_are_compacted(warehouse, rows):
    table = warehouse.table("marts", "sample")
    for i in range(MAX_FOLDERS_PER_PARTITION + 1):
        table = table.append(rows(("a", 1, i))).publish()
        assert reopen_table(table).version == i + 1
    assert len(table.folders) == 1
    assert table.read().count() == MAX_FOLDERS_PER_PARTITION + 1


def test_published_tables_can_be_queried_in_sql(spark, warehouse, table):
    warehouse.create_views("marts")
    assert spark.sql("SELECT sum(value) FROM sample WHERE day = 2").first()[0] == 50


def test_data_folders_are_readable_as_plain_parquet(spark, warehouse, rows):
    warehouse.table("exports", "sample").overwrite(rows(("old", 0, 0))).publish()
    warehouse.table("exports", "sample").overwrite(rows(*INITIAL_ROWS)).publish()
    folders = dict(warehouse.data_folders().select("in_use", "folder").collect())
    assert collect_sorted_rows(spark.read.parquet(folders[True])) == INITIAL_ROWS
    assert collect_sorted_rows(spark.read.parquet(folders[False])) == [("old", 0, 0)]


def test_upsert_moves_rows_and_rewrites_only_affected_partitions(table, rows):
    batch = rows(("a", 2, 11), ("e", 3, 50))
    result = upsert(table, batch, "id")
    merged = result.draft.publish()
    expected = [("a", 2, 11), *INITIAL_ROWS[1:], ("e", 3, 50)]
    assert (result.inserted, result.replaced) == (1, 1)
    assert (collect_sorted_rows(merged.read()), merged.partitions) == (
        expected,
        {"2", "3"},
    )
    assert set(table.folders[1:]) < set(merged.folders)
    assert collect_sorted_rows(upsert(merged, batch, "id").draft.read()) == expected


@pytest.mark.parametrize("keys", [["x", "x"], ["x", None]])
def test_upsert_rejects_duplicate_or_null_keys(warehouse, table, rows, keys):
    batch = rows(*[(key, 1, 0) for key in keys])
    for target in (table, warehouse.table("marts", "other", "day")):
        with pytest.raises(KeyViolationError):
            upsert(target, batch, "id")
    assert warehouse.tables("marts") == {"sample": table}


def test_upsert_evolves_schema_to_match_batch(table, rows):
    result = upsert(
        table, rows(("b", 2, "new"), schema="id string, day int, note string"), "id"
    )
    expected = [("a", 1, None), ("b", 2, "new"), ("c", 2, None), ("d", 3, None)]
    assert collect_sorted_rows(reopen_table(result.draft.publish()).read()) == expected

    reverted = upsert(reopen_table(table), rows(("c", 2, 31)), "id").draft
    assert collect_sorted_rows(reverted.read()) == [
        ("a", 1, None),
        ("b", 2, None),
        ("c", 2, 31),
        ("d", 3, None),
    ]


def test_column_type_change_casts_existing_rows(table, rows):
    draft = table.append(
        rows(("e", 4, "many"), schema="id string, day int, value string")
    )
    assert [value for *_, value in collect_sorted_rows(draft.read())] == [
        "10",
        "20",
        "30",
        None,
        "many",
    ]


def test_upsert_latest_ignores_stale_rows(table, rows):
    batch = rows(
        ("a", 0, 99), ("b", 3, 1), ("b", 3, 2), ("c", 2, 29), ("e", 1, 5), ("e", 1, 5)
    )
    merged = upsert_latest(table, batch, "id", ["day"])
    assert collect_sorted_rows(merged.read()) == [
        INITIAL_ROWS[0],
        ("b", 3, 2),
        *INITIAL_ROWS[2:],
        ("e", 1, 5),
    ]


def test_append_distinct_treats_nulls_as_equal(table, rows):
    batch = rows(("d", 3, None), ("e", 3, None), ("e", 3, None))
    assert collect_sorted_rows(append_distinct(table, batch).read()) == [
        *INITIAL_ROWS,
        ("e", 3, None),
    ]


def test_update_columns_can_set_null_and_inserts_nothing(table, rows):
    updated = update_columns(table, rows(("b", 2, None), ("x", 2, 1)), "id").publish()
    assert collect_sorted_rows(updated.read()) == [
        INITIAL_ROWS[0],
        ("b", 2, None),
        *INITIAL_ROWS[2:],
    ]
    assert updated.partitions_changed_since(table.version) == {"2"}


def test_repeated_small_upserts_match_reference_dict_without_full_rewrite(
    warehouse, rows
):
    rng = random.Random(1)
    expected = {f"k{n}": (n % 2 or None, 0) for n in range(20_000)}
    table = warehouse.table("marts", "sample", "day")
    initial_table = table = table.overwrite(
        rows(*[(k, *v) for k, v in expected.items()])
    ).publish()
    for value in range(1, MAX_FOLDERS_PER_PARTITION + 2):
        ids = [0, 1, *rng.sample(range(22_000), 6)]
        batch = {f"k{n}": (rng.choice([1, None]), value) for n in ids}
        batch_df = rows(*[(k, *v) for k, v in batch.items()])
        merged = upsert_latest(table, batch_df, "id", ["value"]) if value % 2 else None
        table = (merged or upsert(table, batch_df, "id").draft).publish()
        expected |= batch
    assert set(initial_table.folders) < set(table.folders) and len(table.tombstones) < 8
    assert {r.id for r in table.rows_changed_since(1).collect()} == {
        key for key, (_, value) in expected.items() if value
    }
    compacted = table.compacted()
    assert not compacted.tombstones
    for version in (reopen_table(table), compacted):
        assert collect_sorted_rows(version.read()) == sorted(
            (k, *v) for k, v in expected.items()
        )


def test_plain_copy_refresh_recovers_from_interruption_without_duplicates(
    spark, table, rows, monkeypatch
):
    def read_plain_copy():
        return collect_sorted_rows(
            spark.read.parquet(get_plain_copy_path(table)).select("id", "day", "value")
        )

    refresh_plain_copy(table)
    unchanged_files = sorted(Path(get_plain_copy_path(table), "day=3").iterdir())
    merged = upsert(table, rows(("a", 2, 11), ("e", None, 5)), "id").draft.publish()
    original_move = FileSystem.move
    move_counter = count()

    def move_or_fail(fs, source, target):
        if next(move_counter) == 5:
            raise RuntimeError("stopped by the test")
        original_move(fs, source, target)

    monkeypatch.setattr(FileSystem, "move", move_or_fail)
    with pytest.raises(RuntimeError, match="stopped by the test"):
        refresh_plain_copy(merged)
    assert read_plain_copy() == INITIAL_ROWS
    refresh_plain_copy(merged)
    assert read_plain_copy() == [("a", 2, 11), *INITIAL_ROWS[1:], ("e", None, 5)]
    assert (
        sorted(Path(get_plain_copy_path(table), "day=3").iterdir()) == unchanged_files
    )

    for expected_rows in ([], INITIAL_ROWS):
        refresh_plain_copy(
            reopen_table(table).overwrite(rows(*expected_rows)).publish()
        )
        assert read_plain_copy() == expected_rows


def test_scratch_removes_only_its_own_folder(spark, rows):
    with Scratch(spark) as outer:
        outer_df = outer.keep(rows(*INITIAL_ROWS))
        with Scratch(spark) as inner:
            inner_file = Path(urlparse(inner.keep(outer_df).inputFiles()[0]).path)
            assert inner_file.is_relative_to(urlparse(get_shared_folder(spark)).path)
        assert not inner_file.exists()
        assert collect_sorted_rows(outer_df) == INITIAL_ROWS


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
