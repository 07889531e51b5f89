"""Plain Parquet folders at fixed paths, for readers that do not use this library.

New data is written to a work directory and renamed into place; the data it replaces is moved out
and retained. Readers see either the complete old data or the complete new data, except for a brief
window between renames when the path does not exist.
"""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame

from tutormart.storage.files import FileSystem
from tutormart.storage.table import Table

# Hidden marker file that records which table version the copy contains.
_VERSION_FILE = "_version"


def get_plain_copy_path(table: Table) -> str:
    """Return the path of a table's plain copy: ``<name>.parquet``, next to the table."""
    return f"{table.path}.parquet"


def replace_folder(df: DataFrame, target_path: str, aside: str) -> None:
    """Replace ``target_path`` with ``df``, using ``aside`` to stage new data and retain the old."""
    fs = FileSystem(df.sparkSession, target_path)
    work_dir = f"{aside}/{uuid4().hex}"
    df.write.parquet(f"{work_dir}/new")
    _move_all(fs, [(target_path, f"{work_dir}/old"), (f"{work_dir}/new", target_path)])


def refresh_plain_copy(table: Table) -> None:
    """Sync the plain copy to a published version, writing only changed partitions if possible."""
    copy_path = get_plain_copy_path(table)
    work_dir = f"{table.path}/replaced/{uuid4().hex}"
    fs = FileSystem(table.spark, copy_path)
    marker_path = f"{copy_path}/{_VERSION_FILE}"
    copy_version = int(fs.read_text(marker_path)) if fs.exists(marker_path) else 0
    if copy_version >= table.version:
        return
    is_partitioned = bool(table.partition_by and table.folders)
    previous = Table.open(table.spark, table.path, version=copy_version)
    is_incremental = (
        is_partitioned
        and bool(previous.folders)
        and _schema_string(previous) == _schema_string(table)
    )
    changed_partitions = (
        table.partitions_changed_since(copy_version) if is_incremental else None
    )
    writer = table.read(changed_partitions).write
    (writer.partitionBy(table.partition_by) if is_partitioned else writer).parquet(
        f"{work_dir}/new"
    )
    fs.create_text(f"{work_dir}/new", _VERSION_FILE, str(table.version))
    if not is_incremental:
        _move_all(fs, [(copy_path, f"{work_dir}/old"), (f"{work_dir}/new", copy_path)])
        return
    moves = [(copy_path, f"{work_dir}/patched")]
    for name in [
        _VERSION_FILE,
        *(f"{table.partition_by}={value}" for value in changed_partitions),
    ]:
        patched_path = f"{work_dir}/patched/{name}"
        moves += [
            (patched_path, f"{work_dir}/old/{name}"),
            (f"{work_dir}/new/{name}", patched_path),
        ]
    _move_all(fs, [*moves, (f"{work_dir}/patched", copy_path)])


def list_replaced_copies(table: Table) -> list[str]:
    """List folders left by a table's previous plain copies, which a retention policy may expire."""
    folder = f"{table.path}/replaced"
    return [
        f"{folder}/{name}" for name in FileSystem(table.spark, folder).names(folder)
    ]


def _schema_string(table: Table) -> str:
    return table.schema.simpleString()


def _move_all(fs: FileSystem, moves: Sequence[tuple[str, str]]) -> None:
    """Rename each source that exists, rolling back all completed renames if one fails."""
    completed_moves = []
    try:
        for source, target in moves:
            if fs.exists(source):
                fs.move(source, target)
                completed_moves.append((source, target))
    except BaseException:
        for source, target in reversed(completed_moves):
            fs.move(target, source)
        raise
