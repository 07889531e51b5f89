"""Land file-based sources as is, so the raw layer can serve as a complete input directory."""

from functools import partial

from tutormart.landing.events import land_feed
from tutormart.operators.changes import find_changed_partitions
from tutormart.session import run_concurrently
from tutormart.sources.feed import STREAM_TABLES
from tutormart.sources.raw import RawTables, day_digests
from tutormart.sources.schemas import ENTITY_TABLES, RAW_TABLES
from tutormart.storage.table import Table
from tutormart.storage.warehouse import LOAD_DATE, Warehouse, with_load_date


def copy_source(raw: RawTables, warehouse: Warehouse, name: str) -> Table:
    """Sync one source to the raw layer, preserving duplicate rows.

    Entity tables are overwritten when they change. Event tables are append-only: missing rows from
    new or changed days are appended, so expiring old source files causes no data loss.
    """
    is_entity = name in ENTITY_TABLES
    table = warehouse.table("raw", name, None if is_entity else LOAD_DATE)
    previous_digests = table.notes.get("days")
    current_digests = day_digests(raw.read(name))
    if current_digests == previous_digests:
        return table
    if is_entity:
        return (
            table.overwrite(raw.read(name)).with_notes(days=current_digests).publish()
        )
    changed_days = find_changed_partitions(current_digests, previous_digests)
    new_rows = with_load_date(raw.read_days(name, changed_days))
    if table.partitions.intersection(changed_days):
        new_rows = new_rows.exceptAll(table.read(changed_days))
    return table.append(new_rows).with_notes(days=current_digests).publish()


def land_all(raw: RawTables, warehouse: Warehouse) -> None:
    """Land all eight sources: upsert the two feed-backed tables by id and copy the rest as is."""
    raw = raw.verified(*RAW_TABLES, "sync_records")
    file_sources = [name for name in RAW_TABLES if name not in STREAM_TABLES.values()]
    run_concurrently(
        raw.spark,
        *[partial(land_feed, raw, warehouse, stream) for stream in STREAM_TABLES],
        *[partial(copy_source, raw, warehouse, name) for name in file_sources],
    )
