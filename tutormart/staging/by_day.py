"""Incremental staging for the two large relations, partitioned by load date."""

from tutormart.domain import UNKNOWN_EXTRACTED_AT
from tutormart.operators.changes import find_changed_partitions
from tutormart.sources.raw import RawTables, day_digests
from tutormart.staging.messages import stage_conversations, stage_messages
from tutormart.storage.table import Table
from tutormart.storage.warehouse import LOAD_DATE, Warehouse, with_load_date

# Relations where each row derives from one raw row, mapped to (source table, transform).
STAGED_BY_DAY = {
    "stg_messages": ("raw_messages", stage_messages),
    "stg_conversations": ("raw_conversations", stage_conversations),
}


def restage(
    raw: RawTables, warehouse: Warehouse, name: str, full_refresh: bool = False
) -> Table:
    """Stage only new or changed days and return an unpublished draft of the full relation.

    If the source is a landed table partitioned by load date, changed days are detected without a
    scan and written without a shuffle.
    """
    source_name, transform = STAGED_BY_DAY[name]
    table = warehouse.table("staging", name, LOAD_DATE)
    landed_table = raw.landed(source_name)
    use_source_partitions = (
        bool(landed_table)
        and landed_table.partition_by == LOAD_DATE
        and not raw.extracted_until
    )
    previous_digests = None if full_refresh else table.notes.get("days")
    current_digests = (
        landed_table.partition_digests()
        if use_source_partitions
        else day_digests(raw.read(source_name))
    )
    if current_digests == previous_digests:
        return table
    # The transform re-adds the unknown member, so always overwrite its partition.
    days = {
        *find_changed_partitions(current_digests, previous_digests),
        str(UNKNOWN_EXTRACTED_AT.date()),
    }
    changed_df = (
        landed_table.read(days)
        if use_source_partitions
        else raw.read_days(source_name, days & current_digests.keys())
    )
    staged_df = with_load_date(transform(changed_df))
    replaced_partitions = days | (table.partitions - current_digests.keys())
    return table.append(
        staged_df, replaced_partitions, is_grouped=use_source_partitions
    ).with_notes(days=current_digests)
