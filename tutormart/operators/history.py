"""SCD Type 2 history: one row per version of a key, with its validity interval."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tutormart.functions.times import timestamp_literal
from tutormart.operators.ordered import Timeline

# Timestamps of the extracts that opened and closed a version.
EXTRACT_COLUMNS = ("opened_by", "closed_by")

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def apply_scd2_extracts(
    extracts: DataFrame, key: str, history: DataFrame | None = None
) -> DataFrame:
    """Apply any number of full extracts to an SCD2 history, as if sequentially and oldest first.

    Rows with the same ``extracted_at`` form one extract, in which keys must be unique. A version
    opens when a key has no open version or its ``updated_at`` has increased, and closes when it is
    superseded or the key is missing from an extract. Timestamps never decrease within a key, so
    its versions cannot overlap.

    Returns the key, ``version_no``, the attributes as of the start of each version,
    ``valid_from``, ``valid_to`` (null while open), and the timestamps of the opening and closing
    extracts. ``history`` is a previous result of this function; if given, ``extracts`` must be
    newer than the extracts already applied to it.
    """
    attributes = [
        column for column in extracts.columns if column not in (key, "extracted_at")
    ]
    event_window = f"OVER (PARTITION BY {key} ORDER BY event_no)"
    return (
        detect_change_events(extracts, key, history)
        .selectExpr(
            key,
            f"CAST(count_if(opens) {event_window} AS INT) AS version_no",
            *attributes,
            "effective_at AS valid_from",
            f"lead(effective_at) {event_window} AS valid_to",
            "extracted_at AS opened_by",
            f"lead(extracted_at) {event_window} AS closed_by",
            "opens",
        )
        .filter("opens")
        .drop("opens")
    )


def get_history_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Roll back a result of ``apply_scd2_extracts`` to exclude extracts later than ``as_of``."""
    opened_later, closed_later = (
        F.col(name) > timestamp_literal(as_of) for name in EXTRACT_COLUMNS
    )
    return history.filter(~opened_later.eqNullSafe(True)).withColumn(
        "valid_to", F.when(closed_later, None).otherwise(F.col("valid_to"))
    )


def detect_change_events(
    extracts: DataFrame, key: str, history: DataFrame | None = None
) -> DataFrame:
    """Return one row per change event: a key opens a version (``opens``) or is deleted.

    ``event_no`` orders a key's events, ``extracted_at`` identifies the extract in which the event
    was detected, and ``effective_at`` is when it took effect. All windows are partitioned by key
    and a key has at most one row per extract, so they share one shuffle and have no hot keys.
    """
    attributes = [column for column in extracts.columns if column != "extracted_at"]
    records = extracts.selectExpr(
        "*",
        "CAST(NULL AS INT) AS version_no",
        "updated_at AS valid_from",
        "CAST(NULL AS TIMESTAMP_NTZ) AS valid_to",
        "extracted_at AS opened_by",
        "CAST(NULL AS TIMESTAMP_NTZ) AS closed_by",
    )
    if history is not None:
        # Replay stored versions as a single extract that precedes all others.
        stored_versions = history.withColumn(
            "extracted_at", timestamp_literal(datetime.min)
        )
        records = records.unionByName(stored_versions, allowMissingColumns=True)

    record_window = f"PARTITION BY {key} ORDER BY extracted_at, version_no"
    event_window = f"{record_window}, opens DESC"
    is_deleted = (
        f"lead(extracted_at) OVER ({record_window}) IS DISTINCT FROM next_extract"
    )
    # Gaps and islands: `spell` numbers each run of consecutive extracts that contain the key. A
    # version opens at the start of a run, or when `updated_at` exceeds all earlier values in that
    # run. Both cases produce a new maximum of (spell, updated_at).
    revision = "struct(spell, updated_at)"
    is_new_version = f"coalesce({revision} > max({revision}) OVER ({record_window} {_PRECEDING_ROWS_FRAME}), true)"
    return (
        _with_next_extract(records)
        .selectExpr(
            "*",
            f"coalesce(valid_to, if({is_deleted}, next_extract, NULL)) AS closed_at",
        )
        .selectExpr(
            "*",
            f"count(closed_at) OVER ({record_window} {_PRECEDING_ROWS_FRAME}) AS spell",
        )
        .selectExpr("*", f"if({is_new_version}, valid_from, NULL) AS opened_at")
        .selectExpr(
            "*", "stack(2, true, opened_at, false, closed_at) AS (opens, stated_at)"
        )
        .filter("stated_at IS NOT NULL")
        .selectExpr(
            *attributes,
            "if(opens, opened_by, if(valid_to IS NULL, next_extract, closed_by)) AS extracted_at",
            "opens",
            f"row_number() OVER ({event_window}) AS event_no",
            f"max(stated_at) OVER ({event_window}) AS effective_at",
        )
    )


def _with_next_extract(records: DataFrame) -> DataFrame:
    """Add the timestamp of the next extract.

    The broadcast lookup table grows by one row per day, regardless of data volume.
    """
    next_extracts = records.selectExpr(
        "sort_array(collect_set(extracted_at)) AS times"
    ).selectExpr(
        "inline(arrays_zip(times, slice(times, 2, size(times)))) AS (extracted_at, next_extract)"
    )
    return records.join(F.broadcast(next_extracts), "extracted_at")


def build_history_from_changelog(
    changes: DataFrame, key: str, changed_at: str
) -> DataFrame:
    """Make each change valid until the key's next change. Timestamps must be unique per key."""
    versions = changes.withColumnRenamed(changed_at, "valid_from")
    return Timeline([key], "valid_from").with_next(versions, "valid_to", "valid_from")


def cap_open_versions(history: DataFrame, high_date: datetime) -> DataFrame:
    """Flag open versions as ``is_current`` and end them at ``high_date``.

    This lets range predicates use ``valid_to`` without a null check.
    """
    return history.withColumns(
        {
            "valid_to": F.coalesce("valid_to", timestamp_literal(high_date)),
            "is_current": F.isnull("valid_to"),
        }
    )
