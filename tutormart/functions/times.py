"""Date and time arithmetic on timezone-naive UTC timestamps (``timestamp_ntz``).

``date_format``, ``date_trunc`` and ``timestampdiff`` convert through the session time zone, which
shifts timestamps that fall in a daylight-saving gap. These helpers avoid that conversion.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_literal(value: datetime | None) -> Column:
    """Return a ``timestamp_ntz`` literal; ``F.lit`` would interpret the value as local time."""
    if value is None:
        return F.expr("CAST(NULL AS TIMESTAMP_NTZ)")
    if value.tzinfo is not None:
        raise ValueError(f"expected a UTC wall-clock time without a zone, got {value}")
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")


def format_timestamp(timestamp: str) -> Column:
    """Format the timestamp as a fixed-width string, such as ``2026-01-31 08:05:00.000000``."""
    return F.expr(
        f"overlay('0000-00-00 00:00:00.000000' PLACING CAST({timestamp} AS STRING) FROM 1)"
    )


def date_key(timestamp: str) -> Column:
    """Return the timestamp's date as a ``yyyymmdd`` integer."""
    return F.expr(
        f"year({timestamp}) * 10000 + month({timestamp}) * 100 + day({timestamp})"
    )


def period_start(timestamp: str, grain: str) -> Column:
    """Truncate to the first day of the ``week`` (Monday), ``month``, ``quarter`` or ``year``."""
    return F.expr(f"trunc(CAST({timestamp} AS DATE), '{grain}')")


def hour_start(timestamp: str) -> Column:
    """Truncate the timestamp to the hour."""
    return F.expr(
        f"CAST(CAST({timestamp} AS DATE) AS TIMESTAMP_NTZ) + make_dt_interval(0, hour({timestamp}))"
    )


def next_midnight(timestamp: str) -> Column:
    """Return the date of the first midnight at or after the timestamp."""
    return F.expr(
        f"date_add(CAST({timestamp} - INTERVAL '0.000001' SECOND AS DATE), 1)"
    )


def time_bucket(timestamp: str, bucket_width: timedelta) -> Column:
    """Return the index of the timestamp's fixed-width bucket. Indices increase with time."""
    seconds = int(bucket_width.total_seconds())
    return F.expr(
        f"({timestamp} - TIMESTAMP_NTZ '0001-01-01') div INTERVAL '{seconds}' SECOND"
    )


def seconds_between(start: str, end: str) -> Column:
    """Return the exact number of seconds from ``start`` to ``end`` as a decimal."""
    return F.expr(f"CAST({end} - {start} AS DECIMAL(18, 6))")


def parse_iso_time(text: str) -> Column:
    """Parse an ISO 8601 string into a UTC ``timestamp_ntz``.

    Values without an offset are treated as UTC. Invalid or unsupported input returns null.
    """
    date_pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
    time_pattern = "[T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?"
    hour_minute_pattern = "[T ][0-9]{2}:[0-9]{2}"
    offset_pattern = "(Z|[+-][0-9]{2}(:?[0-9]{2})?)"
    normalized_text = f"""
        CASE WHEN {text} RLIKE '^{date_pattern}{time_pattern}{offset_pattern}$' THEN {text}
             WHEN {text} RLIKE '^{date_pattern}{time_pattern}$' THEN {text} || 'Z'
             WHEN {text} RLIKE '^{date_pattern}{hour_minute_pattern}{offset_pattern}$'
                 THEN overlay({text} PLACING ':00' FROM 17 FOR 0)
             WHEN {text} RLIKE '^{date_pattern}{hour_minute_pattern}$' THEN {text} || ':00Z'
             WHEN {text} RLIKE '^{date_pattern}$' THEN {text} || 'T00:00:00Z'
        END"""
    epoch_micros = f"unix_micros(try_cast({normalized_text} AS TIMESTAMP_LTZ))"
    return F.expr(
        f"TIMESTAMP_NTZ '1970-01-01' + {epoch_micros} * INTERVAL '0.000001' SECOND"
    )
