"""Row predicates shared by data quality checks and reports."""

from collections.abc import Iterable
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tutormart.domain import (
    CALENDAR_END,
    CALENDAR_START,
    MAX_PRICE,
    MIN_PRICE,
    RECENT_WINDOW,
)
from tutormart.functions.keys import UNKNOWN_USER_SK
from tutormart.functions.times import timestamp_literal


def is_recently_extracted(
    as_of: datetime, lookback: timedelta = RECENT_WINDOW
) -> Column:
    """Check whether ``extracted_at`` is at or after ``as_of - lookback``."""
    return F.col("extracted_at") >= timestamp_literal(as_of - lookback)


def is_outside_tolerance(actual: str, expected: str, tolerance: str) -> Column:
    """Check whether ``actual`` and ``expected`` differ by more than ``tolerance``."""
    return F.expr(f"abs(({actual}) - ({expected})) > {tolerance}")


def is_price_out_of_range() -> Column:
    """Check whether the prompt or completion price is outside the expected range."""
    range_clause = f"BETWEEN {MIN_PRICE} AND {MAX_PRICE}"
    return F.expr(
        f"prompt_price_per_1k NOT {range_clause} OR completion_price_per_1k NOT {range_clause}"
    )


def is_in_calendar() -> Column:
    """Check whether ``date_key`` is in the calendar dimension.

    The dimension has no gaps, so a range check avoids a join.
    """
    return F.expr(
        f"date_key >= {CALENDAR_START:%Y%m%d} AND date_key <= {CALENDAR_END:%Y%m%d}"
    )


def known_user() -> Column:
    """Check whether ``user_sk`` is neither null nor the unknown user's key."""
    return F.expr(f"user_sk <> '{UNKNOWN_USER_SK}'")


def build_in_predicate(column: str, values: Iterable[str | int]) -> str:
    """Build a SQL ``IN`` predicate for a string column. Faster to construct than ``isin``."""
    escaped_values = [
        str(value).replace("\\", "\\\\").replace("'", "\\'") for value in values
    ]
    in_list = ", ".join(f"'{text}'" for text in escaped_values)
    return f"{column} IN ({in_list})" if in_list else "false"
