"""Tests for surrogate key, timestamp and cost functions."""

from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pytest

from tutormart.functions import times
from tutormart.functions.keys import key_of, surrogate_key
from tutormart.functions.money import token_cost
from tutormart.functions.predicates import is_outside_tolerance
from tutormart.operators.frames import create_literal_df

# This wall-clock time does not exist in the session's time zone.
DST_GAP_TIMESTAMP = datetime(2026, 3, 8, 2, 30, 0, 500000)


def values(spark, schema, rows, column):
    return [
        value
        for (value,) in create_literal_df(spark, rows, schema).select(column).collect()
    ]


def test_surrogate_keys(spark):
    schema = "name string, number bigint"
    rows = [("é", 7), (None, 7)]
    assert key_of("7") == "8f14e45fceea167a5a36dedd4bea2543"
    assert values(spark, schema, rows, surrogate_key("number")) == [key_of("7")] * 2
    assert values(spark, schema, rows, surrogate_key("name", "number")) == [
        key_of("é - 7"),
        None,
    ]
    assert values(spark, schema, rows, surrogate_key("name", unknown="nobody")) == [
        key_of("é"),
        key_of("nobody"),
    ]


def test_time_functions_ignore_session_time_zone(spark):
    result_df = create_literal_df(
        spark, [(DST_GAP_TIMESTAMP,)], "time timestamp_ntz"
    ).select(
        times.timestamp_literal(DST_GAP_TIMESTAMP),
        times.format_timestamp("time"),
        times.date_key("time"),
        times.hour_start("time"),
        times.period_start("time", "week"),
        times.seconds_between("TIMESTAMP_NTZ '2026-03-08'", "time"),
    )
    assert tuple(result_df.first()) == (
        DST_GAP_TIMESTAMP,
        "2026-03-08 02:30:00.500000",
        20260308,
        datetime(2026, 3, 8, 2),
        date(2026, 3, 2),
        Decimal("9000.5"),
    )


def test_timestamp_literal_rejects_timezone_aware_datetime(spark):
    with pytest.raises(ValueError, match="without a zone"):
        times.timestamp_literal(datetime.now(UTC))


def test_time_bucket_and_next_midnight_handle_epoch_boundary(spark):
    rows = [
        (datetime(1970, 1, 1) + timedelta(microseconds=offset),)
        for offset in (-1, 0, 1)
    ]
    before, at, after = values(
        spark, "t timestamp_ntz", rows, times.time_bucket("t", timedelta(1))
    )
    assert before + 1 == at == after
    midnights = values(spark, "t timestamp_ntz", rows, times.next_midnight("t"))
    assert midnights == [date(1970, 1, 1), date(1970, 1, 1), date(1970, 1, 2)]


def test_parse_iso_time_normalizes_to_utc(spark):
    expected = {
        "2026-03-08T02:30:00.5": DST_GAP_TIMESTAMP,
        "2026-03-08T02:30:00.500000999Z": DST_GAP_TIMESTAMP,
        "2026-03-08T08:00:00.500+05:30": DST_GAP_TIMESTAMP,
        "2026-03-07T22:30:00.5-0400": DST_GAP_TIMESTAMP,
        "2026-03-08T03:30+01": datetime(2026, 3, 8, 2, 30),
        "2026-03-08T02:30": datetime(2026, 3, 8, 2, 30),
        "2026-03-08": datetime(2026, 3, 8),
        "1969-12-31T23:59:59.999999Z": datetime(1969, 12, 31, 23, 59, 59, 999999),
        **dict.fromkeys(
            ["2026-02-30T00:00:00", "2026", "now", "epoch", "12:00", "", None]
        ),
    }
    rows = [(text,) for text in expected]
    assert values(spark, "t string", rows, times.parse_iso_time("t")) == list(
        expected.values()
    )


def test_token_cost_is_exact_for_extreme_values(spark):
    rows = [(1, Decimal("0.00001")), (2**31 - 1, Decimal("99999.99999"))]
    costs = values(spark, "n int, price decimal(10,5)", rows, token_cost("n", "price"))
    assert costs == [tokens * price / 1000 for tokens, price in rows]


def test_tolerance_is_inclusive(spark):
    rows = [(5, 4), (4, 6), (None, 1)]
    actual = values(spark, "a int, b int", rows, is_outside_tolerance("a", "b", "1"))
    assert actual == [False, True, None]
