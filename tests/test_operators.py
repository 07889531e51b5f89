"""Tests comparing operators to brute-force implementations on data with hot keys, ties and nulls."""

import random
from collections import Counter
from datetime import timedelta
from itertools import pairwise

import pytest

from tests.comparing import assert_results_equal, collect_sorted_rows
from tests.samples import march
from tutormart.operators.frames import (
    add_unknown_member,
    align_schema,
    create_literal_df,
)
from tutormart.operators.frequent import find_frequent_values
from tutormart.operators.latest import get_latest_per_key, nulls_greatest
from tutormart.operators.lookup import find_hot_keys, lookup_join
from tutormart.operators.ordered import Timeline
from tutormart.operators.point_in_time import (
    JoinStrategy,
    point_in_time_join,
    choose_join_strategy,
)

TIMELINE = "key string, time timestamp_ntz, id int, value bigint"
PRECEDING_ROWS_WINDOW = "(PARTITION BY key ORDER BY time, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"


def test_latest_per_key_orders_nulls_and_breaks_ties(spark):
    rows = [
        ("a", 1, "x"),
        ("a", None, "y"),
        ("b", 1, "z"),
        ("b", 1, "é"),
        (None, 1, None),
    ]
    df = create_literal_df(
        spark, [*rows, *rows, (None, 0, "x")], "key string, rank int, value string"
    )
    tied_and_null_key_rows = [("b", 1, "é"), (None, 1, None)]
    assert collect_sorted_rows(get_latest_per_key(df, ["key"], ["rank"])) == [
        ("a", 1, "x"),
        *tied_and_null_key_rows,
    ]
    nulls_greatest_df = get_latest_per_key(df, ["key"], nulls_greatest("rank"))
    assert collect_sorted_rows(nulls_greatest_df) == [
        ("a", None, "y"),
        *tied_and_null_key_rows,
    ]


def test_unknown_member_and_schema_alignment_preserve_types(spark):
    df = add_unknown_member(
        create_literal_df(spark, [], "id bigint, tag string"), {"id": 0, "tag": "?"}
    )
    target_df = create_literal_df(spark, [(None, "0")], "cost double, id string")
    assert df.dtypes == [("id", "bigint"), ("tag", "string")]
    assert_results_equal(align_schema(df, target_df.schema), target_df)


def test_frequent_values_stay_within_error_bounds_when_sketches_overflow(spark):
    total_rows = 400_000
    min_support = 0.001
    max_error = 0.0005
    df = spark.range(0, total_rows, 1, 4).selectExpr(
        "CAST(CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN floor(sqrt(id) / 2) ELSE id END AS STRING) AS v"
    )
    exact_counts = Counter(df.toArrow()["v"].to_pylist())
    estimates = find_frequent_values(df, "v", min_support, max_error).collect()
    assert {
        v for v, count in exact_counts.items() if count > min_support * total_rows
    } <= {row.v for row in estimates}
    assert all(
        0 <= row.estimated_rows - exact_counts[row.v] <= max_error * total_rows
        for row in estimates
    )
    assert {row.total_rows for row in estimates} == {total_rows}


@pytest.mark.parametrize("hot", [None, [], [0, 5, 999]])
def test_lookup_join_matches_left_join(spark, hot):
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 40 END AS key"
    fact_df = spark.range(3000).selectExpr(key_expr, "id")
    dim_df = spark.range(30).selectExpr("id AS key", "id * 2 AS value")
    assert find_hot_keys(fact_df, "key") == [0]
    assert_results_equal(
        lookup_join(fact_df, dim_df, "key", "id", hot),
        fact_df.join(dim_df, "key", "left"),
    )


@pytest.mark.parametrize("burst", [0, 900])
def test_running_aggregates_match_window_functions(spark, burst):
    rng = random.Random(burst)
    minutes = [rng.randrange(600) for _ in range(400)] + [300] * burst
    rows = [
        (
            rng.choice("aaaab"),
            march(1) + timedelta(minutes=m),
            i,
            rng.choice([None, None, i % 97]),
        )
        for i, m in enumerate(minutes)
    ]
    df = create_literal_df(spark, rows, TIMELINE)
    timeline = Timeline(["key"], "time", ["id"])
    for method, window_expr in [
        (
            timeline.with_sum_before,
            f"coalesce(sum(value) OVER {PRECEDING_ROWS_WINDOW}, 0)",
        ),
        (timeline.with_max_before, f"max(value) OVER {PRECEDING_ROWS_WINDOW}"),
        (timeline.with_last_before, f"last(value, true) OVER {PRECEDING_ROWS_WINDOW}"),
    ]:
        assert_results_equal(
            method(df, "result", "value"),
            df.selectExpr("*", f"{window_expr} AS result"),
        )
    slice_counts_df = timeline.sliced(df).groupBy("key", "_slice").count()
    assert max(count for *_, count in slice_counts_df.collect()) < len(rows) / 4


def test_previous_and_next_match_lag_and_lead(spark):
    rng = random.Random(1)
    rows = [
        (
            rng.choice("aaaaabc"),
            march(1) + timedelta(seconds=n / 6),
            n,
            rng.choice([None, n]),
        )
        for n in rng.sample(range(3000), 250)
    ]
    df = create_literal_df(spark, rows, TIMELINE)
    timeline = Timeline(["key"], "time")
    for method, window_func in [
        (timeline.with_previous, "lag"),
        (timeline.with_next, "lead"),
    ]:
        window = "(PARTITION BY key ORDER BY time)"
        expected = df.selectExpr("*", f"{window_func}(value) OVER {window} AS result")
        assert_results_equal(method(df, "result", "value"), expected)


@pytest.mark.parametrize("strategy", JoinStrategy)
def test_point_in_time_join_matches_version_valid_at_event_time(spark, strategy):
    rng = random.Random(3)
    timestamps = [march(1) + timedelta(minutes=20 * step**3) for step in range(40)]
    versions = [
        (key, start, end, version_no)
        for key in "ab"
        for version_no, (start, end) in enumerate(
            pairwise([*sorted(rng.choices(timestamps, k=25)), None])
        )
        if rng.random() < 0.8
    ]
    events = [
        (key, ts) for key in ["a", "a", "b", "c", None] for ts in [*timestamps, None]
    ]

    def find_version_at(key, ts):
        for version_key, start, end, version_no in versions:
            if version_key == key and ts and start <= ts and (end is None or ts < end):
                return version_no
        return None

    joined_df = point_in_time_join(
        create_literal_df(spark, events, "key string, time timestamp_ntz"),
        create_literal_df(
            spark,
            versions,
            "key string, valid_from timestamp_ntz, valid_to timestamp_ntz, no int",
        ),
        "key",
        "time",
        strategy,
    )
    assert Counter(collect_sorted_rows(joined_df)) == Counter(
        (*event, find_version_at(*event)) for event in events
    )


def test_join_strategy_depends_on_history_size_and_versions_per_key(spark):
    def get_strategy(num_rows, *columns):
        return choose_join_strategy(spark.range(num_rows).selectExpr(*columns), "key")

    assert get_strategy(1000, "id % 10 AS key") is JoinStrategy.BROADCAST
    assert get_strategy(1000, "0 AS key") is JoinStrategy.BROADCAST_BY_MONTH
    assert (
        get_strategy(40, "id AS key", "space(1000000) AS wide") is JoinStrategy.TIMELINE
    )
