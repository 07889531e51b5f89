"""Boundary tests for reports and business rules, using hand-computed expected rows."""

from datetime import date, timedelta
from decimal import Decimal

from tests.comparing import collect_sorted_rows
from tests.samples import (
    TICK,
    write_raw_tables,
    march,
    make_message,
    make_row,
    make_valid_tables,
)
from tutormart.analytics.costs import cost_spikes
from tutormart.analytics.engagement import rolling_active_users
from tutormart.analytics.subscriptions import active_subscribers_by_day
from tutormart.domain import DEFAULT_AS_OF, RECENT_WINDOW
from tutormart.marts.star import Star
from tutormart.operators.frames import create_literal_df
from tutormart.quality.evaluation import find_failing_rows, summarize_checks
from tutormart.quality.profiles import late_arrival_profile
from tutormart.quality.report import get_checked_relations
from tutormart.quality.suites import business_rules
from tutormart.quality.timelines import dq_subscription_intervals
from tutormart.sources.raw import RawTables


def make_subscription(subscription_id, start, end, **overrides):
    return make_row(
        "raw_user_subscriptions",
        subscription_id,
        start_time=start,
        end_time=end,
        **overrides,
    )


def test_cost_spike_exceeds_three_times_median_of_at_least_three_recent_days(
    spark, inbox
):
    daily_tokens_in_thousands = {
        "over": {1: 1, 2: 2, 3: 4, 4: 8, 15: 10},
        "exactly_threefold": {1: 2, 2: 2, 3: 2, 15: 6},
        "two_days_in_reach": {1: 1, 2: 1, 3: 1, 16: 50},
    }
    messages = [
        make_message(
            f"{model}{day}", model_id=model, created_at=march(day), completion_tokens=0
        )
        | {"prompt_tokens": 1000 * thousands}
        for model, days in daily_tokens_in_thousands.items()
        for day, thousands in days.items()
    ]
    catalog = [make_row("raw_models", model) for model in daily_tokens_in_thousands]
    spikes = cost_spikes(
        spark,
        write_raw_tables(inbox, {"raw_messages": messages, "raw_models": catalog}),
    )
    assert collect_sorted_rows(spikes) == [
        ("over", date(2026, 3, 4), 1, 0.08, 0.02),
        ("over", date(2026, 3, 15), 1, 0.1, 0.03),
    ]


def test_active_subscribers_are_counted_at_midnight_with_exclusive_end(spark, inbox):
    subscriptions = [
        make_subscription(1, march(12), march(14)),
        make_subscription(2, march(12) + TICK, march(14) + TICK),
        make_subscription(3, march(13, 1), march(13, 23), user_id=2),
        make_subscription(4, march(15), None, plan_id="PLAN_FREE"),
    ]
    raw_dir = write_raw_tables(
        inbox, make_valid_tables() | {"raw_user_subscriptions": subscriptions}
    )
    assert collect_sorted_rows(active_subscribers_by_day(spark, raw_dir)) == [
        (date(2026, 3, 12), "Free", 1, 1),
        (date(2026, 3, 13), "Free", 2, 1),
        (date(2026, 3, 14), "Free", 1, 1),
        (date(2026, 3, 15), "unknown_plan_type", 1, 1),
    ]


def test_rolling_active_user_windows_span_exactly_seven_and_thirty_days(spark, inbox):
    user_by_conversation = {"c1": 1, "c2": 2, "nobody's": None}
    events = [("c1", march(1)), ("c1", march(2) - TICK), ("nobody's", march(3))]
    events.append(("c2", march(31) + timedelta(days=1)))
    tables = {
        "raw_conversations": [
            make_row("raw_conversations", c, user_id=u)
            for c, u in user_by_conversation.items()
        ],
        "raw_messages": [
            make_message(str(ts), conversation_id=c, created_at=ts) for c, ts in events
        ],
    }
    days = [
        counts
        for _, *counts in collect_sorted_rows(
            rolling_active_users(spark, write_raw_tables(inbox, tables))
        )
    ]
    active = [[1, 1, 1, 1.0]]
    inactive = [[0, 0, 0, None]]
    assert (
        days
        == active + [[0, 1, 1, 0.0]] * 6 + [[0, 0, 1, 0.0]] * 23 + inactive + active
    )


def test_interval_check_compares_against_all_earlier_subscriptions(spark, inbox):
    subscriptions = [
        make_subscription(1, march(1), march(10)),
        make_subscription(2, march(2), march(3)),
        make_subscription(3, march(10), march(11)),
        make_subscription(4, march(12), march(12) - TICK),
        make_subscription(5, march(11) + TICK, None),
        make_subscription(6, None, march(20)),
    ]
    raw_dir = write_raw_tables(inbox, {"raw_user_subscriptions": subscriptions})
    assert collect_sorted_rows(dq_subscription_intervals(spark, raw_dir)) == [
        (2, 1, march(2), march(10), "overlap"),
        (4, 1, march(12), None, "reversed"),
        (5, 1, march(11) + TICK, march(11), "gap"),
        (6, 1, march(15, 18), None, "overlap"),
    ]


def test_arrival_lag_is_whole_days_clamped_between_zero_and_thirty(spark, inbox):
    lags = [
        -timedelta(days=2),
        timedelta(days=1) - TICK,
        timedelta(days=1),
        timedelta(days=45),
    ]
    messages = [
        make_message(f"m{i}", created_at=march(5), extracted_at=march(5) + lag)
        for i, lag in enumerate(lags)
    ]
    messages.append(messages[1] | {"extracted_at": march(20)})
    reviews = [
        make_row("raw_message_reviews", 1, rating="invalid", extracted_at=march(8))
    ] * 2
    raw_dir = write_raw_tables(
        inbox, {"raw_messages": messages, "raw_message_reviews": reviews}
    )
    assert collect_sorted_rows(late_arrival_profile(spark, raw_dir)) == [
        ("message", 0, 2, 0.5),
        ("message", 1, 1, 0.75),
        ("message", 30, 1, 1.0),
        ("review", 3, 1, 1.0),
    ]


def test_each_business_rule_fails_just_beyond_its_boundary(spark, inbox):
    cutoff = DEFAULT_AS_OF - RECENT_WINDOW
    tables = {name: [] for name in make_valid_tables()}
    for i, ts in enumerate((cutoff - TICK, cutoff)):
        tables["raw_conversations"].append(
            make_row("raw_conversations", f"c{i}", created_at=None, extracted_at=ts)
        )
        tables["raw_user_subscriptions"].append(
            make_subscription(i, None, None, user_id=i, extracted_at=ts)
        )
        tables["raw_messages"] += [
            make_message(
                f"undated{i}", conversation_id="c0", created_at=None, extracted_at=ts
            ),
            make_message(f"empty{i}", prompt_tokens=0, extracted_at=ts),
            make_message(f"early{i}", created_at=ts),
        ]
    tables["raw_models"] = [
        make_row(
            "raw_models", "undated", updated_at=None, prompt_price_per_1k=Decimal("1")
        ),
        make_row("raw_models", "dear", prompt_price_per_1k=Decimal("1.00001")),
        make_row("raw_models", "unknown_model"),
    ]
    rules = business_rules(DEFAULT_AS_OF)
    relations = get_checked_relations(
        Star(RawTables(spark, write_raw_tables(inbox, tables))), rules
    )

    # The staging and fact transformations cannot produce these violations, so inject synthetic rows.
    plans = [("u", march(2), end, cutoff) for end in (march(2), march(2) - TICK)]
    columns = ("user_id", "start_of_newest_plan", "end_of_newest_plan", "extracted_at")
    users = relations["stg_users"].select(*columns)
    relations["stg_users"] = users.union(create_literal_df(spark, plans, users.schema))
    relations["fct_messages"] = spark.sql(
        "SELECT *, 1 prompt_cost, 1 completion_cost, 1 prompt_tokens, 1 completion_tokens"
        " FROM VALUES (2.00001, 3), (2.000011, 4) AS sums (total_cost, total_tokens)"
    )
    report = summarize_checks(find_failing_rows(relations, rules), rules).collect()
    assert [result.failures for result in report] == [1] * 11
    assert {
        (r.relation, r.check_name): r.status for r in report if r.status != "pass"
    } == {
        ("fct_messages", "cost_sum"): "error",
        ("fct_messages", "token_sum"): "error",
        ("stg_models", "price_range"): "error",
        ("stg_models", "sentinel"): "error",
        ("stg_models", "time_fallback"): "warn",
        ("stg_users", "plan_range"): "warn",
    }
