"""Tests for feed, full-snapshot and database ingestion. Payloads are synthetic, some deliberately malformed."""

import json

import pytest

from tests.comparing import assert_results_equal, run_spec_query
from tests.samples import write_raw_tables, make_df, march, make_message, make_row
from tests.stopping import stopped_before_publishing
from tutormart.jobs import JOBS
from tutormart.landing.events import get_pending_records
from tutormart.landing.reports import profile_payload_fields
from tutormart.plans.publish import fct_messages
from tutormart.sources.feed import (
    parse_records,
    select_rejected_records,
    select_valid_rows,
)


def records(spark, payloads):
    rows = [
        make_row("sync_records", n, payload=payload)
        for n, payload in enumerate(payloads)
    ]
    return make_df(spark, "sync_records", rows)


def test_messages_round_trip_through_json(spark, awkward):
    messages = [
        m | {"extracted_at": march(15, 18)} for m in awkward["raw_messages"] if m["id"]
    ]
    messages.append(make_message("long", user_prompt='é"\n' * 100_000))
    payloads = [json.dumps(m, default=lambda ts: ts.isoformat()) for m in messages]
    valid_df = select_valid_rows(
        parse_records(records(spark, payloads), "messages"), "messages"
    )
    assert_results_equal(valid_df, make_df(spark, "raw_messages", messages))


def test_payload_is_rejected_unless_single_json_object_with_id(spark):
    valid = json.dumps(
        {"id": "m", "x": {"a": [1, {}]}, "user_prompt": 'é"}\\', "is_error": True}
    )
    malformed = [valid[:length] for length in range(len(valid))]
    malformed += [
        None,
        "null",
        "5",
        '"text"',
        f"[{valid}]",
        f"{valid},{valid}",
        f"{valid}x",
    ]
    malformed += [
        "{'id': 'm'}",
        '{"id": NaN}',
        '{"id": "m",}',
        '{"id": "a\nb"}',
        '{"id": "m"}]',
    ]
    malformed += ['{"id":"a"},{"id":"b"}] junk', '{"id":"a"},null]']
    missing_id = [
        '{"id":{"k":1}}',
        '{"id":["m"]}',
        "{}",
        '{"ID": "m"}',
        ' {"id": null}\n',
    ]
    rejected_df = select_rejected_records(
        parse_records(records(spark, [valid, *malformed, *missing_id]), "messages")
    )
    assert dict(rejected_df.select("payload", "reason").collect()) == {
        **dict.fromkeys(malformed, "not_a_json_object"),
        **dict.fromkeys(missing_id, "missing_id"),
    }


def test_unparseable_field_becomes_null_without_rejecting_record(spark):
    payload = '{"prompt_tokens": 3000000000, "is_error": "no", "id": "m", "completion_tokens": 7}'
    parsed = parse_records(records(spark, [payload]), "messages").first()
    assert (parsed.id, parsed.completion_tokens) == ("m", 7)
    assert (parsed.prompt_tokens, parsed.is_error, parsed.reason) == (None, None, None)


def test_string_fields_null_out_nested_json_but_keep_json_like_strings(spark):
    payload = r'{"id":"[m]", "model_id":{"a":"{"}, "user_prompt":"\u007b}", "user_file_url":[]}'
    parsed = parse_records(records(spark, [payload]), "messages").first()
    assert (parsed.id, parsed.user_prompt) == ("[m]", "{}")
    assert (parsed.model_id, parsed.user_file_url) == (None, None)


def test_payload_profile_classifies_json_like_strings_as_strings(spark):
    payload = r'{"a": "1", "b": "{\"x\": \\", "c\":": [], "d": -1e3, "d": 2, "e": {"k":1,"k":""}}'
    profile_df = profile_payload_fields(
        records(spark, [payload, json.dumps({"f": 'x"' * 200_000})])
    )
    assert {(r.field_name, r.json_type, r.records) for r in profile_df.collect()} == {
        ("a", "string", 1),
        ("b", "string", 1),
        ('c":', "array", 1),
        ("d", "number", 1),
        ("e", "object", 1),
        ("f", "string", 1),
    }


def test_only_new_or_changed_syncs_are_pending(spark):
    def make_feed(*ids):
        rows = [
            make_row("sync_records", record_id, sync_id=record_id // 10)
            for record_id in ids
        ]
        return make_df(spark, "sync_records", rows)

    def get_pending_ids(*ids):
        pending_df, _ = get_pending_records(make_feed(*ids), cursor)
        return pending_df and sorted(
            record.record_id for record in pending_df.collect()
        )

    _, cursor = get_pending_records(make_feed(10, 20, 21), None)
    assert get_pending_ids(21, 10, 20) is None and get_pending_ids(20, 21) is None
    assert get_pending_ids(20, 21, 30) == [30]
    assert get_pending_ids(10, 11, 20, 21) == [10, 11]
    assert get_pending_ids(10, 21, 22) == [21, 22]


@pytest.mark.parametrize("stream", ["messages", "message_reviews"])
def test_landing_handles_interrupted_replayed_and_out_of_order_syncs(
    spark, inbox, warehouse, awkward, stream
):
    def land_syncs(*sync_ids):
        batch = [r for r in awkward["sync_records"] if r["sync_id"] in sync_ids]
        return JOBS[f"land_{stream}"](
            spark, write_raw_tables(inbox, {"sync_records": batch}), warehouse.folder
        )

    write_raw_tables(inbox, {f"raw_{stream}": awkward[f"raw_{stream}"]})
    land_syncs(1, 2)
    with stopped_before_publishing(f"raw_{stream}"):
        land_syncs(3)
    assert_results_equal(land_syncs(4), run_spec_query(f"land_{stream}", inbox))
    assert_results_equal(land_syncs(0, 2), run_spec_query(f"land_{stream}", inbox))

    report = run_spec_query("landing_sync_report", inbox).to_pylist()
    rejected_count = sum(
        r["malformed"] + r["without_id"] for r in report if r["stream_name"] == stream
    )
    assert (
        warehouse.table("quarantine", f"unreadable_{stream}").read().count()
        == rejected_count
        > 0
    )
