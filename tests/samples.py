"""Sample raw tables for tests. All rows, names, addresses and messages are synthetic."""

import json
import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tutormart import domain
from tutormart.sources.schemas import SCHEMAS

Row = dict[str, Any]
Tables = Mapping[str, Sequence[Row]]

TICK = timedelta(microseconds=1)


def march(day: int, hour: int = 0, minute: int = 0) -> datetime:
    return datetime(2026, 3, day, hour, minute)


_VALID_ROW_DEFAULTS = {
    "raw_users": {
        "name": "Made Up",
        "email": "made.up@school.example",
        "password_hash": "fake$0",
    },
    "raw_plans": {"plan_type": "Free"},
    "raw_models": {
        "provider": "Acme",
        "is_active": True,
        "updated_at": march(1),
        "prompt_price_per_1k": Decimal("0.01"),
        "completion_price_per_1k": Decimal("0.02"),
    },
    "raw_user_subscriptions": {
        "user_id": 1,
        "plan_id": "plan_free",
        "start_time": march(1),
    },
    "raw_conversations": {"user_id": 1, "created_at": march(1)},
    "raw_messages": {
        "conversation_id": "c1",
        "model_id": "small",
        "prompt_tokens": 100,
        "completion_tokens": 50,
        "is_error": False,
        "user_prompt": "made-up question",
        "model_answer_text": "made-up answer",
        "created_at": march(15, 12),
    },
    "raw_message_reviews": {
        "message_id": "m1",
        "rating": "like",
        "category": "Speed",
        "created_at": march(15, 13),
    },
    "raw_app_reviews": {"user_id": 1, "rating": 4, "created_at": march(15, 13)},
    "sync_records": {"sync_id": 1, "stream_name": "messages"},
}


def make_row(table_name: str, key: Any, **overrides: Any) -> Row:
    """Build a row with the given key from the table's valid defaults, then apply ``overrides``."""
    columns = SCHEMAS[table_name].names
    assert overrides.keys() <= set(columns)
    values = {
        columns[0]: key,
        "extracted_at": march(15, 18),
        **_VALID_ROW_DEFAULTS[table_name],
        **overrides,
    }
    return {column: values.get(column) for column in columns}


def make_message(key: str | None, **overrides: Any) -> Row:
    return make_row("raw_messages", key, **overrides)


def make_df(spark: SparkSession, table_name: str, rows: Sequence[Row]) -> DataFrame:
    return spark.createDataFrame(_to_arrow(table_name, rows), SCHEMAS[table_name])


def write_raw_tables(data_dir: Path, tables: Tables) -> str:
    """Append one Parquet file to each given table, and create any other missing table empty."""
    for name in SCHEMAS:
        table_dir = data_dir / f"{name}.parquet"
        if name in tables or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            file_index = len(list(table_dir.iterdir()))
            # Write then rename, so a running stream never reads a partially written file.
            pq.write_table(
                _to_arrow(name, tables.get(name, [])), table_dir / "_arriving"
            )
            (table_dir / "_arriving").rename(table_dir / f"{file_index:03}.parquet")
    return str(data_dir)


def make_valid_tables() -> dict[str, list[Row]]:
    """Build a small dataset that passes every data quality check."""
    return {
        "raw_users": [make_row("raw_users", 1)],
        "raw_plans": [make_row("raw_plans", "plan_free")],
        "raw_models": [make_row("raw_models", "small", extracted_at=march(2))],
        "raw_user_subscriptions": [make_row("raw_user_subscriptions", 1)],
        "raw_conversations": [make_row("raw_conversations", "c1")],
        "raw_messages": [make_message("m1"), make_message("m2", created_at=march(5))],
        "raw_message_reviews": [make_row("raw_message_reviews", 1)],
        "raw_app_reviews": [make_row("raw_app_reviews", 1)],
    }


def make_edge_case_tables(seed: int) -> dict[str, list[Row]]:
    """Generate low-cardinality data with many nulls, ties, duplicates and boundary values."""
    rng = random.Random(seed)

    def pick(
        common_values: Sequence[Any], *edge_cases: Any, edge_case_rate: float = 0.15
    ) -> Any:
        return rng.choice(
            edge_cases
            if edge_cases and rng.random() < edge_case_rate
            else common_values
        )

    # Timestamps at and around run times, their lookback cutoffs, month boundaries and a DST gap.
    base_times = [march(day, 19, 15) for day in (8, 11, 12, 13, 14, 15)]
    base_times += [
        march(1),
        march(8, 2),
        march(10),
        datetime(2026, 2, 15),
        datetime(2026, 1, 1),
    ]
    offsets = [timedelta(0), TICK, -TICK, timedelta(minutes=30), timedelta(minutes=-30)]
    times = [base_time + offset for base_time in base_times for offset in offsets]
    outlier_times = [
        datetime(1969, 12, 31, 23, 59),
        datetime(1970, 1, 1, 0, 1),
        datetime(1899, 6, 1),
    ]
    message_ids = [f"m{i}" for i in range(260)] + ["", "M1", "m1 ", "é", "😀", "￮"]
    conversation_ids = [f"c{i}" for i in range(14)]
    model_ids = ["small", "large", "visión"]
    prices = [Decimal(price) for price in ("0", "0.00001", "0.00333", "0.2", "1")]
    invalid_prices = [None, Decimal("-0.5"), Decimal("1.00001"), Decimal("99999.99999")]
    texts = ["made-up text", "", " \t\r\n", '"quoted": {\\ }', " ", "naïve 😀"]

    def add_duplicates(rows: list[Row]) -> list[Row]:
        redelivered = [
            {**r, "extracted_at": pick(times)} for r in rng.sample(rows, len(rows) // 9)
        ]
        return rows + rng.sample(rows, len(rows) // 9) + redelivered

    def generate_message() -> Row:
        is_error = pick([False], True, True, None)
        return {
            "id": pick(message_ids, None, edge_case_rate=0.04),
            "conversation_id": pick(conversation_ids + ["c0"] * 7, None, "C1", "gone"),
            "model_id": pick(model_ids, None, "Small", "", domain.UNKNOWN_MODEL),
            "prompt_tokens": pick([1, 2500, 5000], None, 0, -1, 2**31 - 1),
            "completion_tokens": pick(
                [0, 0, 2500], None, -1, 2**31 - 1, edge_case_rate=0.08
            ),
            "is_error": is_error,
            "user_prompt": pick(texts, None),
            "user_file_url": pick([None], "https://files.example/in"),
            "model_answer_text": pick([None], "") if is_error else pick(texts, None),
            "model_answer_file_url": pick([None], "https://files.example/out"),
            "created_at": pick(times, None, None, *outlier_times),
            "extracted_at": pick(times[:32:2]),
        }

    def generate_review() -> Row:
        return {
            "id": pick(range(150), None, 2**62),
            "message_id": pick(message_ids[:70], None, "gone"),
            "rating": pick(domain.MESSAGE_RATINGS, None, "Like", "", "it's"),
            "category": pick(domain.REVIEW_CATEGORIES, None, "speed "),
            "created_at": pick(times[:30], None),
            "extracted_at": pick(times),
        }

    def generate_sync_record(record_id: int) -> Row:
        stream = pick(["messages", "message_reviews"], "other", edge_case_rate=0.05)
        fields = generate_message() if stream == "messages" else generate_review()
        iso_ts = fields["created_at"] and fields["created_at"].isoformat()
        fields["created_at"] = iso_ts and pick(
            [iso_ts + tz for tz in ("", "Z", "+05:30")], "soon"
        )
        fields["extracted_at"] = pick([{"id": "nested"}, ["a"], "12", 1.5])
        fields[pick(["prompt_tokens", "is_error", "ID"])] = pick(
            [None], "n/a", edge_case_rate=0.5
        )
        text = json.dumps(dict(rng.sample(list(fields.items()), len(fields) - 1)))
        payload = pick(
            [text], None, "", "null", "[]", f"[{text}]", text[:-9], f"{text} {text}"
        )
        return make_row(
            "sync_records",
            record_id,
            sync_id=pick(range(5)),
            stream_name=stream,
            payload=payload,
            extracted_at=pick(times[20:32:2]),
        )

    sync_records = [generate_sync_record(record_id) for record_id in range(200)]
    extract_times = [
        datetime(2025, 12, 1),
        *[march(day, 19, 15) for day in range(1, 16, 2)],
    ]
    model_catalog = [
        {
            "id": model_id,
            "provider": pick(["Acme", "acme"], None),
            "is_active": pick([True], False, None),
            "updated_at": pick(
                [t for t in times[::5] if t <= extracted_at] or outlier_times[:1],
                None,
                march(15),
            ),
            "prompt_price_per_1k": pick(prices, *invalid_prices),
            "completion_price_per_1k": pick(prices, *invalid_prices),
            "extracted_at": extracted_at,
        }
        for extracted_at in extract_times
        for model_id in [*model_ids, "unused", domain.UNKNOWN_MODEL]
        if rng.random() < 0.8
    ]
    plan_types = [*domain.PLAN_TYPES, "Free", "free", None]
    plan_ids = [*domain.PLAN_IDS, domain.UNKNOWN_PLAN, "plan_promo", "plan_old"]
    emails = ["a@School.Example", " a@b@ÉCOLE.example ", "a@ ", "a", "", "a@\tb", None]
    return {
        "raw_users": [
            make_row(
                "raw_users", user_id, email=pick(emails), created_at=pick(times, None)
            )
            for user_id in range(-1, 14)
        ],
        "raw_plans": [
            make_row("raw_plans", plan_id, plan_type=plan_type)
            for plan_id, plan_type in zip(plan_ids, plan_types, strict=True)
        ],
        "raw_models": model_catalog,
        "raw_user_subscriptions": [
            {
                "id": subscription_id,
                "user_id": pick([0, 0, 0, *range(9)], None),
                "plan_id": pick(["plan_free", *domain.PLAN_IDS], None, "", *plan_ids),
                "start_time": pick(
                    times[::3], None, outlier_times[0], datetime(2031, 1, 1)
                ),
                "end_time": pick(times[:36:3], None, domain.UNKNOWN_VALID_TO),
                "extracted_at": pick(times),
            }
            for subscription_id in range(90)
        ],
        "raw_conversations": add_duplicates(
            [
                {
                    "id": pick(
                        conversation_ids,
                        None,
                        domain.UNKNOWN_CONVERSATION,
                        edge_case_rate=0.06,
                    ),
                    "user_id": pick(range(11), None),
                    "created_at": pick(times[-12:], None, march(12, 19, 15)),
                    "extracted_at": pick(times[::10]),
                }
                for _ in range(36)
            ]
        ),
        "raw_messages": add_duplicates([generate_message() for _ in range(700)]),
        "raw_message_reviews": add_duplicates([generate_review() for _ in range(300)]),
        "raw_app_reviews": add_duplicates(
            [
                {
                    "id": pick(range(4), None),
                    "user_id": pick(range(3, 12), None),
                    "rating": pick(domain.APP_RATINGS, None, 0, 6, edge_case_rate=0.4),
                    "created_at": pick(times[:2], None),
                    "extracted_at": pick(times[:2]),
                }
                for _ in range(60)
            ]
        ),
        "sync_records": sync_records + rng.sample(sync_records, 20),
    }


def _to_arrow(table_name: str, rows: Sequence[Row]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table_name]))
