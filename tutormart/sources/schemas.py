"""Declared schemas for all sources. Timestamps are timezone-naive and represent UTC."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
FLAG = BooleanType()
TIME = TimestampNTZType()
PRICE = DecimalType(10, 5)


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a source or has the wrong type."""


def _source_schema(**columns: DataType) -> StructType:
    """Build a schema from the given columns, followed by the ``extracted_at`` timestamp."""
    columns["extracted_at"] = TIME
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "raw_users": _source_schema(
        id=BIGINT, name=TEXT, email=TEXT, password_hash=TEXT, created_at=TIME
    ),
    "raw_plans": _source_schema(id=TEXT, plan_type=TEXT),
    "raw_models": _source_schema(
        id=TEXT,
        provider=TEXT,
        is_active=FLAG,
        updated_at=TIME,
        prompt_price_per_1k=PRICE,
        completion_price_per_1k=PRICE,
    ),
    "raw_user_subscriptions": _source_schema(
        id=BIGINT, user_id=BIGINT, plan_id=TEXT, start_time=TIME, end_time=TIME
    ),
    "raw_conversations": _source_schema(id=TEXT, user_id=BIGINT, created_at=TIME),
    "raw_messages": _source_schema(
        id=TEXT,
        conversation_id=TEXT,
        model_id=TEXT,
        prompt_tokens=INT,
        completion_tokens=INT,
        is_error=FLAG,
        user_prompt=TEXT,
        user_file_url=TEXT,
        model_answer_text=TEXT,
        model_answer_file_url=TEXT,
        created_at=TIME,
    ),
    "raw_message_reviews": _source_schema(
        id=BIGINT, message_id=TEXT, rating=TEXT, category=TEXT, created_at=TIME
    ),
    "raw_app_reviews": _source_schema(
        id=BIGINT, user_id=BIGINT, rating=INT, created_at=TIME
    ),
    "sync_records": _source_schema(
        record_id=BIGINT, sync_id=BIGINT, stream_name=TEXT, payload=TEXT
    ),
}

# Entity tables are extracted as full snapshots; event tables are append-only and are extracted
# incrementally from a cursor.
ENTITY_TABLES = ("raw_users", "raw_plans", "raw_models")
EVENT_TABLES = (
    "raw_user_subscriptions",
    "raw_conversations",
    "raw_messages",
    "raw_message_reviews",
    "raw_app_reviews",
)
RAW_TABLES = ENTITY_TABLES + EVENT_TABLES

# PII and message content columns, restricted to the raw and quarantine layers.
PERSONAL_COLUMNS = ("name", "email", "password_hash")
CONTENT_COLUMNS = (
    "user_prompt",
    "user_file_url",
    "model_answer_text",
    "model_answer_file_url",
)


def require_declared_columns(name: str, actual_schema: StructType) -> None:
    """Raise ``SchemaMismatchError`` if any declared column is missing or has the wrong type."""
    actual_types = {
        c.name: TIME if c.dataType == TimestampType() else c.dataType
        for c in actual_schema
    }
    mismatches = [
        f"{c.name} is {actual_types[c.name].simpleString() if c.name in actual_types else 'missing'},"
        f" expected {c.dataType.simpleString()}"
        for c in SCHEMAS[name]
        if actual_types.get(c.name) != c.dataType
    ]
    if mismatches:
        raise SchemaMismatchError(f"{name}: {'; '.join(mismatches)}")
