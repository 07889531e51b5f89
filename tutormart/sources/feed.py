"""Parse the JSON payloads of the replication feed using the declared schemas."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tutormart.functions.times import parse_iso_time
from tutormart.sources.schemas import FLAG, SCHEMAS, TEXT, TIME

# Target raw table for each feed stream.
STREAM_TABLES = {"messages": "raw_messages", "message_reviews": "raw_message_reviews"}

NOT_AN_OBJECT = "not_a_json_object"
MISSING_ID = "missing_id"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def get_payload_fields(stream: str) -> list[StructField]:
    """Return the schema fields that the stream's payloads may contain."""
    return [
        field
        for field in SCHEMAS[STREAM_TABLES[stream]]
        if field.name != "extracted_at"
    ]


def with_json_object(records: DataFrame, output_column: str, schema: str) -> DataFrame:
    """Parse ``payload`` into a struct column that is null unless it is exactly one JSON object.

    ``from_json`` ignores trailing content after the first value. To detect it, the payload is
    wrapped in an array and followed by a sentinel object whose ``id`` is the payload's hash, which
    the payload cannot forge. ``schema`` must therefore include an ``id`` field.
    """
    payload_hash = "CAST(xxhash64(payload) AS STRING)"
    wrapped_payload = F.expr(
        f"""'[' || payload || ',{{"id":"' || {payload_hash} || '"}}]'"""
    )
    return records.withColumn(
        output_column,
        F.from_json(wrapped_payload, f"array<{schema}>", _STRICT_JSON_OPTIONS),
    ).withColumn(
        output_column,
        F.expr(
            f"if(get({output_column}, 1).id = {payload_hash}, {output_column}[0], NULL)"
        ),
    )


def parse_records(records: DataFrame, stream: str) -> DataFrame:
    """Parse one stream's records into raw table columns, with a rejection ``reason`` if invalid.

    Fields are parsed as strings and cast individually, so a malformed value becomes null without
    affecting the rest of the record. Only rejected records retain their ``payload``.
    """
    fields = get_payload_fields(stream)
    string_schema = f"struct<{', '.join(f'{field.name}: string' for field in fields)}>"
    rejection_reason = (
        f"if(given IS NULL, '{NOT_AN_OBJECT}', if(id IS NULL, '{MISSING_ID}', NULL))"
    )
    return (
        with_json_object(
            records.filter(F.col("stream_name") == stream), "given", string_schema
        )
        .withColumns({field.name: _try_cast_field(field) for field in fields})
        .withColumn("reason", F.expr(rejection_reason))
        .withColumn("payload", F.expr("if(reason IS NULL, NULL, payload)"))
        .drop("given")
    )


def select_valid_rows(parsed_df: DataFrame, stream: str) -> DataFrame:
    """Select the valid rows from ``parse_records`` output, using the raw table's columns."""
    return parsed_df.filter("reason IS NULL").selectExpr(
        *SCHEMAS[STREAM_TABLES[stream]].names
    )


def select_rejected_records(parsed_df: DataFrame) -> DataFrame:
    """Select the records to quarantine from ``parse_records`` output, in their original form."""
    return parsed_df.filter("reason IS NOT NULL").selectExpr(
        *SCHEMAS["sync_records"].names, "reason"
    )


def _is_object_or_array(field_name: str) -> Column:
    """Check whether a payload field is a JSON object or array.

    Parsed as strings, nested values are indistinguishable from strings containing JSON. To tell
    them apart, such strings are prefixed with a space and the payload is parsed again.
    """
    prefixed_payload = F.regexp_replace("payload", r'"(?=[{\[]|\\u)', '" ')
    reparsed = F.from_json(prefixed_payload, f"struct<{field_name}: string>")[
        field_name
    ]
    return F.col(f"given.{field_name}").substr(1, 1).isin("{", "[") & reparsed.substr(
        1, 1
    ).isin("{", "[")


def _try_cast_field(field: StructField) -> Column:
    field_path = f"given.{field.name}"
    if field.dataType == TIME:
        return parse_iso_time(field_path)
    if field.dataType == TEXT:
        return F.when(~_is_object_or_array(field.name), F.col(field_path))
    if field.dataType == FLAG:
        return F.expr(
            f"CASE {field_path} WHEN 'true' THEN true WHEN 'false' THEN false END"
        )
    return F.expr(f"try_cast({field_path} AS {field.dataType.simpleString()})")
