"""Sync statistics and schema drift reports for the replication feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tutormart.operators.frames import union_all
from tutormart.sources.feed import (
    MISSING_ID,
    NOT_AN_OBJECT,
    STREAM_TABLES,
    get_payload_fields,
    parse_records,
    with_json_object,
)
from tutormart.sources.raw import RawTables
from tutormart.storage.scratch import materialize

# Matches the variable tokens in a JSON document. The capture groups preserve whole keys, the quotes
# around string values, and the first digit of each digit sequence.
_STRING_BODY = r'(?:[^"\\]+|\\.)*+'
_JSON_TOKEN_PATTERN = rf'("{_STRING_BODY}"\s*+:)|("){_STRING_BODY}(")|([0-9])[0-9]++'


def build_sync_report(
    records: DataFrame, stream: str, raw_table: DataFrame
) -> DataFrame:
    """Count a stream's deliveries, distinct and rejected records, inserts and updates per sync."""
    distinct_records = materialize(
        parse_records(records, stream)
        .groupBy("sync_id", "record_id", "id", "reason")
        .agg(F.expr("count(*) AS deliveries"))
    )
    totals = distinct_records.groupBy("sync_id").agg(
        F.expr("sum(deliveries) AS deliveries"),
        F.expr("count(*) AS records"),
        F.expr(f"count_if(reason = '{NOT_AN_OBJECT}') AS malformed"),
        F.expr(f"count_if(reason = '{MISSING_ID}') AS without_id"),
        F.expr("count(DISTINCT id) AS ids"),
    )
    # Ids from the raw table get a null sync_id in the union, which marks them as pre-existing.
    inserts = (
        distinct_records.select("id", "sync_id")
        .unionByName(raw_table.select("id"), allowMissingColumns=True)
        .filter("id IS NOT NULL")
        .groupBy("id")
        .agg(
            F.expr("min(sync_id) AS sync_id"),
            F.expr("bool_and(sync_id IS NOT NULL) AS is_new"),
        )
        .filter("is_new")
        .groupBy("sync_id")
        .agg(F.expr("count(*) AS new_ids"))
    )
    return totals.join(inserts, "sync_id", "left").selectExpr(
        "sync_id",
        f"'{stream}' AS stream_name",
        "deliveries",
        "records",
        "malformed",
        "without_id",
        "coalesce(new_ids, 0) AS inserts",
        "ids - coalesce(new_ids, 0) AS updates",
    )


def profile_payload_fields(records: DataFrame) -> DataFrame:
    """Return the record count and sync range for each stream, top-level key and JSON type.

    Payloads are first normalized by emptying string values and truncating digit sequences. Records
    are grouped by the resulting shape, so only the few distinct shapes are exploded into fields.
    Emptying strings also prevents their contents from being misread as numbers or objects.
    """
    payload_shape = F.regexp_replace("payload", _JSON_TOKEN_PATTERN, "$1$2$3$4")
    json_type = """
        CASE WHEN value IS NULL THEN 'null'
             WHEN value = '' THEN 'string'
             WHEN value IN ('true', 'false') THEN 'boolean'
             WHEN startswith(value, '{') THEN 'object'
             WHEN startswith(value, '[') THEN 'array'
             ELSE 'number' END AS json_type"""
    is_declared = " OR ".join(
        f"(stream_name = '{stream}'"
        f" AND field_name IN {tuple(column.name for column in get_payload_fields(stream))})"
        for stream in STREAM_TABLES
    )
    return (
        with_json_object(records, "object", "struct<id: string>")
        .groupBy(
            "stream_name", F.when(F.isnotnull("object"), payload_shape).alias("outline")
        )
        .agg(
            F.expr("count(DISTINCT record_id) AS records"),
            F.expr("min(sync_id) AS first_sync"),
            F.expr("max(sync_id) AS last_sync"),
        )
        .withColumn("fields", F.from_json("outline", "map<string, string>"))
        .withColumn("field_name", F.expr("explode(array_distinct(map_keys(fields)))"))
        .withColumn("value", F.expr("fields[field_name]"))
        .groupBy("stream_name", "field_name", F.expr(json_type))
        .agg(
            F.expr("sum(records) AS records"),
            F.expr("min(first_sync) AS first_sync"),
            F.expr("max(last_sync) AS last_sync"),
        )
        .withColumn("declared", F.expr(is_declared))
    )


def landing_sync_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report duplicate deliveries, rejected records, inserts and updates for each sync."""
    raw = RawTables(spark, input_dir)
    return union_all(
        build_sync_report(raw.read("sync_records"), stream, raw.read(table))
        for stream, table in STREAM_TABLES.items()
    )


def landing_schema_drift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile the feed's payloads to detect added fields, removed fields and type changes."""
    return profile_payload_fields(RawTables(spark, input_dir).read("sync_records"))
