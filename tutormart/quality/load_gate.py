"""Quality gate that audits each daily message load separately and publishes those that pass."""

from collections.abc import Sequence
from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tutormart.operators.merge import upsert
from tutormart.quality.rules import has_invalid_token_counts
from tutormart.quality.status import ERROR, status_from_thresholds
from tutormart.quality.suites import KEY_LIMITS, TIME_FALLBACK_LIMITS, TOKEN_LIMITS
from tutormart.session import run_concurrently
from tutormart.sources.raw import RawTables
from tutormart.staging.messages import is_valid_message, stage_messages
from tutormart.storage.scratch import materialize
from tutormart.storage.warehouse import LOAD_DATE, Warehouse, with_load_date

# Thresholds for row-level failures in raw messages.
FAULT_LIMITS = {
    "null_ids": KEY_LIMITS["raw_messages"],
    "bad_tokens": TOKEN_LIMITS,
    "time_fallbacks": TIME_FALLBACK_LIMITS["stg_messages"],
}
LOAD_LIMITS = FAULT_LIMITS | {"duplicate_ids": KEY_LIMITS["raw_messages"]}


def message_fault_conditions() -> dict[str, Column]:
    """Return the raw message predicate for each entry in ``FAULT_LIMITS``."""
    uses_fallback_time = F.expr("coalesce(created_at, extracted_at) = extracted_at")
    return {
        "null_ids": F.isnull("id"),
        "bad_tokens": has_invalid_token_counts(),
        "time_fallbacks": is_valid_message() & uses_fallback_time,
    }


def audit_loads(raw_messages: DataFrame) -> DataFrame:
    """Return the failure counts, status and publishable row count for each load date."""
    count_conditions = {
        "raw_rows": F.lit(True),
        "valid_rows": is_valid_message(),
        **message_fault_conditions(),
    }
    return (
        with_load_date(raw_messages)
        .groupBy(LOAD_DATE, "id")
        .agg(
            *[
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ]
        )
        .groupBy(LOAD_DATE)
        .agg(
            F.expr("count_if(id IS NOT NULL AND raw_rows > 1) AS duplicate_ids"),
            *[F.sum(name).alias(name) for name in count_conditions],
        )
        .withColumn("status", status_from_thresholds(LOAD_LIMITS))
        .selectExpr(
            LOAD_DATE,
            "raw_rows",
            "null_ids",
            "duplicate_ids",
            "bad_tokens",
            "time_fallbacks",
            "status",
            f"if(status = '{ERROR}', 0, valid_rows) AS published_rows",
        )
    )


def daily_load_gate(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Audit the given days (default: all), staging those that pass and quarantining the rest.

    Quarantined rows stay in raw form. Each audited day overwrites any staging or quarantine
    partition that an earlier run wrote for it.
    """
    raw = RawTables(spark, input_dir).verified("raw_messages")
    load_date = F.expr("CAST(extracted_at AS DATE)")
    if days:
        start = datetime.combine(min(days), time.min)
        end = datetime.combine(max(days), time.max)
        messages_in_range = raw.until(end).read("raw_messages", since=start)
        raw_messages = messages_in_range.filter(load_date.isin(*days))
    else:
        raw_messages = raw.read("raw_messages")
    audit = materialize(audit_loads(raw_messages))
    status_by_day = dict(audit.select(LOAD_DATE, "status").collect())
    audited_days = days or list(status_by_day)
    is_quarantined = load_date.isin(
        [day for day, status in status_by_day.items() if status == ERROR]
    )

    warehouse = Warehouse(spark, output_dir)
    staging_table = warehouse.table("staging", "gated_messages", LOAD_DATE)
    quarantine_table = warehouse.table("quarantine", "held_messages", LOAD_DATE)
    staged_df = with_load_date(stage_messages(raw_messages.filter(~is_quarantined)))
    quarantined_df = with_load_date(raw_messages.filter(is_quarantined))
    for draft in run_concurrently(
        spark,
        lambda: quarantine_table.append(quarantined_df, replacing=audited_days),
        lambda: staging_table.append(staged_df, replacing=audited_days),
        lambda: upsert(
            warehouse.table("tests", "daily_load_gate"), audit, LOAD_DATE
        ).draft,
    ):
        draft.publish()
    return audit
