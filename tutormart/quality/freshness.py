"""Source freshness checks based on the latest extraction time."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tutormart.domain import DEFAULT_AS_OF
from tutormart.functions.times import seconds_between, timestamp_literal
from tutormart.operators.frames import union_all
from tutormart.quality.status import FailureThresholds, status_from_conditions
from tutormart.sources.raw import RawTables

# Age in hours above which a source gets a warn or error status. Plans and models rarely change and
# are exempt.
MAX_AGE_HOURS = {
    "raw_messages": FailureThresholds(24, 48),
    "raw_conversations": FailureThresholds(24, 48),
    "raw_user_subscriptions": FailureThresholds(24, 48),
    "raw_users": FailureThresholds(96, 192),
    "raw_app_reviews": FailureThresholds(96, 192),
    "raw_message_reviews": FailureThresholds(96, 192),
}


def check_source_freshness(raw: RawTables, as_of: datetime) -> DataFrame:
    """Return the latest extraction time, age and status of each monitored source.

    An empty source gets an error status.
    """
    latest_extracts = union_all(
        raw.read(name).selectExpr(
            f"'{name}' AS source_name",
            "max(extracted_at) AS max_loaded_at",
            f"{thresholds.warn} AS warn_after",
            f"{thresholds.error} AS error_after",
        )
        for name, thresholds in MAX_AGE_HOURS.items()
    )
    status = status_from_conditions(
        "age_hours IS NULL OR age_hours > error_after", "age_hours > warn_after"
    )
    return (
        latest_extracts.withColumn("as_of", timestamp_literal(as_of))
        .withColumn(
            "age_hours", seconds_between("max_loaded_at", "as_of").cast("double") / 3600
        )
        .select("source_name", "max_loaded_at", "age_hours", status.alias("status"))
    )


def source_freshness(
    spark: SparkSession, input_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Report whether each source's latest extract is stale at ``as_of``."""
    return check_source_freshness(RawTables(spark, input_dir), as_of)
