"""Stage the model catalog."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tutormart import domain
from tutormart.functions.keys import UNKNOWN_MODEL_SK, surrogate_key
from tutormart.functions.times import format_timestamp
from tutormart.operators.frames import add_unknown_member
from tutormart.sources.raw import RawTables, get_latest_extract

# Unknown member: messages with no matching catalog model reference this row and have zero cost.
UNKNOWN_MODEL_ROW = {
    "id": domain.UNKNOWN_MODEL,
    "model_sk": UNKNOWN_MODEL_SK,
    "provider": domain.UNKNOWN_PROVIDER,
    "is_active": False,
    "updated_at": domain.UNKNOWN_VALID_FROM,
    "prompt_price_per_1k": Decimal(0),
    "completion_price_per_1k": Decimal(0),
    "extracted_at": domain.UNKNOWN_EXTRACTED_AT,
}


def clean_models(raw_models: DataFrame) -> DataFrame:
    """Fill nulls with defaults and add a surrogate key derived from ``id`` and ``updated_at``."""
    return (
        raw_models.selectExpr(
            "id",
            "coalesce(provider, id) AS provider",
            "is_active IS TRUE AS is_active",
            "coalesce(updated_at, extracted_at) AS updated_at",
            "coalesce(prompt_price_per_1k, 0.0) AS prompt_price_per_1k",
            "coalesce(completion_price_per_1k, 0.0) AS completion_price_per_1k",
            "extracted_at",
        )
        .withColumn("model_sk", surrogate_key("id", format_timestamp("updated_at")))
        .selectExpr(*UNKNOWN_MODEL_ROW)
    )


def stage_models(raw_models: DataFrame) -> DataFrame:
    """Clean the latest catalog snapshot and add the unknown member."""
    return add_unknown_member(
        clean_models(get_latest_extract(raw_models)), UNKNOWN_MODEL_ROW
    )


def stg_models(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the current catalog with a surrogate key per version, plus the unknown member."""
    return stage_models(RawTables(spark, input_dir).read("raw_models"))
