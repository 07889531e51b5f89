"""SCD2 price history of the model catalog, maintained from daily full extracts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tutormart.domain import UNKNOWN_MODEL, UNKNOWN_VALID_FROM
from tutormart.functions.times import timestamp_literal
from tutormart.operators.frames import add_unknown_member
from tutormart.operators.history import (
    apply_scd2_extracts,
    detect_change_events,
    build_history_from_changelog,
)
from tutormart.sources.raw import RawTables
from tutormart.staging.models import UNKNOWN_MODEL_ROW, clean_models
from tutormart.storage.table import Table

_IS_REAL_MODEL = f"id <> '{UNKNOWN_MODEL}'"


def build_model_history(
    raw_models: DataFrame, history: DataFrame | None = None
) -> DataFrame:
    """Build each model's SCD2 versions from the extracts, extending ``history`` if provided.

    The unknown model always has exactly one open version, regardless of the source data.
    """
    versions = apply_scd2_extracts(clean_models(raw_models), "id", history).filter(
        _IS_REAL_MODEL
    )
    unknown_member = UNKNOWN_MODEL_ROW | {
        "version_no": 1,
        "valid_from": UNKNOWN_VALID_FROM,
    }
    return add_unknown_member(
        versions, dict.fromkeys(versions.columns) | unknown_member
    )


def extend_snapshot_history(snapshot: Table, raw_models: DataFrame) -> DataFrame:
    """Return the stored history, if any, with unprocessed extracts applied."""
    stored_history = snapshot.read() if snapshot.exists else None
    return build_model_history(
        _filter_new_extracts(snapshot, raw_models), stored_history
    )


def advance_snapshot(snapshot: Table, raw_models: DataFrame) -> Table:
    """Return an unpublished draft of the stored history with unprocessed extracts applied.

    The latest extract timestamp is stored with the rows as a high-water mark, so earlier extracts
    are not needed and reapplying an extract is a no-op.
    """
    (max_extracted_at,) = (
        _filter_new_extracts(snapshot, raw_models)
        .selectExpr("max(extracted_at)")
        .first()
    )
    if (
        max_extracted_at is None
        and snapshot.exists
        and "opened_by" in snapshot.schema.names
    ):
        return snapshot
    draft = snapshot.overwrite(extend_snapshot_history(snapshot, raw_models))
    return (
        draft.with_notes(last_extract=max_extracted_at.isoformat())
        if max_extracted_at
        else draft
    )


def get_model_changes(raw_models: DataFrame) -> DataFrame:
    """Return the old and new prices for each extract and model where a version opened or closed."""
    over_clause = "OVER (PARTITION BY id ORDER BY event_no)"
    prices = (
        "struct(prompt_price_per_1k AS prompt, completion_price_per_1k AS completion)"
    )
    return (
        detect_change_events(clean_models(raw_models), "id")
        .filter(_IS_REAL_MODEL)
        .selectExpr(
            "id", "extracted_at", "event_no", f"if(opens, {prices}, NULL) AS opening"
        )
        .selectExpr("*", f"lag(opening) {over_clause} AS closing")
        .selectExpr(
            "id",
            "extracted_at",
            """CASE WHEN event_no = 1 THEN 'new'
                    WHEN opening IS NULL THEN 'deleted'
                    WHEN closing IS NULL THEN 'returned'
                    ELSE 'changed' END AS change_type""",
            "closing.prompt AS old_prompt_price",
            "opening.prompt AS new_prompt_price",
            "closing.completion AS old_completion_price",
            "opening.completion AS new_completion_price",
        )
    )


def build_model_history_from_edits(raw_models: DataFrame) -> DataFrame:
    """Build one version per model and ``updated_at``, each valid until the next update.

    Each version takes its values from the earliest extract that contains it.
    """
    value_cols = (
        "model_sk, provider, is_active, prompt_price_per_1k, completion_price_per_1k"
    )
    changelog = (
        clean_models(raw_models)
        .groupBy("id", "updated_at")
        .agg(F.expr(f"min_by(struct({value_cols}), extracted_at) AS first_seen"))
        .select("id", "first_seen.*", "updated_at")
    )
    return build_history_from_changelog(changelog, "id", "updated_at")


def models_snapshot_changes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the models added, changed, deleted or restored in each extract."""
    return get_model_changes(RawTables(spark, input_dir).read("raw_models"))


def models_history_from_changelog(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rebuild a gap-free model history from update timestamps only, ignoring deletions."""
    return build_model_history_from_edits(
        RawTables(spark, input_dir).read("raw_models")
    )


def _filter_new_extracts(snapshot: Table, raw_models: DataFrame) -> DataFrame:
    last_extract = snapshot.notes.get("last_extract")
    if last_extract is None:
        return raw_models
    high_water_mark = timestamp_literal(datetime.fromisoformat(last_extract))
    return raw_models.filter(F.col("extracted_at") > high_water_mark)
