"""Dry runs and drift detection for the incremental fact load."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tutormart.domain import DEFAULT_AS_OF, LOOKBACK
from tutormart.functions.money import cast_costs_to_double
from tutormart.functions.times import timestamp_literal
from tutormart.marts.fact import FACT_COLUMNS, OWNER_COLUMNS, with_owners
from tutormart.marts.star import Star
from tutormart.operators.key_filter import (
    build_bloom_filter,
    prefilter_by_keys,
    split_by_bloom_filter,
)
from tutormart.operators.merge import read_rows_by_keys
from tutormart.plans.fact_load import (
    build_lookback_batch,
    get_lookback_cutoff,
    run_daily_loads,
)
from tutormart.sources.raw import RawTables
from tutormart.storage.scratch import materialize
from tutormart.storage.warehouse import Warehouse


def classify_merge_actions(batch: DataFrame, target: DataFrame) -> DataFrame:
    """Classify each batch row as insert, update or unchanged relative to the target."""
    return _join_new_and_old(batch, target).selectExpr(
        "message_id",
        "new.date_key",
        "old.date_key AS old_date_key",
        """CASE WHEN old IS NULL THEN 'insert'
                WHEN old = new THEN 'unchanged'
                ELSE 'update' END AS merge_action""",
    )


def detect_drift(rebuilt: DataFrame, loaded: DataFrame) -> DataFrame:
    """Return the rows of a full rebuild that are missing or stale in the loaded fact table."""
    diff_exprs = ", ".join(
        f"if(old.{column} <=> new.{column}, NULL, '{column}')"
        for column in _non_key_columns(rebuilt)
    )
    return (
        _join_new_and_old(rebuilt, loaded)
        .filter("old IS DISTINCT FROM new")
        .selectExpr(
            "message_id",
            "new.date_key",
            "if(old IS NULL, 'missing', 'stale') AS drift",
            f"if(old IS NULL, NULL, concat_ws(',', {diff_exprs})) AS changed_columns",
            "new.total_cost",
            "old.total_cost AS loaded_total_cost",
        )
    )


def find_drift_candidates(star: Star, loaded: DataFrame) -> DataFrame:
    """Return the rows of a full rebuild that may have drifted, including some false positives.

    Owners are compared once per conversation, and the other columns while the rebuilt rows are
    still partitioned by message. Only the returned rows are shuffled again for the owner join.
    """
    owner_mismatches = (
        loaded.selectExpr("conversation_sk", "user_sk AS loaded_user_sk")
        .distinct()
        .join(star.owners, "conversation_sk", "left")
        .filter("user_sk IS DISTINCT FROM loaded_user_sk")
    )
    bloom_filter = build_bloom_filter(owner_mismatches, "conversation_sk")
    _, correct_owner_rows = split_by_bloom_filter(
        loaded, bloom_filter, "conversation_sk"
    )
    rebuilt = star.fact(
        *[column for column in FACT_COLUMNS if column not in OWNER_COLUMNS]
    )
    diffs = _join_new_and_old(rebuilt, correct_owner_rows).filter(
        "old IS DISTINCT FROM new"
    )
    candidates = materialize(diffs.select("message_id", "new.*"))
    return with_owners(candidates, star.owners_near(candidates), hot=None).select(
        *FACT_COLUMNS
    )


def fct_lookback_batch(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Dry-run the next incremental load and return the merge action for each row in its batch.

    If the fact table does not exist, the baseline is computed as of the day before ``as_of``.
    """
    raw = RawTables(spark, input_dir)
    warehouse = Warehouse(spark, output_dir)
    fact = warehouse.fact_table()
    if fact.exists:
        cutoff = get_lookback_cutoff(fact)
        batch = materialize(build_lookback_batch(Star(raw, warehouse), cutoff))
        target = read_rows_by_keys(fact, batch, "message_id")
    else:
        baseline = materialize(
            Star(raw.until(as_of - timedelta(days=1)), warehouse).fct_messages
        )
        (max_created_at,) = baseline.agg(F.max("created_at")).first()
        cutoff = max_created_at and max_created_at - LOOKBACK
        batch = materialize(build_lookback_batch(Star(raw, warehouse), cutoff))
        target = prefilter_by_keys(baseline, batch, "message_id")
    return classify_merge_actions(batch, target).withColumn(
        "cutoff", timestamp_literal(cutoff)
    )


def fct_incremental_drift(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Compare the fact table with a full rebuild to find changes the lookback window missed.

    If the fact table does not exist, the daily loads up to ``as_of`` are run first.
    """
    raw = RawTables(spark, input_dir)
    warehouse = Warehouse(spark, output_dir)
    if not warehouse.fact_table().exists:
        run_daily_loads(raw, warehouse, as_of)
    loaded = warehouse.fact_table().read()
    rebuilt = materialize(find_drift_candidates(Star(raw, warehouse), loaded))
    return cast_costs_to_double(
        detect_drift(rebuilt, prefilter_by_keys(loaded, rebuilt, "message_id"))
    )


def _non_key_columns(fact: DataFrame) -> list[str]:
    return [column for column in fact.columns if column != "message_id"]


def _join_new_and_old(new: DataFrame, old: DataFrame) -> DataFrame:
    """Left join on ``message_id``, packing the non-key columns into ``new`` and ``old`` structs."""
    struct_expr = f"struct({', '.join(_non_key_columns(new))})"
    return new.selectExpr("message_id", f"{struct_expr} AS new").join(
        old.selectExpr("message_id", f"{struct_expr} AS old"), "message_id", "left"
    )
