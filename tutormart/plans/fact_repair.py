"""Corrections to the message fact table for changes outside the daily lookback window.

The table metadata stores a digest of each extraction day that a catch-up job has processed. However
late a job runs, it picks up the new or changed days and examines only the rows they reference.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tutormart.domain import DEFAULT_AS_OF
from tutormart.functions.keys import (
    UNKNOWN_CONVERSATION_SK,
    UNKNOWN_USER_SK,
    surrogate_key,
)
from tutormart.functions.money import cast_costs_to_double
from tutormart.functions.predicates import is_price_out_of_range
from tutormart.functions.times import date_key
from tutormart.marts.fact import (
    FACT_COLUMNS,
    FACT_SOURCES,
    get_conversation_owners,
    with_costs,
    with_owners,
)
from tutormart.marts.star import Star
from tutormart.operators.changes import find_changed_partitions
from tutormart.operators.key_filter import prefilter_by_keys, filter_by_keys
from tutormart.operators.lookup import find_hot_keys, lookup_join
from tutormart.operators.merge import read_rows_by_keys, update_columns, upsert
from tutormart.operators.point_in_time import point_in_time_join
from tutormart.plans.fact_audit import classify_merge_actions
from tutormart.plans.fact_load import load_notes, get_or_build_fact
from tutormart.plans.pricing import (
    build_star_with_published_prices,
    publish_prices,
    find_messages_to_reprice,
)
from tutormart.sources.raw import RawTables, day_digests
from tutormart.storage.scratch import Scratch, materialize
from tutormart.storage.table import Table
from tutormart.storage.warehouse import Warehouse

CATCH_UP_PERIOD = timedelta(weeks=1)


class _CatchUpState:
    """Holds the fact table and the extraction days still to be processed for each given source."""

    def __init__(
        self, raw: RawTables, warehouse: Warehouse, as_of: datetime, *sources: str
    ):
        self._raw = raw.verified(*FACT_SOURCES)
        self.fact = get_or_build_fact(raw.until(as_of - CATCH_UP_PERIOD), warehouse)
        old_digests = self.fact.notes.get("covered", {})
        self._covered = old_digests | {
            name: day_digests(raw.read(name)) for name in sources
        }
        self.days = {
            name: find_changed_partitions(self._covered[name], old_digests.get(name))
            for name in sources
        }

    def arrived(self, source: str) -> DataFrame:
        """Read the source rows from the new or changed extraction days."""
        return self._raw.read_days(source, self.days[source])

    def publish(self, draft: Table) -> None:
        """Publish the draft and mark the pending days as processed. No-op if none are pending."""
        if any(self.days.values()):
            draft.with_notes(**load_notes(self._raw), covered=self._covered).publish()


def find_review_changes(fact: DataFrame, staged_reviews: DataFrame) -> DataFrame:
    """Return old and new review values for messages whose latest review differs from the fact."""
    old = fact.selectExpr(
        "message_id",
        "date_key",
        "message_rating AS old_rating",
        "message_review_category AS old_category",
    )
    new = staged_reviews.selectExpr(
        "message_id", "rating AS new_rating", "review_category AS new_category"
    )
    return old.join(new, "message_id").filter(
        "old_rating IS DISTINCT FROM new_rating OR old_category IS DISTINCT FROM new_category"
    )


def find_owner_changes(fact: DataFrame, owners: DataFrame) -> DataFrame:
    """Return messages in the given conversations whose ``user_sk`` is not the current owner."""
    old = fact.selectExpr(
        "message_id", "date_key", "conversation_sk", "user_sk AS old_user_sk"
    )
    return (
        with_owners(old, owners, hot=None)
        .filter("user_sk IS NOT NULL AND user_sk IS DISTINCT FROM old_user_sk")
        .selectExpr("message_id", "date_key", "old_user_sk", "user_sk AS new_user_sk")
    )


def find_price_corrections(dim_models: DataFrame) -> DataFrame:
    """Return model versions with out-of-range prices, repriced from the next in-range version."""
    prices = F.struct("prompt_price_per_1k", "completion_price_per_1k")
    next_valid_prices = (
        "last(sound_prices, true) OVER (PARTITION BY model_id ORDER BY version_no DESC)"
    )
    return (
        dim_models.withColumn("sound_prices", F.when(~is_price_out_of_range(), prices))
        .withColumn("corrected", F.expr(next_valid_prices))
        .filter("sound_prices IS NULL AND corrected IS NOT NULL")
        .select("model_id", "version_no", "valid_from", "valid_to", "corrected.*")
    )


def compute_restated_costs(fact: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return recomputed costs and the previous total for messages affected by a price correction.

    Only the date partitions spanned by the corrections are read.
    """
    min_date_key, max_date_key = corrections.agg(
        F.min(date_key("valid_from")), F.max(date_key("valid_to"))
    ).first()
    candidates = fact.filter(F.col("date_key").between(min_date_key, max_date_key))
    repriced = (
        point_in_time_join(candidates, corrections, "model_id", "created_at")
        .filter("prompt_price_per_1k IS NOT NULL")
        .withColumnRenamed("total_cost", "old_total_cost")
    )
    return with_costs(repriced).select(
        "message_id",
        "date_key",
        "model_id",
        "old_total_cost",
        "prompt_cost",
        "completion_cost",
        "total_cost",
    )


def map_orphans_to_unknown(
    messages: DataFrame,
    staged_conversations: DataFrame,
    staged_users: DataFrame,
    hot_conversations: list[str] | None = None,
) -> DataFrame:
    """Return each message's conversation and user keys, mapping orphans to the unknown members.

    Users are looked up once per conversation, so the messages are joined only once.
    """
    owners = lookup_join(
        get_conversation_owners(staged_conversations),
        staged_users.selectExpr("user_sk", "true AS is_staged_user"),
        "user_sk",
        spread_by="conversation_sk",
        hot=find_hot_keys(staged_conversations, "user_sk"),
    )
    return with_owners(messages, owners, hot_conversations).selectExpr(
        "message_id",
        f"if(user_sk IS NULL, '{UNKNOWN_CONVERSATION_SK}', conversation_sk) AS conversation_sk",
        f"if(is_staged_user, user_sk, '{UNKNOWN_USER_SK}') AS user_sk",
        """CASE WHEN user_sk IS NULL THEN 'conversation'
                WHEN is_staged_user IS NULL THEN 'user'
                ELSE 'none' END AS repair""",
    )


def fct_late_review_merge(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Merge late-arriving reviews into the fact table and return the changes (weekly catch-up).

    If the fact table does not exist, it is first built as of one week before ``as_of``.
    """
    raw = RawTables(spark, input_dir)
    state = _CatchUpState(
        raw, Warehouse(spark, output_dir), as_of, "raw_message_reviews"
    )
    reviews = materialize(Star(raw).reviews_near(state.arrived("raw_message_reviews")))
    changes = materialize(
        find_review_changes(
            read_rows_by_keys(state.fact, reviews, "message_id"), reviews
        )
    )
    review_updates = changes.selectExpr(
        "message_id",
        "date_key",
        "new_rating AS message_rating",
        "new_category AS message_review_category",
    )
    state.publish(update_columns(state.fact, review_updates, "message_id"))
    return changes


def fct_late_message_merge(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Upsert all messages that arrived since the last weekly catch-up, regardless of event time.

    Messages repriced by a later model catalog extract are also upserted. Returns the inserts and
    updates. If the fact table does not exist, it is first built as of one week before ``as_of``.
    """
    raw = RawTables(spark, input_dir)
    warehouse = Warehouse(spark, output_dir)
    star = build_star_with_published_prices(raw.verified("raw_models"), warehouse)
    state = _CatchUpState(raw, warehouse, as_of, "raw_messages", "raw_models")
    candidates = state.arrived("raw_messages")
    if state.days["raw_models"]:
        since = datetime.fromisoformat(state.days["raw_models"][0])
        history = warehouse.model_history_table()
        candidates = candidates.union(
            find_messages_to_reprice(star["raw_messages"], history, since)
        )
    with Scratch(spark) as scratch:
        # Revisions extracted before the earliest candidate cannot supersede any candidate.
        ids = scratch.keep(candidates.select("id", "extracted_at"))
        (min_extracted_at,) = ids.selectExpr("min(extracted_at)").first()
        revisions = scratch.keep(
            filter_by_keys(
                star.staged_since(min_extracted_at or datetime.max), ids, "id"
            )
        )
        batch = scratch.keep(star.fact_of(revisions, FACT_COLUMNS, keys=revisions))
        actions = classify_merge_actions(
            batch, read_rows_by_keys(state.fact, batch, "message_id")
        )
        changes = materialize(actions.filter("merge_action <> 'unchanged'"))
        changed_rows = batch.join(changes, "message_id", "left_semi")
        state.publish(upsert(state.fact, changed_rows, "message_id").draft)
    return changes


def fct_late_owner_merge(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Update ``user_sk`` for late-arriving or reassigned conversations (weekly catch-up).

    Returns the changes. If the fact table does not exist, it is first built as of one week before
    ``as_of``.
    """
    raw = RawTables(spark, input_dir)
    state = _CatchUpState(raw, Warehouse(spark, output_dir), as_of, "raw_conversations")
    keys = state.arrived("raw_conversations").select(
        surrogate_key("id").alias("conversation_sk")
    )
    messages = state.fact.locate(
        lambda df: prefilter_by_keys(df, keys, "conversation_sk")
    )
    changes = materialize(find_owner_changes(messages, Star(raw).owners_near(keys)))
    owner_updates = changes.selectExpr(
        "message_id", "date_key", "new_user_sk AS user_sk"
    )
    state.publish(update_columns(state.fact, owner_updates, "message_id"))
    return changes


def fct_restate_prices(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Restate stored costs computed from an incorrect price, and return the restated messages.

    The price history is left as extracted. Corrections are stored in a separate table and applied
    by every later load. If the fact table does not exist, it is built first.
    """
    raw = RawTables(spark, input_dir).verified(*FACT_SOURCES)
    warehouse = Warehouse(spark, output_dir)
    versions = publish_prices(raw, warehouse).read()
    fact = get_or_build_fact(raw, warehouse)
    corrections = warehouse.price_corrections_table().overwrite(
        find_price_corrections(versions)
    )
    restated = materialize(
        compute_restated_costs(fact.read(), corrections.publish().read())
    )
    cost_updates = restated.drop("model_id", "old_total_cost")
    warehouse.release(update_columns(fact, cost_updates, "message_id"))
    return cast_costs_to_double(restated)


def fct_orphans_to_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact keys with orphans mapped to unknown members, so inner joins drop no messages."""
    star = Star.open(spark, data_dir)
    messages = star.fact("message_id", "conversation_sk")
    return map_orphans_to_unknown(
        messages, star.stg_conversations, star.stg_users, star.hot_conversations
    )
