"""Business rules for messages and timestamps, and queries for the rows that violate them."""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tutormart.domain import DEFAULT_AS_OF, RECENT_WINDOW, UNKNOWN_CONVERSATION
from tutormart.functions.predicates import is_recently_extracted
from tutormart.marts.star import Star
from tutormart.operators.frames import union_all
from tutormart.operators.lookup import find_hot_keys, lookup_join
from tutormart.staging.messages import stage_conversations, stage_messages

# The column of each staging relation that falls back to the extraction time.
BUSINESS_TIME_COLUMNS = {
    "stg_conversations": "created_at",
    "stg_messages": "created_at",
    "stg_models": "updated_at",
    "stg_users": "start_of_newest_plan",
}


def has_invalid_token_counts() -> Column:
    """Match raw messages where both token counts are non-null and either is out of range."""
    return F.expr(
        "prompt_tokens IS NOT NULL AND completion_tokens IS NOT NULL"
        " AND (prompt_tokens <= 0 OR completion_tokens < 0)"
    )


def uses_fallback_time(relation: str) -> Column:
    """Match staged rows whose business time equals their extraction time."""
    return F.expr(f"{BUSINESS_TIME_COLUMNS[relation]} = extracted_at")


def messages_before_conversation(
    staged_messages: DataFrame,
    staged_conversations: DataFrame,
    hot_conversations: list[str] | None = None,
) -> DataFrame:
    """Return each (message, conversation row) pair where the message predates its conversation.

    Messages are first filtered against their conversation's latest creation time, so duplicate
    conversation rows do not fan out the many valid messages of a hot conversation.
    """
    conversations = staged_conversations.filter(
        f"id <> '{UNKNOWN_CONVERSATION}'"
    ).selectExpr("conversation_sk", "created_at AS conversation_created_at")
    latest_creation_times = conversations.groupBy("conversation_sk").agg(
        F.max("conversation_created_at").alias("last_opened_at")
    )
    messages = staged_messages.selectExpr(
        "id AS message_id", "conversation_sk", "created_at", "extracted_at"
    )
    hot_keys = (
        find_hot_keys(messages, "conversation_sk")
        if hot_conversations is None
        else hot_conversations
    )
    # Staged messages have duplicate ids, so salting by id alone would not distribute them evenly.
    salt_columns = "message_id, created_at, extracted_at"
    candidates = lookup_join(
        messages, latest_creation_times, "conversation_sk", salt_columns, hot_keys
    ).filter("created_at < last_opened_at")
    return (
        lookup_join(
            candidates, conversations, "conversation_sk", salt_columns, hot_keys
        )
        .filter("created_at < conversation_created_at")
        .select("message_id", "created_at", "extracted_at", "conversation_created_at")
    )


def dq_messages_before_conversation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages created before the conversation they belong to."""
    star = Star.open(spark, data_dir)
    return messages_before_conversation(
        star.stg_messages, star.stg_conversations, star.hot_conversations
    )


def dq_token_bounds(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return raw messages from the last day with out-of-range token counts."""
    return (
        Star.open(spark, data_dir)
        .raw.read("raw_messages", since=as_of - RECENT_WINDOW)
        .filter(has_invalid_token_counts())
        .select("id", "prompt_tokens", "completion_tokens", "extracted_at")
    )


def dq_time_fallbacks(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return staged rows from the last day whose business time fell back to the extraction time."""
    star = Star.open(spark, data_dir)
    read_recent = partial(star.raw.read, since=as_of - RECENT_WINDOW)
    staged_relations = {
        "stg_conversations": stage_conversations(read_recent("raw_conversations")),
        "stg_messages": stage_messages(read_recent("raw_messages")),
        "stg_models": star.stg_models,
        "stg_users": star.stg_users.withColumnRenamed("user_id", "id"),
    }
    return union_all(
        df.filter(
            is_recently_extracted(as_of) & uses_fallback_time(relation)
        ).selectExpr(f"'{relation}' AS relation", "id", "extracted_at")
        for relation, df in staged_relations.items()
    )
