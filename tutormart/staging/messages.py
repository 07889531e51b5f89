"""Stage messages and conversations, and quarantine invalid messages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tutormart import domain
from tutormart.functions.keys import (
    UNKNOWN_CONVERSATION_SK,
    UNKNOWN_USER_SK,
    surrogate_key,
)
from tutormart.operators.frames import add_unknown_member
from tutormart.sources.raw import RawTables
from tutormart.storage.warehouse import Warehouse

_HAS_ANSWER = "(model_answer_text IS NOT NULL OR model_answer_file_url IS NOT NULL)"

# Validation conditions keyed by rejection reason. A row is rejected if any is false or null.
_VALIDATION_RULES = {
    "null_id": "id IS NOT NULL",
    "null_is_error": "is_error IS NOT NULL",
    "bad_prompt_tokens": "prompt_tokens > 0",
    "bad_completion_tokens": "completion_tokens >= 0",
    "error_with_answer": f"NOT (is_error AND {_HAS_ANSWER})",
    "success_without_answer": f"is_error OR {_HAS_ANSWER}",
}


def is_valid_message() -> Column:
    """Match raw messages that pass every validation rule; others evaluate to false or null."""
    return F.expr(
        " AND ".join(f"({condition})" for condition in _VALIDATION_RULES.values())
    )


def stage_messages(raw_messages: DataFrame) -> DataFrame:
    """Return valid messages with content replaced by flags, keeping duplicates and revisions."""
    return (
        raw_messages.filter(is_valid_message())
        .withColumn(
            "conversation_sk",
            surrogate_key("conversation_id", unknown=domain.UNKNOWN_CONVERSATION),
        )
        .selectExpr(
            "id",
            "conversation_sk",
            f"coalesce(model_id, '{domain.UNKNOWN_MODEL}') AS model_id",
            "prompt_tokens",
            "completion_tokens",
            "is_error",
            "user_prompt IS NOT NULL AS is_user_prompt",
            "user_file_url IS NOT NULL AS is_user_uploaded_file",
            "model_answer_file_url IS NOT NULL AS is_model_answer_file",
            "model_answer_text IS NOT NULL AS is_model_answer_text",
            "coalesce(created_at, extracted_at) AS created_at",
            "extracted_at",
        )
    )


def reject_messages(raw_messages: DataFrame) -> DataFrame:
    """Return the full raw rows that ``stage_messages`` drops, with the first failure ``reason``."""
    when_clauses = " ".join(
        f"WHEN ({condition}) IS NOT TRUE THEN '{reason}'"
        for reason, condition in _VALIDATION_RULES.items()
    )
    return raw_messages.selectExpr("*", f"CASE {when_clauses} END AS reason").filter(
        "reason IS NOT NULL"
    )


def stage_conversations(raw_conversations: DataFrame) -> DataFrame:
    """Add conversation and user surrogate keys, keeping duplicates and revisions."""
    keyed_df = raw_conversations.filter("id IS NOT NULL").select(
        "id",
        surrogate_key("id").alias("conversation_sk"),
        surrogate_key("user_id", unknown=domain.UNKNOWN_USER).alias("user_sk"),
        F.expr("coalesce(created_at, extracted_at) AS created_at"),
        "extracted_at",
    )
    return add_unknown_member(
        keyed_df,
        {
            "id": domain.UNKNOWN_CONVERSATION,
            "conversation_sk": UNKNOWN_CONVERSATION_SK,
            "user_sk": UNKNOWN_USER_SK,
            "created_at": domain.UNKNOWN_VALID_FROM,
            "extracted_at": domain.UNKNOWN_EXTRACTED_AT,
        },
    )


def stg_messages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the keys, token counts and content flags of valid messages."""
    return stage_messages(RawTables(spark, input_dir).read("raw_messages"))


def stg_conversations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return conversations with surrogate keys, plus the unknown member."""
    return stage_conversations(RawTables(spark, input_dir).read("raw_conversations"))


def rejected_messages(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid messages with all columns, and return them without their content."""
    raw_messages = (
        RawTables(spark, input_dir).verified("raw_messages").read("raw_messages")
    )
    quarantine_table = Warehouse(spark, output_dir).table(
        "quarantine", "rejected_messages"
    )
    rejected_df = (
        quarantine_table.overwrite(reject_messages(raw_messages)).publish().read()
    )
    return rejected_df.select(
        "id", "conversation_id", "model_id", "created_at", "extracted_at", "reason"
    )
