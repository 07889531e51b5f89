"""Message fact table, built in four steps that each keep a grain of exactly one row per message."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tutormart.domain import UNKNOWN_MODEL
from tutormart.functions.keys import UNKNOWN_MODEL_SK
from tutormart.functions.money import token_cost
from tutormart.functions.times import date_key
from tutormart.operators.latest import get_latest_per_key
from tutormart.operators.lookup import lookup_join
from tutormart.operators.point_in_time import JoinStrategy, point_in_time_join

FACT_SOURCES = (
    "raw_messages",
    "raw_conversations",
    "raw_models",
    "raw_message_reviews",
)

CONTENT_FLAGS = (
    "is_user_prompt",
    "is_user_uploaded_file",
    "is_model_answer_file",
    "is_model_answer_text",
)
FACT_COLUMNS = (
    "message_id",
    "date_key",
    "conversation_sk",
    "user_sk",
    "model_id",
    "model_sk",
    "is_error",
    *CONTENT_FLAGS,
    "prompt_tokens",
    "prompt_cost",
    "completion_tokens",
    "completion_cost",
    "total_tokens",
    "total_cost",
    "message_rating",
    "message_review_category",
    "created_at",
)

# Columns added by each lookup.
REVIEW_COLUMNS = ("message_rating", "message_review_category")
OWNER_COLUMNS = ("user_sk",)
PRICE_COLUMNS = ("model_id", "model_sk", "prompt_cost", "completion_cost", "total_cost")

# Deduplication order: keep the latest extracted revision, breaking ties by greatest staged values.
REVISION_ORDER = (
    "extracted_at",
    "conversation_sk",
    "sent_model_id",
    "prompt_tokens",
    "completion_tokens",
    "is_error",
    *CONTENT_FLAGS,
    "created_at",
)


def get_latest_messages(staged_messages: DataFrame) -> DataFrame:
    """Return the latest revision of each message, with the source model id as ``sent_model_id``."""
    renamed = staged_messages.withColumnsRenamed(
        {"id": "message_id", "model_id": "sent_model_id"}
    )
    return get_latest_per_key(renamed, ["message_id"], REVISION_ORDER).withColumns(
        {
            "date_key": date_key("created_at"),
            "total_tokens": F.expr("CAST(prompt_tokens AS BIGINT) + completion_tokens"),
        }
    )


def with_reviews(messages: DataFrame, staged_reviews: DataFrame) -> DataFrame:
    """Add the latest review. This join runs first to reuse both sides' partitioning by message."""
    reviews = staged_reviews.selectExpr(
        "message_id",
        "rating AS message_rating",
        "review_category AS message_review_category",
    )
    return messages.join(reviews, "message_id", "left")


def get_conversation_owners(staged_conversations: DataFrame) -> DataFrame:
    """Return the ``user_sk`` from the latest extracted revision of each conversation."""
    revisions = staged_conversations.selectExpr(
        "conversation_sk", "user_sk", "extracted_at"
    )
    return get_latest_per_key(revisions, ["conversation_sk"], ["extracted_at"]).drop(
        "extracted_at"
    )


def with_owners(
    messages: DataFrame, owners: DataFrame, hot: Sequence[str] | None
) -> DataFrame:
    """Add the conversation's owner. ``hot`` lists the join keys skewed by shared accounts."""
    return lookup_join(
        messages, owners, "conversation_sk", spread_by="message_id", hot=hot
    )


def with_prices(
    messages: DataFrame, dim_models: DataFrame, strategy: JoinStrategy | None
) -> DataFrame:
    """Add costs at point-in-time prices. Unmatched messages get the zero-cost unknown model."""
    price_versions = dim_models.selectExpr(
        "model_id AS sent_model_id",
        "valid_from",
        "valid_to",
        "model_sk",
        "prompt_price_per_1k",
        "completion_price_per_1k",
    )
    priced_messages = point_in_time_join(
        messages, price_versions, "sent_model_id", "created_at", strategy
    )
    return with_costs(priced_messages).withColumns(
        {
            "model_id": F.expr(
                f"if(model_sk IS NULL, '{UNKNOWN_MODEL}', sent_model_id)"
            ),
            "model_sk": F.expr(f"coalesce(model_sk, '{UNKNOWN_MODEL_SK}')"),
        }
    )


def with_costs(priced_messages: DataFrame) -> DataFrame:
    """Compute prompt, completion and total costs from token counts, treating null prices as 0."""
    cost_cols = {
        f"{token_type}_cost": token_cost(
            f"{token_type}_tokens", f"coalesce({token_type}_price_per_1k, 0.0)"
        )
        for token_type in ("prompt", "completion")
    }
    return priced_messages.withColumns(cost_cols).withColumn(
        "total_cost", F.expr(" + ".join(cost_cols))
    )
