"""Model cost reports by price version and provider, and cost anomaly detection.

Messages are joined to price versions on model and timestamp, never on ``model_sk``, which is not
unique when a deleted model is restored unchanged. ``strategy`` is passed to ``point_in_time_join``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tutormart.analytics.measures import message_count, filter_to_calendar, sum_columns
from tutormart.domain import UNKNOWN_MODEL
from tutormart.functions.money import cast_costs_to_double, token_cost
from tutormart.functions.times import period_start
from tutormart.marts.star import Star
from tutormart.operators.lookup import broadcast_if_small
from tutormart.operators.point_in_time import JoinStrategy, point_in_time_join

# A daily cost is a spike if it exceeds SPIKE_FACTOR times the median over the preceding baseline
# window, provided that window has enough active days.
SPIKE_FACTOR = 3
SPIKE_BASELINE_DAYS = 14
SPIKE_MIN_ACTIVE_DAYS = 3

_AMOUNT_COLUMNS = (
    "prompt_tokens",
    "completion_tokens",
    "prompt_cost",
    "completion_cost",
    "total_cost",
)


def compute_cost_by_price_version(
    fact: DataFrame, dim_models: DataFrame, strategy: JoinStrategy | None = None
) -> DataFrame:
    """Aggregate tokens and costs by price version, including versions with no messages."""
    intervals = dim_models.select("model_id", "valid_from", "valid_to", "version_no")
    # Only unknown-model rows with out-of-range timestamps can be unmatched. That model has a
    # single version, so default to version 1.
    totals = (
        point_in_time_join(fact, intervals, "model_id", "created_at", strategy)
        .groupBy("model_id", F.expr("coalesce(version_no, 1) AS version_no"))
        .agg(message_count(), *sum_columns(*_AMOUNT_COLUMNS))
    )
    versions = dim_models.select(
        "model_id", "version_no", "model_sk", "valid_from", "valid_to"
    )
    return cast_costs_to_double(
        versions.join(totals, ["model_id", "version_no"], "left")
    ).fillna(0)


def compute_monthly_provider_bills(
    fact: DataFrame, dim_models: DataFrame, strategy: JoinStrategy | None = None
) -> DataFrame:
    """Compute each provider's monthly cost, share of the monthly total and prior-month cost."""
    providers = dim_models.select("model_id", "valid_from", "valid_to", "provider")
    previous_month_window = (
        "PARTITION BY provider ORDER BY year(month_start) * 12 + month(month_start)"
        " RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"
    )
    monthly_total = "sum(total_cost) OVER (PARTITION BY month_start)"
    return cast_costs_to_double(
        point_in_time_join(
            filter_to_calendar(fact), providers, "model_id", "created_at", strategy
        )
        .groupBy(period_start("date_day", "month").alias("month_start"), "provider")
        .agg(message_count(), *sum_columns("total_tokens", "total_cost"))
        .selectExpr(
            "*",
            f"try_divide(CAST(total_cost AS DOUBLE), {monthly_total}) AS cost_share",
            f"max(total_cost) OVER ({previous_month_window}) AS previous_cost",
        )
    )


def compute_repriced_totals(fact: DataFrame, dim_models: DataFrame) -> DataFrame:
    """Compare each model's billed cost with the cost of the same tokens at current prices."""
    current_cost = token_cost("prompt_tokens", "prompt_price_per_1k") + token_cost(
        "completion_tokens", "completion_price_per_1k"
    )
    totals = (
        fact.groupBy("model_id")
        .agg(
            message_count(),
            F.expr("sum(total_cost) AS billed_cost"),
            *sum_columns("prompt_tokens", "completion_tokens"),
        )
        .join(dim_models.filter("is_current"), "model_id", "left")
        .select(
            "model_id", "messages", "billed_cost", current_cost.alias("current_cost")
        )
    )
    return cast_costs_to_double(totals).withColumn(
        "cost_ratio", F.try_divide("current_cost", "billed_cost")
    )


def detect_cost_spikes(fact: DataFrame) -> DataFrame:
    """Find days when a model's cost exceeded ``SPIKE_FACTOR`` times its exact trailing median."""
    baseline_window = (
        "PARTITION BY model_id ORDER BY date_day"
        f" RANGE BETWEEN {SPIKE_BASELINE_DAYS} PRECEDING AND 1 PRECEDING"
    )
    median = "(get(before, (size(before) - 1) div 2) + get(before, size(before) div 2)) * 0.5"
    return cast_costs_to_double(
        filter_to_calendar(fact)
        .groupBy("model_id", "date_day")
        .agg(message_count(), F.expr("sum(total_cost) AS day_cost"))
        .withColumn(
            "before",
            F.expr(f"sort_array(collect_list(day_cost) OVER ({baseline_window}))"),
        )
        .filter(f"size(before) >= {SPIKE_MIN_ACTIVE_DAYS}")
        .withColumn("usual_cost", F.expr(median))
        .filter(f"usual_cost > 0 AND day_cost > usual_cost * {SPIKE_FACTOR}")
        .drop("before")
    )


def summarize_unpriced_messages(
    messages: DataFrame, dim_models: DataFrame
) -> DataFrame:
    """Summarize messages that fell back to the unknown model, by original model ID and reason."""
    first_versions = dim_models.groupBy(F.col("model_id").alias("sent_model_id")).agg(
        F.expr("min(valid_from) AS listed_since")
    )
    reason = f"""
        CASE WHEN sent_model_id = '{UNKNOWN_MODEL}' THEN 'no_model'
             WHEN listed_since IS NULL THEN 'not_in_catalog'
             WHEN created_at < listed_since THEN 'before_first_version'
             ELSE 'unlisted' END AS reason"""
    return (
        messages.filter(F.col("model_id") == UNKNOWN_MODEL)
        .join(broadcast_if_small(first_versions), "sent_model_id", "left")
        .groupBy("sent_model_id", F.expr(reason))
        .agg(
            message_count(),
            *sum_columns("total_tokens"),
            F.expr("min(created_at) AS first_at"),
            F.expr("max(created_at) AS last_at"),
        )
    )


def message_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each message's price version and unit prices, for reconciling provider invoices."""
    star = Star.open(spark, data_dir)
    fact = star.fact(
        "message_id",
        "created_at",
        "model_id",
        "prompt_tokens",
        "completion_tokens",
        "total_cost",
    )
    versions = star.price_list.drop(
        "model_sk", "is_model_active", "updated_at", "is_current"
    )
    return cast_costs_to_double(
        point_in_time_join(
            fact, versions, "model_id", "created_at", star.price_strategy
        )
    )


def cost_by_model_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report tokens and cost by model and price version."""
    star = Star.open(spark, data_dir)
    fact = star.fact("model_id", "created_at", *_AMOUNT_COLUMNS)
    return compute_cost_by_price_version(fact, star.dim_models, star.price_strategy)


def cost_by_provider_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the monthly bill for each model provider."""
    star = Star.open(spark, data_dir)
    fact = star.fact("date_key", "created_at", "model_id", "total_tokens", "total_cost")
    return compute_monthly_provider_bills(fact, star.dim_models, star.price_strategy)


def cost_at_current_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the impact of price changes on each model's cost."""
    star = Star.open(spark, data_dir)
    return compute_repriced_totals(
        star.fact("model_id", *_AMOUNT_COLUMNS), star.dim_models
    )


def cost_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily cost spikes per model, such as those caused by a mistyped price."""
    fact = Star.open(spark, data_dir).fact(
        "date_key", "created_at", "model_id", "total_cost"
    )
    return detect_cost_spikes(fact)


def unpriced_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why messages are unpriced in the fact table.

    Reads from staging because the fact table does not retain the original model ID.
    """
    star = Star.open(spark, data_dir)
    columns = ("sent_model_id", "model_id", "created_at", "total_tokens")
    return summarize_unpriced_messages(
        star.fact_of(star.stg_messages, columns), star.dim_models
    )
