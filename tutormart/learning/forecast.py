"""Forecast daily token usage per model with a linear trend and day-of-week seasonality."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tutormart.analytics.measures import filter_to_calendar, sum_columns
from tutormart.marts.star import Star
from tutormart.operators.calendar import get_date_range
from tutormart.operators.frames import create_literal_df
from tutormart.storage.scratch import materialize

FORECAST_DAYS = 14

# Each weekday needs two observations to separate its intercept from the trend.
MIN_HISTORY_DAYS = 14


def forecast_tokens(fact: DataFrame, horizon: int = FORECAST_DAYS) -> DataFrame:
    """Forecast each model's tokens for ``horizon`` days after the last message, with a floor of 1.

    With one intercept per weekday, the least-squares fit has a closed form: the slope is the pooled
    within-weekday covariance of day and tokens divided by the pooled variance of day, and each
    weekday's line passes through that weekday's means.
    """
    daily_tokens = materialize(
        filter_to_calendar(fact)
        .groupBy("model_id", "date_day")
        .agg(*sum_columns("total_tokens"))
    )
    start, end = get_date_range(daily_tokens)
    if start is None or (end - start).days + 1 < MIN_HISTORY_DAYS:
        schema = "model_id string, date_day date, forecast_tokens double"
        return create_literal_df(fact.sparkSession, [], schema)

    history_dates = F.explode(F.sequence(F.lit(start), F.lit(end)))
    future_dates = F.explode(
        F.sequence(F.lit(end + timedelta(1)), F.lit(end + timedelta(horizon)))
    )
    slope = (
        "sum(sxy) OVER (PARTITION BY model_id) / sum(sxx) OVER (PARTITION BY model_id)"
    )
    prediction = "mean_tokens + slope * (unix_date(date_day) - mean_day)"
    return (
        daily_tokens.select("model_id")
        .distinct()
        .withColumn("date_day", history_dates)
        .join(daily_tokens, ["model_id", "date_day"], "left")
        .selectExpr(
            "*", "unix_date(date_day) AS day", "coalesce(total_tokens, 0) AS tokens"
        )
        .groupBy("model_id", F.weekday("date_day").alias("weekday"))
        .agg(
            F.expr("avg(day) AS mean_day"),
            F.expr("avg(tokens) AS mean_tokens"),
            F.expr("regr_sxy(tokens, day) AS sxy"),
            F.expr("regr_sxx(tokens, day) AS sxx"),
        )
        .withColumn("slope", F.expr(slope))
        .withColumn("date_day", future_dates)
        .filter("weekday(date_day) = weekday")
        .selectExpr(
            "model_id", "date_day", f"greatest({prediction}, 1) AS forecast_tokens"
        )
    )


def daily_token_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each model's daily token usage over the next two weeks for budgeting."""
    fact = Star.open(spark, data_dir).fact(
        "date_key", "created_at", "model_id", "total_tokens"
    )
    return forecast_tokens(fact)
