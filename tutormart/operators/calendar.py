"""Date spine and calendar attribute helpers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tutormart.functions.times import date_key, period_start


def build_date_spine(
    spark: SparkSession, start_date: date | None, end_date: date | None
) -> DataFrame:
    """Return one ``date_day`` row per day in the inclusive range, or none if a bound is missing."""
    num_days = (
        max(0, (end_date - start_date).days + 1) if start_date and end_date else 0
    )
    return spark.range(0, num_days, 1, 1).select(
        F.date_add(F.lit(start_date).cast("date"), F.col("id").cast("int")).alias(
            "date_day"
        )
    )


def get_date_range(df: DataFrame) -> tuple[date | None, date | None]:
    """Return the minimum and maximum ``date_day``."""
    start_date, end_date = df.selectExpr("min(date_day)", "max(date_day)").first()
    return start_date, end_date


def with_calendar_attributes(df: DataFrame) -> DataFrame:
    """Derive calendar attributes for each ``date_day``. Weeks are ISO weeks, starting on Monday."""
    return df.select(
        date_key("date_day").alias("date_key"),
        "date_day",
        F.dayofmonth("date_day").alias("day_of_month"),
        F.dayname("date_day").alias("day_of_week_name_short"),
        F.weekofyear("date_day").alias("week_of_year"),
        period_start("date_day", "week").alias("week_start_date"),
        F.month("date_day").alias("month_of_year"),
        F.monthname("date_day").alias("month_name_short"),
        period_start("date_day", "month").alias("month_start_date"),
        F.last_day("date_day").alias("month_end_date"),
        F.quarter("date_day").alias("quarter_of_year"),
        F.year("date_day").alias("year_number"),
    )
