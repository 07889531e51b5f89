"""Token cost calculations. Costs remain exact decimals until the final output."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def token_cost(tokens: str, price_per_1k: str) -> Column:
    """Return the exact cost in dollars. Multiplies because decimal division can lose precision."""
    return F.expr(f"{tokens} * CAST({price_per_1k} * 0.001 AS DECIMAL(10, 8))")


def cast_costs_to_double(df: DataFrame) -> DataFrame:
    """Cast every column named ``*_cost`` to double, the type that reporting tools expect."""
    return df.selectExpr(
        *[
            f"CAST({c} AS DOUBLE) AS {c}" if c.endswith("_cost") else c
            for c in df.columns
        ]
    )
