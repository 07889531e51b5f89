"""Predict negative feedback with a logistic regression trained on reviewed messages.

The fitted model is stored as a table of weights, so analysts can inspect it and scoring needs only
column arithmetic.
"""

import math
from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tutormart.domain import NEGATIVE_RATINGS
from tutormart.functions.times import timestamp_literal
from tutormart.marts.fact import CONTENT_FLAGS
from tutormart.marts.star import Star
from tutormart.operators.frames import create_literal_df
from tutormart.operators.lookup import broadcast_if_small
from tutormart.storage.warehouse import Warehouse

DEFAULT_TRAINING_END = datetime(2026, 2, 15)

WEIGHTS_SCHEMA = "term string, model_id string, weight double"

# Features besides the intercept and the one-hot model id. Lengths are relative to a typical prompt
# and answer. The error flag is scaled up so that regularization barely shrinks its effect.
_ANSWER_LENGTH = "ln((completion_tokens + 1D) / 100)"
_FEATURE_EXPRESSIONS = {
    "failed": "if(is_error, 4D, 0D)",
    **{f"flag_{flag}": f"if({flag}, 1D, 0D)" for flag in CONTENT_FLAGS},
    "prompt_length": "ln(prompt_tokens / 500)",
    "text_answer_length": f"if(is_error OR is_model_answer_file, 0D, {_ANSWER_LENGTH})",
    "file_answer_length": f"if(is_model_answer_file, {_ANSWER_LENGTH}, 0D)",
}

# The L2 penalty is equivalent to a Gaussian prior with this variance. It shrinks models with few
# reviews toward the average.
_PRIOR_VARIANCE = 0.25


def is_negative() -> Column:
    """Return whether the message's review is negative, or null if it has no review."""
    return F.col("message_rating").isin(*NEGATIVE_RATINGS)


def fit_weights(messages: DataFrame) -> DataFrame:
    """Fit the regression weights on reviewed messages. With no reviews, every score will be 0.5."""
    spark = messages.sparkSession
    training_df = (
        messages.filter("message_rating IS NOT NULL")
        .withColumn("label", is_negative().cast("double"))
        .selectExpr(
            "label",
            "model_id",
            *[f"{expr} AS {term}" for term, expr in _FEATURE_EXPRESSIONS.items()],
        )
        .persist()
    )
    try:
        num_rows, num_negative = training_df.selectExpr(
            "count(*)", "count_if(label = 1)"
        ).first()
        if num_negative in (0, num_rows):
            odds = (num_negative + 0.001) / (num_rows - num_negative + 0.001)
            return create_literal_df(
                spark, [("intercept", None, math.log(odds))], WEIGHTS_SCHEMA
            )
        stages = [
            StringIndexer(
                inputCol="model_id", outputCol="model_no", stringOrderType="alphabetAsc"
            ),
            OneHotEncoder(inputCol="model_no", outputCol="model", dropLast=False),
            VectorAssembler(
                inputCols=[*_FEATURE_EXPRESSIONS, "model"], outputCol="features"
            ),
            LogisticRegression(
                regParam=1 / (_PRIOR_VARIANCE * num_rows),
                standardization=False,
                tol=1e-5,
            ),
        ]
        indexer, *_, regression = Pipeline(stages=stages).fit(training_df).stages
    finally:
        training_df.unpersist()
    keys = [(term, None) for term in _FEATURE_EXPRESSIONS] + [
        ("model", model) for model in indexer.labels
    ]
    weights = [regression.intercept, *regression.coefficients.toArray().tolist()]
    key_weights = zip([("intercept", None), *keys], weights, strict=True)
    return create_literal_df(
        spark, [(*key, weight) for key, weight in key_weights], WEIGHTS_SCHEMA
    )


def with_score(messages: DataFrame, weights: DataFrame) -> DataFrame:
    """Add the predicted probability of a negative review. Unseen models are treated as average."""
    coefs = dict(weights.filter("model_id IS NULL").select("term", "weight").collect())
    model_coefs = weights.filter("model_id IS NOT NULL").selectExpr(
        "model_id", "weight AS _weight"
    )
    exprs = {"intercept": "1D", **_FEATURE_EXPRESSIONS}
    log_odds = " + ".join(
        f"{coefs.get(term, 0.0)!r}D * {expr}" for term, expr in exprs.items()
    )
    return (
        messages.join(broadcast_if_small(model_coefs), "model_id", "left")
        .withColumn(
            "score", F.expr(f"1 / (1 + exp(-({log_odds} + coalesce(_weight, 0))))")
        )
        .drop("_weight")
    )


def negative_feedback_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    training_end: datetime = DEFAULT_TRAINING_END,
    full_refresh: bool = False,
) -> DataFrame:
    """Train on messages created before ``training_end`` and score those created at or after it.

    A saved model with the same ``training_end`` is reused unless ``full_refresh`` is set.
    """
    table = Warehouse(spark, output_dir).table("marts", "negative_feedback_weights")
    needs_training = (
        full_refresh or table.notes.get("training_end") != training_end.isoformat()
    )
    input_cols = (
        "model_id",
        "is_error",
        *CONTENT_FLAGS,
        "prompt_tokens",
        "completion_tokens",
    )
    fact = Star.open(spark, data_dir).fact(
        "message_id", "created_at", "message_rating", *input_cols, reread=needs_training
    )
    is_training = F.col("created_at") < timestamp_literal(training_end)
    if needs_training:
        draft = table.overwrite(fit_weights(fact.filter(is_training)))
        table = draft.with_notes(training_end=training_end.isoformat()).publish()
    scored = with_score(fact.filter(~is_training), table.read())
    return scored.select("message_id", is_negative().alias("is_negative"), "score")
