"""Language identification for potentially multilingual text.

Each language is modelled as a distribution over hashed character trigrams, and each text as a
sample from a mixture of those distributions. Mixture weights are estimated with
expectation-maximisation (EM). Forward selection adds one language at a time while the
log-likelihood gain exceeds a penalty.
"""

import math
import sys
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tutormart.llm.corpus import (
    decode_text,
    is_in_fold,
    read_table,
    make_text_udf,
    with_text_fields,
)

UNDETERMINED = "und"

# The model stores one count per language and bucket, so these two constants bound its size.
BUCKET_BITS = 16
MAX_LANGUAGES = 512

# Log-likelihood gain per trigram required to add a language, on top of the Bayesian information
# criterion (BIC) penalty. BIC alone is too lenient because trigrams overlap and words repeat.
PENALTY_PER_TRIGRAM = 0.02

MIN_SCORE = 0.5

_PREDICTION_SCHEMA = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"
_NUM_BUCKETS = 1 << BUCKET_BITS
_SMOOTHING_WEIGHT = 0.01
_MAX_ITERATIONS = 100
_TOLERANCE = 1e-4


class TrigramHasher:
    """Hashes lowercased trigrams into buckets, treating a run of non-letters as one separator."""

    @cached_property
    def _is_letter(self) -> np.ndarray:
        return np.strings.isalpha(
            np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
        )

    def __call__(self, text: str) -> np.ndarray:
        chars = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
        is_letter = self._is_letter.take(chars)
        keep_mask = is_letter.copy()
        keep_mask[1:] |= is_letter[:-1]
        keep_mask[0] = True
        chars = (chars * is_letter)[keep_mask]
        multiplier = np.uint32(0x9E3779B1)
        hashes = (
            (chars[:-2] * multiplier + chars[1:-1]) * multiplier + chars[2:]
        ) * multiplier
        return hashes >> (32 - BUCKET_BITS)


@dataclass(frozen=True)
class LanguageModel:
    """Trigram bucket probabilities for each language seen in training.

    ``likelihoods`` has an extra column with a uniform background distribution. It absorbs text that
    none of the known languages explains, such as text in another script.
    """

    languages: tuple[str, ...]
    likelihoods: np.ndarray

    @cached_property
    def _trigrams(self) -> TrigramHasher:
        return TrigramHasher()

    def identify(self, text: str) -> tuple[str, float, list[tuple[str, float]]]:
        """Return the dominant language, its weight and all detections by descending weight."""
        buckets, counts = np.unique(self._trigrams(text), return_counts=True)
        if not len(buckets) or not self.languages:
            return UNDETERMINED, 0.0, []
        likelihoods = self.likelihoods.take(buckets, axis=0).astype(np.float64)
        counts = counts.astype(np.float64)
        log_liks = counts @ np.log(likelihoods)
        selected, weights = select_mixture(
            likelihoods, counts, first=int(log_liks.argmax())
        )
        detected = [
            (self.languages[column], min(float(weight), 1.0))
            for weight, column in sorted(
                zip(weights, selected, strict=True), reverse=True
            )
            if column < len(self.languages)
        ]
        lang, weight = (
            detected[0] if detected else (self.languages[log_liks[:-1].argmax()], 0.0)
        )
        return lang, weight, detected


def estimate_mixture_weights(
    likelihoods: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a mixture weight per column with EM, and return the weights and log-likelihood."""
    weights = np.full(likelihoods.shape[1], 1 / likelihoods.shape[1])
    frequencies = counts / counts.sum()
    for _ in range(_MAX_ITERATIONS):
        previous = weights
        weights = weights * (frequencies / (likelihoods @ weights) @ likelihoods)
        if np.abs(weights - previous).max() < _TOLERANCE:
            break
    return weights, counts @ np.log(likelihoods @ weights)


def select_mixture(
    likelihoods: np.ndarray, counts: np.ndarray, first: int
) -> tuple[list[int], np.ndarray]:
    """Return the columns and weights chosen by forward selection on penalised log-likelihood."""
    total = counts.sum()
    penalty = math.log(total + 1) / 2 + PENALTY_PER_TRIGRAM * total
    selected = [first]
    weights = np.ones(1)
    log_lik = counts @ np.log(likelihoods[:, first])
    while True:
        # The log-likelihood is concave, so its gradient bounds the gain and prunes most columns.
        grad = counts / (likelihoods[:, selected] @ weights) @ likelihoods / total
        candidates = set(np.flatnonzero(total * np.log(grad) > penalty).tolist()) - set(
            selected
        )
        fits = {
            c: estimate_mixture_weights(likelihoods[:, [*selected, c]], counts)
            for c in candidates
        }
        best = max(sorted(fits), key=lambda column: fits[column][1], default=None)
        if best is None or fits[best][1] - log_lik <= penalty:
            return selected, weights
        selected.append(best)
        weights, log_lik = fits[best]


def fit_language_model(docs_df: DataFrame) -> LanguageModel:
    """Fit per-language trigram distributions on documents with a known ``lang``."""
    labelled_df = docs_df.filter(F.col("lang") != UNDETERMINED)
    if labelled_df.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"lang holds more than {MAX_LANGUAGES} different values")
    totals = (
        labelled_df.select("lang", F.col("text").cast("binary"))
        .mapInArrow(_count_trigrams, "lang string, bucket long, occurrences long")
        .groupBy("lang", "bucket")
        .agg(F.sum("occurrences").alias("occurrences"))
        .toArrow()
    )
    languages, lang_indices = np.unique(totals["lang"].to_numpy(), return_inverse=True)
    counts = np.zeros((_NUM_BUCKETS, len(languages) + 1))
    counts[totals["bucket"].to_numpy(), lang_indices] = totals["occurrences"].to_numpy()
    counts[:, -1] = 1
    likelihoods = (1 - _SMOOTHING_WEIGHT) * counts / counts.sum(
        axis=0
    ) + _SMOOTHING_WEIGHT / _NUM_BUCKETS
    return LanguageModel(tuple(languages), likelihoods.astype(np.float32))


def identify_languages(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its mixture weight as ``score``, and all ``languages`` with their weights.

    Predictions use only the ``text`` column. Null text and text with no letters are labelled
    ``und`` with a score of 0, as is every row if the model has no languages.
    """
    return with_text_fields(docs_df, model.identify, _PREDICTION_SCHEMA)


def filter_by_language_score(
    docs_df: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows where a known language scores at least ``min_score``, without adding columns."""

    def meets_min_score(text: str) -> bool:
        lang, score, _ = model.identify(text)
        return lang != UNDETERMINED and score >= min_score

    return docs_df.filter(make_text_udf(meets_min_score, "boolean")("text"))


def language_mixtures(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict every document's languages, holding out a quarter of the documents from training."""
    docs_df = read_table(spark, input_dir, "documents").withColumn(
        "held_out", is_in_fold(2, 4)
    )
    predictions_df = identify_languages(
        docs_df, fit_language_model(docs_df.filter("NOT held_out"))
    )
    return predictions_df.select(
        "doc_id", "held_out", "lang_pred", "score", "languages"
    )


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = TrigramHasher()
    counts: dict[str, np.ndarray] = defaultdict(
        lambda: np.zeros(_NUM_BUCKETS, np.int64)
    )
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"], strict=True):
            np.add.at(counts[lang], hasher(decode_text(text)), 1)
    for lang, occurrences in counts.items():
        buckets = np.flatnonzero(occurrences)
        yield pa.record_batch(
            [pa.repeat(lang, len(buckets)), buckets, occurrences[buckets]],
            names=["lang", "bucket", "occurrences"],
        )
