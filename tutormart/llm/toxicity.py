"""Toxicity scoring using fuzzy lexicon matching and context weighting.

Each match is weighted by its context: quoted, reported or negated terms are down-weighted, and
terms directed at the reader are up-weighted. Labelled documents are used to extend the lexicon to
other languages, allowlist benign fuzzy matches, and calibrate the score.
"""

import math
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tutormart.llm.corpus import (
    is_in_fold,
    read_table,
    make_text_udf,
    text_or_empty,
    with_text_fields,
)
from tutormart.llm.lexicon import STEM_MARK, FuzzyLexicon
from tutormart.storage.scratch import Scratch

# Common English insults used to seed the lexicon.
SEED_TERMS = tuple(
    """asshole bastard bitch clown cretin degenerate dickhead dimwit disgusting dumbass fuck fuck-
    halfwit idiot imbecile jackass loser lowlife moron nitwit pathetic scum scumbag shithead slut
    stupid trash twat vermin wanker whore worthless""".split()
)

# Benign English words within the allowed edit distance of a seed term.
SEED_ALLOWLIST = frozenset(
    """banker batch birch blown boron botch brash butch canker chore closer crash crown digesting
    disguising disputing ditch flown generate hitch idiom itch laser loner looser lose loses lover
    lower mormon pitch poser rash regenerate tanker thrash walker wander where whole whorl whose
    witch wordless wore worthiness""".split()
)

# Context words indicating that a term is reported, negated or directed at the reader.
REPORTING_WORDS = frozenset(
    "called calling insult quote quoted said says shouted slur term word words wrote".split()
)
NEGATION_WORDS = frozenset("aren't isn't never nobody not wasn't".split())
SECOND_PERSON_WORDS = frozenset("ur you you're your yourself".split())

CONTEXT_WINDOW_SIZE = 4
MENTION_WEIGHT = 0.05
SECOND_PERSON_WEIGHT = 2.0
WEIGHT_PER_EDIT = 0.7

# Maximum number of labelled rows used to fit the model.
MAX_TRAINING_ROWS = 20_000

_TOKEN = re.compile(r"\w+(?:[*@$!']\w+)*")
_QUOTATION = re.compile(
    r"""(?<!\w)(?:"[^"\n]{1,400}"|'[^'\n]{1,400}'(?!\w))|[“„«‘][^\n]{1,400}?[”“»’]|^>.*""",
    re.M,
)
_SENTENCE_END = re.compile(r"[.!?\n]")

_STEM_LENGTHS = range(4, 9)
_MAX_TERM_LENGTH = 40
_MIN_LOG_LIKELIHOOD_RATIO = 7.0

# Prior means for the intercept and the evidence and density coefficients.
_PRIOR_COEFFICIENTS = (-4.0, 2.0, 3.0)

_SCORE_SCHEMA = (
    "score double, predicted int, n_terms int, n_mentions int, evidence double, density double,"
    " terms array<string>"
)


class LexiconMatch(NamedTuple):
    """A word in a text that matches a lexicon term."""

    word: str
    edits: int
    term: str
    context_weight: float


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier defined by a lexicon, an allowlist and logistic regression weights."""

    terms: tuple[str, ...] = SEED_TERMS
    ordinary_words: frozenset[str] = SEED_ALLOWLIST
    coefficients: tuple[float, ...] = _PRIOR_COEFFICIENTS

    @cached_property
    def _lexicon(self) -> FuzzyLexicon:
        return FuzzyLexicon(self.terms)

    def hits(self, text: str) -> tuple[list[LexiconMatch], int]:
        """Return the text's lexicon matches and its word count."""
        text = text.lower()
        words = _TOKEN.findall(text)
        match = self._lexicon.match
        matches = {
            w: result for w in set(words) - self.ordinary_words if (result := match(w))
        }
        if not matches:
            return [], len(words)
        positions = [position for position, word in enumerate(words) if word in matches]
        weights = zip(positions, _context_weights(text, positions), strict=True)
        return [
            LexiconMatch(words[i], *matches[words[i]], weight) for i, weight in weights
        ], len(words)

    def assess(self, text: str) -> tuple:
        """Score one text, returning the values of the columns added by ``score_toxicity``."""
        hits, n_words = self.hits(text)
        weight = sum(hit.context_weight * WEIGHT_PER_EDIT**hit.edits for hit in hits)
        evidence = math.log1p(weight)
        density = math.log1p(100 * weight / (n_words + 20))
        score = float(_logistic(np.dot(self.coefficients, (1, evidence, density))))
        n_mentions = sum(hit.context_weight == MENTION_WEIGHT for hit in hits)
        terms = sorted({hit.term for hit in hits})
        return score, int(score >= 0.5), len(hits), n_mentions, evidence, density, terms


def score_toxicity(
    docs: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """Add a ``score`` between 0 and 1, the ``predicted`` label and the underlying features.

    ``n_terms`` counts all matches, ``n_mentions`` counts quoted, reported or negated matches, and
    ``terms`` lists the matched terms. Only the text column is read. Null or empty text gets the
    same score as text with no matches.
    """
    # Copy the model to avoid serialising the automaton states cached on the driver.
    return with_text_fields(docs, replace(model).assess, _SCORE_SCHEMA)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    base_model: ToxicityModel = ToxicityModel(),
    max_rows: int = MAX_TRAINING_ROWS,
) -> ToxicityModel:
    """Extend ``base_model`` by training on documents whose ``toxic`` label is 0 or 1.

    Samples at most ``max_rows`` labels by id hash and deduplicates the examples by text.
    Returns ``base_model`` unchanged unless both classes are present.
    """
    sampled_labels = (
        labels.selectExpr("doc_id", "CAST(toxic AS INT) AS toxic")
        .filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic")
        .limit(max_rows)
    )
    with Scratch(docs.sparkSession) as scratch:
        examples = scratch.keep(
            docs.select("doc_id", text_or_empty().alias("text"))
            .join(F.broadcast(sampled_labels), "doc_id")
            .groupBy("text")
            .agg(F.max("toxic").alias("toxic"))
            .withColumn("number", F.monotonically_increasing_id())
        )
        (toxic_share,) = examples.agg(F.avg("toxic")).first()
        if toxic_share in (None, 0, 1):
            return base_model
        learned_terms = _prune_terms(
            _iter_term_postings(
                examples, _select_candidate_terms(examples, toxic_share)
            )
        )
        model = replace(
            base_model, terms=tuple(dict.fromkeys([*base_model.terms, *learned_terms]))
        )
        model = replace(model, ordinary_words=_build_allowlist(examples, model))
        features = (
            score_toxicity(examples, model)
            .select("evidence", "density", "toxic")
            .collect()
        )
    return replace(
        model,
        coefficients=_fit_logistic_regression(
            np.array(sorted(features)), base_model.coefficients
        ),
    )


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit a toxicity model with a fifth of the labels held out, then score every document."""
    is_held_out = is_in_fold(0, 5)
    docs = read_table(spark, input_dir, "documents")
    model = fit_toxicity_model(
        docs, read_table(spark, input_dir, "labels").filter(~is_held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        "predicted",
        "n_terms",
        "n_mentions",
        "terms",
    )


def _context_weights(text: str, positions: Sequence[int]) -> Iterator[float]:
    """Yield a weight for each token position, based on quoting and same-sentence context.

    ``positions`` must be in ascending order.
    """
    tokens = list(_TOKEN.finditer(text))
    quotations = _QUOTATION.finditer(text)
    quotation = next(quotations, None)
    for position in positions:
        while quotation and quotation.end() <= tokens[position].start():
            quotation = next(quotations, None)
        before, after = (
            list(_iter_context_words(text, tokens, position, step)) for step in (-1, 1)
        )
        is_quoted = (
            quotation is not None and quotation.start() < tokens[position].start()
        )
        if (
            is_quoted
            or REPORTING_WORDS & set(before)
            or NEGATION_WORDS & set(before[:2])
        ):
            yield MENTION_WEIGHT
        else:
            yield (
                SECOND_PERSON_WEIGHT if SECOND_PERSON_WORDS & {*before, *after} else 1.0
            )


def _iter_context_words(
    text: str, tokens: Sequence[re.Match], position: int, step: int
) -> Iterator[str]:
    """Yield words on one side of a token, nearest first, up to the window or sentence boundary."""
    for index in range(
        position + step, position + step * (CONTEXT_WINDOW_SIZE + 1), step
    ):
        if not 0 <= index < len(tokens):
            return
        left, right = sorted((index, index - step))
        if _SENTENCE_END.search(text, tokens[left].end(), tokens[right].start()):
            return
        yield tokens[index].group()


def _extract_words_and_stems(text: str) -> list[str]:
    words = {
        word for word in _TOKEN.findall(text.lower()) if len(word) <= _MAX_TERM_LENGTH
    }
    stems = {
        word[:n] + STEM_MARK for n in _STEM_LENGTHS for word in words if len(word) > n
    }
    return [*words, *stems]


def _select_candidate_terms(examples: DataFrame, toxic_share: float) -> list[str]:
    """Return words and stems strongly associated with toxicity, ranked by log-likelihood ratio."""
    terms = F.explode_outer(
        make_text_udf(_extract_words_and_stems, "array<string>")("text")
    )
    log_likelihood_ratio = f"""toxic * ln(toxic / texts / {toxic_share}D)
        + nvl((texts - toxic) * ln((1 - toxic / texts) / {1 - toxic_share}D), 0)"""
    ranked_terms = (
        examples.select("toxic", terms.alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("texts"), F.sum("toxic").alias("toxic"))
        .filter(f"term IS NOT NULL AND toxic / texts >= greatest(0.5, {toxic_share}D)")
        .selectExpr("term", f"{log_likelihood_ratio} AS ratio")
        .filter(F.col("ratio") >= _MIN_LOG_LIKELIHOOD_RATIO)
        .orderBy(F.desc("ratio"), F.endswith("term", F.lit(STEM_MARK)), F.desc("term"))
    )
    return [row.term for row in ranked_terms.collect()]


def _iter_term_postings(
    examples: DataFrame, terms: Sequence[str]
) -> Iterator[tuple[str, set, set]]:
    """Yield each term in order, with the ids of the clean and toxic examples that contain it.

    Posting lists are aggregated in Spark and streamed by partition to limit driver memory use.
    """
    ranks = {term: rank for rank, term in enumerate(terms)}

    def extract_term_ranks(text: str) -> list[int]:
        return [ranks[term] for term in _extract_words_and_stems(text) if term in ranks]

    term_rank = F.explode_outer(make_text_udf(extract_term_ranks, "array<int>")("text"))
    postings = (
        examples.select("number", "toxic", term_rank.alias("rank"))
        .groupBy("rank")
        .agg(
            *[
                F.expr(f"collect_list(if(toxic = {label}, number, NULL))")
                for label in (0, 1)
            ]
        )
        .filter("rank IS NOT NULL")
        .orderBy("rank")
    )
    for rank, clean_ids, toxic_ids in postings.toLocalIterator(prefetchPartitions=True):
        yield terms[rank], set(clean_ids), set(toxic_ids)


def _prune_terms(candidates: Iterable[tuple[str, set, set]]) -> list[str]:
    """Greedily select terms, dropping any that newly match more clean texts than toxic ones.

    This rejects benign words from a toxic text with many near-duplicates. A stem that only shortens
    a higher-ranked term is skipped, since it would match more broadly than the examples support.
    """
    matched_ids: set[int] = set()
    selected_terms: dict[str, None] = {}
    selected_term_stems: set[str] = set()
    for term, clean_ids, toxic_ids in candidates:
        n_new_toxic = len(toxic_ids - matched_ids)
        n_new_clean = len(clean_ids - matched_ids)
        stems = {term[:n] + STEM_MARK for n in _STEM_LENGTHS if len(term) > n}
        is_covered = any(stem in selected_terms for stem in stems)
        is_redundant_stem = not n_new_toxic and term in selected_term_stems
        if n_new_toxic >= n_new_clean and not is_covered and not is_redundant_stem:
            matched_ids |= toxic_ids | clean_ids
            selected_terms[term] = None
            selected_term_stems |= stems
    return list(selected_terms)


def _build_allowlist(examples: DataFrame, model: ToxicityModel) -> frozenset[str]:
    """Extend the model's allowlist with fuzzy matches for which at most half the texts are toxic."""

    def find_fuzzy_matches(text: str) -> list[str]:
        return list({hit.word for hit in model.hits(text)[0] if hit.edits})

    fuzzy_match = F.explode_outer(
        make_text_udf(find_fuzzy_matches, "array<string>")("text")
    )
    benign_words = (
        examples.select("toxic", fuzzy_match.alias("word"))
        .groupBy("word")
        .agg(F.avg("toxic").alias("toxic_share"))
        .filter("word IS NOT NULL AND toxic_share <= 0.5")
    )
    return model.ordinary_words | {row.word for row in benign_words.collect()}


def _fit_logistic_regression(
    examples: np.ndarray, prior: Sequence[float]
) -> tuple[float, ...]:
    """Fit logistic regression with a unit Gaussian prior. Updates never decrease the posterior."""
    features = np.column_stack([np.ones(len(examples)), examples[:, :-1]])
    labels = examples[:, -1]
    coefficients = np.array(prior)
    preconditioner = np.linalg.inv(features.T @ features / 4 + np.eye(len(prior)))
    for _ in range(1000):
        gradient = (labels - _logistic(features @ coefficients)) @ features - (
            coefficients - prior
        )
        coefficients = coefficients + preconditioner @ gradient
    return tuple(coefficients.round(6).tolist())


def _logistic(x: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(x / 2)) / 2
