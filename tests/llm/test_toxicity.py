"""Tests for fuzzy lexicon matching and toxicity scoring. All insults are synthetic."""

import random

import pytest

from tests.llm.corpora import make_corpus_df, make_edge_case_rows, generate_text
from tutormart.llm.corpus import read_table
from tutormart.llm.lexicon import FuzzyLexicon, max_edit_distance
from tutormart.llm.toxicity import (
    ToxicityModel,
    fit_toxicity_model,
    score_toxicity,
    toxicity_scores,
)
from tutormart.operators.frames import create_literal_df

LABELS_SCHEMA = "doc_id long, toxic int"


def edit_distance(a, b):
    dist = {(i, j): i + j for i in range(len(a) + 1) for j in range(len(b) + 1)}
    for i, j in dist:
        if i and j:
            substitution_cost = dist[i - 1, j - 1] + (a[i - 1] != b[j - 1])
            dist[i, j] = min(substitution_cost, dist[i - 1, j] + 1, dist[i, j - 1] + 1)
        if i > 1 and j > 1 and a[i - 2 : i] == b[j - 2 : j][::-1]:
            dist[i, j] = min(dist[i, j], dist[i - 2, j - 2] + 1)
    return dist[len(a), len(b)]


def test_fuzzy_match_agrees_with_brute_force_edit_distance():
    rng = random.Random(5)
    terms = {"".join(rng.choices("abé", k=rng.randint(2, 11))) for _ in range(40)}
    lexicon = FuzzyLexicon(terms)
    seen_distances = set()
    for _ in range(700):
        word = "".join(rng.choices("abéx", weights=[5, 5, 5, 1], k=rng.randint(1, 12)))
        matches = [
            (d, t)
            for t in terms
            if (d := edit_distance(word, t)) <= max_edit_distance(t)
        ]
        assert lexicon.match(word) == min(matches, default=None)
        seen_distances.update(distance for distance, _ in matches)
    assert seen_distances == {0, 1, 2}


def test_stem_matches_only_longer_words():
    match = FuzzyLexicon(["blorp-"]).match
    assert (match("blorping"), match("blorp"), match("blurping")) == (
        (0, "blorp-"),
        None,
        None,
    )


@pytest.mark.parametrize(
    ("text", "is_toxic"),
    [
        ("You are an idiot.", True),
        ("you are an IDOIT", True),
        ("what a w0rthl3ss m*ron", True),
        ('He said "hello". You stupid loser.', True),
        ('The note read "you are an idiot" and was removed.', False),
        ("> you are an idiot\nPlease be polite.", False),
        ("She called him an idiot.", False),
        ("You are not stupid.", False),
        ("Where do you keep the whole crown?", False),
    ],
)
def test_context_distinguishes_abuse_from_mention(text, is_toxic):
    assert ToxicityModel().assess(text)[1] == is_toxic


def test_fit_learns_new_terms_without_overfitting_to_near_duplicates(spark):
    clean = [f"{generate_text(n, 30)} {'meadow' * (n % 20 == 0)}" for n in range(200)]
    toxic = [f"{generate_text(n, 30)} zorbleck zorbleck" for n in range(200, 215)]
    toxic += [f"meadow zorbleck zorbleck {n}" for n in range(30)]
    labels_df = create_literal_df(
        spark, [(n, int(n >= 200)) for n in range(245)], LABELS_SCHEMA
    )
    model = fit_toxicity_model(
        make_corpus_df(spark, enumerate(clean + toxic)), labels_df
    )
    assert [
        model.assess(text)[1] for text in ("you zorblek", "a meadow, a meadow")
    ] == [1, 0]


def test_fit_learns_rare_term_despite_long_near_duplicates(spark):
    # The long document is synthetic: 1,000 random words, yielding about 6,000 words and stems.
    rng = random.Random(7)
    words = ["".join(rng.choices("bcdfghjklmnpqrstvw", k=9)) for _ in range(1000)]
    clean = [f"{generate_text(n, 30)} {' '.join(words[n::500])}" for n in range(500)]
    toxic = [f"{' '.join(words)} zorbleck {n}" for n in range(200)]
    toxic += [f"{generate_text(n, 30)} quiblarn quiblarn" for n in range(500, 515)]
    labels_df = create_literal_df(
        spark, [(n, int(n >= 500)) for n in range(715)], LABELS_SCHEMA
    )
    model = fit_toxicity_model(
        make_corpus_df(spark, enumerate(clean + toxic)), labels_df
    )
    assert set(model.terms) - set(ToxicityModel().terms) == {"zorbleck", "quiblarn"}
    assert [model.assess(text)[1] for text in ("what a quiblarn", " ".join(words))] == [
        1,
        0,
    ]


def test_scoring_handles_edge_case_rows_and_labels(spark, odd_docs, no_docs):
    labels_df = create_literal_df(
        spark, [(1, 1), (1, 1), (2, 0), (20, 0), (3, None), (None, 1)], LABELS_SCHEMA
    )
    rows = score_toxicity(odd_docs, fit_toxicity_model(odd_docs, labels_df)).collect()
    assert len(rows) == len(make_edge_case_rows())
    assert all(0 < row.score < 0.5 and row.predicted == 0 for row in rows)
    assert fit_toxicity_model(no_docs, labels_df) == ToxicityModel()
    assert score_toxicity(no_docs).isEmpty()


def test_model_predicts_held_out_labels(spark, sample_dir):
    held_out_df = toxicity_scores(spark, sample_dir).filter("held_out")
    rows = held_out_df.join(read_table(spark, sample_dir, "labels"), "doc_id").collect()
    error_count = sum(row.predicted != row.toxic for row in rows)
    assert error_count < 0.5 * sum(row.toxic for row in rows)
