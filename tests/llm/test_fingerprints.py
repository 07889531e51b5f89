"""Tests for the I-Match lexicon and the sensitivity of its fingerprints to edits."""

import math
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import make_corpus_df, make_edge_case_rows, generate_text
from tutormart.llm.fingerprints import (
    Lexicon,
    fingerprint,
    fit_lexicon,
    fingerprint_similarity,
    extract_term_ids,
)
from tutormart.operators.frames import create_literal_df

TEXTS = [generate_text(seed, 300) for seed in range(200)]


@pytest.fixture(scope="module")
def lexicon(spark):
    return fit_lexicon(
        make_corpus_df(spark, enumerate(TEXTS)), math.log(9.9), math.log(45)
    )


def test_lexicon_selects_terms_in_document_frequency_range(lexicon):
    doc_freqs = Counter(word for text in TEXTS for word in set(text.split()))
    expected_terms = [
        word for word, doc_freq in doc_freqs.items() if 5 <= doc_freq <= 20
    ]
    assert lexicon.ids.tolist() == extract_term_ids(" ".join(expected_terms)).tolist()
    assert 0 < len(expected_terms) < len(doc_freqs)


@pytest.mark.parametrize("size", [0, 1, 2, 1024, 5000])
def test_known_returns_only_lexicon_terms(size):
    term_ids = extract_term_ids(" ".join(f"w{i}" for i in range(10_000)))
    lexicon_ids = np.sort(
        np.random.default_rng(size).choice(term_ids, size, replace=False)
    )
    assert Lexicon(lexicon_ids).known(term_ids).tolist() == lexicon_ids.tolist()
    assert Lexicon(lexicon_ids).known(extract_term_ids("")).tolist() == []


def test_fingerprint_ignores_order_case_and_out_of_lexicon_terms(lexicon):
    reworded = ", ".join(reversed(TEXTS[0].upper().split())) + " ka ri neverseen"
    assert lexicon.fingerprint(reworded) == lexicon.fingerprint(TEXTS[0])


def test_similarity_decreases_with_edit_size(spark, lexicon):
    pairs = [
        (
            n_replaced,
            text,
            " ".join(text.split()[n_replaced:] + other.split()[:n_replaced]),
        )
        for n_replaced in (0, 10, 75, 300)
        for text, other in zip(TEXTS[:40], TEXTS[40:80], strict=True)
    ]
    similarity = fingerprint_similarity(
        fingerprint("text", lexicon), fingerprint("edited", lexicon)
    ).alias("near")
    edits_df = create_literal_df(
        spark, pairs, "replaced int, text string, edited string"
    )
    means = dict(
        edits_df.select("replaced", similarity)
        .groupBy("replaced")
        .avg("near")
        .collect()
    )
    assert 1 == means[0] > means[10] > 0.7 > means[75] > 0.1 > 0.01 > means[300]


def test_edge_case_fingerprints_map_one_to_one_to_term_sets(odd_docs, no_docs):
    for fitted_lexicon in (fit_lexicon(odd_docs), fit_lexicon(no_docs)):
        rows = odd_docs.select("text", fingerprint("text", fitted_lexicon)).collect()
        pairs = {(frozenset((text or "").split()), value) for text, value in rows}
        assert len(rows) == len(make_edge_case_rows())
        assert len(pairs) == len(dict(pairs)) == len({value for _, value in pairs})
