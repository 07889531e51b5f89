"""Tests for language identification on synthetic mixtures and held-out documents."""

import pytest

from tests.llm.corpora import (
    SYLLABLES,
    make_corpus_df,
    make_edge_case_rows,
    generate_text,
)
from tutormart.llm.corpus import read_table
from tutormart.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language_score,
    language_mixtures,
)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 3000, lang), lang, "web")
        for n, lang in enumerate(SYLLABLES)
    ]
    return fit_language_model(
        make_corpus_df(spark, [*rows, (7, "xyz", None, None), (8, None, "dd", None)])
    )


def test_mixture_proportions_match_character_shares(model):
    parts = {
        "bb": generate_text(11, 500, "bb"),
        "aa": generate_text(12, 300),
        "cc": generate_text(13, 100, "cc"),
    }
    text = "\n".join(parts.values())
    language, score, mixture = model.identify(text)
    assert (language, score) == mixture[0] and [lang for lang, _ in mixture] == list(
        parts
    )
    assert dict(mixture) == pytest.approx(
        {k: len(v) / len(text) for k, v in parts.items()}, abs=0.03
    )


def test_penalty_excludes_single_foreign_word_from_mixture(model):
    assert model.identify(f"{generate_text(14, 800)} berg") == (
        "aa",
        1.0,
        [("aa", 1.0)],
    )


def test_unknown_script_gets_known_language_with_low_score(spark, model):
    language, score, _ = model.identify("другой язык")
    assert language in model.languages == ("aa", "bb", "cc") and score < 0.5
    docs = make_corpus_df(
        spark, [(1, "другой язык"), (2, generate_text(15, 20)), (3, "1 2"), (4, None)]
    )
    assert [row.doc_id for row in filter_by_language_score(docs, model).collect()] == [
        2
    ]


def test_only_texts_without_letters_are_undetermined(odd_docs):
    rows = identify_languages(odd_docs, fit_language_model(odd_docs)).collect()
    assert len(rows) == len(make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in rows
    )
    for row in rows:
        assert (row.lang_pred != "und") == any(map(str.isalpha, row.text or ""))


def test_untrained_model_predicts_undetermined(no_docs):
    untrained_model = fit_language_model(no_docs)
    assert identify_languages(no_docs, untrained_model).isEmpty()
    assert untrained_model.identify("text") == ("und", 0.0, [])


def test_accuracy_on_held_out_documents(spark, sample_dir):
    held_out_df = language_mixtures(spark, sample_dir).filter("held_out")
    rows = held_out_df.join(
        read_table(spark, sample_dir, "documents"), "doc_id"
    ).collect()
    assert len(rows) > 200 and sum(r.lang == r.lang_pred for r in rows) > 0.98 * len(
        rows
    )
