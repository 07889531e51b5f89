"""Tests for token ledger totals across updates, replayed batches and interrupted commits."""

import os
from collections import Counter
from pathlib import Path

import pytest
import sentencepiece
import tokenizers

from tests.comparing import collect_sorted_rows
from tests.llm.corpora import make_edge_case_rows
from tests.stopping import stopped_before_publishing
from tutormart.llm.token_counts import TokenLedger, count_tokens
from tutormart.llm.tokenization import Tokenizer
from tutormart.operators.frames import create_literal_df

COUNTS_SCHEMA = (
    "doc_id long, source string, lang string, tokenizer_version string, n_tokens long"
)


@pytest.fixture
def ledger(spark, tmp_path):
    return TokenLedger(spark, str(tmp_path / "ledger"))


def test_edge_case_totals_match_reference_tokenizers(spark, ledger, odd_docs, no_docs):
    tokenizer_dir = Path(os.environ["TOKENIZER_DIR"])
    byte_bpe = tokenizers.Tokenizer.from_file(str(tokenizer_dir / "byte_bpe_50k.json"))
    piece_bpe = sentencepiece.SentencePieceProcessor(
        str(tokenizer_dir / "piece_bpe_32k.model")
    )
    doc_counts, token_counts = Counter(), Counter()
    for _, text, lang, source in make_edge_case_rows():
        for version, reference_tokenizer in (
            ("byte_bpe_50k", byte_bpe),
            ("piece_bpe_32k", piece_bpe),
        ):
            doc_counts[source, lang, version] += 1
            token_counts[source, lang, version] += len(
                reference_tokenizer.encode(text or "")
            )

    spark_tokenizers = [
        Tokenizer(spark, file)
        for file in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")
    ]
    assert ledger.totals().isEmpty()
    assert (
        ledger.commit("nothing", count_tokens(no_docs, spark_tokenizers))
        and ledger.totals().isEmpty()
    )
    for batch_id in ("first", "the same rows again"):
        ledger.commit(batch_id, count_tokens(odd_docs, spark_tokenizers))
        assert set(collect_sorted_rows(ledger.totals())) == {
            (*key, doc_counts[key], token_counts[key]) for key in doc_counts
        }


def test_updates_and_deletes_apply_to_totals_exactly_once(spark, ledger):
    def commit(batch_id, *counts, deleted=()):
        deleted_ids_df = create_literal_df(
            spark, [(doc_id,) for doc_id in deleted], "doc_id long"
        )
        return ledger.commit(
            batch_id, create_literal_df(spark, counts, COUNTS_SCHEMA), deleted_ids_df
        )

    initial_counts = [
        (1, "web", "en", "v1", 10),
        (2, "web", "en", "v1", 5),
        (3, "law", None, "v1", 7),
    ]
    commit("a", *initial_counts)
    commit(
        "b", (1, "web", "en", "v2", 12), (2, "news", "en", "v1", 6), deleted=[3, 3, 99]
    )
    expected = [
        ("news", "en", "v1", 1, 6),
        ("web", "en", "v1", 1, 10),
        ("web", "en", "v2", 1, 12),
    ]
    assert (
        not commit("a", *initial_counts)
        and collect_sorted_rows(ledger.totals()) == expected
    )
    deltas_df = ledger.journal().read([1]).select("doc_id", "n_docs", "n_tokens")
    assert collect_sorted_rows(deltas_df) == [
        (1, 1, 12),
        (2, -1, -5),
        (2, 1, 6),
        (3, -1, -7),
    ]

    commit("c", deleted=[1])
    assert collect_sorted_rows(ledger.totals()) == expected[:1]


@pytest.mark.parametrize("table", ["journal", "totals"])
def test_retrying_interrupted_commit_does_not_double_count(spark, ledger, table):
    counts_df = create_literal_df(spark, [(1, "web", "en", "v1", 10)], COUNTS_SCHEMA)
    with stopped_before_publishing(table):
        ledger.commit("a", counts_df)
    ledger.commit("a", counts_df)
    assert collect_sorted_rows(ledger.totals()) == [("web", "en", "v1", 1, 10)]
