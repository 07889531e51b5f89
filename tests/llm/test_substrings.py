"""Tests for content-defined chunking and passage deduplication."""

import random
from collections import Counter

import numpy as np

from tests.llm.corpora import make_corpus_df, make_edge_case_rows, generate_text
from tutormart.llm.substrings import (
    GEAR_TABLE,
    Chunker,
    compute_gear_hashes,
    remove_duplicate_passages,
)


def passages(text):
    data = text.encode()
    return {data[start:end].rstrip() for start, end in Chunker().passages(data)}


def test_gear_hashes_match_rolling_hash_reference():
    data = random.Random(0).randbytes(200)
    expected = [0]
    for byte in data:
        expected.append((2 * expected[-1] + int(GEAR_TABLE[byte])) % 2**16)
    assert compute_gear_hashes(np.frombuffer(data, np.uint8)).tolist() == expected


def test_insertion_affects_only_nearby_chunk_boundaries():
    data = generate_text(1, 2000).encode()
    offsets_before, word_offsets = Chunker().cuts(data)
    offsets_after, _ = Chunker().cuts(b"three new words " + data)
    assert {offset for offset in offsets_before if offset > 150} == {
        offset - 16 for offset in offsets_after if offset > 166
    }
    assert set(np.diff(word_offsets)) == set(range(1, 11))


def test_detects_shared_passages_over_fifty_words_and_ignores_short_ones():
    for seed in range(0, 3000, 10):
        for n_words, should_match in ((51, True), (25, False)):
            left, right = (
                f"{generate_text(seed + n, 40, lang)} {generate_text(seed, n_words)} {generate_text(seed + n + 1, 40, lang)}"
                for n, lang in ((1, "bb"), (3, "cc"))
            )
            assert bool(passages(left) & passages(right)) == should_match


def test_keeps_only_first_occurrence_of_duplicate_passage(spark):
    shared_passage = generate_text(0, 120, "cc")
    texts = {
        n: f"{generate_text(n, 40, 'bb')} {n} {shared_passage} {n} {generate_text(n, 40)}"
        for n in range(5, 300)
    }
    rows = {
        row.doc_id: row
        for row in remove_duplicate_passages(
            make_corpus_df(spark, texts.items())
        ).collect()
    }
    assert (rows.pop(5).text, len(rows)) == (texts[5], 294)
    for doc_id, row in rows.items():
        original, ((start, end),) = texts[doc_id].encode(), row.removed_spans
        removed = original[start:end].decode()
        assert removed.strip() in shared_passage and len(removed.split()) >= 90
        assert row.text.encode() == original[:start] + original[end:]
        assert row.removed_chars == len(removed)


def test_removes_duplicates_within_document_and_in_cjk_text(spark):
    rng = random.Random(2)
    cjk_text = "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(200))
    repeated_text = f"{generate_text(1, 100)}\n{generate_text(2, 50, 'bb')}\n{generate_text(1, 100)}"
    texts = [repeated_text, "la " * 5000, cjk_text, f"Title {cjk_text}"]
    deduped = dict(
        remove_duplicate_passages(make_corpus_df(spark, enumerate(texts)))
        .select("doc_id", "text")
        .collect()
    )
    *leading_lines, last_line = deduped[0].split("\n")
    assert (
        leading_lines == repeated_text.split("\n")[:2] and len(last_line.split()) < 25
    )
    assert 30 <= len(deduped[1].split()) < 60
    assert deduped[2] == cjk_text and len(deduped[3]) < 25


def test_edge_case_text_is_unchanged_unless_duplicated(odd_docs, no_docs):
    deduped_df = remove_duplicate_passages(odd_docs)
    assert deduped_df.columns == [*odd_docs.columns, "removed_chars", "removed_spans"]
    expected = Counter(
        (doc_id, "" if doc_id == 27 else text)
        for doc_id, text, *_ in make_edge_case_rows()
    )
    assert (
        Counter(map(tuple, deduped_df.select("doc_id", "text").collect())) == expected
    )
    assert remove_duplicate_passages(no_docs).isEmpty()
