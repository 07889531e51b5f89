"""Tests for quality statistics against a Python reference, and filter decisions against labels."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    make_corpus_df,
    make_edge_case_rows,
    generate_text,
    uses_python_workers,
)
from tutormart.llm import quality
from tutormart.llm.corpus import read_table
from tutormart.llm.quality import (
    jensen_shannon_distance,
    evaluate_quality,
    quality_verdicts,
)


def reference_statistics(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    n_repeated = len(
        {
            i + k
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for k in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text)
    failed = len(words) < 50 or 2 * n_repeated > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_base_statistics_match_python_reference(spark, odd_docs):
    rng = random.Random(4)
    fragments = [
        "a",
        "b",
        "A",
        "é😀",
        "#<",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
        "\x85",
        "\N{EM SPACE}",
    ]
    rows = [(100 + n, "".join(rng.choices(fragments, k=3 * n))) for n in range(150)]
    distinct_words = [f"w{n}" for n in range(50)]
    rows += [
        (300 + n, " ".join(distinct_words[:15] + distinct_words[:n])) for n in (44, 45)
    ]
    docs = odd_docs.unionByName(make_corpus_df(spark, rows), allowMissingColumns=True)
    result = evaluate_quality(docs).collect()
    expected = Counter(
        (row[0], *reference_statistics(row[1] or ""))
        for row in make_edge_case_rows() + rows
    )
    assert Counter(row[:7] for row in result) == expected
    assert all(
        row.kept is not None and not (row.kept and row.base_failed) for row in result
    )


def test_jensen_shannon_distance_ranges_from_zero_to_one(spark):
    def distance(counts, reference):
        return jensen_shannon_distance(
            F.lit(counts), F.lit(sum(counts)), F.lit(reference)
        )

    cases = [
        ([2, 6], [0.25, 0.75]),
        ([3, 0], [0.0, 1.0]),
        ([4, 0], [0.5, 0.5]),
        ([0], [1.0]),
    ]
    *distances, zero_count_distance = (
        spark.range(1).select(*(distance(*case) for case in cases)).first()
    )
    assert distances == pytest.approx([0, 1, math.sqrt(1.5 - 0.75 * math.log2(3))])
    assert zero_count_distance is None


def test_drops_low_quality_text_unless_language_has_no_reference(spark):
    text = generate_text(99, 300)
    keywords = " ".join(word for word in text.split() if len(word) > 6)
    low_quality_texts = [text.upper(), text.replace(" ", "$$$ "), keywords]
    rows = [(n, generate_text(n, 60 + 5 * n)) for n in range(60)] + list(
        enumerate(low_quality_texts, start=100)
    )
    rows.append((200, text.upper(), "rare", "web"))
    dropped = evaluate_quality(make_corpus_df(spark, rows)).filter("NOT kept").collect()
    assert sorted((row.doc_id, row.base_failed) for row in dropped) == [
        (doc_id, False) for doc_id in (100, 101, 102)
    ]


def test_quality_verdicts_match_labels(spark, sample_dir):
    verdicts_df = quality_verdicts(spark, sample_dir).filter("n_words >= 50")
    rows = verdicts_df.join(read_table(spark, sample_dir, "labels"), "doc_id").collect()
    assert sum(row.kept == bool(row.quality) for row in rows) > 0.98 * len(rows) > 300


def test_evaluate_quality_handles_empty_input_and_avoids_python_workers(
    no_docs, odd_docs
):
    assert evaluate_quality(no_docs).isEmpty()
    assert not uses_python_workers(quality, lambda: evaluate_quality(odd_docs))
