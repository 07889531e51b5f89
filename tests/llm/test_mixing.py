"""Tests for source mixing: targets against an iterative reference, block sizes and interleaving."""

import random
from collections import Counter, defaultdict

import pytest

from tests.llm.corpora import make_corpus_df, make_edge_case_rows, uses_python_workers
from tutormart.llm import mixing
from tutormart.llm.mixing import (
    MixConfig,
    compute_document_sizes,
    build_mix_report,
    build_mix_spans,
    resample_documents,
    plan_sources,
)


def reference_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: 1 + i % 3 for i, source in enumerate(sources)}
    capped = {}
    while True:
        uncapped = [source for source in sources if source not in capped]
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights[s] for s in uncapped
        )
        newly_capped = {
            s: 3 * sizes[s] for s in uncapped if scale * weights[s] > 3 * sizes[s]
        }
        if not newly_capped:
            return capped | {source: scale * weights[source] for source in uncapped}
        capped |= newly_capped


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(6)
    sources = rng.choices(
        ["hot", "B", "a", "ｚ", "😀", None], [60, 20, 1, 8, 4, 7], k=500
    )
    rows = [
        (n, "w " * rng.randrange(90), "aa", source) for n, source in enumerate(sources)
    ]
    return make_corpus_df(spark, [*rows, (500, "", "aa", "empty")])


def test_mix_meets_source_targets_and_is_deterministic(skewed):
    rows = build_mix_report(skewed).collect()
    sizes, sampled_sizes = Counter(), Counter()
    for row in rows:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    targets = reference_targets(sizes)
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    assert (
        sampled_sizes == pytest.approx(targets, abs=0.5)
        and targets["a"] == 3 * sizes["a"]
    )
    assert all(r.source_size == sizes[r.source] and r.taken <= 3 * r.size for r in rows)
    assert Counter(build_mix_report(skewed.repartition(5)).collect()) == Counter(rows)


def test_blocks_are_full_and_sources_are_interleaved_proportionally(skewed):
    config = MixConfig({"hot": 2, "B": 1, None: 1}, 0.5, block_size=16)
    sizes_df = compute_document_sizes(skewed)
    blocks = defaultdict(list)
    for span in sorted(
        build_mix_spans(sizes_df, plan_sources(sizes_df, config), config).collect()
    ):
        assert span.offset == sum(prev_span.length for prev_span in blocks[span.slot])
        assert 0 <= span.start < span.start + span.length <= span.size
        blocks[span.slot].append(span)
    assert list(blocks) == list(range(len(blocks))) and len(blocks) > 500
    assert (
        sum(sum(span.length for span in block) != 16 for block in blocks.values()) <= 3
    )
    running_counts = Counter()
    for slot, block in blocks.items():
        running_counts.update({span.source for span in block})
        for source, share in (("hot", 0.5), ("B", 0.25), (None, 0.25)):
            assert abs(running_counts[source] - share * (slot + 1)) < 4


def test_edge_case_rows_are_reported_and_resampled_as_whole_documents(odd_docs):
    report = build_mix_report(odd_docs).collect()
    expected_sizes = Counter(
        (row[0], len((row[1] or "").encode().split())) for row in make_edge_case_rows()
    )
    assert Counter((row.doc_id, row.size) for row in report) == expected_sizes
    resampled_df = resample_documents(odd_docs)
    expected_ids = [
        r.doc_id for r in report if r.size for _ in range(int(r.taken / r.size + 0.5))
    ]
    assert resampled_df.columns == odd_docs.columns
    assert Counter(row.doc_id for row in resampled_df.collect()) == Counter(
        expected_ids
    )


def test_mix_report_handles_empty_input_and_avoids_python_workers(no_docs, skewed):
    assert build_mix_report(no_docs).isEmpty()
    assert not uses_python_workers(mixing, lambda: build_mix_report(skewed))
