"""Tests for cutting-stock planning against brute force, and for sequence packing round trips."""

import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import product
from pathlib import Path

import numpy as np
import pytest
import tokenizers

from tests.llm.corpora import make_corpus_df, make_edge_case_rows
from tutormart.llm.corpus import read_table
from tutormart.llm.cutting_stock import (
    find_best_pattern,
    solve_cutting_stock,
    plan_additional_splits,
    bucket_lengths,
)
from tutormart.llm.packing import (
    assemble_sequences,
    pack_documents,
    pack_pieces,
    packing_manifest,
    tokenize_pieces,
)
from tutormart.llm.tokenization import ID_TYPE, get_word_tokenizer


@pytest.fixture(scope="module")
def plain_ids():
    path = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    reference_tokenizer = tokenizers.Tokenizer.from_file(str(path))
    return lambda text: [
        *reference_tokenizer.encode(text or "", add_special_tokens=False).ids,
        1,
    ]


def test_per_word_encoding_matches_full_text_encoding(spark, plain_ids):
    rng = random.Random(8)
    tokenizer = get_word_tokenizer(spark)
    fragments = [
        *map(chr, range(400)),
        *"    aeßÀ.,'ΣİK日😀",
        "e\N{COMBINING ACUTE ACCENT}",
    ]
    fragments += [
        "<|endoftext|>",
        " \N{COMBINING ACUTE ACCENT}",
        *[" Straße", "ÿí ", " "] * 100,
    ]
    fragments += ["'s", "'LL"]
    for _ in range(3000):
        text = "".join(rng.choices(fragments, k=12))
        assert (
            np.frombuffer(tokenizer.encode(text), ID_TYPE).tolist()
            == plain_ids(text)[:-1]
        )


def test_knapsack_finds_optimal_pattern():
    rng = np.random.default_rng(9)
    for _ in range(40):
        widths, prices = (
            np.sort(rng.choice(range(4, 31), 4, replace=False)),
            rng.random(4) - 0.2,
        )
        patterns = np.array(
            list(product(*(range(30 // width + 1) for width in widths)))
        )
        best_pattern = find_best_pattern(widths, prices, 30)
        assert best_pattern @ widths <= 30
        assert best_pattern @ prices == pytest.approx(
            (patterns @ prices)[patterns @ widths <= 30].max()
        )


@pytest.mark.parametrize("scale", [1000, 10**10])
def test_cutting_stock_uses_fewer_bins_than_first_fit_decreasing(scale):
    widths = np.array([23, 26, 27, 51])
    demand = scale * np.array([12, 6, 6, 6])
    plan = solve_cutting_stock(widths, demand, 100)
    assert 9 * scale <= plan.total() <= 9 * scale + 1
    assert (
        sum(n_bins * np.array(pattern) for pattern, n_bins in plan.items()) == demand
    ).all()


def test_frequent_lengths_get_dedicated_buckets():
    widths, demand = bucket_lengths(
        np.array([1, 2, 3, 50, 51]), np.array([900, 1, 1, 1, 5]), 3
    )
    assert (widths.tolist(), demand.tolist()) == ([1, 3, 51], [900, 2, 6])


@pytest.mark.parametrize(
    "lengths", [[1025], [1400], [700, 1500], range(690, 720), range(1025, 2048, 9)]
)
def test_hard_to_pack_lengths_are_split_to_fill_bins(lengths):
    splits = plan_additional_splits(
        dict.fromkeys(lengths, 10**9), 2048, classes=128, max_slack=0.01
    )
    assert all(
        sum(parts) == length and min(parts) > 0 for length, parts in splits.items()
    )
    length_counts = Counter(
        part for length in lengths for part in splits.get(length, [length])
    )
    widths, demand = bucket_lengths(*np.array(sorted(length_counts.items())).T, 128)
    assert (
        10**9 * sum(lengths)
        > 0.98 * 2048 * solve_cutting_stock(widths, 10**9 * demand, 2048).total()
    )


@pytest.mark.parametrize("histogram", [{}, {1100: 2}, {1100: 500, 940: 500}])
def test_lengths_that_pack_within_tolerance_are_not_split(histogram):
    assert plan_additional_splits(histogram, 2048, classes=128, max_slack=0.01) == {}


def test_duplicates_just_over_half_sequence_length_pack_with_low_padding(
    spark, plain_ids
):
    text = " ".join(random.Random(3).choices(["the", "cat", "dog", "house"], k=69))
    docs = make_corpus_df(
        spark, [*((n, text) for n in range(200)), (200, None), (201, "cat dog")]
    )
    pieces = (
        pack_documents(docs, get_word_tokenizer(spark), 128).orderBy("start").collect()
    )
    ids_by_doc = defaultdict(list)
    seq_lengths = Counter()
    for piece in pieces:
        assert (piece.start, 4 * piece.length) == (
            len(ids_by_doc[piece.doc_id]),
            len(piece.ids),
        )
        ids_by_doc[piece.doc_id] += np.frombuffer(piece.ids, ID_TYPE).tolist()
        seq_lengths[piece.sequence_id] += piece.length
    assert ids_by_doc == {row.doc_id: plain_ids(row.text) for row in docs.collect()}
    assert max(seq_lengths.values()) <= 128 and seq_lengths.total() > 0.98 * 128 * len(
        seq_lengths
    )


def test_edge_case_rows_round_trip_through_packed_sequences(
    spark, odd_docs, no_docs, plain_ids
):
    packed_df = pack_pieces(
        tokenize_pieces(odd_docs, get_word_tokenizer(spark), 512), 512
    )
    sequences = assemble_sequences(packed_df, 512, pad_id=7).collect()
    actual = Counter()
    for sequence in sequences:
        ids = np.frombuffer(sequence.ids, ID_TYPE).tolist()
        assert (
            ids[sequence.n_tokens :] == [7] * (512 - sequence.n_tokens)
            and len(ids) == 512
        )
        ends = [*sequence.offsets[1:], sequence.n_tokens]
        for doc_id, start, end in zip(
            sequence.doc_ids, sequence.offsets, ends, strict=True
        ):
            actual[doc_id, *ids[start:end]] += 1
    tokenized = [
        (doc_id, plain_ids(text)) for doc_id, text, *_ in make_edge_case_rows()
    ]
    expected = [
        (doc_id, *ids[s : s + 512])
        for doc_id, ids in tokenized
        for s in range(0, len(ids), 512)
    ]
    assert actual == Counter(expected)
    assert sorted(sequence.sequence_id for sequence in sequences) == list(
        range(len(sequences))
    )
    assert pack_pieces(tokenize_pieces(no_docs, get_word_tokenizer(spark))).isEmpty()


def test_manifest_covers_every_token_with_low_padding(spark, data_root, plain_ids):
    sf_dir = str(data_root / "sf0.001")
    ids_by_doc = {
        r.doc_id: plain_ids(r.text)
        for r in read_table(spark, sf_dir, "documents").collect()
    }
    seq_lengths = Counter()
    positions_by_doc = defaultdict(list)
    for piece in (
        packing_manifest(spark, sf_dir).orderBy("sequence_id", "offset").collect()
    ):
        positions = range(piece.start, piece.start + piece.length)
        assert piece.ids_crc32 == zlib.crc32(
            np.array(ids_by_doc[piece.doc_id], ID_TYPE)[positions]
        )
        assert piece.offset == seq_lengths[piece.sequence_id]
        assert piece.doc_tokens == len(ids_by_doc[piece.doc_id])
        seq_lengths[piece.sequence_id] += piece.length
        positions_by_doc[piece.doc_id] += positions
    assert all(
        sorted(positions_by_doc[doc_id]) == list(range(len(ids)))
        for doc_id, ids in ids_by_doc.items()
    )
    assert max(
        seq_lengths.values()
    ) <= 2048 and seq_lengths.total() > 0.97 * 2048 * len(seq_lengths)
