"""Tests for SimHash clustering against a bitwise reference fingerprint and all-pairs comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from tests.llm.corpora import make_corpus_df, make_edge_case_rows, generate_text
from tutormart.llm.components import FOREST_SCHEMA, connected_components
from tutormart.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    cluster_near_duplicates,
)
from tutormart.operators.frames import create_literal_df
from tutormart.storage.scratch import Scratch


def reference_fingerprint(text):
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def reference_clusters(fingerprints, max_distance=3):
    clusters = {value: {value} for value in fingerprints}
    for left, right in combinations(clusters, 2):
        if ((left ^ right) % 2**64).bit_count() <= max_distance:
            clusters.update(
                dict.fromkeys(merged := clusters[left] | clusters[right], merged)
            )
    return clusters


@pytest.fixture
def many_tasks(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_clusters_match_all_pairs_reference(spark, odd_docs):
    near_duplicates = [
        (100 + n, generate_text(7, 1500) + " ne" * n, "aa", "web") for n in range(6)
    ]
    docs = odd_docs.unionByName(
        make_corpus_df(spark, near_duplicates), allowMissingColumns=True
    )
    fingerprints = [
        (doc_id, reference_fingerprint(text))
        for doc_id, text, *_ in make_edge_case_rows() + near_duplicates
    ]
    clusters = reference_clusters(value for _, value in fingerprints)

    def get_min_doc_id(value):
        return min(
            (i for i, v in fingerprints if v in clusters[value] and i is not None),
            default=None,
        )

    expected = Counter(
        (doc_id, f"{value:016x}", get_min_doc_id(value))
        for doc_id, value in fingerprints
    )
    assert Counter(map(tuple, cluster_near_duplicates(docs).collect())) == expected
    assert max(map(len, clusters.values())) > 1


@pytest.mark.parametrize("distance", [1, 3, 5])
def test_variant_index_preserves_connectivity_in_dense_clusters(spark, distance):
    rng = random.Random(distance)
    centres = [0, 2**63, 2**64 - 1, *(rng.getrandbits(64) for _ in range(3))]
    bit_flips = [
        rng.sample(range(rng.choice([32, 64])), rng.randrange(9)) for _ in range(600)
    ]
    fingerprints = {
        (rng.choice(centres) ^ sum(1 << bit for bit in bits)) - 2**63
        for bits in bit_flips
    }
    with Scratch(spark) as scratch:
        nodes_df = create_literal_df(
            spark, [(value,) for value in fingerprints], "node long"
        )
        edges_df = build_fingerprint_edges(nodes_df, distance, scratch, block_size=7)
        roots = dict(connected_components(edges_df, scratch).collect())
    expected = {
        value: min(cluster)
        for value, cluster in reference_clusters(fingerprints, distance).items()
    }
    assert {value: roots.get(value, value) for value in fingerprints} == expected


def test_components_converge_across_partitions_for_chain_and_star_graphs(
    spark, many_tasks
):
    chain = random.Random(1).sample(range(400), 400)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((n, 1000) for n in range(1001, 3000)),
    ]
    with Scratch(spark) as scratch:
        roots = connected_components(
            create_literal_df(spark, edges, FOREST_SCHEMA), scratch
        ).collect()
    assert dict(roots) == dict.fromkeys(range(1, 400), 0) | dict.fromkeys(
        range(1001, 3000), 1000
    )


def test_deduplication_keeps_one_full_row_per_cluster(odd_docs):
    deduped_df = drop_near_duplicates(odd_docs)
    assert deduped_df.columns == odd_docs.columns
    expected_ids = [*range(1, 13), 20, 23, 24, 25, 26, -5, None, 30]
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(expected_ids)


def test_empty_input_produces_no_clusters(no_docs):
    assert cluster_near_duplicates(no_docs).isEmpty()
