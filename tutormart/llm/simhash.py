"""Near-duplicate detection by SimHash, with a deletion-variant index over the fingerprints.

Fingerprints are split into ``d // 2 + 1`` segments, so any pair within Hamming distance ``d`` has a
segment that differs in at most one bit. Masking each bit of a segment in turn gives its variants,
and two such segments share a variant. An equi-join on the variants therefore finds every match.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tutormart.llm.components import (
    FOREST_SCHEMA,
    connected_components,
    build_spanning_forest,
)
from tutormart.llm.corpus import read_table, stored, make_text_udf, text_or_empty
from tutormart.operators.lookup import lookup_join
from tutormart.storage.scratch import Scratch

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

# Fingerprints that share a segment are compared in blocks of this size, two blocks at a time.
BLOCK_SIZE = 512

_SEED = 42


def simhash(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the bitwise majority of the shingles' XXH64 hashes, as a signed integer.

    Only ASCII letters are lowercased. A text with fewer than ``shingle_words`` words is a single
    shingle, and a text with no words hashes to zero.
    """
    words = text.encode().lower().split()
    shifted = [words[i:] for i in range(min(shingle_words, len(words)))]
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), ">u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), signed=True
    )


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, hex ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest id in the cluster, or null if all its ids are null. Texts with
    no words have fingerprint zero and are clustered as usual, as are rows with a null id.
    Duplicate rows are preserved.
    """
    fingerprints = stored(docs.select("doc_id", _compute_fingerprint(shingle_words)))
    with Scratch(docs.sparkSession) as scratch:
        nodes = scratch.keep(
            _cluster_fingerprints(fingerprints, "doc_id", max_distance, scratch)
        )
        clusters = nodes.groupBy("root").agg(F.min("doc_id").alias("component_id"))
        labels = stored(
            lookup_join(nodes.drop("doc_id"), clusters, "root", spread_by="node")
        )
    return lookup_join(fingerprints, labels, "node", spread_by="doc_id").selectExpr(
        "doc_id", "lower(lpad(hex(node), 16, '0')) AS fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per cluster, with all columns, choosing the smallest id (nulls last)."""
    row_key = F.struct(
        F.isnull("doc_id").alias("is_nameless"),
        F.coalesce("doc_id", F.lit(0)).alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    ).alias("identity")
    fingerprints = stored(docs.select(row_key, _compute_fingerprint(shingle_words)))
    with Scratch(docs.sparkSession) as scratch:
        nodes = _cluster_fingerprints(fingerprints, "identity", max_distance, scratch)
        canonical_keys = stored(
            nodes.groupBy("root").agg(F.min("identity").alias("identity")).drop("root")
        )
    deduplicated = docs.select(row_key, F.struct("*").alias("row")).join(
        canonical_keys.hint("shuffle_hash"), "identity", "left_semi"
    )
    # dropDuplicates sorts the full texts, so run it only if some rows share both id and text.
    if not fingerprints.groupBy("identity").count().filter("count > 1").isEmpty():
        deduplicated = deduplicated.dropDuplicates(["identity"])
    return deduplicated.select("row.*")


def build_fingerprint_edges(
    nodes: DataFrame, max_distance: int, scratch: Scratch, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Build edges between the distinct fingerprints in ``node``.

    The edges give the same connected components as all pairs within ``max_distance`` would. The
    index holds blocks rather than single fingerprints, and each verified block pair is immediately
    reduced to a spanning forest. A large cluster of near duplicates is therefore distributed across
    tasks without materialising all its pairs.
    """
    blocks = scratch.keep(
        nodes.select(F.inline(_split_into_segments(max_distance)), "node")
        .repartitionByRange("mask", "bits", "node")
        .sortWithinPartitions("mask", "bits", "node")
        .mapInArrow(
            partial(_split_into_blocks, size=block_size),
            "mask long, bits long, nodes array<long>",
        )
        .withColumn("head", F.col("nodes")[0])
    )
    pairs = _find_candidate_block_pairs(blocks)
    for side in ("left", "right"):
        members = blocks.selectExpr(
            "mask", f"head AS {side}_head", f"nodes AS {side}_nodes"
        )
        pairs = pairs.join(members, ["mask", f"{side}_head"])
    self_pairs = blocks.filter("size(nodes) > 1").selectExpr(
        "nodes AS one", "nodes AS other"
    )
    return (
        pairs.select("left_nodes", "right_nodes")
        .union(self_pairs)
        .mapInArrow(partial(_verify, max_distance=max_distance), FOREST_SCHEMA)
    )


def simhash_classes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    return cluster_near_duplicates(read_table(spark, input_dir, "documents"))


def _compute_fingerprint(shingle_words: int) -> Column:
    simhash_udf = make_text_udf(partial(simhash, shingle_words=shingle_words), "long")
    return simhash_udf("text").alias("node")


def _cluster_fingerprints(
    fingerprints: DataFrame, label_col: str, max_distance: int, scratch: Scratch
) -> DataFrame:
    """Return each distinct fingerprint with its own minimum label and its cluster's ``root``."""
    nodes = scratch.keep(
        fingerprints.groupBy("node").agg(F.min(label_col).alias(label_col))
    )
    roots = connected_components(
        build_fingerprint_edges(nodes, max_distance, scratch), scratch
    )
    return nodes.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _split_into_segments(max_distance: int) -> Column:
    """Split ``node`` into segments, each a struct of its ``mask`` and the masked ``bits``."""
    num_segments = max_distance // 2 + 1
    bounds = [64 * i // num_segments for i in range(num_segments + 1)]
    masks = np.array(
        [2**high - 2**low for low, high in pairwise(bounds)], np.uint64
    ).view(np.int64)
    return F.array(
        *(
            F.expr(f"named_struct('mask', {mask}L, 'bits', node & {mask}L)")
            for mask in masks
        )
    )


def _split_into_blocks(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Split sorted rows into blocks at each segment change and at every ``size`` rows."""
    for batch in batches:
        masks = batch["mask"].to_numpy()
        bits = batch["bits"].to_numpy()
        is_start = np.arange(len(batch)) % size == 0
        is_start[1:] |= (masks[1:] != masks[:-1]) | (bits[1:] != bits[:-1])
        offsets = np.append(np.flatnonzero(is_start), len(batch))
        nodes = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), batch["node"])
        yield pa.record_batch(
            [masks[is_start], bits[is_start], nodes], names=["mask", "bits", "nodes"]
        )


def _find_candidate_block_pairs(blocks: DataFrame) -> DataFrame:
    """Return the unique pairs of distinct blocks whose segments differ in at most one bit."""
    variants = (
        blocks.selectExpr("mask", "head", "explode(sequence(0, 63)) AS place")
        .selectExpr("mask", "head", "shiftleft(1L, place) AS wildcard")
        .filter("(wildcard & mask) != 0")
        .withColumn("variant", F.expr("head & mask & ~wildcard"))
    )
    left, right = (
        variants.withColumnRenamed("head", name) for name in ("left_head", "right_head")
    )
    # Equal segments match on every variant, so keep only the lowest wildcard to avoid duplicates.
    differs_at_wildcard = "((left_head ^ right_head) & wildcard) != 0"
    is_lowest_wildcard = "(shiftrightunsigned(wildcard, 1) & mask) = 0"
    return (
        left.join(right.hint("merge"), ["variant", "wildcard", "mask"])
        .filter(
            f"left_head < right_head AND ({differs_at_wildcard} OR {is_lowest_wildcard})"
        )
        .select("mask", "left_head", "right_head")
    )


def _verify(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    def iter_matching_pairs() -> Iterator[np.ndarray]:
        for batch in batches:
            for pair in zip(*batch.columns, strict=True):
                left, right = (block.values.to_numpy() for block in pair)
                distances = np.bitwise_count((left[:, None] ^ right).view(np.uint64))
                left_indices, right_indices = np.nonzero(distances <= max_distance)
                if len(left_indices):
                    yield np.stack([left[left_indices], right[right_indices]])

    return build_spanning_forest(iter_matching_pairs())
