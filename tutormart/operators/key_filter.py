"""Bloom filters that prune a large table to the rows a batch may match, before any shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum number of 64-bit words in the filter, which bounds its broadcast size. The false positive
# rate is below 1 in 10,000 for one million keys, and 1 in 100 for ten million.
BLOOM_FILTER_WORDS = 2**21

_BITS_PER_KEY = 5


def filter_by_keys(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Return exactly the rows whose ``key`` is in ``keys``, shuffling very few unmatched rows."""
    return prefilter_by_keys(df, keys, key).join(keys.select(key), key, "left_semi")


def prefilter_by_keys(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` is in ``keys``, plus a few false positives.

    Uses a blocked Bloom filter: each key sets several bits in one word, and only non-empty words
    are broadcast. All rows of a key are kept or dropped together, so the result can be aggregated
    by key.
    """
    return split_by_bloom_filter(df, build_bloom_filter(keys, key), key)[0]


def build_bloom_filter(keys: DataFrame, key: str) -> DataFrame:
    """Build a Bloom filter that matches all the given keys, with one row per word."""
    return _build_filter_words(keys, f"xxhash64({key})")


def build_duplicate_key_filter(keys: DataFrame, key: str) -> DataFrame:
    """Build a Bloom filter that matches every duplicate key. Only hashes are shuffled."""
    hash_counts = keys.groupBy(F.expr(f"xxhash64({key}) AS _hash")).count()
    return _build_filter_words(hash_counts.filter("count > 1"), "_hash")


def split_by_bloom_filter(
    df: DataFrame, bloom_filter: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that match the Bloom filter and rows that do not, with no shuffle."""
    word_index, bit_mask = _word_and_mask_exprs(f"xxhash64({key})")
    is_match = F.expr(f"{word_index} = _word AND (({bit_mask}) & ~_bits) = 0")
    bloom_filter = F.broadcast(bloom_filter)
    return df.join(bloom_filter, is_match, "left_semi"), df.join(
        bloom_filter, is_match, "left_anti"
    )


def _build_filter_words(keys: DataFrame, hash_expr: str) -> DataFrame:
    word_index, bit_mask = _word_and_mask_exprs(hash_expr)
    return keys.groupBy(F.expr(f"{word_index} AS _word")).agg(
        F.expr(f"bit_or({bit_mask}) AS _bits")
    )


def _word_and_mask_exprs(hash_expr: str) -> tuple[str, str]:
    """Return SQL expressions for a hash's word index and its bit mask within that word."""
    bit_mask = " | ".join(
        f"shiftleft(1L, CAST(shiftright({hash_expr}, {6 * i}) & 63 AS INT))"
        for i in range(_BITS_PER_KEY)
    )
    return f"shiftrightunsigned({hash_expr}, 32) % {BLOOM_FILTER_WORDS}", bit_mask
