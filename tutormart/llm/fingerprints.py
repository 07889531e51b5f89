"""I-Match fingerprints with lexicon randomisation.

The lexicon contains terms with mid-range inverse document frequency (IDF): common words do not
discriminate between documents, and the rarest are typos and noise. A signature is the hash of a
document's sorted distinct terms that appear in the lexicon. Changing a single term changes the
signature, so additional signatures are computed over many random subsets of the lexicon, some of
which are unaffected by a given edit.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tutormart.llm.corpus import decode_text, read_table, make_text_udf

# IDF range (natural log): keeps terms that appear in between 1 in 20,000 and 1 in 10 documents.
MIN_IDF = math.log(10)
MAX_IDF = math.log(20_000)

# Regardless of corpus size, the lexicon is bounded by exp(max_idf) times the average number of
# distinct terms per document. Lexicons over this limit (8 bytes per term) are rejected.
MAX_LEXICON_TERMS = 20_000_000

# Each chain of nested subsets repeatedly halves the lexicon, so texts of any length have a suitable
# subset. A subset yields a signature if it contains MIN_TERMS to MAX_TERMS of the text's terms.
NUM_CHAINS = 16
MIN_TERMS = 2
MAX_TERMS = 5

_NUM_SAMPLING_LEVELS = 24
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_CHAIN_MULTIPLIERS = np.array(
    [[xxhash.xxh64_intdigest(b"", chain) | 1] for chain in range(NUM_CHAINS)], np.uint64
)
_SUBSET_BOUNDS = np.uint64(2**64 - 1) >> np.arange(
    1, _NUM_SAMPLING_LEVELS + 1, dtype=np.uint64
)


def extract_term_ids(text: str) -> np.ndarray:
    """Return sorted 64-bit hashes of the text's distinct words, ignoring case and punctuation."""
    terms = set(text.lower().encode().translate(_PUNCTUATION_TO_SPACE).split())
    return np.sort(np.fromiter(map(xxhash.xxh3_64_intdigest, terms), "<u8", len(terms)))


@dataclass(frozen=True)
class Lexicon:
    """Sorted IDs of the terms within the IDF range."""

    ids: np.ndarray

    @cached_property
    def _padded_ids(self) -> np.ndarray:
        return np.append(self.ids, np.uint64(2**64 - 1))

    @cached_property
    def _prefix_index(self) -> tuple[np.uint64, np.ndarray]:
        """The bit shift that extracts an ID's prefix, and each prefix's start offset in ``ids``."""
        prefix_bits = max(len(self.ids).bit_length(), 1)
        shift = np.uint64(64 - prefix_bits)
        offsets = np.searchsorted(
            self.ids, np.arange(2**prefix_bits, dtype=np.uint64) << shift
        )
        return shift, offsets.astype(np.int32)

    def known(self, term_ids: np.ndarray) -> np.ndarray:
        """Return the term IDs found in the lexicon. IDs are hashes, so prefix scans are short."""
        shift, offsets = self._prefix_index
        indices = offsets[term_ids >> shift].astype(np.intp)
        while (
            is_before := (candidate_ids := self._padded_ids[indices]) < term_ids
        ).any():
            indices += is_before
        return term_ids[candidate_ids == term_ids]

    def fingerprint(self, text: str) -> str:
        """Return the full-lexicon signature and the subset signatures, separated by spaces.

        Falls back to all of the text's terms if too few are in the lexicon to be representative.
        """
        term_ids = extract_term_ids(text)
        known_ids = self.known(term_ids)
        if len(known_ids) > MAX_TERMS:
            term_ids = known_ids
        return " ".join(
            [xxhash.xxh3_64_hexdigest(term_ids), *_iter_subset_signatures(term_ids)]
        )


def fit_lexicon(
    docs_df: DataFrame, min_idf: float = MIN_IDF, max_idf: float = MAX_IDF
) -> Lexicon:
    """Build a lexicon of terms whose IDF, ``ln(total rows / document frequency)``, is in range."""
    idf = F.ln(F.lit(docs_df.count()) / F.col("texts"))
    terms_table = (
        docs_df.select(F.col("text").cast("binary"))
        .mapInArrow(_count_terms, "term long, texts long")
        .groupBy("term")
        .agg(F.sum("texts").alias("texts"))
        .filter(idf.between(min_idf, max_idf))
        .select("term")
        .limit(MAX_LEXICON_TERMS + 1)
        .toArrow()
    )
    if len(terms_table) > MAX_LEXICON_TERMS:
        raise ValueError(
            f"over {MAX_LEXICON_TERMS} terms lie in the band; lower max_idf"
        )
    return Lexicon(np.sort(terms_table["term"].to_numpy().view(np.uint64)))


def fingerprint(column: str, lexicon: Lexicon) -> Column:
    """Compute a deterministic fingerprint for a text column, treating null as an empty string."""
    return make_text_udf(lexicon.fingerprint, "string")(column)


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the Dice coefficient of two fingerprints' signatures, from 0 to 1."""
    sigs_a = F.split(left, " ")
    sigs_b = F.split(right, " ")
    return (
        2
        * F.size(F.array_intersect(sigs_a, sigs_b))
        / (F.size(sigs_a) + F.size(sigs_b))
    )


def document_fingerprints(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each document's I-Match fingerprint using a lexicon fitted on the same corpus."""
    docs_df = read_table(spark, input_dir, "documents")
    return docs_df.select(
        "doc_id", fingerprint("text", fit_lexicon(docs_df)).alias("fingerprint")
    )


def _iter_subset_signatures(term_ids: np.ndarray) -> Iterator[str]:
    # A term belongs to a subset if its hash for that chain does not exceed the subset's bound.
    hashes = term_ids * _CHAIN_MULTIPLIERS
    min_hashes = np.sort(hashes, axis=1)[:, : MAX_TERMS + 1]
    subset_sizes = (min_hashes[:, :, None] <= _SUBSET_BOUNDS).sum(axis=1)
    chains, levels = np.nonzero(
        (subset_sizes >= MIN_TERMS) & (subset_sizes <= MAX_TERMS)
    )
    member_indices = np.flatnonzero(hashes[chains] <= _SUBSET_BOUNDS[levels, None])
    subset_bytes = term_ids[member_indices % max(len(term_ids), 1)].tobytes()
    end_offsets = (subset_sizes[chains, levels].cumsum() * term_ids.itemsize).tolist()
    seeds = (1 + chains + NUM_CHAINS * levels).tolist()
    for (start, end), seed in zip(pairwise([0, *end_offsets]), seeds, strict=True):
        yield xxhash.xxh3_64_hexdigest(subset_bytes[start:end], seed)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        term_ids = np.concatenate(
            [extract_term_ids(decode_text(text)) for text in batch["text"]]
        )
        unique_ids, doc_counts = np.unique(term_ids, return_counts=True)
        yield pa.record_batch(
            [unique_ids.view(np.int64), doc_counts], names=["term", "texts"]
        )
