"""Passage-level deduplication using content-defined chunking.

A rolling gear hash is computed over the bytes of each text. In every window of ``max_chunk_words``
consecutive word starts, the one with the minimum hash starts a chunk. Boundaries therefore depend
only on local content: an insertion affects only nearby boundaries, and no chunk exceeds the window.

Each chunk is deduplicated on a digest that extends over the following chunks until it covers
``min_words``, so common phrases are never treated as duplicates. With the defaults, every shared
passage with 49 words after its first 16 bytes is detected, and nothing under 30 words is removed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tutormart.llm.corpus import read_table, text_or_empty

# One pseudo-random value per byte. A byte stops affecting the 16-bit hash after 16 shifts.
GEAR_TABLE = np.array(
    [xxhash.xxh32_intdigest(bytes([byte])) >> 16 for byte in range(256)], np.uint16
)

_IS_SPACE = np.array([bytes([byte]).isspace() for byte in range(256)])

# UTF-8 lead bytes of Chinese and Japanese characters, each of which counts as a word.
_IS_IDEOGRAPH = np.isin(np.arange(256), range(0xE3, 0xEA))

_CHUNK_SCHEMA = "doc_id long, text_hash int, high long, low long, start int, end int, is_known_copy boolean"

# Approximate size of the text batches within which a task flags duplicates before the shuffle.
_TARGET_BATCH_BYTES = 8 * 1024 * 1024

# A text's spans sorted by start are also sorted by end, so merging only compares adjacent spans.
_MERGED_SPANS = """
    zip_with(
        filter(spans, (span, i) -> nvl(get(spans, i - 1).end < span.start, true)),
        filter(spans, (span, i) -> nvl(span.end < get(spans, i + 1).start, true)),
        (opening, closing) -> named_struct('start', opening.start, 'end', closing.end))
"""

_TEXT_BETWEEN_SPANS = """
    concat_ws('',
        transform(spans, (span, i) -> CAST(substring(
            bytes, nvl(get(spans, i - 1).end, 0) + 1, span.start - nvl(get(spans, i - 1).end, 0)
        ) AS STRING)),
        CAST(substring(bytes, element_at(spans, -1).end + 1) AS STRING))
"""


def compute_gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the rolling gear hash before each byte and after the last one.

    Vectorises ``hash = (hash << 1) + GEAR_TABLE[byte]`` using recursive doubling.
    """
    hashes = np.zeros(len(data) + 1, np.uint16)
    hashes[1:] = GEAR_TABLE.take(data)
    for shift in (1, 2, 4, 8):
        hashes[shift:] += hashes[:-shift] << shift
    return hashes


@dataclass(frozen=True)
class Chunker:
    """Content-defined chunker with a maximum chunk size and minimum duplicate length, in words."""

    max_chunk_words: int = 10
    min_words: int = 30

    def cuts(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return chunk boundaries as byte and word offsets, from the first word to end of text."""
        data = np.frombuffer(text, np.uint8)
        is_space = _IS_SPACE.take(data)
        is_word_start = ~is_space
        is_word_start[1:] &= is_space[:-1]
        word_starts = np.flatnonzero(is_word_start | _IS_IDEOGRAPH.take(data))
        sort_keys = compute_gear_hashes(data)[word_starts].astype(
            np.int64
        ) << 32 | np.arange(len(word_starts))
        for _ in range(self.max_chunk_words - 1):
            sort_keys = np.minimum(sort_keys[:-1], sort_keys[1:])
        word_offsets = np.concatenate([[0], sort_keys & 0xFFFFFFFF, [len(word_starts)]])
        word_offsets = word_offsets[np.diff(word_offsets, prepend=-1) > 0]
        return np.append(word_starts, len(data))[word_offsets], word_offsets

    def passages(self, text: bytes) -> Iterator[tuple[int, int]]:
        """Yield the byte ranges of the shortest runs of chunks with at least ``min_words`` words.

        Runs extend forward from each chunk and backward from the end of the text.
        """
        byte_offsets, word_offsets = self.cuts(text)
        ends = np.searchsorted(word_offsets, word_offsets + self.min_words)
        ends = byte_offsets[ends[ends < len(word_offsets)]].tolist()
        starts = byte_offsets[: len(ends)].tolist()
        yield from zip(starts, ends, strict=True)
        if ends and ends[-1] < len(text):
            yield starts[-1], len(text)


def find_duplicate_spans(docs: DataFrame, chunker: Chunker = Chunker()) -> DataFrame:
    """Return, per ``doc_id`` and ``text_hash``, disjoint byte ``spans`` that repeat earlier text.

    Occurrences are ordered by id (nulls last), then by offset within the text. Each task flags
    duplicates locally first, and only the first local occurrence is ranked under its unsalted
    digest. This bounds skew: even a passage shared by every text has only about one row per 8 MB
    of text in its window partition, or one in 200,000 chunks.
    """
    chunks = docs.select(
        F.col("doc_id").cast("long"),
        F.hash(text_or_empty()).alias("text_hash"),
        text_or_empty().cast("binary").alias("text"),
    ).mapInArrow(partial(_digest_chunks, chunker=chunker), _CHUNK_SCHEMA)
    salt = F.when(F.col("is_known_copy"), F.hash("doc_id", "text_hash", "start"))
    digest_window = Window.partitionBy("high", "low", salt).orderBy(
        F.asc_nulls_last("doc_id"), "text_hash", "start"
    )
    return (
        chunks.withColumn("occurrence", F.rank().over(digest_window))
        .filter("is_known_copy OR occurrence > 1")
        .groupBy("doc_id", "text_hash")
        .agg(F.expr("sort_array(collect_set(struct(start, end))) AS spans"))
        .withColumn("spans", F.expr(_MERGED_SPANS))
    )


def strip_duplicate_spans(docs: DataFrame, chunker: Chunker = Chunker()) -> DataFrame:
    """Return each input ``row`` struct, its duplicate ``spans`` or null, and remaining ``text``."""
    rows = docs.select(
        F.struct("*").alias("row"), F.hash(text_or_empty()).alias("own_hash")
    )
    join_condition = F.expr("row.doc_id <=> doc_id AND own_hash = text_hash")
    return (
        rows.join(
            find_duplicate_spans(docs, chunker).hint("shuffle_hash"),
            join_condition,
            "left",
        )
        .selectExpr("row", "spans", "CAST(row.text AS BINARY) AS bytes")
        .selectExpr(
            "row",
            "spans",
            f"if(spans IS NULL, row.text, {_TEXT_BETWEEN_SPANS}) AS text",
        )
    )


def remove_duplicate_passages(
    docs: DataFrame, chunker: Chunker = Chunker()
) -> DataFrame:
    """Remove later occurrences of duplicate passages from ``text``, preserving every row.

    Adds ``removed_spans`` (disjoint UTF-8 byte ranges in the original text) and ``removed_chars``.
    A fully duplicated text has all its words removed, and null text stays null. Rows with the same
    id and text are treated as one document and get the same result.
    """
    row = (
        F.col("row")
        .withField("removed_chars", F.expr("nvl(length(row.text) - length(text), 0L)"))
        .withField("removed_spans", F.expr("nvl(spans, array())"))
        .withField("text", F.col("text"))
    )
    return strip_duplicate_spans(docs, chunker).select(row.alias("row")).select("row.*")


def deduplicated_passages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return every document with duplicate passages removed, along with removal metadata."""
    docs = read_table(spark, input_dir, "documents").select("doc_id", "text")
    return remove_duplicate_passages(docs).withColumn(
        "has_repeats", F.size("removed_spans") > 0
    )


def _digest_chunks(
    batches: Iterator[pa.RecordBatch], chunker: Chunker
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        slice_size = len(batch) * _TARGET_BATCH_BYTES // batch.nbytes + 1
        for offset in range(0, len(batch), slice_size):
            sort_keys = [("doc_id", "ascending"), ("text_hash", "ascending")]
            yield _build_chunk_batch(
                batch.slice(offset, slice_size).sort_by(sort_keys), chunker
            )


def _build_chunk_batch(docs: pa.RecordBatch, chunker: Chunker) -> pa.RecordBatch:
    """Compute passage digests for texts in corpus order and flag duplicates within the batch."""
    first_seen: dict[bytes, tuple[int, int]] = {}
    digests = bytearray()
    span_fields = []
    previous_doc = None
    for row, (doc_id, text) in enumerate(
        zip(docs["doc_id"].to_pylist(), docs["text"].to_pylist())
    ):
        if (doc_id, text) == previous_doc:
            continue
        previous_doc = doc_id, text
        for start, end in chunker.passages(text):
            digest = xxhash.xxh3_128_digest(text[start:end].rstrip())
            first_row, first_end = first_seen.setdefault(digest, (row, end))
            is_duplicate = first_row != row or first_end != end
            overlaps_original = is_duplicate and first_row == row and start < first_end
            if not overlaps_original:
                digests += digest
                span_fields += row, start, end, is_duplicate
    rows, starts, ends, duplicate_flags = (
        np.array(span_fields, np.int32).reshape(-1, 4).T
    )
    high, low = np.frombuffer(digests, "<i8").reshape(-1, 2).T
    doc_keys = docs.select(["doc_id", "text_hash"]).take(rows)
    return pa.record_batch(
        [*doc_keys.columns, high, low, starts, ends, duplicate_flags.astype(bool)],
        names=[*doc_keys.column_names, "high", "low", "start", "end", "is_known_copy"],
    )
