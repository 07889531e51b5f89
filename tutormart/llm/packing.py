"""Packs tokenised documents into fixed-length training sequences, as a cutting-stock problem.

A document is split only if it is longer than a sequence, or if too many pieces of its length would
leave sequences underfilled. Planning needs only the histogram of piece lengths, which has at most
one row per possible length. Pieces are then ranked within their length bucket, and a piece's rank
determines its sequence.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tutormart.llm.corpus import read_table, stored, make_text_udf
from tutormart.llm.cutting_stock import (
    solve_cutting_stock,
    plan_additional_splits,
    bucket_lengths,
)
from tutormart.llm.ranking import hash_position, with_exclusive_prefix_sum
from tutormart.llm.tokenization import ID_TYPE, Tokenizer, get_word_tokenizer
from tutormart.operators.frames import create_literal_df

SEQUENCE_LENGTH = 2048
END_OF_DOCUMENT = 1

# Length buckets, one per row of the linear program. Rounding lengths up adds about 0.7% padding.
LENGTH_CLASSES = 128

# Fraction of sequence capacity that the patterns may leave unused before pieces are split further.
MAX_SLACK = 0.01

_RANK_RANGES_SCHEMA = (
    "width long, first_rank long, places long, first_sequence long, sequences long"
)


def tokenize_pieces(
    docs: DataFrame,
    tokenizer: Tokenizer,
    capacity: int = SEQUENCE_LENGTH,
    eod_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenise each row, append ``eod_id`` and split into pieces of at most ``capacity`` tokens.

    A piece has ``doc_id``, ``start``, ``length``, ``doc_tokens`` and its ``ids`` as little-endian
    32-bit integers. Null or empty text yields only ``eod_id``. Duplicate rows yield duplicate
    pieces.
    """
    eod_bytes = np.array([eod_id], ID_TYPE).tobytes()

    def tokenize_and_split(text: str) -> list[tuple[int, int, int, bytes]]:
        ids = np.frombuffer(tokenizer.encode(text) + eod_bytes, ID_TYPE)
        pieces = {
            start: ids[start : start + capacity]
            for start in range(0, len(ids), capacity)
        }
        return [
            (start, len(piece), len(ids), piece.tobytes())
            for start, piece in pieces.items()
        ]

    fields = "start: long, length: long, doc_tokens: long, ids: binary"
    tokenize_udf = make_text_udf(tokenize_and_split, f"array<struct<{fields}>>")
    return docs.select("doc_id", F.inline_outer(tokenize_udf("text")))


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Assign each piece a ``sequence_id``, contiguous from 0, and an ``offset`` in that sequence.

    Pieces need ``doc_id``, ``start`` and a ``length`` from 1 to ``capacity``. Other columns are not
    used in planning and are shuffled once, at the end. Pieces that match on all three required
    columns are interchangeable, and all of them are placed.
    """
    return _with_placements(
        *_index_and_count_pieces(pieces.drop("sequence_id", "offset"), capacity),
        capacity,
    )


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    capacity: int = SEQUENCE_LENGTH,
    max_slack: float = MAX_SLACK,
    content: Column | str = "ids",
) -> DataFrame:
    """Tokenise and pack documents with little padding; see ``tokenize_pieces`` and ``pack_pieces``.

    If the unused fraction of sequence capacity would exceed ``max_slack``, as it can with many
    duplicates, pieces of the worst-fitting lengths are split further in a second pass over the
    texts. A ``max_slack`` of 1 disables this. ``content`` is the column to keep for each piece:
    ``ids`` or an expression derived from it.
    """
    pieces = tokenize_pieces(docs, tokenizer, capacity)
    columns = ["doc_id", "start", "length", content, "doc_tokens"]
    indexed, histogram = _index_and_count_pieces(pieces.select(columns), capacity)
    if splits := plan_additional_splits(histogram, capacity, LENGTH_CLASSES, max_slack):
        indexed, histogram = _index_and_count_pieces(
            _split_pieces(pieces, splits).select(columns), capacity
        )
    return _with_placements(indexed, histogram, capacity)


def assemble_sequences(
    packed: DataFrame, capacity: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Build one row per sequence: padded ``ids``, plus its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padding = F.lit(np.array([pad_id], ID_TYPE).tobytes())
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces, F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            "n_tokens",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
            F.rpad(concatenated_ids, capacity * ID_TYPE.itemsize, padding).alias("ids"),
        )
    )


def training_sequences(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pack all documents into padded sequences of token ids."""
    docs = read_table(spark, input_dir, "documents")
    return assemble_sequences(pack_documents(docs, get_word_tokenizer(spark)))


def packing_manifest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the sequence and offset of every document piece, with a checksum of its token ids."""
    docs = read_table(spark, input_dir, "documents")
    return pack_documents(
        docs, get_word_tokenizer(spark), content=F.crc32("ids").alias("ids_crc32")
    )


def _split_pieces(pieces: DataFrame, splits: Mapping[int, Sequence[int]]) -> DataFrame:
    """Split pieces whose length is in ``splits``, which lists about a dozen parts per length."""
    parts = [
        (n, sum(sizes[:i]), size)
        for n, sizes in splits.items()
        for i, size in enumerate(sizes)
    ]
    split_lookup = create_literal_df(
        pieces.sparkSession, parts, "length long, skipped long, part long"
    )
    part_offset = F.expr("nvl(skipped, 0)")
    part_length = F.expr("nvl(part, length)")
    bytes_per_id = ID_TYPE.itemsize
    ids = F.substring("ids", part_offset * bytes_per_id + 1, part_length * bytes_per_id)
    return pieces.join(F.broadcast(split_lookup), "length", "left").withColumns(
        {"start": F.col("start") + part_offset, "length": part_length, "ids": ids}
    )


def _index_and_count_pieces(
    pieces: DataFrame, capacity: int
) -> tuple[DataFrame, dict[int, int]]:
    """Materialise each piece as a ``row`` struct with a unique id, and count pieces by length."""
    indexed = stored(
        pieces.select(
            F.monotonically_increasing_id().alias("piece"), F.struct("*").alias("row")
        )
    )
    length = F.expr(f"if(row.length BETWEEN 1 AND {capacity}, row.length, 0)")
    histogram = dict(indexed.groupBy(length).count().collect())
    if 0 in histogram:
        raise ValueError(f"every piece needs a length from 1 to {capacity}")
    return indexed, histogram


def _with_placements(
    indexed: DataFrame, histogram: Mapping[int, int], capacity: int
) -> DataFrame:
    pieces = indexed.select("piece", "row.doc_id", "row.start", "row.length")
    placed = indexed.join(
        _compute_placements(pieces, histogram, capacity).hint("shuffle_hash"), "piece"
    )
    return placed.select("row.*", "sequence_id", "offset")


def _compute_placements(
    pieces: DataFrame, histogram: Mapping[int, int], capacity: int
) -> DataFrame:
    lengths, counts = np.array(sorted(histogram.items()), np.int64).reshape(-1, 2).T
    widths, demand = bucket_lengths(lengths, counts, LENGTH_CLASSES)
    plan = solve_cutting_stock(widths, demand, capacity)

    # Both tables scale with capacity, not corpus size: a row per length or per bucket in a pattern.
    length_to_width = np.column_stack(
        [lengths, widths[np.searchsorted(widths, lengths)]]
    )
    buckets = create_literal_df(
        pieces.sparkSession, length_to_width.tolist(), "length long, width long"
    )
    rank_ranges = create_literal_df(
        pieces.sparkSession,
        _iter_rank_ranges(plan, widths.tolist()),
        _RANK_RANGES_SCHEMA,
    )

    bucketed = pieces.join(F.broadcast(buckets), "length")
    sort_key = hash_position("doc_id", "start")
    tiebreakers = ["doc_id", "start", "length", "piece"]
    sequence_window = Window.partitionBy("sequence_id").orderBy(F.desc("width"), "rank")
    return (
        with_exclusive_prefix_sum(
            bucketed, "rank", F.lit(1), ["width"], sort_key, tiebreakers
        )
        .join(F.broadcast(rank_ranges), "width")
        .filter("first_rank <= rank AND rank < first_rank + places")
        .withColumn(
            "sequence_id", F.expr("first_sequence + (rank - first_rank) % sequences")
        )
        .withColumn("offset", F.sum("length").over(sequence_window) - F.col("length"))
        .select("piece", "sequence_id", "offset")
    )


def _iter_rank_ranges(
    plan: Mapping[tuple[int, ...], int], widths: list[int]
) -> Iterator[tuple[int, ...]]:
    """Yield the rank range assigned to each pattern's sequences, for each length bucket it uses."""
    next_rank = dict.fromkeys(widths, 0)
    first_sequence = 0
    for pattern, num_sequences in plan.items():
        for width, count in zip(widths, pattern, strict=True):
            if count:
                yield width, next_rank[
                    width
                ], count * num_sequences, first_sequence, num_sequences
                next_rank[width] += count * num_sequences
        first_sequence += num_sequences
