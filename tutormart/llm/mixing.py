"""Mixes sources to target weights on a low-discrepancy schedule, in native Spark.

Each source is shuffled, concatenated for as many epochs as it needs, and split into fixed-size
blocks. Slot ``i`` of the mix is assigned to the source whose cumulative weight interval contains
the ``i``-th golden-ratio point, and takes that source's next block. This maintains the source
proportions in every contiguous range of the mix, as well as overall.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tutormart.llm.corpus import WORD_PATTERN, read_table, stored, text_or_empty
from tutormart.llm.ranking import hash_position, with_exclusive_prefix_sum

# The source plan is computed in a single task and broadcast, so mixes of more sources are rejected.
MAX_SOURCES = 500_000


@dataclass(frozen=True)
class MixConfig:
    """Configuration for source mixing. All sizes are in words.

    ``weights`` maps sources to weights; omitted sources get zero. A sequence of weights is instead
    assigned round-robin to the sources, sorted by code point with nulls last. ``budget_share`` is
    the size of the mix relative to the corpus.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (1, 2, 3)
    budget_share: float = 1.0
    max_epochs: int = 3
    block_size: int = 2048
    seed: int = 0


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``source`` and ``size`` in words. Null text has size 0."""
    word_count = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")
    return stored(docs.select("doc_id", "source", word_count.alias("size")))


def plan_sources(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's ``source_size``, ``target``, integer ``quota`` and ``blocks`` count.

    Targets are capped at ``max_epochs`` times the source size, and the excess is redistributed by
    weight (water-filling). Sources reach their cap in order of cap-to-weight ratio. Capping each
    prefix of that order gives a candidate number of words per unit of weight for the remaining
    sources, and the largest candidate is the solution.
    """
    sources = stored(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    if sources.count() > MAX_SOURCES:
        raise ValueError(f"a mix takes at most {MAX_SOURCES} sources; group them first")
    name_window = Window.orderBy(F.asc_nulls_last("source"))
    cap_window = Window.orderBy(F.try_divide("cap", "weight"), "source_no")
    global_window = Window.partitionBy()
    weight = F.col("weight")
    budget = F.sum("source_size").over(global_window) * config.budget_share
    capped_words = F.sum("cap").over(cap_window) - F.col("cap")
    remaining_weight = (
        F.sum(weight).over(global_window) - F.sum(weight).over(cap_window) + weight
    )
    return stored(
        sources.withColumn("source_no", F.row_number().over(name_window) - 1)
        .withColumn("weight", _weight(config.weights))
        .withColumn(
            "cap", F.expr(f"if(weight > 0, {config.max_epochs} * source_size, 0)")
        )
        .withColumn(
            "level", F.when(weight > 0, (budget - capped_words) / remaining_weight)
        )
        .withColumn(
            "target", F.least("cap", F.max("level").over(global_window) * weight)
        )
        .withColumn("quota", F.round("target").cast("long"))
        .withColumn("blocks", F.ceil(F.col("quota") / config.block_size))
        .select("source", "source_no", "source_size", "target", "quota", "blocks")
    )


def golden_ratio_stride(num_slots: int) -> int:
    """Return a stride coprime to ``num_slots`` and near ``num_slots`` divided by the golden ratio.

    A coprime stride visits each grid point once, so every source gets its exact number of slots.
    The candidate with the smallest sum of continued fraction terms spreads points most evenly.
    """

    def sum_partial_quotients(stride: int) -> int:
        total, dividend = 0, num_slots
        while stride:
            total, dividend, stride = (
                total + dividend // stride,
                stride,
                dividend % stride,
            )
        return total

    ideal = round(num_slots * (math.sqrt(5) - 1) / 2)
    search_radius = min(1000, num_slots // 100 + 10)
    candidates = range(max(1, ideal - search_radius), ideal + search_radius)
    strides = [stride for stride in candidates if math.gcd(stride, num_slots) == 1]
    return min(
        strides, key=lambda stride: (sum_partial_quotients(stride), abs(stride - ideal))
    )


def schedule_slots(plan: DataFrame) -> DataFrame:
    """Assign a ``source_no`` and a ``block`` of that source to each zero-based ``slot``."""
    num_sources, num_slots = plan.selectExpr("count(*)", "nvl(sum(blocks), 0)").first()
    # Equal-width bins turn the range lookup on cumulative weights into an equi-join.
    bin_size = num_slots // max(num_sources, 1) + 1
    intervals = (
        plan.filter("blocks > 0")
        .selectExpr(
            "source_no", "blocks", "sum(blocks) OVER (ORDER BY source_no) AS high"
        )
        .selectExpr("source_no", "high - blocks AS low", "high")
        .withColumn(
            "cell",
            F.expr(f"explode(sequence(low DIV {bin_size}, (high - 1) DIV {bin_size}))"),
        )
    )
    point_sql = f"CAST(CAST(id AS DECIMAL(18)) * {golden_ratio_stride(num_slots)} % {max(num_slots, 1)} AS LONG)"
    assignments = (
        plan.sparkSession.range(num_slots)
        .selectExpr(
            "id AS slot", f"{point_sql} AS point", f"{point_sql} DIV {bin_size} AS cell"
        )
        .join(F.broadcast(intervals), "cell")
        .filter("low <= point AND point < high")
        .select("slot", "source_no")
    )
    return with_exclusive_prefix_sum(
        assignments, "block", F.lit(1), ["source_no"], F.col("slot") / max(num_slots, 1)
    )


def build_mix_spans(
    doc_sizes: DataFrame, plan: DataFrame, config: MixConfig
) -> DataFrame:
    """Build the document spans of the mix. ``slot`` and ``offset`` define the training order.

    Each row covers ``length`` words of a document, beginning at word ``start``, in one ``epoch``.
    Rows with the same id and source, including nulls, form one document with their summed ``size``.
    """
    block_size = config.block_size
    doc_epochs = (
        _with_plan(doc_sizes.filter("size > 0"), plan.filter("quota > 0"))
        .groupBy("doc_id", "source", "source_no", "source_size", "quota")
        .agg(F.sum("size").alias("size"))
        .withColumn(
            "epoch", F.expr("explode(sequence(0, (quota - 1) DIV source_size))")
        )
    )
    sort_key = hash_position(F.lit(config.seed), "epoch", "doc_id")
    spans = (
        with_exclusive_prefix_sum(
            doc_epochs,
            "first",
            F.col("size"),
            ["source_no", "epoch"],
            sort_key,
            ["doc_id"],
        )
        .withColumn("first", F.expr("epoch * source_size + first"))
        .filter("first < quota")
        .withColumn("last", F.expr("least(first + size, quota) - 1"))
        .withColumn(
            "block",
            F.expr(f"explode(sequence(first DIV {block_size}, last DIV {block_size}))"),
        )
        .withColumn("begin", F.expr(f"greatest(first, block * {block_size})"))
    )
    return spans.join(schedule_slots(plan), ["source_no", "block"]).selectExpr(
        "slot",
        f"begin % {block_size} AS offset",
        "doc_id",
        "source",
        "size",
        "epoch",
        "begin - first AS start",
        f"least(last + 1, (block + 1) * {block_size}) - begin AS length",
    )


def build_mix_report(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Report each row's ``size``, source size, source ``target`` and sampled words (``taken``).

    Words are counted each time the mix repeats them; ``first_slot`` is the first slot that samples
    the document. Null is treated as a single source. Rows with the same id and source split
    ``taken`` in proportion to their size, rounded down.
    """
    doc_sizes = compute_document_sizes(docs)
    plan = plan_sources(doc_sizes, config)
    planned_docs = _with_plan(doc_sizes, plan).withColumn("document", _document_key())
    return planned_docs.join(
        _aggregate_sampled_words(doc_sizes, plan, config), "document", "left"
    ).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "nvl(CAST(size AS DECIMAL(18)) * taken DIV whole_size, 0) AS taken",
        "source",
        "first_slot",
    )


def resample_documents(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Return each row, unchanged, as many times as it is sampled. Texts with no words are dropped.

    The document that crosses a source's quota is included if at least half of it is sampled.
    """
    doc_sizes = compute_document_sizes(docs)
    copy_counts = _aggregate_sampled_words(
        doc_sizes, plan_sources(doc_sizes, config), config
    ).selectExpr("document", "CAST(round(taken / whole_size) AS INT) AS copies")
    return (
        docs.select(_document_key().alias("document"), F.struct("*").alias("row"))
        .join(copy_counts.hint("shuffle_hash"), "document")
        .select("row", F.explode(F.array_repeat(F.lit(0), "copies")))
        .select("row.*")
    )


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the mix report, with weights 1, 2 and 3 assigned round-robin to the sources."""
    return build_mix_report(read_table(spark, input_dir, "documents"))


def _weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    if not isinstance(weights, Mapping):
        return F.lit([float(weight) for weight in weights])[
            F.col("source_no") % len(weights)
        ]
    cases = [
        F.when(F.col("source").eqNullSafe(name), float(w))
        for name, w in weights.items()
    ]
    return F.coalesce(*cases, F.lit(0.0))


def _with_plan(rows: DataFrame, plan: DataFrame) -> DataFrame:
    broadcast_plan = F.broadcast(plan.withColumnRenamed("source", "planned"))
    return rows.join(broadcast_plan, F.expr("source <=> planned")).drop("planned")


def _document_key() -> Column:
    """Return the document join key as a struct, so that null fields compare equal."""
    return F.struct("doc_id", "source")


def _aggregate_sampled_words(
    doc_sizes: DataFrame, plan: DataFrame, config: MixConfig
) -> DataFrame:
    return (
        build_mix_spans(doc_sizes, plan, config)
        .groupBy(_document_key().alias("document"))
        .agg(
            F.sum("length").alias("taken"),
            F.max("size").alias("whole_size"),
            F.min("slot").alias("first_slot"),
        )
    )
