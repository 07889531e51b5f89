"""Quality rules that compare each text with a per-language reference, in native Spark.

Each text is described by two histograms: characters by class, and words by their frequency rank in
the language. Symbol spam, all-caps text, menus and keyword lists are far from the language's mean
in one or both, as measured by the Jensen-Shannon distance.
"""

import math
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tutormart.llm.corpus import (
    WORD_PATTERN,
    join_lookup_table,
    read_table,
    stored,
    text_or_empty,
)

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# A character belongs to the first class it matches; unmatched characters form an extra class.
# Whitespace is stripped with the lowercase letters, in long runs, and gets its own bin afterwards.
CHARACTER_CLASSES = {
    "letters": r"[\s\p{Ll}\p{Lo}\p{Lm}\p{M}]+",
    "capitals": r"[\p{Lu}\p{Lt}]+",
    "symbols": r"[#*$%&|<>]+",
    "stops": r"[.,;:。、，]+",
    "digits": r"\p{N}+",
    "marks": r"\p{P}+",
}

# Fast path for most of the first class: literal characters match far faster than Unicode properties.
_COMMON_CHARACTERS_PATTERN = f"[ {string.ascii_lowercase}]+"

_BASE_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Sorting makes duplicate word trigrams adjacent. All trigrams are first sorted by hash, with the
# position in the low bits; the few candidates that share a hash are then sorted by text.
_REPEAT_STEPS = {
    "hashed": """sort_array(transform(slice(words, 1, greatest(size(words) - 2, 0)),
        (word, i) -> shiftleft(CAST(hash(word, words[i + 1], words[i + 2]) AS LONG), 32) | i))""",
    "tied": """filter(sequence(0, size(hashed)),
        i -> shiftright(get(hashed, i) ^ get(hashed, i + 1), 32) = 0)""",
    "suspects": """transform(
        array_distinct(flatten(transform(tied, i -> array(hashed[i], hashed[i + 1])))),
        key -> CAST(key & 2147483647 AS INT))""",
    "windows": """sort_array(transform(suspects, i -> named_struct(
        'text', concat_ws(' ', words[i], words[i + 1], words[i + 2]), 'start', i)))""",
    "repeated": """filter(windows,
        (this, i) -> this.text IN (get(windows, i - 1).text, get(windows, i + 1).text))""",
    "n_repeat_words": """CAST(size(array_distinct(flatten(transform(repeated,
        this -> array(this.start, this.start + 1, this.start + 2))))) AS LONG)""",
}


@dataclass(frozen=True)
class DivergenceThresholds:
    """Thresholds for both distances, and the minimum sample sizes needed to apply them.

    Common words are grouped by rank into ``word_bands`` bins of 1, 2, 4, ... words. By Zipf's law
    these bins have roughly equal mass, so even a short text populates them.
    """

    max_char_distance: float = 0.25
    max_word_distance: float = 0.24
    word_bands: int = 4
    min_chars: int = 200
    min_words: int = MIN_WORDS
    min_reference_texts: int = 5


def jensen_shannon_distance(counts: Column, total: Column, reference: Column) -> Column:
    """Return a histogram's distance (0 to 1) from ``reference``; null if either is empty or null."""

    def kl_term(prob: Column, other_prob: Column) -> Column:
        return F.when(
            prob > 0, prob * F.log2(2 * prob / (prob + other_prob))
        ).otherwise(0.0)

    terms = F.zip_with(
        counts, reference, lambda n, q: kl_term(n / total, q) + kl_term(q, n / total)
    )
    divergence = F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term) / 2
    return F.when(
        (total > 0) & reference.isNotNull(), F.sqrt(F.greatest(divergence, F.lit(0.0)))
    )


def evaluate_quality(
    docs: DataFrame, thresholds: DivergenceThresholds = DivergenceThresholds()
) -> DataFrame:
    """Return each row's ``doc_id``, base counts, ``base_failed``, ``kept`` and both distances.

    A text fails the base rules if it is null, has fewer than 50 words, or has over half of its
    words in repeated trigrams. Reference distributions are per-``lang`` means over the passing
    texts, with duplicates counted once. Thresholds are relaxed for sampling noise in short texts,
    and do not apply below the minimum lengths or to languages with too few texts. Rows without a
    language share one reference and skip the word distance check. Duplicate rows are preserved.
    """
    texts = docs.select(
        "doc_id", F.expr("nvl(lang, '') AS lang"), text_or_empty().alias("text")
    )
    texts = join_lookup_table(
        texts, stored(_build_common_word_patterns(texts, thresholds.word_bands)), "lang"
    )
    text_stats = _with_word_counts(_with_base_statistics(texts), thresholds.word_bands)
    features = stored(
        text_stats.select(
            "doc_id", "lang", *_BASE_COLUMNS, "n_chars", "char_counts", "word_counts"
        )
    ).withColumn(
        "base_failed",
        F.expr(
            f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
        ),
    )
    distances = {
        f"{unit}_distance": jensen_shannon_distance(
            F.col(f"{unit}_counts"), F.col(f"n_{unit}s"), F.col(f"{unit}_shares")
        )
        for unit in ("char", "word")
    }
    is_char_outlier = _exceeds_divergence_limit(
        "char", thresholds.max_char_distance, thresholds.min_chars
    )
    is_word_outlier = _exceeds_divergence_limit(
        "word", thresholds.max_word_distance, thresholds.min_words
    ) & (F.col("lang") != "")
    passes_checks = ~(F.col("base_failed") | is_char_outlier | is_word_outlier)
    return (
        join_lookup_table(
            features,
            stored(_build_reference_distributions(features, thresholds)),
            "lang",
        )
        .withColumns(distances)
        .select(
            "doc_id",
            *_BASE_COLUMNS,
            "base_failed",
            passes_checks.alias("kept"),
            *distances,
        )
    )


def quality_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's quality statistics and whether it passes the quality rules."""
    return evaluate_quality(read_table(spark, input_dir, "documents"))


def _normalize_whitespace() -> Column:
    """Pad the text and convert whitespace to plain spaces, so it can be split without a regex."""
    text = F.concat(F.lit(" "), "text", F.lit(" "))
    for whitespace in "\t\n\v\f\r":
        text = F.replace(text, F.lit(whitespace), F.lit(" "))
    return text


def _with_base_statistics(texts: DataFrame) -> DataFrame:
    texts = (
        texts.withColumn("spaced", _normalize_whitespace())
        .withColumn("words", F.array_remove(F.split("spaced", " "), ""))
        .withColumn(
            "lines",
            F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)),
        )
    )
    for name, expression in _REPEAT_STEPS.items():
        texts = texts.withColumn(name, F.expr(expression))
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.replace("spaced", F.lit(" "))),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
    }
    counts = {name: count.cast("long") for name, count in counts.items()}
    return _with_character_counts(texts.withColumns(counts))


def _with_character_counts(texts: DataFrame) -> DataFrame:
    """Count each class by stripping it in turn, so only the first pattern scans the full text."""
    uncommon_chars = F.regexp_replace("text", _COMMON_CHARACTERS_PATTERN, "")
    texts = texts.withColumns({"rest": uncommon_chars, "n_chars": F.length("text")})
    remaining, bins = F.col("n_chars"), {}
    for name, pattern in CHARACTER_CLASSES.items():
        texts = texts.withColumn("rest", F.regexp_replace("rest", pattern, ""))
        texts = texts.withColumn(f"without_{name}", F.length("rest").cast("long"))
        remaining, bins[name] = F.col(f"without_{name}"), remaining - F.col(
            f"without_{name}"
        )
    spaces = F.col("n_chars") - F.col("word_chars")
    bins["letters"] -= spaces
    return texts.withColumns(
        {
            "char_counts": F.array(*bins.values(), spaces, remaining),
            "n_symbols": bins["symbols"],
        }
    )


def _build_common_word_patterns(texts: DataFrame, num_bands: int) -> DataFrame:
    """Build regexes for each language's most common words: one overall and one per band.

    Ranking by document frequency rather than term frequency stops one long text skewing the ranks.
    """
    frequency_window = Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    ranked_words = F.sort_array(F.collect_list(F.struct("place", "word")))["word"]
    band_patterns = [
        _build_alternation_pattern(F.slice(ranked_words, 2**band, 2**band))
        for band in range(num_bands)
    ]
    return (
        texts.select(
            "lang",
            F.explode(F.array_distinct(F.split(_normalize_whitespace(), " "))).alias(
                "word"
            ),
        )
        .filter("word <> ''")
        .groupBy("lang", "word")
        .count()
        .withColumn("place", F.row_number().over(frequency_window))
        .filter(F.col("place") < 2**num_bands)
        .withColumn("word", F.regexp_replace("word", r"\p{Punct}", r"\\$0"))
        .groupBy("lang")
        .agg(
            _build_alternation_pattern(ranked_words).alias("common"),
            F.array(*band_patterns).alias("bands"),
        )
    )


def _build_alternation_pattern(escaped_words: Column) -> Column:
    return F.format_string(" (?:%s)(?= )", F.array_join(escaped_words, "|"))


def _with_word_counts(texts: DataFrame, num_bands: int) -> DataFrame:
    """Add a histogram with one bin per band of common words and a final bin for all other words."""
    matches = F.concat_ws(
        "", F.regexp_extract_all("spaced", F.col("common"), 0), F.lit(" ")
    )
    bins = {
        f"in_band_{n}": F.regexp_count("found", F.col("bands")[n])
        for n in range(num_bands)
    }
    counts = F.array(*bins, F.size("words") - sum(map(F.col, bins)))
    return (
        texts.withColumn("found", matches)
        .withColumns(bins)
        .withColumn("word_counts", counts)
    )


def _build_reference_distributions(
    features: DataFrame, thresholds: DivergenceThresholds
) -> DataFrame:
    def mean_distribution(unit: str, num_bins: int) -> Column:
        # Sum integer millionths so the result does not depend on task completion order.
        shares = [
            f"1000000L * {unit}_counts[{i}] DIV n_{unit}s" for i in range(num_bins)
        ]
        return F.array(
            *(F.expr(f"sum({share}) / count(*) / 1000000") for share in shares)
        )

    return (
        features.filter("NOT base_failed")
        .select("lang", "n_chars", "char_counts", "n_words", "word_counts")
        .distinct()
        .groupBy("lang")
        .agg(
            F.count("*").alias("texts"),
            mean_distribution("char", len(CHARACTER_CLASSES) + 2).alias("char_shares"),
            mean_distribution("word", thresholds.word_bands + 1).alias("word_shares"),
        )
        .filter(F.col("texts") >= thresholds.min_reference_texts)
    )


def _exceeds_divergence_limit(
    unit: str, max_distance: float, min_length: int
) -> Column:
    """Check whether the divergence exceeds the limit plus the sampling noise for that length."""
    length = F.col(f"n_{unit}s")
    sampling_noise = F.try_divide(
        F.size(f"{unit}_counts") - 1, 8 * math.log(2) * length
    )
    exceeds_limit = F.col(f"{unit}_distance") ** 2 > max_distance**2 + sampling_noise
    return F.coalesce((length >= min_length) & exceeds_limit, F.lit(False))
