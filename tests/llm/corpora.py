"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Callable, Iterable, Sequence
from types import ModuleType
from unittest.mock import patch

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tutormart.operators.frames import create_literal_df

SCHEMA = "doc_id long, text string, lang string, source string"

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka ri to mu sa ne ho yu".split(),
    "bb": "sch berg ung zü pf lich ach öl".split(),
    "cc": "eau qué oix vre ç èle gn oui".split(),
}

# Names that collide with the operators' intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "row spans bytes own_hash text_hash identity node root document copies size words rest piece"
    " length start offset sequence_id score predicted kept n_words n_tokens count toxic write a.b"
).split()


def generate_text(seed: int, n_words: int, lang: str = "aa") -> str:
    """Generate text where about a third of the words are short and common, and the rest rare."""
    rng = random.Random(seed)
    syllables = SYLLABLES[lang]
    syllable_counts = rng.choices([1, 3, 4], k=n_words)
    return " ".join(
        "".join(rng.choices(syllables, k=count)) for count in syllable_counts
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls in each column, empty, blank and long texts, ties and a duplicate."""
    return [
        *[(n, generate_text(n, 60 + n), "aa", f"s{n % 3}") for n in range(1, 13)],
        (20, None, "aa", "s0"),
        (21, "", None, "s1"),
        (22, " \t\r\n\v\f ", "bb", None),
        (23, "12 + 34 = 46", "bb", "s2"),
        (24, "One", "aa", None),
        (25, "Two WORDS\N{NO-BREAK SPACE}É 😀", None, None),
        (26, generate_text(26, 40_000, "bb"), "bb", "s2"),
        (27, generate_text(1, 61), "aa", "s0"),
        (-5, generate_text(5, 70, "cc"), "cc", "😀"),
        (None, generate_text(28, 80), "aa", "s1"),
        (None, None, None, None),
        *[(30, generate_text(30, 90), "aa", "s0")] * 2,
    ]


def make_corpus_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a three-partition DataFrame, defaulting lang and source for (doc_id, text) rows."""
    full_rows = [(*row, "aa", "web") if len(row) == 2 else row for row in rows]
    return create_literal_df(spark, full_rows, SCHEMA).repartition(3)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def uses_python_workers(module: ModuleType, operator: Callable[[], DataFrame]) -> bool:
    """Return whether the operator's result or any table it materialises needs Python workers."""
    with patch.object(module, "stored", wraps=module.stored) as stored_spy:
        dfs = [operator(), *(call.args[0] for call in stored_spy.call_args_list)]
    plans = "".join(df._jdf.queryExecution().executedPlan().toString() for df in dfs)
    return any(node in plans for node in ("Python", "Pandas", "InArrow", "ExistingRDD"))
