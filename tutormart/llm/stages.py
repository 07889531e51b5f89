"""Pipeline stages that turn crawled documents into packed training sequences, and their runner.

Each stage takes a Spark session, the previous stage's output and the input directory.
All but the last preserve their input columns.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tutormart.llm.corpus import WORD_PATTERN, read_table
from tutormart.llm.language import fit_language_model, filter_by_language_score
from tutormart.llm.mixing import resample_documents
from tutormart.llm.packing import pack_documents
from tutormart.llm.simhash import drop_near_duplicates
from tutormart.llm.substrings import strip_duplicate_spans
from tutormart.llm.tokenization import get_word_tokenizer
from tutormart.storage.files import FileSystem
from tutormart.storage.plain import replace_folder
from tutormart.storage.scratch import new_scratch_path

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def filter_languages(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Keep texts written mostly in one of the languages in the corpus's ``lang`` column.

    A row's own ``lang`` may be null or wrong. Texts with no letters are dropped. If there are no
    language labels to train on, all other texts are kept.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return filter_by_language_score(docs, model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each SimHash cluster, once even if it is duplicated."""
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> DataFrame:
    """Remove later copies of passages and update ``n_chars``. Drop texts stripped of all words."""
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.when(F.isnull("spans"), F.col("row.n_chars")).otherwise(
            F.length("text")
        )
        row = row.withField("n_chars", length)
    should_keep = F.isnull("spans") | F.col("text").rlike(WORD_PATTERN)
    return (
        strip_duplicate_spans(docs)
        .filter(should_keep)
        .select(row.alias("row"))
        .select("row.*")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights. Copies keep the original id."""
    return resample_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Split every row into pieces, each with its token ``ids`` and its position in a sequence."""
    return pack_documents(docs, get_word_tokenizer(spark))


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    input_dir: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the named stages on the documents in ``input_dir`` and return the final output.

    Each result is checkpointed as ``<name>.parquet`` in ``output_dir``, by default a new directory
    on shared storage, and read back for the next stage. A checkpoint gets its final name only once
    complete, and stages that have one are skipped. An interrupted run therefore resumes, and new
    input needs a new ``output_dir``.
    """
    output_dir = output_dir or new_scratch_path(spark, "pipeline")
    docs = read_table(spark, input_dir, "documents")
    for name, stage in stages:
        output_path = f"{output_dir}/{name}.parquet"
        if not FileSystem(spark, output_path).exists(output_path):
            replace_folder(
                stage(spark, docs, input_dir), output_path, f"{output_dir}/unfinished"
            )
        docs = spark.read.parquet(output_path)
    return docs
