"""Shared helpers for corpus operators: table I/O, word tokenization and Arrow UDFs."""

from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

from tutormart.operators.lookup import fits_broadcast, lookup_join
from tutormart.storage.scratch import new_scratch_path

# Words are delimited by ASCII whitespace (space and U+0009 to U+000D), as in ``bytes.split``.
# In Spark this pattern is equivalent to the explicit character class, but matches faster.
WORD_PATTERN = r"\S+"


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels`` or ``pages`` from a Parquet file or directory."""
    return spark.read.parquet(f"{input_dir}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def is_in_fold(fold: int, num_folds: int) -> Column:
    """Return whether ``doc_id`` deterministically hashes to ``fold``. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared Parquet storage, so it is computed once and survives task loss."""
    path = new_scratch_path(df.sparkSession, "corpus")
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_lookup_table(df: DataFrame, lookup_df: DataFrame, join_key: str) -> DataFrame:
    """Left-join a lookup table with unique keys, broadcasting if small and salting otherwise."""
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), join_key, "left")
    return lookup_join(df, lookup_df, join_key, spread_by="doc_id")


def decode_text(text: pa.BinaryScalar) -> str:
    """Decode an Arrow scalar as UTF-8. Null becomes an empty string and invalid bytes U+FFFD."""
    return (text.as_py() or b"").decode(errors="replace")


def make_text_udf(
    func: Callable[[str], Any], return_type: str
) -> Callable[[str], Column]:
    """Wrap a string function in an Arrow UDF that is called with a text column name.

    Values arrive in Arrow batches but are decoded one at a time, so a task holds only one of them
    as a Python object.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.array([func(decode_text(text)) for text in texts], arrow_type)

    udf = F.arrow_udf(process_batch, spark_type)
    return lambda column: udf(F.col(column).cast("binary"))


def with_text_fields(
    docs: DataFrame, func: Callable[[str], tuple], fields_ddl: str
) -> DataFrame:
    """Add the columns in ``fields_ddl``, computed by one call to ``func`` on each row's text."""
    schema = StructType.fromDDL(fields_ddl)
    result = make_text_udf(func, schema.simpleString())("text")
    return docs.withColumns({name: result[name] for name in schema.names})
