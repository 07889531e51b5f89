"""Intermediate results persisted to shared storage so that they survive executor loss."""

import re
import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tutormart.session import get_parquet_codec
from tutormart.storage.files import FileSystem


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="tutormart-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path inside the shared folder."""
    return f"{get_shared_folder(spark)}/tutormart-{purpose}-{uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to avoid recomputation when a lazy result reads it more than once."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


class Scratch:
    """Context manager for temporary Parquet data, in a dedicated folder that is deleted on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_scratch_path(spark, "scratch")

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        FileSystem(self._spark, self._folder).delete(self._folder)

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet for column pruning, pushdown and accurate size stats."""
        path = f"{self._folder}/{uuid4().hex}"
        df.write.parquet(path, compression=get_parquet_codec(self._spark))
        return self._spark.read.schema(df.schema).parquet(path)
