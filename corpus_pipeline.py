"""Pipeline that turns crawled documents into packed training sequences.

Run it as ``spark-submit --py-files tutormart.zip corpus_pipeline.py INPUT_DIR OUTPUT_DIR``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tutormart.llm import stages
from tutormart.session import build_session

STAGES = [
    ("language_id", stages.filter_languages),
    ("simhash_near_dedup", stages.remove_near_duplicates),
    ("substring_dedup", stages.remove_repeated_passages),
    ("source_mixing", stages.mix_sources),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply the stages to the documents in ``sf_dir``, and return the packed pieces.

    Each stage's result is written as Parquet and read back for the next.
    """
    return stages.run_stages(spark, STAGES, sf_dir, output_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=run.__doc__)
    parser.add_argument("input_dir")
    parser.add_argument("output_dir")
    options = parser.parse_args()
    run(build_session(), options.input_dir, options.output_dir)
