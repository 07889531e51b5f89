"""The command line of the corpus jobs: ``python -m tutormart.llm JOB --input DIR --save DIR``."""

import argparse
from collections.abc import Sequence

from tutormart.llm.fingerprints import document_fingerprints
from tutormart.llm.html_text import page_texts
from tutormart.llm.language import language_mixtures
from tutormart.llm.mixing import source_mix
from tutormart.llm.packing import packing_manifest, training_sequences
from tutormart.llm.quality import quality_verdicts
from tutormart.llm.simhash import simhash_classes
from tutormart.llm.substrings import deduplicated_passages
from tutormart.llm.token_counts import token_totals
from tutormart.llm.toxicity import toxicity_scores
from tutormart.session import build_session

JOBS = (
    page_texts,
    language_mixtures,
    quality_verdicts,
    toxicity_scores,
    document_fingerprints,
    simhash_classes,
    deduplicated_passages,
    token_totals,
    source_mix,
    packing_manifest,
    training_sequences,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="python -m tutormart.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(job.__name__, help=job.__doc__)
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--input", required=True, help="the folder of the corpus tables"
        )
        subparser.add_argument(
            "--save", required=True, help="a new folder for the result"
        )
        if job is token_totals:
            subparser.add_argument(
                "--ledger-dir", help="the folder of the stored ledger"
            )
            subparser.add_argument(
                "--batch-id", help="names the delivery; by default its folder"
            )
    options = vars(parser.parse_args(argv))
    job, input_dir, output_dir = (
        options.pop(name) for name in ("job", "input", "save")
    )
    job(build_session(), input_dir, **options).write.parquet(output_dir)


if __name__ == "__main__":
    main()
