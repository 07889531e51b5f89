"""End-to-end tests for the pipeline, using injected duplicates and edge cases, and for the CLI."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    make_corpus_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tutormart.llm.__main__ import main
from tutormart.llm.corpus import read_table
from tutormart.llm.stages import filter_languages, run_stages


def test_pipeline_chains_stages_and_resumes_after_failure(spark, tmp_path):
    overlapping_text = f"{generate_text(50, 60, 'cc')} {generate_text(12, 72)}"
    rows = [
        *make_edge_case_rows(),
        (50, overlapping_text, "cc", "s1"),
        (51, generate_text(2, 62).upper(), None, "s1"),
    ]
    docs = with_conflicting_columns(
        make_corpus_df(spark, rows).selectExpr("*", "0L + length(text) n_chars")
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    run_args = (spark, str(tmp_path), str(tmp_path / "stages"))
    failing_stage = (
        "substring_dedup",
        lambda _, df, __: df.filter("raise_error('stop') IS NULL"),
    )
    with pytest.raises(Exception, match="stop"):
        run_stages(spark, [*corpus_pipeline.STAGES[:2], failing_stage], *run_args[1:])
    checkpoint_files = set(tmp_path.glob("stages/*.parquet/*"))
    pieces = corpus_pipeline.run(*run_args).collect()
    assert set() < checkpoint_files < set(tmp_path.glob("stages/*.parquet/*"))

    stage_dfs = [
        read_table(spark, run_args[2], name) for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == docs.dtypes for df in stage_dfs)
    lang_filtered, near_deduped, substring_deduped, mixed = (
        df.collect() for df in stage_dfs
    )

    def count_ids(stage_rows):
        return Counter(row.doc_id for row in stage_rows)

    assert count_ids(lang_filtered).keys() - {24, 25} == {
        *range(1, 13),
        26,
        27,
        30,
        50,
        51,
        -5,
        None,
    }
    assert count_ids(lang_filtered) - count_ids(near_deduped) == Counter([27, 30, 51])
    (trimmed_row,) = set(substring_deduped) - set(near_deduped)
    assert (
        count_ids(substring_deduped) == count_ids(near_deduped)
        and trimmed_row.doc_id == 50
    )
    assert (
        overlapping_text.startswith(trimmed_row.text)
        and len(trimmed_row.text.split()) < 75
    )
    assert trimmed_row.n_chars == len(trimmed_row.text)
    assert set(mixed) <= set(substring_deduped) and max(count_ids(mixed).values()) == 3
    assert count_ids(piece for piece in pieces if piece.start == 0) == count_ids(mixed)


def test_language_filter_without_labels_drops_only_texts_without_letters(
    spark, tmp_path
):
    rows = [
        (n, text, None, "web")
        for n, text in enumerate([generate_text(1, 20), "é", "1 + 2", None])
    ]
    filtered_df = filter_languages(spark, make_corpus_df(spark, rows), str(tmp_path))
    assert sorted(row.doc_id for row in filtered_df.collect()) == [0, 1]


def test_empty_corpus_produces_empty_output(spark, tmp_path, no_docs):
    no_docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_cli_saves_result_as_parquet(spark, data_root, tmp_path):
    main(
        [
            "page_texts",
            "--input",
            str(data_root / "sf0.001"),
            "--save",
            str(tmp_path / "texts"),
        ]
    )
    texts = [row.text for row in spark.read.parquet(str(tmp_path / "texts")).collect()]
    assert texts and all(text and "</" not in text for text in texts)
