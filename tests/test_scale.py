"""Tests for query plan properties that only matter at scale: pushdown, shuffles and data skew."""

import io
import re
import statistics
from contextlib import contextmanager, redirect_stdout

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_results_equal, collect_sorted_rows, run_spec_query
from tests.samples import write_raw_tables, make_df, march, make_message
from tutormart.analytics.feedback import model_error_rates
from tutormart.functions.money import cast_costs_to_double
from tutormart.landing.events import upsert_latest_rows
from tutormart.marts.star import Star
from tutormart.operators.lookup import broadcast_if_small, lookup_join
from tutormart.operators.point_in_time import JoinStrategy
from tutormart.plans.fact_load import build_lookback_batch
from tutormart.plans.publish import fct_messages
from tutormart.quality.evaluation import find_failing_rows
from tutormart.quality.report import get_checked_relations
from tutormart.quality.rules import messages_before_conversation
from tutormart.quality.suites import source_checks
from tutormart.sources.raw import RawTables
from tutormart.sources.schemas import CONTENT_COLUMNS, PERSONAL_COLUMNS
from tutormart.staging.reviews import get_valid_message_reviews
from tutormart.storage.warehouse import LOAD_DATE
from tutormart.streaming.monitors import match_reviews


@pytest.fixture
def star(spark, data_root) -> Star:
    return Star(RawTables(spark, str(data_root / "sf0.001")))


@contextmanager
def setting(spark, name, value):
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


def find_plan_nodes(df, node_type: str) -> list[str]:
    """Return the descriptions of the physical plan nodes of the given type."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    return [
        node
        for node in plan.getvalue().split("\n\n")
        if re.match(rf"\s*\(\d+\) {node_type}", node)
    ]


def test_messages_are_shuffled_once_by_id_and_once_by_conversation(star, as_if_large):
    shuffles = [
        node
        for node in find_plan_nodes(star.fct_messages, "Exchange")
        if "sent_model_id" in node
    ]
    assert len(shuffles) <= 2 and "_salt" in shuffles[-1]
    assert len(find_plan_nodes(star.fct_messages, "Exchange")) == 7


def test_report_reads_only_tables_required_by_its_columns(star):
    def get_source_tables(*columns):
        return {
            re.search(r"raw_\w+", file)[0] for file in star.fact(*columns).inputFiles()
        }

    assert get_source_tables("total_tokens") == {"raw_messages"}
    assert get_source_tables("total_cost") == {"raw_messages", "raw_models"}
    assert get_source_tables("user_sk") == {"raw_messages", "raw_conversations"}
    assert not any("raw_users" in file for file in star.dim_users.inputFiles())


def test_lookback_batch_skips_old_files(spark, tmp_path):
    inbox = tmp_path / "it's an inbox"
    write_raw_tables(
        inbox,
        {
            "raw_messages": [
                make_message("old", created_at=march(1), extracted_at=march(2))
            ]
        },
    )
    raw_dir = write_raw_tables(inbox, {"raw_messages": [make_message("new")]})
    batch = build_lookback_batch(Star(RawTables(spark, raw_dir)), march(12))
    # Corrupt the old file so that the test fails if it is read.
    (inbox / "raw_messages.parquet" / "000.parquet").write_text("no longer Parquet")
    assert collect_sorted_rows(batch.select("message_id")) == [("new",)]


def test_incremental_read_prunes_landed_table_partitions(spark, warehouse):
    rows = [make_message(f"m{day}", extracted_at=march(day, 9)) for day in (1, 2, 3)]
    table = warehouse.table("raw", "raw_messages", LOAD_DATE)
    upsert_latest_rows(table, make_df(spark, "raw_messages", rows)).publish()
    raw = RawTables(spark, f"{warehouse.folder}/raw")
    recent_df = raw.read("raw_messages", since=march(2, 10))
    assert (
        len(recent_df.inputFiles()),
        collect_sorted_rows(recent_df.select("id")),
    ) == (2, [("m3",)])
    assert build_lookback_batch(
        Star(raw), march(20), ["message_id", "created_at"]
    ).isEmpty()


def test_calendar_range_prunes_fact_table_partitions(spark, sound_dir, warehouse):
    fct_messages(spark, sound_dir, warehouse.folder)
    (scan,) = find_plan_nodes(model_error_rates(spark, warehouse.folder), "Scan")
    assert re.search(r"PartitionFilters: .*date_key#\d+ >= 20200101", scan)


def test_source_checks_share_one_shuffle_and_prune_content_and_pii_columns(star):
    checks = source_checks()
    failures = find_failing_rows(get_checked_relations(star, checks), checks)
    assert (
        len(
            [
                node
                for node in find_plan_nodes(failures, "Exchange")
                if "hashpartitioning" in node
            ]
        )
        == 1
    )
    scans = "".join(find_plan_nodes(failures, "Scan"))
    assert not any(
        f"{column}:" in scans for column in CONTENT_COLUMNS + PERSONAL_COLUMNS
    )


def test_lookup_join_distributes_skewed_and_null_keys_across_partitions(
    spark, as_if_large
):
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    df = spark.range(30_000).selectExpr("id", key_expr)
    dimension_df = spark.range(30_000).selectExpr("id AS key", "-id AS value")
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        joined_df = lookup_join(df, dimension_df, "key", spread_by="id")
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 30_000 / 4


def test_revisions_of_one_message_are_distributed_across_partitions(spark, as_if_large):
    timestamp_expr = "TIMESTAMP_NTZ '2026-03-01' + make_dt_interval(0, 0, 0, id)"
    messages = spark.range(30_000).selectExpr(
        f"{timestamp_expr} AS created_at",
        f"{timestamp_expr} AS extracted_at",
        "'m' AS id",
        "'c' AS conversation_sk",
    )
    conversation = spark.sql(
        "SELECT 'c' id, 'c' conversation_sk, TIMESTAMP_NTZ '2027' created_at"
    )
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        violations = messages_before_conversation(messages, conversation)
        partition_sizes = [
            size
            for _, size in violations.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) <= 30_000 / 4


def test_review_join_keys_include_time_bucket_and_salt(star, as_if_large):
    messages = star.stg_messages.selectExpr("id AS message_id", "created_at AS sent_at")
    reviews = get_valid_message_reviews(star["raw_message_reviews"])
    reviews = reviews.withColumnRenamed("id", "review_id")
    (join_node,) = find_plan_nodes(match_reviews(messages, reviews), "SortMergeJoin")
    join_keys = re.findall(r"(\w+)#", re.search(r"Right keys.*", join_node)[0])
    assert sorted(join_keys) == ["_salt", "message_id", "slice"]


def test_broadcast_depends_on_measured_size(spark, as_if_large):
    df = spark.range(10)
    wide_df = spark.range(10).selectExpr("id", "space(1000) AS text")
    assert find_plan_nodes(
        df.join(broadcast_if_small(wide_df, 20_000), "id"), "BroadcastExchange"
    )
    assert not find_plan_nodes(
        df.join(broadcast_if_small(wide_df, 5_000), "id"), "BroadcastExchange"
    )


def test_timeline_price_join_matches_spec_without_broadcast(
    spark, awkward_dir, as_if_large
):
    star = Star(RawTables(spark, awkward_dir))
    star.price_strategy = JoinStrategy.TIMELINE
    assert not find_plan_nodes(star.fct_messages, "BroadcastExchange")
    assert_results_equal(
        cast_costs_to_double(star.fct_messages),
        run_spec_query("fct_messages", awkward_dir),
    )


def test_skewed_partition_is_written_by_multiple_tasks(spark, warehouse):
    day_expr = "if(id % 50 = 0, 1 + id % 7, 0) AS day"
    df = spark.range(0, 60_000, 1, 8).selectExpr(
        "md5(CAST(id AS STRING)) AS id", day_expr
    )
    with setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "300k"):
        table = warehouse.table("marts", "sample", "day").overwrite(df)
    skewed_file_count, *other_file_counts = [
        len(table.read([day]).inputFiles()) for day in range(8)
    ]
    assert skewed_file_count > 3 and statistics.median(other_file_counts) == 1
