"""Validate sketches and fitted models against exact results, brute force and held-out data."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_results_equal, collect_sorted_rows, run_spec_query
from tests.samples import write_raw_tables, make_message, make_row
from tutormart.analytics import sketches
from tutormart.functions.keys import UNKNOWN_USER_SK
from tutormart.jobs import JOBS
from tutormart.learning.feedback import DEFAULT_TRAINING_END, negative_feedback_model
from tutormart.learning.forecast import daily_token_forecast, forecast_tokens
from tutormart.learning.segments import segment_profiles, user_segments
from tutormart.operators.frames import create_literal_df

APPROXIMATE_JOBS = [
    "approx_active_users",
    "approx_token_percentiles",
    "approx_heavy_conversations",
    "daily_token_forecast",
    "negative_feedback_model",
    "user_segments",
]
PROFILES_SCHEMA = (
    "user_sk string, messages bigint, mean_tokens double, upload_share double"
)


@pytest.fixture(params=["realistic", "awkward"])
def folder(request, data_root, awkward_dir) -> str:
    return str(data_root / "sf0.01") if request.param == "realistic" else awkward_dir


@pytest.mark.parametrize("job", APPROXIMATE_JOBS)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert JOBS[job](spark, empty_dir).collect() == []


def test_monthly_user_counts_are_within_tolerance_and_message_counts_exact(
    spark, folder
):
    users_by_group = defaultdict(list)
    for message in run_spec_query("dated_fact", folder).to_pylist():
        if message["known_user"]:
            for group in [("model", message["model_id"]), ("all", "*")]:
                users_by_group[message["month_start_date"], *group].append(
                    message["known_user"]
                )
    actual = {r[:3]: r for r in sketches.approx_active_users(spark, folder).collect()}
    assert actual.keys() == users_by_group.keys()
    for group, users in users_by_group.items():
        assert actual[group].messages == len(users)
        assert actual[group].users == pytest.approx(len(set(users)), rel=0.05, abs=2)


def test_daily_sketches_have_bounded_size_and_merge_over_date_range(spark):
    fact_df = spark.range(300_000).selectExpr(
        "20260301 + id % 3 AS date_key",
        "make_timestamp_ntz(2026, 3, 1 + id % 3, 0, 0, 0) AS created_at",
        "'small' AS model_id",
        "md5(CAST(id div 2 AS STRING)) AS user_sk",
    )
    daily_sketches_df = sketches.build_daily_user_sketches(fact_df)
    assert daily_sketches_df.selectExpr("max(length(user_sketch))").first()[0] < 20_000
    estimates_df = sketches.estimate_distinct_users_between(
        daily_sketches_df, date(2026, 3, 2), date(2026, 3, 3)
    )
    for row in estimates_df.collect():
        assert (row.messages, row.users) == (200_000, pytest.approx(150_000, rel=0.05))


def test_percentiles_are_observed_values_within_rank_error(spark, folder):
    tokens_by_model = defaultdict(list)
    for message in (
        run_spec_query("fct_messages", folder).sort_by("total_tokens").to_pylist()
    ):
        if not message["is_error"]:
            tokens_by_model[message["model_id"]].append(message["total_tokens"])
    actual = sketches.approx_token_percentiles(spark, folder).collect()
    assert {r.model_id: r.messages for r in actual} == {
        m: len(tokens) for m, tokens in tokens_by_model.items()
    }
    for model_id, count, *estimates in actual:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = math.floor((quantile - 0.005) * count)
            max_rank = math.ceil((quantile + 0.005) * count)
            assert (
                estimate in tokens_by_model[model_id][max(min_rank - 1, 0) : max_rank]
            )


def test_heavy_hitters_include_frequent_and_exclude_rare_conversations(spark, folder):
    ids = pq.read_table(f"{folder}/raw_messages.parquet")["conversation_id"].drop_null()
    exact_counts = Counter(ids.to_pylist())
    total = len(ids)
    actual = {
        r[0]: r for r in sketches.approx_heavy_conversations(spark, folder).collect()
    }
    assert {
        key for key, count in exact_counts.items() if count > 0.001 * total
    } <= actual.keys()
    for key, estimated_rows, total_rows in actual.values():
        assert exact_counts[key] >= 0.0005 * total and total_rows == total
        assert abs(estimated_rows - exact_counts[key]) <= 0.0005 * total


def test_forecast_matches_least_squares_fit(spark, folder):
    tokens_by_model = defaultdict(Counter)
    for message in run_spec_query("dated_fact", folder).to_pylist():
        tokens_by_model[message["model_id"]][message["date_day"]] += message[
            "total_tokens"
        ]
    first_day = min(map(min, tokens_by_model.values()))
    last_day = max(map(max, tokens_by_model.values()))
    days = [
        first_day + timedelta(offset)
        for offset in range((last_day - first_day).days + 15)
    ]
    design_matrix = np.array(
        [[offset, *np.eye(7)[day.weekday()]] for offset, day in enumerate(days)]
    )
    expected = {}
    for model_id, daily_tokens in tokens_by_model.items():
        weights, *_ = np.linalg.lstsq(
            design_matrix[:-14], [daily_tokens[day] for day in days[:-14]]
        )
        predictions = np.maximum(design_matrix[-14:] @ weights, 1)
        expected |= {
            (model_id, day): value
            for day, value in zip(days[-14:], predictions, strict=True)
        }
    actual = {
        r[:2]: r.forecast_tokens for r in daily_token_forecast(spark, folder).collect()
    }
    assert actual == pytest.approx(expected, rel=1e-8)


@pytest.mark.parametrize(("history_days", "forecasts"), [(13, 0), (14, 14)])
def test_forecast_requires_two_weeks_of_history(spark, history_days, forecasts):
    rows = [
        (20260300 + day, datetime(2026, 3, day), "small", 10)
        for day in (1, history_days)
    ]
    schema = (
        "date_key int, created_at timestamp_ntz, model_id string, total_tokens bigint"
    )
    assert forecast_tokens(create_literal_df(spark, rows, schema)).count() == forecasts


def squared_distances_to_centroids(points, labels):
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def test_segmentation_converges_with_low_inertia_and_is_deterministic(spark, data_root):
    segments_df = user_segments(spark, str(data_root / "sf0.1"))
    users = segments_df.toArrow().to_pandas()
    points = np.column_stack(
        [np.log(users[["messages", "mean_tokens"]]), users.upload_share]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    labels = users.segment.to_numpy()
    distances = squared_distances_to_centroids(points, labels)
    assert set(labels) == {0, 1, 2, 3}
    assert (distances.argmin(axis=1) == labels).mean() >= 0.98

    best_inertia = math.inf
    rng = np.random.default_rng(0)
    for _ in range(20):
        trial_distances = ((points[:, None] - rng.choice(points, 4)) ** 2).sum(axis=2)
        for _ in range(40):
            trial_distances = squared_distances_to_centroids(
                points, trial_distances.argmin(axis=1)
            )
        best_inertia = min(best_inertia, trial_distances.min(axis=1).sum())
    assert distances[np.arange(len(points)), labels].sum() <= 1.1 * best_inertia
    assert_results_equal(
        segment_profiles(segments_df.drop("segment").repartition(5)), segments_df
    )


def test_every_known_user_has_profile_and_segment(spark, folder):
    fact = run_spec_query("fct_messages", folder).to_pandas()
    expected = (
        fact[fact.user_sk != UNKNOWN_USER_SK]
        .groupby("user_sk")
        .agg(
            {
                "message_id": "count",
                "total_tokens": "mean",
                "is_user_uploaded_file": "mean",
            }
        )
    )
    actual = (
        user_segments(spark, folder)
        .toArrow()
        .to_pandas()
        .set_index("user_sk")
        .sort_index()
    )
    assert set(actual.pop("segment")) == {0, 1, 2, 3}
    assert list(actual.index) == list(expected.index)
    assert actual.to_numpy() == pytest.approx(expected.to_numpy())


def test_identical_profiles_share_one_segment(spark):
    profiles_df = create_literal_df(
        spark, [(f"u{n}", 3, 0.1, 0.0) for n in range(7)], PROFILES_SCHEMA
    )
    assert collect_sorted_rows(
        segment_profiles(profiles_df).select("segment").distinct()
    ) == [(0,)]


@pytest.mark.parametrize(("scale", "allowed"), [("sf0.01", 1.1), ("sf0.1", 1.0)])
def test_held_out_brier_score_is_within_tolerance_of_error_flag_baseline(
    spark, data_root, scale, allowed
):
    data_dir = str(data_root / scale)
    fact = run_spec_query("fct_messages", data_dir).to_pandas()
    fact["negative"] = fact.message_rating.isin(["dislike", "1_star"]).astype(float)
    is_held_out = fact.created_at >= DEFAULT_TRAINING_END
    negative_rates = (
        fact[~is_held_out & fact.message_rating.notna()]
        .groupby("is_error")
        .negative.mean()
    )

    scores = negative_feedback_model(spark, data_dir).toArrow().to_pandas()
    assert sorted(scores.message_id) == sorted(fact[is_held_out].message_id)
    assert scores.score.between(0, 1).all()
    held_out = scores.dropna().merge(fact)
    assert (held_out.is_negative == held_out.negative).all()
    baseline_brier = (
        (held_out.is_error.map(negative_rates) - held_out.negative) ** 2
    ).mean()
    assert (
        (held_out.score - held_out.negative) ** 2
    ).mean() <= allowed * baseline_brier


def test_held_out_reviews_do_not_leak_into_scores(spark, inbox, awkward, awkward_dir):
    scored_df = negative_feedback_model(spark, awkward_dir)
    held_out_ids = {r.message_id for r in scored_df.collect()}
    reviews = [
        r for r in awkward["raw_message_reviews"] if r["message_id"] not in held_out_ids
    ]
    filtered_dir = write_raw_tables(inbox, awkward | {"raw_message_reviews": reviews})
    rescored_df = negative_feedback_model(spark, filtered_dir)
    scores = dict(scored_df.select("message_id", "score").collect())
    assert 0 < min(scores.values()) < max(scores.values()) < 1
    assert dict(rescored_df.select("message_id", "score").collect()) == pytest.approx(
        scores
    )


def test_scores_default_to_one_half_without_training_data(spark, sound_dir):
    scored_df = negative_feedback_model(spark, sound_dir)
    assert collect_sorted_rows(scored_df) == [("m1", False, 0.5), ("m2", None, 0.5)]


def test_subsequent_run_scores_with_persisted_model(spark, tmp_path, warehouse):
    rng = random.Random(5)
    error_fields = {"is_error": True, "model_answer_text": None}
    scoring_messages = [make_message("fine"), make_message("failed", **error_fields)]
    training_messages, reviews = [], []
    for n in range(200):
        overrides = error_fields if n % 2 else {}
        training_messages.append(
            make_message(f"m{n}", created_at=datetime(2026, 1, 1), **overrides)
        )
        rating = "dislike" if rng.random() < (0.9 if n % 2 else 0.1) else "like"
        reviews.append(
            make_row("raw_message_reviews", n, message_id=f"m{n}", rating=rating)
        )
    tables = {
        "raw_messages": training_messages + scoring_messages,
        "raw_message_reviews": reviews,
    }

    scored_df = negative_feedback_model(
        spark, write_raw_tables(tmp_path / "all", tables), warehouse.folder
    )
    scores = dict(scored_df.select("message_id", "score").collect())
    assert scores == pytest.approx({"fine": 0.1, "failed": 0.9}, abs=0.08)
    scoring_only_dir = write_raw_tables(
        tmp_path / "later", {"raw_messages": scoring_messages}
    )
    assert_results_equal(
        negative_feedback_model(spark, scoring_only_dir, warehouse.folder), scored_df
    )
