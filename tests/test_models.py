"""Tests for model quality on held-out data, model persistence and edge-case inputs."""

import numpy as np
import pytest

from tallystream.models import disputes, expected_amount, segments
from tallystream.queries import models
from tallystream.queries.features import FEATURES_AS_OF_SQL
from tallystream.queries.shared_sql import LOG_AMOUNT_SQL
from tallystream.queries.tables import get_table_path
from tallystream.schemas import REVIEWS_SCHEMA, TRANSACTIONS_SCHEMA
from tests.support import (
    assert_same_rows,
    timestamp_at,
    make_df,
    append_parquet_file,
    collect_rows,
    run_sql,
)

EDGE_CASE_AMOUNTS = [None, float("nan"), float("inf"), -5.0, 0.0, 1e300]


def area_under_roc(labels, scores):
    labels = np.array(labels)
    scores = np.array(scores)
    return np.mean(np.sign(scores[labels][:, None] - scores[~labels])) / 2 + 0.5


def scatter(clusters):
    return sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)


@pytest.mark.parametrize("tables", ["medium_tables", "awkward_tables"])
def test_segments_converge_and_outperform_equal_size_bins(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    users = sorted(
        collect_rows(models.spend_segments(spark, tables_dir)),
        key=lambda user: (user[1], user[0]),
    )
    category_shares_sql = ", ".join(
        f"count(*) FILTER (category_code = '{category}') / count(*)"
        for category in "ABCD"
    )
    profiles_sql = f"""SELECT user_id, ln(1 + avg(transaction_amount)), {category_shares_sql} FROM user_transactions
        WHERE user_id IS NOT NULL AND transaction_amount >= 0 GROUP BY user_id"""
    assert_same_rows(
        [user[:-1] for user in users], collect_rows(run_sql(tables_dir, profiles_sql))
    )

    points = np.array([user[1:-1] for user in users])
    labels = np.array([user[-1] for user in users])
    assert set(labels) == {0, 1, 2, 3}
    clusters = [points[labels == segment] for segment in range(4)]
    nearest_cluster = np.argmin(
        [((points - cluster.mean(axis=0)) ** 2).sum(axis=1) for cluster in clusters],
        axis=0,
    )
    assert np.mean(nearest_cluster == labels) >= 0.99
    assert scatter(clusters) <= scatter(np.array_split(points, 4))


@pytest.mark.parametrize("distinct", [0, 1, 3, 4])
def test_segment_count_matches_distinct_profile_count(spark, tmp_path, distinct):
    amounts = [0.1] * 40 * bool(distinct) + [0.2, 0.3, 90.0][: max(distinct - 1, 0)]
    source_dir = append_parquet_file(
        tmp_path / "in",
        [
            (user_id, amount, timestamp_at(0), "A")
            for user_id, amount in enumerate(amounts)
        ],
        TRANSACTIONS_SCHEMA,
    )
    result_df = segments.segment_users(spark, source_dir, f"{tmp_path}/out")
    assert {row[-1] for row in collect_rows(result_df)} == set(range(distinct))


def test_fit_centroids_logs_non_convergence(spark, caplog):
    profiles_df = spark.range(50).selectExpr(
        "id AS user_id",
        *(f"double(id * id) AS {name}" for name in segments.PROFILE_FEATURES),
    )
    segments.fit_centroids(profiles_df, max_steps=1)
    assert "not settled after 1 steps" in caplog.text


def test_saved_centroids_assign_segment_to_new_user(spark, tmp_path):
    segments.save_centroids(
        spark, [[1.0, 1.0, 0.0, 0.0, 0.0], [5.0, 0.0, 0.0, 1.0, 0.0]], str(tmp_path)
    )
    new_user_df = segments.build_spend_profiles(
        make_df(spark, [(7, 120.0, None, "C")], TRANSACTIONS_SCHEMA)
    )
    assert (
        segments.assign_segments(
            new_user_df, segments.load_centroids(spark, str(tmp_path))
        )
        .first()
        .segment
        == 1
    )


def test_dispute_model_holdout_auc_is_comparable_to_difference_baseline(
    spark, medium_tables
):
    scored_rows = sorted(collect_rows(models.dispute_model(spark, medium_tables)))
    as_of_features = sorted(collect_rows(run_sql(medium_tables, FEATURES_AS_OF_SQL)))
    assert_same_rows(
        [(row[0], row[3]) for row in scored_rows],
        [(row[0], row[4]) for row in as_of_features],
    )
    for (_, disputed, is_training, _, score), (_, _, timestamp, *_) in zip(
        scored_rows, as_of_features
    ):
        assert 0 <= score <= 1
        assert is_training == (
            disputed is not None
            and timestamp is not None
            and timestamp < models.TRAIN_BEFORE
        )
    holdout_rows = [
        (disputed, score, difference or 0)
        for (_, disputed, is_training, _, score), (*_, difference) in zip(
            scored_rows, as_of_features
        )
        if disputed is not None and not is_training
    ]
    labels, scores, differences = zip(*holdout_rows)
    assert area_under_roc(labels, scores) >= max(
        area_under_roc(labels, differences) - 0.02, 0.7
    )


def test_holdout_labels_affect_metrics_but_not_scores(spark, awkward_tables, tmp_path):
    train_rows = [(n, 1, float(n), timestamp_at(n), "A", n > 20) for n in range(40)]
    history_path = get_table_path(awkward_tables, "user_transactions")
    results = []
    for flip_labels in (False, True):
        holdout_rows = [
            (100 + n, 1, amount, timestamp_at(99), None, (n == 5) != flip_labels)
            for n, amount in enumerate(EDGE_CASE_AMOUNTS)
        ]
        reviews_dir = append_parquet_file(
            tmp_path / f"in-{flip_labels}", train_rows + holdout_rows, REVIEWS_SCHEMA
        )
        output_dir = f"{tmp_path}/out-{flip_labels}"
        scored_df = disputes.train_dispute_model(
            spark, reviews_dir, history_path, output_dir, train_before=timestamp_at(50)
        )
        scores = collect_rows(scored_df.select("review_id", "score"))
        assert all(0 <= score <= 1 for _, score in scores)
        results.append(
            (scores, spark.read.parquet(f"{output_dir}/quality").first().area_under_roc)
        )
    assert_same_rows(results[0][0], results[1][0])
    assert [auc for _, auc in results] == [1, 0]


@pytest.mark.parametrize(("training_rows", "rate"), [(0, 0.5), (3, 0.2)])
def test_dispute_scores_fall_back_to_smoothed_rate_without_both_classes(
    spark, tmp_path, training_rows, rate
):
    reviews_dir = append_parquet_file(
        tmp_path / "reviews",
        [(n, 1, 10.0 * n, timestamp_at(n), "A", n > 2) for n in range(5)],
        REVIEWS_SCHEMA,
    )
    history_dir = append_parquet_file(
        tmp_path / "history", [(1, 5.0, timestamp_at(0), "A")], TRANSACTIONS_SCHEMA
    )
    scored_df = disputes.train_dispute_model(
        spark,
        reviews_dir,
        history_dir,
        f"{tmp_path}/out",
        train_before=timestamp_at(training_rows),
    )
    assert collect_rows(scored_df.select("score").distinct()) == [(rate,)]


def test_expected_amount_model_outperforms_user_mean_baseline(spark, medium_tables):
    baseline_rmse_sql = f"""WITH known AS (SELECT user_id, {LOG_AMOUNT_SQL} AS y FROM user_transactions)
        SELECT sqrt(avg(({LOG_AMOUNT_SQL} - coalesce(usual, (SELECT avg(y) FROM known))) ** 2))
        FROM new_transactions LEFT JOIN (SELECT user_id, avg(y) AS usual FROM known GROUP BY 1) USING (user_id)"""
    result_df = models.expected_amount_model(spark, medium_tables)
    observed = run_sql(
        medium_tables, f"SELECT *, {LOG_AMOUNT_SQL} FROM new_transactions"
    )
    assert_same_rows(result_df.drop("predicted_log"), collect_rows(observed))
    rmse_df = result_df.selectExpr("sqrt(avg(pow(predicted_log - log_transaction, 2)))")
    assert collect_rows(rmse_df) < collect_rows(
        run_sql(medium_tables, baseline_rmse_sql)
    )


@pytest.mark.parametrize(
    "known", [[], [*EDGE_CASE_AMOUNTS, 5.0, 50.0]], ids=["no history", "odd history"]
)
def test_predictions_are_finite_and_independent_of_new_amounts(
    either_spark, tmp_path, known
):
    history_rows = [
        (user_id, amount, timestamp_at(0), "A")
        for user_id in (1, None)
        for amount in known
    ]
    new_rows = [
        (user_id, amount, None, category)
        for user_id in (1, 2, None)
        for category in ("A", "?", None)
        for amount in EDGE_CASE_AMOUNTS
    ]
    history_dir = append_parquet_file(
        tmp_path / "old", history_rows, TRANSACTIONS_SCHEMA
    )
    source_dir = append_parquet_file(tmp_path / "new", new_rows, TRANSACTIONS_SCHEMA)
    result_df = expected_amount.predict_amounts(
        either_spark, history_dir, source_dir, f"{tmp_path}/out"
    )
    predictions = collect_rows(
        result_df.select("user_id", "category_code", "predicted_log").distinct()
    )
    assert len(predictions) == 9 and np.isfinite([row[2] for row in predictions]).all()
    metrics_df = either_spark.read.parquet(f"{tmp_path}/out/quality")
    assert metrics_df.columns == ["scored_rows", "model_rmse", "baseline_rmse"]
