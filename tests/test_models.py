"""Tests that evaluate the models on held-out outcomes."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlake.functions.dates import instant
from ledgerlake.models import anomalies, clusters, duckdb_sql, forecasts, queries
from ledgerlake.sources.exports import EXPORTS, TRANSACTIONS, PerExport
from tests.comparison import assert_matches_sql, assert_rows_equal


def area_under_curve(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def squared_distances(points, centroids):
    return ((points[:, None] - centroids[None]) ** 2).sum(axis=2)


def compute_best_kmeans_cost(points, restarts=40):
    """Run standard k-means on all points and return the lowest cost across random restarts."""
    rng, costs = np.random.default_rng(5), []
    for _ in range(restarts):
        centroids = points[rng.choice(len(points), 5, replace=False)]
        for _ in range(40):
            labels = squared_distances(points, centroids).argmin(axis=1)
            centroids = np.array(
                [
                    points[labels == cluster_id].mean(axis=0)
                    for cluster_id in np.unique(labels)
                ]
            )
        costs.append(squared_distances(points, centroids).min(axis=1).sum())
    return min(costs)


@pytest.fixture(params=["medium_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_churn_scores_beat_constant_baseline_and_approach_recency_auc(spark, data_dir):
    scores = queries.churn_scores(spark, data_dir).toPandas()
    probability = scores.churn_probability
    churned = scores.churned
    assert probability.between(0, 1).all()
    assert (
        area_under_curve(probability, churned)
        >= area_under_curve(scores.recency_days, churned) - 0.04
    )
    assert ((probability - churned) ** 2).mean() < churned.var(ddof=0)


def test_churn_scores_do_not_leak_future_data(spark, medium_dir):
    cutoff, history_dfs = date(2022, 3, 1), []
    for export, extra_columns in zip(EXPORTS, (["amount"], [], [])):
        df = export.read(
            spark, medium_dir, "user_id", export.time_column, *extra_columns
        )
        history_dfs.append(
            df.where(F.col(export.time_column) < instant(cutoff)).repartition(3)
        )
    predictions_df = forecasts.predict_churn(PerExport(*history_dfs), cutoff)
    assert_rows_equal(
        predictions_df.drop("churned"),
        queries.churn_scores(spark, medium_dir).drop("churned"),
    )


def test_forecast_beats_previous_month_and_constant_baselines(spark, data_dir):
    log_gmv = np.log1p(queries.gmv_forecast(spark, data_dir).drop("user_id").toPandas())
    assert np.isfinite(log_gmv.forecast_gmv).all() and (log_gmv.forecast_gmv >= 0).all()
    baseline_mse = min(
        ((log_gmv.previous_gmv - log_gmv.actual_gmv) ** 2).mean(),
        log_gmv.actual_gmv.var(ddof=0),
    )
    assert (
        (log_gmv.forecast_gmv - log_gmv.actual_gmv) ** 2
    ).mean() <= 0.9 * baseline_mse


def test_forecast_does_not_leak_future_data(spark, medium_dir):
    month = date(2022, 4, 1)
    transactions_df = TRANSACTIONS.read(
        spark, medium_dir, "user_id", "timestamp", "amount"
    )
    history_df = transactions_df.where(F.col("timestamp") < instant(month))
    forecast_df = forecasts.forecast_gmv(history_df.repartition(3), month)
    assert_rows_equal(
        forecast_df.drop("actual_gmv"),
        queries.gmv_forecast(spark, medium_dir).drop("actual_gmv"),
    )


def test_observed_columns_match_reference_sql(spark, awkward_dir):
    churn_df = (
        queries.churn_scores(spark, awkward_dir).dropna().drop("churn_probability")
    )
    assert_matches_sql(churn_df, duckdb_sql.CHURN_OUTCOMES, awkward_dir)
    forecast_df = queries.gmv_forecast(spark, awkward_dir).dropna().drop("forecast_gmv")
    assert_matches_sql(forecast_df, duckdb_sql.MONTHLY_VALUES, awkward_dir)
    features_df = (
        queries.user_clusters(spark, awkward_dir)
        .where("cluster between 0 and 4")
        .drop("cluster")
    )
    assert_matches_sql(features_df, duckdb_sql.BEHAVIOUR_FEATURES, awkward_dir)
    signals_df = (
        queries.unusual_accounts(spark, awkward_dir)
        .where("score >= 0")
        .select("user_id", *anomalies.SIGNALS)
    )
    assert_matches_sql(signals_df, duckdb_sql.ACCOUNT_SIGNALS, awkward_dir)


def test_clustering_cost_is_close_to_reference_kmeans(spark, data_dir):
    users = queries.user_clusters(spark, data_dir).toPandas()
    features = users[list(clusters.FEATURES)].to_numpy()
    points = features / features.std(axis=0)
    labels = users.cluster.to_numpy()
    assert set(labels) == set(range(5))
    distances = squared_distances(
        points,
        np.array(
            [points[labels == cluster_id].mean(axis=0) for cluster_id in range(5)]
        ),
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert distances[
        np.arange(len(points)), labels
    ].sum() <= 1.05 * compute_best_kmeans_cost(points)


def test_kmeans_has_no_empty_clusters_with_extreme_outlier(spark):
    df = spark.range(200).selectExpr(
        "if(id = 0, 1e6, double(id)) as x", "0.1d as constant"
    )
    clustered_df = df.withColumn(
        "cluster", clusters.fit_k_means(df, ["x", "constant"], 5)
    )
    assert clustered_df.select("cluster").distinct().count() == 5
    assert_rows_equal(
        clustered_df,
        df.withColumn(
            "cluster", clusters.fit_k_means(df.repartition(7), ["x", "constant"], 5)
        ),
    )


def test_injected_anomalies_rank_highest(spark):
    def make_activity_df(
        user_expr,
        num_rows,
        interval_seconds,
        amount_expr="100 + id % 50",
        device_expr="string(id % 200)",
    ):
        return spark.range(num_rows).selectExpr(
            f"{user_expr} as user_id",
            f"timestamp_seconds(id * {interval_seconds}) as timestamp",
            "'credit' as transaction_type",
            f"{amount_expr} as amount",
            f"{device_expr} as device_id",
            "'Lahore' as city_geoip",
        )

    activity_df = (
        make_activity_df("string(id % 200)", 2000, 4000)
        .union(make_activity_df("'bot'", 60, 1, device_expr="'script'"))
        .union(
            make_activity_df(
                "'tester'", 10, 4000, amount_expr="99999999", device_expr="'desk'"
            )
        )
        .union(make_activity_df("'farm'", 10, 4000, device_expr="concat('phone', id)"))
    )
    ranked_df = anomalies.score_account_anomalies(
        PerExport(activity_df, activity_df.select("user_id").distinct(), activity_df)
    )
    assert sorted(row.position for row in ranked_df.collect()) == list(range(1, 204))
    top_anomalies_df = ranked_df.where("position <= 3").select("user_id", "main_reason")
    assert_rows_equal(
        top_anomalies_df,
        [("bot", "busiest_hour"), ("tester", "largest_amount"), ("farm", "devices")],
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.churn_scores,
        queries.gmv_forecast,
        queries.user_clusters,
        queries.unusual_accounts,
    ],
)
def test_models_handle_empty_input(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
