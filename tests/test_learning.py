"""Tests for the ML models on held-out data and degenerate inputs."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from careroll.inputs import read_facilities, read_history
from careroll.operators import clustering, features
from careroll.operators.clustering import cluster_weighted
from careroll.operators.timeline import Calendar
from careroll.plans.learning.delisting import predict_delistings
from careroll.plans.learning.imputation import predict_capacities, predict_types
from careroll.plans.learning.segments import county_segments, segment_counties
from careroll.sources.tables import create_local_dataframe
from tests.support import assert_rows, facilities, fetch_sql_rows, collect_tuples


def split_by_fold(predictions):
    rows = predictions.rows.collect()
    assert all(row[-1] is not None for row in rows)
    return ([row[2:] for row in rows if row.fold == fold] for fold in ("train", "test"))


def test_type_model_beats_majority_class_baseline(spark, sample_dir):
    predictions = predict_types(read_facilities(spark, sample_dir))
    train, test = split_by_fold(predictions)
    [(majority_class, _)] = Counter(actual for actual, _ in train).most_common(1)
    accuracy = np.mean([actual == predicted for actual, predicted in test])
    assert predictions.test_score == pytest.approx(accuracy)
    assert accuracy >= np.mean([actual == majority_class for actual, _ in test]) + 0.25


def test_capacity_model_beats_median_baseline(spark, sample_dir):
    predictions = predict_capacities(read_facilities(spark, sample_dir))
    train, test = map(np.log1p, split_by_fold(predictions))
    log_mae = np.abs(test[:, 0] - test[:, 1]).mean()
    assert predictions.test_score == pytest.approx(log_mae)
    assert log_mae <= np.abs(test[:, 0] - np.median(train[:, 0])).mean() / 2


@pytest.mark.parametrize(
    ("predict", "label"),
    [(predict_types, "facility_type"), (predict_capacities, "capacity")],
)
def test_held_out_labels_do_not_leak_into_predictions(spark, odd_dir, predict, label):
    original_df = read_facilities(spark, odd_dir)
    is_held_out = F.col("facility_id").rlike("[05]$")
    altered_df = original_df.withColumn(
        label, F.when(is_held_out, "999").otherwise(F.col(label))
    )
    before, after = (
        {row[0]: row[-1] for row in predict(df).rows.collect()}
        for df in (original_df, altered_df)
    )
    assert before == after and None not in before.values()


@pytest.mark.parametrize(
    ("predict", "only_value"), [(predict_types, "SNF"), (predict_capacities, 8)]
)
def test_predictions_with_zero_or_one_training_row(spark, predict, only_value):
    rows = [{"facid": "5", "fac_type_code": "HHA", "capacity": "1"}, {"facid": "2"}]
    assert {row[-1] for row in predict(facilities(spark, *rows)).rows.collect()} == {
        None
    }
    rows.append({"facid": "1", "fac_type_code": "snf", "capacity": "8"})
    assert {row[-1] for row in predict(facilities(spark, *rows)).rows.collect()} == {
        only_value
    }


def test_delisting_risk_meets_auc_threshold_and_is_calibrated(spark, large_dir):
    predictions = predict_delistings(*read_history(spark, large_dir))
    scored_pdf = predictions.rows.toPandas()
    n_positive = scored_pdf.delisted.sum()
    n_negative = (~scored_pdf.delisted).sum()
    u_statistic = (
        scored_pdf.risk.rank()[scored_pdf.delisted].sum()
        - n_positive * (n_positive + 1) / 2
    )
    assert predictions.test_score == pytest.approx(
        u_statistic / (n_positive * n_negative)
    )
    assert predictions.test_score >= 0.7
    assert 0.5 <= scored_pdf.risk.mean() / scored_pdf.delisted.mean() <= 2


def test_latest_snapshot_provides_labels_without_leaking_into_risk(spark, odd_dir):
    listings_df, calendar = read_history(spark, odd_dir)
    scored_df = predict_delistings(listings_df, calendar).rows
    labels_sql = "SELECT facility_id, later IS NULL FROM steps NATURAL JOIN calendar"
    expected = fetch_sql_rows(
        odd_dir, f"{labels_sql} WHERE earlier IS NOT NULL AND next_date IS NULL"
    )
    assert_rows(scored_df.drop("risk"), expected)
    without_latest = predict_delistings(
        listings_df.where(F.col("snapshot_date") < calendar.newest), calendar
    )
    assert_rows(
        without_latest.rows.drop("delisted"), collect_tuples(scored_df.drop("delisted"))
    )
    assert predict_delistings(listings_df, Calendar(calendar.dates[:2])).rows.isEmpty()


def test_segments_converge_and_explain_type_share_variance(spark, data_dir):
    rows = county_segments(spark, data_dir).collect()
    query = "SELECT county, facility_type FROM facilities WHERE county || facility_type IS NOT NULL"
    county_type_counts = Counter(fetch_sql_rows(data_dir, query))
    type_codes = {code for _, code in county_type_counts}
    counts = np.array(
        [[county_type_counts[row.county, code] for code in type_codes] for row in rows]
    )
    _, totals, segments, distances = map(np.array, zip(*rows))
    assert (
        list(totals) == list(counts.sum(axis=1))
        and totals.sum() == county_type_counts.total()
    )
    assert set(segments) == set(range(5))

    def distances_to_centroid(member_mask):
        centroid = counts[member_mask].sum(axis=0) / totals[member_mask].sum()
        return np.linalg.norm(counts / totals[:, None] - centroid, axis=1)

    distance_matrix = np.array(
        [distances_to_centroid(segments == segment) for segment in range(5)]
    )
    assert distances == pytest.approx(
        distance_matrix[segments, range(len(rows))], abs=1e-6
    )
    assert distances == pytest.approx(distance_matrix.min(axis=0), abs=1e-6)
    assert totals @ distances**2 <= 0.75 * (
        totals @ distances_to_centroid(segments >= 0) ** 2
    )


def test_identical_profiles_share_a_segment(spark):
    county_types = ["aX", "bX", "bX", "cX", "cY"]
    rows = [
        {"facid": str(index), "county_name": county, "fac_type_code": type_code}
        for index, (county, type_code) in enumerate(county_types)
    ]
    assignments = segment_counties(facilities(spark, *rows)).orderBy("county").collect()
    assert [row.segment for row in assignments] in ([0, 0, 1], [1, 1, 0])
    assert all(math.isclose(row.distance, 0, abs_tol=1e-9) for row in assignments)


def test_type_model_handles_high_cardinality_labels(spark):
    rows = [
        {
            "facid": f"{type_id}-{digit}",
            "facname": f"WORD{type_id} CARE",
            "fac_type_code": f"T{type_id}",
        }
        for type_id in range(300)
        for digit in (0, 1)
    ]
    assert predict_types(facilities(spark, *rows)).test_score == 1


@pytest.mark.parametrize("broadcast_rows", [0, 50, 10_000])
def test_classify_matches_naive_bayes_at_any_broadcast_limit(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(features, "MAX_BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(0)
    words = [f"W{n}" for n in range(150)]
    rows = [
        (n, rng.choice("AABCDE"), rng.sample(words, rng.randint(1, 5)))
        for n in range(300)
    ]
    train_rows = rows[:100]
    unlabelled_rows = [(300, None, []), (301, None, ["UNSEEN"])]
    class_counts = Counter(label for _, label, _ in train_rows)
    class_token_totals = Counter(
        label for _, label, tokens in train_rows for _ in tokens
    )
    token_counts = Counter(
        (label, token) for _, label, tokens in train_rows for token in tokens
    )
    vocabulary = {token for _, token in token_counts}

    def predict(tokens):
        def score(label):
            total = class_token_totals[label] + 0.1 * len(vocabulary)
            likelihoods = [
                (token_counts[label, token] + 0.1) / total for token in tokens
            ]
            return round(math.log(class_counts[label] * math.prod(likelihoods)), 9)

        candidates = sorted({label for label, token in token_counts if token in tokens})
        return max(
            candidates,
            key=score,
            default=max(sorted(class_counts), key=class_counts.get),
        )

    df = create_local_dataframe(
        spark, rows + unlabelled_rows, "id int, label string, tokens array<string>"
    )
    expected = [
        (n, label, predict(tokens)) for n, label, tokens in rows + unlabelled_rows
    ]
    predictions_df = features.classify(
        df.where("id < 100"), df.withColumnRenamed("label", "actual")
    )
    assert_rows(predictions_df, expected)


def test_capacity_model_uses_high_cardinality_county_feature(spark):
    rows = [
        {
            "facid": f"{county}-{n}",
            "county_name": f"C{county}",
            "capacity": str(county % 2 * 99),
        }
        for county in range(700)
        for n in range(20)
    ]
    predictions = predict_capacities(facilities(spark, *rows)).rows.collect()
    is_correct = [
        (row.predicted_capacity > 9) == (row.actual_capacity > 9) for row in predictions
    ]
    assert np.mean(is_correct) > 0.99


def test_segments_separate_profiles_differing_only_in_rare_types(spark):
    common_types = [
        (county, f"A{type_id}") for county in range(7) for type_id in range(511)
    ]
    county_types = common_types + [(county, f"Z{county}") for county in range(7)]
    rows = [
        {"facid": str(index), "county_name": str(county), "fac_type_code": type_code}
        for index, (county, type_code) in enumerate(county_types)
    ]
    assignments = segment_counties(facilities(spark, *rows)).collect()
    assert {row.segment for row in assignments} == set(range(5))


def test_distant_low_weight_points_can_seed_a_cluster(spark):
    high_weight = [(n, 0, n / 1000, 10) for n in range(200)]
    low_weight = [(n, 0, 100.0 + n / 1000, 1) for n in range(200, 210)]
    points_df = create_local_dataframe(
        spark, high_weight + low_weight, "point int, axis int, value double, weight int"
    )
    clusters_df = (
        cluster_weighted(points_df, 2)
        .groupBy("cluster")
        .agg(F.min("point"), F.max("point"))
    )
    assert_rows(clusters_df.drop("cluster"), [(0, 199), (200, 209)])


def test_reassignment_does_not_produce_empty_clusters(spark, monkeypatch):
    initial_rows = [
        (1, point, 1, cluster) for point, cluster in ((0, 0), (1, 1), (9, 1), (10, 2))
    ]
    initial_df = create_local_dataframe(
        spark, initial_rows, "trial int, point int, weight int, cluster int"
    )
    monkeypatch.setattr(clustering, "_first_members", lambda *_: initial_df)
    points_df = initial_df.selectExpr(
        "point", "weight", "0 AS axis", "double(point) AS value"
    )
    assignments_df = cluster_weighted(points_df, 3).orderBy("point")
    assert [row.cluster for row in assignments_df.collect()] == [0, 1, 2, 2]
