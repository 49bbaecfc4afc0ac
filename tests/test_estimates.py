"""Tests that compare sketch and sample estimates against exact counts."""

import math
from collections import Counter, defaultdict

import pytest

from careroll.operators import sampling
from careroll.plans.quality.reconciliation import audit_sample
from careroll.plans.quality.sketches import (
    FREE_TEXT_COLUMNS,
    approx_capacity_quantiles,
    approx_distinct_profile,
    approx_frequent_values,
)
from careroll.settings import REGISTRY_COLUMNS
from tests.support import assert_rows, fetch_sql_rows, collect_tuples


@pytest.fixture(params=["large_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def compute_exact_counts(data_dir, columns):
    counts = defaultdict(Counter)
    statement = f"SELECT snapshot_date, {', '.join(columns)} FROM facility_locations"
    for snapshot_date, *values in fetch_sql_rows(data_dir, statement):
        for column, value in zip(columns, values):
            counts[snapshot_date, column].update([] if value is None else [value])
    return counts


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    counts = compute_exact_counts(data_dir, REGISTRY_COLUMNS)
    seen = defaultdict(set)
    rows = sorted(collect_tuples(approx_distinct_profile(spark, data_dir)))
    assert [row[:2] for row in rows] == sorted(counts)
    for snapshot_date, column, value_count, estimate, cumulative_estimate in rows:
        seen[column].update(counts[snapshot_date, column])
        assert value_count == counts[snapshot_date, column].total()
        assert estimate == pytest.approx(len(counts[snapshot_date, column]), rel=0.03)
        assert cumulative_estimate == pytest.approx(len(seen[column]), rel=0.03)


def test_approx_frequent_values_are_within_tolerance(spark, data_dir):
    actual = defaultdict(dict)
    for snapshot_date, column, value, *measures in approx_frequent_values(
        spark, data_dir
    ).collect():
        actual[snapshot_date, column][value] = measures
    for key, counts in compute_exact_counts(data_dir, FREE_TEXT_COLUMNS).items():
        total = counts.total()
        assert {value for value in counts if counts[value] >= 0.003 * total} <= actual[
            key
        ].keys()
        for value, measures in actual[key].items():
            assert counts[value] >= 0.002 * total
            assert measures == [total, pytest.approx(counts[value], abs=0.001 * total)]


def test_approx_capacity_quantiles_are_within_rank_tolerance(spark, data_dir):
    groups = fetch_sql_rows(
        data_dir,
        "SELECT snapshot_date, facility_type, list(beds ORDER BY beds) FROM listings "
        "WHERE beds IS NOT NULL GROUP BY ALL",
    )
    actual = {
        row[:2]: row[2:] for row in approx_capacity_quantiles(spark, data_dir).collect()
    }
    assert len(actual) == len(groups)
    for snapshot_date, facility_type, beds in groups:
        count, *estimates = actual[snapshot_date, facility_type]
        assert count == len(beds)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = math.floor((quantile - 0.005) * count)
            max_rank = math.ceil((quantile + 0.005) * count)
            assert estimate in beds[max(min_rank - 1, 0) : max_rank]


def test_audit_sample_has_exact_stratum_sizes_and_unbiased_weights(spark, data_dir):
    population = fetch_sql_rows(
        data_dir,
        "SELECT facility_id, county, facility_name, license_status FROM facilities",
    )
    sample = audit_sample(spark, data_dir).collect()
    stratum_sizes, sample_sizes = (
        Counter(row[1] for row in rows) for rows in (population, sample)
    )
    assert len({row[:4] for row in sample} & set(population)) == len(sample)
    assert sample_sizes == {
        county: math.ceil(size / 20) for county, size in stratum_sizes.items()
    }
    for row in sample:
        assert row[4:] == (
            stratum_sizes[row.county],
            stratum_sizes[row.county] / sample_sizes[row.county],
        )
    estimated_licensed = sum(
        row.weight for row in sample if row.license_status == "LICENSED"
    )
    exact_licensed = sum(row[3] == "LICENSED" for row in population)
    assert abs(estimated_licensed - exact_licensed) / len(
        population
    ) <= 2.5 / math.sqrt(len(sample))


@pytest.mark.parametrize(("seed", "partitions"), [(1, 1), (1, 7), (2, 7)])
def test_stratified_sample_selects_lowest_hashes_regardless_of_partitioning(
    spark, monkeypatch, seed, partitions
):
    monkeypatch.setattr(sampling, "BLOCK_ROWS", 100 // partitions)
    df = spark.range(2000).selectExpr("id", "nullif(least(id % 9, 2), 0) AS stratum")
    expected_df = spark.sql(
        "SELECT id FROM (SELECT id, count(*) OVER (PARTITION BY stratum) AS size, row_number() "
        "OVER (PARTITION BY stratum ORDER BY xxhash64({seed}, id)) AS place FROM {rows}) "
        "WHERE place <= ceil(size / 10)",
        rows=df,
        seed=seed,
    )
    sample_df = sampling.stratified_sample(
        df.repartition(partitions), "stratum", "id", 10, seed
    )
    assert_rows(sample_df.select("id"), collect_tuples(expected_df))
