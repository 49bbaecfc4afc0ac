"""Tests for query plan scalability, which results on small datasets do not reveal."""

import re

import pytest
from pyspark.sql import functions as F

from careroll.catalog import find_queries
from careroll.inputs import read_registry
from careroll.operators import skew
from careroll.operators.features import classify
from careroll.operators.profiling import profile_nulls
from careroll.operators.ranking import add_running_totals
from careroll.operators.skew import ROWS_PER_PARTITION_KEY, HotKeys
from careroll.plans.quality.profiles import measure_drift
from careroll.plans.transform.cleaning import compliance_summary
from careroll.settings import REGISTRY
from careroll.sources.downloads import Downloads
from careroll.sources.scratch import materialize
from careroll.sources.tables import repartition_for_parallelism
from tests.support import (
    FEB,
    JAN,
    assert_matches_sql,
    assert_rows,
    registry,
    collect_tuples,
)


@pytest.fixture
def plan_of(capsys, set_conf):
    set_conf("spark.sql.maxMetadataStringLength", "1000")

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def test_summary_pushes_down_date_filter_and_prunes_columns(spark, sample_dir, plan_of):
    plan = plan_of(compliance_summary(spark, sample_dir))
    assert "EqualTo(snapshot_date," in plan
    scanned_columns = re.findall(r"(\w+):", plan.partition("ReadSchema: ")[2])
    expected_columns = (
        "src_row snapshot_date facid fac_type_code county_name licensed_certified"
    )
    assert scanned_columns == expected_columns.split()


@pytest.mark.parametrize(
    "name",
    [
        "compliance_summary",
        "registry_as_of",
        "facility_point_in_area",
        "service_availability",
    ],
)
def test_deduplicates_ids_before_shuffle(spark, sample_dir, plan_of, name):
    plan = plan_of(find_queries()[name](spark, sample_dir))
    assert re.search(
        r"Exchange hashpartitioning\(facid.*\n.*WindowGroupLimit.*Partial", plan
    )
    assert not re.search("Python|CartesianProduct|NestedLoop", plan)


@pytest.mark.parametrize("name", ["snapshot_diff", "county_churn", "cohort_retention"])
def test_history_is_shuffled_and_sorted_once(spark, sample_dir, plan_of, name):
    plan = plan_of(find_queries()[name](spark, sample_dir))
    assert plan.count("Exchange hashpartitioning(faci") == plan.count("Sort [faci") == 1


@pytest.mark.parametrize(
    "name",
    [
        "snapshot_diff",
        "duplicate_conflicts",
        "county_repair",
        "id_lineage",
        "operator_networks",
        "stream_service_join",
    ],
)
def test_hot_key_handling_preserves_results(spark, odd_dir, set_conf, name):
    set_conf(ROWS_PER_PARTITION_KEY, "4")
    assert_matches_sql(spark, find_queries()[name], odd_dir)


def test_null_profile_uses_single_scan(spark, sample_dir, plan_of):
    assert (
        plan_of(profile_nulls(read_registry(spark, sample_dir))).count("FileScan") == 1
    )


def test_drift_reads_one_profiled_column_per_scan(spark, plan_of):
    rows = [(JAN, "1", "OAK"), (JAN, "2", "OAK"), (FEB, "1", None), (FEB, "3", None)]
    records = [dict(zip(("snapshot_date", "facid", "city"), row)) for row in rows]
    materialized_df = materialize(registry(spark, *records))
    drift_df = measure_drift(materialized_df, ["facid", "city"])
    scans = [
        re.findall(r"(\w+):", schema)
        for schema in re.findall("ReadSchema: (.*)", plan_of(drift_df))
    ]
    assert scans == [["snapshot_date", "facid"], ["snapshot_date", "city"]]
    assert_rows(
        drift_df, [(FEB, "facid", JAN, 0, 0, 1, 0.5), (FEB, "city", JAN, 100, 0, 0, 1)]
    )
    assert measure_drift(materialized_df, []).isEmpty()


def test_read_splits_records_once_and_folds_constants(spark, sample_dir, plan_of):
    downloads = Downloads.from_tables(spark, sample_dir)
    df = downloads.read(downloads.newest(REGISTRY), ["facid", "zip"]).filter(
        "facid > zip"
    )
    plan = plan_of(df)
    assert plan.count("split(") == 1 and "EqualTo(file_id," in plan


def test_repartitions_only_when_cores_would_be_idle(spark, plan_of):
    cores = spark.sparkContext.defaultParallelism
    for num_partitions, is_shuffled in (
        (1, False),
        (cores, cores > 1),
        (cores + 1, False),
    ):
        plan = plan_of(
            repartition_for_parallelism(
                spark.range(1000, numPartitions=num_partitions), "id"
            )
        )
        assert ("Exchange" in plan) == is_shuffled


def test_classify_does_not_shuffle_rows_per_label(spark, plan_of, monkeypatch):
    df = spark.range(2000).selectExpr("id", "array('CARE', string(id % 40)) AS tokens")
    training_df = df.withColumn("label", F.col("id") % 40)
    assert not re.search(
        r"Exchange hashpartitioning\(.*label", plan_of(classify(training_df, df))
    )
    monkeypatch.setattr(skew, "GROUPS_PER_TASK", 1000)
    assert re.search(
        r"Exchange hashpartitioning\(id#\w+, 80\)", plan_of(classify(training_df, df))
    )


@pytest.fixture
def skewed(spark):
    return spark.range(30_000).selectExpr(
        "id", "if(id % 3 = 0, 0, nullif(id % 500, 7)) AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    right_df = spark.range(600).selectExpr("id % 400 AS key", "id AS value")
    salted_df = HotKeys.of(skewed, ["key"], lane_rows=1000).join(
        skewed, right_df, ["key"], how
    )
    assert_rows(salted_df, collect_tuples(skewed.join(right_df, ["key"], how)))


def test_salted_join_distributes_hot_key_across_partitions(spark, skewed, set_conf):
    set_conf("spark.sql.adaptive.enabled", "false")
    hot_keys = HotKeys.of(skewed, ["key"], lane_rows=200)
    joined_df = hot_keys.join(
        skewed, skewed.groupBy("key").count(), ["key"], strategy="merge"
    )
    partition_counts = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count_if(F.col("key") == 0))
        .collect()
    )
    assert len(hot_keys.lanes) == 1
    assert max(hot_row_count for _, hot_row_count in partition_counts) < 10_000 / 3


def test_running_totals_match_single_window(skewed):
    block = F.floor(F.col("id") / 700)
    weights = {"ids": F.col("id")}
    totals_df = add_running_totals(skewed, ["key"], block, ["id"], weights)
    expected_df = skewed.selectExpr(
        "*",
        "sum(id) OVER (PARTITION BY key ORDER BY id)",
        "sum(id) OVER (PARTITION BY key)",
    )
    assert_rows(totals_df, collect_tuples(expected_df))
