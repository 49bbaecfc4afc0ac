"""Tests for the tables and files that catalog queries write to a workspace as side effects."""

import pytest

from careroll.catalog import find_queries
from careroll.plans.ingest.inventory import csv_reject_records
from careroll.plans.maps.boundaries import boundary_scan
from careroll.plans.maps.layers import area_coverage, city_map_layer
from tests.support import assert_rows, fetch_sql_rows, collect_tuples


@pytest.mark.parametrize(
    "name",
    [
        "csv_export",
        "model_build",
        "area_map_layer",
        "registry_upsert",
        "stored_mart",
        "county_rows_view",
        "licensing_trend",
        "map_tile_pyramid",
        "dashboard_star",
        "incremental_snapshots",
        "stream_quality_monitor",
    ],
)
def test_query_is_idempotent_in_same_workspace(spark, odd_dir, workspace, name):
    query = find_queries()[name]
    first_run_rows = collect_tuples(query(spark, odd_dir, workspace=workspace))
    assert_rows(query(spark, odd_dir, workspace=workspace), first_run_rows)


def test_repeated_calls_do_not_create_extra_databases(spark, odd_dir):
    first_run_df = find_queries()["access_mart"](spark, odd_dir)
    databases = spark.catalog.listDatabases()
    assert_rows(
        find_queries()["access_mart"](spark, odd_dir), collect_tuples(first_run_df)
    )
    assert spark.catalog.listDatabases() == databases


def test_quarantine_preserves_raw_text_of_rejected_records(spark, odd_dir, workspace):
    rejected = csv_reject_records(spark, odd_dir, workspace).collect()
    text_by_id = dict(
        fetch_sql_rows(odd_dir, "SELECT record_id, record_text FROM snapshot_records")
    )
    quarantine_df = workspace.warehouse.read("quarantine").select(
        "record_id", "record_text"
    )
    assert {row.reason for row in rejected} == {
        "no_header",
        "bad_quoting",
        "too_few",
        "too_many",
    }
    assert_rows(
        quarantine_df, [(row.record_id, text_by_id[row.record_id]) for row in rejected]
    )


def test_valid_lines_are_written_to_boundary_table(spark, odd_dir, workspace):
    valid_df = boundary_scan(spark, odd_dir, workspace).filter("status = 'ok'")
    boundaries_df = workspace.warehouse.read("boundaries")
    assert_rows(
        boundaries_df.selectExpr(
            "boundary_id", "statefp", "area_name", "size(flatten(rings))"
        ),
        collect_tuples(
            valid_df.select("line_id", "statefp", "area_name", "vertex_count")
        ),
    )


def test_unmatched_county_counts_sum_to_unmapped_facilities(spark, odd_dir, workspace):
    coverage = area_coverage(spark, odd_dir, workspace).first()
    unmatched_counts = dict(
        spark.read.parquet(workspace.path("reports", "unmatched_counties")).collect()
    )
    assert unmatched_counts == {"far": coverage.unmapped_facilities}


def test_stored_city_layer_includes_geometry(spark, odd_dir, workspace):
    layer_df = city_map_layer(spark, odd_dir, workspace)
    stored_df = spark.read.parquet(workspace.path("reports", "city_layer"))
    assert_rows(
        stored_df.filter("size(rings) > 0").drop("rings"), collect_tuples(layer_df)
    )
