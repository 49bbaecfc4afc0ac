"""Tests for model declarations, typed views, the star schema and map tiles on synthetic data."""

import logging
import math

import pytest

from careroll.errors import MalformedFileError
from careroll.plans.ingest.loading import load_raw_tables
from careroll.plans.maps.tiles import build_tile_pyramid
from careroll.plans.warehouse.checks import model_declarations
from careroll.plans.warehouse.declarations import Declarations
from careroll.plans.warehouse.measures import publish_measures
from careroll.plans.warehouse.models import STAGING, build_from_registry
from careroll.plans.warehouse.star import FACT_TABLE, dashboard_star
from careroll.settings import CROSSWALK, MEASURES, RAW_TABLES, REGISTRY, SERVICES
from tests.support import (
    FEB,
    JAN,
    MAR,
    RUN_TIME,
    assert_rows,
    make_csv_file,
    downloads,
    facilities,
    registry,
    save_tables,
    fetch_sql_rows,
    table,
    collect_tuples,
)

DIMENSION_COLUMNS_BY_KEY = {
    "county_key": "county",
    "type_key": "facility_type",
    "status_key": "license_status",
}
CUSTOM_DECLARATIONS = """
[stg_facilities]
description = "It's ours"
columns.absent = { checks = ["not_null"] }
columns.city = { description = 'A \\ "town"', checks = ["not_null", "unique"] }
"""


def test_custom_declarations_file_sets_comments_and_checks(
    spark, workspace, tmp_path, caplog
):
    (tmp_path / "own.toml").write_text(CUSTOM_DECLARATIONS)
    registry_df = registry(
        spark, *[{"facid": "1", "city": city} for city in ("", "", "", None, None)]
    )
    source = build_from_registry(registry_df, [])
    with caplog.at_level(logging.INFO, "careroll"):
        actual_df = model_declarations(
            spark, "unused", workspace, f"{tmp_path}/own.toml", source
        )
    declared_columns = [
        row for row in collect_tuples(actual_df) if row[2:] != (None, None, None)
    ]
    assert (actual_df.count(), declared_columns) == (
        19,
        [(STAGING.name, "city", 'A \\ "town"', 2, 1)],
    )
    view = spark.catalog.getTable(workspace.warehouse.full_name(STAGING.name))
    assert view.description == "It's ours"
    assert "0 of 3 checks passed: failure" in caplog.text


@pytest.mark.parametrize(
    "text", ["not toml", "m = 1", "m.colums.a = {}", 'm.columns.a.checks = ["uniqe"]']
)
def test_rejects_invalid_declarations(text):
    with pytest.raises(MalformedFileError):
        Declarations.parse(text)


def test_typed_views_cast_numbers_and_handle_schema_change_on_reload(spark, workspace):
    warehouse = workspace.warehouse
    raw_table = RAW_TABLES[CROSSWALK]
    records = [
        "007, -1 ,1e2",
        f"008,{'1' * 19},1e999",
        '009,"1,200",.5',
        "010,+3,NA",
        ",2.0,12d",
    ]
    first_file = make_csv_file(
        "across_time_20240101.csv", "FACID,Bed Count Total,Occupancy.Rate", *records
    )
    load_raw_tables(downloads(spark, first_file), warehouse, RUN_TIME)
    assert_rows(
        publish_measures(warehouse, {raw_table: MEASURES[raw_table]}),
        [
            (raw_table, "bed_count_total", "bigint", 2, 0, 3, -1.0, 3.0, 1.0),
            (raw_table, "occupancy.rate", "double", 2, 1, 2, 0.5, 100.0, 50.25),
        ],
    )
    assert ("007", RUN_TIME, -1, 100.0) in collect_tuples(
        warehouse.read(f"{raw_table}_typed")
    )
    second_file = make_csv_file(
        "across_time_20240201.csv", "Bed Count Total,NEW", "5,x"
    )
    load_raw_tables(downloads(spark, second_file), warehouse, RUN_TIME)
    assert collect_tuples(warehouse.read(f"{raw_table}_typed")) == [
        ("x", RUN_TIME, 5, None)
    ]


def test_fact_table_counts_services_as_of_snapshot_and_has_stable_keys(
    spark, workspace, tmp_path
):
    service_entries = [
        (FEB, " lab"),
        (FEB, "LAB"),
        (FEB, "X-RAY"),
        (FEB, " "),
        (FEB, None),
    ]
    services = [
        {"facid": "1", "snapshot_date": snapshot_date, "type_of_service": service_type}
        for snapshot_date, service_type in service_entries
    ]
    rows = [
        {"facid": "1", "snapshot_date": snapshot_date, "county_name": "N"}
        for snapshot_date in (JAN, FEB, MAR)
    ]
    rows.append({"facid": "2", "snapshot_date": MAR, "county_name": "A"})

    def publish(name, registry_rows):
        tables = {
            REGISTRY: registry(spark, *registry_rows),
            SERVICES: table(spark, SERVICES, services),
        }
        return dashboard_star(spark, save_tables(tmp_path / name, tables), workspace)

    before_rows = collect_tuples(publish("before", rows[:2]))
    after_df = publish("after", rows)
    assert set(before_rows) < set(collect_tuples(after_df))
    expected = [
        (JAN, "1", "n", None),
        (FEB, "1", "n", 2),
        (MAR, "1", "n", 2),
        (MAR, "2", "a", 0),
    ]
    assert_rows(
        after_df.select("snapshot_date", "facility_id", "county", "service_count"),
        expected,
    )
    assert not set(workspace.warehouse.columns(FACT_TABLE)) & set(
        DIMENSION_COLUMNS_BY_KEY.values()
    )


def test_star_schema_has_all_listings_and_one_key_per_dimension_value(spark, data_dir):
    star_df = dashboard_star(spark, data_dir)
    reference_sql = """
        SELECT l.snapshot_date, facility_id, county, facility_type, license_status,
            try_cast(capacity AS FLOAT),
            CASE WHEN d.snapshot_date IS NOT NULL THEN (
                SELECT count(DISTINCT nullif(upper(trim(type_of_service, ' ')), ''))
                FROM facility_services s
                WHERE s.facid = l.facid AND s.snapshot_date = d.snapshot_date
            ) END
        FROM listings l ASOF LEFT JOIN (SELECT DISTINCT snapshot_date FROM facility_services) d
        ON l.snapshot_date >= d.snapshot_date"""
    assert_rows(
        star_df.drop(*DIMENSION_COLUMNS_BY_KEY), fetch_sql_rows(data_dir, reference_sql)
    )
    for key_col, value_col in DIMENSION_COLUMNS_BY_KEY.items():
        keys, values = zip(*star_df.select(key_col, value_col).distinct().collect())
        assert None not in keys and len(set(keys)) == len(set(values)) == len(keys)


def test_tile_pyramid_handles_boundary_and_invalid_coordinates(spark, caplog):
    points = [
        (0, 0),
        (180, -85.05),
        (-180, 85.05),
        (-90, 40),
        (0, 86),
        (None, 0),
        (math.nan, 0),
    ]
    rows = [
        {"facid": str(n), "longitude": x, "latitude": y}
        for n, (x, y) in enumerate(points)
    ]
    rows[0]["licensed_certified"] = "Licensed"
    with caplog.at_level(logging.INFO, "careroll"):
        tiles_df = build_tile_pyramid(facilities(spark, *rows), max_zoom=1)
    assert "3 facilities have no usable point" in caplog.text
    expected = [(1, 0, 0, 2, 0, -135.0, 62.525), (1, 1, 1, 2, 1, 90.0, -42.525)]
    assert_rows(tiles_df, [(0, 0, 0, 4, 1, -22.5, 10.0), *expected])
