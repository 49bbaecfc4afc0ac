"""Test cleaning, warehouse models and the county map against hand-calculated results for ten rows."""

import logging

import pytest
from pyspark.sql import functions as F

from careroll.errors import MissingColumnsError, MissingInputError
from careroll.operators.areas import get_state_areas
from careroll.operators.checks import Check, run_checks
from careroll.operators.facilities import get_current_facilities
from careroll.plans.ingest.loading import add_loaded_at
from careroll.plans.maps.layers import build_county_map
from careroll.plans.transform.cleaning import (
    clean_registry,
    clean_snapshot,
    compliance_summary,
)
from careroll.plans.transform.extracts import (
    SUMMARY_EXTRACT,
    publish_summary,
    run_transform,
)
from careroll.plans.warehouse.checks import REGISTRY_CHECKS
from careroll.plans.warehouse.models import (
    MART,
    STAGING,
    build_from_registry,
    build_models,
)
from careroll.settings import RAW_TABLES, REGISTRY
from tests.support import (
    REGISTRY_HEADER,
    RUN_TIME,
    assert_rows,
    boundaries,
    make_csv_file,
    downloads,
    local,
    registry,
    make_registry_record,
    save_tables,
    square,
    collect_tuples,
)

COLUMN_NAMES = (
    "facid",
    "facname",
    "fac_type_code",
    "county_name",
    "licensed_certified",
    "capacity",
)
ROWS = [
    ("001", "Aspen", "SNF", "North", "LICENSED", "10"),
    ("002", "Birch", "SNF", " NORTH ", "Licensed", "20.5"),
    ("003", "Cedar", "SNF", "north", "LICENSED AND CERTIFIED", "unknown"),
    ("003", "Cedar II", "SNF", "north", "LICENSED", "30"),
    (None, "Dogwood", "HHA", "North", "LICENSED", "5"),
    ("004", None, "HHA", "South", "LICENSED ", None),
    ("005", "Elm", None, "South", None, "0"),
    ("006", "Fir", "HHA", None, "LICENSED", "7"),
    ("007", "Gum", "HHA", " ", "LICENSED", "8"),
    ("008", "Hazel", "HHA", "Elsewhere", "UNLICENSED", "9"),
]
EXPECTED_SUMMARY = [
    ("", "HHA", 1, 1, 100.0),
    ("elsewhere", "HHA", 1, 0, 0.0),
    ("north", "SNF", 3, 2, 66.67),
    ("south", "HHA", 1, 0, 0.0),
    ("south", None, 1, 0, 0.0),
]


@pytest.fixture(scope="module")
def raw(spark):
    return registry(spark, *[dict(zip(COLUMN_NAMES, row)) for row in ROWS])


@pytest.fixture(scope="module")
def example_dir(raw, tmp_path_factory):
    return save_tables(tmp_path_factory.mktemp("example"), {REGISTRY: raw})


@pytest.fixture
def counties(spark):
    boundaries_df = boundaries(
        spark,
        ("06", "North", [square(0, 0, 4), square(1, 1, 1, clockwise=False)]),
        ("06", "South", [square(0, 0, 2), square(5, 0, 1)]),
        ("06", "Empty", [square(0, 0, 1)]),
        ("41", "North", [square(0, 0, 1)]),
    )
    return get_state_areas(boundaries_df)


def test_cleaning_keeps_first_row_per_facility_and_logs_counts(
    spark, example_dir, caplog
):
    with caplog.at_level(logging.INFO, "careroll"):
        cleaned_df = clean_registry(spark, example_dir, RUN_TIME)
    assert "keeps 8 of 10 raw rows" in caplog.text
    deduplicated_df = cleaned_df.filter("facility_id = '003'").select(
        "facility_name", "capacity", "processed_at"
    )
    assert collect_tuples(deduplicated_df) == [
        ("Cedar", None, "2024-05-06T07:08:09.000000")
    ]


def test_cleaning_error_lists_missing_columns(raw):
    with pytest.raises(MissingColumnsError, match="zip, capacity"):
        clean_snapshot(raw.drop("zip", "capacity"), RUN_TIME)


def test_summary_is_sorted_in_report_order(spark, example_dir):
    assert collect_tuples(compliance_summary(spark, example_dir)) == EXPECTED_SUMMARY


def test_summary_accepts_custom_licensed_predicate(spark, example_dir):
    summary_df = compliance_summary(
        spark, example_dir, F.col("license_status").startswith("LICENSED")
    )
    assert [row.licensed_count for row in summary_df.collect()] == [1, 0, 3, 1, 0]


def test_transform_publishes_both_extracts(spark, workspace):
    records = [
        make_registry_record(**{k: v or "" for k, v in zip(COLUMN_NAMES, row)})
        for row in ROWS
    ]
    store = downloads(
        spark,
        make_csv_file("facility_locations_20240101.csv", REGISTRY_HEADER, *records),
    )
    result = run_transform(store, workspace, RUN_TIME)
    assert (result.raw_rows, result.clean_rows, result.facilities.count()) == (10, 8, 8)
    assert result.sample.count() == 5
    assert collect_tuples(result.largest_counties)[0] == ("north", 3, 1)
    (part_file,) = local(workspace.path(SUMMARY_EXTRACT)).glob("part-*")
    assert part_file.read_text().splitlines() == [
        "county,facility_type,total_facilities,licensed_count,compliance_rate_pct",
        '"",HHA,1,1,100.0',
        "elsewhere,HHA,1,0,0.0",
        "north,SNF,3,2,66.67",
        "south,HHA,1,0,0.0",
        "south,,1,0,0.0",
    ]


def test_mart_includes_duplicates_and_reflects_raw_table_reload(raw):
    warehouse = build_from_registry(raw, [MART])
    expected = [
        *EXPECTED_SUMMARY[:2],
        ("north", "SNF", 4, 2, 50.0),
        *EXPECTED_SUMMARY[3:],
    ]
    assert collect_tuples(warehouse.read(MART.name)) == expected
    reloaded_df = raw.filter("facid = '008'").drop("latitude")
    warehouse.replace_table(RAW_TABLES[REGISTRY], add_loaded_at(reloaded_df, RUN_TIME))
    assert collect_tuples(warehouse.read(MART.name)) == [EXPECTED_SUMMARY[1]]


def test_build_models_raises_when_raw_table_is_missing(workspace):
    with pytest.raises(MissingInputError, match=RAW_TABLES[REGISTRY]):
        build_models(workspace.warehouse, [MART])


def test_run_checks_continues_after_check_errors(spark, raw):
    invalid_checks = (
        Check("no_model", None, "non_empty"),
        Check(STAGING.name, "no_column", "unique"),
    )
    results = run_checks(
        spark, build_from_registry(raw, [MART]).read, invalid_checks + REGISTRY_CHECKS
    )
    assert list(results.failures.values()) == [None, None, 0, 1, 1, 1, 1, 0, 0]
    assert (results.passed_count, results.failure_count, results.ok) == (3, 4, False)


def test_county_map_is_built_from_published_summary(raw, workspace, counties):
    publish_summary(get_current_facilities(raw), workspace)
    county_map = build_county_map(workspace, counties, label_count=2)
    assert_rows(
        county_map.layer.drop("area_name").withColumn("rings", F.size("rings")),
        [
            (1, "north", 3, 1.0, "North\n3", 61 / 30, 61 / 30, 2),
            (2, "south", 2, 2 / 3, "South\n2", 1.9, 0.9, 2),
            (3, "empty", 0, 0.0, None, None, None, 1),
        ],
    )
    assert collect_tuples(county_map.coverage) == [(4, 2, 3, 2, 5, 2)]


def test_build_county_map_raises_when_summary_is_missing(workspace, counties):
    with pytest.raises(MissingInputError, match=SUMMARY_EXTRACT):
        build_county_map(workspace, counties)
