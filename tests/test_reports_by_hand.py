"""Tests that compare reports on three small snapshots with hand-calculated results."""

from datetime import date, datetime

import pytest

from careroll.catalog import find_queries
from careroll.settings import COUNTY_BOUNDARIES, CROSSWALK, REGISTRY, SERVICES
from tests.support import (
    FEB,
    JAN,
    MAR,
    assert_rows,
    boundaries,
    make_csv_file,
    make_download_tables,
    registry,
    save_tables,
    square,
    table,
    collect_tuples,
)

BASE_COLUMNS = (
    "snapshot_date",
    "facid",
    "county_name",
    "fac_type_code",
    "licensed_certified",
)
EXTRA_COLUMNS = ("capacity", "zip", "longitude", "latitude")
REGISTRY_ROWS = [
    (JAN, "1", "North", "A", "LICENSED"),
    (JAN, "2", "North", "A", "PENDING"),
    (JAN, "3", "South", "B", "LICENSED"),
    (FEB, "1", "North", "A", "LICENSED"),
    (FEB, "2", "South", "A", "Licensed"),
    (FEB, "9", "South", "B", None),
    (FEB, None, "South", "B", None),
    (MAR, "1", "North", "A", "LICENSED", "10", "111", 1, 1),
    (MAR, "1", "South", "A", "LICENSED", "10", "111"),
    (MAR, "2", " north ", "A", "Licensed", "25", "111-22", 5, 1),
    (MAR, "3", "South", "B", "LICENSED ", "-1", "111", 9, 9),
    (MAR, "4", "North", None, "LICENSED AND CERTIFIED", "0"),
    (MAR, "5", "Nroth", "B", None, None, "111"),
    (MAR, "6", None, "A", "LICENSED"),
]
LATE = datetime(2024, 3, 5)
SERVICE_ROWS = [
    (JAN, "9", "LAB"),
    (MAR, "1", "lab"),
    (MAR, "1", " LAB"),
    (MAR, "4", "LAB"),
]
SERVICE_ROWS += [
    (MAR, "3", ""),
    (MAR, "9", "LAB"),
    (MAR, "9", "X-RAY"),
    (MAR, None, "LAB"),
]
EARLY = date(2023, 12, 31)
MID_FEBRUARY = date(2024, 2, 15)
EVENT_ROWS = [
    ("1", EARLY),
    ("2", MID_FEBRUARY),
    ("2", MID_FEBRUARY),
    ("3", FEB),
    ("3", None),
]
FILES = [
    make_csv_file("across_time_20240101.csv", "A,B,C", "1,2,3", "4,,6"),
    make_csv_file("across_time_20240201.csv", "A,c ,D", "é,2,NA", "", "x" * 1024),
    make_csv_file("facility_services_20240201.csv", "A", complete=False),
]


def at_2am(day):
    return datetime(day.year, day.month, day.day, 2)


EXPECTED = {
    "compliance_rollup": [
        ("county_type", "north", "A", 2, 2, 100.0),
        ("county_type", "north", None, 1, 0, 0.0),
        ("county_type", "nroth", "B", 1, 0, 0.0),
        ("county_type", "south", "B", 1, 0, 0.0),
        ("county", "north", None, 3, 2, 66.67),
        ("county", "nroth", None, 1, 0, 0.0),
        ("county", "south", None, 1, 0, 0.0),
        ("type", None, "A", 2, 2, 100.0),
        ("type", None, "B", 2, 0, 0.0),
        ("type", None, None, 1, 0, 0.0),
        ("all", None, None, 5, 2, 40.0),
    ],
    "county_scorecard": [
        ("north", 3, 1, 60.0, 60.0, 1, "A"),
        ("nroth", 1, 2, 20.0, 80.0, 1, "B"),
        ("south", 1, 3, 20.0, 100.0, 1, "B"),
    ],
    "capacity_summary": [
        ("north", "A", 2, 2, 35.0, 35.0, 17.5, 25.0),
        ("north", None, 1, 1, 0.0, 0.0, 0.0, 0.0),
        ("nroth", "B", 1, 0, 0.0, 0.0, None, None),
        ("south", "B", 1, 0, 0.0, 0.0, None, None),
    ],
    "access_gaps": [("north", "B", 0, 0), ("south", "A", 0, 1), ("south", "B", 1, 0)],
    "service_availability": [("north", "LAB", 2, 1, 66.67)],
    "facility_point_in_area": [
        ("1", 1, "06", "match"),
        ("2", 2, "06", "mismatch"),
        ("3", None, None, "outside"),
        *[(facility_id, None, None, "no_point") for facility_id in "456"],
    ],
    "path_reconciliation": [
        ("north", "A", 2, 1, 2, 2, 1, False),
        ("north", None, 1, 0, 1, 0, 0, True),
        ("nroth", "B", 1, 0, 1, 0, 0, True),
        ("south", "A", 1, 1, 0, 0, 0, False),
        ("south", "B", 1, 0, 1, 0, 0, True),
    ],
    "row_accounting": [
        (JAN, 3, 0, 0, 0, 0, 3),
        (FEB, 4, 1, 0, 0, 0, 3),
        (MAR, 7, 0, 1, 1, 1, 4),
    ],
    "duplicate_conflicts": [("1", 2, 8, 2, "county_name")],
    "status_rule_comparison": [
        (JAN, "north", 2, 1, 1, 1, 1, 0.0),
        (JAN, "south", 1, 1, 1, 1, 1, 0.0),
        (FEB, "north", 1, 1, 1, 1, 1, 0.0),
        (FEB, "south", 2, 0, 1, 1, 1, 50.0),
        (MAR, "north", 3, 1, 2, 2, 3, 66.67),
        (MAR, "nroth", 1, 0, 0, 0, 0, 0.0),
        (MAR, "south", 1, 0, 0, 1, 1, 100.0),
    ],
    "check_relationships": [(JAN, "9", 1, None), (MAR, "9", 2, FEB)],
    "county_repair": [("5", "Nroth", "north", 2, 3), ("6", None, None, 0, 0)],
    "late_arrivals": [
        (REGISTRY, JAN, 3, at_2am(JAN), at_2am(JAN), 0, 0, 0),
        (REGISTRY, FEB, 4, at_2am(FEB), LATE, 1, 33, 1),
        (REGISTRY, MAR, 7, at_2am(MAR), at_2am(MAR), 0, 0, 0),
        (SERVICES, JAN, 1, at_2am(JAN), at_2am(JAN), 0, 0, 0),
        (SERVICES, MAR, 7, at_2am(MAR), at_2am(MAR), 0, 0, 0),
    ],
    "schema_drift": [
        (CROSSWALK, FEB, "b", "removed", 2, None, 1),
        (CROSSWALK, FEB, "c", "moved", 3, 2, 1),
        (CROSSWALK, FEB, "d", "added", None, 3, 1),
    ],
    "snapshot_manifest": [
        (JAN, CROSSWALK, True, 17, 0.0, 1),
        (FEB, CROSSWALK, True, 1041, 1.0, 1),
        *[
            (day, name, False, None, None, 1)
            for day in (JAN, FEB)
            for name in (REGISTRY, SERVICES)
        ],
    ],
    "snapshot_diff": [
        (FEB, "2", "changed", "county,license_status"),
        (FEB, "3", "removed", None),
        (FEB, "9", "added", None),
        (MAR, "1", "changed", "capacity"),
        (MAR, "2", "changed", "county,capacity"),
        (MAR, "9", "removed", None),
        *[(MAR, facility_id, "added", None) for facility_id in "3456"],
    ],
    "county_churn": [
        (FEB, "north", 2, 0, 0, 0, 1, 1),
        (FEB, "south", 1, 1, 1, 1, 0, 2),
        (MAR, "north", 1, 1, 0, 1, 0, 3),
        (MAR, "south", 2, 1, 1, 0, 1, 1),
        (MAR, "nroth", 0, 1, 0, 0, 0, 1),
        (MAR, None, 0, 1, 0, 0, 0, 1),
    ],
    "status_transitions": [
        ("LICENSED", "LICENSED", False, 3, 75.0),
        ("LICENSED", None, True, 1, 25.0),
        ("PENDING", "LICENSED", False, 1, 100.0),
        (None, None, True, 1, 100.0),
    ],
    "cohort_retention": [
        *[(JAN, "A", day, 2, 2, 2, 100.0) for day in (JAN, FEB, MAR)],
        (JAN, "B", JAN, 1, 1, 1, 100.0),
        (JAN, "B", FEB, 1, 0, 0, 0.0),
        (JAN, "B", MAR, 1, 1, 0, 100.0),
        (FEB, "B", FEB, 1, 1, 1, 100.0),
        (FEB, "B", MAR, 1, 0, 0, 0.0),
        *[
            (MAR, facility_type, MAR, 1, 1, 1, 100.0)
            for facility_type in ("A", "B", None)
        ],
    ],
    "registry_as_of": [
        ("1", EARLY, 1, None, False, None, None, None),
        ("2", MID_FEBRUARY, 2, FEB, True, "south", "A", "LICENSED"),
        ("3", FEB, 1, FEB, False, None, None, None),
    ],
}


def counties(spark):
    return boundaries(
        spark, ("06", "North", [square(0, 0, 4)]), ("06", "South", [square(4, 0, 4)])
    )


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    registry_records = [
        dict(zip(BASE_COLUMNS + EXTRA_COLUMNS, row)) for row in REGISTRY_ROWS
    ]
    registry_records[5]["received_at"] = LATE
    service_records = [
        {
            "snapshot_date": day,
            "received_at": at_2am(day),
            "facid": facid,
            "type_of_service": name,
        }
        for day, facid, name in SERVICE_ROWS
    ]
    tables = {
        REGISTRY: registry(spark, *registry_records),
        SERVICES: table(spark, SERVICES, service_records),
        CROSSWALK: table(
            spark,
            CROSSWALK,
            [{"facid": facid, "effective_date": day} for facid, day in EVENT_ROWS],
        ),
        COUNTY_BOUNDARIES: counties(spark),
        **make_download_tables(spark, *FILES),
    }
    data_dir = save_tables(tmp_path_factory.mktemp("by_hand"), tables)
    return lambda name: find_queries()[name](spark, data_dir)


@pytest.mark.parametrize("name", EXPECTED)
def test_report(report, name):
    assert_rows(report(name), EXPECTED[name])


def test_profile_drift(report):
    assert_rows(
        report("profile_drift")
        .filter("column_name = 'county_name'")
        .drop("column_name"),
        [
            (FEB, JAN, 0.0, 0.0, 0, 2 / 3 - 1 / 4),
            (MAR, FEB, 14.3, 0.0, 2, 3 / 4 - 2 / 7),
        ],
    )


def test_groups_are_sorted_by_county_then_size(report):
    expected = [
        ("north", "A", 2),
        ("north", None, 1),
        ("nroth", "B", 1),
        ("south", "B", 1),
    ]
    assert collect_tuples(report("groups_in_report_order")) == expected


def test_formats_large_totals_with_thousands_separator(spark, tmp_path):
    df = registry(
        spark, *[{"facid": str(n), "county_name": "North"} for n in range(1234)]
    )
    data_dir = save_tables(tmp_path, {REGISTRY: df, COUNTY_BOUNDARIES: counties(spark)})

    def get_north_row(query_name):
        return (
            find_queries()[query_name](spark, data_dir)
            .filter("area_name = 'North'")
            .first()
        )

    assert get_north_row("formatted_totals").total_text == "1,234"
    assert (
        get_north_row("area_labels").label
        == get_north_row("area_map_layer").label
        == "North\n1,234"
    )
