"""Tests for loading, profiling and publishing CSV files. The malformed files are synthetic."""

from datetime import date

import pytest

from careroll.errors import HeaderCollisionError
from careroll.operators.headers import normalize_column_names
from careroll.plans.ingest.loading import load_raw_tables
from careroll.plans.ingest.profiling import profile_latest_snapshots
from careroll.plans.ingest.publishing import publish_tables
from careroll.plans.ingest.run import run_ingest
from careroll.plans.ingest.scans import backfill_history, register_typed_views
from careroll.settings import CROSSWALK, DATASETS, RAW_TABLES, REGISTRY
from careroll.sources.tables import read_table
from tests.support import (
    FEB,
    JAN,
    RUN_TIME,
    assert_rows,
    make_csv_file,
    downloads,
    collect_tuples,
)

JANUARY_FILE = make_csv_file(
    "facility_locations_20240101.csv", "FACID, Beds (Total) ,x.y", "007,NA,1", "8"
)
FEBRUARY_FILE = make_csv_file(
    "facility_locations_20240201.csv", "LATITUDE,FACID", "1.5,009"
)
EVENTS_FILE = make_csv_file(
    "across_time_20240101.csv", "FACID,Effective Date", "1,2020-02-03", "2,soon"
)


def test_load_overwrites_schema_and_rows_and_preserves_leading_zeros(spark, workspace):
    warehouse = workspace.warehouse
    table_name = RAW_TABLES[REGISTRY]
    assert load_raw_tables(
        downloads(spark, JANUARY_FILE, EVENTS_FILE), warehouse, RUN_TIME
    ).ok
    assert warehouse.read(table_name).columns == [
        "facid",
        "beds_total",
        "x.y",
        "loaded_at",
    ]
    assert_rows(
        warehouse.read(table_name),
        [("007", None, "1", RUN_TIME), ("8", None, None, RUN_TIME)],
    )
    load_raw_tables(downloads(spark, FEBRUARY_FILE, JANUARY_FILE), warehouse, RUN_TIME)
    assert_rows(warehouse.read(table_name), [("1.5", "009", RUN_TIME)])


@pytest.mark.parametrize(
    ("files", "status"),
    [
        ([], "missing"),
        ([make_csv_file("across_time_20240201.csv", "A B,A-B", "1,2")], "failed"),
        ([make_csv_file("across_time_20240201.csv", "A", "1", "1,2")], "failed"),
        ([make_csv_file("across_time_20240201.csv", "A")], "loaded"),
    ],
)
def test_stale_table_fails_validation_without_blocking_other_loads(
    spark, workspace, files, status
):
    workspace.warehouse.replace_table(RAW_TABLES[CROSSWALK], spark.range(3))
    result = load_raw_tables(
        downloads(spark, JANUARY_FILE, *files), workspace.warehouse, RUN_TIME
    )
    assert result.tables[CROSSWALK].status == status
    assert result.tables[REGISTRY].passed and result.total_rows == 2 and not result.ok


def test_header_collision_error_lists_conflicting_columns(spark):
    with pytest.raises(HeaderCollisionError, match="'A B', 'A-B'.*a_b"):
        normalize_column_names(spark.sql("SELECT 1 AS `A B`, 2 AS `A-B`"))


def test_profile_includes_first_rows_and_top_values(spark, workspace):
    records = [
        f"{facid},{type_code}"
        for facid, type_code in enumerate([*"gfedcbbaa", "NA", "NA", "NA"])
    ]
    services_file = make_csv_file(
        "facility_services_20240101.csv", "FACID,FACTYPE", *records
    )
    profile = profile_latest_snapshots(downloads(spark, services_file), workspace)
    assert list(profile.files) == ["facility_services"]
    first_rows = [(1, ["0", "g"]), (2, ["1", "f"]), (3, ["2", "e"])]
    assert_rows(profile.first_rows.drop("dataset"), first_rows)
    top_values = [(1, "a", 2), (2, "b", 2), (3, "c", 1), (4, "d", 1), (5, "e", 1)]
    assert_rows(profile.top_values.drop("dataset", "column_name"), top_values)


def test_typed_views_use_inferred_schema(spark):
    records = [" 01 ,1,1,2024-02-29,1", f",{2**40},2.5,,NA"]
    file = make_csv_file("across_time_20200101.csv", "a,a,,d.e,f", *records)
    register_typed_views(downloads(spark, file))
    typed_df = spark.table("across_time_20200101")
    assert [dtype for _, dtype in typed_df.dtypes] == [
        "int",
        "bigint",
        "double",
        "date",
        "string",
    ]
    assert_rows(
        typed_df, [(1, 1, 1.0, date(2024, 2, 29), "1"), (None, 2**40, 2.5, None, "NA")]
    )


def test_backfill_unions_by_name_without_duplicating_rows(spark, workspace):
    backfill_history(downloads(spark, JANUARY_FILE), REGISTRY, workspace.root)
    history_df = backfill_history(
        downloads(spark, FEBRUARY_FILE, JANUARY_FILE), REGISTRY, workspace.root
    )
    assert_rows(
        history_df.select("snapshot_date", "facid", "`x.y`", "latitude"),
        [(JAN, "007", "1", None), (JAN, "8", None, None), (FEB, "009", None, "1.5")],
    )


def test_publish_casts_columns_and_appends_only_new_dates(spark, workspace):
    output_dir = workspace.data_dir
    publish_tables(downloads(spark, JANUARY_FILE, EVENTS_FILE), output_dir, RUN_TIME)
    published = publish_tables(
        downloads(spark, JANUARY_FILE, FEBRUARY_FILE), output_dir, RUN_TIME
    )
    assert [snapshot.snapshot_date for snapshot in published] == [FEB]
    registry_df = read_table(spark, output_dir, REGISTRY).select(
        "snapshot_date", "facid", "latitude"
    )
    assert_rows(registry_df, [(JAN, "007", None), (JAN, "8", None), (FEB, "009", 1.5)])
    events_df = read_table(spark, output_dir, CROSSWALK).select(
        "facid", "effective_date"
    )
    assert_rows(events_df, [("1", date(2020, 2, 3)), ("2", None)])


def test_ingest_is_idempotent(spark, workspace, odd_dir):
    sources = dict.fromkeys(DATASETS, odd_dir)
    first_run, second_run = (run_ingest(workspace, sources, RUN_TIME) for _ in range(2))
    assert first_run.ok and collect_tuples(first_run.to_frame(spark)) == collect_tuples(
        second_run.to_frame(spark)
    )


def test_ingest_stops_when_no_files_are_landed(workspace, tmp_path):
    result = run_ingest(workspace, {REGISTRY: str(tmp_path)}, RUN_TIME)
    assert (result.ok, result.profile, result.load) == (False, None, None)
