"""End-to-end tests for the monthly refresh and the CLI, from CSV files to validated models."""

import json
from dataclasses import replace

import pytest

from careroll.catalog import find_queries
from careroll.cli import main
from careroll.errors import RegistryError, RunStopped
from careroll.plans.ingest.landing import sources_from_location
from careroll.plans.refresh import monthly
from careroll.plans.refresh.monthly import MonthlyRefresh
from careroll.plans.transform.extracts import read_summary
from careroll.plans.warehouse.models import MART
from careroll.settings import CROSSWALK, RAW_TABLES
from careroll.sources.workspace import Workspace
from tests.support import (
    REGISTRY_HEADER,
    RUN_TIME,
    make_csv_file,
    make_download_tables,
    local,
    get_modification_times,
    registry,
    make_registry_record,
    reopen_workspace,
    save_tables,
    square,
    collect_tuples,
)

DEFAULT_FIELDS = {"facname": "Oak", "fac_type_code": "SNF", "county_name": "North"}
RECORDS = [
    make_registry_record(facid="01", licensed_certified="LICENSED", **DEFAULT_FIELDS),
    make_registry_record(facid="02", licensed_certified="PENDING", **DEFAULT_FIELDS),
]
LOCATIONS_FILE = make_csv_file(
    "facility_locations_20240101.csv", REGISTRY_HEADER, *RECORDS
)
EVENTS_FILE = make_csv_file("across_time_20240101.csv", "FACID", "09")
EXPECTED_SUMMARY = [("north", "SNF", 2, 1, 50.0)]
ALL_SUCCEEDED = [("succeeded", count) for count in (2, 3, 2, 1, 0)]


def make_monthly_refresh(workspace, directory, *files):
    location = save_tables(directory, make_download_tables(workspace.spark, *files))
    return MonthlyRefresh(workspace, sources_from_location(location), RUN_TIME)


def get_statuses_and_counts(reports):
    return [(report.status, report.item_count) for report in reports]


@pytest.mark.parametrize(
    ("stop_before", "redone_first"),
    [(RAW_TABLES[CROSSWALK], "load"), ("transform", "transform"), ("test", "test")],
)
def test_stopped_run_resumes_in_new_catalog(
    workspace, tmp_path, stop_before, redone_first
):
    refresh = make_monthly_refresh(workspace, tmp_path, LOCATIONS_FILE, EVENTS_FILE)
    with pytest.raises(RunStopped):
        replace(refresh, should_stop=lambda step: step == stop_before).run()
    mtimes_before = get_modification_times(workspace.root)
    started_steps = []
    reopened = reopen_workspace(workspace)
    reports = replace(
        refresh, workspace=reopened, should_stop=started_steps.append
    ).run()
    assert get_statuses_and_counts(reports) == ALL_SUCCEEDED
    assert started_steps[0] == redone_first
    assert mtimes_before.items() <= get_modification_times(workspace.root).items()
    assert (
        collect_tuples(reopened.warehouse.read(MART.name))
        == collect_tuples(read_summary(reopened))
        == EXPECTED_SUMMARY
    )


def test_rerun_is_noop_until_newer_file_arrives(workspace, tmp_path):
    def write_csv(name, _, header, records):
        (tmp_path / name).write_text("\n".join([header, *records]))

    write_csv(*LOCATIONS_FILE)
    write_csv(*EVENTS_FILE)
    refresh = MonthlyRefresh(workspace, sources_from_location(str(tmp_path)), RUN_TIME)
    started_steps = []
    refresh.run()
    assert (
        get_statuses_and_counts(
            replace(refresh, should_stop=started_steps.append).run()
        )
        == ALL_SUCCEEDED
    )
    assert started_steps == []
    write_csv(
        *make_csv_file("facility_locations_20240115.csv", REGISTRY_HEADER, RECORDS[0])
    )
    refresh.run()
    mart_df = workspace.warehouse.read(MART.name)
    assert (
        collect_tuples(mart_df)
        == collect_tuples(read_summary(workspace))
        == [("north", "SNF", 1, 1, 100.0)]
    )


def test_builds_models_from_external_raw_tables(spark, workspace, tmp_path):
    external_warehouse = Workspace.scratch(spark).warehouse
    refresh = replace(
        make_monthly_refresh(workspace, tmp_path, LOCATIONS_FILE, EVENTS_FILE),
        external=external_warehouse,
    )
    assert get_statuses_and_counts(refresh.run()) == ALL_SUCCEEDED
    assert all(map(external_warehouse.has, RAW_TABLES.values()))
    assert collect_tuples(workspace.warehouse.read(MART.name)) == EXPECTED_SUMMARY


def test_retries_task_after_first_failure(workspace, tmp_path, monkeypatch):
    failures = [RegistryError("planted")]
    original_transform = monthly.run_transform

    def fail_once(*args):
        if failures:
            raise failures.pop()
        return original_transform(*args)

    monkeypatch.setattr(monthly, "run_transform", fail_once)
    assert (
        get_statuses_and_counts(
            make_monthly_refresh(workspace, tmp_path, LOCATIONS_FILE, EVENTS_FILE).run()
        )
        == ALL_SUCCEEDED
    )


def test_skips_downstream_tasks_after_second_failure(workspace, tmp_path):
    id_only_file = make_csv_file("facility_locations_20240101.csv", "FACID", "01")
    started_steps = []
    refresh = replace(
        make_monthly_refresh(workspace, tmp_path, id_only_file, EVENTS_FILE),
        should_stop=started_steps.append,
    )
    assert get_statuses_and_counts(refresh.run())[2:] == [
        ("failed", None),
        ("skipped", None),
        ("skipped", None),
    ]
    assert started_steps.count("transform") == 2


def test_failed_quality_check_leaves_results_published(workspace, tmp_path):
    file_with_duplicate = make_csv_file(
        "facility_locations_20240101.csv", REGISTRY_HEADER, *RECORDS, RECORDS[0]
    )
    assert get_statuses_and_counts(
        make_monthly_refresh(
            workspace, tmp_path, file_with_duplicate, EVENTS_FILE
        ).run()
    )[-1] == ("failed", 1)
    assert collect_tuples(read_summary(workspace)) == EXPECTED_SUMMARY


@pytest.fixture
def run_job(workspace):
    def run(job, *options):
        workspace_args = [
            "--workspace",
            workspace.root,
            "--database",
            f"{workspace.prefix}jobs",
        ]
        return main([job, *workspace_args, *map(str, options)])

    return run


def test_cli_builds_reports_from_csv_files(spark, workspace, run_job, tmp_path):
    for name, _, header, records in (LOCATIONS_FILE, EVENTS_FILE):
        (tmp_path / name).write_text("\r\n".join([header, *records]))
    geometry = {"type": "Polygon", "coordinates": [square(0, 0, 2)]}
    feature = {"properties": {"STATEFP": "06", "NAME": "North"}, "geometry": geometry}
    (tmp_path / "counties.geojsonl").write_text(json.dumps(feature))

    assert run_job("ingest", "--downloads", tmp_path) == 0
    for job in ("transform", "models", "check", "tables", "history"):
        assert run_job(job) == 0, job
    assert run_job("check", "--with-starters") == 1
    (tmp_path / "counties.json").write_text(
        json.dumps({"features": [feature]}, indent=1)
    )
    assert (
        run_job("map", "--boundaries", tmp_path / "counties.json", "--state", "41") == 1
    )
    for name in ("counties.json", "counties.geojsonl"):
        assert run_job("map", "--boundaries", tmp_path / name) == 0
    layer_df = spark.read.parquet(workspace.path("reports", "county_layer"))
    assert collect_tuples(layer_df.select("label", "centroid_x")) == [("North\n2", 1.0)]
    output_path = f"{tmp_path}/summary"
    assert (
        main(
            ["query", "compliance_summary", workspace.data_dir, "--output", output_path]
        )
        == 0
    )
    assert collect_tuples(spark.read.parquet(output_path)) == EXPECTED_SUMMARY
    assert main(["query", "row_accounting", workspace.data_dir]) == 1
    assert run_job("tables", "--boundaries", tmp_path / "counties.geojsonl") == 0
    assert main(["query", "row_accounting", workspace.data_dir]) == 0


def test_stream_command_ingests_inbox(spark, run_job, tmp_path, capsys):
    registry(spark, {"facid": "01", **DEFAULT_FIELDS}).write.parquet(
        f"{tmp_path}/first"
    )
    assert run_job("stream", "--inbox", tmp_path) == 0
    assert "north" in capsys.readouterr().out


@pytest.mark.parametrize(
    "job", ["land", "ingest", "load", "transform", "models", "tables"]
)
def test_command_fails_on_missing_input(run_job, job):
    assert run_job(job) == 1


def test_stop_file_halts_refresh(workspace, run_job):
    local(workspace.root).mkdir()
    (local(workspace.root) / "STOP").touch()
    assert run_job("refresh") == 3


def test_lists_all_queries_with_descriptions(capsys):
    assert main(["queries"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == find_queries().keys()
