"""Runs one job or query. The exit code is 0 for success, 1 for failure and 3 after a stop."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from careroll.catalog import find_queries
from careroll.errors import MissingInputError, RegistryError, RunStopped
from careroll.operators.areas import get_state_areas
from careroll.operators.checks import run_checks
from careroll.plans.history.master import registry_upsert
from careroll.plans.history.tables import registry_versions, summary_backfill
from careroll.plans.ingest.landing import Sources, land_sources, sources_from_location
from careroll.plans.ingest.loading import load_raw_tables
from careroll.plans.ingest.profiling import profile_latest_snapshots
from careroll.plans.ingest.publishing import publish_tables
from careroll.plans.ingest.run import run_ingest
from careroll.plans.maps.layers import build_county_map, export_layer
from careroll.plans.refresh.monthly import REPORT_SCHEMA, MonthlyRefresh
from careroll.plans.transform.extracts import run_transform
from careroll.plans.warehouse.checks import STARTER_CHECKS
from careroll.plans.warehouse.declarations import read_declarations
from careroll.plans.warehouse.measures import publish_measures
from careroll.plans.warehouse.models import (
    ALL_MODELS,
    REGISTRY_MODELS,
    build_missing_models,
    build_models,
    describe_models,
    import_raw_table,
)
from careroll.settings import (
    COUNTY_BOUNDARIES,
    DATASETS,
    MEASURES,
    PLACE_FEATURES,
    REGISTRY,
    SERVICES,
    STATE_CODE,
    TABLE_SCHEMAS,
)
from careroll.sources import filesystem
from careroll.sources.geojson import read_boundaries, read_feature_lines
from careroll.sources.scratch import materialize
from careroll.sources.tables import create_local_dataframe, table_path, write_table
from careroll.sources.warehouse import ExternalDatabase
from careroll.sources.workspace import Workspace
from careroll.streaming.history import describe_history, update_history
from careroll.streaming.inbox import Inbox
from careroll.streaming.licensing import update_alerts, update_current_summary
from careroll.streaming.quality import update_quality_report
from careroll.streaming.services import ServiceMatcher

log = logging.getLogger(__name__)

Job = Callable[[Workspace, argparse.Namespace], bool]

SHOWN_ROWS = 200
STOP_FILE = "STOP"


def _show_reports(*reports: DataFrame) -> None:
    for report in reports:
        report.show(SHOWN_ROWS, truncate=120)


def _resolve_sources(args: argparse.Namespace) -> Sources:
    defaults = sources_from_location(args.downloads)
    return {
        dataset: getattr(args, dataset) or location
        for dataset, location in defaults.items()
    }


def _get_external_database(
    workspace: Workspace, args: argparse.Namespace
) -> ExternalDatabase | None:
    return ExternalDatabase(workspace.spark, args.jdbc_url) if args.jdbc_url else None


def _land(workspace: Workspace, args: argparse.Namespace) -> bool:
    """Land new downloads in dated folders."""
    result = land_sources(workspace.landing, _resolve_sources(args))
    _show_reports(result.report)
    return result.ok


def _run_profile(workspace: Workspace, args: argparse.Namespace) -> bool:
    """Profile the newest landed file of each dataset."""
    profile = profile_latest_snapshots(workspace.landing, workspace)
    _show_reports(profile.columns, profile.first_rows, profile.top_values)
    return True


def _load(workspace: Workspace, args: argparse.Namespace) -> bool:
    """Replace and validate the raw tables."""
    target = _get_external_database(workspace, args) or workspace.warehouse
    result = load_raw_tables(workspace.landing, target, args.run_time)
    _show_reports(result.to_frame(workspace.spark))
    return result.ok


def _run_ingest(workspace: Workspace, args: argparse.Namespace) -> bool:
    """Land, profile and load."""
    result = run_ingest(
        workspace,
        _resolve_sources(args),
        args.run_time,
        _get_external_database(workspace, args),
    )
    _show_reports(result.to_frame(workspace.spark))
    return result.ok


def _transform(workspace: Workspace, args: argparse.Namespace) -> bool:
    """Publish the clean and summary CSV extracts."""
    result = run_transform(workspace.landing, workspace, args.run_time)
    _show_reports(result.sample, result.largest_counties)
    return True


def _publish_models(workspace: Workspace, args: argparse.Namespace) -> bool:
    """Publish the warehouse models and the typed views of the raw tables."""
    warehouse = workspace.warehouse
    models = ALL_MODELS if args.with_starters else REGISTRY_MODELS
    if source := _get_external_database(workspace, args):
        import_raw_table(warehouse, source)
    build_models(
        warehouse, models, read_declarations(workspace.spark, args.declarations)
    )
    measures_by_table = {
        table: measures for table, measures in MEASURES.items() if warehouse.has(table)
    }
    _show_reports(
        describe_models(warehouse, models),
        publish_measures(warehouse, measures_by_table),
    )
    return True


def _run_checks(workspace: Workspace, args: argparse.Namespace) -> bool:
    """Run the declared checks on the models."""
    warehouse = workspace.warehouse
    declarations = read_declarations(workspace.spark, args.declarations)
    if source := _get_external_database(workspace, args):
        import_raw_table(warehouse, source)
    build_missing_models(
        warehouse, ALL_MODELS if args.with_starters else REGISTRY_MODELS, declarations
    )
    checks = declarations.checks + (STARTER_CHECKS if args.with_starters else ())
    results = run_checks(workspace.spark, warehouse.read, checks)
    _show_reports(results.to_frame(workspace.spark))
    return results.ok


def _run_refresh(workspace: Workspace, args: argparse.Namespace) -> bool:
    """Run or resume the monthly refresh. A file named STOP in the workspace halts it."""
    reports = MonthlyRefresh(
        workspace,
        _resolve_sources(args),
        args.run_time,
        args.run_name,
        retry_delay_seconds=args.retry_delay,
        should_stop=lambda _: filesystem.exists(
            workspace.spark, workspace.path(STOP_FILE)
        ),
        external=_get_external_database(workspace, args),
        declared=read_declarations(workspace.spark, args.declarations),
    ).run()
    _show_reports(create_local_dataframe(workspace.spark, reports, REPORT_SCHEMA))
    return all(report.status == "succeeded" for report in reports)


def _build_map(workspace: Workspace, args: argparse.Namespace) -> bool:
    """Build the county map layer from the summary extract, as Parquet and as GeoJSON."""
    counties_df = get_state_areas(
        read_boundaries(workspace.spark, args.boundaries), args.state
    )
    if counties_df.isEmpty():
        raise MissingInputError(
            f"{args.boundaries} has no boundary of state {args.state}"
        )
    county_map = build_county_map(workspace, counties_df)
    export_layer(county_map.layer, workspace, "counties")
    _show_reports(county_map.layer.drop("rings"), county_map.coverage)
    return True


def _publish_tables(workspace: Workspace, args: argparse.Namespace) -> bool:
    """Publish the landed files as the tables that queries read, under WORKSPACE/tables."""
    spark = workspace.spark
    data_dir = workspace.data_dir
    workspace.landing.require_newest(REGISTRY)
    for snapshot in publish_tables(workspace.landing, data_dir, args.run_time):
        log.info("Published %s", snapshot.file_name)
    if args.boundaries:
        # Materialize first, since the source may be the table being overwritten.
        counties_df = materialize(read_boundaries(spark, args.boundaries))
        write_table(counties_df, table_path(data_dir, COUNTY_BOUNDARIES))
    if args.cities:
        write_table(
            read_feature_lines(spark, args.cities), table_path(data_dir, PLACE_FEATURES)
        )
    return True


def _update_history(workspace: Workspace, args: argparse.Namespace) -> bool:
    """Update the master table, the facility versions and the summary of every snapshot."""
    spark = workspace.spark
    data_dir = args.data_dir or workspace.data_dir
    for update in (registry_upsert, registry_versions, summary_backfill):
        _show_reports(update(spark, data_dir, workspace))
    return True


def _run_stream(workspace: Workspace, args: argparse.Namespace) -> bool:
    """Take in the Parquet files that have arrived since the last run, then stop."""
    spark = workspace.spark
    streams_dir = workspace.path("streams")
    registry_inbox = Inbox(spark, args.inbox, TABLE_SCHEMAS[REGISTRY])
    _show_reports(
        describe_history(
            update_history(registry_inbox, f"{streams_dir}/history"),
            f"{streams_dir}/history",
        ),
        update_current_summary(registry_inbox, f"{streams_dir}/summary"),
        update_quality_report(registry_inbox, f"{streams_dir}/quality"),
        update_alerts(registry_inbox, f"{streams_dir}/alerts"),
    )
    if args.services_inbox:
        services_inbox = Inbox(spark, args.services_inbox, TABLE_SCHEMAS[SERVICES])
        _show_reports(
            ServiceMatcher(
                services_inbox, registry_inbox, f"{streams_dir}/services"
            ).update()
        )
    return True


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    query, options = find_queries()[args.name], {}
    if args.workspace:
        if "workspace" not in inspect.signature(query).parameters:
            raise RegistryError(
                f"{args.name} takes no workspace; use --output to keep its rows"
            )
        options["workspace"] = Workspace(spark, args.workspace, args.database)
    result_df = query(spark, args.data_dir, **options)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        _show_reports(result_df)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="careroll", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)

    def add_job(name: str, job: Job) -> argparse.ArgumentParser:
        command = commands.add_parser(name, help=job.__doc__, description=job.__doc__)
        command.set_defaults(job=job)
        command.add_argument(
            "--workspace", required=True, help="folder for all stored results"
        )
        command.add_argument(
            "--database", default="careroll", help="database in Spark's catalog"
        )
        command.add_argument(
            "--run-time",
            type=datetime.fromisoformat,
            default=datetime.now(timezone.utc),
            help="stamp of this run in ISO form (default: now)",
        )
        return command

    refresh = add_job("refresh", _run_refresh)
    refresh.add_argument(
        "--run-name", help="a run resumes under its name (default: the month)"
    )
    refresh.add_argument(
        "--retry-delay", type=float, default=300, help="seconds before a retry"
    )
    ingest = add_job("ingest", _run_ingest)
    for command in (refresh, ingest, add_job("land", _land)):
        command.add_argument(
            "--downloads", help="folder of CSV files or of the download tables"
        )
        for dataset in DATASETS:
            command.add_argument(
                f"--{dataset.replace('_', '-')}", help="folder for this dataset"
            )
    add_job("profile", _run_profile)
    load = add_job("load", _load)
    add_job("transform", _transform)
    models = add_job("models", _publish_models)
    check = add_job("check", _run_checks)
    for command in (refresh, ingest, load, models, check):
        command.add_argument(
            "--jdbc-url", help="external database that holds the raw tables"
        )
    for command in (refresh, models, check):
        command.add_argument(
            "--declarations", help="TOML file of descriptions and checks"
        )
    for command in (models, check):
        command.add_argument(
            "--with-starters", action="store_true", help="add the starter models"
        )
    county_map = add_job("map", _build_map)
    county_map.add_argument(
        "--boundaries", required=True, help="Parquet table or GeoJSON"
    )
    county_map.add_argument(
        "--state", default=STATE_CODE, help="state code of the boundaries"
    )
    tables = add_job("tables", _publish_tables)
    tables.add_argument("--boundaries", help="counties, as a Parquet table or GeoJSON")
    tables.add_argument("--cities", help="cities, as GeoJSON")
    add_job("history", _update_history).add_argument(
        "--data-dir", help="default: WORKSPACE/tables"
    )
    stream = add_job("stream", _run_stream)
    stream.add_argument(
        "--inbox", required=True, help="folder in which registry rows arrive"
    )
    stream.add_argument("--services-inbox", help="folder in which service rows arrive")

    commands.add_parser("queries", help="List the ready-made queries.")
    query = commands.add_parser(
        "query", help="Run a ready-made query on a folder of tables."
    )
    query.add_argument("name", choices=sorted(find_queries()), metavar="NAME")
    query.add_argument("data_dir")
    query.add_argument(
        "--output", help="write Parquet to this new folder instead of showing rows"
    )
    query.add_argument(
        "--workspace", help="folder for the tables and files that it publishes"
    )
    query.add_argument(
        "--database", default="careroll", help="database in Spark's catalog"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command in a Spark session configured by ``spark-submit`` or the local defaults."""
    args = _build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query in sorted(find_queries().items()):
            print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("careroll").setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"careroll {args.command}")
    spark = builder.config("spark.ui.enabled", "false").getOrCreate()
    try:
        if args.command == "query":
            _run_query(spark, args)
            return 0
        return (
            0 if args.job(Workspace(spark, args.workspace, args.database), args) else 1
        )
    except RegistryError as error:
        log.error("%s", error)
        return 1
    except RunStopped as stop:
        log.warning("%s", stop)
        return 3
