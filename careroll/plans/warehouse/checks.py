"""Data quality checks for the models, and queries that return the failing rows."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from careroll.inputs import read_registry
from careroll.operators.checks import (
    Check,
    null_cells,
    find_duplicate_values,
    run_checks,
)
from careroll.operators.facilities import standardize, filter_with_id
from careroll.plans.warehouse.declarations import (
    DEFAULT_DECLARATIONS,
    read_declarations,
)
from careroll.plans.warehouse.models import (
    ALL_MODELS,
    REGISTRY_MODELS,
    STARTER_TABLE,
    STARTER_VIEW,
    build_from_registry,
    build_models,
    import_raw_table,
)
from careroll.settings import SERVICES
from careroll.sources.tables import read_table, create_local_dataframe
from careroll.sources.warehouse import TableTarget
from careroll.sources.workspace import Workspace

NOT_NULL_COLUMNS = ("facility_name", "county", "license_status")

REGISTRY_CHECKS = DEFAULT_DECLARATIONS.checks
STARTER_CHECKS = tuple(
    Check(model.name, "id", name)
    for model in (STARTER_TABLE, STARTER_VIEW)
    for name in ("not_null", "unique")
)
ALL_CHECKS = REGISTRY_CHECKS + STARTER_CHECKS


def find_orphan_services(services_df: DataFrame, registry_df: DataFrame) -> DataFrame:
    """Find IDs with services but no registry row on a date, and their latest prior listing date.

    Uses a union and an aggregation by ID and date instead of a join, which would fan out when a
    placeholder ID appears on many rows of both tables.
    """

    def tag_ids(df: DataFrame, is_listing: bool) -> DataFrame:
        return filter_with_id(df).select(
            "facid", "snapshot_date", F.lit(is_listing).alias("is_listing")
        )

    listing_date = F.when(F.col("is_listed"), F.col("snapshot_date"))
    return (
        tag_ids(services_df, False)
        .unionByName(tag_ids(registry_df, True))
        .groupBy("snapshot_date", F.col("facid").alias("facility_id"))
        .agg(
            F.count_if(~F.col("is_listing")).alias("service_rows"),
            F.bool_or("is_listing").alias("is_listed"),
        )
        .withColumn(
            "last_listed",
            F.max(listing_date).over(
                Window.partitionBy("facility_id").orderBy("snapshot_date")
            ),
        )
        .filter(~F.col("is_listed"))
        .drop("is_listed")
    )


def check_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all models and return the result of every declared check."""
    warehouse = build_from_registry(read_registry(spark, data_dir), ALL_MODELS)
    return run_checks(spark, warehouse.read, ALL_CHECKS).to_frame(spark)


def model_declarations(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    declarations: str | None = None,
    source: TableTarget | None = None,
) -> DataFrame:
    """Build a data dictionary with each published column's description and check failure counts.

    ``declarations`` is the path to a file like ``declarations.toml``. If ``source`` is given, the
    raw table is read from it instead of being loaded from ``data_dir``.
    """
    parsed_declarations = read_declarations(spark, declarations)
    workspace = workspace or Workspace.scratch(spark)
    if source:
        import_raw_table(workspace.warehouse, source)
    else:
        build_from_registry(read_registry(spark, data_dir), [], workspace=workspace)
    build_models(workspace.warehouse, REGISTRY_MODELS, parsed_declarations)
    failures = run_checks(
        spark, workspace.warehouse.read, parsed_declarations.checks
    ).failures
    rows = [
        (model.name, column, comment)
        + tuple(
            failures.get(Check(model.name, column, name))
            for name in ("not_null", "unique")
        )
        for model in REGISTRY_MODELS
        for column, comment in workspace.warehouse.column_comments(model.name).items()
    ]
    return create_local_dataframe(
        spark,
        rows,
        "model_name string, column_name string, description string, not_null_failures long, "
        "unique_failures long",
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row for each null value in a required column, across all snapshots."""
    standardized_df = standardize(filter_with_id(read_registry(spark, data_dir)))
    failures_df = null_cells(standardized_df, NOT_NULL_COLUMNS)
    return failures_df.select("src_row", "column_name", "snapshot_date", "facility_id")


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate facility IDs within each snapshot."""
    standardized_df = standardize(read_registry(spark, data_dir))
    return find_duplicate_values(
        standardized_df, "facility_id", within=["snapshot_date"]
    )


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find services whose facility is missing from the registry snapshot of the same date."""
    services_df = read_table(spark, data_dir, SERVICES)
    return find_orphan_services(services_df, read_registry(spark, data_dir))
