"""Warehouse model definitions and build functions.

Unlike the clean extract, the models keep duplicate IDs and the raw license status, so that checks
can detect problems in the source data. The two starter models are templates for adding a table
and a view; the first intentionally contains a null to demonstrate a failing check.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careroll.errors import MissingInputError
from careroll.inputs import read_registry
from careroll.operators.facilities import DERIVED_COLUMNS, STANDARD_NAMES
from careroll.operators.profiling import measure_shape
from careroll.operators.timeline import get_latest_snapshot
from careroll.plans.ingest.loading import add_loaded_at
from careroll.plans.warehouse.declarations import DEFAULT_DECLARATIONS, Declarations
from careroll.settings import (
    DEFAULT_RUN_TIME,
    LICENSED,
    RAW_TABLES,
    REGISTRY,
    REGISTRY_COLUMNS,
)
from careroll.sources.tables import require_columns, union_by_name
from careroll.sources.warehouse import TableTarget, Warehouse
from careroll.sources.workspace import Workspace


@dataclass(frozen=True)
class Model:
    """A named SQL query. ``{source}`` is a placeholder for its raw table or upstream model."""

    name: str
    materialized: Literal["view", "table"]
    query: str
    source: "Model | str | None" = None
    needs: Sequence[str] = ()

    @property
    def upstream(self) -> "Model | None":
        """The model that must be built first, if any."""
        return self.source if isinstance(self.source, Model) else None


STAGING_COLUMNS = (
    "facility_id",
    "facility_name",
    "facility_type",
    "county",
    "zip_code",
    "city",
    "address",
    "county_code",
    "district_name",
    "license_status",
    "capacity",
    "npi",
    "phone",
    "loaded_at",
)


def staging_expressions() -> list[str]:
    """Return a SQL expression for each staging column, using the clean registry's naming rules."""
    source_exprs = {standard: raw for raw, standard in STANDARD_NAMES.items()}
    _, source_exprs["county"] = DERIVED_COLUMNS["county"]
    source_exprs["license_status"], _ = DERIVED_COLUMNS["license_status"]
    return [f"{source_exprs.get(name, name)} AS {name}" for name in STAGING_COLUMNS]


STAGING = Model(
    "stg_facilities",
    "view",
    f"SELECT {', '.join(staging_expressions())} FROM {{source}} WHERE facid IS NOT NULL",
    source=RAW_TABLES[REGISTRY],
    needs=(*REGISTRY_COLUMNS, "loaded_at"),
)
MART = Model(
    "mart_facility_access",
    "view",
    f"""
    SELECT county, facility_type,
           count(*) AS total_facilities,
           count_if(license_status = '{LICENSED}') AS licensed_count,
           round(100D * licensed_count / total_facilities, 2) AS compliance_rate_pct
    FROM {{source}}
    WHERE county IS NOT NULL
    GROUP BY county, facility_type
    ORDER BY county, total_facilities DESC, facility_type NULLS LAST
    """,
    source=STAGING,
)
STARTER_TABLE = Model(
    "starter_first", "table", "SELECT id FROM VALUES (1), (NULL) AS ids (id)"
)
STARTER_VIEW = Model(
    "starter_second",
    "view",
    "SELECT id FROM {source} WHERE id = 1",
    source=STARTER_TABLE,
)

REGISTRY_MODELS = (STAGING, MART)
ALL_MODELS = (*REGISTRY_MODELS, STARTER_TABLE, STARTER_VIEW)


def import_raw_table(warehouse: Warehouse, source: TableTarget) -> None:
    """Copy the raw registry table into the warehouse so that ``source`` is read only once."""
    warehouse.replace_table(RAW_TABLES[REGISTRY], source.read(RAW_TABLES[REGISTRY]))


def build_models(
    warehouse: Warehouse,
    models: Sequence[Model] = ALL_MODELS,
    declarations: Declarations = DEFAULT_DECLARATIONS,
) -> None:
    """Publish each model once, in dependency order, replacing any existing version.

    Declared descriptions are attached to views as comments.
    """
    built: set[str] = set()

    def build(model: Model) -> None:
        if model.name not in built:
            if model.upstream:
                build(model.upstream)
            _publish_model(warehouse, model, declarations)
            built.add(model.name)

    for model in models:
        build(model)


def build_missing_models(
    warehouse: Warehouse,
    models: Sequence[Model],
    declarations: Declarations = DEFAULT_DECLARATIONS,
) -> None:
    """Publish models missing from the catalog. Without a metastore, views last only one session."""
    build_models(
        warehouse,
        [model for model in models if not warehouse.has(model.name)],
        declarations,
    )


def _publish_model(
    warehouse: Warehouse, model: Model, declarations: Declarations
) -> None:
    query = model.query
    if source := (model.upstream.name if model.upstream else model.source):
        if not warehouse.has(source):
            raise MissingInputError(
                f"{model.name} reads {source}, which has not been loaded"
            )
        require_columns(warehouse.read(source).columns, model.needs, source)
        query = query.replace("{source}", warehouse.full_name(source))
    if model.materialized == "table":
        warehouse.replace_table(model.name, warehouse.spark.sql(query))
    else:
        comment = declarations.descriptions.get((model.name, None))
        warehouse.replace_view(
            model.name, query, comment, declarations.of_columns(model.name)
        )


def describe_models(
    warehouse: Warehouse, models: Sequence[Model] = ALL_MODELS
) -> DataFrame:
    """Return each published model's materialization, upstream model, and row and column counts."""
    return union_by_name(
        measure_shape(warehouse.read(model.name)).select(
            F.lit(model.name).alias("model_name"),
            F.lit(warehouse.kind_of(model.name)).alias("materialized"),
            F.lit(model.upstream and model.upstream.name)
            .cast("string")
            .alias("depends_on"),
            "row_count",
            "column_count",
        )
        for model in models
    )


def build_from_registry(
    registry_df: DataFrame,
    models: Sequence[Model],
    run_time: datetime = DEFAULT_RUN_TIME,
    workspace: Workspace | None = None,
) -> Warehouse:
    """Load the latest snapshot into the raw table, build the models and return the warehouse."""
    warehouse = (workspace or Workspace.scratch(registry_df.sparkSession)).warehouse
    warehouse.replace_table(
        RAW_TABLES[REGISTRY], add_loaded_at(get_latest_snapshot(registry_df), run_time)
    )
    build_models(warehouse, models)
    return warehouse


def staging_model(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = DEFAULT_RUN_TIME,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Build and read the staging view, which standardizes column names but keeps duplicate IDs."""
    warehouse = build_from_registry(
        read_registry(spark, data_dir), [STAGING], run_time, workspace
    )
    return warehouse.read(STAGING.name)


def access_mart(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Return row counts and licensing rates by county and type. Status is case-sensitive."""
    registry_df = read_registry(spark, data_dir)
    return build_from_registry(registry_df, [MART], workspace=workspace).read(MART.name)


def model_build(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Publish all models in dependency order and describe them."""
    registry_df = read_registry(spark, data_dir)
    return describe_models(
        build_from_registry(registry_df, ALL_MODELS, workspace=workspace)
    )
