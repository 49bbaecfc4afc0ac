"""The dashboard's star schema: one fact row per facility and snapshot, and three dimensions.

Surrogate keys are hashes of the dimension values. They are therefore stable across runs and can
be added to the facts without a join, regardless of skew in county, type or status.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careroll.concurrency import map_concurrently
from careroll.errors import RegistryError
from careroll.functions.numbers import parse_number
from careroll.inputs import read_registry
from careroll.operators.checks import find_duplicate_values
from careroll.operators.facilities import get_listings, service_name, filter_with_id
from careroll.operators.skew import join_lookup
from careroll.operators.timeline import Calendar
from careroll.settings import SERVICES
from careroll.sources.scratch import materialize
from careroll.sources.tables import read_table
from careroll.sources.warehouse import Warehouse
from careroll.sources.workspace import Workspace

FACT_TABLE = "fact_facility"

# Maps each dimension table to its surrogate key and standardized attribute column.
DIMENSIONS = {
    "dim_county": ("county_key", "county"),
    "dim_facility_type": ("type_key", "facility_type"),
    "dim_license_status": ("status_key", "license_status"),
}


def _surrogate_key(column: str) -> Column:
    return F.xxhash64(F.isnull(column), column)


def enrich_listings(listings_df: DataFrame, services_df: DataFrame) -> DataFrame:
    """Return each listing with its dimension keys and values, capacity and ``service_count``.

    Services are joined as of the listing date, using the latest services snapshot on or before it.
    The count is null if no such snapshot exists.
    """
    service_counts_df = (
        filter_with_id(services_df)
        .filter(service_name() != "")
        .groupBy(
            F.col("snapshot_date").alias("in_force"),
            F.col("facid").alias("facility_id"),
        )
        .agg(F.count_distinct(service_name()).alias("offered"))
    )
    as_of_df = listings_df.withColumn(
        "in_force", Calendar.of(services_df).in_force(F.col("snapshot_date"))
    )
    return as_of_df.join(service_counts_df, ["facility_id", "in_force"], "left").select(
        "snapshot_date",
        "facility_id",
        *[
            col
            for key, attr in DIMENSIONS.values()
            for col in (_surrogate_key(attr).alias(key), attr)
        ],
        parse_number("capacity", "float").alias("capacity"),
        F.when(F.col("in_force").isNotNull(), F.zeroifnull("offered")).alias(
            "service_count"
        ),
    )


def publish_star_schema(warehouse: Warehouse, enriched_df: DataFrame) -> None:
    """Add new dimension values before overwriting the facts, to preserve referential integrity."""
    enriched_df = materialize(enriched_df)

    def publish_dimension(table: str) -> None:
        dim_df = enriched_df.select(*DIMENSIONS[table])
        if warehouse.has(table):
            dim_df = dim_df.unionByName(warehouse.read(table))
        dim_df = materialize(dim_df.distinct())
        if not find_duplicate_values(dim_df, dim_df.columns[0]).isEmpty():
            raise RegistryError(f"Two values of {table} have the same key")
        warehouse.replace_table(table, dim_df)

    map_concurrently(warehouse.spark, publish_dimension, DIMENSIONS)
    warehouse.replace_table(
        FACT_TABLE, enriched_df.drop(*[attr for _, attr in DIMENSIONS.values()])
    )


def read_star_schema(warehouse: Warehouse) -> DataFrame:
    """Read the published fact table and join it to its dimensions."""
    fact_df = warehouse.read(FACT_TABLE)
    for table, (key, _) in DIMENSIONS.items():
        dim_df = warehouse.read(table)
        fact_df = join_lookup(fact_df, dim_df, [key], dim_df.count())
    return fact_df


def dashboard_star(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Publish the star schema for all snapshots and return the facts joined to their dimensions."""
    warehouse = (workspace or Workspace.scratch(spark)).warehouse
    listings_df = get_listings(read_registry(spark, data_dir))
    enriched_df = enrich_listings(listings_df, read_table(spark, data_dir, SERVICES))
    publish_star_schema(warehouse, enriched_df)
    return read_star_schema(warehouse).select(enriched_df.columns)
