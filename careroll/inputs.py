"""Readers for the common inputs of the built-in queries, loaded from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from careroll.operators.areas import get_state_areas
from careroll.operators.facilities import (
    get_current_facilities,
    partition_listings_by_facility,
)
from careroll.operators.timeline import Calendar, get_latest_snapshot
from careroll.settings import (
    COUNTY_BOUNDARIES,
    CROSSWALK,
    PLACE_FEATURES,
    REGISTRY,
    SERVICES,
)
from careroll.sources.geojson import parse_features, to_boundaries
from careroll.sources.tables import read_table, repartition_for_parallelism


def read_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw rows of all registry snapshots."""
    return read_table(spark, data_dir, REGISTRY)


def read_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one standardized row per facility from the latest snapshot."""
    return get_current_facilities(read_registry(spark, data_dir))


def read_history(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Calendar]:
    """Return the listings of all snapshots, partitioned by facility, and the snapshot calendar."""
    registry = read_registry(spark, data_dir)
    return partition_listings_by_facility(registry), Calendar.of(registry)


def read_current_datasets(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the current state of each dataset. The crosswalk is cumulative, so it is read in full."""
    return {
        REGISTRY: get_latest_snapshot(read_registry(spark, data_dir)),
        SERVICES: get_latest_snapshot(read_table(spark, data_dir, SERVICES)),
        CROSSWALK: read_table(spark, data_dir, CROSSWALK),
    }


def read_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the county boundaries of the registry's state, with their ``area_key``."""
    return get_state_areas(read_table(spark, data_dir, COUNTY_BOUNDARIES))


def read_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse every line of the city boundary file."""
    return parse_features(
        repartition_for_parallelism(
            read_table(spark, data_dir, PLACE_FEATURES), "line_id"
        )
    )


def read_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid city boundaries of the registry's state, with their ``area_key``."""
    return get_state_areas(to_boundaries(read_places(spark, data_dir)))
