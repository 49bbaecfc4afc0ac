"""Intermediate stages of dataset profiling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careroll.functions.columns import concat_matching_names
from careroll.inputs import read_current_datasets, read_registry
from careroll.operators.profiling import (
    count_values,
    is_missing,
    measure_shape,
    get_existing_columns,
)
from careroll.plans.quality.profiles import for_each_table
from careroll.settings import DATASETS, KEY_COLUMNS
from careroll.sources.tables import read_table


def dataset_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of each current dataset."""
    return for_each_table(read_current_datasets(spark, data_dir), measure_shape)


def registry_key_columns(
    spark: SparkSession, data_dir: str, candidates: Sequence[str] = KEY_COLUMNS
) -> DataFrame:
    """Select the candidate columns that exist in the registry."""
    registry_df = read_registry(spark, data_dir)
    return registry_df.select(get_existing_columns(registry_df, candidates))


def key_value_counts(
    spark: SparkSession, data_dir: str, candidates: Sequence[str] = KEY_COLUMNS
) -> DataFrame:
    """Return counts for all values in the key columns, not just the most frequent."""
    return for_each_table(
        read_current_datasets(spark, data_dir),
        lambda df: count_values(df, get_existing_columns(df, candidates)),
    )


def missing_values_per_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns that profiling treats as missing in each registry row."""
    registry_df = read_registry(spark, data_dir)
    missing = concat_matching_names(
        {field.name: is_missing(field) for field in registry_df.schema}
    )
    return registry_df.select("src_row", missing.alias("missing_columns"))


def id_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return facility IDs from all datasets, keeping duplicates. Crosswalk rows have null dates."""

    def select_ids(df: DataFrame) -> DataFrame:
        snapshot_date = (
            F.col("snapshot_date") if "snapshot_date" in df.columns else F.lit(None)
        )
        return df.select("facid", snapshot_date.alias("snapshot_date"))

    return for_each_table(
        {name: read_table(spark, data_dir, name) for name in DATASETS}, select_ids
    )
