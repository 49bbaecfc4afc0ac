"""Approximate data profiling. Each task aggregates its rows into fixed-size sketches, so only the
sketches are shuffled, regardless of column cardinality."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from careroll.functions.columns import quoted_col
from careroll.functions.numbers import parse_quantity
from careroll.inputs import read_registry
from careroll.operators.facilities import get_listings
from careroll.settings import REGISTRY_COLUMNS

# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14

# The rank error of an approximate quantile is at most the row count divided by this value.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

FREE_TEXT_COLUMNS = (
    "facid",
    "facname",
    "zip",
    "city",
    "address",
    "contact_phone_number",
    "npi",
)


def _sketch_columns(df: DataFrame, sketches: dict[str, Column]) -> DataFrame:
    """Return the exact non-null ``value_count`` and a ``sketch`` per snapshot and column."""
    column_structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(quoted_col(name)).alias("value_count"),
            sketch.alias("sketch"),
        )
        for name, sketch in sketches.items()
    ]
    sketches_df = df.groupBy("snapshot_date").agg(
        F.array(*column_structs).alias("columns")
    )
    return sketches_df.select("snapshot_date", F.inline("columns"))


def estimate_distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate each column's distinct count, both per snapshot and cumulatively."""

    def hll_sketch(value: Column) -> Column:
        # Hash the values first because the sketch ignores empty strings.
        return F.hll_sketch_agg(
            F.when(value.isNotNull(), F.xxhash64(value)), DISTINCT_SKETCH_BITS
        )

    window = Window.partitionBy("column_name").orderBy("snapshot_date")
    return _sketch_columns(
        df, {name: hll_sketch(quoted_col(name)) for name in columns}
    ).select(
        "snapshot_date",
        "column_name",
        "value_count",
        F.hll_sketch_estimate("sketch").alias("distinct_estimate"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(window)).alias(
            "distinct_to_date"
        ),
    )


def estimate_capacity_quantiles(listings: DataFrame) -> DataFrame:
    """Estimate quantiles of valid capacity values per snapshot and facility type."""
    estimates = F.percentile_approx("beds", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        listings.withColumn("beds", parse_quantity("capacity"))
        .groupBy("snapshot_date", "facility_type")
        .agg(F.count("beds").alias("value_count"), estimates.alias("estimates"))
        .filter(F.col("value_count") > 0)
        .withColumns(
            {name: F.get("estimates", index) for index, name in enumerate(QUANTILES)}
        )
        .drop("estimates")
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], support: float
) -> DataFrame:
    """Find values with an estimated relative frequency of at least ``support``.

    Frequency is relative to the column's non-null count in each snapshot. The frequent-items
    sketch is sized to keep the frequency error below one fifth of ``support``.
    """
    top_k = math.ceil(2 / support)
    max_tracked = math.ceil(15 / support)
    sketches = {
        name: F.call_function(
            "approx_top_k", quoted_col(name), F.lit(top_k), F.lit(max_tracked)
        )
        for name in columns
    }
    return (
        _sketch_columns(df, sketches)
        .select("*", F.inline("sketch"))
        .filter(
            F.col("item").isNotNull()
            & (F.col("count") >= F.col("value_count") * support)
        )
        .select(
            "snapshot_date",
            "column_name",
            F.col("item").alias("column_value"),
            F.col("value_count").alias("column_total"),
            F.col("count").alias("count_estimate"),
        )
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-snapshot and cumulative distinct counts for each registry column."""
    return estimate_distinct_values(read_registry(spark, data_dir), REGISTRY_COLUMNS)


def approx_capacity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the capacity distribution of each facility type in every snapshot."""
    return estimate_capacity_quantiles(get_listings(read_registry(spark, data_dir)))


def approx_frequent_values(
    spark: SparkSession, data_dir: str, support: float = 0.0025
) -> DataFrame:
    """Find unusually frequent values, such as placeholders and shared switchboard numbers."""
    return find_frequent_values(
        read_registry(spark, data_dir), FREE_TEXT_COLUMNS, support
    )
