"""Join aggregates to boundaries by area name and prepare the result for a choropleth map."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careroll.functions.numbers import min_max_scale
from careroll.functions.text import name_key
from careroll.operators.skew import broadcast_if_small
from careroll.settings import STATE_CODE


def get_state_areas(boundaries: DataFrame, state_code: str = STATE_CODE) -> DataFrame:
    """Filter boundaries by exact state code and add the ``area_key`` join key."""
    state_boundaries = boundaries.filter(F.col("statefp") == state_code)
    return state_boundaries.withColumn("area_key", name_key("area_name"))


def aggregate_by_area(df: DataFrame, name_column: str, **totals: Column) -> DataFrame:
    """Aggregate by normalized area name so that the join key is unique before the join."""
    aggregates = [total.alias(name) for name, total in totals.items()]
    grouped = df.filter(F.col(name_column).isNotNull()).groupBy(
        name_key(name_column).alias("area_key")
    )
    return grouped.agg(*aggregates)


def join_totals(areas: DataFrame, totals: DataFrame) -> DataFrame:
    """Left join totals to areas. Unmatched areas get nulls and unmatched totals are dropped."""
    return areas.join(totals, "area_key", "left")


def join_totals_or_zero(areas: DataFrame, totals: DataFrame) -> DataFrame:
    """Apply ``join_totals`` and fill missing totals with zero."""
    total_columns = [name for name in totals.columns if name != "area_key"]
    return join_totals(areas, totals).fillna(0, total_columns)


def flag_area_matches(df: DataFrame, name_column: str, areas: DataFrame) -> DataFrame:
    """Add ``area_key`` and an ``is_placed`` flag that is true if the name matches an area."""
    area_keys = areas.select("area_key").distinct().withColumn("is_placed", F.lit(True))
    keyed = df.withColumn("area_key", name_key(name_column))
    flagged = keyed.join(
        broadcast_if_small(area_keys, areas.count()), "area_key", "left"
    )
    return flagged.fillna({"is_placed": False})


def largest_areas(layer: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` areas by total, breaking ties by lowest ``boundary_id``."""
    return layer.orderBy(F.desc("total_facilities"), "boundary_id").limit(count)


def shade_and_label(layer: DataFrame, label_count: int = 10) -> DataFrame:
    """Add ``shade``, the total min-max scaled to [0, 1], and flag the top areas in ``is_labeled``.

    The layer is read three times, so materialize it first if it is expensive to compute.
    """
    total = F.col("total_facilities")
    bounds = layer.agg(
        F.struct(F.min(total).alias("low"), F.max(total).alias("high"))
    ).scalar()
    labeled_ids = (
        largest_areas(layer, label_count).agg(F.collect_list("boundary_id")).scalar()
    )
    return layer.withColumns(
        {
            "shade": min_max_scale(total, bounds["low"], bounds["high"]),
            "is_labeled": F.array_contains(labeled_ids, F.col("boundary_id")),
        }
    )


def format_count(total: Column) -> Column:
    """Format a count with thousands separators."""
    return F.format_number(total, 0)


def format_label(name: Column, total: Column) -> Column:
    """Format a two-line label with the name above the total."""
    return F.concat(name, F.lit("\n"), format_count(total))
