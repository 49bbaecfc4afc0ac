"""Facility counts and licensing rates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careroll.functions.numbers import percent
from careroll.operators.facilities import is_licensed, filter_with_county

SUMMARY_KEYS = ("county", "facility_type")
SUMMARY_SCHEMA = (
    "county string, facility_type string, total_facilities long, licensed_count long, "
    "compliance_rate_pct double"
)


def licensing_measures(licensed: Column | None = None) -> list[Column]:
    """Return the aggregates for a licensing summary. A null status counts only toward the total."""
    total = F.count("*")
    licensed_count = F.count_if(is_licensed() if licensed is None else licensed)
    return [
        total.alias("total_facilities"),
        licensed_count.alias("licensed_count"),
        percent(licensed_count, total).alias("compliance_rate_pct"),
    ]


def summarize_licensing(
    facilities: DataFrame,
    licensed: Column | None = None,
    keys: Sequence[str] = SUMMARY_KEYS,
) -> DataFrame:
    """Compute the total, licensed count and rate per group, excluding rows with a null county.

    ``licensed`` overrides the default predicate, for example with
    ``F.col("license_status").startswith("LICENSED")``.
    """
    return (
        filter_with_county(facilities).groupBy(*keys).agg(*licensing_measures(licensed))
    )


def sort_for_report(summary: DataFrame) -> DataFrame:
    """Sort by county, then by facility count descending, breaking ties by facility type."""
    return summary.orderBy(
        "county", F.desc("total_facilities"), F.asc_nulls_last("facility_type")
    )


def county_totals(summary: DataFrame) -> DataFrame:
    """Aggregate a summary to one ``total`` per county."""
    return summary.groupBy("county").agg(F.sum("total_facilities").alias("total"))


def largest_counties(summary: DataFrame, count: int = 10) -> DataFrame:
    """Return the top counties by facility count with their ``area_rank``, breaking ties by name."""
    sort_key = F.struct((-F.col("total")).alias("smallness"), "county", "total")
    top_counties = county_totals(summary).orderBy(sort_key).limit(count)
    ranked = top_counties.agg(F.sort_array(F.collect_list(sort_key)).alias("leaders"))
    return ranked.select(F.posexplode("leaders").alias("place", "leader")).select(
        "leader.county", "leader.total", (F.col("place") + 1).alias("area_rank")
    )
