"""Reports on facility changes between consecutive snapshots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from careroll.functions.columns import concat_matching_names
from careroll.functions.numbers import percent
from careroll.inputs import read_history
from careroll.operators.timeline import Calendar, build_snapshot_transitions

DIFF_COLUMNS = (
    "facility_name",
    "facility_type",
    "county",
    "license_status",
    "address",
    "capacity",
)


def diff_snapshots(
    listings: DataFrame, calendar: Calendar, columns: Sequence[str] = DIFF_COLUMNS
) -> DataFrame:
    """Return added, removed and changed facilities, with the names of any changed columns."""
    before, after = F.col("before"), F.col("after")
    change_type = (
        F.when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("changed")
    )
    changed_columns = concat_matching_names(
        {name: ~before[name].eqNullSafe(after[name]) for name in columns}
    )
    return (
        build_snapshot_transitions(listings, calendar, "facility_id", columns)
        .filter(~before.eqNullSafe(after))
        .select(
            "snapshot_date",
            "facility_id",
            change_type.alias("change_type"),
            F.when(change_type == "changed", changed_columns).alias("changed_columns"),
        )
    )


def decompose_county_changes(listings: DataFrame, calendar: Calendar) -> DataFrame:
    """Break down each county's change in facility count into openings, closings and moves."""
    before = F.col("before")
    after = F.col("after")
    county = F.col("county")
    was_in_county = before.eqNullSafe(F.struct(county))
    is_in_county = after.eqNullSafe(F.struct(county))
    metric_conditions = {
        "previous_total": was_in_county,
        "opened": before.isNull(),
        "closed": after.isNull(),
        "moved_in": before.isNotNull() & ~was_in_county,
        "moved_out": after.isNotNull() & ~is_in_county,
        "total_facilities": is_in_county,
    }
    aggregations = [
        F.sum(F.when(condition, F.col("count")).otherwise(0)).alias(name)
        for name, condition in metric_conditions.items()
    ]
    affected_counties = F.array_distinct(F.array_compact(F.array(before, after)))
    return (
        build_snapshot_transitions(listings, calendar, "facility_id", ["county"])
        .groupBy("snapshot_date", before, after)
        .count()
        .select("*", F.inline(affected_counties))
        .groupBy("snapshot_date", county)
        .agg(*aggregations)
    )


def count_status_transitions(listings: DataFrame, calendar: Calendar) -> DataFrame:
    """Count license status transitions between consecutive snapshots, including delistings."""
    counts = (
        build_snapshot_transitions(
            listings, calendar, "facility_id", ["license_status"]
        )
        .filter(F.col("before").isNotNull())
        .groupBy(
            F.col("before.license_status").alias("from_status"),
            F.col("after.license_status").alias("to_status"),
            F.col("after").isNull().alias("delisted"),
        )
        .agg(F.count("*").alias("transition_count"))
    )
    from_status_total = F.sum("transition_count").over(
        Window.partitionBy("from_status")
    )
    return counts.withColumn(
        "share_pct", percent("transition_count", from_status_total)
    )


def compute_cohort_retention(listings: DataFrame, calendar: Calendar) -> DataFrame:
    """Compute retention per snapshot for cohorts keyed by first listing date and initial type."""
    day = F.col("snapshot_date")
    cohort_date = F.col("cohort_date")
    running_window = Window.partitionBy("facility_id").orderBy(day)
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    has_no_gaps = (
        F.col("times_listed") == calendar.number(day) - calendar.number(cohort_date) + 1
    )
    counts = F.struct(
        F.count("*").alias("listed"), F.count_if(has_no_gaps).alias("unbroken")
    )
    cohorts = (
        listings.select(
            day,
            F.first(day).over(running_window).alias("cohort_date"),
            F.first("facility_type").over(running_window).alias("facility_type"),
            F.row_number().over(running_window).alias("times_listed"),
        )
        .groupBy(cohort_date, "facility_type", day)
        .agg(counts.alias("counts"))
        .groupBy(cohort_date, "facility_type")
        .agg(
            F.map_from_entries(F.collect_list(F.struct(day, "counts"))).alias("by_date")
        )
    )
    initial, current = (F.try_element_at("by_date", key) for key in (cohort_date, day))
    retention_dates = F.filter(calendar.as_array(), lambda d: d >= cohort_date)
    return cohorts.withColumn("snapshot_date", F.explode(retention_dates)).select(
        cohort_date,
        "facility_type",
        day,
        initial["listed"].alias("cohort_size"),
        F.zeroifnull(current["listed"]).alias("listed_count"),
        F.zeroifnull(current["unbroken"]).alias("unbroken_count"),
        percent(F.zeroifnull(current["listed"]), initial["listed"]).alias(
            "retention_pct"
        ),
    )


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a change feed from the full snapshots."""
    return diff_snapshots(*read_history(spark, data_dir))


def county_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report openings, closings and moves per county and snapshot."""
    return decompose_county_changes(*read_history(spark, data_dir))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report license status transitions between consecutive snapshots."""
    return count_status_transitions(*read_history(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retention for each cohort of newly listed facilities."""
    return compute_cohort_retention(*read_history(spark, data_dir))
