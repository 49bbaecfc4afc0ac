"""Reconcile published counts by reporting rows dropped in cleaning and the effect of each rule."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careroll.functions.columns import quoted_col, concat_matching_names
from careroll.functions.numbers import percent
from careroll.inputs import read_counties, read_facilities, read_registry
from careroll.operators.areas import flag_area_matches
from careroll.operators.checks import find_duplicate_values
from careroll.operators.facilities import (
    get_snapshot_facilities,
    is_licensed,
    get_listings,
    standardize,
    filter_with_county,
    filter_with_id,
)
from careroll.operators.licensing import SUMMARY_KEYS
from careroll.operators.sampling import stratified_sample
from careroll.operators.skew import HotKeys
from careroll.operators.timeline import get_latest_snapshot
from careroll.plans.transform.cleaning import REQUIRED_COLUMNS
from careroll.settings import LICENSED
from careroll.sources.scratch import materialize_with_metrics


def reconcile_mart_with_summary(snapshot: DataFrame) -> DataFrame:
    """Compare mart and clean summary counts per county and facility type for one raw snapshot."""
    is_cleaned = F.col("is_kept")
    is_exact_match = F.col("licensed_certified").eqNullSafe(LICENSED)
    staged_df = standardize(filter_with_id(snapshot)).withColumn(
        "is_kept", F.lit(False)
    )
    cleaned_df = get_snapshot_facilities(snapshot).withColumn("is_kept", F.lit(True))
    counts = (
        filter_with_county(staged_df.unionByName(cleaned_df))
        .groupBy(*SUMMARY_KEYS)
        .agg(
            F.count_if(~is_cleaned).alias("mart_total"),
            F.count_if(~is_cleaned & is_exact_match).alias("mart_licensed"),
            F.count_if(is_cleaned).alias("clean_total"),
            F.count_if(is_cleaned & is_licensed()).alias("clean_licensed"),
            F.count_if(is_cleaned & is_licensed() & ~is_exact_match).alias("case_only"),
        )
    )
    return counts.withColumn(
        "agrees", F.expr("mart_total = clean_total AND mart_licensed = clean_licensed")
    )


def reconcile_row_counts(registry: DataFrame, counties: DataFrame) -> DataFrame:
    """Count the rows dropped at each step between the raw registry and the map, per snapshot."""
    has_id = F.col("has_id")
    id_count = F.col("ids")
    raw_rows = F.col("raw_rows")
    first_county = F.min_by("county_name", "src_row")
    county_counts = (
        registry.groupBy("facid", "snapshot_date")
        .agg(F.count("*").alias("raw_rows"), first_county.alias("county_name"))
        .groupBy(
            "snapshot_date", "county_name", F.col("facid").isNotNull().alias("has_id")
        )
        .agg(F.sum(raw_rows).alias("raw_rows"), F.count("facid").alias("ids"))
    )
    has_county = F.col("county_name").isNotNull()
    has_boundary = F.col("is_placed")
    count_exprs = {
        "raw_rows": raw_rows,
        "null_id_rows": F.when(~has_id, raw_rows),
        "duplicate_rows": F.when(has_id, raw_rows - id_count),
        "no_county_rows": F.when(~has_county, id_count),
        "no_boundary_rows": F.when(has_county & ~has_boundary, id_count),
        "mapped_rows": F.when(has_boundary, id_count),
    }
    return (
        flag_area_matches(county_counts, "county_name", counties)
        .groupBy("snapshot_date")
        .agg(
            *[
                F.zeroifnull(F.sum(expr)).alias(name)
                for name, expr in count_exprs.items()
            ]
        )
    )


def find_conflicts(snapshot: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the distinct versions of each duplicated id and list the conflicting columns."""
    value_cols = [quoted_col(name) for name in columns]
    version_count = F.count("*")
    df = filter_with_id(snapshot).select("src_row", "facid", *value_cols)
    duplicate_ids, metrics = materialize_with_metrics(
        find_duplicate_values(df, "facid"), most=F.zeroifnull(F.max("n_records"))
    )
    versions = (
        HotKeys.of(df, ["facid"], at_most=metrics["most"])
        .join(df, duplicate_ids, ["facid"], "semi")
        .groupBy("facid", *value_cols)
        .agg(F.count("*").alias("copies"), F.min("src_row").alias("first_row"))
    )
    conflict_conditions = {
        name: (F.min(col) != F.max(col)) | F.count(col).between(1, version_count - 1)
        for name, col in zip(columns, value_cols)
    }
    return versions.groupBy(F.col("facid").alias("facility_id")).agg(
        F.sum("copies").alias("row_count"),
        F.min("first_row").alias("kept_src_row"),
        version_count.alias("version_count"),
        concat_matching_names(conflict_conditions).alias("conflict_columns"),
    )


def compare_status_rules(listings: DataFrame) -> DataFrame:
    """Count licensed facilities per snapshot and county under four progressively looser rules."""
    trimmed_status = F.trim("license_status")
    rules = {
        "exact_count": F.col("licensed_certified") == LICENSED,
        "upper_count": is_licensed(),
        "trimmed_count": trimmed_status == LICENSED,
        "prefix_count": trimmed_status.startswith(LICENSED),
    }
    counts = (
        filter_with_county(listings)
        .groupBy("snapshot_date", "county")
        .agg(
            F.count("*").alias("total_facilities"),
            *[F.count_if(rule).alias(name) for name, rule in rules.items()],
        )
    )
    count_diff = F.col("prefix_count") - F.col("exact_count")
    return counts.withColumn("rate_gap_pct", percent(count_diff, "total_facilities"))


def path_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report discrepancies between the clean summary and the warehouse mart, and their causes."""
    return reconcile_mart_with_summary(
        get_latest_snapshot(read_registry(spark, data_dir))
    )


def row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each snapshot's raw row count into mapped rows and dropped rows by reason."""
    return reconcile_row_counts(
        read_registry(spark, data_dir), read_counties(spark, data_dir)
    )


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the duplicates dropped from the latest snapshot and their conflicting columns."""
    compare_columns = [name for name in REQUIRED_COLUMNS if name != "facid"]
    return find_conflicts(
        get_latest_snapshot(read_registry(spark, data_dir)), compare_columns
    )


def status_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much inconsistent status spelling lowers the licensing rate."""
    return compare_status_rules(get_listings(read_registry(spark, data_dir)))


def audit_sample(
    spark: SparkSession, data_dir: str, seed: int = 0, one_in: int = 20
) -> DataFrame:
    """Return a reproducible random sample, stratified by county, for manual review."""
    facilities = read_facilities(spark, data_dir).select(
        "facility_id", "county", "facility_name", "license_status"
    )
    return stratified_sample(facilities, "county", "facility_id", one_in, seed)
