"""Propose corrections for malformed or missing values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careroll.functions.contacts import npi10, phone10, postal_area, zip5
from careroll.inputs import read_counties, read_facilities
from careroll.operators.areas import flag_area_matches
from careroll.operators.ranking import mode_from_counts
from careroll.operators.skew import HotKeys
from careroll.sources.scratch import materialize_with_metrics

# Maps each output column to its standardization function and source column.
CONTACT_RULES = {
    "zip5": (zip5, "zip_code"),
    "phone10": (phone10, "phone"),
    "npi10": (npi10, "npi"),
}


def standardize_contacts(facilities: DataFrame) -> DataFrame:
    """Add standardized contact columns and a per-row count of non-null but invalid inputs."""
    standardized_df = facilities.withColumns(
        {name: rule(source) for name, (rule, source) in CONTACT_RULES.items()}
    )
    invalid_flags = [
        (F.col(source).isNotNull() & F.col(name).isNull()).cast("int")
        for name, (_, source) in CONTACT_RULES.items()
    ]
    return standardized_df.withColumn("invalid_count", sum(invalid_flags))


def infer_counties_from_zip(facilities: DataFrame, counties: DataFrame) -> DataFrame:
    """Propose the ZIP code's most frequent county for each facility with no matching boundary."""
    addresses = facilities.select(
        "facility_id", "county_name", postal_area("zip_code").alias("postal_area")
    )
    flagged_df, metrics = materialize_with_metrics(
        flag_area_matches(addresses, "county_name", counties),
        lost=F.count_if(~F.col("is_placed")),
    )
    county_by_zip = (
        flagged_df.filter("is_placed")
        .groupBy("postal_area", "area_key")
        .count()
        .groupBy("postal_area")
        .agg(
            mode_from_counts("area_key", "count").alias("proposed_county"),
            F.max("count").alias("support_count"),
            F.sum("count").alias("peer_count"),
        )
    )
    unmatched_df = flagged_df.filter(~F.col("is_placed")).select(addresses.columns)
    return (
        HotKeys.of(unmatched_df, ["postal_area"], at_most=metrics["lost"])
        .join(unmatched_df, county_by_zip, ["postal_area"], "left")
        .select(
            "facility_id",
            "county_name",
            "proposed_county",
            "support_count",
            "peer_count",
        )
        .fillna(0)
    )


def contact_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each facility's standardized ZIP code, phone number and NPI."""
    contacts = standardize_contacts(read_facilities(spark, data_dir))
    return contacts.select("facility_id", *CONTACT_RULES, "invalid_count")


def county_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a county for each facility that would otherwise be excluded from the map."""
    return infer_counties_from_zip(
        read_facilities(spark, data_dir), read_counties(spark, data_dir)
    )
