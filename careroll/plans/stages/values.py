"""The output of each transformation rule per distinct raw value, with row counts."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careroll.functions.numbers import parse_number
from careroll.functions.text import strip
from careroll.inputs import read_registry
from careroll.operators.facilities import is_licensed, standardize
from careroll.settings import REGISTRY


def count_rule_results(
    df: DataFrame, column: str, rule: Callable[[Column], Column]
) -> DataFrame:
    """Return each distinct ``raw_value`` in a column with its rule ``result`` and ``row_count``."""
    raw_value = F.col("raw_value")
    counts_df = df.groupBy(F.col(column).alias("raw_value")).agg(
        F.count("*").alias("row_count")
    )
    return counts_df.select(raw_value, rule(raw_value).alias("result"), "row_count")


def lower_cased_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert county names to lowercase."""
    return count_rule_results(read_registry(spark, data_dir), "county_name", F.lower)


def trimmed_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing spaces (but not tabs) from county names, as the summary does."""
    return count_rule_results(read_registry(spark, data_dir), "county_name", F.trim)


def stripped_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip all leading and trailing whitespace from county names, as the map does."""
    return count_rule_results(read_registry(spark, data_dir), "county_name", strip)


def upper_cased_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert license statuses to uppercase."""
    return count_rule_results(
        read_registry(spark, data_dir), "licensed_certified", F.upper
    )


def statuses_counted_as_licensed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each status to 1 if the summary counts it as licensed, otherwise null."""
    counts_df = standardize(
        read_registry(spark, data_dir).groupBy("licensed_certified").count()
    )
    flagged_df = counts_df.select(
        "licensed_certified", F.when(is_licensed(), 1), "count"
    )
    return flagged_df.toDF("raw_value", "result", "row_count")


def parsed_capacities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse capacities as 32-bit floats. Non-numeric values become null."""
    registry_df = read_registry(spark, data_dir)
    return count_rule_results(
        registry_df, "capacity", lambda col: parse_number(col, "float")
    )


def snapshot_file_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the file name for each snapshot date."""
    return count_rule_results(
        read_registry(spark, data_dir),
        "snapshot_date",
        lambda col: F.date_format(col, f"'{REGISTRY}_'yyyyMMdd'.csv'"),
    )


def arrival_times_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format ``received_at`` as an ISO string so it can be compared with ``processed_at``."""

    def to_iso_string(ts: Column) -> Column:
        # date_format would convert via the session time zone and shift timestamps in a DST gap.
        date_str = ts.cast("date").cast("string")
        seconds = F.date_part(F.lit("second"), ts)
        return F.format_string(
            "%sT%02d:%02d:%09.6f",
            date_str,
            F.hour(ts),
            F.minute(ts),
            seconds.cast("double"),
        )

    return count_rule_results(
        read_registry(spark, data_dir), "received_at", to_iso_string
    )
