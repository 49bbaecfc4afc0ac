"""Exact profiles of the stored tables and drift detection between snapshots."""

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careroll.functions.columns import array_literal
from careroll.functions.numbers import percent
from careroll.inputs import read_current_datasets, read_registry
from careroll.operators.profiling import (
    top_values_per_group,
    count_values,
    get_existing_columns,
    profile_nulls,
    unpivot_columns,
)
from careroll.operators.timeline import Calendar
from careroll.settings import KEY_COLUMNS, REGISTRY, REGISTRY_COLUMNS, SERVICES
from careroll.sources.tables import read_table, create_local_dataframe, union_by_name

# Compare long histories in batches to limit the number of per-snapshot count columns.
COMPARISONS_PER_SCAN = 12
DRIFT_SCHEMA = (
    "snapshot_date date, column_name string, previous_date date, null_pct double, "
    "previous_null_pct double, new_values long, distance double"
)


def for_each_table(
    tables: Mapping[str, DataFrame], report_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``report_fn`` to each table and union the results, tagged with ``table_name``."""
    return union_by_name(
        report_fn(df).select(F.lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )


def _compare_snapshots(
    rows: DataFrame, columns: Sequence[str], row_counts: Sequence[tuple[date, int]]
) -> DataFrame:
    """Compute drift between consecutive snapshots, given as (date, row count) pairs.

    Each distinct value becomes one row with a count per snapshot. This needs one shuffle and no
    sort, and frequent values are aggregated map-side. Each column is scanned by separate tasks,
    so no task holds the distinct values of every column in its file split at once.
    """
    snapshot_date = F.col("snapshot_date")
    is_null = F.col("column_value").isNull()
    batch_df = rows.filter(snapshot_date.between(row_counts[0][0], row_counts[-1][0]))
    value_counts = (
        union_by_name(
            unpivot_columns(batch_df, [name], ["snapshot_date"]) for name in columns
        )
        .groupBy("column_name", "column_value")
        .agg(
            *[
                F.count_if(snapshot_date == day).alias(f"on_{day:%Y%m%d}")
                for day, _ in row_counts
            ]
        )
    )

    def null_pct(count: Column, total: int) -> Column:
        return percent(F.sum(F.when(is_null, count).otherwise(0)), F.lit(total), 1)

    comparisons = []
    for (prev_date, prev_total), (curr_date, curr_total) in pairwise(row_counts):
        prev_count = F.col(f"on_{prev_date:%Y%m%d}")
        curr_count = F.col(f"on_{curr_date:%Y%m%d}")
        # Cross-multiply the counts before dividing so that equal proportions cancel exactly.
        abs_diff_sum = F.sum(
            F.abs(curr_count * float(prev_total) - prev_count * float(curr_total))
        )
        comparison = F.struct(
            F.lit(curr_date).alias("snapshot_date"),
            F.col("column_name"),
            F.lit(prev_date).alias("previous_date"),
            null_pct(curr_count, curr_total).alias("null_pct"),
            null_pct(prev_count, prev_total).alias("previous_null_pct"),
            F.count_if(~is_null & (prev_count == 0) & (curr_count > 0)).alias(
                "new_values"
            ),
            F.least(abs_diff_sum / (2.0 * prev_total * curr_total), F.lit(1.0)).alias(
                "distance"
            ),
        )
        comparisons.append(comparison)
    drift_df = value_counts.groupBy("column_name").agg(
        F.array(*comparisons).alias("steps")
    )
    return drift_df.select(F.inline("steps"))


def measure_drift(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compare each column of each snapshot with the previous snapshot.

    ``distance`` is the total variation distance between the two value distributions: 0 if they
    are identical and 1 if they are disjoint.
    """
    row_counts = (
        sorted(rows.groupBy("snapshot_date").count().collect()) if columns else []
    )
    batches = [
        _compare_snapshots(
            rows, columns, row_counts[start : start + COMPARISONS_PER_SCAN + 1]
        )
        for start in range(0, len(row_counts) - 1, COMPARISONS_PER_SCAN)
    ]
    return (
        union_by_name(batches)
        if batches
        else create_local_dataframe(rows.sparkSession, [], DRIFT_SCHEMA)
    )


def audit_delivery(rows: DataFrame) -> DataFrame:
    """Report each snapshot's late rows and rows received after a newer snapshot began arriving.

    The first scan collects the earliest arrival time per snapshot. The second uses these times as
    an array literal, so the rows only need an aggregation and no join on snapshot date.
    """
    snapshot_date = F.col("snapshot_date")
    received_at = F.col("received_at")
    first_arrivals = sorted(
        rows.groupBy(snapshot_date).agg(F.min(received_at)).collect()
    )
    calendar = Calendar(tuple(day for day, _ in first_arrivals))
    suffix_min_arrivals = list(
        accumulate((ts for _, ts in reversed(first_arrivals)), min)
    )[::-1]
    cutoff_times = array_literal(suffix_min_arrivals, "timestamp_ntz")
    superseded_at = F.get(cutoff_times, calendar.number(snapshot_date))
    return rows.groupBy(snapshot_date).agg(
        F.count("*").alias("row_count"),
        F.min(received_at).alias("first_received"),
        F.max(received_at).alias("last_received"),
        F.count_if(received_at.cast("date") > snapshot_date).alias("late_rows"),
        F.max(F.datediff(received_at.cast("date"), snapshot_date)).alias(
            "max_delay_days"
        ),
        F.count_if(received_at > superseded_at).alias("superseded_rows"),
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and null counts for every column of the three current datasets."""
    return for_each_table(read_current_datasets(spark, data_dir), profile_nulls)


def top_values(
    spark: SparkSession,
    data_dir: str,
    candidates: Sequence[str] = KEY_COLUMNS,
    top_n: int = 5,
) -> DataFrame:
    """Return the most frequent values of each candidate column present in each dataset."""
    value_counts = for_each_table(
        read_current_datasets(spark, data_dir),
        lambda rows: count_values(rows, get_existing_columns(rows, candidates)),
    )
    return top_values_per_group(value_counts, ["table_name", "column_name"], top_n)


def profile_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each registry column's drift between snapshots to detect faulty deliveries."""
    return measure_drift(read_registry(spark, data_dir), REGISTRY_COLUMNS)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the registry and services tables for late-arriving rows."""
    tables = {name: read_table(spark, data_dir, name) for name in (REGISTRY, SERVICES)}
    return for_each_table(tables, audit_delivery)
