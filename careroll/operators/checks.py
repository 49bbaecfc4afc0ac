"""Declarative data quality checks that report failures without modifying or filtering tables."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careroll.concurrency import map_concurrently
from careroll.errors import JOB_FAILURES
from careroll.functions.columns import quoted_col
from careroll.sources.tables import create_local_dataframe, union_by_name

log = logging.getLogger(__name__)


class Check(NamedTuple):
    """A data quality check on one model.

    ``not_null`` counts one failure per null row and ``unique`` one per duplicated non-null value.
    ``non_empty`` takes no column and counts one failure if the model has no rows.
    """

    model: str
    column: str | None
    name: Literal["not_null", "unique", "non_empty"]


@dataclass(frozen=True)
class CheckResults:
    """Failure counts per check. ``None`` means the check could not run and does not pass."""

    failures: dict[Check, int | None]

    @property
    def passed_count(self) -> int:
        """The number of checks that passed."""
        return sum(count == 0 for count in self.failures.values())

    @property
    def failure_count(self) -> int:
        """The total number of failures across all checks."""
        return sum(count or 0 for count in self.failures.values())

    @property
    def ok(self) -> bool:
        """Whether all checks passed."""
        return self.passed_count == len(self.failures)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the results as a DataFrame with one row per check."""
        return create_local_dataframe(
            spark,
            [(*check, count, count == 0) for check, count in self.failures.items()],
            "model_name string, column_name string, check_name string, failures long, "
            "passed boolean",
        )


def null_cells(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each row once per null in ``columns``, with that column's name in ``column_name``."""
    null_columns = [F.when(quoted_col(name).isNull(), name) for name in columns]
    failing_rows = df.filter(F.coalesce(*null_columns).isNotNull())
    return failing_rows.withColumn(
        "column_name", F.explode(F.array_compact(F.array(*null_columns)))
    )


def find_duplicate_values(
    df: DataFrame, column: str, within: Sequence[str] = ()
) -> DataFrame:
    """Return the duplicated non-null values in each group, with their count in ``n_records``."""
    return (
        df.filter(quoted_col(column).isNotNull())
        .groupBy(*within, quoted_col(column))
        .agg(F.count("*").alias("n_records"))
        .filter(F.col("n_records") > 1)
    )


def _count_failures(df: DataFrame, checks: Sequence[Check]) -> dict[Check, int]:
    """Count one model's failures, using one scan for all row checks plus one per ``unique``."""
    row_checks, results = [], []
    for index, check in enumerate(checks):
        if check.name == "unique":
            duplicates = find_duplicate_values(df, check.column)
            results.append(
                duplicates.agg(F.lit(index).alias("key"), F.count("*").alias("value"))
            )
        elif check.name == "not_null":
            row_checks += [F.lit(index), F.count_if(quoted_col(check.column).isNull())]
        elif check.name == "non_empty":
            row_checks += [F.lit(index), (F.count("*") == 0).cast("long")]
        else:
            raise ValueError(f"Unknown check {check.name!r}")
    if row_checks:
        counts = df.agg(F.create_map(*row_checks).alias("counts"))
        results.append(counts.select(F.explode("counts")))
    return (
        {checks[index]: count for index, count in union_by_name(results).collect()}
        if results
        else {}
    )


def run_checks(
    spark: SparkSession, read_model: Callable[[str], DataFrame], checks: Sequence[Check]
) -> CheckResults:
    """Run all checks without stopping on failure, loading models by name with ``read_model``."""

    def check_model(model: str) -> dict[Check, int]:
        try:
            df = read_model(model)
            columns = {None, *df.columns}
            runnable = [
                check
                for check in checks
                if check.model == model and check.column in columns
            ]
            return _count_failures(df, runnable)
        except JOB_FAILURES as error:
            log.error("Could not check %s: %s", model, error)
            return {}

    failures = dict.fromkeys(checks)
    for model_failures in map_concurrently(
        spark, check_model, {check.model for check in checks}
    ):
        failures.update(model_failures)
    results = CheckResults(failures)
    status = "success" if results.ok else "failure"
    log.info("%d of %d checks passed: %s", results.passed_count, len(failures), status)
    return results
