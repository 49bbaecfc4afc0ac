"""Schema-agnostic data profiling. Each profile is computed in a single scan."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField

from careroll.functions.columns import quoted_col
from careroll.functions.numbers import percent
from careroll.operators.ranking import top_per_group


def is_missing(field: StructField) -> Column:
    """Check whether a value is null, or NaN in a floating-point column."""
    value = quoted_col(field.name)
    if isinstance(field.dataType, (FloatType, DoubleType)):
        return value.isNull() | F.isnan(value)
    return value.isNull()


def get_existing_columns(rows: DataFrame, candidates: Sequence[str]) -> list[str]:
    """Return the distinct candidates that exactly match a column name, preserving their order."""
    columns = set(rows.columns)
    return [name for name in dict.fromkeys(candidates) if name in columns]


def measure_shape(rows: DataFrame) -> DataFrame:
    """Return a single row with ``row_count`` and ``column_count``."""
    return rows.agg(
        F.count("*").alias("row_count"), F.lit(len(rows.columns)).alias("column_count")
    )


def profile_nulls(rows: DataFrame) -> DataFrame:
    """Count missing values per column. ``null_pct`` is null for an empty table."""
    counts = rows.agg(
        F.count("*").alias("row_count"),
        F.array(*[F.count_if(is_missing(field)) for field in rows.schema]).alias(
            "missing"
        ),
    )
    return counts.select(
        "row_count", F.posexplode("missing").alias("at", "null_count")
    ).select(
        F.get(F.lit(rows.columns), F.col("at")).alias("column_name"),
        (F.col("at") + 1).alias("column_position"),
        "row_count",
        "null_count",
        percent("null_count", "row_count", 1).alias("null_pct"),
    )


def unpivot_columns(
    rows: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to long format: ``id_columns``, ``column_name`` and a string ``column_value``."""
    cells = F.array(
        *[F.struct(F.lit(name), quoted_col(name).cast("string")) for name in columns]
    )
    cell_type = "array<struct<column_name:string, column_value:string>>"
    return rows.select(*id_columns, F.inline(cells.cast(cell_type)))


def count_values(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``value_count`` of each distinct non-null value in each column."""
    return (
        unpivot_columns(rows, columns)
        .filter(F.col("column_value").isNotNull())
        .groupBy("column_name", "column_value")
        .agg(F.count("*").alias("value_count"))
    )


def top_values_per_group(
    counts: DataFrame, keys: Sequence[str], limit: int = 5
) -> DataFrame:
    """Return each group's most frequent values from value counts. Ties go to the smaller value."""
    order_by = [F.desc("value_count"), "column_value"]
    ranked = top_per_group(counts, keys, order_by, limit, "value_rank")
    return ranked.select(*keys, "value_rank", "column_value", "value_count")
