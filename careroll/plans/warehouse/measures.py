"""Views that cast the raw tables' measures to numeric types. Other columns remain strings."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careroll.functions.columns import quoted_col, quote_name
from careroll.functions.numbers import DECIMAL_NUMBER
from careroll.plans.ingest.loading import load_raw_tables
from careroll.settings import DEFAULT_RUN_TIME, MEASURES
from careroll.sources.downloads import Downloads
from careroll.sources.tables import create_local_dataframe, union_by_name
from careroll.sources.warehouse import Warehouse
from careroll.sources.workspace import Workspace

NUMERIC_PATTERNS = {"bigint": r"[+-]?[0-9]{1,18}", "double": DECIMAL_NUMBER}
REPORT_SCHEMA = (
    "table_name string, column_name string, data_type string, value_count long, "
    "missing_count long, unreadable_count long, min_value double, max_value double, "
    "mean_value double"
)


def _numeric_cast_sql(column: str, data_type: str) -> str:
    parsed = f"try_cast({column} AS {data_type})"
    is_numeric = rf"{column} RLIKE r'\A *(?:{NUMERIC_PATTERNS[data_type]}) *\z'"
    return f"CASE WHEN {is_numeric} AND abs({parsed}) < double('inf') THEN {parsed} END AS {column}"


def publish_typed_view(
    warehouse: Warehouse, table: str, measures: Mapping[str, str]
) -> str:
    """Publish a view that casts the measures to ``bigint`` or ``double``, and return its name.

    Measure columns move to the end, and unparseable values become null. The view reflects table
    reloads, even when columns are added or dropped; a dropped measure reads as null.
    """
    view = f"{table}_typed"
    query = f"SELECT * FROM {warehouse.full_name(table)}"
    if quoted_names := list(map(quote_name, measures)):
        cast_exprs = ", ".join(map(_numeric_cast_sql, quoted_names, measures.values()))
        # This join only adds null columns for measures dropped by a reload; it is optimized away.
        null_exprs = ", ".join(f"string(NULL) AS {name}" for name in quoted_names)
        padded_query = f"{query} NATURAL LEFT JOIN (SELECT {null_exprs} WHERE false)"
        query = f"SELECT * EXCEPT ({', '.join(quoted_names)}), {cast_exprs} FROM ({padded_query})"
    warehouse.replace_view(view, query)
    return view


def describe_measures(
    raw_df: DataFrame, typed_df: DataFrame, columns: list[str]
) -> DataFrame:
    """Return each measure's numeric, null and unparseable counts, plus its min, max and mean."""
    row_count, *non_null_counts = raw_df.agg(
        F.count("*"), *[F.count(quoted_col(name)) for name in columns]
    ).first()
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(dict(typed_df.dtypes)[name]).alias("data_type"),
            F.count(quoted_col(name)).alias("value_count"),
            F.lit(row_count - non_null_count).cast("long").alias("missing_count"),
            (non_null_count - F.count(quoted_col(name))).alias("unreadable_count"),
            F.min(quoted_col(name)).cast("double").alias("min_value"),
            F.max(quoted_col(name)).cast("double").alias("max_value"),
            F.avg(quoted_col(name)).alias("mean_value"),
        )
        for name, non_null_count in zip(columns, non_null_counts)
    ]
    return typed_df.agg(F.array(*column_stats).alias("entries")).select(
        F.inline("entries")
    )


def publish_measures(
    warehouse: Warehouse, measures: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Publish a typed view for each given table and return statistics for the measures it has."""
    report_dfs = [create_local_dataframe(warehouse.spark, [], REPORT_SCHEMA)]
    for table, column_types in measures.items():
        raw_df = warehouse.read(table)
        available = {
            name: dtype
            for name, dtype in column_types.items()
            if name in raw_df.columns
        }
        typed_df = warehouse.read(publish_typed_view(warehouse, table, available))
        if available:
            report_df = describe_measures(raw_df, typed_df, list(available))
            report_dfs.append(report_df.withColumn("table_name", F.lit(table)))
    return union_by_name(report_dfs)


def typed_measures(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    measures: Mapping[str, Mapping[str, str]] = MEASURES,
) -> DataFrame:
    """Load the raw tables, publish their typed views and report on unparseable measure values."""
    warehouse = (workspace or Workspace.scratch(spark)).warehouse
    result = load_raw_tables(
        Downloads.from_tables(spark, data_dir), warehouse, DEFAULT_RUN_TIME
    )
    loaded = [
        table.table_name for table in result.tables.values() if table.status == "loaded"
    ]
    return publish_measures(
        warehouse, {table: measures.get(table, {}) for table in loaded}
    )
