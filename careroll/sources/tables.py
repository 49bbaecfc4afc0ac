"""Helpers for input tables, small local DataFrames and tables partitioned by snapshot date."""

from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from careroll.errors import MissingColumnsError, MissingInputError, RegistryError
from careroll.sources import filesystem


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or directory under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir``, raising ``MissingInputError`` if it does not exist."""
    try:
        return spark.read.parquet(table_path(data_dir, name))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise MissingInputError(f"There is no table {name} in {data_dir}") from error


def repartition_for_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition a medium-sized DataFrame across all cores before expensive per-row work.

    Otherwise, parallelism is limited by the small number of compressed row groups. Inputs with
    a single partition, or with more partitions than cores, are not shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores, key) if 1 < df.rdd.getNumPartitions() <= cores else df


def require_columns(
    available: Iterable[str], required: Iterable[str], source: str
) -> None:
    """Raise ``MissingColumnsError`` listing any missing required columns, ignoring case."""
    available_lower = {name.lower() for name in available}
    missing = [name for name in required if name.lower() not in available_lower]
    if missing:
        raise MissingColumnsError(f"{source} lacks the columns {', '.join(missing)}")


def column_names(schema: str) -> list[str]:
    """Return the column names of a DDL schema string."""
    return StructType.fromDDL(schema).names


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so it has size statistics and needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames that have the same column names."""
    return reduce(DataFrame.unionByName, dfs)


def create_overwrite_writer(
    rows: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrameWriter:
    """Return an overwrite-mode writer, raising if ``folder`` contains anything but job output."""
    allowed_prefixes = ("_", ".", "part-", *[f"{name}=" for name in partition_by])
    for name in filesystem.list_names(rows.sparkSession, folder):
        if not name.startswith(allowed_prefixes):
            raise RegistryError(f"Will not overwrite {folder}: no job wrote {name}")
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    return writer.partitionBy(*partition_by)


def write_table(rows: DataFrame, folder: str) -> DataFrame:
    """Overwrite a job's Parquet output and read it back."""
    create_overwrite_writer(rows, folder).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def date_partition_name(day: date) -> str:
    """Return the directory name of a ``snapshot_date`` partition."""
    return f"snapshot_date={day}"


def overwrite_date_partitions(
    rows: DataFrame, folder: str, dates: Iterable[date]
) -> DataFrame:
    """Dynamically overwrite ``snapshot_date`` partitions and return the full table.

    Partitions in ``dates`` with no incoming rows are emptied. Other partitions are preserved.
    """
    observation = Observation()
    (
        rows.observe(observation, F.collect_set("snapshot_date").alias("dates"))
        .write.option("partitionOverwriteMode", "dynamic")
        .parquet(folder, mode="overwrite", partitionBy="snapshot_date")
    )
    empty_df = rows.drop("snapshot_date").limit(0)
    for day in set(dates) - set(observation.get["dates"]):
        empty_df.write.parquet(f"{folder}/{date_partition_name(day)}", mode="overwrite")
    return (
        rows.sparkSession.read.schema(rows.schema)
        .parquet(folder)
        .to(rows.schema.toNullable())
    )
