"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from careroll.errors import RegistryError
from careroll.sources import filesystem

# Dictionary encoding costs more time than it saves for files that are read only a few times.
SCRATCH_WRITE_OPTIONS = {"parquet.enable.dictionary": "false"}


def get_scratch_root(spark: SparkSession) -> str:
    """The library's part of ``spark.checkpoint.dir``. Only a local master may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RegistryError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="careroll-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/careroll"


def temporary_path(spark: SparkSession, name: str) -> str:
    """An unused, absolute path under ``spark.checkpoint.dir`` that goes with the application."""
    folder = filesystem.make_temporary_folder(spark, get_scratch_root(spark))
    return filesystem.qualify_path(spark, f"{folder}/{name}")


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and read them back. The copy lasts until the application exits.

    Besides truncating the lineage, this enables column pruning downstream and gives Spark accurate
    size statistics for choosing join strategies.
    """
    spark = rows.sparkSession
    folder = temporary_path(spark, "rows")
    rows.write.options(**SCRATCH_WRITE_OPTIONS).parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and also return the aggregate metrics observed during the write."""
    observation = Observation()
    aggregates = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(rows.observe(observation, *aggregates)), observation.get


def materialize_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and also return the row count."""
    materialized_df, metrics = materialize_with_metrics(rows, row_count=F.count("*"))
    return materialized_df, metrics["row_count"]
