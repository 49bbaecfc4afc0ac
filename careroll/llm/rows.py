"""Unique surrogate keys for rows whose ids may be null or duplicated."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careroll.functions.columns import evaluate_once, hashable_columns
from careroll.operators import skew
from careroll.sources.scratch import materialize, materialize_and_count

COPIES_PER_TASK = 10_000


@dataclass(frozen=True)
class Repeats:
    """Materialized ``hashes`` of the duplicated values in a column."""

    column: str
    hashes: DataFrame
    count: int

    @classmethod
    def of(cls, rows: DataFrame, column: str) -> "Repeats":
        """Find all duplicated values, including null, shuffling only their hashes."""
        counts = rows.groupBy(F.xxhash64(column).alias("_hash")).count()
        return cls(
            column, *materialize_and_count(counts.filter("count > 1").select("_hash"))
        )

    def apply(
        self, rows: DataFrame, step: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply ``step``, which must only modify rows that have a duplicated value.

        If the hashes are small enough to broadcast, unique rows bypass the step's shuffle.
        """
        if not self.count:
            return rows
        if self.count > skew.MAX_BROADCAST_ROWS:
            return step(rows)
        hashes = F.broadcast(self.hashes)
        join_cond = F.xxhash64(self.column) == F.col("_hash")
        unique_df, duplicates_df = (
            rows.join(hashes, join_cond, how) for how in ("anti", "semi")
        )
        return unique_df.unionByName(step(duplicates_df))


def _row_digest(rows: DataFrame) -> Column:
    # Spark's hash functions skip nulls, so include a null indicator for each column.
    values = [
        part for column in hashable_columns(rows) for part in (column.isNull(), column)
    ]
    return F.concat_ws(
        "-", *[F.hex(F.xxhash64(F.lit(salt), *values)) for salt in range(2)]
    )


def _disambiguate_keys(rows: DataFrame) -> DataFrame:
    """Append a sequence number to the ``key`` of every duplicate after the first occurrence.

    Duplicates are collapsed to a count before the shuffle and expanded again afterwards. Heavily
    duplicated keys are expanded across multiple tasks.
    """
    value_cols = rows.drop("key").columns
    count = F.col("count")
    offset = F.col("first")
    chunks = (
        rows.groupBy("key")
        .agg(
            *[F.first(name).alias(name) for name in value_cols],
            F.count("*").alias("count"),
        )
        .withColumn(
            "first", F.explode(F.sequence(F.lit(0), count - 1, F.lit(COPIES_PER_TASK)))
        )
    )
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    skewed_chunks = chunks.filter(count > COPIES_PER_TASK).repartition(
        parallelism, "key", "first"
    )
    copy_indices = F.sequence(offset, F.least(offset + COPIES_PER_TASK, count) - 1)
    return (
        chunks.filter(count <= COPIES_PER_TASK)
        .union(skewed_chunks)
        .withColumn("copy", F.explode(copy_indices))
        .select(*value_cols, F.concat_ws("-", "key", F.nullifzero("copy")).alias("key"))
    )


def _with_keys(rows: DataFrame, duplicates: Repeats) -> DataFrame:
    name_by_alias = {f"value{i}": name for i, name in enumerate(rows.columns)}
    aliased_df = rows.toDF(*name_by_alias)
    # Block predicate pushdown through the key. Given a predicate on all columns, Spark would
    # infer one constraint for every subset of their aliases.
    keyed_df = aliased_df.withColumn("key", evaluate_once(_row_digest(aliased_df)))
    row = F.struct(*[F.col(alias).alias(name) for alias, name in name_by_alias.items()])
    return duplicates.apply(keyed_df, _disambiguate_keys).select(
        "key", row.alias("row")
    )


def add_row_keys(rows: DataFrame) -> DataFrame:
    """Return each row as a ``row`` struct with a unique ``key``.

    The key is a 128-bit digest of the values, plus a sequence number for duplicates. Partitioning
    by it distributes rows evenly, places duplicates independently, and is deterministic across
    runs and retries.
    """
    return _with_keys(
        rows, Repeats.of(rows.select(_row_digest(rows).alias("key")), "key")
    )


def first_copy_key(key: Column) -> Column:
    """Strip the sequence number from ``key`` to get the key of the row's first occurrence."""
    return F.substring_index(key, "-", 2)


def key_and_measure_rows(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, DataFrame]:
    """Return the ``add_row_keys`` result and a materialized table of each row's key and metrics.

    The metrics are computed in the pass that detects duplicates. Operators can plan their work
    from this narrow table instead of rescanning the input.
    """
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    stats = materialize(rows.select(_row_digest(rows).alias("key"), *metric_cols))
    duplicates = Repeats.of(stats, "key")
    keyed_stats = duplicates.apply(
        stats, lambda df: materialize(_disambiguate_keys(df))
    )
    return _with_keys(rows, duplicates), keyed_stats
