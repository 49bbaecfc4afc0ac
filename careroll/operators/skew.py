"""Joins and aggregations on skewed keys.

A side that is known to be small is broadcast, which avoids shuffling the skewed side.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle
and the skew shows in partition byte sizes. It cannot help when rows are joined back to their own
aggregate, or when a small group fans out. Those joins are salted: the rows of each hot key are
distributed over several salt buckets (``lanes``), and the other side's matching rows are replicated
to every bucket.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careroll.functions.columns import hashable_columns
from careroll.sources.scratch import materialize_and_count
from careroll.sources.tables import create_local_dataframe

ROWS_PER_PARTITION_KEY = "spark.careroll.rowsPerLane"
DEFAULT_ROWS_PER_PARTITION = 50_000

# Salting beyond the core count of a large cluster would only replicate the other side further.
MAX_PARTITIONS = 20_000

# Sample about this many rows per salt bucket, to keep the shuffle for hot key detection small.
SAMPLES_PER_PARTITION = 100

# Limits the broadcast to about a megabyte. Any key beyond this limit holds less than
# 1 / MAX_HOT_KEYS of the rows and is joined without salting.
MAX_HOT_KEYS = 100_000

# This many narrow rows use tens of megabytes on each executor.
MAX_BROADCAST_ROWS = 250_000

# Aggregating this many groups uses a few hundred megabytes per task.
GROUPS_PER_TASK = 1_000_000


def repartition_for_aggregation(
    rows: DataFrame, keys: Sequence[str], at_most: int
) -> DataFrame:
    """Repartition by ``keys`` into enough partitions to hold ``at_most`` groups in memory.

    Aggregating by these keys, or a superset of them, then needs no further shuffle. The input must
    have no hot keys.
    """
    default_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    required_partitions = min(math.ceil(at_most / GROUPS_PER_TASK), MAX_PARTITIONS)
    return rows.repartition(max(default_partitions, required_partitions), *keys)


def broadcast_if_small(lookup: DataFrame, at_most: int | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow lookup table if its row count is small enough.

    Triggers a count unless the upper bound ``at_most`` is given. Spark's own estimate is based on
    file size, which is unreliable when selecting a few columns from a wide table.
    """
    if at_most is None:
        at_most = lookup.count()
    return F.broadcast(lookup) if at_most <= MAX_BROADCAST_ROWS else lookup


@dataclass(frozen=True)
class HotKeys:
    """Salt bucket counts for hot keys, indexed by key hash. They never affect a join's result."""

    lanes: Mapping[int, int]

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        lane_rows: int | None = None,
        at_most: float = math.inf,
    ) -> "HotKeys":
        """Detect keys, including null, with an estimated row count above ``lane_rows``.

        ``at_most`` is an upper bound on rows per key. Detection is skipped if it does not exceed
        ``lane_rows``.
        """
        conf = rows.sparkSession.conf
        lane_rows = lane_rows or int(
            conf.get(ROWS_PER_PARTITION_KEY, str(DEFAULT_ROWS_PER_PARTITION))
        )
        if at_most <= lane_rows:
            return cls({})
        fraction = min(SAMPLES_PER_PARTITION / lane_rows, 1.0)
        hot_key_sizes = (
            rows.select(F.xxhash64(*keys).alias("key"))
            .sample(fraction, seed=0)
            .groupBy("key")
            .agg((F.count("*") / fraction).alias("size"))
            .filter(F.col("size") > lane_rows)
            .orderBy(F.desc("size"))
            .take(MAX_HOT_KEYS)
        )
        return cls(
            {key_hash: math.ceil(size / lane_rows) for key_hash, size in hot_key_sizes}
        )

    def with_lanes(self, rows: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
        """Add each key's salt bucket count (1 unless hot) as column ``name``, without a shuffle."""
        if not self.lanes:
            return rows.withColumn(name, F.lit(1))
        salt_counts = create_local_dataframe(
            rows.sparkSession, self.lanes.items(), f"_hash long, {name} int"
        )
        annotated = rows.join(
            F.broadcast(salt_counts), F.xxhash64(*keys) == F.col("_hash"), "left"
        )
        return annotated.drop("_hash").fillna({name: 1})

    def reduce_first(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        reduce_fn: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Pre-aggregate hot keys with ``reduce_fn`` before a shuffle, leaving other rows unchanged."""
        if not self.lanes:
            return rows
        annotated = self.with_lanes(rows, keys, "_lanes")
        is_hot = F.col("_lanes") > 1
        other_rows, hot_rows = (
            annotated.filter(predicate).drop("_lanes")
            for predicate in (~is_hot, is_hot)
        )
        return other_rows.unionByName(reduce_fn(hot_rows))

    def join(
        self,
        rows: DataFrame,
        other: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
        strategy: str | None = None,
    ) -> DataFrame:
        """Join the skewed side, ``rows``, to ``other``, salting any hot keys.

        Supports inner, left, semi and anti joins. The salt is a hash of the row's values, so it is
        deterministic across task retries. ``strategy`` is a Spark join hint.
        """
        if self.lanes:
            if rows.select(*keys).dtypes != other.select(*keys).dtypes:
                raise TypeError(
                    f"The keys {keys} must have the same types on both sides"
                )
            salt_count = F.least("_lanes", F.lit(MAX_PARTITIONS))
            salt = F.pmod(F.xxhash64(*hashable_columns(rows)), salt_count).cast("int")
            all_salts = F.explode(F.sequence(F.lit(0), salt_count - 1))
            rows = self.with_lanes(rows, keys, "_lanes").withColumn("_lane", salt)
            other = self.with_lanes(other, keys, "_lanes").withColumn(
                "_lane", all_salts
            )
            keys = [*keys, "_lane"]
        other = other.hint(strategy) if strategy else other
        return rows.join(other, list(keys), how).drop("_lane", "_lanes")


def reduce_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    reduce_fn: Callable[[DataFrame], DataFrame],
    at_most: int,
) -> DataFrame:
    """Aggregate up to ``at_most`` rows with high-cardinality keys in bounded memory.

    ``reduce_fn`` aggregates by ``keys`` and must accept its own output mixed with raw rows. Spark's
    map-side aggregation would hold every key of a file split in memory, with little benefit if most
    keys occur once per split. Here only hot keys are pre-aggregated.
    """
    pre_aggregated = HotKeys.of(rows, keys, at_most=at_most).reduce_first(
        rows, keys, reduce_fn
    )
    return reduce_fn(repartition_for_aggregation(pre_aggregated, keys, at_most))


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    max_lookup_rows: int,
    how: str = "inner",
) -> DataFrame:
    """Join skewed rows to a narrow lookup table, broadcasting it if small and salting otherwise.

    The salted join materializes ``rows`` first, because hot key detection also scans them.
    """
    if max_lookup_rows <= MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(lookup), list(keys), how)
    rows, row_count = materialize_and_count(rows)
    return HotKeys.of(rows, keys, at_most=row_count).join(rows, lookup, keys, how)
