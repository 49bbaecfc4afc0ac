"""Weighted k-means on sparse points with any number of dimensions.

Spark ML's k-means ignores weights during initialization and does not accept initial centroids, so
low-weight outliers end up in their own clusters. This module samples them from all points with
k-means++. Points and centroids are stored with one row per axis, and several trials run in parallel.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careroll.operators.skew import join_lookup
from careroll.sources.scratch import (
    materialize,
    materialize_and_count,
    materialize_with_metrics,
)

TRIALS = 8

# Reassign a point only if its squared distance drops by more than floating-point error.
MIN_GAIN = 1e-13

CLUSTER_KEYS = ["trial", "cluster"]


@dataclass(frozen=True)
class _FeatureSpace:
    """Sparse vector ``entries``, and ``points`` with their squared norms, repeated per trial.

    ``most_rows`` is an upper bound on the row count of any assignment or centroid table.
    """

    entries: DataFrame
    points: DataFrame
    most_rows: int

    def costs(self, assignments: DataFrame) -> DataFrame:
        """Compute each point's squared distance to each centroid derived from ``assignments``."""
        value, max_rows = F.col("value"), self.most_rows
        weighted_sums = (
            join_lookup(self.entries, assignments.drop("weight"), ["point"], max_rows)
            .groupBy(*CLUSTER_KEYS, "axis")
            .agg(F.sum(F.col("weight") * value).alias("sum"))
        )
        weights = F.broadcast(
            assignments.groupBy(*CLUSTER_KEYS).agg(F.sum("weight").alias("mass"))
        )
        centroid = F.col("sum") / F.col("mass")
        centroids = weighted_sums.join(weights, CLUSTER_KEYS)
        squared_norms = F.broadcast(
            centroids.groupBy(*CLUSTER_KEYS).agg(F.sum(centroid**2).alias("length"))
        )
        keys = [*CLUSTER_KEYS, "point", "weight"]
        norm_terms = self.points.join(squared_norms, "trial").selectExpr(
            *keys, "square + length"
        )
        products = join_lookup(self.entries, centroids, ["axis"], max_rows)
        terms = norm_terms.union(products.select(*keys, -2 * value * centroid)).toDF(
            *keys, "term"
        )
        return terms.groupBy(*keys).agg(
            F.greatest(F.sum("term"), F.lit(0.0)).alias("cost")
        )


def _sample_weighted_point(
    candidates: DataFrame, sampling_weight: Column, cluster: int, seed: int
) -> DataFrame:
    """Sample one point per trial with probability proportional to ``sampling_weight``."""
    bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), F.lit(cluster), "trial", "point"), 12
    )
    sort_key = (-F.log((bits + 0.5) / 2.0**52) / sampling_weight).alias("wait")
    sampled = candidates.groupBy("trial").agg(
        F.min(F.struct(sort_key, "point", "weight")).alias("first")
    )
    return sampled.select(
        "trial", "first.point", "first.weight", F.lit(cluster).alias("cluster")
    )


def _first_members(space: _FeatureSpace, cluster_count: int, seed: int) -> DataFrame:
    assignments = materialize(
        _sample_weighted_point(space.points, F.col("weight"), 0, seed)
    )
    for cluster in range(1, cluster_count):
        min_costs = (
            space.costs(assignments).groupBy("trial", "point", "weight").min("cost")
        )
        candidates = min_costs.join(
            F.broadcast(assignments), ["trial", "point"], "anti"
        )
        sampling_weight = F.col("weight") * (F.col("min(cost)") + MIN_GAIN)
        assignments = materialize(
            assignments.union(
                _sample_weighted_point(candidates, sampling_weight, cluster, seed)
            )
        )
    return assignments


def _reassign(space: _FeatureSpace, assignments: DataFrame) -> tuple[DataFrame, int]:
    """Run one iteration of Lloyd's algorithm and return the new assignments and how many changed.

    To prevent empty clusters, each cluster keeps the point that would gain least from reassignment.
    """
    current_cluster = F.col("own")
    cost = F.col("cost")
    current_assignments = assignments.select(
        "trial", "point", F.col("cluster").alias("own")
    )
    nearest_clusters = materialize(
        join_lookup(
            space.costs(assignments),
            current_assignments,
            ["trial", "point"],
            space.most_rows,
            "left",
        )
        .groupBy("trial", "point", "weight", current_cluster)
        .agg(
            F.min(F.struct(cost, "cluster")).alias("best"),
            F.max(F.when(F.col("cluster") == current_cluster, cost)).alias("cost"),
        )
    )
    gain = cost - F.col("best.cost")
    anchor = F.min_by("point", F.struct(gain, "point")).alias("anchor")
    anchors = nearest_clusters.groupBy("trial", current_cluster).agg(anchor)
    keep_current = (gain <= MIN_GAIN) | (F.col("point") == F.col("anchor"))
    reassigned, metrics = materialize_with_metrics(
        nearest_clusters.join(
            F.broadcast(anchors), ["trial", "own"], "left"
        ).withColumn(
            "cluster",
            F.when(keep_current, current_cluster).otherwise(F.col("best.cluster")),
        ),
        moves=F.count_if(~current_cluster.eqNullSafe(F.col("cluster"))),
    )
    return reassigned.select(*CLUSTER_KEYS, "point", "weight", cost), metrics["moves"]


def cluster_weighted(
    entries: DataFrame, cluster_count: int, seed: int = 0
) -> DataFrame:
    """Return each ``point`` with its 0-based ``cluster`` and its ``distance`` to the centroid.

    ``entries`` has one ``value`` per point and ``axis``, plus the point's positive ``weight``.
    Fewer than ``cluster_count`` clusters are returned only if there are too few points. Each
    iteration lowers the total cost until no assignment changes. The lowest-cost trial is returned.
    """
    entries, entry_count = materialize_and_count(entries)
    points, trial_point_count = materialize_and_count(
        entries.groupBy("point", "weight")
        .agg(F.sum(F.col("value") ** 2).alias("square"))
        .withColumn("trial", F.explode(F.sequence(F.lit(1), F.lit(TRIALS))))
    )
    space = _FeatureSpace(entries, points, TRIALS * entry_count)
    assignments = _first_members(
        space, min(cluster_count, trial_point_count // TRIALS), seed
    )
    changed = True
    while changed:
        assignments, changed = _reassign(space, assignments.drop("cost"))
    trial_costs = assignments.groupBy("trial").agg(
        F.round(F.sum(F.col("weight") * F.col("cost")), 9)
    )
    _, best_trial = min(
        ((cost, trial) for trial, cost in trial_costs.collect()), default=(0, 0)
    )
    best_assignments = assignments.filter(F.col("trial") == best_trial)
    return best_assignments.select("point", "cluster", F.sqrt("cost").alias("distance"))
