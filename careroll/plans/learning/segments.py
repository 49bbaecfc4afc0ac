"""Clusters counties by their distribution of facility types."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careroll.inputs import read_facilities
from careroll.operators.clustering import cluster_weighted
from careroll.operators.skew import join_lookup
from careroll.sources.scratch import materialize, materialize_and_count


def segment_counties(
    facilities: DataFrame, segment_count: int = 5, seed: int = 0
) -> DataFrame:
    """Return each county's segment and its distance from the cluster center.

    Each facility type is a feature dimension. Counties with identical type shares are merged into
    one point, weighted by their total facility count.
    """
    keys = ["county", "facility_type"]
    total = F.col("total_facilities")
    counts, max_rows = materialize_and_count(
        facilities.dropna(subset=keys).groupBy(*keys).count()
    )
    totals = counts.groupBy("county").agg(F.sum("count").alias("total_facilities"))
    shares = join_lookup(counts, totals, ["county"], max_rows).selectExpr(
        "county",
        "total_facilities",
        "facility_type AS axis",
        "count / total_facilities AS value",
    )
    vector_hash = F.bit_xor(F.xxhash64("axis", "value")).alias("point")
    counties = materialize(shares.groupBy("county", total).agg(vector_hash))
    points = counties.groupBy("point").agg(
        F.min("county").alias("county"), F.sum(total).alias("weight")
    )
    vector_entries = join_lookup(shares, points, ["county"], max_rows).drop(
        "county", "total_facilities"
    )
    clustered = counties.join(
        cluster_weighted(vector_entries, segment_count, seed), "point"
    )
    return clustered.select(
        "county", total, F.col("cluster").alias("segment"), "distance"
    )


def county_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster counties into five segments for peer comparison."""
    return segment_counties(read_facilities(spark, data_dir))
