"""Resolves chains of successor ids and groups facilities into operator networks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careroll.functions.contacts import parse_ten_digit_number
from careroll.inputs import read_facilities, read_registry
from careroll.operators.facilities import is_licensed
from careroll.operators.graphs import connected_components, follow_links
from careroll.operators.ranking import deduplicate_by_key
from careroll.operators.skew import HotKeys
from careroll.operators.timeline import get_latest_snapshot
from careroll.settings import CROSSWALK
from careroll.sources.scratch import materialize, materialize_and_count
from careroll.sources.tables import read_table


def get_latest_links(crosswalk: DataFrame) -> DataFrame:
    """Return each id's latest link to a different id, as ``node`` and ``target``."""
    links = crosswalk.filter(F.col("successor_facid") != F.col("facid"))
    latest = deduplicate_by_key(
        links, ["facid"], F.desc_nulls_last("effective_date"), "successor_facid"
    )
    return latest.select(
        F.col("facid").alias("node"), F.col("successor_facid").alias("target")
    )


def resolve_id_chains(crosswalk: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Resolve each crosswalk id to its final successor and flag whether that id is listed."""
    is_linked = F.col("is_linked").isNotNull()
    chain_ends = follow_links(get_latest_links(crosswalk)).withColumn(
        "is_linked", F.lit(True)
    )
    listed = snapshot.select(
        F.col("facid").alias("current_id"), F.lit(True).alias("is_listed")
    )
    resolved, id_count = materialize_and_count(
        crosswalk.select(F.col("facid").alias("node"))
        .dropna()
        .distinct()
        .join(chain_ends, "node", "left")
        .select(
            F.col("node").alias("facility_id"),
            F.when(is_linked, F.col("end"))
            .otherwise(F.col("node"))
            .alias("current_id"),
            F.when(is_linked, F.col("hops")).otherwise(0).cast("int").alias("hops"),
        )
    )
    hot_keys = HotKeys.of(resolved, ["current_id"], at_most=id_count)
    return hot_keys.join(resolved, listed.distinct(), ["current_id"], "left").select(
        *resolved.columns,
        F.col("current_id").isNull().alias("in_loop"),
        F.col("is_listed").isNotNull().alias("is_listed"),
    )


def group_into_networks(facilities: DataFrame) -> DataFrame:
    """Group facilities into networks by shared phone number or NPI, and add the network size.

    Phone numbers and NPIs are the graph's nodes, and each facility is an edge between its two. A
    phone number shared by a million facilities is one node, so no facility pairs are generated.
    """
    # Negate NPIs so that they cannot collide with phone numbers.
    edges, edge_count = materialize_and_count(
        facilities.select(
            "facility_id",
            is_licensed().alias("licensed"),
            parse_ten_digit_number("phone").alias("a"),
            (-parse_ten_digit_number("npi")).alias("b"),
        )
    )
    component_id = F.coalesce("component", "node")
    network_key = F.struct(
        component_id.alias("number"),
        F.when(component_id.isNull(), F.col("facility_id")),
    )
    facility_nodes = edges.select(
        "facility_id", "licensed", F.coalesce("a", "b").alias("node")
    )
    hot_nodes = HotKeys.of(facility_nodes, ["node"], at_most=edge_count)
    assignments = materialize(
        hot_nodes.join(
            facility_nodes, connected_components(edges), ["node"], "left"
        ).select("facility_id", "licensed", network_key.alias("network"))
    )
    networks = assignments.groupBy("network").agg(
        F.min("facility_id").alias("network_id"),
        F.count("*").alias("network_size"),
        F.count_if("licensed").alias("network_licensed"),
    )
    hot_networks = HotKeys.of(assignments, ["network"], at_most=edge_count)
    return hot_networks.join(assignments, networks, ["network"]).drop(
        "network", "licensed"
    )


def id_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each historical facility id to its current id."""
    snapshot = get_latest_snapshot(read_registry(spark, data_dir))
    return resolve_id_chains(read_table(spark, data_dir, CROSSWALK), snapshot)


def operator_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group facilities linked by a shared phone number or NPI, directly or transitively."""
    return group_into_networks(read_facilities(spark, data_dir))
