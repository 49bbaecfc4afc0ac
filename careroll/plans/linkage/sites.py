"""Entity resolution: maps all snapshots and the crosswalk to real-world sites.

1. Deduplicate to one record per id. Ids are trimmed and their leading zeros restored before
   comparison. A row without a valid id is keyed by its name and address.
2. Generate candidate pairs from records that have a similar name and address or satisfy another blocking rule.
3. Score the pairs with an unsupervised model fitted on them.
4. Build a graph from the accepted pairs and the crosswalk's successor links. Each connected
   component is a site, represented by its latest, most complete record.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careroll.inputs import read_registry
from careroll.operators.graphs import connected_components
from careroll.operators.matching import MatchModel
from careroll.operators.skew import HotKeys
from careroll.plans.linkage.networks import get_latest_links
from careroll.plans.linkage.records import (
    RECORD_COLUMNS,
    accept_matches,
    canonical_id,
    deduplicate_records,
    score_candidates,
)
from careroll.settings import CROSSWALK
from careroll.sources.scratch import materialize_with_metrics
from careroll.sources.tables import read_table

MATCH_THRESHOLD = 0.9


@dataclass(frozen=True)
class ResolutionResult:
    """Resolved sites, the ``component`` of each ``record_key``, accepted pairs and match model."""

    sites: DataFrame
    components: DataFrame
    matches: DataFrame
    model: MatchModel

    def members(self) -> DataFrame:
        """Map each ``record_key`` to its ``site_id``, for joining other tables to the sites."""
        site_ids = self.components.groupBy("component").agg(
            F.min("record_key").alias("site_id")
        )
        hot_keys = HotKeys.of(self.components, ["component"])
        return hot_keys.join(self.components, site_ids, ["component"]).drop("component")


def resolve_sites(
    registry: DataFrame, crosswalk: DataFrame, threshold: float = MATCH_THRESHOLD
) -> ResolutionResult:
    """Assign every registry row and crosswalk id to exactly one site."""
    records, metrics = materialize_with_metrics(
        deduplicate_records(registry),
        count=F.count("*"),
        newest=F.max("best.snapshot_date"),
    )
    candidates, model = score_candidates(records, metrics["count"])
    matches = accept_matches(candidates, threshold)
    id_columns = ("facid", "successor_facid")
    crosswalk = crosswalk.withColumns(
        {name: canonical_id(F.col(name)) for name in id_columns}
    )
    node_components = connected_components(
        matches.select("a", "b").union(get_latest_links(crosswalk))
    )

    crosswalk_ids = (
        crosswalk.select(F.explode(F.array(*id_columns)).alias("record_key"))
        .dropna()
        .distinct()
    )
    scores = matches.groupBy("b").agg(F.min("match_score")).toDF("record_key", "score")
    # Join the narrow tables first, so that the wide records are shuffled for only one join.
    linkage_df = crosswalk_ids.join(scores, "record_key", "full").join(
        node_components.withColumnRenamed("node", "record_key"), "record_key", "full"
    )
    clustered_df = records.join(linkage_df, "record_key", "full").withColumn(
        "component", F.coalesce("component", "record_key")
    )
    golden_record = F.max("best")
    sites = clustered_df.groupBy("component").agg(
        F.min("record_key").alias("site_id"),
        *[golden_record[name].alias(name) for name in RECORD_COLUMNS],
        F.min("first_seen").alias("first_seen"),
        golden_record["snapshot_date"].alias("last_seen"),
        (golden_record["snapshot_date"] == F.lit(metrics["newest"]))
        .eqNullSafe(True)
        .alias("is_listed"),
        F.count("best").alias("listed_ids"),
        F.count_if(F.col("best").isNull()).alias("crosswalk_ids"),
        F.zeroifnull(F.sum("row_count")).alias("registry_rows"),
        F.min("score").alias("lowest_match_score"),
    )
    components = clustered_df.select("record_key", "component")
    return ResolutionResult(sites.drop("component"), components, matches, model)


def facility_entity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per real-world site with its golden record, history and match statistics."""
    crosswalk = read_table(spark, data_dir, CROSSWALK)
    return resolve_sites(read_registry(spark, data_dir), crosswalk).sites
