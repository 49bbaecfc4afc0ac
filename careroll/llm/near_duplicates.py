"""Group near-duplicate documents using SuperMinHash LSH banding, verification and union-find.

1. Compute signatures map-side and collapse texts with identical shingle sets into one node.
2. Bucket nodes that match in a band. A bucket's pivot is the node with the largest total size over
   all its shared buckets, and buckets with the same pivot form a neighbourhood. A duplicate cluster
   thus centres on its most representative text and is compared once rather than once per band.
3. Split each neighbourhood into bounded tiles, replicating the pivot to each. A task compares a
   tile's full shingle sets and unions the similar ones, emitting one edge per node, not all pairs.
4. If a multi-tile neighbourhood still has several components, compare the nodes outside the largest
   one with all other nodes, tile by tile. Buckets are not capped, so no candidate is dropped.
   Nodes with too many exclusive shingles to match any other node are pruned.

The cost is therefore linear for duplicates of one text and for texts that only share boilerplate.
Only a large cluster of texts just below the threshold costs more, and that work spans many tasks.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careroll.llm.arrays import to_list_array, iter_text_slices
from careroll.llm.rows import first_copy_key, add_row_keys
from careroll.llm.shingles import (
    band_keys,
    group_similar,
    build_shingle_sets,
    superminhash,
)
from careroll.operators.graphs import connected_components
from careroll.operators.skew import HotKeys
from careroll.sources.scratch import (
    materialize,
    materialize_and_count,
    materialize_with_metrics,
)

# Pairwise tile comparison replicates each text once per other tile. To limit the shuffle, large
# neighbourhoods scale up the number of texts per tile by at most this factor.
MAX_TILE_GROWTH = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH and tiling parameters for near-duplicate detection.

    ``miss_chance`` is the approximate false negative rate for a pair exactly at the ``threshold``;
    it is far lower for more similar pairs. A tile holds about ``tile_texts`` texts or
    ``tile_shingles`` shingles.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    band_slots: int = 6
    miss_chance: float = 1e-5
    tile_texts: int = 128
    tile_shingles: int = 2**19

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError(
                f"The threshold must be above 0 and at most 1, not {self.threshold}"
            )
        if self.bands * self.band_slots >= 2**15:
            raise ValueError("A threshold this low needs fewer slots in a band")

    @property
    def bands(self) -> int:
        """The minimum number of bands that keeps the false negative rate within ``miss_chance``."""
        band_miss_prob = max(1 - self.threshold**self.band_slots, self.miss_chance)
        return math.ceil(math.log(self.miss_chance) / math.log(band_miss_prob))

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that comparisons at the boundary are exact."""
        return Fraction(self.threshold).limit_denominator(10**6)


def _compute_signatures(keyed: DataFrame, rule: SimilarityConfig) -> DataFrame:
    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, buckets = [], [], []
            for texts in iter_text_slices(batch["text"]):
                sets = build_shingle_sets(texts, rule.shingle_words)
                keys = band_keys(
                    superminhash(sets, rule.bands * rule.band_slots), rule.band_slots
                )
                sizes.append(sets.sizes)
                digests += map(xxhash.xxh3_128_digest, sets.split())
                buckets.append(keys.ravel())
            buckets = to_list_array(
                np.concatenate(buckets), np.full(len(batch), rule.bands)
            )
            signatures = {
                "n_shingles": np.concatenate(sizes),
                "digest": digests,
                "buckets": buckets,
            }
            yield pa.record_batch(
                {"key": batch["key"], "doc_id": batch["doc_id"], **signatures}
            )

    texts = keyed.select(
        "key", F.col("row.doc_id").cast("long").alias("doc_id"), "row.text"
    )
    schema = (
        "key string, doc_id long, n_shingles long, digest binary, buckets array<long>"
    )
    return texts.mapInArrow(hash_batches, schema)


def _join_to_groups(
    rows: DataFrame, groups: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join rows to their ``groups``, using the group ``size`` to decide if any key needs salting."""
    groups, metrics = materialize_with_metrics(
        groups, largest=F.zeroifnull(F.max("size"))
    )
    hot_keys = HotKeys.of(rows, [key], at_most=metrics["largest"])
    return hot_keys.join(rows, groups.drop("size"), [key], how)


def _tile_count(
    rule: SimilarityConfig, condition: Column | bool = True, growth: Column | int = 1
) -> Column:
    text_count = F.count_if(F.lit(condition))
    shingle_count = F.sum(F.when(F.lit(condition), F.col("n_shingles")))
    required_tiles = F.ceil(
        F.greatest(
            text_count / (rule.tile_texts * growth), shingle_count / rule.tile_shingles
        )
    )
    return F.least(required_tiles, text_count)


def _tile_id(tile_count_col: str) -> Column:
    return F.pmod(F.xxhash64("pivot", "node"), F.col(tile_count_col))


def _build_neighbourhoods(nodes: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Return each ``node`` in each ``pivot``'s neighbourhood, with the number of ``tiles`` needed."""
    size = F.count("*").alias("size")
    banded = nodes.select("node", "n_shingles", F.explode("buckets").alias("bucket"))
    shared_buckets = (
        banded.groupBy("bucket")
        .agg(size, F.count("*").alias("company"))
        .filter("size > 1")
    )
    total_bucket_size = F.sum("company").over(Window.partitionBy("node"))
    candidates = materialize(
        _join_to_groups(banded, shared_buckets, "bucket").withColumn(
            "company", total_bucket_size
        )
    )
    pivot = F.max_by("node", F.struct("company", "node")).alias("pivot")
    with_pivot = _join_to_groups(
        candidates, candidates.groupBy("bucket").agg(pivot, size), "bucket"
    )
    members = materialize(with_pivot.select("pivot", "node", "n_shingles").distinct())
    tile_counts = members.groupBy("pivot").agg(_tile_count(rule).alias("tiles"), size)
    return _join_to_groups(members, tile_counts, "pivot")


def _verify(
    members: DataFrame, meetings: Column, texts: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Return edges ``a``, ``b`` between the ``group`` ids of similar nodes in the same batch.

    ``meetings`` is an array of the ids of the comparison batches that each node belongs to.
    """

    def find_edges(batch: pa.Table) -> pa.Table:
        batch = batch.sort_by("node")
        sets = build_shingle_sets(batch["text"].combine_chunks(), rule.shingle_words)
        groups = batch["group"].to_numpy()
        roots = groups[group_similar(sets, rule.ratio)]
        return pa.table({"a": groups[roots != groups], "b": roots[roots != groups]})

    assignments, assignment_count = materialize_and_count(
        members.select("pivot", "node", "group", F.explode(meetings).alias("meeting"))
    )
    with_text = HotKeys.of(assignments, ["node"], at_most=assignment_count).join(
        assignments, texts, ["node"]
    )
    return with_text.groupBy("pivot", "meeting").applyInArrow(
        find_edges, "a long, b long"
    )


def _count_exclusive_shingles(texts: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Return the ``count`` of shingles exclusive to each ``node``, omitting nodes that have none."""

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = batch["node"].to_numpy()
            for text_slice in iter_text_slices(batch["text"]):
                sets = build_shingle_sets(text_slice, rule.shingle_words)
                slice_nodes = nodes[: len(text_slice)]
                nodes = nodes[len(text_slice) :]
                columns = [slice_nodes[sets.owners], sets.elements.view(np.int64)]
                yield pa.record_batch(columns, ["node", "shingle"])

    by_shingle = texts.mapInArrow(explode_shingles, "node long, shingle long").groupBy(
        "shingle"
    )
    doc_frequencies = by_shingle.agg(
        F.count("*").alias("holders"), F.max("node").alias("node")
    )
    return doc_frequencies.filter("holders = 1").groupBy("node").count()


def _prune_candidates(
    candidates: DataFrame, texts: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Keep the neighbourhood members whose Jaccard upper bound reaches the threshold.

    The bound assumes a match that contains all of the node's shared shingles, plus only enough
    others to reach the size of the smallest member.
    """
    exclusive_count = F.zeroifnull("count")
    shared_count = F.col("n_shingles") - exclusive_count
    union_size = exclusive_count + F.greatest(shared_count, "smallest")
    min_sizes = candidates.groupBy("pivot").agg(
        F.min("n_shingles").alias("smallest"), F.count("*").alias("size")
    )
    return (
        _join_to_groups(candidates, min_sizes, "pivot")
        .join(
            _count_exclusive_shingles(texts.join(candidates, "node", "semi"), rule),
            "node",
            "left",
        )
        .filter(
            shared_count * rule.ratio.denominator >= union_size * rule.ratio.numerator
        )
    )


def _find_cross_tile_edges(
    candidates: DataFrame,
    components: DataFrame,
    texts: DataFrame,
    rule: SimilarityConfig,
) -> DataFrame:
    """Find edges between ``components`` missed because their endpoints were in different tiles."""
    labelled = materialize(
        _prune_candidates(candidates, texts, rule)
        .join(components, "node", "left")
        .select(
            "pivot",
            "node",
            "n_shingles",
            F.coalesce("component", "node").alias("group"),
        )
    )
    cores = (
        labelled.groupBy("pivot", "group")
        .count()
        .groupBy("pivot")
        .agg(F.max_by("group", "count").alias("core"), F.sum("count").alias("size"))
    )
    is_non_core = F.col("group") != F.col("core")
    non_core_tiles = F.col("stray_tiles")
    with_core = _join_to_groups(labelled, cores, "pivot")
    growth = F.least(
        F.ceil(F.sqrt(F.count("*") / rule.tile_texts / 4)), F.lit(MAX_TILE_GROWTH)
    )
    tile_counts = with_core.groupBy("pivot").agg(
        _tile_count(rule, is_non_core, growth).alias("stray_tiles"),
        _tile_count(rule, ~is_non_core, growth).alias("core_tiles"),
        F.count("*").alias("size"),
    )
    # Non-core tiles are numbered first and paired with every other tile. Tiles of the core (the
    # largest component) are never paired with each other.
    tile_id = F.when(is_non_core, _tile_id("stray_tiles")).otherwise(
        non_core_tiles + _tile_id("core_tiles")
    )
    paired_tile_count = non_core_tiles + F.when(
        is_non_core, F.col("core_tiles")
    ).otherwise(0)
    tile_pair_ids = F.transform(
        F.array_remove(F.sequence(F.lit(0), paired_tile_count - 1), tile_id),
        lambda other_id: F.shiftleft(F.least(tile_id, other_id), 32)
        + F.greatest(tile_id, other_id),
    )
    unresolved = _join_to_groups(
        with_core, tile_counts.filter(non_core_tiles > 0), "pivot"
    )
    return _verify(unresolved, tile_pair_ids, texts, rule)


def _assign_components(
    nodes: DataFrame, keyed: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Return the connected ``component`` of each ``node`` that has a near-duplicate."""
    members, metrics = materialize_with_metrics(
        _build_neighbourhoods(nodes, rule), tiles=F.zeroifnull(F.max("tiles"))
    )
    candidate_keys = nodes.select("node", "key").join(members, "node", "semi")
    texts = materialize(
        keyed.select("key", "row.text")
        .join(candidate_keys, "key")
        .select("node", "text")
    )

    all_tiles = F.sequence(F.lit(0), F.col("tiles") - 1)
    assigned_tile = F.array(_tile_id("tiles"))
    tiles = F.when(F.col("node") == F.col("pivot"), all_tiles).otherwise(assigned_tile)
    edges = _verify(members.withColumn("group", F.col("node")), tiles, texts, rule)
    components = materialize(connected_components(edges))
    if metrics["tiles"] <= 1:
        return components
    cross_tile_edges = _find_cross_tile_edges(
        members.filter("tiles > 1"), components, texts, rule
    )
    merged = materialize(connected_components(cross_tile_edges))
    hot_keys = HotKeys.of(components, ["component"])
    regrouped = hot_keys.join(
        components, merged.toDF("component", "merged"), ["component"], "left"
    )
    newly_linked = merged.join(components, "node", "anti")
    return newly_linked.union(
        regrouped.select("node", F.coalesce("merged", "component"))
    )


def _label_duplicate_groups(keyed: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``keeper`` (its canonical row's id and key)."""
    signatures = materialize(_compute_signatures(keyed, rule))
    size = F.count("*").alias("size")
    row_ref = F.struct(
        F.col("doc_id").isNull().alias("nameless"), "doc_id", "key"
    ).alias("keeper")
    non_empty = signatures.filter("n_shingles > 0")
    nodes = materialize(
        non_empty.groupBy("digest", "n_shingles")
        .agg(F.min(row_ref).alias("keeper"), F.first("buckets").alias("buckets"), size)
        .select("*", "keeper.key", F.monotonically_increasing_id().alias("node"))
    )
    grouped = materialize(
        nodes.join(_assign_components(nodes, keyed, rule), "node", "left").select(
            "digest",
            "keeper",
            F.col("size").alias("copies"),
            F.coalesce("component", "node").alias("group"),
        )
    )
    canonical_rows = grouped.groupBy("group").agg(F.min("keeper").alias("keeper"), size)
    digest_lookup = _join_to_groups(
        grouped.drop("keeper"), canonical_rows, "group"
    ).withColumnRenamed("copies", "size")
    columns = ["doc_id", "n_shingles"]
    labelled = _join_to_groups(
        non_empty.drop("buckets"), digest_lookup, "digest"
    ).select(*columns, "keeper")
    return labelled.union(signatures.filter("n_shingles = 0").select(*columns, row_ref))


def group_near_duplicates(
    documents: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every input row.

    Two documents match if the Jaccard similarity of their shingle sets is at least the threshold.
    Texts are never truncated. ``component_id`` is the smallest id in the connected component, and
    the document with that id is kept.

    Null texts and texts without words never match. Null ids sort last, and duplicate rows get
    identical results. Other columns are ignored; empty input produces an empty result.
    """
    labelled = _label_duplicate_groups(
        add_row_keys(documents.select("doc_id", "text")), rule
    )
    return labelled.selectExpr(
        "doc_id",
        "n_shingles",
        "keeper.doc_id AS component_id",
        "keeper.doc_id <=> doc_id AS kept",
    )


def drop_near_duplicates(
    documents: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate to one full row per ``group_near_duplicates`` group, keeping the smallest id.

    Documents without words are all kept, except that exact duplicate rows are kept only once.
    """
    keyed = add_row_keys(documents)
    canonical_keys = (
        _label_duplicate_groups(keyed, rule)
        .select(first_copy_key(F.col("keeper.key")).alias("key"))
        .distinct()
    )
    return keyed.join(canonical_keys, "key").select("row.*")
