"""Allocate exact block quotas to shards, as if all blocks had been globally shuffled.

The root of a binary tree holds every source's quota and all shards. Each node samples a
proportional share of its blocks without replacement (a multivariate hypergeometric draw) for the
left half of its shards, and assigns the rest to the right half. Only counts are propagated down
the tree, never the blocks themselves.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careroll.functions.columns import evaluate_once, let
from careroll.functions.numbers import integer_divide

# By Hoeffding's bound, a sample of n items deviates from its mean by more than REACH * sqrt(n) with
# probability under 1e-21, which is below the resolution of the random numbers.
REACH = 5

# Number of tree levels between repartitions of the nodes across the cluster.
LEVELS_PER_STAGE = 7

# Appending to an array copies it, so a node's samples are accumulated in batches of this size.
BLOCK_RANGES_PER_RUN = 256


def uniform(*seeds: Column) -> Column:
    """Return a uniform value in the open interval (0, 1), determined by the seeds."""
    return (F.shiftrightunsigned(F.xxhash64(*seeds), 12) + 0.5) / 2.0**52


def hypergeometric(
    successes: Column, total: Column, draws: Column, *seeds: Column
) -> Column:
    """Sample the number of successes in ``draws`` draws without replacement.

    The population has ``total`` items, ``successes`` of which are successes. Uses the Gumbel-max
    trick: one pass over the outcomes updates their log-probability by recurrence and selects the
    outcome with the highest value after adding Gumbel noise.
    """
    mean = successes * (draws / F.greatest(total, F.lit(1)))
    max_deviation = REACH * F.sqrt(F.least(successes, draws))
    low = F.greatest(F.lit(0), draws + successes - total, F.floor(mean - max_deviation))
    high = F.least(successes, draws, F.ceil(mean + max_deviation))

    def make_state(log_weight: Column, score: Column, outcome: Column) -> Column:
        return F.struct(
            log_weight.alias("weight"), score.alias("bid"), outcome.alias("outcome")
        )

    def update_state(acc: Column, outcome: Column) -> Column:
        score = acc["weight"] - F.log(-F.log(uniform(*seeds, outcome)))
        remaining_failures = total - successes - draws + outcome + 1
        pmf_ratio = (
            (successes - outcome)
            / (outcome + 1)
            * (draws - outcome)
            / remaining_failures
        )
        argmax = F.when(score > acc["bid"], outcome).otherwise(acc["outcome"])
        return make_state(
            acc["weight"] + F.log(pmf_ratio), F.greatest(score, acc["bid"]), argmax
        )

    initial_state = make_state(F.lit(0.0), F.lit(float("-inf")), low)
    return F.aggregate(F.sequence(low, high), initial_state, update_state)["outcome"]


def _sample_block_ranges(
    ranges: Column, total: Column, draws: Column, *seeds: Column
) -> Column:
    """Sample how many of the ``draws`` blocks come from each range, one range at a time."""
    empty_counts = F.array().cast("array<long>")

    def make_state(blocks_left: Column, draws_left: Column, counts: Column) -> Column:
        return F.struct(
            blocks_left.alias("left"), draws_left.alias("wanted"), counts.alias("takes")
        )

    def sample_range(acc: Column, block_range: Column) -> Column:
        return let(
            hypergeometric(
                block_range["blocks"],
                acc["left"],
                acc["wanted"],
                *seeds,
                block_range["source"]
            ),
            lambda sampled_count: make_state(
                acc["left"] - block_range["blocks"],
                acc["wanted"] - sampled_count,
                F.concat(acc["takes"], F.array(sampled_count)),
            ),
        )

    def sample_batch(acc: Column, offset: Column) -> Column:
        return F.aggregate(
            F.slice(ranges, offset + 1, BLOCK_RANGES_PER_RUN),
            make_state(acc["left"], acc["wanted"], empty_counts),
            sample_range,
            lambda batch: make_state(
                batch["left"], batch["wanted"], F.concat(acc["takes"], batch["takes"])
            ),
        )

    batch_offsets = F.sequence(F.lit(0), F.size(ranges), F.lit(BLOCK_RANGES_PER_RUN))
    return F.aggregate(
        batch_offsets, make_state(total, draws, empty_counts), sample_batch
    )["takes"]


def _block_range(source: Column, start: Column, block_count: Column) -> Column:
    return F.struct(
        source.alias("source"), start.alias("first"), block_count.alias("blocks")
    )


def _tree_node(shard: Column, shards: Column, total: Column, ranges: Column) -> Column:
    non_empty = F.filter(ranges, lambda r: r["blocks"] > 0).alias("stocks")
    return F.struct(
        shard.alias("shard"), shards.alias("shards"), total.alias("total"), non_empty
    )


def split_quotas(quotas: DataFrame, shard_count: int, seed: int = 0) -> DataFrame:
    """Assign each ``shard`` a range of each ``source``'s blocks, as ``first`` and ``blocks``.

    ``quotas`` has one (``source``, ``blocks``) row per source; all of them are collected into a
    single row at the tree's root. A source's ranges are disjoint and cover its quota exactly, and
    shard totals differ by at most one block. Empty ranges are omitted.
    """
    shard, shards, total, ranges = map(F.col, ("shard", "shards", "total", "stocks"))
    left_shards = F.shiftright(shards, 1)
    left_counts = F.col("takes")
    left_total = integer_divide(total * left_shards, shards)
    sample = evaluate_once(
        _sample_block_ranges(ranges, total, left_total, F.lit(seed), shard, shards)
    )
    left_ranges = F.zip_with(
        ranges, left_counts, lambda r, n: _block_range(r["source"], r["first"], n)
    )
    right_ranges = F.zip_with(
        ranges,
        left_counts,
        lambda r, n: _block_range(r["source"], r["first"] + n, r["blocks"] - n),
    )
    children = F.array(
        _tree_node(shard, left_shards, left_total, left_ranges),
        _tree_node(
            shard + left_shards, shards - left_shards, total - left_total, right_ranges
        ),
    )

    full_range = _block_range(
        F.col("source"), F.lit(0).cast("long"), F.col("blocks").cast("long")
    )
    nodes = quotas.agg(
        F.lit(0).alias("shard"),
        F.lit(shard_count).alias("shards"),
        F.zeroifnull(F.sum("blocks")).alias("total"),
        F.sort_array(F.collect_list(F.when(F.col("blocks") > 0, full_range))).alias(
            "stocks"
        ),
    )
    for level in range(1, (shard_count - 1).bit_length() + 1):
        nodes = (
            nodes.withColumn("takes", sample)
            .select(F.inline(children))
            .filter(total > 0)
        )
        if level % LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(
                quotas.sparkSession.sparkContext.defaultParallelism, "shard"
            )
    return nodes.select("shard", F.inline("stocks"))
