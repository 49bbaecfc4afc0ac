"""Mix sources to target weights with exact quotas, without Python workers.

1. Convert the weights to a target word count per source, subject to a cap on repeats.
2. Put each source's documents in a seeded order and repeat them in epochs until the target is met.
   Split that stream into fixed-size blocks; the block count is the source's quota.
3. Use a splitting tree to assign each shard a disjoint range of each source's permuted blocks.
4. Fetch the documents in those blocks and shuffle each shard independently.

Text is shuffled only in the last step. Running totals are computed in buckets (``stretches``), so
each task sees only a small part of a large source. Only one total per weight is collected.
"""

import json
import math
import random
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from careroll.functions.numbers import integer_divide
from careroll.llm.rows import key_and_measure_rows
from careroll.llm.splitting_tree import split_quotas, uniform
from careroll.operators.ranking import add_running_totals
from careroll.sources.scratch import materialize

# Capped because the source plan is broadcast and each splitting tree node holds a count per source.
MAX_SOURCES = 100_000

BLOCK_WORDS = 4096
SHARD_WORDS = 2**24
MIN_SHARDS = 64

PLAN_FIELDS = """source string, number int, source_size long, target double, epochs long, rest long,
    stretches long, blocks long, stride long, shift long"""


@dataclass(frozen=True)
class MixResult:
    """Sampled rows and per-document metadata. In both, ``key`` identifies an input row.

    ``draws`` contains the input ``row`` once for each time it is sampled, with its ``epoch``,
    ``shard`` and ``slot`` within the shard. ``ledger`` contains every input row's ``doc_id``,
    ``source`` and ``size``, plus that source's ``source_size`` and ``target``.
    """

    draws: DataFrame
    ledger: DataFrame

    @property
    def documents(self) -> DataFrame:
        """The sampled rows with the input schema, in shuffled order within each shard."""
        return self.draws.select("row.*")


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.zeroifnull(F.regexp_count(text, F.lit(r"\S+"))).cast("long")


def allocate_with_caps(
    total: float, weights: Sequence[float], caps: Sequence[float]
) -> list[Fraction]:
    """Allocate a total in proportion to positive weights, redistributing any excess over a cap."""
    weights, caps = list(map(Fraction, weights)), list(map(Fraction, caps))
    shares = {}
    remaining = Fraction(total)
    remaining_weight = sum(weights)
    for index in sorted(
        range(len(weights)), key=lambda index: caps[index] / weights[index]
    ):
        shares[index] = min(caps[index], remaining * weights[index] / remaining_weight)
        remaining = remaining - shares[index]
        remaining_weight = remaining_weight - weights[index]
    return [shares[index] for index in range(len(weights))]


def _broadcast_source_lookup(
    spark: SparkSession, entries: Sequence[Mapping], fields: str
) -> DataFrame:
    parsed = F.from_json(F.lit(json.dumps(entries)), f"array<struct<{fields}>>")
    return F.broadcast(spark.range(1, numPartitions=1).select(F.inline(parsed)))


def _join_source(
    df: DataFrame, source_lookup: DataFrame, how: str = "inner"
) -> DataFrame:
    lookup = source_lookup.withColumnRenamed("source", "name")
    return df.join(lookup, F.col("source").eqNullSafe(F.col("name")), how).drop("name")


def _plan_sources(
    doc_sizes: DataFrame,
    weights: Mapping[str | None, float],
    total_words: int | None,
    max_repeats: float,
    block_words: int,
    seed: int,
) -> list[dict]:
    """Build a ``PLAN_FIELDS`` entry for each source with documents and a nonzero weight."""
    source_ids = {
        name: n
        for n, name in enumerate(sorted(weights, key=json.dumps))
        if weights[name]
    }
    names = _broadcast_source_lookup(
        doc_sizes.sparkSession,
        [{"source": name} for name in source_ids],
        "source string",
    )
    totals = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("size"), F.count("*").alias("rows")
    )
    source_stats = _join_source(totals, names).collect()
    targets = allocate_with_caps(
        sum(row.size for row in source_stats) if total_words is None else total_words,
        [weights[row.source] for row in source_stats],
        [max_repeats * row.size for row in source_stats],
    )
    plan = []
    for (source, size, row_count), target in zip(source_stats, targets):
        epochs, remainder = divmod(round(target), max(size, 1))
        block_count = math.ceil(round(target) / block_words)
        # Blocks use the affine permutation (block * stride + shift) % block_count.
        rng = random.Random(f"{seed} {source_ids[source]}")
        stride = rng.randint(0, block_count)
        shift = rng.randint(0, block_count)
        while math.gcd(stride, block_count) != 1:
            stride += 1
        plan.append(
            {"source": source, "number": source_ids[source], "source_size": size}
            | {"target": float(target), "epochs": epochs, "rest": remainder}
            | {
                "stretches": math.isqrt(row_count),
                "blocks": block_count,
                "stride": stride,
                "shift": shift,
            }
        )
    return plan


def _add_sample_counts(planned: DataFrame, seed: int) -> DataFrame:
    """Add each document's per-source running total ``words_so_far`` and sample count ``times``.

    The final, partial epoch selects documents while they fit. The first to overflow may be very
    long, so the gap is filled with subsequent documents that are short enough. The best fit for the
    remaining shortfall is then added, provided it brings the total closer to the target.
    """
    size, end, remainder = map(F.col, ("size", "words_so_far", "rest"))
    gap, shortfall = F.col("gap"), F.col("lacking")
    sort_key = uniform(F.lit(seed), F.col("key"))
    bucket = F.floor(sort_key * F.col("stretches"))

    def with_running_totals(df: DataFrame, **weights: Column) -> DataFrame:
        return materialize(
            add_running_totals(df, ["number"], bucket, [sort_key, "key"], weights)
        )

    ordered = with_running_totals(planned, words=size)
    first_overflow = ordered.filter((end > remainder) & (end - size <= remainder))
    gaps = first_overflow.select("number", (remainder - end + size).alias("gap"))
    is_filler = (end > remainder) & (size <= gap)
    filled = with_running_totals(
        ordered.join(F.broadcast(gaps), "number"), filler=F.when(is_filler, size)
    )
    fits = (end <= remainder) | (is_filler & (F.col("filler_so_far") <= gap))
    selected_words = F.zeroifnull(F.sum(F.when(fits, size)))
    shortfalls = filled.groupBy("number").agg(
        (F.max(remainder) - selected_words).alias("lacking")
    )
    best_fits = (
        filled.filter(~fits)
        .join(F.broadcast(shortfalls), "number")
        .filter(F.abs(size - shortfall) < shortfall)
        .groupBy("number")
        .agg(F.min_by(end, F.struct(F.abs(size - shortfall), end)).alias("closer"))
    )
    in_partial_epoch = fits | end.eqNullSafe(F.col("closer"))
    with_best_fit = filled.join(F.broadcast(best_fits), "number", "left")
    return with_best_fit.withColumn(
        "times", F.col("epochs") + in_partial_epoch.cast("long")
    )


def _sample_documents(planned: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Return one row per sampled document and epoch, with the permuted ``block`` it starts in."""
    start = (
        F.col("epoch") * F.col("source_size") + F.col("words_so_far") - F.col("size")
    )
    block = F.least(integer_divide(start, block_words), F.col("blocks") - 1).cast(
        "decimal(18)"
    )
    permuted = (block * F.col("stride").cast("decimal(18)") + F.col("shift")) % F.col(
        "blocks"
    )
    return (
        _add_sample_counts(planned, seed)
        .filter(F.col("times") > 0)
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("times") - 1)))
        .select("key", "epoch", "number", permuted.cast("long").alias("block"))
    )


def mix_sources(
    documents: DataFrame,
    weights: Mapping[str | None, float],
    total_words: int | None = None,
    max_repeats: int = 3,
    shard_count: int | None = None,
    block_words: int = BLOCK_WORDS,
    seed: int = 0,
) -> MixResult:
    """Sample whole documents so that each ``source`` gets its weighted share of ``total_words``.

    The total defaults to the combined size of the weighted sources and determines the default shard
    count. No document is sampled more than ``max_repeats`` times, and sample counts within a source
    differ by at most one. A source deviates from its target by at most half of its longest
    document. The result is deterministic for the same row values and arguments.

    Null is a valid source. Documents with no words or no weight are never sampled; the latter have
    a null ``source_size`` and ``target``. Duplicate rows and rows with null or duplicate ids count
    as separate documents. Input columns are nested in ``row`` to avoid name collisions. Empty input
    produces an empty mix.
    """
    if len(weights) > MAX_SOURCES or any(weight < 0 for weight in weights.values()):
        raise ValueError(
            f"A mix takes up to {MAX_SOURCES} weights, none of them negative"
        )
    keyed, doc_sizes = key_and_measure_rows(
        documents,
        doc_id=F.col("doc_id"),
        source=F.col("source").cast("string"),
        size=word_count(F.col("text")),
    )
    entries = _plan_sources(
        doc_sizes, weights, total_words, max_repeats, block_words, seed
    )
    plan = _broadcast_source_lookup(documents.sparkSession, entries, PLAN_FIELDS)
    target_words = sum(entry["target"] for entry in entries)
    shard_count = shard_count or max(math.ceil(target_words / SHARD_WORDS), MIN_SHARDS)

    ranges = split_quotas(
        plan.select(F.col("number").alias("source"), "blocks"), shard_count, seed
    )
    block_ids = F.sequence("first", F.col("first") + F.col("blocks") - 1)
    block_shards = ranges.select("shard", "source", F.explode(block_ids)).toDF(
        "shard", "number", "block"
    )
    samples = _sample_documents(
        _join_source(doc_sizes.filter("size > 0"), plan), block_words, seed
    )
    # Force a sort-merge join: Spark estimates size from the tree's one root row and would broadcast.
    assignments = materialize(
        samples.join(block_shards.hint("merge"), ["number", "block"])
    )

    sort_cols = ["chance", "key", "epoch"]
    slot = (
        F.row_number()
        .over(Window.partitionBy("shard").orderBy(*sort_cols))
        .cast("long")
        - 1
    )
    draws = (
        keyed.join(assignments, "key")
        .withColumn("chance", F.xxhash64(F.lit(seed), "epoch", "key"))
        .repartitionById(shard_count, "shard")
        .sortWithinPartitions("shard", *sort_cols)
        .select("shard", slot.alias("slot"), "key", "epoch", "row")
    )
    return MixResult(
        draws,
        _join_source(doc_sizes, plan.select("source", "source_size", "target"), "left"),
    )
