"""Text similarity self-join within blocks, avoiding all-pairs comparison in large blocks.

Similarity is the Jaccard index of two texts' trigram sets. Texts are compared only if they share a
join key, and every returned pair is verified against the full texts.

Each key combines a pair of a text's rarest trigrams with its size bucket. Enough keys are generated
that any two texts meeting the threshold share one, so there are no false negatives at any block
size. Hot keys are salted across several tasks.

This requires dozens of keys per text. When a block has only a few query texts (those flagged by
``seeks``), it is cheaper to compare their sketches with all the others, joining on the block alone.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careroll.functions.columns import evaluate_once
from careroll.functions.signatures import (
    SKETCH_WORDS,
    rarest_trigram_signature,
    single_key_signature,
    trigram_similarity,
)
from careroll.functions.text import extract_trigrams
from careroll.operators.ranking import collect_frequent_values
from careroll.operators.skew import HotKeys
from careroll.sources.scratch import materialize, materialize_and_count

# Maximum number of trigrams to rank by frequency, and approximate number of texts to sample for
# the ranking. The ranking affects only performance, not results.
MAX_RANKED_TRIGRAMS = 8192
RANKING_SAMPLE_SIZE = 5000

# Target rows per salt bucket on the skewed side of a many-to-many join.
PAIRING_LANE_ROWS = 2_000

# Up to about this many query texts per block, comparing sketches is cheaper than shuffling
# trigram keys.
FEW_SEEKERS = 200


def _compute_signatures(
    texts: DataFrame, text_count: int, threshold: float
) -> DataFrame:
    """Return each text's ``id``, ``block`` and ``seeks`` with its signature columns."""

    def select_signature(df: DataFrame, signature: Column) -> DataFrame:
        return df.select("id", "block", "seeks", F.inline(F.array(signature)))

    text, is_hot = F.col("text"), F.col("lanes") > 1
    hot_blocks = HotKeys.of(
        texts.filter("seeks"), ["block"], FEW_SEEKERS, at_most=text_count
    )
    if not hot_blocks.lanes:
        return select_signature(texts, single_key_signature(text))
    sample = texts.sample(
        RANKING_SAMPLE_SIZE / max(text_count, RANKING_SAMPLE_SIZE), seed=0
    )
    top_trigrams = collect_frequent_values(
        sample, F.explode(extract_trigrams("text")), MAX_RANKED_TRIGRAMS, min_count=2
    )
    annotated = hot_blocks.with_lanes(texts, ["block"], "lanes")
    hot_signatures = select_signature(
        annotated.filter(is_hot),
        rarest_trigram_signature(text, threshold, top_trigrams),
    )
    return hot_signatures.union(
        select_signature(annotated.filter(~is_hot), single_key_signature(text))
    )


def _find_candidate_pairs(
    signatures: DataFrame, text_count: int, threshold: float
) -> DataFrame:
    """Pair each query text ``id_a`` with every ``id_b`` that shares a key and has a similar sketch.

    The Hamming distance between two sketches is a lower bound on the number of trigrams that occur
    in only one of the texts.
    """
    exploded = signatures.withColumn("key", F.explode("keys"))
    left, right = (
        exploded.select(
            F.xxhash64("block", "key").alias("bucket"),
            *[F.col(name).alias(f"{name}_{side}") for name in ("id", "seeks", "size")],
            *[
                F.get("sketch", word).alias(f"word{word}_{side}")
                for word in range(SKETCH_WORDS)
            ],
        )
        for side in "ab"
    )
    hamming_distance = sum(
        F.bit_count(F.col(f"word{word}_a").bitwiseXOR(F.col(f"word{word}_b")))
        for word in range(SKETCH_WORDS)
    )
    max_distance = (F.col("size_a") + F.col("size_b")) * (
        (1 - threshold) / (1 + threshold)
    )
    is_canonical_pair = (F.col("id_a") < F.col("id_b")) | ~F.col("seeks_b")
    # Force a sort-merge join: Spark's size estimates ignore the explode, so it might broadcast a side.
    return (
        HotKeys.of(right, ["bucket"], PAIRING_LANE_ROWS, at_most=text_count)
        .join(right, left.filter("seeks_a"), ["bucket"], strategy="merge")
        .filter(is_canonical_pair & (hamming_distance <= max_distance + 1e-9))
        .select("id_a", "id_b")
        .distinct()
    )


def find_similar_texts(
    texts: DataFrame, threshold: float, seeks: Column | None = None
) -> DataFrame:
    """Return pairs of texts in the same block whose similarity is at least ``threshold``.

    ``texts`` has ``block``, ``text`` and ``label``. Duplicate texts are collapsed into one, which
    keeps the smallest label and is paired with itself. Texts with a null block or fewer than three
    characters are excluded. The result has ``block``, ``similarity``, ``text_a``, ``label_a``,
    ``text_b`` and ``label_b``, with one row per unordered pair.

    If ``seeks`` is given, a pair is returned only if that predicate holds for at least one input
    row of either text.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, not {threshold}"
        )
    distinct_texts, text_count = materialize_and_count(
        texts.filter(F.col("block").isNotNull() & (F.length("text") >= 3))
        .withColumn("seeks", F.lit(True) if seeks is None else seeks.eqNullSafe(True))
        .groupBy("block", "text")
        .agg(F.min("label"), F.count("*"), F.bool_or("seeks"))
        .toDF("block", "text", "label", "copies", "seeks")
        .withColumn("id", F.xxhash64("block", "text"))
    )
    signatures = materialize(_compute_signatures(distinct_texts, text_count, threshold))
    if seeks is None:
        # A literal lets Spark drop the filter, so both sides of the join reuse one shuffle.
        signatures = signatures.withColumn("seeks", F.lit(True))
    columns_a, columns_b = (
        [F.col(name).alias(f"{name}_{side}") for name in ("id", "text", "label")]
        for side in "ab"
    )
    similarity = trigram_similarity(F.col("text_a"), F.col("text_b"))
    candidates, candidate_count = materialize_and_count(
        _find_candidate_pairs(signatures, text_count, threshold)
    )
    enriched = candidates
    for key, columns in (("id_a", ["block", *columns_a]), ("id_b", columns_b)):
        hot_keys = HotKeys.of(
            candidates, [key], at_most=min(text_count, candidate_count)
        )
        enriched = hot_keys.join(enriched, distinct_texts.select(columns), [key])
    scored = enriched.withColumn("similarity", evaluate_once(similarity))
    fuzzy_matches = scored.filter(F.col("similarity") >= threshold)
    exact_matches = distinct_texts.filter(
        (F.col("copies") > 1) & F.col("seeks")
    ).select("block", *columns_a, *columns_b, F.lit(1.0).alias("similarity"))
    return fuzzy_matches.unionByName(exact_matches).drop("id_a", "id_b")
