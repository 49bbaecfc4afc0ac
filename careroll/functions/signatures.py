"""Trigram Jaccard similarity and blocking signatures for similarity joins.

Spark interprets higher-order functions element by element, which is too slow for hundreds of hashes
per row, so these are Arrow UDFs. They are pickled by value for the executors.
"""

import math
import sys
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# "size" is the distinct trigram count, and "sketch" is a bitmap in which each trigram sets one bit.
SIGNATURE_TYPE = "struct<keys:array<long>, size:long, sketch:array<long>>"
SKETCH_WORDS = 4

# Larger groups generate more keys; smaller groups extend the prefix into more frequent trigrams.
TRIGRAMS_PER_GROUP = 3


class _TrigramSets(NamedTuple):
    """Flattened trigram sets for a batch of strings.

    For each trigram, ``owners`` holds its row index and ``numbers`` its index into ``hashes``.
    """

    owners: np.ndarray
    numbers: np.ndarray
    hashes: np.ndarray
    sizes: np.ndarray


def _hash_trigrams(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the source row index and a collision-free hash for each trigram."""
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(
        np.int64
    )
    row_ids = np.repeat(np.arange(len(texts)), np.fromiter(map(len, texts), int))
    is_same_row = row_ids[:-2] == row_ids[2:]
    packed_trigrams = (
        code_points[:-2] << 42 | code_points[1:-1] << 21 | code_points[2:]
    )[is_same_row]
    return row_ids[:-2][is_same_row], pd.util.hash_array(packed_trigrams).view(np.int64)


def _build_trigram_sets(
    texts: pa.Array, frequent_trigrams: Sequence[str] = ()
) -> _TrigramSets:
    """Build each string's set of distinct trigrams, sorted in a shared global order.

    ``frequent_trigrams`` sort last, in reverse, so the most frequent trigram is at the end.
    """
    row_ids, hashes = _hash_trigrams(texts.fill_null("").to_pylist())
    trigram_ids, vocabulary = pd.factorize(hashes)
    frequency_ranks = pd.Index(_hash_trigrams(frequent_trigrams[::-1])[1]).get_indexer(
        vocabulary
    )
    order = np.lexsort((vocabulary, frequency_ranks))
    packed_ids = np.sort(row_ids << 32 | np.argsort(order)[trigram_ids])
    row_ids, trigram_ids = np.divmod(
        packed_ids[np.diff(packed_ids, prepend=-1) != 0], 2**32
    )
    return _TrigramSets(
        row_ids,
        trigram_ids,
        vocabulary[order],
        np.bincount(row_ids, minlength=len(texts)),
    )


def _build_signatures(
    sets: _TrigramSets, row_ids: np.ndarray, keys: np.ndarray
) -> pa.Array:
    def to_list_array(values: np.ndarray, lengths: np.ndarray | int) -> pa.Array:
        offsets = np.append(0, np.cumsum(np.broadcast_to(lengths, sets.sizes.shape)))
        return pa.ListArray.from_arrays(offsets.astype(np.int32), values.ravel())

    bits = np.zeros((len(sets.sizes), 64 * SKETCH_WORDS), dtype=bool)
    bits[sets.owners, (sets.hashes % bits.shape[1])[sets.numbers]] = True
    sketches = to_list_array(np.packbits(bits, axis=1).view(np.int64), SKETCH_WORDS)
    key_counts = np.bincount(row_ids, minlength=len(sets.sizes))
    key_lists = to_list_array(keys[np.argsort(row_ids, kind="stable")], key_counts)
    fields = [key_lists, pa.array(sets.sizes), sketches]
    return pa.StructArray.from_arrays(fields, ["keys", "size", "sketch"])


def _generate_pair_keys(
    sets: _TrigramSets, min_sizes: np.ndarray, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and blocking keys for matches whose larger set has size >= ``min_sizes``.

    Uses prefix filtering: two similar strings share more of their rarest trigrams than there are
    groups, so by the pigeonhole principle two shared trigrams fall in the same group. The keys are
    therefore the trigram pairs within each group. Strings short enough to match on one shared
    trigram have no groups and use single trigrams as keys.
    """

    def min_overlap(sizes: np.ndarray) -> np.ndarray:
        return np.ceil(sizes * threshold - 1e-9).astype(int)

    target_groups = np.ceil(
        min_sizes * (1 - threshold) / TRIGRAMS_PER_GROUP + 1e-9
    ).astype(int)
    num_groups = np.minimum(target_groups, min_overlap(min_sizes) - 1)
    max_unmatched = sets.sizes - min_overlap(np.maximum(sets.sizes, min_sizes))
    prefix_ends = (
        np.cumsum(sets.sizes)
        - sets.sizes
        + np.where(max_unmatched >= 0, max_unmatched + num_groups + 1, 0)
    )
    in_prefix = np.arange(len(sets.numbers)) < prefix_ends[sets.owners]
    row_ids = sets.owners[in_prefix]
    hashes = sets.hashes[sets.numbers[in_prefix]]

    is_ungrouped = num_groups[row_ids] == 0
    yield row_ids[is_ungrouped], (hashes + min_sizes[row_ids])[is_ungrouped]
    row_ids = row_ids[~is_ungrouped]
    hashes = hashes[~is_ungrouped]
    group_ids = row_ids << 32 | hashes % num_groups[row_ids]
    order = np.argsort(group_ids, kind="stable")
    group_ids = group_ids[order]
    hashes = hashes[order]
    offset = 1
    while len(pair_starts := np.flatnonzero(group_ids[:-offset] == group_ids[offset:])):
        yield row_ids[pair_starts], hashes[pair_starts] + hashes[
            pair_starts + offset
        ] + min_sizes[row_ids[pair_starts]]
        offset += 1


def rarest_trigram_signature(
    text: Column, threshold: float, frequent_trigrams: Sequence[str]
) -> Column:
    """Build a signature such that strings with Jaccard similarity >= ``threshold`` share a key.

    Each blocking key combines two of the string's rarest trigrams with a power-of-two size bucket.
    ``frequent_trigrams`` is ordered by descending frequency. Results are correct for any list, but
    an accurate one produces fewer false-positive candidate pairs.
    """

    @F.arrow_udf(SIGNATURE_TYPE)
    def compute_signatures(texts: pa.Array) -> pa.Array:
        sets = _build_trigram_sets(texts, frequent_trigrams)
        min_sizes = 1 << np.log2(np.maximum(sets.sizes, 1)).astype(int)
        bucket_shifts = range(math.ceil(-math.log2(threshold)) + 1)
        parts = [
            part
            for shift in bucket_shifts
            for part in _generate_pair_keys(sets, min_sizes << shift, threshold)
        ]
        return _build_signatures(sets, *map(np.concatenate, zip(*parts)))

    return compute_signatures(text)


def single_key_signature(text: Column) -> Column:
    """Build a signature with a constant blocking key, so only the sketch prunes candidates."""

    @F.arrow_udf(SIGNATURE_TYPE)
    def compute_signatures(texts: pa.Array) -> pa.Array:
        row_ids = np.arange(len(texts))
        return _build_signatures(
            _build_trigram_sets(texts), row_ids, np.zeros(len(texts), np.int64)
        )

    return compute_signatures(text)


def trigram_similarity(left: Column, right: Column) -> Column:
    """Compute the exact trigram Jaccard similarity, or null if either string has no trigrams."""

    @F.arrow_udf("double")
    def compute_jaccard(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        sets = _build_trigram_sets(pa.concat_arrays([left_texts, right_texts]))
        pair_count = len(left_texts)
        packed_ids = np.sort(
            sets.owners % pair_count << 32 | sets.numbers, kind="stable"
        )
        intersection_sizes = np.bincount(
            packed_ids[1:][np.diff(packed_ids) == 0] >> 32, minlength=pair_count
        )
        sizes = sets.sizes.reshape(2, pair_count)
        union_sizes = np.maximum(sizes.sum(axis=0) - intersection_sizes, 1)
        return pa.array(intersection_sizes / union_sizes, mask=sizes.min(axis=0) == 0)

    return compute_jaccard(left, right)
