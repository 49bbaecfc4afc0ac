"""Word shingling, SuperMinHash signatures and exact set intersections for batches of texts."""

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from careroll.llm.arrays import hash_strings, run_start_mask, splitmix64, split_words

EMPTY_SLOT = np.iinfo(np.uint64).max

# Number of membership matrix columns processed per batch when summing intersection sizes.
COLUMN_BATCH_SIZE = 2048


class ShingleSets(NamedTuple):
    """Concatenated sets of 64-bit ``elements``, each sorted ascending, and their ``sizes``."""

    elements: np.ndarray
    sizes: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        """The index of the set that each element belongs to."""
        return np.arange(len(self.sizes)).repeat(self.sizes)

    def split(self) -> list[np.ndarray]:
        """Return a view of each set's elements."""
        return np.split(self.elements, np.cumsum(self.sizes))[:-1]


def build_shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Return the hashes of each text's distinct ``width``-word shingles, after ASCII lowercasing.

    A text with fewer than ``width`` words yields one shingle, and a text with no words yields none.
    """
    text_ids, word_ids, vocabulary = split_words(pc.ascii_lower(texts))
    word_counts = np.bincount(text_ids, minlength=len(texts))
    # Zero-pad after each text so that shingles do not cross text boundaries.
    positions = np.arange(len(text_ids)) + text_ids * width
    word_hashes = np.zeros(len(text_ids) + len(texts) * width, np.uint64)
    word_hashes[positions] = hash_strings(vocabulary)[word_ids]
    hashes = word_hashes
    for shift in range(1, width):
        hashes = splitmix64(hashes[:-1]) + word_hashes[shift:]

    sizes = np.maximum(word_counts - width + 1, word_counts > 0)
    ends = np.cumsum(word_counts) - word_counts + sizes
    multisets = ShingleSets(
        hashes[positions[np.arange(len(text_ids)) < ends[text_ids]]], sizes
    )
    for multiset in multisets.split():
        multiset.sort()
    is_first = run_start_mask(multisets.elements) | run_start_mask(multisets.owners)
    return ShingleSets(
        multisets.elements[is_first],
        np.bincount(multisets.owners[is_first], minlength=len(texts)),
    )


def superminhash(sets: ShingleSets, length: int) -> np.ndarray:
    """Compute a SuperMinHash signature (Ertl) of ``length`` slots for each set.

    Returns one row per set. The row of an empty set is filled with ``EMPTY_SLOT``.

    Each element seeds a Fisher-Yates permutation of the slots. Its candidate value for the slot at
    rank ``j`` is ``j`` plus a random fraction, in 32-bit fixed point, and each slot keeps the
    minimum. Because an element uses every rank once, slot matches have lower variance than with
    independent minima. All sets advance one rank at a time. A set terminates early once all its
    slots are filled, since later ranks can only produce larger values.
    """
    signatures = np.full((len(sets.sizes), length), EMPTY_SLOT, np.uint64)
    active_sets = np.flatnonzero(sets.sizes)
    elements = sets.elements
    swaps = np.zeros((0, len(elements)), np.int16)
    for rank in range(length):
        random_bits = splitmix64(elements, rank)
        swap_indices = (rank + ((random_bits >> 32) * (length - rank) >> 32)).astype(
            np.int16
        )
        # Undo earlier swaps to find the slot now at each swap index without storing permutations.
        slots = swap_indices.copy()
        for prev_rank in reversed(range(rank)):
            slots[slots == swaps[prev_rank]] = prev_rank
        flat_indices = (active_sets * length).repeat(sets.sizes[active_sets]) + slots
        np.minimum.at(
            signatures.reshape(-1), flat_indices, random_bits & 0xFFFFFFFF | rank << 32
        )

        has_empty_slot = (signatures[active_sets] == EMPTY_SLOT).any(axis=1)
        if not has_empty_slot.any():
            break
        element_mask = has_empty_slot.repeat(sets.sizes[active_sets])
        active_sets = active_sets[has_empty_slot]
        elements = elements[element_mask]
        swaps = np.vstack([swaps, swap_indices]).compress(element_mask, axis=1)
    return signatures


def band_keys(signatures: np.ndarray, band_size: int) -> np.ndarray:
    """Hash each LSH band of ``band_size`` slots together with its position in the signature."""
    count, length = signatures.shape
    slot_hashes = splitmix64(
        signatures ^ splitmix64(np.arange(length, dtype=np.uint64))
    )
    return (
        slot_hashes.reshape(count, length // band_size, band_size)
        .sum(axis=2)
        .view(np.int64)
    )


def intersection_sizes(sets: ShingleSets) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes. Only off-diagonal entries are meaningful.

    Elements that occur in exactly the same sets, such as those of a shared passage, collapse into
    one weighted column of the membership matrix. Elements that occur in only one set are skipped.
    """
    order = np.argsort(sets.elements)
    set_ids = sets.owners[order]
    starts = np.flatnonzero(run_start_mask(sets.elements[order]))
    doc_freqs = np.diff(starts, append=len(set_ids))
    fingerprints = np.add.reduceat(splitmix64(set_ids.astype(np.uint64)), starts)
    shared = np.flatnonzero(doc_freqs > 1)
    _, first_indices, weights = np.unique(
        fingerprints[shared], return_index=True, return_counts=True
    )

    column_by_element = np.full(len(starts), -1)
    column_by_element[shared[first_indices]] = np.arange(len(first_indices))
    columns = column_by_element.repeat(doc_freqs)
    set_ids = set_ids[columns >= 0]
    columns = columns[columns >= 0]
    intersections = np.zeros((len(sets.sizes),) * 2)
    for offset in range(0, len(weights), COLUMN_BATCH_SIZE):
        batch_weights = weights[offset : offset + COLUMN_BATCH_SIZE]
        in_batch = (columns >= offset) & (columns < offset + len(batch_weights))
        membership = np.zeros((len(sets.sizes), len(batch_weights)))
        membership[set_ids[in_batch], columns[in_batch] - offset] = 1
        intersections += (membership * batch_weights) @ membership.T
    return intersections.astype(np.int64)


def union_find(node_count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node with its component's smallest node, by bulk union and path compression."""
    parents = np.arange(node_count)
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parents, parents[parents]):
            parents = parents[parents]
        left, right = parents[left], parents[right]
        left, right = left[left != right], right[left != right]
    return parents


def group_similar(sets: ShingleSets, threshold: Fraction) -> np.ndarray:
    """Cluster non-empty sets by Jaccard similarity >= ``threshold`` and return each set's root."""
    intersections = intersection_sizes(sets)
    unions = sets.sizes[:, None] + sets.sizes - intersections
    is_similar = intersections * threshold.denominator >= unions * threshold.numerator
    return union_find(len(sets.sizes), *np.nonzero(np.triu(is_similar, 1)))
