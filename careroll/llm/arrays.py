"""Shared NumPy and Arrow array helpers that run inside the operators' tasks."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Keep slices small: intermediate arrays are tens of times larger than the input text.
SLICE_BYTES = 2**20

# The increment and the two multipliers of the SplitMix64 generator.
SPLITMIX = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def splitmix64(seeds: np.ndarray, index: int = 0) -> np.ndarray:
    """Return the value at ``index`` in the SplitMix64 stream of each unsigned 64-bit seed."""
    increment, multiplier1, multiplier2 = SPLITMIX
    bits = seeds + np.uint64(increment * (index + 1) % 2**64)
    bits = (bits ^ bits >> 30) * np.uint64(multiplier1)
    bits = (bits ^ bits >> 27) * np.uint64(multiplier2)
    return bits ^ bits >> 31


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def iter_text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield one or more consecutive slices of about ``SLICE_BYTES``, with nulls as empty strings."""
    texts = texts.fill_null("")
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    split_indices = np.flatnonzero(np.diff(end_offsets // SLICE_BYTES)) + 1
    return (
        texts[start:stop] for start, stop in pairwise([0, *split_indices, len(texts)])
    )


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Split texts on ASCII whitespace and dictionary-encode the words.

    Return each word's text index, each word's vocabulary index, and the vocabulary.
    """
    parts = pc.ascii_split_whitespace(texts)
    is_word = pc.not_equal(parts.flatten(), "")
    words = parts.flatten().filter(is_word).dictionary_encode()
    text_indices = pc.list_parent_indices(parts).filter(is_word)
    return text_indices.to_numpy(), words.indices.to_numpy(), words.dictionary


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and list lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )
