"""Document fingerprinting with the winnowing algorithm (Schleimer, Wilkerson, Aiken).

Each n-gram of ``gram`` code points is hashed, and the minimum of each ``window`` consecutive hashes
is kept with its position (the rightmost on a tie). Two texts with a common substring of
``gram + window - 1`` code points are guaranteed to share a fingerprint within it, and matches
shorter than ``gram`` are never detected. No shuffle is needed; long texts are processed in chunks.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careroll.llm.arrays import to_list_array, run_start_mask, splitmix64

NGRAM_SIZE = 16
WINDOW_SIZE = 25

FINGERPRINT_TYPE = "struct<hashes:array<long>, positions:array<int>>"

# Any large odd number works as the base of the rolling hash.
HASH_BASE = 0x2545F4914F6CDD1D

# Each 64-bit word packs a hash in the high bits and its position in the chunk in the low bits.
POSITION_BITS = 14
CHUNK_SIZE = 2**POSITION_BITS


class Winnower:
    """Computes winnowing fingerprints. An instance can be reused across texts."""

    def __init__(self, gram: int = NGRAM_SIZE, window: int = WINDOW_SIZE):
        if gram < 1 or window < 1 or gram + window > CHUNK_SIZE // 2:
            raise ValueError(
                f"gram and window must be positive and total {CHUNK_SIZE // 2} at most"
            )
        self.gram, self.window = gram, window
        self.powers = np.cumprod(np.full(CHUNK_SIZE, HASH_BASE, np.uint64))
        self.inverses = np.cumprod(
            np.full(CHUNK_SIZE, pow(HASH_BASE, -1, 2**64), np.uint64)
        )
        self.places_from_right = np.arange(CHUNK_SIZE, dtype=np.uint64)[::-1].copy()

    def gram_hashes(self, text: str) -> np.ndarray:
        """Compute the rolling hash of each n-gram in a chunk as a difference of prefix sums."""
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        gram = min(self.gram, len(code_points))
        prefix_sums = np.zeros(len(code_points) + 1, np.uint64)
        np.cumsum(
            (code_points + 1) * self.powers[: len(code_points)], out=prefix_sums[1:]
        )
        hashes = (prefix_sums[gram:] - prefix_sums[:-gram]) * self.inverses[
            : len(prefix_sums) - gram
        ]
        return splitmix64(hashes) >> POSITION_BITS

    def _select(self, hashes: np.ndarray) -> np.ndarray:
        """Return the positions of the sliding-window minima. Each step doubles the covered span."""
        minima = hashes << POSITION_BITS | self.places_from_right[: len(hashes)]
        span, window = 1, min(self.window, len(hashes))
        while span < window:
            step = min(span, window - span)
            minima = np.minimum(minima[:-step], minima[step:])
            span = span + step
        return (~minima[run_start_mask(minima)] % CHUNK_SIZE).astype(np.int32)

    def fingerprint(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the selected hashes and their positions, ordered by position."""
        hashes = [np.zeros(0, np.uint64)]
        positions = [np.zeros(0, np.int32)]
        overlap = self.gram + self.window - 2
        for start in range(
            0, max(len(text) - overlap, 1) if text else 0, CHUNK_SIZE - overlap
        ):
            chunk_hashes = self.gram_hashes(text[start : start + CHUNK_SIZE])
            offsets = self._select(chunk_hashes)
            hashes.append(chunk_hashes[offsets])
            positions.append(offsets + start)
        hashes = np.concatenate(hashes)
        positions = np.concatenate(positions)
        is_new = run_start_mask(positions)
        return hashes[is_new].view(np.int64), positions[is_new]


def winnow(text: Column, gram: int = NGRAM_SIZE, window: int = WINDOW_SIZE) -> Column:
    """Fingerprint a text as 50-bit ``hashes`` and their 0-based code point ``positions``.

    Null or empty text yields no hashes. Text shorter than an n-gram or a window is treated as a
    single n-gram or window and yields exactly one. Text is not normalized; to ignore case or
    whitespace, pass an expression that normalizes them.
    """
    winnower = Winnower(gram, window)

    @F.arrow_udf(FINGERPRINT_TYPE)
    def fingerprint(texts: pa.Array) -> pa.Array:
        hashes, positions = zip(
            *(winnower.fingerprint(value.as_py() or "") for value in texts)
        )
        lengths = np.fromiter(map(len, hashes), int)
        fields = [
            to_list_array(np.concatenate(parts), lengths)
            for parts in (hashes, positions)
        ]
        return pa.StructArray.from_arrays(fields, ["hashes", "positions"])

    return fingerprint(text)


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1 if both are empty."""
    intersection_size = F.size(F.array_intersect(left["hashes"], right["hashes"]))
    union_size = F.size(F.array_union(left["hashes"], right["hashes"]))
    return F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0))


def build_fingerprint_index(
    documents: DataFrame, gram: int = NGRAM_SIZE, window: int = WINDOW_SIZE
) -> DataFrame:
    """Build an index with one (``doc_id``, ``position``, ``hash``) row per document fingerprint.

    Look up a passage's hashes in the index to find where it occurs. Input rows are processed
    independently, without deduplicating ids or rows. Other columns are ignored, and empty texts
    and empty inputs produce no rows.
    """
    fingerprints = documents.select(
        "doc_id", winnow(F.col("text"), gram, window).alias("print")
    )
    entries = F.inline(F.arrays_zip("print.positions", "print.hashes"))
    return fingerprints.select("doc_id", entries.alias("position", "hash"))
