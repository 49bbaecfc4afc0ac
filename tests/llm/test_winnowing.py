import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from careroll.llm.winnowing import (
    CHUNK_SIZE,
    Winnower,
    build_fingerprint_index,
    fingerprint_similarity,
    winnow,
)
from careroll.sources.tables import create_local_dataframe
from tests.llm.support import documents, make_edge_case_rows, generate_text
from tests.support import assert_rows, collect_tuples


def get_fingerprints(winnower, text):
    hashes, positions = winnower.fingerprint(text)
    return list(zip(positions.tolist(), hashes.tolist()))


def brute_force_fingerprints(winnower, text):
    """Compute reference fingerprints by hashing each k-gram and scanning each window separately."""
    starts = range(max(len(text) - winnower.gram, 0) + 1) if text else []
    hashes = [int(winnower.gram_hashes(text[n : n + winnower.gram])[0]) for n in starts]
    min_positions = {
        min(
            starts[window_start : window_start + winnower.window],
            key=lambda n: (hashes[n], -n),
        )
        for window_start in starts[: max(len(starts) - winnower.window, 0) + 1]
    }
    return [(position, hashes[position]) for position in sorted(min_positions)]


@settings(deadline=None)
@given(st.text("ab\x00😀", max_size=80), st.integers(1, 6), st.integers(1, 9))
def test_selects_rightmost_minimum_hash_per_window(text, gram_size, window_size):
    winnower = Winnower(gram_size, window_size)
    assert get_fingerprints(winnower, text) == brute_force_fingerprints(winnower, text)


@pytest.mark.parametrize(
    "length", [CHUNK_SIZE - 1, CHUNK_SIZE, CHUNK_SIZE + 1, 2 * CHUNK_SIZE + 100]
)
def test_fingerprints_match_brute_force_across_chunk_boundaries(length):
    winnower = Winnower()
    text = generate_text(1, length)[:length]
    assert get_fingerprints(winnower, text) == brute_force_fingerprints(winnower, text)


@settings(deadline=None)
@given(
    st.text(min_size=12, max_size=12),
    st.lists(st.text(max_size=30), min_size=4, max_size=4),
)
def test_detects_shared_passage_at_guarantee_threshold(passage, padding):
    winnower = Winnower(gram=5, window=8)
    left, right = (
        {
            (position - len(prefix), hash_value)
            for position, hash_value in get_fingerprints(
                winnower, prefix + passage + suffix
            )
        }
        for prefix, suffix in (padding[:2], padding[2:])
    )
    assert any(0 <= offset <= len(passage) - 5 for offset, _ in left & right)


def test_fingerprint_index_handles_edge_case_rows(spark):
    winnower, rows = Winnower(), make_edge_case_rows()
    expected = [
        (row[0], *fingerprint)
        for row in rows
        for fingerprint in get_fingerprints(winnower, row[1] or "")
    ]
    assert_rows(
        build_fingerprint_index(documents(spark, rows, clashing=True)), expected
    )
    assert build_fingerprint_index(documents(spark, [])).count() == 0


def test_fingerprint_similarity(spark):
    first, second, third = (generate_text(seed, 600) for seed in range(3))
    pairs = [(first, first), (first, second), (None, ""), ("", "a")]
    pairs.append((first + second, first + third))
    pairs_df = create_local_dataframe(spark, pairs, "one string, other string")
    actual = collect_tuples(
        pairs_df.select(
            fingerprint_similarity(winnow(F.col("one")), winnow(F.col("other")))
        )
    )
    assert actual == [(1.0,), (0.0,), (1.0,), (0.0,), (pytest.approx(1 / 3, abs=0.04),)]
