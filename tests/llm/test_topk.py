import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from careroll.llm.queries import nearest_embeddings
from careroll.llm.topk import SortedLists, quantize, search_lists, top_k_search
from careroll.sources.tables import create_local_dataframe
from tests.llm.support import assert_matches_sql
from tests.support import assert_rows, collect_tuples


def make_vectors_df(spark, rows):
    df = create_local_dataframe(spark, rows, "vec_id long, vector array<long>")
    return df.selectExpr("*", "'x' AS id", "'x' AS block", "'x' AS score")


def brute_force_top_k(queries, candidates, k, exclude_self=True):
    for query_id, query in queries:
        scored = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if not (exclude_self and vec_id == query_id)
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(scored)[:k], start=1):
            yield query_id, rank, vec_id, -negated_score


@settings(deadline=None)
@given(st.integers(0, 10**6), st.integers(1, 40), st.integers(1, 6), st.integers(1, 12))
def test_search_lists_returns_top_k_and_breaks_ties_by_lowest_index(
    seed, candidate_count, dim, k
):
    rng = np.random.default_rng(seed)
    candidates, queries = (
        rng.integers(-3, 4, (n, dim)).astype(float) for n in (candidate_count, 70)
    )
    top_indices, scores, _ = search_lists(SortedLists(candidates), queries, k)
    exact_scores = queries @ candidates.T
    assert (
        np.sort(top_indices) == np.sort(np.argsort(-exact_scores, kind="stable")[:, :k])
    ).all()
    assert (scores == np.take_along_axis(exact_scores, top_indices, axis=1)).all()


def test_search_stops_early_when_a_few_candidates_dominate():
    candidates = np.random.default_rng(0).integers(0, 3, (1000, 8)).astype(float)
    candidates[[10, 500, 900], :7] = 100
    top_indices, scores, depths = search_lists(
        SortedLists(candidates), np.ones((1, 8)), 3
    )
    assert (top_indices.tolist(), depths.tolist()) == ([[10, 500, 900]], [125])
    assert (scores == candidates[top_indices].sum(axis=2)).all()


@pytest.mark.parametrize("skip_own", [True, False])
def test_multi_block_search_with_duplicate_vectors_matches_brute_force(spark, skip_own):
    rng = random.Random(1)
    rows = [
        (n, [rng.randint(-4, 4) if n % 3 else 3 for _ in range(5)]) for n in range(300)
    ]
    result_df = top_k_search(
        make_vectors_df(spark, rows[::7]),
        make_vectors_df(spark, rows),
        6,
        skip_own,
        10,
        40,
    )
    assert_rows(result_df, list(brute_force_top_k(rows[::7], rows, 6, skip_own)))


def test_self_matches_rank_last():
    candidates = np.array([[9.0], [8.0], [-9.0], [1.0]])
    queries = np.array([[5.0], [0.0]])
    top_indices, _, _ = search_lists(
        SortedLists(candidates), queries, 2, own=np.array([[0, 2], [0, 1]])
    )
    assert top_indices.tolist() == [[2, 3], [1, 2]]


def test_search_handles_edge_case_vectors(spark):
    valid_rows = [
        (1, [2**31, 1]),
        (2, [2**30, 0]),
        (3, [2**30, 1, 7]),
        (4, []),
        (5, [-1]),
        (5, [1, 1]),
    ]
    ignored_rows = [(6, None), (7, [1, None]), (None, [9, 9]), valid_rows[0]]
    df = make_vectors_df(spark, valid_rows + ignored_rows)
    assert_rows(
        top_k_search(df, df, 10), list(brute_force_top_k(valid_rows, valid_rows, 10))
    )


def test_empty_inputs(spark):
    non_empty_df = make_vectors_df(spark, [(1, [1])])
    empty_df = make_vectors_df(spark, [])
    assert (
        top_k_search(non_empty_df, empty_df, 3).count()
        == top_k_search(empty_df, non_empty_df, 3).count()
        == 0
    )


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    components = [0.5, -0.001, float("nan"), float("-inf"), None]
    df = create_local_dataframe(
        spark, [(components,), (None,)], "embedding array<float>"
    )
    quantized_df = df.select(quantize(F.col("embedding"), 64))
    assert collect_tuples(quantized_df) == [([32, -1, None, None, None],), (None,)]


def test_nearest_embeddings_match_reference_sql(spark, sample_dir):
    assert_matches_sql(spark, nearest_embeddings, sample_dir)
