import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from careroll.llm import near_duplicates
from careroll.llm.arrays import splitmix64
from careroll.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from careroll.llm.queries import near_duplicate_groups
from careroll.llm.shingles import (
    EMPTY_SLOT,
    ShingleSets,
    intersection_sizes,
    build_shingle_sets,
    superminhash,
)
from tests.llm.support import (
    assert_matches_sql,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_rows, collect_tuples


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))}


def brute_force_near_duplicates(rows, threshold_percent):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (id_a, a), (id_b, b) in combinations(shingle_sets.items(), 2):
        if a and 100 * len(a & b) >= threshold_percent * len(a | b):
            merged = groups[id_a] | groups[id_b]
            groups.update(dict.fromkeys(merged, merged))
    return [
        (n, len(shingle_sets[n]), min(groups[n]), n == min(groups[n]))
        for n in shingle_sets
    ]


def mutate_text(text, seed, edit_count):
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), edit_count):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


@settings(deadline=None)
@given(st.lists(st.text("aAbÉé \n\x0b\x1c\xa0", max_size=40), min_size=1, max_size=6))
def test_shingle_set_and_intersection_sizes_match_python_sets(texts):
    shingle_sets = build_shingle_sets(pa.array(texts), 5)
    expected_sets = list(map(shingles, texts))
    assert shingle_sets.sizes.tolist() == list(map(len, expected_sets))
    intersections = intersection_sizes(shingle_sets)
    pairs = combinations(range(len(texts)), 2)
    assert all(
        intersections[a, b] == len(expected_sets[a] & expected_sets[b])
        for a, b in pairs
    )


def test_superminhash_early_stopping_matches_full_permutations():
    signature_length = 24
    sizes = np.array([1, 0, 2, 7, 150])
    shingle_sets = ShingleSets(
        splitmix64(np.arange(sizes.sum(), dtype=np.uint64)), sizes
    )
    expected = [[EMPTY_SLOT] * signature_length for _ in sizes]
    hashes = np.column_stack(
        [splitmix64(shingle_sets.elements, rank) for rank in range(signature_length)]
    ).tolist()
    for set_index, element_hashes in zip(shingle_sets.owners, hashes):
        slots = list(range(signature_length))
        signature = expected[set_index]
        for rank, bits in enumerate(element_hashes):
            swap_target = rank + (bits // 2**32) * (signature_length - rank) // 2**32
            slots[rank], slots[swap_target] = slots[swap_target], slots[rank]
            signature[slots[rank]] = min(
                signature[slots[rank]], rank * 2**32 + bits % 2**32
            )
    assert superminhash(shingle_sets, signature_length).tolist() == expected


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    pair_count, signature_length = 2000, 64
    union = splitmix64(np.arange(pair_count * 20, dtype=np.uint64)).reshape(
        pair_count, 20
    )
    signatures_a, signatures_b = (
        superminhash(
            ShingleSets(subset.ravel(), np.full(pair_count, 15)), signature_length
        )
        for subset in (union[:, :15], union[:, 5:])
    )
    estimates = (signatures_a == signatures_b).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.65 * 0.25 / signature_length


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    words = generate_text(0, 400).split()
    texts = [words[:104], words[:89], words[200:304], words[200:288], words[:77]]
    rows = [(n, " ".join(text)) for n, text in zip((5, 4, 3, 2, 1), texts)]
    expected = [(5, 100, 1, False), (4, 85, 1, False), (1, 73, 1, True)]
    expected += [(3, 100, 3, True), (2, 84, 2, True)]
    assert_rows(
        group_near_duplicates(documents(spark, rows), SimilarityConfig(0.85)), expected
    )


def test_finds_all_matches_across_tiles_of_skewed_bucket(spark, set_conf):
    set_conf("spark.careroll.rowsPerLane", "40")
    base_text = generate_text(1, 200)
    variants = [mutate_text(base_text, seed, seed % 5 + 1) for seed in range(150)]
    mutated_variants = [
        mutate_text(text, seed, 3) for seed, text in enumerate(variants, start=1000)
    ]
    rows = list(
        enumerate([*variants, *mutated_variants, *[generate_text(2, 50)] * 150])
    )
    config = SimilarityConfig(0.85, band_slots=2, tile_texts=6)
    assert_rows(
        group_near_duplicates(documents(spark, rows), config),
        brute_force_near_duplicates(rows, 85),
    )


def test_near_duplicates_and_shared_boilerplate_need_no_second_pass(spark, monkeypatch):
    candidate_counts = []
    original_verify = near_duplicates._verify
    monkeypatch.setattr(
        near_duplicates,
        "_verify",
        lambda members_df, *args: candidate_counts.append(members_df.count())
        or original_verify(members_df, *args),
    )
    similar_texts = [f"{generate_text(1, 100)} footer{n}" for n in range(300)]
    boilerplate_texts = [
        f"{generate_text(2, 100)} {generate_text(n + 10, 30)}" for n in range(300)
    ]
    df = documents(spark, enumerate(similar_texts + boilerplate_texts))
    assert (
        group_near_duplicates(df, SimilarityConfig(tile_texts=16))
        .filter("kept")
        .count()
        == 301
    )
    assert candidate_counts[1] == 0


def test_groups_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        (20, "ONE"),
        (21, generate_text(9, 30)),
        (22, generate_text(5, 39_000)),
    ]
    expected = [
        (1, 0, 1, True),
        (2, 0, 2, True),
        (3, 0, 3, True),
        (None, 0, None, True),
    ]
    expected += [
        (4, 1, 4, True),
        (20, 1, 4, False),
        (6, 1, 6, True),
        (-(2**62), 1, -(2**62), True),
    ]
    expected += [(5, 39_996, 5, True), (22, 38_996, 5, False), *[(7, 26, 7, True)] * 3]
    expected += [(None, 26, 21, False), (21, 26, 21, True)]
    assert_rows(group_near_duplicates(documents(spark, rows, clashing=True)), expected)


def test_deduplication_keeps_one_complete_row_per_group(spark):
    duplicate_rows = [(20, "ONE", "c"), *[(7, generate_text(7, 30), "a")] * 200]
    deduplicated_df = drop_near_duplicates(
        documents(spark, make_edge_case_rows() + duplicate_rows, clashing=True)
    )
    assert_rows(
        deduplicated_df,
        collect_tuples(documents(spark, set(make_edge_case_rows()), clashing=True)),
    )


def test_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_near_duplicate_groups_match_reference_sql(spark, sample_dir):
    assert_matches_sql(spark, near_duplicate_groups, sample_dir)
