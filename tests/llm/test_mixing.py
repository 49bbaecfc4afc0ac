import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from careroll.llm.mixing import mix_sources, allocate_with_caps
from careroll.llm.queries import rotating_weights, source_mix
from careroll.llm.splitting_tree import hypergeometric, split_quotas
from careroll.sources.tables import create_local_dataframe
from tests.llm.support import (
    assert_no_python_operators,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_rows, save_tables, collect_tuples


def test_allocate_with_caps_redistributes_excess():
    assert allocate_with_caps(100, [5, 2, 1], [1000, 1000, 1000]) == [62.5, 25, 12.5]
    assert allocate_with_caps(100, [5, 2, 1, 1], [10, 30, 0, 1000]) == [10, 30, 0, 60]
    assert allocate_with_caps(100, [1, 1], [10, 20]) == [10, 20]


@pytest.mark.parametrize(
    ("marked", "total", "drawn"), [(7, 12, 8), (0, 0, 0), (500, 2000, 900)]
)
def test_samples_follow_hypergeometric_distribution(spark, marked, total, drawn):
    sample_col = hypergeometric(
        *[F.lit(n).cast("long") for n in (marked, total, drawn)], F.col("id")
    )
    for outcome, count in spark.range(10_000).groupBy(sample_col).count().collect():
        combination_count = math.comb(marked, outcome) * math.comb(
            total - marked, drawn - outcome
        )
        expected = 10_000 * combination_count / math.comb(total, drawn)
        assert combination_count and abs(count - expected) < 4 * math.sqrt(expected) + 3


def test_split_quotas_covers_quotas_exactly_with_random_shuffle_variance(spark):
    quotas = [(0, 20_000), (1, 9_990), (2, 0), (3, 11)]
    shard_count = 300
    ranges_df = split_quotas(
        create_local_dataframe(spark, quotas, "source int, blocks long"), shard_count
    )
    block_counts = np.zeros((shard_count, len(quotas)), int)
    covered_blocks = defaultdict(list)
    for shard, source, first_block, block_count in ranges_df.collect():
        block_counts[shard, source] += block_count
        covered_blocks[source] += range(first_block, first_block + block_count)
    assert all(
        sorted(covered_blocks[source]) == list(range(quota)) for source, quota in quotas
    )
    assert set(block_counts.sum(axis=1)) == {100, 101}
    assert block_counts[:, 0].var() == pytest.approx(100 * 2 / 3 * 1 / 3, rel=0.25)


@pytest.mark.parametrize("source_count", [512, 5000])
def test_split_quotas_distributes_many_small_sources_evenly(spark, source_count):
    ranges_df = split_quotas(
        spark.range(source_count).selectExpr("id AS source", "3 AS blocks"), 4
    )
    blocks_by_source = Counter()
    blocks_by_shard = Counter()
    for shard, source, _, block_count in ranges_df.collect():
        blocks_by_source[source] += block_count
        blocks_by_shard[shard] += block_count
    assert blocks_by_source == dict.fromkeys(range(source_count), 3)
    assert blocks_by_shard == dict.fromkeys(range(4), source_count * 3 // 4)


def test_sources_meet_per_shard_targets_regardless_of_partitioning(spark):
    rows = [(n, generate_text(n, 5 + n % 40), "abbcccccc"[n % 9]) for n in range(1800)]
    df = documents(spark, rows)
    weights = {"a": 3, "b": 1, "c": 6, "absent": 9}
    options = {"total_words": 40_000, "shard_count": 4, "block_words": 50}
    mix = mix_sources(df, weights, **options)
    assert_no_python_operators(mix.draws)
    draws = mix.draws.collect()
    assert_rows(mix_sources(df.repartition(7), weights, **options).draws, draws)

    word_counts = Counter()
    for draw in draws:
        word_counts[draw.row.source, draw.shard] += len(draw.row.text.split())
    for source, target in (("a", 12_000), ("b", 4000), ("c", 24_000)):
        assert sum(word_counts[source, shard] for shard in range(4)) == pytest.approx(
            target, abs=3
        )
        assert all(
            word_counts[source, shard] == pytest.approx(target / 4, abs=900)
            for shard in range(4)
        )
    draw_counts = Counter(draw.row.doc_id for draw in draws)
    assert {draw_counts[n] for n, _, source in rows if source == "a"} == {2, 3}
    assert {draw_counts[n] for n, _, source in rows if source != "a"} == {0, 1}
    first_shard = [draw for draw in draws if draw.shard == 0]
    assert [draw.slot for draw in first_shard] == list(range(len(first_shard)))
    assert len({draw.row.source for draw in first_shard[:60]}) == 3


def test_short_documents_fill_quota_when_long_documents_do_not_fit(spark):
    sizes = [5000] * 30 + [10] * 60
    rows = [
        (n, "x " * size, source) for source in "abc" for n, size in enumerate(sizes)
    ]
    mix = mix_sources(
        documents(spark, rows), dict.fromkeys("abc", 1), 1500, shard_count=2
    )
    sampled_counts = Counter(
        (row.source, len(row.text.split())) for row in mix.documents.collect()
    )
    assert sampled_counts == {(source, 10): 50 for source in "abc"}


def test_edge_case_rows_are_upsampled_intact_up_to_max_repeats(spark):
    rows = make_edge_case_rows() + [(30, "a row that is most of the table", "a")] * 300
    df = documents(spark, rows, clashing=True)
    mix = mix_sources(
        df, {"a": 1, "b": 1, None: 1, "é": 0}, total_words=10**9, max_repeats=2
    )
    eligible_rows = [
        row for row in rows if (row[1] or "").strip() and row[2] in ("a", "b", None)
    ]
    assert_rows(
        mix.documents,
        collect_tuples(documents(spark, eligible_rows * 2, clashing=True)),
    )
    assert mix.ledger.count() == len(rows)
    assert_rows(
        mix.ledger.filter("target IS NULL").select("source", "size"),
        [("é", 4), ("", 3)],
    )


def test_weights_rotate_by_code_point_with_null_last(spark):
    df = documents(
        spark, [(1, "x", source) for source in (None, "😀", "\uffff", "b", "B", "b")]
    )
    assert rotating_weights(df) == {"B": 5, "b": 2, "\uffff": 1, "😀": 5, None: 2}


def test_source_mix_matches_hand_computed_result(spark, tmp_path):
    rows = [
        (1, "one two", "a"),
        (2, None, "a"),
        *[(n, "x", "b") for n in range(10, 18)],
    ]
    rows += [(20, "y y y y y y y y", None)] * 4
    result_df = source_mix(
        spark, save_tables(tmp_path, {"documents": documents(spark, rows)})
    )
    # Source "a" is capped at 3 x 2 of the 42 words. The remaining 36 are split 2:1, so the
    # null source's target of 12 falls between one document (8 words) and two (16).
    expected = [(1, 2, 2, 6.0, 6, "a"), (2, 0, 2, 6.0, 0, "a")]
    expected += [(n, 1, 8, 24.0, 3, "b") for n in range(10, 18)]
    assert_rows(
        result_df,
        expected
        + [(20, 8, 32, 12.0, sampled_words, None) for sampled_words in (8, 0, 0, 0)],
    )


def test_empty_input(spark, tmp_path):
    data_dir = save_tables(tmp_path, {"documents": documents(spark, [])})
    assert source_mix(spark, data_dir).collect() == []


def test_source_mix(spark, sample_dir):
    result_rows = source_mix(spark, sample_dir).collect()
    sampled_words = Counter()
    for row in result_rows:
        assert row.taken in (0, row.size, 2 * row.size, 3 * row.size)
        sampled_words[row.source, row.target] += row.taken
    assert sum(target for _, target in sampled_words) == pytest.approx(
        sum(row.size for row in result_rows)
    )
    assert all(
        count == pytest.approx(target, rel=0.05)
        for (_, target), count in sampled_words.items()
    )
