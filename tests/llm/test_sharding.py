import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from careroll.llm.queries import document_shards
from careroll.llm.rows import add_row_keys
from careroll.llm.sharding import (
    fisher_yates,
    shuffle_into_shards,
    swap_index,
    write_shards,
)
from careroll.sources.tables import read_table
from tests.llm.support import assert_no_python_operators, documents, make_edge_case_rows
from tests.support import assert_rows, collect_tuples


def assert_shards_balanced_and_contiguous(rows, shard_count):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    sizes = [len(slots_by_shard[shard]) for shard in range(shard_count)]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_fisher_yates_matches_sequential_swaps(spark):
    count = (F.col("id") % 70 + 1).cast("int")
    seed = F.col("id")
    swap_targets = F.transform(
        F.sequence(F.lit(0), count - 1), lambda step: swap_index(step, seed)
    )
    for positions, swaps in (
        spark.range(700).select(fisher_yates(count, seed), swap_targets).collect()
    ):
        items = list(range(len(swaps)))
        for step, swap_target in enumerate(swaps):
            items[step], items[swap_target] = items[swap_target], items[step]
        assert [positions[item] for item in items] == list(range(len(items)))


def test_fisher_yates_permutations_are_uniformly_distributed(spark):
    permutation_counts = (
        spark.range(24_000)
        .groupBy(fisher_yates(F.lit(4), F.col("id")))
        .count()
        .collect()
    )
    assert len(permutation_counts) == 24 and all(
        880 < row["count"] < 1120 for row in permutation_counts
    )


def test_shuffle_order_depends_on_seed_not_partitioning(spark):
    df = spark.range(1003)
    shuffled_df = shuffle_into_shards(df, 7, seed=1, bucket_bytes=20_000)
    assert_no_python_operators(shuffled_df)
    result_rows = shuffled_df.collect()
    assert_shards_balanced_and_contiguous(result_rows, 7)
    assert_rows(
        shuffle_into_shards(df.repartition(5), 7, 1, 20_000),
        list(map(tuple, result_rows)),
    )
    assert (
        len(set(result_rows) & set(shuffle_into_shards(df, 7, 2, 20_000).collect()))
        < 10
    )
    assert 400 < sum(row.id for row in result_rows if row.shard == 0) / 144 < 600


def test_edge_case_rows_preserve_all_columns(spark):
    df = documents(spark, make_edge_case_rows(), clashing=True)
    shuffled_df = shuffle_into_shards(df.withColumn("Shard", F.lit("old")), 15)
    assert shuffled_df.columns == [*df.columns, "slot", "shard"]
    assert_shards_balanced_and_contiguous(shuffled_df.collect(), 15)
    assert_rows(shuffled_df.drop("shard", "slot"), collect_tuples(df))


def test_sharding_handles_wide_table(spark):
    columns = [f"string(greatest(id, 150)) AS c{index}" for index in range(60)]
    df = spark.range(200).selectExpr(*columns)
    assert_rows(shuffle_into_shards(df, 3).drop("shard", "slot"), collect_tuples(df))


def test_heavily_duplicated_row_is_distributed_across_shards(spark):
    df = documents(spark, [(n, "text") if n % 3 else (None, None) for n in range(3000)])
    assert add_row_keys(df).groupBy("key").count().agg(F.max("count")).first()[0] == 1
    result_rows = shuffle_into_shards(df, 5).collect()
    assert_shards_balanced_and_contiguous(result_rows, 5)
    duplicates_by_shard = Counter(
        row.shard for row in result_rows if row.doc_id is None
    )
    assert (
        duplicates_by_shard.total() == 1000 and max(duplicates_by_shard.values()) < 260
    )


def test_duplicate_rows_are_assigned_to_shards_independently(spark):
    result_rows = shuffle_into_shards(
        spark.range(2000).selectExpr("id % 1000 AS id"), 10
    ).collect()
    colocated_pair_count = len(result_rows) - len(
        {(row.id, row.shard) for row in result_rows}
    )
    assert 60 < colocated_pair_count < 140


def test_shard_files_have_contiguous_slots_and_are_never_overwritten(spark, tmp_path):
    output_dir = tmp_path / "shards"
    assert write_shards(spark.range(500), str(output_dir), 3).count() == 500
    for path in output_dir.glob("shard=*/*.parquet"):
        slots = pq.ParquetFile(path).read()["slot"].to_pylist()
        assert slots == list(range(slots[0], slots[0] + len(slots)))
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(spark.range(5), str(output_dir), 3)


def test_empty_input(spark, tmp_path):
    assert write_shards(documents(spark, []), f"{tmp_path}/shards", 3).count() == 0


def test_document_shards(spark, sample_dir):
    result_rows = document_shards(spark, sample_dir).collect()
    assert_shards_balanced_and_contiguous(result_rows, 40)
    texts_df = read_table(spark, sample_dir, "documents").select(
        "doc_id", F.encode("text", "utf-8")
    )
    expected = {
        (doc_id, len(text) + 16, zlib.crc32(text))
        for doc_id, text in texts_df.collect()
    }
    assert {row[:3] for row in result_rows} == expected
