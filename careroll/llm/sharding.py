"""Seeded two-pass global shuffle of a table into shards, without Python workers.

The first pass partitions rows by a seeded hash into buckets that fit in memory. The second loads
each bucket, applies a Fisher-Yates shuffle and writes it. Concatenating the buckets gives a uniform
random permutation of all rows, which is split into equal-sized contiguous shards. Row statistics
collected up front determine the number of buckets and each bucket's start offset.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careroll.functions.columns import let, quoted_col
from careroll.functions.numbers import integer_divide
from careroll.llm.rows import key_and_measure_rows
from careroll.operators.ranking import add_running_totals

BUCKET_BYTES = 32 * 2**20

# Per-row memory overhead in a loaded bucket, excluding the row's values.
ROW_OVERHEAD_BYTES = 256


def swap_index(step: Column, *seeds: Column) -> Column:
    """Return the index in ``[0, step]`` that Fisher-Yates swaps with the item at ``step``."""
    return F.pmod(F.xxhash64(*seeds, step), step + 1).cast("int")


def fisher_yates(count: Column, *seeds: Column) -> Column:
    """Return the final position of each of ``count`` items after a forward Fisher-Yates shuffle.

    Spark arrays are immutable and copying on every swap would be quadratic, so the swaps are
    traced instead. Move ``2 * step`` sends the step's item to its swap index, and move
    ``2 * step + 1`` sends the displaced item to ``step``. An item stays in place until the next
    move into its position, which determines its own next move. Pointer doubling finds its last one.
    """

    def get_target(move: Column) -> Column:
        step = F.shiftright(move, 1)
        return F.when(move % 2 == 1, step).otherwise(swap_index(step, *seeds))

    def find_next_moves(sorted_moves: Column) -> Column:
        def link_move(current: Column, index: Column) -> Column:
            move = current["move"]
            following = F.get(sorted_moves, index + 1)
            next_move = F.when(
                following["place"] == current["place"], following["move"].bitwiseOR(1)
            )
            return F.struct(
                move.alias("move"), F.coalesce(next_move, move).alias("next")
            )

        return F.sort_array(F.transform(sorted_moves, link_move))["next"]

    moves = F.transform(
        F.sequence(F.lit(0), 2 * count - 1),
        lambda move: F.struct(get_target(move).alias("place"), move.alias("move")),
    )
    return F.aggregate(
        F.sequence(F.lit(0), F.ceil(F.log2(count))),
        let(F.sort_array(moves), find_next_moves),
        lambda acc, _: F.transform(acc, lambda move: acc[move]),
        lambda acc: F.transform(
            F.sequence(F.lit(0), count - 1), lambda i: get_target(acc[2 * i])
        ),
    )


def shuffle_into_shards(
    df: DataFrame, shard_count: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Shuffle the rows, assigning each a zero-based ``shard`` and ``slot`` within that shard.

    Shard sizes differ by at most one row. The order depends only on the row values and the
    arguments, not on the partitioning or the cluster. Any schema is supported, including nulls;
    input columns named ``shard`` or ``slot`` are replaced. Duplicate rows are placed
    independently. An oversized row only makes its bucket larger, and empty input produces empty
    output.
    """
    if shard_count < 1:
        raise ValueError(f"There must be at least one shard, not {shard_count}")
    col_sizes = [
        F.zeroifnull(F.octet_length(quoted_col(name).cast("string")))
        for name in df.columns
    ]
    keyed_df, stats = key_and_measure_rows(
        df, size=sum(col_sizes, F.lit(ROW_OVERHEAD_BYTES).cast("long"))
    )
    total_rows, total_bytes = stats.agg(
        F.count("*"), F.zeroifnull(F.sum("size"))
    ).first()
    bucket_count = max(math.ceil(total_bytes / bucket_bytes), shard_count)

    bucket, count = F.col("bucket"), F.col("count")
    bucket_expr = F.pmod(F.xxhash64(F.lit(seed), "key"), F.lit(bucket_count)).cast(
        "int"
    )
    bucket_sizes = stats.groupBy(bucket_expr.alias("bucket")).count()
    bucket_group = integer_divide(bucket, math.isqrt(bucket_count))
    offsets = add_running_totals(
        bucket_sizes, [], bucket_group, ["bucket"], {"rows": count}
    ).select("bucket", (F.col("rows_so_far") - count).alias("start"))

    def compare_keys(left: Column, right: Column) -> Column:
        return (left["key"] > right["key"]).cast("int") - (
            left["key"] < right["key"]
        ).cast("int")

    permutation = fisher_yates(F.size("loaded"), F.lit(seed), bucket).alias("place")
    position = F.col("start") + F.col("place")
    shard = F.col("shard").cast("long")
    shard_start = integer_divide(shard * total_rows + shard_count - 1, shard_count)
    shuffled_df = (
        keyed_df.withColumn("bucket", bucket_expr)
        .repartitionById(bucket_count, "bucket")
        .groupBy("bucket")
        .agg(
            F.array_sort(F.collect_list(F.struct("key", "row")), compare_keys).alias(
                "loaded"
            )
        )
        .join(
            offsets.repartitionById(bucket_count, "bucket").hint("shuffle_hash"),
            "bucket",
        )
        .select("start", F.inline(F.arrays_zip("loaded", permutation)))
        .withColumn(
            "shard",
            integer_divide(position * shard_count, max(total_rows, 1)).cast("int"),
        )
        .withColumn("slot", position - shard_start)
    )
    value_names = [name for name in df.columns if name.lower() not in ("shard", "slot")]
    value_cols = [F.col("loaded.row")[name].alias(name) for name in value_names]
    return shuffled_df.select(*value_cols, "slot", "shard")


def write_shards(
    df: DataFrame,
    output_dir: str,
    shard_count: int,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write the ``shuffle_into_shards`` result to a new directory and return the written rows.

    Each shard is a partition directory of Parquet files, each holding consecutive slots in order.
    """
    shuffled_df = shuffle_into_shards(df, shard_count, seed, bucket_bytes)
    shuffled_df.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(output_dir)
    return df.sparkSession.read.schema(shuffled_df.schema).parquet(output_dir)
