"""Ranking and running totals that stay distributed under heavy key skew."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careroll.functions.columns import ColumnOrName


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based rank in ``rank_col``.

    Spark applies the rank filter in each map task before the shuffle, so even a hot key shuffles
    at most ``limit`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], *order_by: ColumnOrName
) -> DataFrame:
    """Keep the first row per key according to ``order_by``, so that reruns keep the same row."""
    return top_per_group(df, keys, order_by, 1, "_rank").drop("_rank")


def add_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    order_by: Sequence[ColumnOrName],
    measures: Mapping[str, Column],
    take_while: Column | None = None,
) -> DataFrame:
    """Add an inclusive running total ``<name>_so_far`` and group total ``<name>_overall`` per measure.

    Rows in a group are ordered by ``block``, then ``order_by``. A plain window would send the whole
    group to one task. Instead, each block is summed independently, and only the block totals are
    combined to compute offsets. Null keys are grouped like any other value.

    ``take_while`` is a predicate on the totals that must hold for a prefix of each group and for no
    later rows. Only that prefix is returned, and later blocks are pruned before sorting.
    """
    predicate = F.lit(True) if take_while is None else take_while
    blocked = df.withColumn("_block", F.struct(*keys, block.alias("_place")))
    group_window = Window.partitionBy(*[F.col("_block")[key] for key in keys])
    offset_window = group_window.orderBy("_block._place").rowsBetween(
        Window.unboundedPreceding, -1
    )
    block_window = Window.partitionBy("_block").orderBy(*order_by)
    block_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    offsets = (
        blocked.groupBy("_block")
        .agg(*[F.sum(measure).alias(name) for name, measure in measures.items()])
        .select(
            "_block",
            *[
                F.zeroifnull(F.sum(name).over(offset_window)).alias(f"{name}_so_far")
                for name in measures
            ],
            *[
                F.sum(name).over(group_window).alias(f"{name}_overall")
                for name in measures
            ],
        )
    )
    running_totals = {
        f"{name}_so_far": F.col(f"{name}_so_far") + F.sum(measure).over(block_window)
        for name, measure in measures.items()
    }
    with_totals = blocked.join(offsets.filter(predicate), "_block").withColumns(
        running_totals
    )
    return with_totals.filter(predicate).drop("_block")


def collect_frequent_values(
    df: DataFrame, column: ColumnOrName, limit: int, min_count: int = 1
) -> list:
    """Collect up to ``limit`` values, most frequent first, for a fixed-size lookup table."""
    counts = df.select(column).toDF("value").groupBy("value").count()
    top = (
        counts.filter(F.col("count") >= min_count)
        .orderBy(F.desc("count"), "value")
        .limit(limit)
    )
    return [row.value for row in top.collect()]


def mode_from_counts(value_col: str, count_col: str) -> Column:
    """Aggregate value counts to the most frequent non-null value. Ties go to the smallest value."""
    sort_key = F.struct(
        (-F.col(count_col)).alias("rarity"), F.col(value_col).alias("value")
    )
    return F.min(F.when(F.col(value_col).isNotNull(), sort_key))["value"]
