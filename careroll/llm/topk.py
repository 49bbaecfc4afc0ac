"""Exact top-k inner product search using the no-random-access algorithm (Fagin, Lotem, Naor).

Candidates and queries are partitioned into blocks of bounded size, and each task searches one
candidate block for one query block. Within a block, every dimension has a list of the candidates
sorted by component magnitude. The lists are only read sequentially. Entries already read give a
partial score, and unread entries are no larger than the next entry of their list, which gives lower
and upper bounds. A candidate is pruned once its upper bound falls below the k-th best lower bound,
and a query terminates when only k candidates remain. The per-block results are then merged.

Early termination depends on the data: it happens quickly when a few components dominate the score,
and near the end of the lists for vectors that are spread evenly over many dimensions.
"""

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from careroll.operators.ranking import top_per_group
from careroll.sources.scratch import materialize_and_count

CANDIDATES_PER_BLOCK = 16_384
QUERIES_PER_BLOCK = 1024
TASKS_PER_CORE = 16
TILES_PER_TASK = 256

# Number of queries that scan the lists together, so their bounds take just two matrix products.
QUERY_BATCH_SIZE = 64

# Fractions of each list after which the bounds are compared.
CHECKPOINTS = (1 / 8, 1 / 2, 7 / 8, 15 / 16, 31 / 32, 1)


class SortedLists:
    """Per-column lists of an integer matrix's rows, sorted by descending magnitude."""

    def __init__(self, vectors: np.ndarray):
        self.rows = np.argsort(-np.abs(vectors), axis=0, kind="stable")
        self.values = np.take_along_axis(vectors, self.rows, axis=0)

    def read(
        self, start: int, stop: int, known: np.ndarray, unread: np.ndarray
    ) -> np.ndarray:
        """Read the entries between two depths, updating ``known`` and ``unread`` in place.

        Returns an upper bound on the magnitude of each list's remaining entries.
        """
        np.put_along_axis(known, self.rows[start:stop], self.values[start:stop], axis=0)
        np.put_along_axis(unread, self.rows[start:stop], 0, axis=0)
        return np.abs(self.values[stop : stop + 1]).sum(axis=0)


def search_lists(
    lists: SortedLists, queries: np.ndarray, k: int, own: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each query's top ``k`` rows (unordered), their scores, and its termination depth.

    To break ties by lowest row index, bounds are scaled by the row count and the index subtracted.
    ``own`` holds, for each query, the start and stop of a row range to rank below all other rows.
    """
    row_count = len(lists.rows)
    k = min(k, row_count)
    known = np.zeros_like(lists.values)
    unread = np.ones_like(lists.values)
    top_rows = np.zeros((len(queries), k), int)
    depths = np.zeros(len(queries), int)
    penalty = 2 * row_count * (np.abs(queries) @ np.abs(lists.values[0]) + 1).max()
    # Track each batch of active queries with the rows that could still qualify for any of them.
    batches = np.split(
        np.arange(len(queries)), range(0, len(queries), QUERY_BATCH_SIZE)[1:]
    )
    active_batches = [(batch, np.arange(row_count)) for batch in batches]
    for start, depth in pairwise(
        [0, *(math.ceil(frac * row_count) for frac in CHECKPOINTS)]
    ):
        frontier = lists.read(start, depth, known, unread)
        current_batches = active_batches
        active_batches = []
        for batch, rows in current_batches:
            weights = queries[batch] * row_count
            partial = weights @ known[rows].T - rows
            if own is not None:
                partial[(rows >= own[batch, :1]) & (rows < own[batch, 1:])] -= penalty
            margin = (np.abs(weights) * frontier) @ unread[rows].T
            may_qualify = (
                partial + margin >= np.partition(partial - margin, -k, axis=1)[:, [-k]]
            )
            is_done = np.count_nonzero(may_qualify, axis=1) == k
            top_rows[batch[is_done]] = rows[
                np.nonzero(may_qualify[is_done])[1]
            ].reshape(-1, k)
            depths[batch[is_done]] = depth
            if not is_done.all():
                active_batches.append(
                    (batch[~is_done], rows[may_qualify[~is_done].any(axis=0)])
                )
        # Once all queries have terminated, keep reading only until the top-k scores are exact.
        if not active_batches and not (unread[np.unique(top_rows)] @ frontier).any():
            break
    return top_rows, (known[top_rows] * queries[:, None, :]).sum(axis=2), depths


def _to_padded_matrices(*tables: pa.Table) -> list[np.ndarray]:
    """Zero-pad the vectors to equal length, using the fastest dtype that keeps all bounds exact."""
    lengths = [pc.list_value_length(table["vector"]).to_numpy() for table in tables]
    width = max(int(row_lengths.max()) for row_lengths in lengths)
    matrices, max_magnitude = [], 8 * max(map(len, tables)) * width
    for table, length in zip(tables, lengths):
        matrix = np.zeros((len(table), width), np.int64)
        matrix[np.arange(width) < length[:, None]] = pc.list_flatten(
            table["vector"]
        ).to_numpy()
        max_magnitude *= max(int(matrix.max(initial=1)), -int(matrix.min(initial=0)))
        matrices.append(matrix)
    return [
        matrix.astype(float if max_magnitude < 2**53 else object) for matrix in matrices
    ]


def _search_block(
    queries: pa.Table, candidates: pa.Table, k: int, exclude_self: bool
) -> pa.Table:
    query_rows, hit_rows, scores = (np.zeros(0, np.int64) for _ in range(3))
    if len(queries) and len(candidates):
        candidates = candidates.sort_by("id")
        weights, vectors = _to_padded_matrices(queries, candidates)
        bounds = [
            np.searchsorted(candidates["id"], queries["id"], side)
            for side in ("left", "right")
        ]
        self_ranges = np.column_stack(bounds) if exclude_self else None
        top_rows, exact_scores, _ = search_lists(
            SortedLists(vectors), weights, k, self_ranges
        )
        query_rows = np.arange(len(queries)).repeat(top_rows.shape[1])
        hit_rows = top_rows.ravel()
        scores = np.clip(exact_scores.ravel(), -(2**63), 2**63 - 1).astype(np.int64)
    hits = (
        queries.select(["id", "variant"])
        .take(query_rows)
        .rename_columns(["query_id", "variant"])
    )
    hits = hits.append_column("vec_id", candidates["id"].take(hit_rows))
    hits = hits.append_column("score", pa.array(scores))
    return (
        hits.filter(pc.not_equal(hits["query_id"], hits["vec_id"]))
        if exclude_self
        else hits
    )


def quantize(vector: Column, scale: float) -> Column:
    """Quantize each component to ``floor(scale * x)``; null or non-finite values become null."""

    def quantize_component(component: Column) -> Column:
        value = component.cast("double")
        return F.when(F.abs(value) < math.inf, F.floor(value * scale))

    return F.transform(vector, quantize_component)


def _assign_blocks(vectors: DataFrame, rows_per_block: int) -> tuple[DataFrame, int]:
    is_valid = F.col("id").isNotNull() & F.forall(
        "vector", lambda value: value.isNotNull()
    )
    valid_df, row_count = materialize_and_count(
        vectors.select(
            F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
        )
        .toDF("id", "vector")
        .filter(is_valid)
        .distinct()
        .withColumn("variant", F.xxhash64("id", "vector"))
    )
    block_count = max(math.ceil(row_count / rows_per_block), 1)
    return (
        valid_df.withColumn("block", F.pmod("variant", F.lit(block_count))),
        block_count,
    )


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_self: bool = True,
    queries_per_block: int = QUERIES_PER_BLOCK,
    candidates_per_block: int = CANDIDATES_PER_BLOCK,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` matches.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. Ties are
    broken by smallest id, and ``exclude_self`` excludes candidates with the query's id.

    Rows with a null id, vector or component are dropped, and identical rows are deduplicated.
    Different vectors with the same id are separate queries and candidates. Short vectors are
    zero-padded. Scores are clamped to the signed 64-bit range. If either input is empty, so is the
    result.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    query_df, query_blocks = _assign_blocks(queries, queries_per_block)
    candidate_df, candidate_blocks = _assign_blocks(candidates, candidates_per_block)
    tile_count = query_blocks * candidate_blocks
    block = F.col("block")
    # Tiles are small but compute-heavy, so use more tasks than their data size would suggest.
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    task_count = max(
        min(8 * tile_count, TASKS_PER_CORE * parallelism), tile_count // TILES_PER_TASK
    )

    def group_by_tile(
        vectors: DataFrame, first_tile: Column, count: int, step: int
    ) -> GroupedData:
        tile_ids = F.sequence(first_tile, first_tile + (count - 1) * step, F.lit(step))
        tiled_df = vectors.withColumn("tile", F.explode(tile_ids)).repartition(
            task_count, "tile"
        )
        return tiled_df.groupBy("tile")

    hits = (
        group_by_tile(query_df, block * candidate_blocks, candidate_blocks, 1)
        .cogroup(group_by_tile(candidate_df, block, query_blocks, candidate_blocks))
        .applyInArrow(
            lambda left, right: _search_block(left, right, k, exclude_self),
            "query_id long, variant long, vec_id long, score long",
        )
    )
    top_hits = top_per_group(
        hits, ["query_id", "variant"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return top_hits.select("query_id", "rank", "vec_id", "score")
