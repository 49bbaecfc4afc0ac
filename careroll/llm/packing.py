"""Hierarchical packing of documents into training sequences of several context lengths.

Documents are hash-partitioned into bounded pools, which is the only shuffle of text. In each pool:

1. Split each document into full windows of the longest context plus a remainder, and route each
   piece to the smallest tier that fits it.
2. From the largest tier down, start sequences with pieces in descending length order. Fill the gaps
   with best-fit pieces from the same tier, then smaller tiers, and finally by splitting a piece.
3. Sort each tier's sequences by attention cost and batch them into steps of equal token count, to
   balance the load across devices within a training step.

Leftover sequences that cannot fill a step in their own pool are batched across pools.
"""

import math
from bisect import bisect_right, insort
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from careroll.functions.numbers import integer_divide
from careroll.llm.rows import key_and_measure_rows
from careroll.llm.tokenizer import Encoder
from careroll.operators.ranking import add_running_totals
from careroll.sources.scratch import materialize, materialize_and_count

TIERS = (128, 256, 512, 1024)
STEP_TOKENS = 2**16
MAX_PADDING = 4

POOL_BYTES = 8 * 2**20
ROW_OVERHEAD_BYTES = 64

# Once there are enough tasks per core, each task packs several pools sequentially.
TASKS_PER_CORE = 8
POOLS_PER_TASK = 32

# The low bits of row, sequence and step ids hold the index within the pool.
POOL_SHIFT = 32

# Number of equal-width cost buckets used to batch sequences from different pools.
COST_CLASSES = 32

PIECE_SCHEMA = """doc_id long, row_id long, doc_tokens long, start long, length long, ids binary,
    sequence_id long, offset long, tier int, step_id long"""


class Piece(NamedTuple):
    """A span of ``length`` tokens from offset ``start`` of the document at pool index ``row``."""

    length: int
    row: int
    start: int


class PackedSequence(NamedTuple):
    """The pieces of one training sequence and its context length."""

    tier: int
    pieces: list[Piece]

    @property
    def cost(self) -> int:
        """The sum of squared piece lengths, since attention does not cross piece boundaries."""
        return sum(piece.length**2 for piece in self.pieces)


class TierQueues:
    """Per-tier queues of pending pieces, sorted by length."""

    def __init__(self, tiers: Iterable[int]):
        self.waiting: dict[int, list[Piece]] = {tier: [] for tier in sorted(tiers)}

    def route(self, piece: Piece) -> None:
        """Enqueue a piece in the smallest tier that fits it."""
        insort(
            next(queue for tier, queue in self.waiting.items() if piece.length <= tier),
            piece,
        )

    def best_fit(self, gap: int) -> Piece | None:
        """Pop the longest piece that fits in ``gap`` without splitting."""
        for queue in reversed(self.waiting.values()):
            if fit_count := bisect_right(queue, (gap, math.inf)):
                return queue.pop(fit_count - 1)
        return None

    def cut_to_fit(self, gap: int) -> Piece | None:
        """Split the shortest piece, returning its head and requeuing its tail. Assumes none fits."""
        for queue in self.waiting.values():
            if queue:
                length, row, start = queue.pop(0)
                self.route(Piece(length - gap, row, start + gap))
                return Piece(gap, row, start)
        return None


def pack_lengths(
    lengths: Iterable[int], tiers: Sequence[int], max_padding: int
) -> Iterator[PackedSequence]:
    """Pack documents of the given lengths into sequences, covering every token exactly once."""
    queues, max_tier = TierQueues(tiers), max(tiers)
    for row, length in enumerate(lengths):
        for start in range(0, length, max_tier):
            queues.route(Piece(min(max_tier, length - start), row, start))
    for tier, queue in reversed(queues.waiting.items()):
        allowed_gap = max_padding if tier == max_tier else 0
        while queue:
            pieces, gap = [], tier
            while piece := queues.best_fit(gap) or (
                gap > allowed_gap and queues.cut_to_fit(gap)
            ):
                pieces.append(piece)
                gap -= piece.length
            yield PackedSequence(
                tier - gap if tier - gap in tiers else max_tier, pieces
            )


def balance_steps(
    sequences: Iterable[PackedSequence], step_tokens: int
) -> Iterator[list[PackedSequence]]:
    """Batch sequences of the same tier and similar cost into steps of ``step_tokens`` tokens."""
    sorted_sequences = sorted(sequences, key=lambda seq: (seq.tier, seq.cost))
    for tier, group in groupby(sorted_sequences, key=lambda seq: seq.tier):
        group, batch_size = list(group), max(step_tokens // tier, 1)
        yield from (
            group[start : start + batch_size]
            for start in range(0, len(group), batch_size)
        )


def _assign_step_ids(
    sequences: Iterable[PackedSequence], step_tokens: int, base_id: int
) -> Iterator[tuple[int | None, PackedSequence]]:
    """Yield ``(step_id, sequence)`` pairs, with a ``None`` id if the step is incomplete."""
    for step_id, step in enumerate(balance_steps(sequences, step_tokens), base_id):
        is_full = len(step) >= step_tokens // step[0].tier
        yield from ((step_id if is_full else None, sequence) for sequence in step)


def _iter_piece_rows(
    base_id: int,
    doc_ids: list,
    encoded: list[np.ndarray],
    step_assignments: Iterable[tuple],
) -> Iterator[tuple]:
    for sequence_id, (step_id, (tier, pieces)) in enumerate(step_assignments, base_id):
        offset = 0
        for length, row, start in pieces:
            doc_fields = (doc_ids[row], base_id + row, len(encoded[row]))
            ids = (
                encoded[row][start : start + length].astype("<u4", copy=False).tobytes()
            )
            yield *doc_fields, start, length, ids, sequence_id, offset, tier, step_id
            offset += length


def _assign_leftover_steps(
    leftovers: DataFrame, step_tokens: int, pool_count: int
) -> DataFrame:
    """Assign leftover pieces from all pools to steps, using ids above the per-pool ranges."""
    tier = F.col("tier").cast("long")
    cost = F.sum(F.col("length") * F.col("length"))
    sequences, count = materialize_and_count(
        leftovers.groupBy("sequence_id", "tier").agg(cost.alias("cost"))
    )
    # Most single-piece sequences have the same cost, so salt the cost buckets to avoid skew.
    salt = F.pmod(
        F.xxhash64("sequence_id"), F.lit(math.isqrt(count // COST_CLASSES) + 1)
    )
    bucket = F.struct(integer_divide(F.col("cost") * COST_CLASSES, tier * tier), salt)
    numbered = add_running_totals(
        sequences, ["tier"], bucket, ["sequence_id"], {"sequences": F.lit(1)}
    )
    batch_size = F.greatest(integer_divide(F.lit(step_tokens), tier), F.lit(1))
    step = integer_divide(F.col("sequences_so_far") - 1, batch_size)
    step_id = (F.shiftleft(pool_count + tier, POOL_SHIFT) + step).alias("step_id")
    return leftovers.drop("step_id").join(
        numbered.select("sequence_id", step_id), "sequence_id"
    )


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    eos_token_id: int = 0,
    tiers: Sequence[int] = TIERS,
    max_padding: int = MAX_PADDING,
    step_tokens: int = STEP_TOKENS,
    pool_bytes: int = POOL_BYTES,
    seed: int = 0,
) -> DataFrame:
    """Tokenize documents, append ``eos_token_id`` and pack them, returning one row per piece.

    A piece holds ``length`` of the document's ``doc_tokens`` tokens from ``start``, stored in
    ``ids`` as little-endian uint32. It is placed at ``offset`` in ``sequence_id``, which has context
    length ``tier`` and belongs to ``step_id``. Sequences in the smaller tiers need no padding. Those
    in the largest need at most ``max_padding`` tokens, except for one per pool. Each step contains
    as many same-tier sequences as fit in ``step_tokens``, except the last step of each tier.

    Null or empty text yields only the EOS token, and long text spans multiple sequences. Every input
    row is packed, and ``row_id`` distinguishes rows with null or duplicate ids. Other columns are
    ignored, and empty input yields no pieces. Output is deterministic across reruns and task retries.
    """
    if not tiers or not 0 <= max_padding < min(tiers):
        raise ValueError(
            "There must be a tier, and the padding must be less than every tier"
        )
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    size = F.zeroifnull(F.octet_length("text")).cast("long") + ROW_OVERHEAD_BYTES
    keyed, doc_sizes = key_and_measure_rows(texts, size=size)
    pool_count = math.ceil((doc_sizes.agg(F.sum("size")).first()[0] or 1) / pool_bytes)
    target_tasks = (
        TASKS_PER_CORE * documents.sparkSession.sparkContext.defaultParallelism
    )
    task_count = max(
        math.ceil(pool_count / POOLS_PER_TASK), min(pool_count, target_tasks)
    )
    encode = Encoder(documents.sparkSession, tokenizer_path)
    schema = to_arrow_schema(StructType.fromDDL(PIECE_SCHEMA))

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by("key")
        encoded = [
            np.append(encode(text.as_py()), np.uint32(eos_token_id))
            for text in pool["text"]
        ]
        base_id = pool["pool"][0].as_py() << POOL_SHIFT
        sequences = pack_lengths(map(len, encoded), tiers, max_padding)
        step_assignments = _assign_step_ids(sequences, step_tokens, base_id)
        rows = _iter_piece_rows(
            base_id, pool["doc_id"].to_pylist(), encoded, step_assignments
        )
        return pa.table(list(map(list, zip(*rows))), schema=schema)

    pool = F.pmod(F.xxhash64(F.lit(seed), "key"), F.lit(pool_count)).cast("int")
    pieces = materialize(
        keyed.select(
            (pool % task_count).alias("task"), pool.alias("pool"), "key", "row.*"
        )
        .repartitionById(task_count, "task")
        .groupBy("task", "pool")
        .applyInArrow(pack_pool, PIECE_SCHEMA)
    )
    leftovers = _assign_leftover_steps(
        pieces.where("step_id IS NULL"), step_tokens, pool_count
    )
    return pieces.where("step_id IS NOT NULL").unionByName(leftovers)
