"""Per-document token counts for flat token files that have separators but no index.

Files of any size are split into blocks, and each block is scanned for the end-of-document id with
one vectorised comparison. A document may span many blocks, so a prefix scan over the block
summaries gives each block the number of preceding documents and the end offset of the last one.
The tasks that read the files emit only separator offsets.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from careroll.llm.files import list_files, open_file
from careroll.sources.scratch import materialize, materialize_and_count

BLOCK_TOKENS = 2**22
BLOCKS_PER_TASK = 32

_SCAN_SCHEMA = "file string, first long, ends array<long>, open_end boolean"


def _scan_block(
    file: str,
    file_size: int,
    offset: int,
    dtype: np.dtype,
    block_tokens: int,
    eod_id: int,
) -> dict[str, list]:
    """Find the document end offsets in a block. An unterminated document ends at end of file."""
    with open_file(file) as stream:
        content = stream.read_at(block_tokens * dtype.itemsize, offset * dtype.itemsize)
    tokens = np.frombuffer(content, dtype, len(content) // dtype.itemsize)
    ends = np.flatnonzero(tokens == eod_id) + offset + 1
    is_last_block = (offset + block_tokens) * dtype.itemsize >= file_size
    is_unterminated = bool(
        is_last_block and ends.max(initial=0) * dtype.itemsize != file_size
    )
    if is_unterminated:
        ends = np.append(ends, offset + len(tokens))
    return {
        "file": [file],
        "first": [offset],
        "ends": [ends],
        "open_end": [is_unterminated],
    }


def count_tokens(
    spark: SparkSession,
    path: str,
    eod_id: int,
    token_type: str = "<u2",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Count the tokens per document in the files at ``path``, read as NumPy dtype ``token_type``.

    Returns one row per document with its ``file``, zero-based ``ordinal`` in that file, ``start``
    offset in tokens, ``n_tokens`` excluding the separator, and whether it is ``terminated`` by one.

    Adjacent separators produce an empty document, and duplicate documents are counted separately.
    Data after a file's last separator forms one unterminated document, counting only complete ids.
    Documents never span files. Empty files and directories produce no rows.
    """
    dtype = np.dtype(token_type)
    offset = F.col("first")
    if not 0 <= eod_id <= np.iinfo(dtype).max:
        raise ValueError(f"The id {eod_id} cannot occur in a file of {dtype}")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                yield pa.record_batch(
                    _scan_block(*block.values(), dtype, block_tokens, eod_id)
                )

    last_offset = F.floor((F.col("length") - 1) / dtype.itemsize)
    offsets = F.explode(F.sequence(F.lit(0), last_offset, F.lit(block_tokens)))
    blocks, block_count = materialize_and_count(
        list_files(spark, path).withColumn("first", offsets)
    )
    task_count = max(
        block_count // BLOCKS_PER_TASK, spark.sparkContext.defaultParallelism
    )
    scanned_df = materialize(
        blocks.repartition(task_count, "file", offset).mapInArrow(scan, _SCAN_SCHEMA)
    )

    # Window partitions stay small: a 1 TB file has only about 100,000 block summaries.
    preceding = (
        Window.partitionBy("file")
        .orderBy(offset)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    summaries = scanned_df.select("file", offset, F.size("ends"), F.array_max("ends"))
    prefix_stats = summaries.toDF("file", "first", "documents", "last_end").select(
        "file",
        offset,
        F.zeroifnull(F.sum("documents").over(preceding)).alias("documents_before"),
        F.zeroifnull(F.max("last_end").over(preceding)).alias("end_before"),
    )
    starts = F.slice(F.array_prepend("ends", F.col("end_before")), 1, F.size("ends"))
    spans = F.arrays_zip(starts.alias("start"), F.col("ends").alias("end"))
    terminated = ~F.col("open_end") | (F.col("index") < F.col("documents") - 1)
    return (
        scanned_df.join(prefix_stats, ["file", "first"])
        .withColumn("documents", F.size("ends"))
        .select("*", F.posexplode(spans).alias("index", "span"))
        .select(
            "file",
            (F.col("documents_before") + F.col("index")).alias("ordinal"),
            F.col("span.start").alias("start"),
            (F.col("span.end") - F.col("span.start") - terminated.cast("long")).alias(
                "n_tokens"
            ),
            terminated.alias("terminated"),
        )
    )
