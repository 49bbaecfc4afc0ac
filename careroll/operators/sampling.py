"""Deterministic stratified sampling with exact sample sizes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careroll.operators.ranking import add_running_totals
from careroll.sources.scratch import materialize_and_count

# Approximate maximum rows per block. Strata are split into blocks by the high bits of the key hash.
BLOCK_ROWS = 50_000


def stratified_sample(
    rows: DataFrame, stratum: str, key: str, one_in_n: int, seed: int
) -> DataFrame:
    """Sample ``ceil(size / one_in_n)`` rows per stratum, adding ``stratum_size`` and ``weight``.

    Selects the rows with the lowest hash of the seed and unique key, so the sample is independent
    of row order and partitioning, and stable across task retries. Only hash blocks that overlap
    the sample are sorted.
    """
    rows, row_count = materialize_and_count(rows)
    block_bits = max(row_count // BLOCK_ROWS, one_in_n).bit_length()
    key_hash = F.xxhash64(F.lit(seed), key)
    size = F.col("rows_overall")
    block = F.shiftright(key_hash, 64 - block_bits)
    sample_size = F.ceil(size / one_in_n)
    in_sample = F.col("rows_so_far") <= sample_size
    sampled = add_running_totals(
        rows, [stratum], block, [key_hash, key], {"rows": F.lit(1)}, in_sample
    )
    return sampled.select(
        *rows.columns, size.alias("stratum_size"), (size / sample_size).alias("weight")
    )
