"""Row indexing in scan or sort order, without a window function."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Number of low bits that monotonically_increasing_id uses for the row index within a partition.
ROW_BITS = 33


def row_index_in_partition() -> Column:
    """Return the row's zero-based index within its partition.

    Use directly after a file scan or a sort without ties so it is deterministic on task retries.
    """
    return F.monotonically_increasing_id().bitwiseAND((1 << ROW_BITS) - 1)
