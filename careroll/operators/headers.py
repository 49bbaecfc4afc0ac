"""Normalize raw CSV headers into warehouse column names."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careroll.errors import HeaderCollisionError
from careroll.functions.text import WHITE_SPACE, name_key

# Replace each space and hyphen in a header with an underscore, and remove parentheses.
SEPARATORS = " -"
UNDERSCORES = "__"
DELETED = "()"


def normalize_header(header: str) -> str:
    """Normalize one header into a column name. Consecutive separators are not collapsed."""
    replacements = str.maketrans(SEPARATORS, UNDERSCORES, DELETED)
    return header.strip(WHITE_SPACE).lower().translate(replacements)


def normalize_header_column(header: Column) -> Column:
    """Apply the ``normalize_header`` rules to a column of header values."""
    return F.translate(name_key(header), SEPARATORS + DELETED, UNDERSCORES)


def normalize_headers(headers: Sequence[str]) -> list[str]:
    """Normalize a header row. Raises ``HeaderCollisionError`` if two headers get the same name."""
    headers_by_name = defaultdict(list)
    for header in headers:
        headers_by_name[normalize_header(header)].append(header)
    collisions = [
        f"{raw} all become {name!r}"
        for name, raw in headers_by_name.items()
        if len(raw) > 1
    ]
    if collisions:
        raise HeaderCollisionError("Headers clash: " + "; ".join(collisions))
    return list(headers_by_name)


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Return the DataFrame with normalized column names."""
    return df.toDF(*normalize_headers(df.columns))
