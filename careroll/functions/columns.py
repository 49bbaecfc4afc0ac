"""Helpers for referencing columns and building literals."""

from collections.abc import Callable, Iterable, Mapping
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def quote_name(name: str) -> str:
    """Backtick-quote an identifier so that dots, commas and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, escaping any special characters."""
    return F.col(quote_name(name))


def hashable_columns(df: DataFrame) -> list[Column]:
    """Return all columns, casting any with maps or variants to string so Spark can hash them."""
    return [
        (
            quoted_col(name).cast("string")
            if "map<" in dtype or "variant" in dtype
            else quoted_col(name)
        )
        for name, dtype in df.dtypes
    ]


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names whose condition is true, in mapping order."""
    return F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in conditions.items()]
    )


def evaluate_once(expression: Column) -> Column:
    """Wrap an expensive projected expression so that downstream filters do not re-evaluate it.

    Predicate pushdown inlines a projected expression into each filter, but Spark cannot push a
    filter below the generator that produces the filtered column.
    """
    return F.explode(F.array(expression))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if used inside an array lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def array_literal(values: Iterable[object], element_type: str) -> Column:
    """Build an array literal from one delimited string to avoid ``lit``'s JVM call per element."""
    lines = [str(value) for value in values]
    if not lines or any("\n" in line for line in lines):
        return F.lit(lines).cast(f"array<{element_type}>")
    return F.split(F.lit("\n".join(lines)), "\n").cast(f"array<{element_type}>")


def format_iso_timestamp(timestamp: datetime) -> str:
    """Format as ISO 8601 in UTC, with microseconds and no offset. Naive input is treated as UTC."""
    if timestamp.tzinfo is not None:
        timestamp = timestamp.astimezone(timezone.utc).replace(tzinfo=None)
    return timestamp.isoformat(timespec="microseconds")


def utc_timestamp(timestamp: datetime) -> Column:
    """Return a UTC ``timestamp_ntz`` literal, which is unaffected by the session time zone."""
    return F.lit(format_iso_timestamp(timestamp)).cast("timestamp_ntz")
