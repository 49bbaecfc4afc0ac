"""Schema inference for CSV snapshots, using every value of every file in a single scan."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careroll.functions.columns import quoted_col
from careroll.functions.csv_fields import MISSING_TOKENS, EMPTY_TOKENS, null_if_missing
from careroll.functions.numbers import DECIMAL_NUMBER
from careroll.functions.text import matches_fully
from careroll.sources.snapshots import Snapshot, SnapshotStore


def _pattern_predicate(pattern: str) -> Callable[[Column], Column]:
    return lambda value: matches_fully(value, pattern)


def _integer_predicate(bits: int) -> Callable[[Column], Column]:
    # Check the range as a decimal because a cast that overflows is very slow.
    limit = 2 ** (bits - 1)
    return lambda value: matches_fully(value, "[+-]?[0-9]+") & (
        (F.length(value) < len(str(limit)))
        | value.try_cast("decimal(38,0)").between(-limit, limit - 1)
    )


def _is_date(value: Column) -> Column:
    is_iso_format = matches_fully(value, "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}")
    return is_iso_format & value.try_cast("date").isNotNull()


@dataclass(frozen=True)
class TypingRules:
    """Missing-value tokens and a predicate for each type, ordered from narrowest to widest."""

    missing: Sequence[str]
    types: Mapping[str, Callable[[Column], Column]]

    def narrowest(self, value: Column) -> Column:
        """Return the index of the first matching type in ``types``, or ``len(types)`` for strings."""
        trimmed = F.trim(value)
        string_index = len(self.types)
        # Most strings can be identified by their first character, which avoids trying every regex.
        type_index = F.when(value.isNull(), None).when(
            ~F.ascii(trimmed).between(ord("+"), ord("9")), string_index
        )
        for index, predicate in enumerate(self.types.values()):
            type_index = type_index.when(predicate(trimmed), index)
        return type_index.otherwise(string_index)

    def common_type(self, min_index: int | None, max_index: int | None) -> str:
        """Return the common type for a range of type indices. Numbers widen, but never to date."""
        name = "string" if max_index is None else (*self.types, "string")[max_index]
        return "string" if name == "date" and min_index != max_index else name


# For exploring a file: tokens such as NA count as missing, so a column can still be numeric.
LENIENT_TYPING = TypingRules(
    MISSING_TOKENS,
    {
        "bigint": _pattern_predicate("[+-]?[0-9]{1,18}"),
        "double": _pattern_predicate(DECIMAL_NUMBER),
    },
)

# For reading a file as typed rows: only empty fields count as missing, so no text is lost.
STRICT_TYPING = TypingRules(
    EMPTY_TOKENS,
    {
        "int": _integer_predicate(32),
        "bigint": _integer_predicate(64),
        "double": _pattern_predicate(DECIMAL_NUMBER),
        "date": _is_date,
    },
)


class InferredColumn(NamedTuple):
    """A column's 1-based position, header name, inferred type and non-null count."""

    position: int
    name: str
    data_type: str
    value_count: int


@dataclass(frozen=True)
class InferredFile:
    """The row count and inferred schema of one snapshot."""

    snapshot: Snapshot
    rules: TypingRules
    row_count: int
    columns: list[InferredColumn]

    def read(self, store: SnapshotStore) -> DataFrame:
        """Read the file with its own headers and cast the columns to their inferred types."""
        names = self.snapshot.column_names()
        raw = store.read_whole(self.snapshot, self.rules.missing).toDF(*names)
        casts = {
            name: F.trim(quoted_col(name)).cast(column.data_type)
            for name, column in zip(names, self.columns)
            if column.data_type != "string"
        }
        return raw.withColumns(casts)


def explode_fields(records: DataFrame, missing_tokens: Sequence[str]) -> DataFrame:
    """Explode to one row per field, with ``file_no``, 1-based ``column_position`` and ``value``."""
    return records.select("file_no", F.posexplode("fields")).select(
        "file_no",
        (F.col("pos") + 1).alias("column_position"),
        null_if_missing(F.col("col"), missing_tokens).alias("value"),
    )


def infer_file_schemas(
    store: SnapshotStore, snapshots: Sequence[Snapshot], rules: TypingRules
) -> list[InferredFile]:
    """Infer the narrowest type that fits all values of each column, falling back to ``string``.

    Values are pre-aggregated in the scan tasks; the driver collects only one row per header field.
    """
    max_columns = max([1, *(len(snapshot.header) for snapshot in snapshots)])
    column_stats = (
        explode_fields(store.records(snapshots), rules.missing)
        .filter(F.col("column_position") <= max_columns)
        .withColumn("place", rules.narrowest(F.col("value")))
        .groupBy("file_no", "column_position")
        .agg(F.count("*"), F.count("place"), F.min("place"), F.max("place"))
        .collect()
    )
    # Every record has a first field, so the first column's cell count equals the row count.
    row_counts = {
        file_no: count for file_no, position, count, *_ in column_stats if position == 1
    }
    inferred = {
        (file_no, position): (rules.common_type(*type_indices), value_count)
        for file_no, position, _, value_count, *type_indices in column_stats
    }

    def build_inferred_file(file_no: int, snapshot: Snapshot) -> InferredFile:
        columns = [
            InferredColumn(
                position, name, *inferred.get((file_no, position), ("string", 0))
            )
            for position, name in enumerate(snapshot.header, start=1)
        ]
        return InferredFile(snapshot, rules, row_counts.get(file_no, 0), columns)

    return [
        build_inferred_file(file_no, snapshot)
        for file_no, snapshot in enumerate(snapshots)
    ]
