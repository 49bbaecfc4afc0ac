"""Operators for tables that store a series of full snapshots, identified by ``snapshot_date``."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careroll.functions.columns import array_literal


def get_latest_date(df: DataFrame) -> date | None:
    """Return the latest snapshot date regardless of load order, or ``None`` for an empty table."""
    return df.agg(F.max("snapshot_date")).first()[0]


def filter_by_snapshot_date(df: DataFrame, snapshot_date: date | None) -> DataFrame:
    """Filter to one snapshot. Using a date literal enables partition and row group pruning."""
    return df.filter(F.col("snapshot_date") == F.lit(snapshot_date))


def get_latest_snapshot(df: DataFrame) -> DataFrame:
    """Return the rows with the latest snapshot date."""
    return filter_by_snapshot_date(df, get_latest_date(df))


@dataclass(frozen=True)
class Calendar:
    """A table's distinct snapshot dates in ascending order.

    "Previous" and "next" refer to adjacent snapshots, regardless of the gap between their dates.
    """

    dates: tuple[date, ...]

    @classmethod
    def of(cls, df: DataFrame) -> "Calendar":
        """Build a calendar from the snapshot dates in a table."""
        date_rows = df.select("snapshot_date").distinct().collect()
        return cls(tuple(sorted(snapshot_date for (snapshot_date,) in date_rows)))

    @property
    def newest(self) -> date | None:
        """The latest snapshot date, or ``None`` if the calendar is empty."""
        return self.dates[-1] if self.dates else None

    def as_array(self) -> Column:
        """Return all snapshot dates as an array literal."""
        return array_literal(self.dates, "date")

    def number(self, snapshot_date: Column) -> Column:
        """Return the 1-based position of a snapshot date in the calendar."""
        return F.array_position(self.as_array(), snapshot_date).cast("int")

    def previous(self, snapshot_date: Column) -> Column:
        """Return the previous snapshot date, or null for the earliest snapshot."""
        return F.get(self.as_array(), self.number(snapshot_date) - 2)

    def next(self, snapshot_date: Column) -> Column:
        """Return the next snapshot date, or null for the latest snapshot."""
        return F.get(self.as_array(), self.number(snapshot_date))

    def in_force(self, as_of_date: Column) -> Column:
        """Return the latest snapshot date on or before ``as_of_date``, or null if there is none."""
        return F.array_max(F.filter(self.as_array(), lambda d: d <= as_of_date))


def build_snapshot_transitions(
    snapshots: DataFrame, calendar: Calendar, key: str, tracked_columns: Sequence[str]
) -> DataFrame:
    """Build before and after values for each key across consecutive snapshots.

    ``snapshots`` has one row per key and date, so window partition size is bounded by the number of
    snapshots. For each consecutive pair, the result has one row per key present in either snapshot:
    the key, the later ``snapshot_date``, and the tracked columns as ``before`` and ``after``
    structs, which are null where the key is absent.
    """
    window = Window.partitionBy(key).orderBy("snapshot_date")
    snapshot_date = F.col("snapshot_date")
    values = F.struct(*tracked_columns)
    in_previous_snapshot = F.lag(snapshot_date).over(window) == calendar.previous(
        snapshot_date
    )
    windowed = snapshots.select(
        key,
        snapshot_date,
        values.alias("now"),
        F.when(in_previous_snapshot, F.lag(values).over(window)).alias("then"),
        F.lead(snapshot_date)
        .over(window)
        .eqNullSafe(calendar.next(snapshot_date))
        .alias("stays"),
    )

    def build_transition(to_date: Column, before: Column, after: Column) -> Column:
        return F.struct(
            to_date.alias("snapshot_date"), before.alias("before"), after.alias("after")
        )

    upsert = F.when(
        calendar.number(snapshot_date) > 1,
        build_transition(snapshot_date, F.col("then"), F.col("now")),
    )
    deletion = F.when(
        ~F.col("stays"),
        build_transition(calendar.next(snapshot_date), F.col("now"), F.lit(None)),
    )
    return windowed.select(key, F.inline(F.array(upsert, deletion))).filter(
        snapshot_date.isNotNull()
    )
