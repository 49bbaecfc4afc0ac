"""Master table of every facility ever listed, built by upserting each snapshot."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careroll.inputs import read_registry
from careroll.operators.facilities import get_snapshot_facilities
from careroll.operators.timeline import filter_by_snapshot_date
from careroll.plans.history.tables import TRACKED_COLUMNS
from careroll.sources.versioned import VersionedTable
from careroll.sources.workspace import Workspace

MASTER_SCHEMA = (
    "facility_id string, facility_name string, facility_type string, county string, "
    "license_status string, first_seen date, last_seen date, snapshots_seen long, is_listed boolean"
)


class MasterTable:
    """Upsert-only facility table; rows are never deleted.

    The merged dates are committed atomically with the rows, so an interrupted merge has no
    effect and a completed merge is never reapplied.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(spark, path, MASTER_SCHEMA)

    def read(self) -> DataFrame:
        """Read the table as of the last committed merge."""
        return self._table.read()

    def merged_dates(self) -> list[date]:
        """Return the dates of the merged snapshots, in merge order."""
        return [date.fromisoformat(day) for day in self._table.note().get("merged", [])]

    def merge(self, facilities: DataFrame, snapshot_date: date) -> None:
        """Upsert one snapshot. Late-arriving data adds history but never overwrites newer values."""
        merged_dates = self.merged_dates()
        if snapshot_date in merged_dates:
            return
        merged_dates.append(snapshot_date)
        incoming = facilities.select(
            "facility_id", F.struct(*TRACKED_COLUMNS).alias("incoming")
        )
        in_snapshot = F.col("incoming").isNotNull()
        seen_date = F.when(in_snapshot, snapshot_date)
        last_seen = F.greatest("last_seen", seen_date)
        merged_columns = [
            F.when(seen_date == last_seen, F.col("incoming")[name])
            .otherwise(F.col(name))
            .alias(name)
            for name in TRACKED_COLUMNS
        ]
        joined_df = self.read().join(incoming, "facility_id", "full")
        merged_df = joined_df.select(
            "facility_id",
            *merged_columns,
            F.least("first_seen", seen_date).alias("first_seen"),
            last_seen.alias("last_seen"),
            (F.zeroifnull("snapshots_seen") + in_snapshot.cast("long")).alias(
                "snapshots_seen"
            ),
            (last_seen == max(merged_dates)).alias("is_listed"),
        )
        self._table.publish(merged_df, merged=[day.isoformat() for day in merged_dates])

    def catch_up(self, registry: DataFrame) -> None:
        """Merge all pending snapshots in arrival order."""
        arrivals = registry.groupBy("snapshot_date").agg(F.min("received_at")).collect()
        for _, day in sorted((received_at, day) for day, received_at in arrivals):
            self.merge(
                get_snapshot_facilities(filter_by_snapshot_date(registry, day)), day
            )


def registry_upsert(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Upsert all pending snapshots into the master table and return the table."""
    workspace = workspace or Workspace.scratch(spark)
    master = MasterTable(spark, workspace.path("history", "master"))
    master.catch_up(read_registry(spark, data_dir))
    return master.read()
