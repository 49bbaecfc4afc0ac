"""Match incoming service rows against the registry stream.

A service row is confirmed by a registry row with the same snapshot date and ID that arrives at
most ``wait_days`` earlier or later. Placeholder IDs would skew a stream-stream join, comparing all
their row pairs in a single task, so the registry is pre-aggregated into coverage intervals instead.

Time is binned into slots of ``2 * wait_days``. Each registry row's interval then spans the end of
one slot and the start of the next, so all rows for an ID reduce to two timestamps per slot:
``covered_until`` and ``covered_from``. Each service row joins to at most one coverage row.
"""

from datetime import datetime, timedelta
from itertools import zip_longest

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careroll.functions.columns import utc_timestamp
from careroll.inputs import read_registry
from careroll.operators.facilities import service_name, filter_with_id
from careroll.operators.skew import HotKeys
from careroll.settings import SERVICES
from careroll.sources.tables import column_names, read_table
from careroll.sources.versioned import VersionedTable
from careroll.sources.workspace import Workspace
from careroll.streaming.inbox import Inbox, update_table_from_stream

LISTING_SCHEMA = "snapshot_date date, facid string, received_at timestamp_ntz"
SERVICE_SCHEMA = f"{LISTING_SCHEMA}, type_of_service string"
COVERAGE_SCHEMA = (
    "snapshot_date date, facid string, slot long, covered_from timestamp_ntz, "
    "covered_until timestamp_ntz"
)
# Pending rows keep their ID and arrival time; resolved rows are aggregated into counts.
SERVICE_COUNTS_SCHEMA = (
    f"{LISTING_SCHEMA}, service string, confirmed boolean, service_rows long"
)
SLOT_KEYS = ["snapshot_date", "facid", "slot"]


class ServiceMatcher:
    """A streaming interval join that stores its coverage and counts under one directory.

    Each inbox must receive data in ``received_at`` order; the two may interleave arbitrarily.
    State is evicted once the other stream has advanced past its match window.
    """

    def __init__(
        self, services: Inbox, registry: Inbox, job_dir: str, wait_days: int = 7
    ):
        self.services = services
        self.registry = registry
        self.folder = job_dir
        self.wait = timedelta(days=wait_days)
        self.coverage = VersionedTable(
            services.spark, f"{job_dir}/coverage", COVERAGE_SCHEMA
        )
        self.tally = VersionedTable(
            services.spark, f"{job_dir}/tally", SERVICE_COUNTS_SCHEMA
        )

    def update(self) -> DataFrame:
        """Process new files from both inboxes and return counts per snapshot and service."""
        common_columns = column_names(LISTING_SCHEMA)
        services_df = self.services.stream().select(
            *common_columns,
            service_name().alias("service"),
            F.lit(True).alias("is_service"),
        )
        listings_df = self.registry.stream().select(
            *common_columns, F.lit(False).alias("is_service")
        )
        combined_df = services_df.unionByName(listings_df, allowMissingColumns=True)
        update_table_from_stream(
            self.tally,
            combined_df.writeStream,
            f"{self.folder}/progress",
            self._next_tally,
        )

        row_count = F.col("service_rows")
        is_confirmed = F.col("confirmed")
        return (
            self.tally.read()
            .groupBy("snapshot_date", "service")
            .agg(
                F.sum(row_count).alias("service_rows"),
                F.sum(F.when(is_confirmed, row_count).otherwise(0)).alias(
                    "confirmed_rows"
                ),
                F.sum(F.when(~is_confirmed, row_count).otherwise(0)).alias(
                    "unconfirmed_rows"
                ),
            )
        )

    def _slot(self, timestamp: Column) -> Column:
        return F.floor(F.unix_date(timestamp.cast("date")) / (2 * self.wait.days))

    def _next_tally(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        is_service = F.col("is_service")
        received_at = F.col("received_at")
        service_watermark, registry_watermark, service_count = batch_df.agg(
            F.min(F.when(is_service, received_at)),
            F.min(F.when(~is_service, received_at)),
            F.count_if(is_service),
        ).first()
        if self.coverage.note().get("batch_id") != batch_id:
            coverage_df = self._extend_coverage(
                batch_df.filter(~is_service), service_watermark
            )
            self.coverage.publish(coverage_df, batch_id=batch_id)
        return self._match(
            batch_df.filter(is_service), service_count, registry_watermark
        )

    def _extend_coverage(
        self, listings_df: DataFrame, service_watermark: datetime | None
    ) -> DataFrame:
        start = F.col("received_at") - self.wait
        end = F.col("received_at") + self.wait
        interval_bounds = F.stack(
            F.lit(2),
            self._slot(start),
            start,
            F.lit(None),
            self._slot(end),
            F.lit(None),
            end,
        )
        incoming_df = filter_with_id(listings_df).select(
            "snapshot_date", "facid", interval_bounds
        )
        existing_df = self.coverage.read()
        if service_watermark:
            # Evict only existing coverage: pending services must still be joined to the new rows.
            existing_df = existing_df.filter(
                F.col("slot") >= self._slot(utc_timestamp(service_watermark))
            )
        grouped_by_slot = existing_df.union(incoming_df).groupBy(*SLOT_KEYS)
        return grouped_by_slot.agg(
            F.min("covered_from").alias("covered_from"),
            F.max("covered_until").alias("covered_until"),
        )

    def _match(
        self,
        services_df: DataFrame,
        service_count: int,
        registry_watermark: datetime | None,
    ) -> DataFrame:
        received_at = F.col("received_at")
        incoming_df = services_df.withColumns(
            {"confirmed": F.lit(False), "service_rows": F.lit(1)}
        )
        is_covered = (received_at >= F.col("covered_from")) | (
            received_at <= F.col("covered_until")
        )
        is_confirmed = F.col("confirmed") | is_covered.eqNullSafe(True)
        is_pending = ~is_confirmed & F.col("facid").isNotNull()
        if registry_watermark:
            is_pending &= received_at + self.wait >= utc_timestamp(registry_watermark)
        state_df = self.tally.read().unionByName(incoming_df.drop("is_service"))
        state_df = state_df.withColumn("slot", self._slot(received_at))
        return (
            HotKeys.of(
                state_df, SLOT_KEYS, at_most=self.tally.row_count() + service_count
            )
            .join(state_df, self.coverage.read(), SLOT_KEYS, "left")
            .groupBy(
                "snapshot_date",
                F.when(is_pending, F.col("facid")).alias("facid"),
                F.when(is_pending, received_at).alias("received_at"),
                "service",
                is_confirmed.alias("confirmed"),
            )
            .agg(F.sum("service_rows").alias("service_rows"))
        )


def stream_service_join(
    spark: SparkSession,
    data_dir: str,
    deliveries: int = 3,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Replay both tables and count service rows with and without a registry match within a week."""
    workspace = workspace or Workspace.scratch(spark)
    services = Inbox(spark, workspace.path("inbox", "services"), SERVICE_SCHEMA)
    registry = Inbox(spark, workspace.path("inbox", "registry"), LISTING_SCHEMA)
    for _ in zip_longest(
        services.replay(read_table(spark, data_dir, SERVICES), deliveries),
        registry.replay(read_registry(spark, data_dir), deliveries),
    ):
        counts_df = ServiceMatcher(
            services, registry, workspace.path("streams", "services")
        ).update()
    return counts_df
