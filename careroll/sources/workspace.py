"""The storage root and catalog database that hold all job data for one deployment."""

import logging
import re
import uuid
from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from careroll.concurrency import map_concurrently
from careroll.sources.landing import LandingZone
from careroll.sources.scratch import temporary_path
from careroll.sources.tables import write_table
from careroll.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class Workspace:
    """A root directory on shared storage and a Spark catalog database.

    Workspaces that share a database must use different table name prefixes.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        database: str = "careroll",
        prefix: str = "",
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        self.prefix = prefix

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Workspace":
        """Create an empty temporary workspace for one run, isolated from published data.

        Its files are deleted when the application exits. All scratch workspaces in an application
        share a database.
        """
        app_id = re.sub(r"\W", "_", spark.sparkContext.applicationId)
        root = temporary_path(spark, "workspace")
        database = f"careroll_{app_id}"
        prefix = f"run_{uuid.uuid4().hex[:12]}_"
        log.info(
            "This run stores its files in %s and its tables as %s.%s*",
            root,
            database,
            prefix,
        )
        return cls(spark, root, database, prefix)

    def path(self, *parts: str) -> str:
        """Build a path under the workspace root."""
        return "/".join((self.root, *parts))

    @property
    def data_dir(self) -> str:
        """The directory where landed files are published as input tables for reports."""
        return self.path("tables")

    @cached_property
    def landing(self) -> LandingZone:
        """The landing zone for downloaded files."""
        return LandingZone(self.spark, self.path("landing"))

    @cached_property
    def warehouse(self) -> Warehouse:
        """The warehouse for raw tables and models."""
        return Warehouse(self.spark, self.path("warehouse"), self.database, self.prefix)

    def deliver(self, reports: Mapping[str, DataFrame]) -> list[DataFrame]:
        """Write each report to ``reports/<name>`` and return the saved reports in input order."""
        return map_concurrently(
            self.spark,
            lambda name: write_table(reports[name], self.path("reports", name)),
            reports,
        )
