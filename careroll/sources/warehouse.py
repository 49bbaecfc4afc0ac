"""Named tables and views in the Spark catalog or an external database."""

import logging
import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import pairwise
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from careroll.functions.columns import quote_name
from careroll.sources import filesystem
from careroll.sources.scratch import materialize
from careroll.sources.versioned import TableVersion, VersionedTable

log = logging.getLogger(__name__)

PLAIN_VALUE_PATTERN = re.compile(r"[A-Za-z0-9 :._-]+")


class TableTarget(Protocol):
    """A destination for table loads."""

    def replace_table(self, name: str, df: DataFrame) -> int:
        """Create the table or replace its schema and rows; return the number of rows written."""

    def read(self, name: str) -> DataFrame:
        """Read a table by name."""

    def columns(self, name: str) -> list[str]:
        """Return the column names of a table."""

    def count_values(self, name: str) -> int:
        """Count a table's non-null values, pushing the aggregation down to the target."""


class Warehouse:
    """A Spark catalog database whose tables are stored under one directory.

    Existing tables in the directory are registered on initialization, so a run can resume after
    a restart even with an in-memory catalog.
    """

    def __init__(
        self, spark: SparkSession, folder: str, database: str, prefix: str = ""
    ):
        # The catalog would resolve a relative path against its default warehouse directory.
        folder = filesystem.qualify_path(spark, folder)
        self.spark = spark
        self.folder = folder
        self.database = database
        self.prefix = prefix
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quote_name(database)} LOCATION {_quote_string_literal(folder)}"
        )
        for name in filesystem.list_names(spark, f"{folder}/tables"):
            if version := self._versions(name).current():
                self._point_at(name, version)

    def full_name(self, name: str) -> str:
        """Return the quoted, database-qualified name for use in SQL."""
        return f"{quote_name(self.database)}.{quote_name(self.prefix + name)}"

    def has(self, name: str) -> bool:
        """Return whether the table or view exists in the catalog."""
        return self.spark.catalog.tableExists(self.full_name(name))

    def kind_of(self, name: str) -> str:
        """Return the catalog object type: ``view`` or ``table``."""
        is_view = self.spark.catalog.getTable(self.full_name(name)).tableType == "VIEW"
        return "view" if is_view else "table"

    def read(self, name: str) -> DataFrame:
        """Read a table or view by name."""
        return self.spark.table(self.full_name(name))

    def replace_table(self, name: str, df: DataFrame) -> int:
        """Create or replace a table. The previous version stays readable during the write.

        The swap is atomic if the schema is unchanged. A schema change requires dropping and
        recreating the catalog entry, so readers may briefly find it missing and should retry.
        """
        version = self._versions(name).publish(df)
        self._point_at(name, version)
        log.info("Wrote %d rows to %s.%s", version.row_count, self.database, name)
        return version.row_count

    def columns(self, name: str) -> list[str]:
        """Return the column names of a table or view."""
        return self.read(name).columns

    def count_values(self, name: str) -> int:
        """Count the non-null values across all columns of a table."""
        df = self.read(name)
        return sum(
            df.selectExpr(
                [f"count({quote_name(column)})" for column in df.columns]
            ).first()
        )

    def replace_view(
        self,
        name: str,
        query: str,
        comment: str | None = None,
        column_comments: Mapping[str, str] | None = None,
    ) -> None:
        """Create or replace a view. It is not materialized, so it reflects replaced tables.

        Column comments come only from ``column_comments`` and are never inherited. A view without
        them uses schema evolution, so ``*`` also picks up added and dropped columns.
        """
        clauses = "WITH SCHEMA EVOLUTION"
        schema = self.spark.sql(query).schema
        names = list(map(quote_name, schema.names))
        if any("comment" in column.metadata for column in schema):
            types = [column.dataType.simpleString() for column in schema]
            casts = [
                f"CAST({column} AS {dtype}) AS {column}"
                for column, dtype in zip(names, types)
            ]
            query = f"SELECT {', '.join(casts)} FROM ({query})"
        if column_comments:
            comments = [
                _comment_clause(column_comments.get(column)) for column in schema.names
            ]
            clauses = f"({', '.join(column + clause for column, clause in zip(names, comments))})"
        view_spec = f"{self.full_name(name)} {clauses}{_comment_clause(comment)}"
        self.spark.sql(f"CREATE OR REPLACE VIEW {view_spec} AS {query}")

    def column_comments(self, name: str) -> dict[str, str | None]:
        """Return the catalog comment for each column of a table or view."""
        return {
            column.name: column.metadata.get("comment")
            for column in self.read(name).schema
        }

    def _versions(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.folder}/tables/{name}")

    def _point_at(self, name: str, version: TableVersion) -> None:
        table = self.full_name(name)
        if self.has(name) and self.read(name).schema == version.schema:
            self.spark.sql(
                f"ALTER TABLE {table} SET LOCATION {_quote_string_literal(version.folder)}"
            )
            self.spark.catalog.refreshTable(table)
        else:
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")
            self.spark.catalog.createTable(
                table, version.folder, "parquet", version.schema
            )


@dataclass(frozen=True)
class ExternalDatabase:
    """An external database accessed over JDBC.

    ``options`` holds additional JDBC options, such as the user and password. The database must
    support ANSI quoted identifiers and window functions.
    """

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    batch_rows: int = 1000
    max_connections: int = 16

    def replace_table(self, name: str, df: DataFrame) -> int:
        """Drop, recreate and load a table, and return the row count reported by the database.

        The input is materialized first, so bad data fails before the existing table is dropped.
        """
        df = materialize(df)
        defaults = {
            "batchsize": str(self.batch_rows),
            "numPartitions": str(self.max_connections),
        }
        df.write.jdbc(
            self.url, name, mode="overwrite", properties={**defaults, **self.options}
        )
        row_count = self._count(name, "COUNT(*)")
        log.info("Wrote %d rows to the external table %s", row_count, name)
        return row_count

    def read(self, name: str) -> DataFrame:
        """Read a table over parallel connections, range-partitioned on its first column.

        Bounds are computed in the database's sort order, so each row is read exactly once.
        """
        unpartitioned_df = self._select(name)
        key = _quote_ansi_identifier(unpartitioned_df.columns[0])
        ntile_expr = f"NTILE({self.max_connections}) OVER (ORDER BY {key}) AS tile"
        ntile_query = (
            f"(SELECT {key}, {ntile_expr} FROM {name} WHERE {key} IS NOT NULL) tiled"
        )
        bounds_df = self._select(
            f"(SELECT tile, MIN({key}) AS low FROM {ntile_query} GROUP BY tile) firsts"
        )
        lower_bounds = [str(bound) for _, bound in sorted(bounds_df.collect())[1:]]
        # Skip bounds that could need dialect-specific escaping, which merges their adjacent ranges.
        bounds = [
            f"'{bound}'"
            for bound in dict.fromkeys(lower_bounds)
            if PLAIN_VALUE_PATTERN.fullmatch(bound)
        ]
        if not bounds:
            return unpartitioned_df
        range_predicates = [
            f"{key} >= {low} AND {key} < {high}" for low, high in pairwise(bounds)
        ]
        edge_predicates = [
            f"{key} < {bounds[0]} OR {key} IS NULL",
            f"{key} >= {bounds[-1]}",
        ]
        return self._select(name, range_predicates + edge_predicates)

    def columns(self, name: str) -> list[str]:
        """Return the column names of a table."""
        return self._select(name).columns

    def count_values(self, name: str) -> int:
        """Count the non-null values across all columns of a table."""
        count_exprs = [
            f"COUNT({_quote_ansi_identifier(column)})" for column in self.columns(name)
        ]
        return self._count(name, " + ".join(count_exprs))

    def _select(self, source: str, predicates: list[str] | None = None) -> DataFrame:
        jdbc_kwargs = {"predicates": predicates, "properties": dict(self.options)}
        return self.spark.read.jdbc(self.url, source, **jdbc_kwargs)

    def _count(self, name: str, expression: str) -> int:
        return int(
            self._select(f"(SELECT {expression} AS total FROM {name}) counted").first()[
                0
            ]
        )


def _quote_ansi_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _comment_clause(comment: str | None) -> str:
    return "" if comment is None else f" COMMENT {_quote_string_literal(comment)}"


def _quote_string_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
