"""Discovery of built-in queries and the reference SQL that defines their expected results."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

from careroll import plans, streaming

Query = Callable[[SparkSession, str], DataFrame]


def find_queries() -> dict[str, Query]:
    """Return all job functions whose first parameters are ``(spark, data_dir)``, keyed by name."""
    queries = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            functions = inspect.getmembers(
                import_module(module.name), inspect.isfunction
            )
            for name, function in functions:
                parameters = list(inspect.signature(function).parameters)
                if function.__module__ == module.name and parameters[:2] == [
                    "spark",
                    "data_dir",
                ]:
                    queries[name] = function
    return queries


def expected_sql(query: Query) -> str | None:
    """Return the DuckDB SQL that computes a query's expected result, or None if there is none.

    The SQL is stored in ``sql/<name>.sql`` next to the query's module. It reads the input tables
    and may reference the relations in ``shared.sql``.
    """
    if not (package := query.__module__.rpartition(".")[0]):
        return None
    sql_file = resources.files(package) / "sql" / f"{query.__name__}.sql"
    return (
        with_shared_relations(sql_file.read_text("utf-8"))
        if sql_file.is_file()
        else None
    )


def with_shared_relations(statement: str) -> str:
    """Prepend the relations defined in ``shared.sql`` to a DuckDB statement."""
    shared_sql = (resources.files(plans) / "shared.sql").read_text("utf-8")
    return f"{shared_sql}\nSELECT * FROM (\n{statement})"
