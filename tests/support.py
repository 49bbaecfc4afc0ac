"""Helpers for building small test inputs and comparing Spark results against DuckDB."""

from datetime import date, datetime, time
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F

from careroll.catalog import expected_sql, with_shared_relations
from careroll.functions.geometry import RINGS_TYPE
from careroll.operators.facilities import get_current_facilities
from careroll.settings import REGISTRY_COLUMNS, TABLE_SCHEMAS
from careroll.sources.downloads import Downloads
from careroll.sources.tables import column_names, create_local_dataframe
from careroll.sources.workspace import Workspace
from tests.keys import KEYS

JAN, FEB, MAR, APR = (date(2024, month, 1) for month in (1, 2, 3, 4))
RUN_TIME = datetime(2024, 5, 6, 7, 8, 9)

SCHEMAS = {
    **TABLE_SCHEMAS,
    "snapshot_files": "file_id long, file_name string, is_complete boolean, header_line string",
    "snapshot_records": "record_id long, file_id long, record_text string",
    "county_boundaries": f"boundary_id long, statefp string, area_name string, rings {RINGS_TYPE}",
    "place_features": "line_id long, feature_json string",
}
SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}
REGISTRY_HEADER = ",".join(REGISTRY_COLUMNS).upper()


def table(spark, name, rows):
    """Build the named input table from dicts, filling missing columns with null."""
    columns = column_names(SCHEMAS[name])
    assert all(set(row) <= set(columns) for row in rows)
    return create_local_dataframe(
        spark, [[row.get(column) for column in columns] for row in rows], SCHEMAS[name]
    )


def registry(spark, *rows):
    """Build a raw registry DataFrame.

    By default, rows are numbered sequentially, dated ``JAN`` and received on their snapshot date.
    """
    rows_with_defaults = [
        {"src_row": n, "snapshot_date": JAN, **row}
        for n, row in enumerate(rows, start=1)
    ]
    for row in rows_with_defaults:
        row.setdefault("received_at", datetime.combine(row["snapshot_date"], time(2)))
    return table(spark, "facility_locations", rows_with_defaults)


def facilities(spark, *rows):
    return get_current_facilities(registry(spark, *rows))


def make_registry_record(**values):
    return ",".join(values.get(name, "") for name in REGISTRY_COLUMNS)


def make_csv_file(name, header, *records, complete=True):
    return name, complete, header, records


def make_download_tables(spark, *files):
    file_rows = [(file_id, *file[:3]) for file_id, file in enumerate(files, start=1)]
    records = [
        (file_id, text)
        for file_id, file in enumerate(files, start=1)
        for text in file[3]
    ]
    record_rows = [(7 * n, *record) for n, record in enumerate(records)]
    return {
        "snapshot_files": create_local_dataframe(
            spark, file_rows, SCHEMAS["snapshot_files"]
        ),
        "snapshot_records": create_local_dataframe(
            spark, record_rows[::-1], SCHEMAS["snapshot_records"]
        ),
    }


def downloads(spark, *files):
    return Downloads(*make_download_tables(spark, *files).values())


def save_tables(output_dir, tables):
    for name, df in tables.items():
        df.coalesce(2).write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


def square(left, bottom, size, clockwise=True):
    corners = [(0, 0), (0, 1), (1, 1), (1, 0), (0, 0)]
    ring = [(float(left + x * size), float(bottom + y * size)) for x, y in corners]
    return ring if clockwise else ring[::-1]


def boundaries(spark, *rows):
    """Build a boundaries DataFrame from ``(statefp, area_name, rings)``, with IDs starting at 1."""
    rows_with_ids = [(n, *row) for n, row in enumerate(rows, start=1)]
    return create_local_dataframe(spark, rows_with_ids, SCHEMAS["county_boundaries"])


def reopen_workspace(workspace):
    """Simulate a new session over the same files, with no tables registered in the catalog yet."""
    return Workspace(workspace.spark, workspace.root, f"{workspace.prefix}again")


def inject_task_failure(df):
    """Return a DataFrame with the same schema whose tasks fail when it is evaluated."""
    return df.filter(
        F.when(F.spark_partition_id() < 0, True).otherwise(F.raise_error("planted"))
    )


def get_modification_times(directory):
    return {
        path: path.stat().st_mtime_ns
        for path in local(directory).rglob("*")
        if path.is_file()
    }


def local(uri):
    return Path(uri.removeprefix("file:"))


def _sort_key(row):
    return [
        repr(round(value, 5) + 0.0 if isinstance(value, float) else value)
        for value in row
    ]


def collect_tuples(df):
    """Collect rows as tuples, preserving their order."""
    return [tuple(row) for row in df.collect()]


def assert_rows(df, expected):
    """Assert that rows match as multisets, comparing floats with a relative tolerance of 1e-9."""
    actual = sorted(collect_tuples(df), key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            approx_row = [
                (
                    pytest.approx(value, rel=1e-9, nan_ok=True)
                    if isinstance(value, float)
                    else value
                )
                for value in expected_row
            ]
            assert list(actual_row) == approx_row, f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def connect_duckdb(data_dir):
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection


def fetch_sql_rows(data_dir, statement):
    with connect_duckdb(data_dir) as connection:
        return connection.sql(with_shared_relations(statement)).fetchall()


def assert_matches_sql(spark, query, data_dir):
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(expected_sql(query))
        actual_df = query(spark, data_dir)
        spark_types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        expected_dtypes = list(zip(expected.columns, spark_types))
        expected_rows = expected.fetchall()
        assert (
            actual_df.dtypes == expected_dtypes
        ), f"{actual_df.dtypes} != {expected_dtypes}"
        assert_rows(actual_df, expected_rows)
        if key_indexes := [
            actual_df.columns.index(name)
            for name in KEYS.get(query.__name__, "").split()
        ]:
            assert len(
                {tuple(row[i] for i in key_indexes) for row in expected_rows}
            ) == len(expected_rows)
