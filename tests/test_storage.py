"""Tests for extracts, versioned tables, the warehouse and intermediate results."""

import os
from types import SimpleNamespace

import duckdb
import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter

from careroll.errors import JOB_FAILURES, MissingInputError, RegistryError
from careroll.plans.transform.extracts import (
    SNAPSHOT_EXTRACTS,
    export_snapshots,
    read_exported_snapshots,
)
from careroll.sources import filesystem
from careroll.sources.extracts import read_extract, write_extract
from careroll.sources.scratch import materialize, get_scratch_root
from careroll.sources.tables import create_local_dataframe, write_table
from careroll.sources.versioned import VersionedTable
from careroll.sources.warehouse import ExternalDatabase
from careroll.sources.workspace import Workspace
from tests.support import (
    FEB,
    JAN,
    assert_rows,
    inject_task_failure,
    local,
    registry,
    reopen_workspace,
    collect_tuples,
)


def test_extract_round_trip_is_lossless(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        "NULL",
        " 007\t",
        '"',
        '""',
        "a,b",
        "\\",
        '\\"',
        "a\r\nb\r",
        "#",
        "é",
    ]
    expected = [(text, text) for text in [*texts, "long " * 100_000]]
    write_extract(spark.range(3), str(tmp_path))
    row_count = write_extract(
        create_local_dataframe(spark, expected, "a string, b string"), str(tmp_path)
    )
    assert row_count == len(expected)
    assert_rows(read_extract(spark, str(tmp_path), "a string, b string"), expected)


@pytest.mark.parametrize("write", [write_extract, write_table])
def test_write_does_not_overwrite_unrelated_files(spark, tmp_path, write):
    (tmp_path / "notes.txt").write_text("keep")
    for target in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(RegistryError, match="notes.txt"):
            write(spark.range(1), str(target))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_read_rejects_incomplete_extract(spark, tmp_path):
    (tmp_path / "part-00000.csv").write_text("id\n1\n")
    with pytest.raises(MissingInputError):
        read_extract(spark, str(tmp_path), "id long")


def test_export_sorts_by_source_row_and_overwrites_previous_export(spark, workspace):
    export_snapshots(registry(spark, {"snapshot_date": FEB}), workspace)
    export_snapshots(
        registry(spark, *[{"src_row": n} for n in (30, 4, 100)]), workspace
    )
    (part_file,) = local(workspace.path(SNAPSHOT_EXTRACTS)).glob("*/part-*")
    assert part_file.parent.name == f"snapshot_date={JAN}"
    first_fields = [line.split(",")[0] for line in part_file.read_text().splitlines()]
    assert first_fields == ["src_row", "4", "30", "100"]
    with pytest.raises(MissingInputError, match=f"no extract for {FEB}"):
        read_exported_snapshots(workspace, [JAN, FEB])


def test_failed_publish_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    with pytest.raises(MissingInputError):
        table.read()
    table.publish(spark.range(2), step=1)
    previous_df = table.read()
    with pytest.raises(JOB_FAILURES):
        table.publish(inject_task_failure(spark.range(5)), step=2)
    assert (table.read().count(), table.note()) == (2, {"step": 1})
    table.publish(spark.range(5), step=2)
    assert (table.read().count(), previous_df.count()) == (5, 2)


def test_marker_cannot_be_overwritten(spark, tmp_path):
    filesystem.write_marker(spark, f"{tmp_path}/done.json", {"writer": 1})
    with pytest.raises(RegistryError):
        filesystem.write_marker(spark, f"{tmp_path}/done.json", {"writer": 2})
    assert filesystem.read_marker(spark, f"{tmp_path}/done.json") == {"writer": 1}


def test_reopened_warehouse_reads_existing_tables(spark, workspace):
    for row_count in (1, 3):
        assert (
            workspace.warehouse.replace_table("numbers", spark.range(row_count))
            == row_count
        )
        assert workspace.warehouse.read("numbers").count() == row_count
    assert_rows(
        reopen_workspace(workspace).warehouse.read("numbers"), [(0,), (1,), (2,)]
    )


def test_warehouse_supports_relative_path_with_spaces(spark, workspace, tmp_path):
    root = os.path.relpath(tmp_path / "it's 100% mine")
    warehouse = Workspace(spark, root, workspace.database, workspace.prefix).warehouse
    for row_count in (1, 3):
        warehouse.replace_table("numbers", spark.range(row_count))
        assert warehouse.read("numbers").count() == row_count


def test_external_table_is_written_in_batches(spark, monkeypatch):
    calls = []
    count_df = spark.sql("SELECT 7 AS ROW_COUNT")
    monkeypatch.setattr(
        DataFrameWriter, "jdbc", lambda _, *args, **kwargs: calls.append((args, kwargs))
    )
    monkeypatch.setattr(DataFrameReader, "jdbc", lambda *_, **__: count_df)
    # The JDBC URL and user are dummy values; no connection is opened.
    database = ExternalDatabase(spark, "jdbc:example", {"user": "loader"})
    assert database.replace_table("raw", spark.range(7)) == 7
    properties = {"batchsize": "1000", "numPartitions": "16", "user": "loader"}
    assert calls == [
        (("jdbc:example", "raw"), {"mode": "overwrite", "properties": properties})
    ]
    with pytest.raises(JOB_FAILURES):
        database.replace_table("raw", inject_task_failure(spark.range(7)))
    assert len(calls) == 1


def test_value_count_is_pushed_down_to_external_database(spark, monkeypatch):
    queries = []
    result_df = spark.sql("SELECT 5 AS a, 0 AS `x.y`")
    monkeypatch.setattr(
        ExternalDatabase, "_select", lambda _, name: queries.append(name) or result_df
    )
    assert ExternalDatabase(spark, "jdbc:example").count_values("raw") == 5
    assert queries[-1] == '(SELECT COUNT("a") + COUNT("x.y") AS total FROM raw) counted'


@pytest.mark.parametrize("count", [0, 1000])
def test_range_partitioned_jdbc_read_returns_each_row_once(spark, monkeypatch, count):
    ids = [(f"{n:04d}",) for n in range(count)] + [(None,), ("0500'); --",)] * (
        count // 4
    )
    conn, partition_sizes = duckdb.connect(), []
    conn.register(
        "raw", create_local_dataframe(spark, ids, "`fac.id` string").toArrow()
    )

    def fake_jdbc_read(_, url, source, predicates, properties):
        queries = [
            f"FROM {source} WHERE {predicate}" for predicate in predicates or ["true"]
        ]
        partition_sizes[:] = [len(conn.sql(query)) for query in queries]
        return spark.createDataFrame(
            conn.sql(" UNION ALL ".join(queries)).to_arrow_table()
        )

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc_read)
    assert_rows(ExternalDatabase(spark, "jdbc:example").read("raw"), ids)
    assert max(partition_sizes) <= len(ids) / 3


def make_stub_session(master, conf):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_root_uses_shared_checkpoint_dir():
    session = make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    assert get_scratch_root(session) == "hdfs:///shared/careroll"


def test_scratch_root_has_no_local_fallback_on_cluster():
    with pytest.raises(RegistryError, match="spark.checkpoint.dir"):
        get_scratch_root(make_stub_session("yarn", {}))


def test_materialized_result_is_read_from_files(spark):
    materialized_df = materialize(spark.range(1))
    assert materialized_df.inputFiles() and collect_tuples(materialized_df) == [(0,)]
