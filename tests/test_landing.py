"""Tests for writing downloads to the landing zone. The malformed files are synthetic."""

import csv
import random

import pytest
from pyspark.sql import functions as F

from careroll.errors import RegistryError
from careroll.plans.ingest.landing import (
    land_downloads,
    land_sources,
    sources_from_location,
)
from careroll.sources.drop_folder import read_drop_folder
from careroll.sources.landing import LandingZone
from tests.support import (
    make_csv_file,
    downloads,
    local,
    get_modification_times,
    collect_tuples,
)

JANUARY = "facility_locations_20240101.csv"
FEBRUARY = "facility_locations_20240201.csv"


def collect_outcomes(report_df):
    return collect_tuples(
        report_df.orderBy("file_id").select("outcome", "records_landed")
    )


def collect_ordered_fields(store):
    return [
        row.fields
        for row in store.records(store.snapshots()).orderBy("src_row").collect()
    ]


def read_part_files(zone):
    parts = sorted(local(zone.day_folder(zone.snapshots()[0])).glob("csv/part-*"))
    return [part.read_bytes().decode() for part in parts]


def test_file_is_stored_unchanged(spark, workspace):
    records = ['007,"a,\r\n""b"""', "", " é\\ ,NA", "8"]
    land_downloads(
        workspace.landing,
        downloads(spark, make_csv_file(JANUARY, 'ID,"A, B"', *records)),
    )
    assert read_part_files(workspace.landing) == [
        "\n".join(['ID,"A, B"', *records, ""])
    ]


@pytest.mark.parametrize(("count", "part_count"), [(8, 4), (40, 20)])
def test_snapshot_is_split_by_size_into_ordered_part_files(
    spark, tmp_path, count, part_count
):
    zone = LandingZone(spark, str(tmp_path), part_bytes=20)
    expected = [[f"{row_id:02d}", f"x\n{row_id:02d}"] for row_id in range(count)]
    records = [f'{row_id},"{text}"' for row_id, text in expected]
    land_downloads(zone, downloads(spark, make_csv_file(JANUARY, "ID,A", *records)))
    parts = read_part_files(zone)
    assert len(parts) == part_count and all(part.startswith("ID,A\n") for part in parts)
    assert collect_ordered_fields(zone) == expected
    assert zone.first_records(zone.snapshots()[0], 3) == expected[:3]


def test_preview_parses_only_returned_records(spark, monkeypatch):
    store = downloads(spark, make_csv_file(JANUARY, "ID", "", "1", "2", "unwanted"))
    [snapshot] = store.snapshots()
    monkeypatch.setattr(
        "careroll.sources.downloads.split_record",
        lambda text: F.when(text != "unwanted", F.array(text)).otherwise(
            F.raise_error("parsed")
        ),
    )
    assert store.first_records(snapshot, 2) == [["1"], ["2"]]


def test_malformed_quoting_does_not_drop_subsequent_records(spark, workspace):
    file = make_csv_file(JANUARY, "ID,A", '1,"open', "2,bare\nbreak", "3,fine")
    land_downloads(workspace.landing, downloads(spark, file))
    assert [fields[0] for fields in collect_ordered_fields(workspace.landing)] == [
        "1",
        "2",
        "3",
    ]


def test_rerun_skips_already_landed_snapshots(spark, workspace):
    january_file = make_csv_file(JANUARY, "ID", "1")
    land_downloads(workspace.landing, downloads(spark, january_file))
    mtimes_before = get_modification_times(workspace.root)
    reopened_zone = LandingZone(spark, workspace.landing.folder)
    report_df = land_downloads(
        reopened_zone,
        downloads(spark, january_file, make_csv_file(FEBRUARY, "ID", "2", "")),
    )
    assert collect_outcomes(report_df) == [("skipped", 0), ("landed", 2)]
    assert mtimes_before.items() <= get_modification_times(workspace.root).items()


def test_partially_written_snapshot_is_ignored_and_overwritten(spark, workspace):
    zone = workspace.landing
    store = downloads(spark, make_csv_file(JANUARY, "ID", "1"))
    partial_file = (
        local(zone.day_folder(store.snapshots()[0])) / "csv" / "part-00000-cut.txt"
    )
    partial_file.parent.mkdir(parents=True)
    partial_file.write_text("ID\n9")
    assert zone.snapshots() == []
    land_downloads(zone, store)
    assert collect_ordered_fields(zone) == [["1"]]


def test_failed_write_does_not_block_retry_or_other_snapshots(
    spark, workspace, monkeypatch
):
    zone = workspace.landing
    original_land = workspace.landing.land

    def fail_first_file(snapshot, *args):
        if snapshot.file_id == 1:
            raise RegistryError("planted")
        return original_land(snapshot, *args)

    monkeypatch.setattr(zone, "land", fail_first_file)
    files = [
        make_csv_file(name, "ID", str(n))
        for n, name in enumerate([JANUARY, JANUARY, FEBRUARY])
    ]
    report_df = land_downloads(zone, downloads(spark, *files))
    assert collect_outcomes(report_df) == [("failed", 0), ("landed", 1), ("landed", 1)]


def test_sources_without_location_are_skipped(workspace, tmp_path):
    for name in (JANUARY, "across_time_20240101.csv"):
        (tmp_path / name).write_text("ID\n1\n")
    assert not land_sources(workspace.landing, sources_from_location(None)).ok
    sources = {**sources_from_location(None), "across_time": str(tmp_path)}
    result = land_sources(workspace.landing, sources)
    assert result.ok and [snapshot.dataset for snapshot in result.stored] == [
        "across_time"
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_drop_folder_file_is_parsed_across_input_splits(
    spark, tmp_path, set_conf, line_end
):
    rng = random.Random(1)
    expected = [
        [str(n), "".join(rng.choices('ab,"\n\n', k=n % 9)), "é"] for n in range(150)
    ]
    expected[70][1] = "a field that covers several splits\n" * 20
    with open(tmp_path / JANUARY, "w", encoding="utf-8-sig", newline="") as file:
        csv.writer(file, lineterminator=line_end).writerows(
            [["ID", "A\nB", "C"], *expected]
        )
        file.write('150,a stray " is text,')
    set_conf("spark.sql.files.maxPartitionBytes", "199")
    store = read_drop_folder(spark, str(tmp_path))
    assert store.snapshots()[0].header == ("ID", "A\nB", "C")
    assert collect_ordered_fields(store) == [
        *expected,
        ["150", 'a stray " is text', ""],
    ]


def test_unterminated_quote_fails_only_the_affected_file(workspace, tmp_path):
    (tmp_path / "across_time_20240101.csv").touch()
    (tmp_path / JANUARY).write_text('ID,A\n1,"never closed\n' + "2,b\n" * 100)
    (tmp_path / FEBRUARY).write_text("ID,A\n1,b\n")
    report_df = land_sources(
        workspace.landing, sources_from_location(str(tmp_path))
    ).report
    assert collect_outcomes(report_df) == [("landed", 0), ("failed", 0), ("landed", 1)]


def test_known_and_undated_files_are_listed_but_not_read(spark, tmp_path):
    for name in (JANUARY, FEBRUARY, "facility_locations_backup.csv"):
        (tmp_path / name).write_text(f"ID\n{name}\n")
    store = read_drop_folder(spark, str(tmp_path), known_files={JANUARY})
    assert store.files.count() == 3
    assert collect_tuples(store.record_texts.select("record_text")) == [(FEBRUARY,)]
