"""Tests for streaming jobs with late data, restarts and replayed micro-batches."""

from datetime import datetime, timedelta

import pytest

from careroll.settings import REGISTRY, SERVICES, TABLE_SCHEMAS
from careroll.sources.extracts import RFC_4180_OPTIONS
from careroll.streaming.history import describe_history, update_history
from careroll.streaming.inbox import Inbox
from careroll.streaming.licensing import update_alerts, update_current_summary
from careroll.streaming.quality import update_quality_report
from careroll.streaming.services import ServiceMatcher
from tests.support import (
    FEB,
    JAN,
    MAR,
    assert_rows,
    local,
    get_modification_times,
    registry,
    table,
    collect_tuples,
)

WEEK = timedelta(days=7)
INSTANT = timedelta(microseconds=1)


@pytest.fixture
def inbox(spark, tmp_path):
    return Inbox(spark, f"{tmp_path}/inbox", TABLE_SCHEMAS[REGISTRY])


@pytest.fixture
def folder(tmp_path):
    return f"{tmp_path}/job"


def deliver(inbox, *rows):
    columns = ("src_row", "snapshot_date", "facid", "licensed_certified")
    inbox.deliver(
        registry(
            inbox.spark, *[dict(zip(columns, row), county_name="N") for row in rows]
        )
    )


def simulate_crash_before_commit(folder, batch_id):
    """Delete a batch's checkpoint commit files to simulate a crash after its output was written."""
    for name in (str(batch_id), f".{batch_id}.crc"):
        (local(folder) / "progress" / "commits" / name).unlink()


def test_history_ingests_each_file_exactly_once(inbox, folder):
    deliver(inbox, (1, FEB, "1"), (2, FEB, "1"))
    assert [update_history(inbox, folder).count() for _ in range(2)] == [2, 2]
    simulate_crash_before_commit(folder, 0)
    deliver(inbox, (3, JAN, None))
    stats_df = describe_history(update_history(inbox, folder), folder).drop(
        "last_received"
    )
    assert_rows(stats_df, [(JAN, 1, 0, False), (FEB, 2, 1, True)])


def corrupt_files(files):
    """Overwrite data files with dummy bytes so that reading them fails."""
    for file in files:
        file.write_bytes(b"unreadable")


def test_recomputes_stats_only_for_partitions_with_new_files(inbox, folder):
    deliver(inbox, (1, JAN, "1"), (2, FEB, "1"))
    describe_history(update_history(inbox, folder), folder)
    corrupt_files(local(folder).glob(f"rows/snapshot_date={JAN}/*.parquet"))
    deliver(inbox, (3, FEB, "2"))
    stats_df = describe_history(update_history(inbox, folder), folder).drop(
        "last_received"
    )
    assert_rows(stats_df, [(JAN, 1, 1, False), (FEB, 2, 2, True)])


def test_replay_resumes_interrupted_run_and_appends_only_newer_rows(
    spark, inbox, folder
):
    archive_df = registry(spark, *[{"snapshot_date": day} for day in (JAN, FEB, MAR)])
    next(inbox.replay(archive_df.filter(archive_df.snapshot_date < MAR), deliveries=2))
    list(inbox.replay(archive_df))
    assert_rows(
        update_history(inbox, folder).select("snapshot_date"), [(JAN,), (FEB,), (MAR,)]
    )


def test_inbox_supports_csv_files(spark, tmp_path, folder):
    inbox = Inbox(
        spark,
        f"{tmp_path}/inbox",
        "snapshot_date date, facid string",
        "csv",
        RFC_4180_OPTIONS,
    )
    deliver(inbox, (1, JAN, "007"))
    assert collect_tuples(
        update_history(inbox, folder).select("snapshot_date", "facid")
    ) == [(JAN, "007")]


def test_replay_delivers_in_arrival_order(spark, inbox, folder):
    archive_df = registry(spark, *[{"snapshot_date": day} for day in (MAR, JAN, FEB)])
    dates_after_each_batch = [
        sorted(row.snapshot_date for row in update_history(inbox, folder).collect())
        for _ in inbox.replay(archive_df, deliveries=3)
    ]
    assert dates_after_each_batch == [[JAN], [JAN, FEB], [JAN, FEB, MAR]]


def test_summary_uses_only_latest_snapshot(inbox, folder):
    def refresh_summary():
        summary_df = update_current_summary(inbox, folder)
        return collect_tuples(
            summary_df.select("snapshot_date", "total_facilities", "licensed_count")
        )

    deliver(inbox, (5, FEB, "1", "LICENSED"), (6, FEB, "2", "LICENSED"))
    assert refresh_summary() == [(FEB, 2, 2)]
    deliver(inbox, (4, FEB, "1", "PENDING"))
    assert refresh_summary() == [(FEB, 2, 1)]
    simulate_crash_before_commit(folder, 1)
    deliver(inbox, (1, JAN, "9", "LICENSED"))
    assert refresh_summary() == [(FEB, 2, 1)]
    deliver(inbox, (7, MAR, None, "LICENSED"))
    assert refresh_summary() == []


def test_late_rows_update_and_retract_alerts(inbox, folder):
    deliver(
        inbox, (1, JAN, "1", "Licensed"), (9, MAR, "1", None), (2, JAN, "2", "PENDING")
    )
    assert_rows(
        update_alerts(inbox, folder), [("1", MAR, "lost", JAN, "LICENSED", None)]
    )
    deliver(inbox, (5, FEB, "1", "CLOSED"), (6, FEB, "2", "LICENSED"))
    gained_alert = ("2", FEB, "gained", JAN, "PENDING", "LICENSED")
    updated_alert = ("1", FEB, "lost", JAN, "LICENSED", "CLOSED")
    assert_rows(update_alerts(inbox, folder), [updated_alert, gained_alert])
    simulate_crash_before_commit(folder, 1)
    deliver(inbox, (4, FEB, "1", "LICENSED"), (8, MAR, "1", "LICENSED"))
    assert_rows(update_alerts(inbox, folder), [gained_alert])


def test_single_row_batch_reads_and_rewrites_one_bucket(spark, inbox, folder):
    deliver(inbox, *[(n, JAN, str(n), "LICENSED") for n in range(2000)])
    update_alerts(inbox, folder, bucket_count=8)
    target_bucket = (
        f"bucket={spark.sql('SELECT pmod(xxhash64(string(7)), 8)').first()[0]}"
    )
    corrupt_files(
        file
        for file in local(folder).rglob("*.parquet")
        if file.parent.name != target_bucket
    )
    mtimes_before = get_modification_times(folder)
    deliver(inbox, (2000, FEB, "7", "CLOSED"))
    alerts_df = update_alerts(inbox, folder, bucket_count=8)
    assert collect_tuples(alerts_df) == [("7", FEB, "lost", JAN, "LICENSED", "CLOSED")]
    new_files = get_modification_times(folder).keys() - mtimes_before.keys()
    assert {file.parent.name for file in new_files if file.suffix == ".parquet"} == {
        target_bucket
    }


def test_quality_report_does_not_double_count_replayed_rows(inbox, folder):
    deliver(inbox, (1, JAN, None))
    update_quality_report(inbox, folder)
    simulate_crash_before_commit(folder, 0)
    deliver(inbox, (2, JAN, "1"))
    report_df = update_quality_report(inbox, folder)
    assert collect_tuples(
        report_df.select("row_count", "null_ids", "null_statuses")
    ) == [(2, 1, 1)]


@pytest.mark.parametrize("services_first", [True, False])
def test_services_match_within_one_week_in_either_order(
    spark, inbox, folder, services_first
):
    listed_at = datetime(2024, 1, 10, 12)
    offsets = {
        "TOO EARLY": -WEEK - INSTANT,
        "EARLY": -WEEK,
        "LATE": WEEK,
        "TOO LATE": WEEK + INSTANT,
    }
    base_record = {"facid": "1", "snapshot_date": JAN}
    service_records = [
        dict(base_record, type_of_service=k, received_at=listed_at + v)
        for k, v in offsets.items()
    ]
    services_inbox = Inbox(spark, f"{inbox.folder}_services", TABLE_SCHEMAS[SERVICES])
    deliveries = [
        (services_inbox, table(spark, SERVICES, batch))
        for batch in (service_records[:2], service_records[2:])
    ]
    registry_df = registry(spark, *[{"facid": "1", "received_at": listed_at}] * 2)
    deliveries.insert(2 if services_first else 0, (inbox, registry_df))
    for source in (inbox, services_inbox):
        local(source.folder).mkdir()

    for index, (target_inbox, batch_df) in enumerate(deliveries):
        if index == 2:
            simulate_crash_before_commit(folder, 1)
        target_inbox.deliver(batch_df)
        counts_df = ServiceMatcher(services_inbox, inbox, folder).update()
    expected = [
        ("TOO EARLY", 1, 0),
        ("EARLY", 1, 1),
        ("LATE", 1, 1),
        ("TOO LATE", 1, 0),
    ]
    assert_rows(counts_df.select("service", "service_rows", "confirmed_rows"), expected)


def test_retains_unmatched_service_while_registry_stream_lags(spark, inbox, folder):
    services_inbox = Inbox(spark, f"{inbox.folder}_services", TABLE_SCHEMAS[SERVICES])

    def process_batch(service_month, registry_month, facility_id):
        service_record = {
            "facid": "1",
            "snapshot_date": JAN,
            "received_at": datetime(2024, service_month, 1),
        }
        registry_record = {
            "facid": facility_id,
            "received_at": datetime(2024, registry_month, 1),
        }
        services_inbox.deliver(table(spark, SERVICES, [service_record]))
        inbox.deliver(registry(spark, registry_record))
        matcher = ServiceMatcher(services_inbox, inbox, folder)
        confirmed_count = matcher.update().first().confirmed_rows
        return (
            confirmed_count,
            matcher.coverage.read().filter("facid = '1'").count() > 0,
        )

    assert process_batch(2, 1, "other") == (0, False)
    assert process_batch(6, 2, "1") == (1, True)
    assert process_batch(9, 3, "other") == (1, False)
