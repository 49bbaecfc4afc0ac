"""Tests for history tables with late-arriving, duplicate and interrupted updates."""

import pytest

from careroll.errors import JOB_FAILURES
from careroll.operators.facilities import get_snapshot_facilities, get_listings
from careroll.operators.timeline import Calendar, filter_by_snapshot_date
from careroll.plans.history.master import MasterTable
from careroll.plans.history.tables import backfill_summaries, build_scd2_versions
from tests.support import FEB, JAN, MAR, assert_rows, inject_task_failure, registry

MASTER_ROWS = [("1", None, JAN, MAR, 3, True), ("2", "Elm", JAN, MAR, 2, True)]
MASTER_ROWS += [("3", "Fir", FEB, FEB, 1, False)]


@pytest.fixture(scope="module")
def snapshots(spark):
    rows = [(JAN, "1", "Oak"), (FEB, "1", "Oak"), (MAR, "1", None)]
    rows += [(JAN, "2", "Elm"), (MAR, "2", "Elm"), (FEB, "3", "Fir")]
    columns = ("snapshot_date", "facid", "facname")
    return registry(
        spark, *[dict(zip(columns, row), county_name="North") for row in rows]
    )


def read_names_and_dates(master):
    return master.read().drop("facility_type", "county", "license_status")


def test_merge_is_idempotent_and_order_independent(spark, snapshots, tmp_path):
    master = MasterTable(spark, str(tmp_path))
    for snapshot_date in (FEB, MAR, JAN, FEB):
        master.merge(
            get_snapshot_facilities(filter_by_snapshot_date(snapshots, snapshot_date)),
            snapshot_date,
        )
    assert_rows(read_names_and_dates(master), MASTER_ROWS)


def test_restart_after_failed_merge_applies_each_snapshot_once(
    spark, snapshots, tmp_path
):
    master = MasterTable(spark, str(tmp_path))
    master.merge(get_snapshot_facilities(filter_by_snapshot_date(snapshots, JAN)), JAN)
    with pytest.raises(JOB_FAILURES):
        master.merge(
            inject_task_failure(
                get_snapshot_facilities(filter_by_snapshot_date(snapshots, FEB))
            ),
            FEB,
        )
    restarted = MasterTable(spark, str(tmp_path))
    assert (restarted.read().count(), restarted.merged_dates()) == (2, [JAN])
    restarted.catch_up(snapshots)
    assert_rows(read_names_and_dates(restarted), MASTER_ROWS)


def test_scd2_version_closes_when_facility_is_absent(snapshots):
    versions_df = build_scd2_versions(
        get_listings(snapshots), Calendar.of(snapshots), ["facility_name"]
    )
    assert_rows(
        versions_df,
        [
            ("1", 1, "Oak", JAN, MAR),
            ("1", 2, None, MAR, None),
            ("2", 1, "Elm", JAN, FEB),
            ("2", 2, "Elm", MAR, None),
            ("3", 1, "Fir", FEB, MAR),
        ],
    )


def test_partial_backfill_preserves_other_dates(snapshots, tmp_path):
    listings_df = get_listings(snapshots)
    calendar = Calendar.of(snapshots)
    output_dir = str(tmp_path)
    columns = ("snapshot_date", "total_facilities", "total_change")
    backfill_summaries(listings_df, calendar, output_dir)
    history_df = backfill_summaries(
        listings_df.filter("facility_id <> '3'"), calendar, output_dir, [FEB]
    )
    assert_rows(
        history_df.select(*columns), [(JAN, 2, None), (FEB, 1, -1), (MAR, 2, 0)]
    )
    history_df = backfill_summaries(
        listings_df.filter("facility_id = '2'"), calendar, output_dir, [FEB]
    )
    assert_rows(history_df.select(*columns), [(JAN, 2, None), (MAR, 2, 0)])
