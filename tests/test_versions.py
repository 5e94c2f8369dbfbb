"""Test supporter deduplication, version diffs, and jobs that share a warehouse."""

import shutil

import pytest

from almoner import Warehouse, open_database
from almoner.changes.deletions import run_delete_campaigns
from almoner.changes.differences import run_diff_database_versions
from almoner.changes.entries import run_add_donations
from almoner.changes.loading import run_load_database
from almoner.changes.merging import run_merge_duplicate_supporters
from almoner.changes.volunteers import run_enroll_volunteers
from almoner.sources.warehouse import VersionMismatchError
from almoner.streaming.intake import (
    run_stream_donation_intake,
    run_stream_volunteer_counters,
)
from almoner.streaming.totals import run_stream_fund_balance
from tests.support import add_file, request_log, sorted_tuples


def test_merge_reassigns_rows_to_lowest_id_per_role(spark, export, output, any_size):
    # All names and contact details are fictional.
    email = "ann@example.org"
    export_dir = export(
        donors=[
            (1, "Ann Lee", email, "GOLD"),
            (4, "ann lea", email),
            (9, "Anne Lee ", email),
            (2, "Bob Lee-Smith", email),
        ],
        members=[(3, "Ann Lee", email)],
        volunteers=[
            (5, "Cy", 1, "x", "555"),
            (6, "Cy", 7, None, "555"),
            (7, "Di", 0, None, "n/a"),
            (8, "Di", 0, None, "n/a"),
        ],
        funds=[
            (1, None, 1, 5),
            (2, None, 4, 5),
            (3, None, 4, 5),
            (4, None, 2, 5),
            (5, None, None, 5),
        ],
        participates_in=[
            (1, 5),
            (1, 5),
            (1, 6),
            (None, 5),
            (None, 6),
            (2, 6),
            (2, 6),
            (1, 7),
            (1, 7),
        ],
        scheduled_for=[(6, 1)],
    )
    merges = sorted_tuples(run_merge_duplicate_supporters(spark, export_dir, output))
    assert merges == [("donor", 1, [4, 9], 2, 3), ("volunteer", 5, [6], 5, 4)]
    assert (
        sorted_tuples(run_merge_duplicate_supporters(spark, export_dir, output)) == []
    )

    db = open_database(spark, output)
    assert (
        sorted_tuples(db.donors, "donor_id", "tier") == [(1, "GOLD"), (2, None)]
        and db.members.count() == 1
    )
    assert sorted_tuples(db.volunteers, "volunteer_id", "num_participated_in", "tier")[
        0
    ] == (5, 1, "x")
    assert sorted_tuples(db.funds, "deposit_id", "donor_id") == [
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 2),
        (5, None),
    ]
    assert sorted_tuples(db.participates_in) == [
        (None, 5),
        (1, 5),
        (1, 7),
        (1, 7),
        (2, 5),
    ]
    assert sorted_tuples(db.scheduled_for) == [(5, 1)] and db.last_id("donors") == 9


def test_version_diff_reports_row_level_changes(spark, export, output, any_size):
    old_dir = export(
        donors=[(1, "Ann", None, "GOLD"), (2, None), (3, "é"), (4, "Gone")],
        offices=[("Hall", 5)],
        holds=[(1, 2), (1, 2), (None, 3)],
        incurs=[(1, None, 2, None)],
    )
    new_dir = export(
        donors=[(1, None, "Ann", "gold"), (2, None), (3, "é"), (5, "Gone")],
        offices=[("Hall", 5), ("hall", 5)],
        holds=[(1, 2), (None, 3), (None, 3)],
        incurs=[(1, None, None, 2)],
    )
    assert sorted_tuples(
        run_diff_database_versions(spark, old_dir, output, new_dir).where(
            "table_name <> 'incurs'"
        )
    ) == [
        ("donors", ["1"], "updated", ["contact_info", "name", "tier"]),
        ("donors", ["3"], "updated", ["name"]),
        ("donors", ["4"], "deleted", []),
        ("donors", ["5"], "inserted", []),
        ("offices", ["hall"], "inserted", []),
    ]
    warehouse = Warehouse(spark, output)
    assert sorted_tuples(warehouse.table("changed_incurs"), "change", "record_key") == [
        ("deleted", ["1", None, "2", None]),
        ("inserted", ["1", None, None, "2"]),
    ]
    assert sorted_tuples(
        warehouse.table("changed_donors")
        .selectExpr("old.tier", "new.tier AS now")
        .dropna()
    ) == [("GOLD", "gold")]


def test_version_diff_reports_only_net_changes_from_request_log(spark, export, output):
    requests = request_log(
        ("register_volunteer", {"name": "Brief"}),
        ("delete_volunteer", {"volunteer_id": 2}),
        ("renumber_volunteer", {"volunteer_id": 1, "new_volunteer_id": 9}),
    )
    assert sorted_tuples(
        run_diff_database_versions(
            spark, export(volunteers=[(1, "Ann")], requests=requests), output
        )
    ) == [
        ("volunteers", ["1"], "deleted", []),
        ("volunteers", ["9"], "inserted", []),
    ]


def enrolments(*pairs):
    return request_log(
        *(
            (
                "enroll_volunteer",
                {"volunteer_id": volunteer_id, "campaign_id": campaign_id},
            )
            for volunteer_id, campaign_id in pairs
        )
    )


def test_deposit_stream_reads_warehouse_until_funds_table_is_modified(
    spark, export, output, tmp_path
):
    requests = request_log(
        ("add_donation", {"campaign_id": 1, "amount": "5"}),
        ("delete_campaign", {"campaign_id": 2}),
    )
    export_dir = export(
        campaigns=[(1,), (2,)],
        funds=[(1, 1, None, 10), (2, 2, None, 70)],
        requests=requests,
    )
    run_enroll_volunteers(spark, export_dir, output)
    assert sorted_tuples(
        run_stream_fund_balance(spark, output, output), "campaign_id", "inflow"
    ) == [(1, 10), (2, 70)]
    for job in (run_stream_donation_intake, run_delete_campaigns):
        job(spark, output, output)
        for source, target in (
            (export_dir, output),
            (output, str(tmp_path / "elsewhere")),
        ):
            with pytest.raises(VersionMismatchError, match="funds"):
                run_stream_fund_balance(spark, source, target)


def test_warehouse_is_relocatable_but_rejects_export_appends_after_ids_are_assigned(
    spark, export, output, tmp_path
):
    export_dir = export(
        funds=[(1, None, None, 10)],
        requests=request_log(("add_donation", {"amount": "5"})),
    )
    run_add_donations(spark, export_dir, output)
    moved_dir = str(shutil.move(output, tmp_path / "moved"))
    assert sorted_tuples(
        open_database(spark, moved_dir).funds, "deposit_id", "amount"
    ) == [(1, 10), (2, 5)]
    add_file(export_dir, "funds", [(2, None, None, 99)])
    with pytest.raises(VersionMismatchError, match="ids may repeat"):
        open_database(spark, moved_dir).funds.count()
