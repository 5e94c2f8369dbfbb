"""Tests for the output and exactly-once semantics of the batch write jobs."""

from datetime import datetime

import pytest

from almoner import Warehouse, open_database, read_requests
from almoner.changes import deletions, entries, renumbering, volunteers
from almoner.changes.balance_refresh import run_refresh_fund_balance
from almoner.changes.campaign_setup import run_setup_campaigns
from almoner.changes.change import RefusedInput
from almoner.changes.dispatch import run_dispatch_requests
from almoner.session import map_concurrently
from tests.one_by_one import SequentialReplay
from tests.support import (
    Stopped,
    add_file,
    as_records,
    assert_same_rows,
    records,
    request_log,
    statuses,
    stopping_at_publication,
    sorted_tuples,
)

# Maps each job to the request kinds it handles.
JOBS = {
    entries.run_create_campaigns: ["create_campaign"],
    entries.run_add_events: ["add_event"],
    entries.run_add_campaign_expenses: ["add_expense"],
    entries.run_add_donations: ["add_donation"],
    volunteers.run_register_volunteers: ["register_volunteer"],
    volunteers.run_enroll_volunteers: ["enroll_volunteer"],
    deletions.run_delete_campaigns: ["delete_campaign"],
    deletions.run_delete_unreferenced: [
        "delete_event",
        "delete_volunteer",
        "delete_donor",
        "delete_member",
    ],
    renumbering.run_cascade_key_updates: ["renumber_campaign", "renumber_volunteer"],
}


def assert_tables_match_sequential_replay(spark, output, tables, requests):
    """Assert that the warehouse matches a sequential replay of the requests, with no other changes."""
    expected = SequentialReplay({**tables, "requests": requests}).tables
    warehouse = Warehouse(spark, output)
    initial_tables = SequentialReplay({**tables, "requests": []}).tables
    assert all(
        name in warehouse or rows == initial_tables[name]
        for name, rows in expected.items()
    )
    written_tables = [name for name in expected if name in warehouse]
    for name, rows in map_concurrently(
        spark, lambda name: records(warehouse.table(name)), written_tables
    ).items():
        assert_same_rows(rows, expected[name])


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_job_applies_requests_exactly_once_across_failure_and_rerun(
    spark, messy, messy_rows, output, job
):
    with stopping_at_publication(published=False), pytest.raises(Stopped):
        job(spark, messy, output)
    assert Warehouse(spark, output).version.number == 0

    outcomes = records(job(spark, messy, output))
    published_version = Warehouse(spark, output).version
    assert_same_rows(records(job(spark, messy, output)), outcomes)
    assert Warehouse(spark, output).version == published_version

    log = {
        row["request_id"]: row
        for row in as_records("requests", messy_rows["requests"])
        if row["kind"] in JOBS[job]
    }
    assert sorted(row["request_id"] for row in outcomes) == sorted(log)
    applied = [
        log.pop(row["request_id"])
        for row in outcomes
        if row["status"] in ("accepted", "deleted")
    ]
    rejected = [
        {**log[row["request_id"]], "reason": row["status"]}
        for row in outcomes
        if row["request_id"] in log
    ]
    assert applied and rejected
    assert_tables_match_sequential_replay(spark, output, messy_rows, applied)
    assert_same_rows(
        records(Warehouse(spark, output).table("quarantined_requests")), rejected
    )


SETUP_REQUESTS = request_log(
    (
        "create_campaign",
        {
            "name": "Ponds",
            "amount": "1.005",
            "expense_date": "t",
            "expense_type": "Launch",
        },
    ),
    ("create_campaign", {"amount": "lots"}),
    ("setup_register", {"parent_request_id": 1, "name": "Newcomer"}),
    ("setup_enroll", {"parent_request_id": 1, "volunteer_id": 5}),
    (
        "setup_event",
        {"parent_request_id": 1, "name": "Dig", "event_time": "2025-08-01 10:00:00"},
    ),
    ("setup_event", {"parent_request_id": 2}),
    ("setup_enroll", {"parent_request_id": 1, "volunteer_id": 5}),
    ("setup_schedule", {"parent_request_id": 5, "volunteer_id": 4}),
    ("setup_schedule", {"parent_request_id": 6, "volunteer_id": 5}),
)


@pytest.mark.parametrize("first_delivery", [len(SETUP_REQUESTS), 5])
def test_campaign_setup_populates_eight_tables_even_with_late_steps(
    spark, export, output, first_delivery
):
    initial_tables = {
        "campaigns": [(10,)],
        "volunteers": [(4, "Idle", 9, "wrong"), (5, "Keen", 2, "Beginner")],
    }
    folder = export(**initial_tables, requests=SETUP_REQUESTS[:first_delivery])
    run_setup_campaigns(spark, folder, output)
    add_file(folder, "requests", SETUP_REQUESTS)
    assert statuses(run_setup_campaigns(spark, folder, output)) == [
        *("accepted", "bad_value", "accepted", "accepted", "accepted"),
        *("no_parent", "duplicate", "accepted", "no_parent"),
    ]
    assert_tables_match_sequential_replay(spark, output, initial_tables, SETUP_REQUESTS)


def test_request_is_not_reapplied_by_another_job(spark, export, output):
    folder = export(requests=SETUP_REQUESTS)
    run_setup_campaigns(spark, folder, output)
    assert entries.run_create_campaigns(spark, folder, output).count() == 0
    assert open_database(spark, output).campaigns.count() == 1


def test_scheduling_checks_availability_against_pre_batch_state(spark, export, output):
    log = request_log(
        *(
            ("schedule_volunteer", {"event_id": 1, "volunteer_id": volunteer})
            for volunteer in (1, 2, 1)
        )
    )
    folder = export(
        org_events=[(1,)],
        volunteers=[(1,), (2,)],
        holds=[(9, 1)],
        participates_in=[(9, 1)],
        requests=log,
    )
    assert statuses(volunteers.run_schedule_volunteers(spark, folder, output)) == [
        "accepted",
        "accepted",
        "duplicate",
    ]
    assert sorted_tuples(open_database(spark, output).scheduled_for) == [(1, 1), (2, 1)]


def test_deleted_id_is_not_reused(spark, export, output):
    log = request_log(
        ("delete_campaign", {"campaign_id": 8}),
        ("create_campaign", {"expense_date": "t"}),
    )
    folder = export(campaigns=[(3,), (8,)], requests=log)
    deletions.run_delete_campaigns(spark, folder, output)
    outcomes_df = entries.run_create_campaigns(spark, folder, output)
    assert sorted_tuples(outcomes_df, "campaign_id", "expense_date") == [
        (9, datetime(2025, 6, 10))
    ]
    assert sorted_tuples(open_database(spark, output).campaigns, "campaign_id") == [
        (3,),
        (9,),
    ]


def test_enrollment_is_idempotent(spark, messy):
    db = open_database(spark, messy)
    requests_df = read_requests(spark, messy)
    change = volunteers.enroll_volunteers(db, requests_df)
    assert "accepted" in statuses(change.outcomes)
    assert "accepted" not in statuses(
        volunteers.enroll_volunteers(change.applied_to(db), requests_df).outcomes
    )


@pytest.mark.parametrize(
    "job", [volunteers.run_upsert_volunteers, run_refresh_fund_balance]
)
def test_incremental_merge_matches_single_batch(
    spark, export, messy, messy_rows, output, job
):
    folder = export(**{**messy_rows, "requests": messy_rows["requests"][::2]})
    job(spark, folder, output)
    add_file(folder, "requests", messy_rows["requests"][1::2])
    job(spark, folder, output)
    assert_same_rows(records(job(spark, folder, output)), records(job(spark, messy)))


@pytest.mark.parametrize("refresh_first", [True, False])
def test_balance_counts_donation_once_regardless_of_job_order(
    spark, export, output, refresh_first
):
    folder = export(
        campaigns=[(1,)],
        requests=request_log(("add_donation", {"campaign_id": 1, "amount": "5"})),
    )
    if refresh_first:
        run_refresh_fund_balance(spark, folder, output)
    entries.run_add_donations(spark, folder, output)
    assert sorted_tuples(
        run_refresh_fund_balance(spark, folder, output), "campaign_id", "inflow"
    ) == [(1, 5)]
    assert sorted_tuples(open_database(spark, output).funds, "amount") == [(5,)]


def test_strict_mode_publishes_nothing_when_a_request_is_rejected(
    spark, export, output
):
    folder = export(
        requests=request_log(
            ("add_donation", {"amount": "5"}), ("add_donation", {"donor_id": 1})
        )
    )
    with pytest.raises(RefusedInput, match="request 2 .* unknown_donor"):
        entries.run_add_donations(spark, folder, output, strict=True)
    assert Warehouse(spark, output).version.number == 0


def test_key_updates_and_deletes_support_any_entity(spark, database):
    db = database(
        offices=[("Old",), ("Busy",), ("Shut",)],
        works_at=[("Old", 1)],
        incurs=[(1, "Busy")],
    )
    requests_df = spark.sql(
        "VALUES (1, 'Old', 'New'), (2, 'Busy', 'Other'), (3, 'Shut', 'Old')"
    )
    requests_df = requests_df.toDF("request_id", "location", "new_location").selectExpr(
        "*", "'office' AS kind"
    )

    key_update = renumbering.renumber_keys(db, {"location": requests_df})
    assert statuses(key_update.outcomes) == ["accepted", "blocked", "bad_new_id"]
    assert sorted_tuples(key_update.applied_to(db).works_at) == [("New", 1)]
    deletion = deletions.delete_records(db, {"location": requests_df})
    assert statuses(deletion.outcomes) == ["referenced", "referenced", "deleted"]
    assert sorted_tuples(deletion.applied_to(db).offices, "location") == [
        ("Busy",),
        ("Old",),
    ]


def test_dispatch_rerun_overwrites_batch_tables(spark, export, output):
    log = request_log(
        ("add_event", {}), ("view_donor", {}), ("add_event ", {}), (None, {})
    )
    run_dispatch_requests(spark, export(requests=log * 2), output)
    warehouse = Warehouse(spark, output)
    assert sorted_tuples(warehouse.table("add_event_batch"), "request_id") == [(1,)]
    assert sorted_tuples(warehouse.table("quarantined_choices"), "request_id") == [
        (3,),
        (4,),
    ]

    run_dispatch_requests(spark, export(requests=log[1:2]), output)
    warehouse = Warehouse(spark, output)
    assert [
        warehouse.table(f"{kind}_batch").count() for kind in ("add_event", "view_donor")
    ] == [0, 1]
