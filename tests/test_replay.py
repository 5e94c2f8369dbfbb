"""Test that replaying the request log exactly matches applying the requests sequentially."""

from itertools import pairwise
from unittest.mock import patch

from almoner import Warehouse, read_requests
from almoner.changes.replay.job import replay_next_batch, run_replay_request_log
from almoner.changes.replay.timeline import Timeline
from almoner.session import map_concurrently
from tests.one_by_one import SequentialReplay
from tests.support import assert_same_rows, records, request_log, statuses

# Each entry is (kind, fields, expected status). Campaign 3, event 2 and volunteer 3 are the next available ids.
SCENARIO_REQUESTS = [
    ("add_event", {"campaign_id": 3}, "unknown_campaign"),
    ("create_campaign", {"name": "New", "amount": "10"}, "accepted"),
    ("setup_event", {"parent_request_id": 2}, "accepted"),
    ("setup_schedule", {"parent_request_id": 3, "volunteer_id": 2}, "nobody_available"),
    ("renumber_volunteer", {"volunteer_id": 2, "new_volunteer_id": 3}, "accepted"),
    ("delete_donor", {"donor_id": 1}, "referenced"),
    ("delete_volunteer", {"volunteer_id": 1}, "referenced"),
    ("renumber_campaign", {"campaign_id": 2, "new_campaign_id": 1}, "bad_new_id"),
    ("delete_campaign", {"campaign_id": 1}, "deleted"),
    ("renumber_campaign", {"campaign_id": 2, "new_campaign_id": 1}, "accepted"),
    ("delete_donor", {"donor_id": 1}, "deleted"),
    ("add_donation", {"campaign_id": 1, "donor_id": 1}, "unknown_donor"),
    ("add_donation", {"campaign_id": 1, "amount": "5"}, "accepted"),
    ("renumber_campaign", {"campaign_id": 1, "new_campaign_id": 2}, "blocked"),
    ("register_volunteer", {"name": "First"}, "id_taken"),
    ("register_volunteer", {"name": "Second"}, "accepted"),
    ("setup_enroll", {"parent_request_id": 2, "volunteer_id": 4}, "accepted"),
    ("schedule_volunteer", {"event_id": 2, "volunteer_id": 4}, "accepted"),
    ("schedule_volunteer", {"event_id": 2, "volunteer_id": 3}, "nobody_available"),
    ("delete_event", {"event_id": 1}, "deleted"),
    ("schedule_volunteer", {"event_id": 1, "volunteer_id": 3}, "unknown_event"),
    ("delete_volunteer", {"volunteer_id": 1}, "deleted"),
    (
        "save_volunteer",
        {"volunteer_id": 1, "name": "Back", "num_participated_in": "2"},
        "inserted",
    ),
    ("enroll_volunteer", {"volunteer_id": 1, "campaign_id": 3}, "accepted"),
    ("view_donor", {"donor_id": 1}, "read_only"),
    ("help", {}, "invalid_choice"),
]

SCENARIO_TABLES = {
    "campaigns": [(1,), (2,)],
    "org_events": [(1,)],
    "volunteers": [(1,), (2,)],
    "donors": [(1,)],
    "funds": [(1, 1, 1, 20)],
    "holds": [(1, 1)],
    "participates_in": [(1, 1)],
    "requests": request_log(*((kind, fields) for kind, fields, _ in SCENARIO_REQUESTS)),
}


def assert_same_database(spark, output, outcomes_df, tables):
    expected = SequentialReplay(tables)
    db = Warehouse(spark, output).database
    assert_same_rows(records(outcomes_df), expected.outcomes.values())
    for name, rows in map_concurrently(
        spark, lambda name: records(db[name]), expected.tables
    ).items():
        assert_same_rows(rows, expected.tables[name])


def test_replay_applies_writes_in_order_across_restart(spark, export, output):
    export_dir = export(**SCENARIO_TABLES)
    assert replay_next_batch(
        Warehouse(spark, output, export_dir), read_requests(spark, export_dir), size=7
    )

    outcomes_df = run_replay_request_log(spark, export_dir, output)
    assert statuses(outcomes_df) == [status for _, _, status in SCENARIO_REQUESTS]
    assert_same_database(spark, output, outcomes_df, SCENARIO_TABLES)

    final_version = Warehouse(spark, output).version
    run_replay_request_log(spark, export_dir, output)
    assert Warehouse(spark, output).version == final_version


def test_replay_handles_messy_log_with_frequent_id_reuse(
    spark, export, messy_rows, output
):
    id_reuse_requests = []
    for unused_id in range(1000, 1200, 2):
        id_reuse_requests += [
            ("save_volunteer", {"volunteer_id": 999, "name": str(unused_id)}),
            (
                "renumber_volunteer",
                {"volunteer_id": 999, "new_volunteer_id": unused_id},
            ),
            ("save_volunteer", {"volunteer_id": unused_id + 1}),
            (
                "renumber_volunteer",
                {"volunteer_id": unused_id + 1, "new_volunteer_id": 999},
            ),
            (
                "renumber_volunteer",
                {"volunteer_id": 999, "new_volunteer_id": unused_id + 1000},
            ),
        ]
    interleaved = [
        {**request, "request_id": 3 * request["request_id"]}
        for request in request_log(*id_reuse_requests)
    ]
    tables = {**messy_rows, "requests": messy_rows["requests"] + interleaved}

    with patch.object(
        Timeline, "resolve", autospec=True, side_effect=Timeline.resolve
    ) as resolve_spy:
        outcomes_df = run_replay_request_log(spark, export(**tables), output)
    assert_same_database(spark, output, outcomes_df, tables)
    assert resolve_spy.call_count < 20


def test_long_renumber_chains_converge_in_few_passes_even_when_broken(
    spark, export, output
):
    def build_chain(entity, ids):
        return [
            (f"renumber_{entity}", {f"{entity}_id": old, f"new_{entity}_id": new})
            for old, new in pairwise(ids)
        ]

    forward_chain = build_chain("volunteer", range(100, 301))
    cyclic_chain = build_chain("volunteer", [1, 2] * 30)
    chain_with_delete = build_chain("volunteer", range(400, 460))
    chain_with_delete.insert(20, ("delete_volunteer", {"volunteer_id": 420}))
    enrolment = ("enroll_volunteer", {"volunteer_id": 300, "campaign_id": 50})
    tables = {
        "campaigns": [(1,)],
        "volunteers": [
            (1, "Restless"),
            (100, "Stopped"),
            (250, "In the way"),
            (400, "Deleted"),
        ],
        "participates_in": [(1, 100)],
        "requests": request_log(
            *forward_chain,
            *cyclic_chain,
            *chain_with_delete,
            *build_chain("campaign", range(1, 51)),
            enrolment,
        ),
    }
    with patch.object(
        Timeline, "resolve", autospec=True, side_effect=Timeline.resolve
    ) as resolve_spy:
        outcomes_df = run_replay_request_log(spark, export(**tables), output)
    assert_same_database(spark, output, outcomes_df, tables)
    assert resolve_spy.call_count <= 10
