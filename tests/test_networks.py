"""Test the graph-based reports against brute-force reference implementations."""

from collections import Counter
from datetime import datetime
from itertools import combinations, pairwise

import pytest

from almoner.plans.campaigns.network import run_campaign_flow_rank
from almoner.plans.donors.identities import run_resolve_supporter_identities
from almoner.plans.volunteers.schedules import run_volunteer_crews
from almoner.plans.volunteers.staffing import run_staff_upcoming_events
from tests import brute_force
from tests.support import LARGE_SCALE_CONF, settings, sql_tuples, sorted_tuples

SHIFTS_SQL = """
    SELECT DISTINCT volunteer_id, event_id FROM links
    JOIN volunteers USING (volunteer_id) JOIN org_events USING (event_id) WHERE kind = 'scheduled_for'
"""


def test_campaign_flow_rank_matches_brute_force(spark, any_export):
    donations = sql_tuples(
        any_export,
        """SELECT donor_id, campaign_id FROM funds JOIN donors USING (donor_id) JOIN campaigns USING (campaign_id)
           WHERE amount > 0 AND deposit_date IS NOT NULL ORDER BY donor_id, deposit_date, deposit_id""",
    )
    transitions = [
        (a, b)
        for (donor, a), (next_donor, b) in pairwise(donations)
        if donor == next_donor and a != b
    ]
    campaigns = [
        campaign
        for (campaign,) in sql_tuples(
            any_export, "SELECT campaign_id FROM campaigns ORDER BY 1"
        )
    ]
    scores = brute_force.page_rank(campaigns, Counter(transitions), 20)
    in_degree = Counter(b for _, b in transitions)
    out_degree = Counter(a for a, _ in transitions)
    assert sorted_tuples(run_campaign_flow_rank(spark, any_export)) == [
        (
            campaign,
            in_degree[campaign],
            out_degree[campaign],
            pytest.approx(scores[campaign], rel=1e-11),
        )
        for campaign in campaigns
    ]


def test_volunteer_crews_match_brute_force(spark, any_export):
    shifts = sql_tuples(any_export, SHIFTS_SQL)
    volunteers = [
        volunteer
        for (volunteer,) in sql_tuples(
            any_export, "SELECT volunteer_id FROM volunteers ORDER BY 1"
        )
    ]
    crews = brute_force.groups(
        volunteers,
        [
            (a, b)
            for (a, event_a), (b, event_b) in combinations(shifts, 2)
            if event_a == event_b
        ],
    )
    assert sorted_tuples(run_volunteer_crews(spark, any_export)) == [
        (
            volunteer,
            min(crew),
            len(crew),
            len({event for member, event in shifts if member in crew}),
        )
        for volunteer, crew in crews.items()
    ]


def test_identity_resolution_matches_brute_force(spark, any_export):
    supporters = {
        (role, supporter_id): (
            (name or "").strip(" ").lower(),
            (contact or "").strip(" ").lower(),
        )
        for role in ("donor", "member", "volunteer")
        for supporter_id, name, contact in sql_tuples(
            any_export, f"SELECT {role}_id, name, contact_info FROM {role}s"
        )
    }
    matches = [
        (a, b)
        for (a, (name, contact)), (b, (other_name, other_contact)) in combinations(
            supporters.items(), 2
        )
        if contact == other_contact
        and set(contact) & set("@0123456789")
        and name
        and other_name
        if brute_force.edit_distance(name, other_name) <= 2
    ]
    expected = [
        (*key, *min(cluster), len(cluster))
        for key, cluster in brute_force.groups(supporters, matches).items()
    ]
    assert sorted_tuples(run_resolve_supporter_identities(spark, any_export)) == sorted(
        expected
    )


def assert_staffing_is_valid_and_complete(export_dir, proposals):
    event_times = dict(
        sql_tuples(
            export_dir,
            "SELECT event_id, event_time FROM org_events WHERE event_time IS NOT NULL",
        )
    )
    enrolled = sql_tuples(
        export_dir,
        """SELECT h.event_id, v.volunteer_id FROM links h JOIN links p USING (campaign_id)
           JOIN volunteers v ON v.volunteer_id = p.volunteer_id
           WHERE h.kind = 'holds' AND p.kind = 'participates_in'""",
    )
    candidates = {
        (event, volunteer)
        for event, volunteer in enrolled
        if event_times.get(event, datetime.min) >= datetime(2025, 7, 1, 12)
    }
    shifts = sql_tuples(export_dir, SHIFTS_SQL)
    staff_counts = Counter(event for _, event in shifts)
    booked_days = {
        (volunteer, event_times[event].date())
        for volunteer, event in shifts
        if event in event_times
    }

    def can_assign(event, volunteer):
        return (
            staff_counts[event] < 5
            and (volunteer, event_times[event].date()) not in booked_days
        )

    for event, volunteer, day in proposals:
        assert (
            (event, volunteer) in candidates
            and day == event_times[event].date()
            and can_assign(event, volunteer)
        )
        staff_counts[event] += 1
        booked_days.add((volunteer, day))
    assert not [pair for pair in candidates if can_assign(*pair)]


def test_staffing_is_valid_and_complete(spark, any_export):
    assert_staffing_is_valid_and_complete(
        any_export, sorted_tuples(run_staff_upcoming_events(spark, any_export))
    )


def test_staffing_fills_event_from_mostly_booked_roster_regardless_of_partitioning(
    spark, export
):
    export_dir = export(
        org_events=[
            {"event_id": event, "event_time": "2025-08-01 10:00"} for event in (1, 2)
        ],
        volunteers=[(volunteer,) for volunteer in range(150)],
        holds=[(7, 1)],
        participates_in=[(7, volunteer) for volunteer in range(150)],
        scheduled_for=[(volunteer, 2) for volunteer in range(150) if volunteer % 20],
    )
    proposals = sorted_tuples(run_staff_upcoming_events(spark, export_dir))
    assert len(proposals) == 5
    assert_staffing_is_valid_and_complete(export_dir, proposals)
    with settings(spark, LARGE_SCALE_CONF):
        assert sorted_tuples(run_staff_upcoming_events(spark, export_dir)) == proposals
