"""Test report boundary conditions against hand-calculated expected results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from almoner.jobs import find_jobs
from tests.support import request_log, sorted_tuples

JOBS = find_jobs()


@pytest.fixture
def report(spark, export):
    return lambda job_name, *columns, **tables: sorted_tuples(
        JOBS[job_name](spark, export(**tables)), *columns
    )


def deposits(*rows):
    """Build deposit rows from (campaign, donor, amount, time, method) tuples, with sequential IDs starting at 1."""
    return [(deposit_id, *row) for deposit_id, row in enumerate(rows, 1)]


def events(*times, takings=None):
    return [
        (event_id, None, None, None, time, takings)
        for event_id, time in enumerate(times, 1)
    ]


def test_conform_types_handles_boundary_values(report):
    cases = [
        ("amount", " -0.005 ", "ok", Decimal("-0.01")),
        ("amount", "9999999999999.994", "ok", Decimal("9999999999999.99")),
        ("amount", "9999999999999.995", "overflow", None),
        ("amount", "", "malformed", None),
        ("num_participated_in", "-2147483648", "ok", -(2**31)),
        ("num_participated_in", "2147483648", "overflow", None),
        ("start_date", "2023-02-29", "malformed", None),
        ("event_time", "2024-02-29 24:00:00", "malformed", None),
        ("tier", "🌱" * 50, "ok", None),
        ("tier", " " * 51, "too_long", None),
    ]
    requests = request_log(
        *(("add_expense", {field: raw_value}) for field, raw_value, *_ in cases)
    )
    result = report(
        "conform_types", "request_id", "outcome", "number_value", requests=requests
    )
    assert [row[1:] for row in result] == [case[2:] for case in cases]


def test_numeric_lookup_key_matches_id_not_name(report):
    requests = request_log(
        *(
            ("view_volunteer", {"lookup_key": key})
            for key in ("002", "7", " 2", "Ann", "ann", "9" * 20)
        )
    )
    tables = {
        "volunteers": [(1, "7"), (2, "Ann"), (3, "Ann")],
        "participates_in": [(1, 1), (1, 2), (1, 2), (1, 3), (5, 3)],
    }
    result = report(
        "volunteer_history",
        "lookup_key",
        "volunteer_id",
        campaigns=[(1,)],
        requests=requests,
        **tables,
    )
    assert result == [("002", 2), ("Ann", 2), ("Ann", 3)]


def test_donor_history_ranks_null_dates_first_and_ties_equally(report):
    days = ["2025-01-01", "2025-01-02", None, "2025-01-02"]
    funds = deposits(*((1, 1, 5, day) for day in days), (9, 1, 5, "2025-02-01"))
    requests = request_log(
        ("view_donor", {"donor_id": 1}), ("view_donor", {"donor_id": 1})
    )
    result = report(
        "donor_history",
        "deposit_id",
        "deposit_rank",
        campaigns=[(1,)],
        funds=funds,
        requests=requests,
    )
    assert result == [(1, 4), (2, 2), (3, 1), (4, 2)]


def test_totals_are_formatted_with_thousands_separators_and_two_decimals(report):
    amounts = [
        ("a", "0.5"),
        ("A", "-1234567.8"),
        (None, "999.99"),
        (None, "0.01"),
        ("none", None),
    ]
    expenses = [
        (expense_id, amount, None, None, kind)
        for expense_id, (kind, amount) in enumerate(amounts)
    ]
    result = report(
        "expense_breakdown", "expense_type", "total_text", expenses=expenses
    )
    assert result == [
        (None, "1,000.00"),
        ("A", "-1,234,567.80"),
        ("a", "0.50"),
        ("none", None),
    ]


def test_attribution_window_spans_event_date_through_day_fourteen(report):
    times = [
        "2025-02-28 23:59:59",
        "2025-03-01",
        "2025-03-15 23:59:59",
        "2025-03-16",
        None,
    ]
    funds = deposits(*((1, None, 2**n, time) for n, time in enumerate(times)))
    tables = {
        "org_events": events(
            "2025-03-01 20:00", "2025-03-01 20:00", "2025-03-01 08:00"
        ),
        "holds": [(1, 3), (1, 2), (1, 1)],
    }
    assert report(
        "attribute_deposits_to_events", campaigns=[(1,)], funds=funds, **tables
    ) == [
        (1, None, 3, 25),
        (1, 1, 2, 6),
    ]


def test_giving_lift_windows_split_at_start_of_post_date(report):
    times = [
        "2025-03-02 23:59",
        "2025-03-03",
        "2025-03-09 23:59",
        "2025-03-10",
        "2025-03-16 23:59",
        "2025-03-17",
    ]
    funds = deposits(*((1, None, 2**n, time) for n, time in enumerate(times)))
    tables = {"website_posts": [(1, "2025-03-10 18:00")], "updates": [(1, 1), (1, 1)]}
    assert report("post_giving_lift", campaigns=[(1,)], funds=funds, **tables) == [
        (1, 1, 2, 2, 6, 24, 18)
    ]


def test_campaigns_sharing_an_endpoint_overlap(report):
    date_ranges = [
        ("2025-01-01", "2025-02-01"),
        ("2025-02-01", "2025-03-01"),
        ("2025-03-01", "2025-01-01"),
        ("2025-01-01", None),
    ]
    result = report(
        "manager_workload",
        campaigns=[
            (campaign_id, None, None, None, *dates)
            for campaign_id, dates in enumerate(date_ranges, 1)
        ],
        employees=[(1, "Busy"), (2, "Idle")],
        manages=[(1, 1), (1, 2), (1, 3), (1, 4), (1, 9)],
        holds=[(1, 7), (2, 7), (2, None), (9, 8)],
        participates_in=[(1, 1), (2, 1), (3, 2)],
    )
    assert result == [(1, "Busy", 4, 1, 2, 2), (2, "Idle", 0, 0, 0, 0)]


BOUNDARY_TABLES = {
    "campaigns": [(1, 5, "Ponds"), (2, None, "Quiet")],
    "funds": deposits(
        (1, 1, 10, "2025-01-02 23:59"),
        (1, 1, 6, "2025-01-01"),
        (1, None, None, "2025-01-03"),
        (1, 2, 4, None),
    ),
    "expenses": [(1, 3, "2025-01-02"), (2, 8, None)],
    "incurs": [(1, None, 1), (1, None, 1), (9, None, 1)],
    "org_events": events(None, takings=50),
    "holds": [(1, 1), (1, 1), (1, 9), (2, 1)],
}


def test_scorecard_avoids_join_fan_out(report):
    assert report(
        "campaign_scorecard", manages=[(1, 1), (2, 1), (None, 1)], **BOUNDARY_TABLES
    ) == [
        (1, "Ponds", 4, 2, 20, 6, 2, 0, 2, 0, 0.3),
        (2, "Quiet", 0, 0, 0, 0, 1, 0, 0, 0, None),
    ]


def test_reconciliation_deduplicates_event_links_but_not_expense_links(report):
    assert report("reconcile_campaign_money", **BOUNDARY_TABLES) == [
        (1, 5, 6, 1, 50, 20, 30),
        (2, None, 0, None, 50, 0, 50),
    ]


def test_ledger_keeps_days_with_null_amounts_and_skips_null_dates(report):
    expected_days = [
        (date(2025, 1, 1), 6, 0, 6),
        (date(2025, 1, 2), 10, 6, 10),
        (date(2025, 1, 3), 0, 0, 10),
    ]
    assert report("campaign_daily_ledger", **BOUNDARY_TABLES) == [
        (1, *day) for day in expected_days
    ]


def test_ledger_is_exact_for_large_negative_and_null_values(report, any_size):
    max_amount = Decimal("9999999999999.99")
    funds = deposits(
        *[(1, None, max_amount, "2025-01-01")] * 10_000,
        *(
            (1, None, amount, "2025-01-02")
            for amount in ("-1000000.01", "999999.99", None)
        ),
        *[
            (None, None, 5, "2025-01-02"),
            (9, None, 5, "2025-01-02"),
            (1, None, 5, None),
        ],
    )
    tables = {
        "expenses": [(1, -max_amount, "2025-01-03")],
        "incurs": [(1, None, 1)] * 2 + [(None, None, 1)],
    }
    assert report("campaign_daily_ledger", campaigns=[(1,)], funds=funds, **tables) == [
        (1, date(2025, 1, 1), 10_000 * max_amount, 0, 10_000 * max_amount),
        (
            1,
            date(2025, 1, 2),
            Decimal("-0.02"),
            0,
            10_000 * max_amount - Decimal("0.02"),
        ),
        (
            1,
            date(2025, 1, 3),
            0,
            -2 * max_amount,
            10_002 * max_amount - Decimal("0.02"),
        ),
    ]


def test_empty_months_carry_balance_forward_and_count_as_prior_year_baseline(report):
    funds = deposits(
        (None, None, 10, "2024-01-31 23:59"), (None, None, 7, "2025-01-01")
    )
    result = report("monthly_cash_flow", funds=funds, expenses=[(1, 4, "2025-02-01")])
    assert len(result) == 14 and result[1] == (date(2024, 2, 1), 0, 0, 0, 10, None)
    assert result[-2:] == [
        (date(2025, 1, 1), 7, 0, 7, 17, 10),
        (date(2025, 2, 1), 0, 4, -4, 13, 0),
    ]


def test_tied_donors_share_lower_rfm_score(report):
    funds = deposits(
        *(
            (None, donor_id, amount, "2025-01-01")
            for donor_id, amount in enumerate([1, 2, 2, 2, 9, 0])
        )
    )
    result = report(
        "donor_rfm_scores",
        "total",
        "recency_score",
        "monetary_score",
        donors=[(n,) for n in range(6)],
        funds=funds,
    )
    assert result == [(1, 1, 1), *[(2, 1, 2)] * 3, (9, 1, 5)]


def test_donor_who_skips_a_year_is_active_but_not_retained(report):
    gifts = [
        (1, 1, "2020-12-31 23:59"),
        (1, 2, "2021-01-01"),
        (2, 4, "2020-01-01"),
        (2, 0, "2021-06-01"),
        (2, 8, "2022-01-01"),
    ]
    result = report(
        "donor_retention_cohorts",
        donors=[(1,), (2,)],
        funds=deposits(*((None, *gift) for gift in gifts)),
    )
    assert result == [
        (2020, 2020, 2, 2, 0, 5),
        (2020, 2021, 2, 1, 1, 2),
        (2020, 2022, 2, 1, 0, 8),
    ]


def test_streak_spans_year_boundary_and_ends_at_month_without_gift(report):
    amount_by_month = {
        "2024-08": 1,
        "2024-09": 1,
        "2024-12": 1,
        "2025-01": 2,
        "2025-02": 3,
        "2025-03": -1,
    }
    amount_by_month |= {"2025-04": 4, "2025-05": 4, "2025-06": 4}
    funds = deposits(
        *((None, 1, amount, f"{month}-28") for month, amount in amount_by_month.items())
    )
    assert report("monthly_giving_streaks", donors=[(1,)], funds=funds) == [
        (1, date(2024, 12, 1), date(2025, 2, 1), 3, 6, False),
        (1, date(2025, 4, 1), date(2025, 6, 1), 3, 12, True),
    ]


def test_top_donors_includes_all_ties_at_rank_five(report):
    funds = deposits(
        *(
            (1, donor_id, amount)
            for donor_id, amount in enumerate([30, 20, 20, 10, 8, 8, 4, 5])
        ),
        (1, 7, -5),
    )
    result = report(
        "top_donors_per_campaign",
        "donor_rank",
        "share",
        campaigns=[(1,)],
        donors=[(n,) for n in range(8)],
        funds=funds,
    )
    assert result == [(1, 0.3), (2, 0.2), (2, 0.2), (4, 0.1), (5, 0.08), (5, 0.08)]


def test_supporters_join_on_exact_name_and_ignore_null_volunteer_names(report):
    result = report(
        "donors_supporting_events",
        campaigns=[(1,)],
        org_events=events(None, None),
        donors=[(1, "Ann"), (2, "ann"), (3, "Bob"), (4, None), (5, "Ann")],
        members=[(1, "Ann"), (2, "Ann"), (3, "Bob"), (4, None)],
        volunteers=[(1, "Bob"), (2, None)],
        supports=[(1, 1), (2, 1), (2, 2), (2, 9), (3, 1), (4, 1)],
        funds=deposits((1, 1, None), (1, 2, 5), (1, 3, 5), (1, 4, 5), (9, 5, 5)),
    )
    assert result == [(1, "Ann", 2)]


def test_employee_at_two_offices_counts_fully_toward_both(report):
    result = report(
        "office_overhead",
        offices=[("A", 1), ("B", None), ("a", 2)],
        employees=[(1, None, 100), (2, None, None)],
        works_at=[("A", 1), ("A", 1), ("A", 2), ("B", 1), ("B", 9)],
        expenses=[(1, 3), (2, 10)],
        incurs=[(1, "A"), (1, "A"), (2, "B", None, 1)],
    )
    assert result == [
        ("A", 1, 2, 100, 6, 10),
        ("B", None, 1, 100, 10, 10),
        ("a", 2, 0, 0, 0, 0),
    ]


def test_events_exactly_four_hours_apart_do_not_conflict(report):
    event_rows = events(
        "2025-01-01 22:00",
        "2025-01-02 02:00",
        "2025-01-02 01:59:59",
        "2025-01-01 22:00",
        None,
    )
    result = report(
        "volunteer_schedule_clashes",
        volunteers=[(1,)],
        org_events=event_rows,
        scheduled_for=[(1, n) for n in range(6)],
    )
    assert result == [(1, 1, 3, 239), (1, 1, 4, 0), (1, 3, 2, 0), (1, 4, 3, 239)]


def test_deposits_six_days_apart_share_one_weekly_window(report):
    funds = deposits(
        (None, None, 1, "2025-03-01 23:59", " Cash"),
        (None, None, 2, "2025-03-07", "CASH"),
        (None, None, 4),
    )
    result = report("stream_weekly_giving", funds=funds)
    assert [total for *_, total in result] == [1] * 6 + [3] + [2] * 6 and result[6] == (
        date(2025, 3, 1),
        "cash",
        2,
        3,
    )


def test_streamed_deposits_without_campaign_are_netted_against_overhead(report):
    tables = {"expenses": [(1, 3), (2, 50)], "incurs": [(1, "Hall"), (2, None, 2)]}
    result = report(
        "stream_fund_balance",
        funds=deposits((None, None, 10, "2025-01-01"), (9, None, None)),
        **tables,
    )
    assert result == [(None, 1, 10, 3, 7, datetime(2025, 1, 1)), (9, 1, 0, 0, 0, None)]


def test_record_with_only_dangling_links_is_unlinked(report):
    result = report(
        "find_unlinked_records",
        campaigns=[(1,)],
        org_events=events(None, None, takings=5),
        holds=[(1, 1), (9, 1), (9, 2), (9, 2), (None, 2)],
        volunteers=[(1,)],
        expenses=[(1, 3), (2, 4)],
        incurs=[(1, "Nowhere", 1), (2, "Nowhere")],
    )
    assert result == [
        ("expenses", 2, 1, 4),
        ("org_events", 2, 3, 5),
        ("volunteers", 1, 0, None),
    ]


def test_duplicate_deposits_match_on_null_campaigns_but_not_null_donors(report):
    duplicate = (None, 1, 5, "2025-01-01", None)
    anonymous = (1, None, 5, "2025-01-01", "cash")
    funds = deposits(
        duplicate,
        anonymous,
        anonymous,
        duplicate,
        (None, 1, 5, "2025-01-01 00:00:01"),
        (*duplicate[:4], ""),
        duplicate,
    )
    assert report("find_double_entered_deposits", funds=funds) == [
        (4, 1, 1, 5),
        (7, 1, 1, 5),
    ]


def test_campaign_date_range_includes_full_start_and_end_days(report):
    date_ranges = [
        ("2025-03-01 18:00", "2025-03-31 06:00"),
        ("2025-03-01 10:00", "2025-03-01 09:00"),
        (None, "2025-03-31"),
    ]
    times = ["2025-02-28 23:59", "2025-03-01", "2025-03-31 23:59", "2025-04-01", None]
    result = report(
        "audit_campaign_dates",
        campaigns=[
            (campaign_id, None, None, None, *dates)
            for campaign_id, dates in enumerate(date_ranges, 1)
        ],
        funds=deposits(
            *((1, None, 1, time) for time in times), (3, None, 1, "1999-01-01")
        ),
        org_events=events("2025-04-01"),
        holds=[(1, 1), (1, 1)],
    )
    assert result == [(1, False, 1, 2, 0), (2, True, 0, 0, 0)]
