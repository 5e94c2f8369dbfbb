"""Test the reports against hand-computed results for a small charity dataset and for edge cases."""

from datetime import datetime
from decimal import Decimal

import pytest

from almoner import Database, Warehouse, open_database
from almoner.plans import views
from almoner.plans.campaigns import events, overview
from almoner.plans.donors import rankings
from almoner.plans.finance import balances, costs, giving
from almoner.plans.volunteers import schedules
from almoner.quality import integrity
from tests.support import (
    records,
    sql_file,
    sql_rows,
    sql_tuples,
    sorted_tuples,
    write_export,
)

# All data for this charity is fictional.
CHARITY_TABLES = {
    "campaigns": [
        (1, 1200, "Ponds", "", "2024-03-01", "2024-04-10"),
        (2, 4000, "Owls", "", "2024-05-01", "2024-07-01"),
    ],
    "org_events": [
        (1, "Dig", "Marsh", "", "2024-03-09 10:00", 450),
        (2, "Count", "Marsh", "", "2024-03-23 09:00", 0),
        (3, "Count", "Brook", "", "2024-03-23 14:00", 0),
        (4, "Dinner", "Hall", "", "2024-05-18 19:00", 6100),
    ],
    "holds": [(1, 1), (1, 2), (1, 3), (2, 4)],
    "volunteers": [(1, "Ann", 3), (2, "Bob", None), (3, "Cy", 5)],
    "participates_in": [(1, 1), (1, 3), (2, 1), (2, 2), (2, 3)],
    "scheduled_for": [(1, 1), (3, 1), (1, 2), (2, 4)],
    "members": [(1, "Di"), (2, "Bob"), (3, "Flo")],
    "donors": [(1, "Mill Ltd"), (2, "Di"), (3, "Ed"), (4, "Flo")],
    "funds": [
        (1, 1, 1, 1500),
        (2, 2, 1, 3000),
        (3, 2, 2, 250),
        (4, 2, 3, 4000),
        (5, 2, 3, "100.50"),
    ],
    "employees": [(1, "Gus"), (2, "Hal")],
    "manages": [(1, 1), (1, 2), (2, 2)],
    "expenses": [
        (1, 1200, None, "", "Launch"),
        (2, 900, None, "", "Tools"),
        (3, 4000, None, "", "Launch"),
        (4, 1800, None, "", "Rent"),
        (5, None, None, "", "Quote"),
    ],
    "incurs": [(1, None, 1), (2, None, 1), (3, None, 2), (4, "Head office")],
}

EXPECTED_RESULTS = {
    "Q1": [("Owls", 6100), ("Ponds", 450)],
    "Q2": [("Owls", 4000)],
    "Q3": [("Di",)],
    "Q4": [
        ("Gus", "Owls", "Dinner"),
        ("Gus", "Ponds", "Count"),
        ("Gus", "Ponds", "Count"),
        ("Gus", "Ponds", "Dig"),
        ("Hal", "Owls", "Dinner"),
    ],
    "Q5": [("Mill Ltd", 4500)],
    "Q6": [("Owls", 3), ("Ponds", 2)],
    "Q7": [("Dig", 450), ("Dinner", 6100)],
    "Q8": [("Launch", 5200), ("Quote", None), ("Rent", 1800), ("Tools", 900)],
    "Q9": [("Owls", 61), ("Ponds", 40)],
    "Q10": [("Ann", 3), ("Bob", None), ("Cy", 5)],
    "Q11": [("Mill Ltd", "Owls"), ("Mill Ltd", "Ponds")],
    "Q12": [("Owls", 4000), ("Ponds", 2100)],
}


@pytest.fixture(scope="module")
def charity(spark, tmp_path_factory):
    return open_database(
        spark, write_export(tmp_path_factory.mktemp("charity"), **CHARITY_TABLES)
    )


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_standard_report(charity, name):
    assert (
        sorted_tuples(views.get_standard_report(charity, name.lower()))
        == EXPECTED_RESULTS[name]
    )


def test_unknown_report_raises_value_error(charity):
    with pytest.raises(ValueError, match="Q13"):
        views.get_standard_report(charity, "Q13")


@pytest.mark.parametrize(
    "name, order",
    [("Q8", ["Quote", "Launch", "Rent", "Tools"]), ("Q10", ["Bob", "Cy", "Ann"])],
)
def test_ordered_reports_sort_descending_with_nulls_first(
    charity, any_size, name, order
):
    assert [
        row[0] for row in views.get_standard_report(charity, name).collect()
    ] == order


def test_fund_balance_bars(charity):
    assert sorted_tuples(balances.fund_balance_bars(charity)) == [
        (1, 1500, 2100, 1, 2, 0, "-600.00 (Negative)"),
        (2, Decimal("7350.50"), 4000, 7, 4, 3, "3350.50"),
    ]


def test_reports_can_be_filtered_by_ids(spark, charity):
    available_df = schedules.available_volunteers(
        charity, spark.range(1, 3).toDF("event_id")
    )
    assert sorted_tuples(available_df, "event_id", "name") == [(2, "Cy")]
    (campaign,) = records(
        overview.campaign_state(charity, spark.range(2, 9).toDF("campaign_id"))
    )
    assert [entry["name"] for entry in campaign["volunteers"] + campaign["events"]] == [
        "Ann",
        "Bob",
        "Cy",
        "Dinner",
    ]


def test_upcoming_and_past_events_depend_on_as_of_time(charity):
    def get_events(report, *as_of):
        return sorted_tuples(
            report(charity, datetime(*as_of)), "campaign_name", "event_id", "event_rank"
        )

    assert get_events(events.upcoming_events, 2024, 3, 23, 14) == [("Ponds", 3, 1)]
    assert get_events(events.upcoming_events, 2024, 4, 10, 23) == [
        ("Ponds", None, None)
    ]
    assert get_events(events.past_events, 2024, 4, 10, 23) == []
    assert get_events(events.past_events, 2024, 4, 11) == [
        ("Ponds", 1, 1),
        ("Ponds", 2, 2),
        ("Ponds", 3, 3),
    ]


@pytest.mark.parametrize(
    "funds, leaders",
    [
        ([(1, None, 1, 5), (2, None, 2, 5)], [("A", 5), ("B", 5)]),
        ([(1, None, 1, -5)], [("A", -5)]),
        ([], [("A", None), ("B", None)]),
        ([(1, None, 1, 5), (2, None, 2, None)], []),
        ([(1, None, 1, 5), (2, None, None, 6)], []),
        ([(1, None, 1, 5), (2, None, 99, 5)], [("A", 5)]),
    ],
)
def test_top_donors_edge_cases(database, funds, leaders):
    assert (
        sorted_tuples(
            rankings.top_donors(database(donors=[(1, "A"), (2, "B")], funds=funds))
        )
        == leaders
    )


def test_average_campaign_cost_is_not_rounded(spark):
    campaigns_df = spark.range(50_000).selectExpr(
        "id AS campaign_id", "if(id = 0, 9.99, 10) AS cost"
    )
    assert (
        overview.above_average_campaigns(
            Database.of(spark, campaigns=campaigns_df)
        ).count()
        == 49_999
    )
    assert overview.above_average_campaigns(
        Database.of(spark, campaigns=campaigns_df.where("campaign_id > 0"))
    ).isEmpty()


def test_campaign_durations_truncate_toward_zero_and_ignore_dst(database):
    spans = [
        ("2024-01-01 23:00", "2024-01-02 01:00"),
        ("2024-01-03", "2024-01-01 12:00"),
        ("2024-09-08", "2024-09-09"),
    ]
    db = database(
        campaigns=[
            (campaign_id, None, str(campaign_id), None, *span)
            for campaign_id, span in enumerate(spans)
        ]
    )
    assert sorted_tuples(overview.campaign_durations(db)) == [
        ("0", 0),
        ("1", -1),
        ("2", 1),
    ]


@pytest.mark.parametrize(
    "overhead, shares",
    [(1, ["0.34", "0.33", "0.33"]), (-1, ["-0.33", "-0.33", "-0.34"])],
)
def test_allocate_overhead_assigns_remainder_cents_to_lowest_ids(
    database, overhead, shares
):
    db = database(
        campaigns=[(1,), (2,), (3,)],
        funds=[(i, i, None, 10, "2024-05-01") for i in (1, 2, 3)],
        expenses=[(1, overhead, "2024-01-01")],
        incurs=[(1, "Head office")],
    )
    assert [
        str(share)
        for _, share in sorted_tuples(
            costs.allocate_overhead(db), "campaign_id", "overhead_share"
        )
    ] == shares


def test_lowercasing_is_locale_independent(database):
    db = database(funds=[{"deposit_id": 1, "payment_method": " CRÉDIT İ "}])
    assert sorted_tuples(
        giving.giving_cube(db).where("rollup_level = 6"), "payment_method"
    ) == [("CRÉDIT İ".lower(),)]


def test_check_primary_keys_reports_null_and_duplicate_entity_keys(database):
    assert sorted_tuples(
        integrity.check_primary_keys(database(donors=[(1,), (1,), (2,), (None,)]))
    ) == [
        ("donors", None, None, "null_key", 1),
        ("donors", "1", None, "repeated_key", 2),
    ]


def test_report_requests_are_served_from_materialized_views(spark, any_export, output):
    outcomes = sorted_tuples(views.run_serve_report_requests(spark, any_export, output))
    row_counts = {
        name: len(sql_rows(any_export, sql_file(report).read_text(encoding="utf-8")))
        for name, report in views.STANDARD_REPORTS.items()
    }
    requests_sql = "SELECT DISTINCT request_id, upper(lookup_key) FROM requests WHERE kind = 'run_report'"
    requests = sql_tuples(any_export, requests_sql)
    assert outcomes == [
        (
            (request_id, "served", name, row_counts[name])
            if name in row_counts
            else (request_id, "unknown_report", None, None)
        )
        for request_id, name in sorted(requests)
    ]
    assert set(Warehouse(spark, output).version.tables) == {
        name for _, name in requests
    } & set(row_counts)
    assert spark.sql("SELECT * FROM q11").count() == row_counts["Q11"]
