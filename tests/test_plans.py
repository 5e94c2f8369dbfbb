"""Test physical plan properties that matter at scale but cannot be verified from results on small data."""

import re

import pytest

from almoner import open_database
from almoner.jobs import find_jobs
from almoner.operators.skew import lookup_join
from almoner.plans import views
from almoner.plans.campaigns.events import fundraiser_events
from almoner.plans.donors.statements import donor_annual_statements
from almoner.plans.finance.balances import fund_balance
from almoner.quality.integrity import check_foreign_keys, check_primary_keys
from tests.support import assert_same_rows, records, settings, sorted_tuples


@pytest.fixture
def db(spark, sample):
    return open_database(spark, sample)


@pytest.fixture
def plan(capsys):
    def capture_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize("name", views.STANDARD_REPORTS)
def test_standard_reports_avoid_python_cartesian_broadcast_and_window_operators(
    db, as_if_large, plan, name
):
    assert not re.search(
        "Python|Cartesian|Broadcast|Window", plan(views.get_standard_report(db, name))
    )


def test_fund_balance_uses_column_pruning_and_partial_aggregation(db, plan):
    physical_plan = plan(fund_balance(db))
    assert (
        "ReadSchema: struct<campaign_id:bigint,amount:decimal(15,2)>" in physical_plan
    )
    assert "partial_sum" in physical_plan and "EqualTo(kind,incurs)" in physical_plan


def test_filters_are_pushed_down(db, plan):
    assert "GreaterThan(fundraised_amount,0.00)" in plan(fundraiser_events(db))
    assert "GreaterThanOrEqual(deposit_date,2023-01-01T00:00)" in plan(
        donor_annual_statements(db, year=2023)
    )


@pytest.mark.parametrize(
    "name, key",
    [
        ("campaign_state", "campaign_id"),
        ("available_volunteers", "event_id"),
        ("donor_history", "donor_id"),
    ],
)
def test_single_id_filter_is_pushed_down(spark, small_sample, plan, name, key):
    full_df = find_jobs()[name](spark, small_sample)
    record_id = full_df.first()[key]
    filtered_df = find_jobs()[name](spark, small_sample, record_id)
    assert f"EqualTo({key},{record_id})" in plan(filtered_df)
    assert_same_rows(
        records(filtered_df), records(full_df.where(full_df[key] == record_id))
    )


@pytest.mark.parametrize("audit", [check_primary_keys, check_foreign_keys])
def test_integrity_check_scans_links_table_once(db, plan, audit):
    assert plan(audit(db)).count("links.parquet") == 1


def test_foreign_key_filter_avoids_shuffle_when_few_donors_are_unknown(spark, db, plan):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}):
        valid_df = db.only_stored(db.funds, "donor_id")
        assert "hashpartitioning" not in plan(valid_df)
        joined_df = db.funds.join(db.donors, "donor_id", "left_semi")
        assert (
            "hashpartitioning" in plan(joined_df)
            and valid_df.count() == joined_df.count()
        )


@pytest.mark.parametrize(
    "keys, cut",
    [
        (3, r"PushedFilters: \[In\(donor_id"),
        (1001, r"HashAggregate \(\d+\)\s+\+- BroadcastHashJoin LeftSemi"),
    ],
)
def test_lookup_join_filters_large_table_by_batch_keys_before_aggregation(
    spark, db, database, plan, keys, cut
):
    batch_df = database(donors=[(i - 1,) for i in range(keys)]).ids("donor_id")
    deposit_counts_df = db.funds.groupBy("donor_id").count()
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}):
        joined_df = lookup_join(batch_df, deposit_counts_df, "donor_id", "left")
        assert re.search(cut, plan(joined_df))
        assert sorted_tuples(joined_df) == sorted_tuples(
            batch_df.join(deposit_counts_df, "donor_id", "left")
        )
