"""Tests that approximate aggregates and samples stay within their error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F

from almoner import Database, Warehouse
from almoner.plans.donors import reach
from almoner.plans.finance import giving
from tests.support import LARGE_SCALE_CONF, settings, sql_tuples, sorted_tuples


def within_tolerance(exact: int):
    return pytest.approx(exact, rel=0.05, abs=2)


@pytest.fixture
def many_deposits(spark):
    return spark.range(120_000).select(
        F.col("id").alias("deposit_id"),
        F.col("id").alias("donor_id"),
        (F.col("id") / 200 + 1).alias("amount"),
        F.date_add(F.lit("2023-01-01"), (F.col("id") / 200).cast("int")).alias(
            "deposit_date"
        ),
    )


def test_approx_distinct_donors_is_within_tolerance(spark, any_export):
    exact = sql_tuples(
        any_export,
        "SELECT campaign_id, count(*), count(DISTINCT donor_id) FROM funds GROUP BY 1 ORDER BY 1 NULLS FIRST",
    )
    estimated = sorted_tuples(reach.run_approx_distinct_donors(spark, any_export))
    assert estimated == [
        (campaign, deposits, within_tolerance(donors))
        for campaign, deposits, donors in exact
    ]


def test_approx_distinct_donors_excludes_null_donor_ids(database):
    assert sorted_tuples(
        reach.approx_distinct_donors(database(funds=[(1, 7), (2, 7)]))
    ) == [(7, 2, 0)]


def test_high_cardinality_estimate_is_invariant_to_row_order_and_duplicates(
    spark, many_deposits
):
    duplicated_df = many_deposits.unionAll(many_deposits).repartition(7)
    estimates = [
        sorted_tuples(
            reach.approx_distinct_donors(Database.of(spark, funds=funds_df)),
            "donor_estimate",
        )
        for funds_df in (many_deposits, many_deposits.coalesce(1), duplicated_df)
    ]
    assert (
        estimates[0] == estimates[1] == estimates[2] == [(within_tolerance(120_000),)]
    )


def test_rolling_active_donors_are_computed_from_stored_summaries(
    spark, any_export, output
):
    exact = sql_tuples(
        any_export,
        """WITH g AS (SELECT donor_id, date_trunc('month', deposit_date)::DATE AS m FROM funds
                      WHERE amount > 0 AND donor_id IS NOT NULL)
           SELECT w.m, count(*) FILTER (g.m = w.m), count(DISTINCT donor_id) FILTER (g.m = w.m),
                  count(DISTINCT donor_id)
           FROM (SELECT DISTINCT m FROM g) w JOIN g ON g.m BETWEEN w.m - INTERVAL 11 MONTH AND w.m
           GROUP BY 1 ORDER BY 1""",
    )
    estimated = sorted_tuples(
        reach.run_approx_rolling_active_donors(spark, any_export, output)
    )
    assert estimated == [
        (month, gifts, within_tolerance(monthly), within_tolerance(yearly))
        for month, gifts, monthly, yearly in exact
    ]
    summaries_df = Warehouse(spark, output).table("monthly_donor_summaries")
    assert sorted_tuples(reach.approx_rolling_active_donors(summaries_df)) == estimated


def test_monthly_summaries_stay_small_and_accurate(spark, many_deposits):
    summaries_df = reach.monthly_donor_summaries(
        Database.of(spark, funds=many_deposits)
    )
    assert summaries_df.agg(F.max(F.length("donors"))).first()[0] < 20_000
    monthly_rows = sorted_tuples(reach.approx_rolling_active_donors(summaries_df))
    assert monthly_rows[-1][3] == within_tolerance(
        sum(gifts for _, gifts, _, _ in monthly_rows[-12:])
    )


def test_approx_gift_quantiles_are_within_rank_error(spark, any_export):
    groups = sql_tuples(
        any_export,
        """SELECT year(deposit_date), tier, list(amount ORDER BY amount) FROM funds JOIN donors USING (donor_id)
           WHERE amount > 0 AND deposit_date IS NOT NULL GROUP BY ALL""",
    )
    amounts = {(year, tier): sorted_amounts for year, tier, sorted_amounts in groups}
    estimated = sorted_tuples(giving.run_approx_gift_quantiles(spark, any_export))
    assert Counter(row[:3] for row in estimated) == Counter(
        (*key, p) for key in amounts for p in (25, 50, 75, 90, 99)
    )
    for year, tier, percentile, count, amount in estimated:
        sorted_amounts = amounts[year, tier]
        assert count == len(sorted_amounts) and amount in sorted_amounts
        assert (
            bisect_left(sorted_amounts, amount)
            <= (percentile / 100 + 0.005) * count + 1
        )
        assert (
            bisect_right(sorted_amounts, amount)
            >= (percentile / 100 - 0.005) * count - 1
        )


def test_audit_sample_has_expected_size_and_weight_per_stratum(spark, any_export):
    strata_query = "SELECT deposit_id, year(deposit_date), (abs(amount) >= 1000) IS TRUE, amount FROM funds"
    deposits = sql_tuples(any_export, strata_query)
    stratum_sizes = Counter((year, is_large) for _, year, is_large, _ in deposits)
    quotas = {
        (year, is_large): n if is_large else math.ceil(n / 100)
        for (year, is_large), n in stratum_sizes.items()
    }
    sampled = sorted_tuples(giving.run_sample_deposits_for_audit(spark, any_export))
    assert len(set(sampled)) == len(sampled) and {row[:4] for row in sampled} <= set(
        deposits
    )
    assert Counter(row[1:3] for row in sampled) == quotas
    assert all(row[4] == stratum_sizes[row[1:3]] / quotas[row[1:3]] for row in sampled)


def test_audit_sample_is_uniform_and_invariant_to_partitioning(spark, many_deposits):
    sampled = sorted_tuples(
        giving.sample_deposits_for_audit(Database.of(spark, funds=many_deposits))
    )
    ks_statistic = max(
        abs(rank / len(sampled) - row[0] / 120_000) for rank, row in enumerate(sampled)
    )
    assert ks_statistic < 2.5 / math.sqrt(len(sampled))
    with settings(spark, LARGE_SCALE_CONF):
        assert (
            sorted_tuples(
                giving.sample_deposits_for_audit(
                    Database.of(spark, funds=many_deposits.repartition(5))
                )
            )
            == sampled
        )
