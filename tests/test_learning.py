"""Tests that the models are accurate on holdout data and free of data leakage."""

from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from almoner import open_database
from almoner.functions.text import upper
from almoner.functions.times import DEFAULT_AS_OF
from almoner.jobs import find_jobs
from almoner.learning.donor_lapse import predict_donor_lapse
from almoner.learning.donor_segments import segment_donors
from almoner.learning.donor_tier import predict_donor_tier
from almoner.learning.event_takings import predict_event_revenue
from almoner.learning.expense_types import classify_expense_types
from almoner.learning.giving_forecast import forecast_monthly_giving, monthly_factors
from almoner.learning.models import is_holdout
from almoner.learning.recommendations import recommend_campaigns
from almoner.learning.unusual_deposits import score_unusual_deposits
from tests.support import LARGE_SCALE_CONF, records, settings, sql_tuples, sorted_tuples

MID_2024 = date(2024, 7, 1)
START_2025 = date(2025, 1, 1)

MODEL_JOBS = {
    name: job
    for name, job in find_jobs().items()
    if job.__module__.startswith("almoner.learning")
}


@pytest.fixture(scope="module")
def db(spark, sample):
    return open_database(spark, sample)


def with_table_columns(db, table, **columns):
    return db.with_tables({table: db[table].withColumns(columns)})


def without_deposits_from(db, cutoff):
    return db.with_tables(
        {"funds": db.funds.where(F.col("deposit_date").cast("date") < cutoff)}
    )


@pytest.mark.parametrize("folder", ["messy", "blank"])
@pytest.mark.parametrize("name", MODEL_JOBS)
def test_models_return_finite_values_on_messy_and_empty_tables(
    spark, request, name, folder
):
    rows = records(MODEL_JOBS[name](spark, request.getfixturevalue(folder)))
    assert bool(rows) == (folder == "messy")
    assert all(
        np.isfinite(value) and value >= 0
        for row in rows
        for value in row.values()
        if isinstance(value, float)
    )


def test_donor_lapse_is_accurate_without_leakage(db, sample):
    predictions = sorted_tuples(predict_donor_lapse(db, MID_2024))
    assert [row[:2] for row in predictions] == sql_tuples(
        sample,
        """SELECT donor_id, max(deposit_date) < '2024-07-01' FROM funds JOIN donors USING (donor_id)
           WHERE amount > 0 AND deposit_date >= '2023-07-01' AND deposit_date < '2025-07-01'
           GROUP BY 1 HAVING min(deposit_date) < '2024-07-01' ORDER BY 1""",
    )
    _, lapsed, probabilities = map(np.array, zip(*predictions))
    assert (probabilities[lapsed][:, None] > probabilities[~lapsed]).mean() >= 0.72
    assert abs(probabilities.mean() - lapsed.mean()) <= 0.1
    masked_predictions_df = predict_donor_lapse(
        without_deposits_from(db, MID_2024), MID_2024
    )
    assert [row[2] for row in sorted_tuples(masked_predictions_df)] == list(
        probabilities
    )


def test_donor_tier_falls_back_to_default_without_training_data(database):
    assert sorted_tuples(
        predict_donor_tier(database(donors=[(1, "A", None, "gold")]))
    ) == [(1, None, False, "BRONZE")]


def test_expense_classifier_is_accurate_without_leakage(db):
    predictions = sorted_tuples(classify_expense_types(db))
    correct = [
        label == prediction
        for _, label, held_out, prediction in predictions
        if held_out
    ]
    assert len(predictions) == db.expenses.count() and np.mean(correct) >= 0.7
    assert {row[3] for row in predictions} <= {
        label for _, label, held_out, _ in predictions if label and not held_out
    }

    has_type = F.trim("expense_type") != ""
    masked_label = F.when(is_holdout("expense_id") & has_type, "other").otherwise(
        F.col("expense_type")
    )
    masked_predictions_df = classify_expense_types(
        with_table_columns(
            db, "expenses", expense_type=masked_label, purpose=upper("purpose")
        )
    )
    assert [row[3] for row in sorted_tuples(masked_predictions_df)] == [
        row[3] for row in predictions
    ]


def test_event_revenue_beats_mean_baseline_without_leakage(db, sample):
    query = "SELECT event_id, ln(1 + fundraised_amount) FROM org_events WHERE fundraised_amount >= 0 AND event_time"
    train_labels = dict(sql_tuples(sample, f"{query} < '2024-07-01'"))
    test_labels = dict(
        sql_tuples(sample, f"{query} >= '2024-07-01' AND event_time < '2025-07-01'")
    )
    predictions = dict(
        sorted_tuples(
            predict_event_revenue(db, MID_2024), "event_id", "predicted_amount"
        )
    )
    actual = np.array(list(test_labels.values()))
    error = np.linalg.norm(
        np.log1p([predictions[event] for event in test_labels]) - actual
    )
    assert error <= 0.7 * np.linalg.norm(np.mean(list(train_labels.values())) - actual)

    masked_amount = F.when(
        F.col("event_time").cast("date") < MID_2024, F.col("fundraised_amount")
    )
    masked_predictions_df = predict_event_revenue(
        with_table_columns(db, "org_events", fundraised_amount=masked_amount), MID_2024
    )
    assert (
        dict(sorted_tuples(masked_predictions_df, "event_id", "predicted_amount"))
        == predictions
    )


def test_event_revenue_falls_back_to_log_mean_when_training_events_are_unnamed(
    database,
):
    events = [
        (1, None, None, None, "2023-01-01", 0),
        (2, None, None, None, "2023-01-01", 99),
    ]
    events.append((3, "Fair", None, None, "2025-01-01"))
    assert sorted_tuples(
        predict_event_revenue(database(org_events=events), MID_2024)
    ) == [(3, None, 9.0)]


def test_donor_segments_are_compact_and_invariant_to_partitioning(spark, db):
    assignments = sorted_tuples(segment_donors(db, DEFAULT_AS_OF))
    matrix = np.array(assignments, dtype=float)
    features, segments = np.log1p(matrix[:, 1:4]), matrix[:, 4]
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(segments) == {0, 1, 2, 3}
    inertia = sum(
        ((features[segments == n] - features[segments == n].mean(axis=0)) ** 2).sum()
        for n in range(4)
    )
    assert inertia <= 0.45 * (features**2).sum()
    with settings(spark, LARGE_SCALE_CONF):
        assert (
            sorted_tuples(
                segment_donors(
                    db.with_tables({"funds": db.funds.repartition(5)}), DEFAULT_AS_OF
                )
            )
            == assignments
        )


def test_identical_donors_share_a_segment(database):
    db = database(
        donors=[(1,), (2,)],
        funds=[(1, None, 1, 5, "2025-06-30 23:00"), (2, None, 2, 5, "2025-06-30")],
    )
    first, second = sorted_tuples(segment_donors(db, DEFAULT_AS_OF))
    assert first[1:] == second[1:] and first[1:4] == (1, 1, 5)


def test_giving_forecast_is_accurate_without_leakage(db, sample):
    forecast = sorted_tuples(forecast_monthly_giving(db, START_2025))
    actual = sql_tuples(
        sample,
        """SELECT lower(trim(payment_method, ' ')), date_trunc('month', deposit_date)::DATE, count(*), sum(amount)
           FROM funds WHERE amount > 0 AND deposit_date IS NOT NULL GROUP BY ALL""",
    )
    methods = {method for method, month, _, _ in actual if month < START_2025}
    totals = {row[:2]: row[2:] for row in actual}
    expected_keys = [
        (method, date(2025, month, 1)) for method in methods for month in range(1, 7)
    ]
    assert Counter(row[:4] for row in forecast) == Counter(
        (*key, *totals.get(key, (0, 0))) for key in expected_keys
    )

    matrix = np.array([row[2:] for row in forecast], dtype=float)
    assert (
        np.abs(matrix[:, :2] - matrix[:, 2:]).sum(axis=0)
        <= 0.25 * matrix[:, :2].sum(axis=0)
    ).all()
    masked_forecast = sorted_tuples(
        forecast_monthly_giving(without_deposits_from(db, START_2025), START_2025)
    )
    assert [row[4:] for row in masked_forecast] == [row[4:] for row in forecast]


def test_forecast_uses_monthly_average_for_short_history():
    assert monthly_factors({-4: 10, -1: 30}, months=2) == [0.25, 0.25]


def split_donations_at_cutoff(folder):
    """Return the campaigns active at the cutoff, and each donor's campaigns before it and on or after it."""
    active = sql_tuples(
        folder,
        "SELECT campaign_id FROM campaigns WHERE '2025-01-01' BETWEEN start_date AND end_date",
    )
    train, test = defaultdict(set), defaultdict(set)
    for donor, campaign, is_before_cutoff in sql_tuples(
        folder,
        """SELECT donor_id, campaign_id, deposit_date < '2025-01-01' FROM funds JOIN donors USING (donor_id)
           JOIN campaigns USING (campaign_id) WHERE amount > 0 AND deposit_date IS NOT NULL""",
    ):
        (train if is_before_cutoff else test)[donor].add(campaign)
    return {campaign for (campaign,) in active}, train, test


def test_recommendations_beat_popularity_baseline_without_leakage(db, sample):
    active, train, test = split_donations_at_cutoff(sample)
    recs = sorted_tuples(recommend_campaigns(db, START_2025))
    donor_counts = Counter(
        campaign for campaigns in train.values() for campaign in campaigns
    )
    popularity_ranking = sorted(
        active, key=lambda campaign: (-donor_counts[campaign], campaign)
    )
    baseline_hits = sum(
        bool(
            test[donor].intersection(
                [campaign for campaign in popularity_ranking if campaign not in seen][
                    :3
                ]
            )
        )
        for donor, seen in train.items()
    )
    assert (
        len({donor for donor, _, campaign in recs if campaign in test[donor]})
        >= 1.5 * baseline_hits
    )
    assert (
        sorted_tuples(
            recommend_campaigns(without_deposits_from(db, START_2025), START_2025)
        )
        == recs
    )


@pytest.mark.parametrize("folder", ["messy", "small_sample"])
def test_recommends_up_to_three_unseen_campaigns_per_donor(
    spark, any_size, request, folder
):
    folder = request.getfixturevalue(folder)
    active, train, _ = split_donations_at_cutoff(folder)
    recs = sorted_tuples(recommend_campaigns(open_database(spark, folder), START_2025))
    expected = [
        (donor, rank + 1)
        for donor in sorted(train)
        for rank in range(min(3, len(active - train[donor])))
    ]
    assert [row[:2] for row in recs] == expected
    assert len(
        {
            (donor, campaign)
            for donor, _, campaign in recs
            if campaign in active - train[donor]
        }
    ) == len(recs)


def test_injected_anomalies_are_ranked_first(db):
    # Simulate data entry errors: a missing decimal point in one of every 400 deposits.
    is_anomaly = (F.col("deposit_id") % 400 == 0) & (F.col("amount") > 0)
    corrupted_db = with_table_columns(
        db,
        "funds",
        amount=F.when(is_anomaly, F.col("amount") * 100).otherwise(F.col("amount")),
    )
    scored_df = score_unusual_deposits(corrupted_db)
    ranks = [
        rank
        for (rank,) in sorted_tuples(scored_df.dropna(subset="amount"), "review_rank")
    ]
    assert (
        ranks == list(range(1, len(ranks) + 1))
        and scored_df.count() == db.funds.count()
    )
    anomalies = sorted_tuples(scored_df.where(is_anomaly), "review_rank", "finding")
    assert (
        np.mean(
            [
                rank <= 0.01 * len(ranks) and finding == "larger_than_usual"
                for rank, finding in anomalies
            ]
        )
        >= 0.9
    )


def test_amount_is_flagged_relative_to_donor_baseline(database):
    small_gifts = [(number, 1, 1, 10 + number % 3) for number in range(40)]
    large_gifts = [(100 + number, 1, 2, 5000 + number) for number in range(40)]
    db = database(
        campaigns=[(1,)],
        donors=[(1,), (2,)],
        funds=[*small_gifts, *large_gifts, (999, 1, 1, 5000)],
    )
    flagged_df = score_unusual_deposits(db).dropna(subset="finding")
    assert sorted_tuples(flagged_df, "deposit_id", "finding", "review_rank") == [
        (999, "larger_than_usual", 1)
    ]


def word(number: int) -> str:
    return "".join(chr(ord("a") + int(digit)) for digit in f"{number:04d}")


@pytest.mark.parametrize(
    "purpose",
    [word, lambda class_id: f"x{word(class_id // 20)} y{word(class_id % 20)}"],
)
def test_expense_classifier_handles_many_classes(database, purpose):
    expenses = [
        (number, 10, None, f"bill for {purpose(number % 400)}", f"type {number % 400}")
        for number in range(8000)
    ]
    predictions = sorted_tuples(classify_expense_types(database(expenses=expenses)))
    assert (
        np.mean(
            [
                label == prediction
                for _, label, held_out, prediction in predictions
                if held_out
            ]
        )
        >= 0.98
    )


def test_expense_classifier_can_predict_class_ranked_second_for_every_feature(
    database, any_size
):
    colours = ["red", "green", "blue"]
    examples = [(colour, colour) for colour in colours] * 100 + [
        ("red green blue", "mixed")
    ] * 60
    examples += [("rare", "other")] * 10
    expenses = [
        (number, 10, None, *row)
        for number, row in enumerate([("rare red green blue", None), *examples])
    ]
    assert sorted_tuples(classify_expense_types(database(expenses=expenses)))[0] == (
        0,
        None,
        False,
        "mixed",
    )


def test_event_revenue_uses_every_token_in_large_vocabulary(database):
    times = ["2023-01-01"] * 3600 + ["2025-01-01"] * 1200
    events = [
        (number, word(number % 1200), None, None, time, 10 ** (number % 4))
        for number, time in enumerate(times)
    ]
    _, actual, predictions = np.log1p(
        np.array(
            sorted_tuples(predict_event_revenue(database(org_events=events), MID_2024)),
            float,
        )
    ).T
    assert np.linalg.norm(predictions - actual) <= 0.2 * np.linalg.norm(
        actual.mean() - actual
    )


def test_segmentation_separates_four_nearby_clusters(database):
    funds = [
        (donor, None, donor, 1000 + 10 * (donor % 4), "2025-06-01")
        for donor in range(400)
    ]
    segments_df = segment_donors(
        database(donors=[(donor,) for donor in range(400)], funds=funds), DEFAULT_AS_OF
    )
    assert sorted(
        segment for _, segment in set(sorted_tuples(segments_df, "total", "segment"))
    ) == [0, 1, 2, 3]


def test_seasonality_includes_earliest_years():
    flat_history = dict.fromkeys(range(-72, 0), 100)
    assert (
        monthly_factors(flat_history | {-72: 700}, months=1)[0]
        > 1.5 * monthly_factors(flat_history, months=1)[0]
    )


def test_recommendations_prefer_sparse_cooccurrence_over_popularity(database):
    active = [
        (campaign, None, None, None, "2024-01-01", "2026-01-01")
        for campaign in range(1, 104)
    ]
    sparse_gifts = [
        gift for donor in range(1, 101) for gift in ((0, donor), (donor, donor))
    ]
    popular_gifts = [
        (campaign, donor) for campaign in (101, 102, 103) for donor in range(200, 205)
    ]
    funds = [
        (number, *gift, 5, "2024-06-01")
        for number, gift in enumerate([(0, 0), *sparse_gifts, *popular_gifts])
    ]
    db = database(
        campaigns=[(0,), *active],
        donors=[(donor,) for donor in range(205)],
        funds=funds,
    )
    assert sorted_tuples(
        recommend_campaigns(db, START_2025).where("donor_id = 0"), "campaign_id"
    ) == [(1,), (2,), (3,)]
