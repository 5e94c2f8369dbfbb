"""Donor lapse (churn) prediction: which active donors will not give in the coming year.

The model is trained on donor snapshots taken twelve months before the cutoff, labelled by whether the donor
gave again by the cutoff. To avoid leakage, features and training labels use no data from on or after the cutoff.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.database import Database
from almoner.functions.times import day_of, month_number
from almoner.learning.models import fit_class_scores
from almoner.plans.facts import gifts
from almoner.sources.scratch import materialize
from almoner.sources.warehouse import open_database

DEFAULT_CUTOFF = date(2024, 7, 1)


def predict_donor_lapse(db: Database, cutoff: date) -> DataFrame:
    """Return next year's lapse probability and actual outcome for each donor who gave in the year before the cutoff."""
    features = _build_features()
    snapshots = materialize(_build_donor_snapshots(db, cutoff, features))
    train_df = snapshots.where(F.col("seen_from") < cutoff)
    num_examples, num_lapsed = train_df.agg(F.count("*"), F.count_if("lapsed")).first()
    if 0 < num_lapsed < num_examples:
        retention_score, lapse_score = fit_class_scores(
            train_df, list(features), F.col("lapsed")
        )
        probability = 1 / (1 + F.exp(retention_score - lapse_score))
    else:
        probability = F.lit((num_lapsed + 1) / (num_examples + 2))
    active_donors = snapshots.where(F.col("seen_from") == cutoff)
    return active_donors.select(
        "donor_id", "lapsed", probability.alias("lapse_probability")
    )


def _build_donor_snapshots(
    db: Database, cutoff: date, features: dict[str, Column]
) -> DataFrame:
    snapshot_dates = F.explode(
        F.array(F.add_months(F.lit(cutoff), -12), F.lit(cutoff))
    ).alias("seen_from")
    snapshots = (
        gifts(db)
        .select(
            "donor_id", day_of("deposit_date").alias("day"), "amount", snapshot_dates
        )
        .groupBy("donor_id", "seen_from")
        .agg(
            F.some(_within_months(-12, 0)).alias("active"),
            (~F.some(_within_months(0, 12))).alias("lapsed"),
            *(feature.cast("double").alias(name) for name, feature in features.items()),
        )
    )
    return db.only_stored(snapshots.where("active"), "donor_id")


def _build_features() -> dict[str, Column]:
    gift_date = F.col("day")
    in_last_year = _within_months(-12, 0)
    month_bit = F.call_function(
        "shiftleft", F.lit(1), month_number("seen_from") - month_number(gift_date)
    )
    days_since_last = F.datediff("seen_from", F.max(F.when(in_last_year, gift_date)))
    return {
        "years_since_last": days_since_last / 365,
        "log_days_since_last": F.log1p(days_since_last),
        "gifts_last_quarter": F.log1p(F.count_if(_within_months(-3, 0))),
        "gifts_last_year": F.log1p(F.count_if(in_last_year)),
        "gifts_year_before": F.log1p(F.count_if(_within_months(-24, -12))),
        "gifts_two_years_before": F.log1p(F.count_if(_within_months(-36, -24))),
        "months_with_a_gift": F.bit_count(F.bit_or(F.when(in_last_year, month_bit))),
        "given_last_year": F.log1p(F.sum(F.when(in_last_year, F.col("amount")))),
    }


def _within_months(start: int, end: int) -> Column:
    return (F.col("day") >= F.add_months("seen_from", start)) & (
        F.col("day") < F.add_months("seen_from", end)
    )


def run_predict_donor_lapse(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Estimate each active donor's probability of not giving in the year after the cutoff."""
    return predict_donor_lapse(open_database(spark, data_dir), cutoff)
