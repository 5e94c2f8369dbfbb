"""Donor rankings and recency, frequency and monetary (RFM) scores."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almoner.database import Database
from almoner.functions.money import total, sum_or_null
from almoner.operators.ordering import sum_before
from almoner.operators.skew import lookup_join
from almoner.plans.facts import gifts, giving_by_donor
from almoner.sources.scratch import materialize, materialize_if_large
from almoner.sources.warehouse import open_database

# Maps each score column to the measure it is computed from.
SCORED_MEASURES = {
    "recency_score": "last_gift",
    "frequency_score": "gift_count",
    "monetary_score": "total",
}
TOP_SCORE = 5


def top_donors(db: Database) -> DataFrame:
    """Return the donors with the highest total, following SQL ``>= ALL`` semantics.

    Deposits with a null or unmatched donor id are included in the comparison. The result is empty if their
    total exceeds every donor's, or if any total is null. If there are no deposits, all donors are returned.
    """
    totals = materialize_if_large(
        db.funds.groupBy("donor_id").agg(sum_or_null("amount").alias("total_donated"))
    )
    max_total = totals.agg(
        F.when(F.count("total_donated") == F.count("*"), F.max("total_donated"))
    ).scalar()
    top_totals = totals.where(F.col("total_donated") == max_total)
    donors = db.names_by("donor_id").join(top_totals, "donor_id", "left")
    return donors.where(F.col("total_donated").isNotNull() | ~db.funds.exists()).select(
        "name", "total_donated"
    )


def top_donors_per_campaign(db: Database, places: int = 5) -> DataFrame:
    """Return each campaign's top donors, including ties, with their share of its positive donor totals.

    Ranks distinct totals instead of donors. Spark keeps only the top N in each task before the shuffle,
    so neither a large campaign nor a large number of ties produces a skewed partition.
    """
    positive_totals = (
        db.funds.groupBy("campaign_id", "donor_id")
        .agg(total("amount").alias("total"))
        .where(F.col("total") > 0)
    )
    totals = materialize(
        db.only_stored(positive_totals, "campaign_id", "donor_id", source=db.funds)
    )
    rank_window = Window.partitionBy("campaign_id").orderBy(F.desc("total"))
    top_totals = (
        totals.groupBy("campaign_id", "total")
        .count()
        .withColumn("level", F.row_number().over(rank_window))
        .where(F.col("level") <= places)
        .withColumn("donor_rank", F.sum("count").over(rank_window) - F.col("count") + 1)
        .where(F.col("donor_rank") <= places)
        .join(
            totals.groupBy("campaign_id").agg(F.sum("total").alias("income")),
            "campaign_id",
        )
    )
    ranked = lookup_join(totals, top_totals, ["campaign_id", "total"])
    share = F.col("total").cast("double") / F.col("income").cast("double")
    return lookup_join(
        ranked, db.names_by("donor_id", "donor_name"), "donor_id", source=totals
    ).select(
        "campaign_id",
        "donor_id",
        "donor_name",
        "total",
        "donor_rank",
        share.alias("share"),
    )


def donor_rfm_scores(db: Database) -> DataFrame:
    """Assign each donor with gifts a quintile score (1 to 5) for last gift date, gift count and total.

    Scores are based on the exact number of donors with a lower value, so ties get the same score.
    """
    donors = materialize(giving_by_donor(db, gifts(db)))
    measures = list(SCORED_MEASURES.values())
    value_counts = donors.groupingSets(
        [[measure] for measure in measures], *measures
    ).agg(F.grouping_id().alias("measure"), F.count("*").alias("donors"))
    ranked = materialize(
        sum_before(value_counts, ["measure"], measures, below=F.col("donors"))
    )
    score = 1 + F.call_function(
        "div", TOP_SCORE * F.col("below"), F.lit(donors.count())
    ).cast("int")

    scored = donors
    for score_name, measure in SCORED_MEASURES.items():
        score_by_value = ranked.dropna(subset=measure).select(
            measure, score.alias(score_name)
        )
        scored = lookup_join(scored, score_by_value, measure, source=donors)
    return scored.select(*donors.columns, *SCORED_MEASURES)


def run_top_donors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the donor or donors with the highest total donations."""
    return top_donors(open_database(spark, data_dir))


def run_top_donors_per_campaign(
    spark: SparkSession, data_dir: str, places: int = 5
) -> DataFrame:
    """Return each campaign's top donors and their share of its income."""
    return top_donors_per_campaign(open_database(spark, data_dir), places)


def run_donor_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score donors on the recency, frequency and monetary value of their gifts."""
    return donor_rfm_scores(open_database(spark, data_dir))
