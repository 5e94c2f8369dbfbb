"""Donor flow and donor overlap between campaigns."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.database import Database
from almoner.operators.graph import page_rank
from almoner.operators.ordering import max_before
from almoner.operators.set_similarity import find_similar_sets
from almoner.plans.facts import gifts
from almoner.sources.scratch import materialize
from almoner.sources.warehouse import open_database

DEFAULT_MIN_JACCARD = Fraction(3, 10)


def donor_transitions(db: Database) -> DataFrame:
    """Count how often a gift to the ``source`` campaign was followed by the same donor's gift to ``target``."""
    valid_gifts = db.only_stored(gifts(db), "campaign_id", "donor_id").drop(
        "amount", "payment_method"
    )
    order_cols = ["deposit_date", "deposit_id"]
    with_previous = max_before(
        valid_gifts,
        ["donor_id"],
        order_cols,
        source=db.funds,
        previous=F.struct(*order_cols, "campaign_id"),
    )
    transitions = with_previous.select(
        F.col("previous.campaign_id").alias("source"),
        F.col("campaign_id").alias("target"),
    )
    return (
        transitions.where(F.col("source") != F.col("target"))
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )


def campaign_flow_rank(
    db: Database, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each campaign's weighted in-degree, out-degree and PageRank in the donor transition graph."""
    transitions = materialize(donor_transitions(db))
    ranked = page_rank(
        db.ids("campaign_id").toDF("node"), transitions, iterations, damping
    )
    for endpoint, count_col in (("target", "moves_in"), ("source", "moves_out")):
        counts = transitions.groupBy(F.col(endpoint).alias("node")).agg(
            F.sum("weight").alias(count_col)
        )
        ranked = ranked.join(counts, "node", "left").fillna(0, count_col)
    return ranked.select(
        F.col("node").alias("campaign_id"), "moves_in", "moves_out", "score"
    )


def similar_campaigns(
    db: Database, min_jaccard: Fraction = DEFAULT_MIN_JACCARD, min_shared: int = 5
) -> DataFrame:
    """Return all campaign pairs that meet the minimum shared donor count and Jaccard similarity."""
    donations = db.funds.select("campaign_id", "donor_id").dropna()
    campaign_donors = db.only_stored(
        donations.distinct(), "campaign_id", source=donations
    )
    pairs = find_similar_sets(
        campaign_donors.toDF("set_id", "member"), min_jaccard, min_shared
    )
    return pairs.toDF("campaign_a", "campaign_b", "shared_donors", "jaccard")


def run_campaign_flow_rank(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Rank campaigns by donor flow from other campaigns."""
    return campaign_flow_rank(open_database(spark, data_dir), iterations)


def run_similar_campaigns(
    spark: SparkSession,
    data_dir: str,
    min_jaccard: Fraction = DEFAULT_MIN_JACCARD,
    min_shared: int = 5,
) -> DataFrame:
    """Find pairs of campaigns with high donor overlap."""
    return similar_campaigns(open_database(spark, data_dir), min_jaccard, min_shared)
