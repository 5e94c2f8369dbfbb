"""Rank deposits by how far their amount deviates from the donor and campaign baseline.

Amounts are log-transformed, and refunds are scored by absolute value like donations. The expected value is the
campaign baseline plus the donor's offset from campaign baselines. Donors with few deposits are shrunk toward
their tier mean, and donor statistics are leave-one-out so that an outlier cannot mask itself.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.database import Database
from almoner.functions.logic import first_matching_name
from almoner.functions.tiers import DONOR_TIERS
from almoner.learning.models import quantise
from almoner.operators.ordering import with_global_row_number
from almoner.operators.skew import lookup_join
from almoner.sources.scratch import materialize
from almoner.sources.warehouse import open_database

# Prior weights, in deposits: the global mean in a campaign's baseline, and the pooled variance in a donor's variance.
CAMPAIGN_PRIOR = 100
SPREAD_PRIOR = 8

# Variance floor: allows about 10% variation even for a donor who always gives the same amount.
MIN_VARIANCE = 0.01


def score_unusual_deposits(db: Database, threshold: float = 4.0) -> DataFrame:
    """Return every deposit with its expected amount, absolute z-score and review rank.

    ``finding`` is set when the score reaches the threshold. Deposits with a null amount have a null score.
    """
    deposits = materialize(_with_campaign_baseline(db))
    donor_stats = materialize(_donor_histories(db, deposits))
    within_var, between_var = _estimate_variances(donor_stats)
    # Small enough to broadcast: one row per valid tier, plus one for all other values.
    tiers = donor_stats.groupBy("tier").agg(
        F.avg(quantise(F.col("sum") / F.col("count"))).alias("tier_level")
    )
    enriched = lookup_join(
        deposits, donor_stats.join(F.broadcast(tiers), "tier"), "donor_id", "left"
    )

    residual = F.col("excess")
    loo_count = F.coalesce(F.col("count") - 1, F.lit(0))
    loo_sum = F.coalesce(F.col("sum") - residual, F.lit(0.0))
    loo_sse = F.when(
        loo_count > 1,
        F.col("squares") - residual * residual - loo_sum * loo_sum / loo_count,
    ).otherwise(0.0)
    prior_weight = within_var / between_var
    expected = (loo_sum + prior_weight * F.coalesce("tier_level", F.lit(0.0))) / (
        loo_count + prior_weight
    )
    degrees_of_freedom = F.greatest(loo_count - 1, F.lit(0))
    donor_var = (F.greatest(loo_sse, F.lit(0.0)) + SPREAD_PRIOR * within_var) / (
        degrees_of_freedom + SPREAD_PRIOR
    )
    z_score = (residual - expected) / F.sqrt(
        donor_var + within_var / (loo_count + prior_weight)
    )

    scored = enriched.withColumn("departure", z_score).select(
        "deposit_id",
        "donor_id",
        "campaign_id",
        "amount",
        F.round(F.greatest(F.expm1(F.col("level") + expected), F.lit(0.0)), 2).alias(
            "usual_amount"
        ),
        F.round(F.abs("departure"), 4).alias("score"),
        first_matching_name(
            {
                "larger_than_usual": F.col("departure") >= threshold,
                "smaller_than_usual": F.col("departure") <= -threshold,
            }
        ).alias("finding"),
    )
    return with_global_row_number(
        scored,
        [F.desc("score"), "deposit_id"],
        "review_rank",
        where=F.col("score").isNotNull(),
    )


def _log_amount() -> Column:
    return quantise(F.log1p(F.abs("amount")))


def _with_campaign_baseline(db: Database) -> DataFrame:
    """Return each deposit with its campaign baseline (``level``) and its residual from it (``excess``)."""
    by_campaign = db.funds.groupBy("campaign_id")
    totals = materialize(
        by_campaign.agg(
            F.sum(_log_amount()).alias("sum"), F.count("amount").alias("count")
        )
    )
    log_sum, count = totals.agg(F.sum("sum"), F.sum("count")).first()
    global_mean = log_sum / count if count else 0.0
    baseline = (F.col("sum") + CAMPAIGN_PRIOR * global_mean) / (
        F.col("count") + CAMPAIGN_PRIOR
    )
    baselines = totals.join(db.ids("campaign_id"), "campaign_id", "left_semi").select(
        "campaign_id", baseline.alias("level")
    )
    return (
        lookup_join(
            db.funds.select("deposit_id", "donor_id", "campaign_id", "amount"),
            baselines,
            "campaign_id",
            "left",
        )
        .fillna(global_mean, "level")
        .withColumn("excess", quantise(_log_amount() - F.col("level")))
    )


def _donor_histories(db: Database, deposits: DataFrame) -> DataFrame:
    residual = F.col("excess")
    donor_stats = (
        deposits.dropna(subset="excess")
        .groupBy("donor_id")
        .agg(
            F.count("*").alias("count"),
            F.sum(residual).alias("sum"),
            F.sum(residual * residual).alias("squares"),
        )
    )
    tier = F.when(F.col("tier").isin(*DONOR_TIERS), F.col("tier")).otherwise("none")
    return donor_stats.join(
        db.donors.select("donor_id", tier.alias("tier")), "donor_id"
    )


def _estimate_variances(donor_stats: DataFrame) -> tuple[float, float]:
    """Estimate the within-donor and between-donor variances."""
    sse = F.col("squares") - F.col("sum") * F.col("sum") / F.col("count")
    within_var, total_var = donor_stats.agg(
        F.try_divide(F.sum(sse), F.sum(F.col("count") - 1)),
        F.try_divide(F.sum("squares"), F.sum("count")),
    ).first()
    within_var = max(round(within_var or 0.0, 4), MIN_VARIANCE)
    return within_var, max(round(total_var or 0.0, 4) - within_var, MIN_VARIANCE)


def run_score_unusual_deposits(
    spark: SparkSession, data_dir: str, threshold: float = 4.0
) -> DataFrame:
    """Rank deposits for review by how unusual they are for their donor and campaign."""
    return score_unusual_deposits(open_database(spark, data_dir), threshold)
