"""Donor tier prediction from giving history, trained on staff-assigned tiers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.database import Database
from almoner.functions.tiers import DONOR_TIERS
from almoner.learning.models import fit_class_scores, is_holdout, quantise
from almoner.sources.scratch import materialize
from almoner.sources.warehouse import open_database


def predict_donor_tier(db: Database) -> DataFrame:
    """Predict every donor's tier. About 20% of donors with a valid tier are ``held_out`` for evaluation."""
    features = {
        "has_given": F.lit(1.0),
        "gift_count": F.log1p(F.count("*")),
        "total": F.log1p(F.sum("amount")),
        "largest": F.log1p(F.max("amount")),
        "smallest": F.log1p(F.min("amount")),
        "typical": F.avg(quantise(F.log1p("amount"))),
    }
    gifts_by_donor = db.funds.where(F.col("amount") > 0).groupBy("donor_id")
    valid_tier = F.when(F.col("tier").isin(*DONOR_TIERS), F.col("tier"))
    donors = materialize(
        db.donors.select("donor_id", valid_tier.alias("known_tier"))
        .withColumn(
            "held_out", F.col("known_tier").isNotNull() & is_holdout("donor_id")
        )
        .join(
            gifts_by_donor.agg(
                *(feature.alias(name) for name, feature in features.items())
            ),
            "donor_id",
            "left",
        )
        .fillna(0.0, list(features))
    )

    train_df = donors.where(F.col("known_tier").isNotNull() & ~F.col("held_out"))
    tiers = sorted(train_df.agg(F.collect_set("known_tier")).first()[0]) or [
        DONOR_TIERS[-1]
    ]
    predicted_tier = F.lit(tiers[0])
    if len(tiers) > 1:
        scores = fit_class_scores(
            train_df,
            list(features),
            F.array_position(F.lit(tiers), F.col("known_tier")) - 1,
        )
        scored_tiers = (
            F.struct(score.alias("score"), F.lit(name).alias("tier"))
            for name, score in zip(tiers, scores)
        )
        predicted_tier = F.greatest(*scored_tiers)["tier"]
    return donors.select(
        "donor_id", "known_tier", "held_out", predicted_tier.alias("predicted_tier")
    )


def run_predict_donor_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a tier for every donor, for use where the stored tier is missing or invalid."""
    return predict_donor_tier(open_database(spark, data_dir))
