"""Campaign recommendations for donors, based on item co-occurrence.

Every campaign in a donor's history is paired with one target: the active campaign that the donor most
recently started supporting. Counting these transitions shows what a campaign's donors supported next,
without a self-join of each donor's history. Candidates are ranked by their highest transition score from any
of the donor's campaigns. The best candidates must rank near the top of that campaign's targets, so each ranked
list is truncated to the depth the donor could need, which gives the same result as reading the full list.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almoner.database import Database
from almoner.functions.times import timestamp_literal
from almoner.operators.frames import repeat_rows, union_by_name
from almoner.operators.ordering import with_group_position, with_global_row_number
from almoner.operators.skew import lookup_join, aggregate_high_cardinality
from almoner.plans.facts import gifts
from almoner.sources.scratch import materialize, materialize_if_large
from almoner.sources.sizes import repartition_by_input_size
from almoner.sources.warehouse import open_database

DEFAULT_CUTOFF = date(2025, 1, 1)

# Pseudo-count added to each campaign's donor count, so that a few transitions cannot produce a high score.
SHRINKAGE = 20


def recommend_campaigns(db: Database, cutoff: date, picks: int = 3) -> DataFrame:
    """Recommend the top campaigns active at the cutoff that each donor has not supported, using only earlier gifts.

    If a donor's history yields too few candidates, the most popular active campaigns fill the remaining slots.
    """
    prior_gifts = gifts(db).where(F.col("deposit_date") < timestamp_literal(cutoff))
    pair_keys = ["donor_id", "campaign_id"]
    gift_dates = prior_gifts.select(*pair_keys, F.col("deposit_date").alias("since"))
    first_gifts = aggregate_high_cardinality(
        gift_dates,
        pair_keys,
        lambda df: df.groupBy(*pair_keys).agg(F.min("since").alias("since")),
    )
    history = materialize(
        db.only_stored(first_gifts, "campaign_id", "donor_id", source=prior_gifts)
    )
    donor_counts = history.groupBy("campaign_id").agg(F.count("*").alias("audience"))

    active_campaigns = db.campaigns.where(
        timestamp_literal(cutoff).between(F.col("start_date"), F.col("end_date"))
    ).select("campaign_id")
    popularity_order = [F.desc_nulls_last("audience"), "campaign_id"]
    ranked_campaigns = with_global_row_number(
        active_campaigns.join(donor_counts, "campaign_id", "left"),
        popularity_order,
        "place",
    ).drop("audience")
    already_supported = materialize_if_large(
        lookup_join(history, ranked_campaigns, "campaign_id")
    )
    recency_key = F.when(F.col("place").isNotNull(), F.struct("since", "campaign_id"))
    donors = materialize(
        repartition_by_input_size(
            union_by_name([history.select("donor_id"), already_supported]), "donor_id"
        )
        .groupBy("donor_id")
        .agg(
            F.max_by("place", recency_key).alias("place"),
            (F.count("place") + picks).alias("depth"),
        )
    )

    transitions = lookup_join(history, donors.dropna(), "donor_id").select(
        "campaign_id", "place", F.lit(1).alias("count")
    )
    transition_keys = ["campaign_id", "place"]
    count_agg = F.sum("count").alias("count")
    transition_counts = aggregate_high_cardinality(
        materialize_if_large(transitions),
        transition_keys,
        lambda df: df.groupBy(*transition_keys).agg(count_agg),
    )
    scored_candidates = _get_top_candidates(
        history, donors.drop("place"), materialize(transition_counts), donor_counts
    )
    fallback_positions = repeat_rows(donors.drop("place"), "depth", "line")
    fallback_candidates = fallback_positions.select(
        "donor_id", (F.col("line") + 1).alias("place")
    )

    candidates = (
        repartition_by_input_size(
            union_by_name(
                [
                    scored_candidates,
                    fallback_candidates,
                    already_supported.withColumn("supported", F.lit(True)),
                ]
            ),
            "donor_id",
            "place",
        )
        .groupBy("donor_id", "place")
        .agg(F.max("score").alias("score"), F.count("supported").alias("supported"))
        .where((F.col("supported") == 0) & (F.col("place") <= ranked_campaigns.count()))
    )
    # Spark applies the per-donor top-k limit within each task before shuffling for this window.
    rank = F.row_number().over(
        Window.partitionBy("donor_id").orderBy(F.desc_nulls_last("score"), "place")
    )
    recommendations = candidates.withColumn("pick", rank).where(F.col("pick") <= picks)
    return lookup_join(recommendations, ranked_campaigns, "place").select(
        "donor_id", "pick", "campaign_id"
    )


def _get_top_candidates(
    history: DataFrame,
    donors: DataFrame,
    transition_counts: DataFrame,
    donor_counts: DataFrame,
) -> DataFrame:
    """Return ``(donor_id, place, score)`` for the top ``depth`` targets of each campaign that a donor gave to."""
    ranked_targets = with_group_position(
        transition_counts,
        ["campaign_id"],
        [F.desc("count"), "place"],
        "line",
        source=transition_counts,
    )
    campaign_stats = (
        transition_counts.groupBy("campaign_id")
        .agg(F.count("*").alias("leads"))
        .join(donor_counts, "campaign_id")
    )
    enriched_history = lookup_join(
        lookup_join(history, campaign_stats, "campaign_id"),
        donors,
        "donor_id",
        source=history,
    )
    target_limits = enriched_history.select(
        "donor_id", "campaign_id", "audience", F.least("depth", "leads").alias("needed")
    )
    target_positions = materialize_if_large(
        repeat_rows(target_limits, "needed", "line")
    )
    score = F.col("count") / (F.col("audience") + SHRINKAGE)
    return lookup_join(
        target_positions, ranked_targets, ["campaign_id", "line"]
    ).select("donor_id", "place", score.alias("score"))


def run_recommend_campaigns(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF, picks: int = 3
) -> DataFrame:
    """Recommend active campaigns that each donor has not yet supported."""
    return recommend_campaigns(open_database(spark, data_dir), cutoff, picks)
