"""Donor segmentation by recency, frequency and monetary value (RFM).

Runs k-means on the three measures, log-transformed and scaled to unit variance. Every donor is included as
an individual data point. Sums use decimal arithmetic, which makes them exact and the segments deterministic.
"""

import math
from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.database import Database
from almoner.functions.times import DEFAULT_AS_OF, day_of, timestamp_literal
from almoner.plans.facts import gifts, giving_by_donor
from almoner.sources.scratch import materialize
from almoner.sources.warehouse import open_database

MEASURES = ("recency_days", "gift_count", "total")
SCALED_FEATURES = tuple(f"{measure}_scaled" for measure in MEASURES)

# Initial centroids, in standard deviations from the mean: lapsed low-value donors,
# lapsed high-value donors, recent low-value donors, and recent high-value donors.
INITIAL_CENTROIDS = ((1, -1, -1), (1, 0.5, 0.5), (-1, -0.5, -0.5), (-1, 1, 1))

# The fit has converged when no centroid coordinate moves by more than this many standard deviations.
CONVERGENCE_TOLERANCE = 0.02


def segment_donors(db: Database, as_of: datetime) -> DataFrame:
    """Return the RFM measures and segment (0 to 3) of each donor with a gift before the ``as_of`` date."""
    as_of_date = as_of.date()
    giving = giving_by_donor(
        db, gifts(db).where(F.col("deposit_date") < timestamp_literal(as_of_date))
    )
    rfm_df = giving.withColumn(
        "recency_days", F.datediff(F.lit(as_of_date), day_of("last_gift")).cast("long")
    )
    donors = _with_scaled_features(materialize(rfm_df.select("donor_id", *MEASURES)))
    return donors.select(
        "donor_id",
        *MEASURES,
        _nearest_centroid(_fit_centroids(donors))["segment"].alias("segment"),
    )


def _with_scaled_features(donors: DataFrame) -> DataFrame:
    """Add the standardised ``SCALED_FEATURES``. Logs are min-max scaled first to keep precision on narrow ranges."""
    log_features = [F.log1p(measure) for measure in MEASURES]
    bounds = donors.agg(
        *(
            F.zeroifnull(agg_fn(value))
            for value in log_features
            for agg_fn in (F.min, F.max)
        )
    ).first()
    normalised = [
        (value - low) / (high - low or 1)
        for value, low, high in zip(log_features, bounds[::2], bounds[1::2])
    ]
    moments = donors.agg(
        *(F.zeroifnull(_mean(value**power)) for value in normalised for power in (1, 2))
    ).first()
    standardised = [
        (value - mean) / (math.sqrt(mean_square - mean**2) or 1)
        for value, mean, mean_square in zip(normalised, moments[::2], moments[1::2])
    ]
    return materialize(donors.withColumns(dict(zip(SCALED_FEATURES, standardised))))


def _fit_centroids(donors: DataFrame) -> np.ndarray:
    centroids = np.array(INITIAL_CENTROIDS)
    max_shift = math.inf
    while max_shift > CONVERGENCE_TOLERANCE:
        new_centroids = centroids.copy()
        cluster_means = (
            donors.groupBy(_nearest_centroid(centroids)["segment"])
            .agg(*(_mean(F.col(feature)) for feature in SCALED_FEATURES))
            .collect()
        )
        for segment, *centroid in cluster_means:
            new_centroids[segment] = centroid
        centroids, max_shift = new_centroids, np.abs(new_centroids - centroids).max()
        if empty_clusters := sorted(
            set(range(len(centroids))) - {row[0] for row in cluster_means}
        ):
            # Reseed an empty cluster at the point farthest from its nearest centroid, unless all distances are zero.
            distance = _nearest_centroid(centroids)["distance"]
            if (
                farthest_point := donors.where(distance > 1e-18)
                .orderBy(distance.desc(), *SCALED_FEATURES)
                .select(*SCALED_FEATURES)
                .first()
            ):
                centroids[empty_clusters[0]], max_shift = farthest_point, math.inf
    return centroids


def _mean(value: Column) -> Column:
    return F.sum(value.cast("decimal(22,15)")).cast("double") / F.count("*")


def _nearest_centroid(centroids: np.ndarray) -> Column:
    def squared_distance(centroid: np.ndarray) -> Column:
        return sum(
            F.pow(F.col(feature) - float(coord), 2)
            for feature, coord in zip(SCALED_FEATURES, centroid)
        )

    return F.least(
        *(
            F.struct(
                squared_distance(centroid).alias("distance"), F.lit(i).alias("segment")
            )
            for i, centroid in enumerate(centroids)
        )
    )


def run_segment_donors(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Cluster donors into four segments by their giving history, for targeted appeals."""
    return segment_donors(open_database(spark, data_dir), as_of)
