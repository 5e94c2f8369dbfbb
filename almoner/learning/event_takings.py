"""Event revenue prediction, trained on the names of past events.

The name indicates an event's type and location, which are by far the strongest predictors of revenue:
a dinner raises thousands, while a litter pick raises nothing. The model is a ridge regression of log
revenue on the words in the name. Feature hashing ensures that no word is dropped, whatever the vocabulary size.
"""

from datetime import date

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.database import Database
from almoner.functions.text import words
from almoner.functions.times import timestamp_literal
from almoner.learning.models import quantise
from almoner.sources.scratch import materialize_with_metrics
from almoner.sources.warehouse import open_database

DEFAULT_CUTOFF = date(2024, 7, 1)

WORD_BUCKETS = 2**18

# L2 regularisation strength, roughly equivalent to this many extra events in which a word had no effect.
SHRINKAGE = 0.5


def predict_event_revenue(db: Database, cutoff: date) -> DataFrame:
    """Predict the revenue of each event on or after the cutoff, training on earlier events."""
    events = db.org_events.select(
        "event_id", "event_time", "fundraised_amount", words("name").alias("words")
    )
    is_past = F.col("event_time") < timestamp_literal(cutoff)
    past_events = events.where(is_past & (F.col("fundraised_amount") >= 0))
    train_df, label_stats = materialize_with_metrics(
        past_events.select("words", F.log1p("fundraised_amount").alias("label")),
        count=F.count("*"),
        lowest=F.zeroifnull(F.min("label")),
        highest=F.zeroifnull(F.max("label")),
    )
    if label_stats["lowest"] == label_stats["highest"]:
        predictions = events.where(~is_past).withColumn(
            "prediction", F.lit(label_stats["lowest"])
        )
    else:
        encoder = HashingTF(
            numFeatures=WORD_BUCKETS,
            binary=True,
            inputCol="words",
            outputCol="features",
        )
        ridge = LinearRegression(
            regParam=SHRINKAGE / label_stats["count"],
            standardization=False,
            solver="l-bfgs",
            tol=1e-4,
        )
        predictions = ridge.fit(encoder.transform(train_df)).transform(
            encoder.transform(events.where(~is_past))
        )

    # Rounding masks floating-point noise from the order in which partial sums reach the optimiser.
    clipped_prediction = F.least(
        F.greatest(quantise(F.col("prediction")), F.lit(label_stats["lowest"])),
        F.lit(label_stats["highest"]),
    )
    amount = F.round(F.expm1(clipped_prediction), 2)
    return predictions.select(
        "event_id", "fundraised_amount", amount.alias("predicted_amount")
    )


def run_predict_event_takings(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the revenue of recent and planned events."""
    return predict_event_revenue(open_database(spark, data_dir), cutoff)
