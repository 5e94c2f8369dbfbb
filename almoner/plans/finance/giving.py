"""Overall donation statistics: subtotals, gift size quantiles and audit sampling."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almoner.database import Database
from almoner.functions.logic import is_true
from almoner.functions.money import total
from almoner.functions.text import normalise_text
from almoner.operators.skew import lookup_join, aggregate_high_cardinality
from almoner.plans.facts import gifts
from almoner.session import shuffle_partitions
from almoner.sources.scratch import materialize
from almoner.sources.warehouse import open_database

PERCENTILES = (25, 50, 75, 90, 99)

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def giving_cube(db: Database) -> DataFrame:
    """Build a cube of deposit counts, distinct donor counts and totals by year, donor tier and payment method.

    ``rollup_level`` is a bitmask of the rolled-up dimensions: 4 for year, 2 for tier and 1 for method.
    Each donor has one tier, so donors are deduplicated only for the four grouping sets of year and method,
    reusing a single partitioning by donor. The other four grouping sets are summed from those results.
    """
    dimensions = ["deposit_year", "tier", "payment_method"]
    agg_exprs = [
        F.sum("deposit_count").alias("deposit_count"),
        total("total").alias("total"),
    ]
    base_grain = ["donor_id", "deposit_year", "payment_method"]
    deposits = db.funds.withColumn("deposit_year", F.year("deposit_date")).select(
        *base_grain, F.lit(1).alias("deposit_count"), F.col("amount").alias("total")
    )
    per_donor = (
        aggregate_high_cardinality(
            deposits, "donor_id", lambda df: df.groupBy(*base_grain).agg(*agg_exprs)
        )
        .join(db.donors.select("donor_id", "tier"), "donor_id", "left")
        .withColumns(
            {
                "payment_method": normalise_text("payment_method"),
                "rollup_level": F.lit(0),
            }
        )
    )
    per_tier = (
        _expand_for_rollup(
            _expand_for_rollup(per_donor, "deposit_year", 4), "payment_method", 1
        )
        .groupBy("donor_id", "rollup_level", *dimensions)
        .agg(*agg_exprs)
        .groupBy("rollup_level", *dimensions)
        .agg(*agg_exprs, F.count("donor_id").alias("donor_count"))
    )
    cube = _expand_for_rollup(per_tier, "tier", 2).groupBy("rollup_level", *dimensions)
    return cube.agg(
        agg_exprs[0], F.sum("donor_count").alias("donor_count"), agg_exprs[1]
    )


def _expand_for_rollup(df: DataFrame, dimension: str, level_bit: int) -> DataFrame:
    """Emit each row twice: once unchanged, and once with ``dimension`` null and ``level_bit`` added to ``rollup_level``."""
    step = F.col("step")
    exploded = df.withColumn("step", F.explode(F.lit([0, level_bit])))
    rollup_columns = {
        dimension: F.when(step == 0, F.col(dimension)),
        "rollup_level": F.col("rollup_level") + step,
    }
    return exploded.withColumns(rollup_columns).drop("step")


def approx_gift_quantiles(db: Database) -> DataFrame:
    """Estimate gift size percentiles per year and donor tier using bounded-size sketches."""
    gifts_df = gifts(db).select(
        "donor_id", F.year("deposit_date").alias("gift_year"), "amount"
    )
    quantiles = F.percentile_approx(
        "amount", [percentile / 100 for percentile in PERCENTILES], QUANTILE_ACCURACY
    )
    group_quantiles = (
        lookup_join(gifts_df, db.donors.select("donor_id", "tier"), "donor_id")
        .groupBy("gift_year", "tier")
        .agg(F.count("*").alias("gift_count"), quantiles.alias("amount"))
        .withColumn("percentile", F.lit(list(PERCENTILES)))
    )
    exploded = group_quantiles.select(
        "gift_year",
        "tier",
        "gift_count",
        F.inline(F.arrays_zip("percentile", "amount")),
    )
    return exploded.select("gift_year", "tier", "percentile", "gift_count", "amount")


def sample_deposits_for_audit(
    db: Database, large_from: int = 1000, one_in: int = 100, seed: int = 0
) -> DataFrame:
    """Return all large deposits plus one in ``one_in`` of the rest, stratified by year and rounded up.

    Deposits with the lowest hash of their id and the seed are selected, so the sample is deterministic
    for a given seed. ``weight`` is the number of deposits that each sampled row represents.
    """
    deposits = db.funds.select(
        "deposit_id",
        F.year("deposit_date").alias("deposit_year"),
        is_true(F.abs("amount") >= large_from).alias("is_large"),
        "amount",
    )
    # Hashes are uniform, so bucketing by hash range distributes each year across all tasks. Bucket counts
    # determine which buckets contribute to the sample, and only those buckets are sorted.
    bucket_bits = (shuffle_partitions(db.spark) * one_in).bit_length()
    sample_hash = F.xxhash64("deposit_id", F.lit(seed))
    bucket = F.struct(
        "deposit_year", F.shiftright(sample_hash, 64 - bucket_bits).alias("number")
    )
    small_deposits = deposits.where(~F.col("is_large")).withColumn("band", bucket)

    year_window = Window.partitionBy("band.deposit_year")
    bucket_counts = (
        small_deposits.groupBy("band")
        .count()
        .withColumn(
            "ahead",
            F.sum("count").over(year_window.orderBy("band.number")) - F.col("count"),
        )
        .withColumn("size", F.sum("count").over(year_window))
        .withColumn(
            "quota", F.call_function("div", F.col("size") + one_in - 1, F.lit(one_in))
        )
    )
    bucket_window = Window.partitionBy("band").orderBy(sample_hash, "deposit_id")
    sampled = (
        lookup_join(
            small_deposits,
            materialize(bucket_counts.where(F.col("ahead") < F.col("quota"))),
            "band",
        )
        .withColumn("place", F.col("ahead") + F.row_number().over(bucket_window))
        .where(F.col("place") <= F.col("quota"))
        .select(*deposits.columns, (F.col("size") / F.col("quota")).alias("weight"))
    )
    return (
        deposits.where("is_large").withColumn("weight", F.lit(1.0)).unionByName(sampled)
    )


def run_giving_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate donations by year, donor tier and payment method, with all subtotals."""
    return giving_cube(open_database(spark, data_dir))


def run_approx_gift_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate gift size percentiles per donor tier and year."""
    return approx_gift_quantiles(open_database(spark, data_dir))


def run_sample_deposits_for_audit(
    spark: SparkSession,
    data_dir: str,
    large_from: int = 1000,
    one_in: int = 100,
    seed: int = 0,
) -> DataFrame:
    """Return a reproducible, weighted sample of deposits for auditing."""
    return sample_deposits_for_audit(
        open_database(spark, data_dir), large_from, one_in, seed
    )
