"""Monthly giving forecast per payment method, using a multiplicative model of level, seasonality and growth.

The level is the method's monthly average over the last year. Seasonality and growth are estimated from the
pooled history of all methods, because monthly data for a low-volume method is too noisy.
"""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.database import Database
from almoner.functions.money import total
from almoner.functions.text import normalise_text
from almoner.functions.times import day_of, month_number
from almoner.sources.scratch import materialize
from almoner.sources.warehouse import open_database

DEFAULT_FIRST_MONTH = date(2025, 1, 1)

# Year-over-year growth is clipped to a factor of two in either direction, then damped by half on a log scale.
GROWTH_DAMPING = 0.5
MAX_GROWTH = 2.0


def forecast_monthly_giving(
    db: Database, first_month: date, months: int = 6
) -> DataFrame:
    """Return monthly forecast and actual gift counts and totals per payment method, starting in ``first_month``."""
    forecast_start = F.lit(first_month.replace(day=1))
    offset = F.col("offset")
    monthly_giving = materialize(
        db.funds.where((F.col("amount") > 0) & F.col("deposit_date").isNotNull())
        .groupBy(
            normalise_text("payment_method").alias("payment_method"),
            (month_number(day_of("deposit_date")) - month_number(forecast_start)).alias(
                "offset"
            ),
        )
        .agg(F.count("*").alias("gifts"), total("amount").alias("total"))
    )
    historical_counts = (
        monthly_giving.where(offset < 0).groupBy("offset").agg(F.sum("gifts")).collect()
    )
    factors = monthly_factors(dict(historical_counts), months)

    in_last_year = offset.between(-12, -1)
    in_forecast_month = offset == F.col("ahead")
    return (
        monthly_giving.select(
            "*", F.posexplode(F.lit(factors)).alias("ahead", "factor")
        )
        .groupBy(
            "payment_method",
            F.add_months(forecast_start, F.col("ahead")).alias("month_start"),
        )
        .agg(
            F.sum(F.when(in_forecast_month, F.col("gifts")).otherwise(0)).alias(
                "actual_count"
            ),
            total(F.when(in_forecast_month, F.col("total"))).alias("actual_total"),
            (
                F.max("factor")
                * F.sum(F.when(in_last_year, F.col("gifts")).otherwise(0))
            ).alias("forecast_count"),
            (F.max("factor") * total(F.when(in_last_year, F.col("total")))).alias(
                "forecast_total"
            ),
            F.some(offset < 0).alias("has_history"),
        )
        .where("has_history")
        .drop("has_history")
    )


def monthly_factors(gifts_by_offset: dict[int, int], months: int) -> list[float]:
    """Return each forecast month as a fraction of last year's giving, from gift counts at month offsets -1, -2, ..."""
    history = np.array(
        [
            gifts_by_offset.get(offset, 0)
            for offset in range(min(gifts_by_offset, default=-1), 0)
        ]
    )
    if len(history) < 12:
        return [1 / len(history)] * months
    full_years = history[len(history) % 12 :].reshape(-1, 12)
    seasonality = (full_years.sum(axis=0) + 1) / (full_years.sum() + 12)
    growth = (
        full_years[-1].sum() / max(full_years[-2].sum(), 1)
        if len(full_years) > 1
        else 1
    )
    damped_growth = np.clip(growth, 1 / MAX_GROWTH, MAX_GROWTH) ** GROWTH_DAMPING
    return [
        float(seasonality[step % 12] * damped_growth ** (step // 12 + 1))
        for step in range(months)
    ]


def run_forecast_monthly_giving(
    spark: SparkSession,
    data_dir: str,
    first_month: date = DEFAULT_FIRST_MONTH,
    months: int = 6,
) -> DataFrame:
    """Forecast giving per payment method, for budgeting."""
    return forecast_monthly_giving(open_database(spark, data_dir), first_month, months)
