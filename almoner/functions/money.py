"""Money expressions. Amounts are decimals or integer cents, never floats, so sums are exact in any row order."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

TOTAL = DecimalType(25, 2)

_CENTS_PER_MILLION = 10**8


def or_zero(amount: Column | str) -> Column:
    """Cast the amount to ``TOTAL``, replacing null with 0."""
    return F.coalesce(amount, F.lit(0)).cast(TOTAL)


def total(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return or_zero(F.sum(amount))


def sum_or_null(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning null if there are none."""
    return F.sum(amount).cast(TOTAL)


def sum_in_parts(amount_col: str) -> list[Column]:
    """Sum a column of stored amounts as ``<amount_col>_millions`` and the remainder ``<amount_col>_cents``.

    Longs take less shuffle space than a ``TOTAL`` decimal. A single sum of cents could overflow after about
    nine thousand amounts; the two parts support at least ninety billion amounts of any size.
    """
    cents = (F.col(amount_col) * 100).cast("long")
    cents_per_million = F.lit(_CENTS_PER_MILLION)
    return [
        F.sum(F.call_function("div", cents, cents_per_million)).alias(
            f"{amount_col}_millions"
        ),
        F.sum(cents % cents_per_million).alias(f"{amount_col}_cents"),
    ]


def combine_sum_parts(amount_col: str) -> Column:
    """Combine the columns produced by ``sum_in_parts`` into the equivalent ``total``."""
    cents = F.col(f"{amount_col}_millions").cast(
        DecimalType(19)
    ) * _CENTS_PER_MILLION + F.col(f"{amount_col}_cents")
    return or_zero(cents * Decimal("0.01"))


def difference(left_col: str, right_col: str) -> Column:
    """Subtract ``right_col`` from ``left_col`` and cast the result to ``TOTAL``."""
    return (F.col(left_col) - F.col(right_col)).cast(TOTAL)


def bar_length(amount: Column | str, amount_per_mark: int) -> Column:
    """Integer-divide the amount by ``amount_per_mark``, returning 0 for negative amounts."""
    return F.call_function("div", F.greatest(amount, F.lit(0)), F.lit(amount_per_mark))


def balance_label(amount: Column) -> Column:
    """Format a balance as a string, with a warning suffix if it is negative."""
    return F.concat(
        amount.cast("string"), F.when(amount < 0, " (Negative)").otherwise("")
    )
