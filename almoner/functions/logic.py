"""Conditional expressions over nullable columns."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_true(condition: Column | str) -> Column:
    """Evaluate the condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)


def first_matching_name(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the name of the first true condition, falling back to ``otherwise``."""
    branches = [F.when(condition, name) for name, condition in conditions.items()]
    return F.coalesce(*branches, F.lit(otherwise).cast("string"))


def choose_by(selector_col: str, choices: Mapping[str, Column]) -> Column:
    """Return the choice whose key equals the value of ``selector_col``, or null if none matches."""
    return F.coalesce(
        *(
            F.when(F.col(selector_col) == name, choice)
            for name, choice in choices.items()
        ),
        F.lit(None)
    )
