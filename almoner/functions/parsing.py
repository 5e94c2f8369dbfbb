"""Strict parsing of user-entered numbers and dates.

Spark's casts are lenient (they accept "2020" as a timestamp), so input is validated against a regex before
casting. Leading and trailing spaces are ignored and nulls are preserved. Invalid input never raises an error.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from almoner.functions.times import day_of
from almoner.model.requests import REQUESTS, TIME_FIELDS
from almoner.model.tables import COUNTER, MONEY, TIME

# Accepted input formats for amounts, counters and timestamps.
AMOUNT_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]{1,2})?\z"
COUNTER_PATTERN = r"\A[+-]?[0-9]+\z"
TIME_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"

# Staff can enter this as an expense date to mean the submission date.
TODAY_SHORTHAND = "t"

_ZERO_WITH_EXPONENT = r"\A[+-]?[0.]+[eE]"


class ParsedField(NamedTuple):
    """A parsed input value and its validation error (``problem``), which is null for valid input."""

    value: Column
    problem: Column


def parse_amount(text: Column) -> ParsedField:
    """Parse a monetary amount, rounding to cents with ties away from zero."""
    trimmed = F.trim(text)
    # The cast treats zero with a large exponent, such as 0e99, as an overflow.
    zero = F.when(trimmed.rlike(_ZERO_WITH_EXPONENT), F.lit(0).cast(MONEY))
    return _build_parsed_number(
        trimmed.rlike(AMOUNT_PATTERN), F.coalesce(trimmed.try_cast(MONEY), zero)
    )


def parse_counter(text: Column) -> ParsedField:
    """Parse a 32-bit integer."""
    trimmed = F.trim(text)
    return _build_parsed_number(
        trimmed.rlike(COUNTER_PATTERN), trimmed.try_cast(COUNTER)
    )


def parse_time(text: Column, today: Column | None = None) -> ParsedField:
    """Parse a valid date or timestamp. If ``today`` is given, ``TODAY_SHORTHAND`` resolves to it."""
    trimmed = F.trim(text)
    value = F.when(trimmed.rlike(TIME_PATTERN), trimmed.try_cast(TIME))
    if today is not None:
        value = value.when(trimmed == TODAY_SHORTHAND, today.cast(TIME))
    return ParsedField(value, F.when(text.isNotNull() & value.isNull(), "malformed"))


def parse_field(name: str, text: Column) -> ParsedField:
    """Parse a request log value using the format or maximum length declared for the field ``name``."""
    if name == "amount":
        return parse_amount(text)
    if name == "num_participated_in":
        return parse_counter(text)
    if name in TIME_FIELDS:
        return parse_time(
            text, today=day_of("submitted_at") if name == "expense_date" else None
        )
    max_length = REQUESTS.field(name).max_length
    if max_length is None:
        return ParsedField(text, F.lit(None).cast("string"))
    return ParsedField(text, F.when(F.length(text) > max_length, "too_long"))


def _build_parsed_number(is_well_formed: Column, value: Column) -> ParsedField:
    error = F.when(~is_well_formed, "malformed").when(
        is_well_formed & value.isNull(), "overflow"
    )
    return ParsedField(F.when(is_well_formed, value), error)
