"""Locale-independent case conversion.

With the default collation, Spark converts non-ASCII text using the JVM locale, so an executor with a Turkish
locale lowercases "I" to a dotless i. Using the UNICODE collation enforces locale-independent rules.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def lower(text: Column | str) -> Column:
    return F.collate(F.lower(F.collate(text, "UNICODE")), "UTF8_BINARY")


def upper(text: Column | str) -> Column:
    return F.collate(F.upper(F.collate(text, "UNICODE")), "UTF8_BINARY")


def normalise_text(text: Column | str) -> Column:
    """Trim and lowercase free text for comparison."""
    return lower(F.trim(text))


def words(text: Column | str) -> Column:
    """Tokenise text into case-normalised runs of letters. Null yields an empty array."""
    return F.regexp_extract_all(
        upper(lower(F.coalesce(text, F.lit("")))), F.lit(r"[\p{L}\p{M}]+"), 0
    )
