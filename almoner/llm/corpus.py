"""Corpus table schemas and helpers for joining per-document results back to their source rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.operators.skew import lookup_join
from almoner.sources.scratch import materialize_with_metrics

# Broadcast narrow result tables up to this row count. Larger ones require shuffling the documents.
MAX_BROADCAST_ROWS = 1_000_000

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, url string, html string",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality long, toxic long",
}


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    return spark.read.schema(SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")


def sanitise_text(column: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def row_key() -> Column:
    """Build a compact join key. Its text hash distinguishes rows with a duplicate or null ``doc_id``."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def join_verdicts(df: DataFrame, results: DataFrame, on: str, how: str) -> DataFrame:
    """Join ``df`` to a narrow result table with one row per join key.

    The results are materialized and counted. If small enough, they are broadcast to avoid shuffling ``df``.
    Otherwise both sides are shuffled, and skewed keys are spread over as many tasks as needed.
    """
    materialized, metrics = materialize_with_metrics(results, verdicts=F.count("*"))
    if metrics["verdicts"] <= MAX_BROADCAST_ROWS:
        return df.join(F.broadcast(materialized), on, how)
    return lookup_join(df, materialized, on, how)


def exclude_rows_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents whose ``row_key`` is not in the ``row`` column of ``keys``."""
    return _join_on_row_key(docs, keys, "left_anti")


def filter_rows_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents whose ``row_key`` is in the ``row`` column of ``keys``."""
    return _join_on_row_key(docs, keys, "left_semi")


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the ``text`` column and recompute ``n_chars`` if present."""
    updated = docs.withColumn("text", text)
    return (
        updated.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else updated
    )


def _join_on_row_key(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    keyed_docs = docs.select(row_key().alias("row"), F.struct("*").alias("document"))
    return join_verdicts(keyed_docs, keys.select("row").distinct(), "row", how).select(
        "document.*"
    )
