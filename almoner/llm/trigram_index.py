"""Build an inverted index from trigrams to documents and evaluate Boolean queries against it.

Postings are bitmaps: each ``(trigram, block, members)`` row covers 64 consecutive document ids. They are
partially aggregated before the shuffle and never grouped by trigram alone, so even a trigram that occurs in
every document does not become a hot key. Postings are intersected with a bitwise AND within each block.
"""

from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almoner.functions.text import lower
from almoner.llm.corpus import sanitise_text
from almoner.llm.trigram_query import AllOf, Query, trigrams_in

_CHUNK_BYTES = 256


def document_number() -> Column:
    """Return the number that identifies a row in the index.

    Rows with the same number have their trigrams merged, which can only add false positives.
    """
    return F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))


def bitmap_block(doc_number: Column) -> Column:
    return F.shiftright(doc_number, 6)


def bitmap_mask(doc_number: Column) -> Column:
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), doc_number.bitwiseAND(63).cast("int")
    )


def build_index(docs_df: DataFrame, only: Collection[str] | None = None) -> DataFrame:
    """Build postings for every byte trigram in the lowercased texts, or just for those in ``only`` if given.

    Persisting a full index is worthwhile when the rules change more often than the corpus.
    """
    texts_df = docs_df.select(
        document_number().alias("number"),
        lower(sanitise_text()).cast("binary").alias("bytes"),
    )
    chunks_df = _split_into_chunks(texts_df, _CHUNK_BYTES, _CHUNK_BYTES + 2)
    trigrams_df = _split_into_chunks(chunks_df, 1, 3).withColumnRenamed(
        "bytes", "trigram"
    )
    should_index = (
        F.length("trigram") == 3
        if only is None
        else F.col("trigram").cast("string").isin(sorted(only))
    )
    by_block = trigrams_df.where(should_index).groupBy(
        "trigram", bitmap_block(F.col("number")).alias("block")
    )
    return by_block.agg(F.bit_or(bitmap_mask(F.col("number"))).alias("members"))


def search(index_df: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Return ``(block, candidates)`` for each block with a match, with one bitmap of matching documents per query."""
    query_trigrams = sorted(set().union(*map(trigrams_in, queries)))
    trigram = F.col("trigram").cast("string")
    postings = F.map_from_entries(F.collect_list(F.struct(trigram, "members"))).alias(
        "postings"
    )
    blocks_df = (
        index_df.where(trigram.isin(query_trigrams)).groupBy("block").agg(postings)
    )
    candidates_df = blocks_df.select(
        "block", F.array(*map(_query_bitmap, queries)).alias("candidates")
    )
    return candidates_df.where(F.exists("candidates", lambda bitmap: bitmap != 0))


def _query_bitmap(query: Query) -> Column:
    if isinstance(query, str):
        return F.coalesce(F.col("postings")[query], F.lit(0))
    if isinstance(query, AllOf):
        return reduce(
            lambda left, right: left.bitwiseAND(right), map(_query_bitmap, query.parts)
        )
    return reduce(
        lambda left, right: left.bitwiseOR(right), map(_query_bitmap, query.parts)
    )


def _split_into_chunks(df: DataFrame, stride: int, chunk_size: int) -> DataFrame:
    starts = F.sequence(
        F.lit(1), F.greatest(F.length("bytes") - 2, F.lit(1)), F.lit(stride)
    )
    exploded_df = df.select("*", F.explode(starts).alias("start"))
    return exploded_df.select(
        "number", F.substring("bytes", F.col("start"), chunk_size).alias("bytes")
    )
