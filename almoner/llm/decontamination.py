"""Exact detection of benchmark contamination in training documents, using only Spark built-in functions.

Every document shingle is looked up in the benchmark's shingles. An item's anchors are its rarest shingles, chosen
so that the remaining weight is below the similarity threshold. Any sufficiently similar document must contain an
anchor, so only those documents are compared with the item. This filter has no false negatives, regardless of word
substitutions, deletions or insertions, and phrases common to many items rarely generate candidates.

Document text is scanned but never shuffled; only shingles shared with the benchmark are. The benchmark's shingle
hashes are broadcast in batches of bounded size.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almoner.functions.text import lower, upper
from almoner.llm.corpus import (
    join_verdicts,
    read_corpus,
    row_key,
    sanitise_text,
    exclude_rows_by_key,
)
from almoner.operators.frames import union_by_name
from almoner.operators.skew import many_to_many_join, lookup_join
from almoner.sources.scratch import materialize, materialize_with_metrics

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8

# Approximate number of shingle hashes per broadcast batch. Each batch rescans the corpus.
BATCH_ENTRIES = 4_000_000

_POSITION_SENTINEL = 2**62


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    *,
    shingle_words: int = SHINGLE_WORDS,
    batch_entries: int = BATCH_ENTRIES,
) -> DataFrame:
    """Return the best-matching passage per document and leaked item as ``(row, item_id, first_word, similarity)``.

    ``row`` is the document's ``row_key``, so duplicate rows appear once. Words are case-insensitive runs of letters
    and digits. Similarity is the fraction of the item's shingle weight found in the passage. Shingles are
    IDF-weighted across items, so common question templates contribute little. The passage has no length limit: it
    is the shortest span covering all shingles that the document shares with the item, with ties going to the
    earliest. An item shorter than a shingle is treated as a single shingle, so it matches wherever all its words
    appear consecutively. Items with null text or no words never match.
    """
    tokenized = (
        benchmark.select("item_id", _words().alias("words"))
        .where(F.size("words") > 0)
        .distinct()
    )
    length = F.least(F.size("words"), F.lit(shingle_words))
    items, metrics = materialize_with_metrics(
        tokenized.withColumns(
            {"item": F.xxhash64("item_id", "words"), "length": length}
        ),
        items=F.count("*"),
    )
    weights = _weighted_shingles(items, metrics["items"], shingle_words)
    lengths = sorted(row.length for row in items.select("length").distinct().collect())
    texts = docs.select(row_key().alias("row"), _words().alias("words"))
    if not lengths:
        texts, lengths = texts.limit(0), [shingle_words]
    texts = texts.withColumn("length", F.explode(F.lit(lengths)))
    shared = _shared_shingles(
        _explode_shingles(texts, shingle_words), weights, batch_entries
    )

    anchors = weights.where(_weight_fraction("with_lighter") >= min_similarity).select(
        "shingle", "item"
    )
    candidates = materialize(
        many_to_many_join(shared.drop("places"), anchors, "shingle")
        .select("row", "item")
        .distinct()
    )
    matched_shingles = many_to_many_join(candidates, weights, "item").join(
        shared, ["row", "shingle"]
    )
    overlaps = matched_shingles.groupBy("row", "item", "item_id", "total").agg(
        F.sum("weight").alias("held"), F.collect_list("places").alias("places")
    )
    verified = overlaps.withColumn("similarity", _weight_fraction("held")).where(
        F.col("similarity") >= min_similarity
    )
    passages = verified.withColumn("first_word", _start_of_shortest_passage("places"))
    best_start = F.min_by("first_word", F.struct(-F.col("similarity"), "first_word"))
    return passages.groupBy("row", "item_id").agg(
        best_start.alias("first_word"), F.max("similarity").alias("similarity")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Drop rows that contain a benchmark item, preserving all columns. Rows with null or empty text are kept."""
    return exclude_rows_by_key(docs, find_leaks(docs, benchmark, min_similarity))


def _weighted_shingles(
    items: DataFrame, item_count: int, shingle_words: int
) -> DataFrame:
    """Return each item's distinct shingles with ``weight``, its ascending running sum ``with_lighter``, and ``total``."""
    shingles = (
        _explode_shingles(items, shingle_words)
        .select("item", "item_id", "key", _shingle_text())
        .distinct()
    )
    # Decimal sums are exact, so the result does not depend on row order.
    weight = F.log1p(item_count / F.count("*")).cast("decimal(18, 15)")
    weighted = lookup_join(
        shingles, shingles.groupBy("shingle").agg(weight.alias("weight")), "shingle"
    )
    item_window = Window.partitionBy("item")
    windows = {
        "with_lighter": item_window.orderBy("weight", "shingle"),
        "total": item_window,
    }
    return materialize(
        weighted.withColumns(
            {name: F.sum("weight").over(window) for name, window in windows.items()}
        )
    )


def _shared_shingles(
    shingles: DataFrame, weights: DataFrame, batch_entries: int
) -> DataFrame:
    """Return ``(row, shingle, places)`` for each document shingle whose hash matches a benchmark shingle."""
    keys, metrics = materialize_with_metrics(
        weights.select("key").distinct(), keys=F.count("*")
    )
    batch_count = max(1, math.ceil(metrics["keys"] / batch_entries))
    indexes = (
        keys.where(F.pmod("key", F.lit(batch_count)) == batch_id)
        for batch_id in range(batch_count)
    )
    matches = union_by_name(
        shingles.join(F.broadcast(index), "key").select("row", _shingle_text(), "place")
        for index in indexes
    )
    return materialize(
        matches.groupBy("row", "shingle").agg(
            F.sort_array(F.collect_set("place")).alias("places")
        )
    )


def _start_of_shortest_passage(positions_col: str) -> Column:
    """Return the start of the shortest span covering a position from each sorted list. Ties go to the earliest.

    Uses a sliding window whose start visits every position in order. When a position leaves the window, the end
    must extend to cover the next position in the same list.
    """

    def pair_with_next(positions: Column) -> Column:
        return F.transform(
            positions,
            lambda pos, i: F.struct(
                pos.alias("place"), F.get(positions, i + 1).alias("next")
            ),
        )

    def make_span(start: Column, end: Column) -> Column:
        return F.struct(
            (end - start).alias("length"), start.cast("long").alias("first")
        )

    def advance_window(acc: Column, step: Column) -> Column:
        best = F.least(acc["best"], make_span(step["place"], acc["end"]))
        end = F.greatest(
            acc["end"], F.coalesce(step["next"], F.lit(_POSITION_SENTINEL))
        )
        return F.struct(best.alias("best"), end.alias("end"))

    starts = F.transform(positions_col, lambda positions: positions[0].cast("long"))
    initial = F.struct(
        make_span(F.array_min(starts), F.array_max(starts)).alias("best"),
        F.array_max(starts).alias("end"),
    )
    steps = F.sort_array(F.flatten(F.transform(positions_col, pair_with_next)))
    return F.aggregate(steps, initial, advance_window)["best"]["first"]


def _weight_fraction(weight_col: str) -> Column:
    return F.round(F.col(weight_col).cast("double") / F.col("total").cast("double"), 9)


def _words() -> Column:
    return F.regexp_extract_all(
        upper(lower(sanitise_text())), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )


def _explode_shingles(df: DataFrame, max_length: int) -> DataFrame:
    """Explode ``words`` into shingles of ``length`` words, each with its position (``place``) and hash (``key``)."""
    last_start = F.size("words") - F.col("length")
    exploded = df.withColumn(
        "place", F.explode(F.when(last_start >= 0, F.sequence(F.lit(0), last_start)))
    )
    words = (
        F.when(F.col("length") > i, F.get("words", F.col("place") + i))
        for i in range(max_length)
    )
    return exploded.withColumn("key", F.xxhash64(*words))


def _shingle_text() -> Column:
    return F.array_join(
        F.slice("words", F.col("place") + 1, F.col("length")), " "
    ).alias("shingle")


def run_benchmark_leaks(
    spark: SparkSession, data_dir: str, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Report each document's contamination flag, number of matching benchmark items and best match."""
    docs = read_corpus(spark, data_dir)
    leaks = find_leaks(docs, read_corpus(spark, data_dir, "benchmark"), min_similarity)
    leak_stats = leaks.groupBy("row").agg(
        F.count("*").alias("n_items"),
        F.min_by("item_id", F.struct(-F.col("similarity"), "item_id")).alias("item_id"),
        F.max("similarity").alias("similarity"),
    )
    joined = join_verdicts(
        docs.select("doc_id", row_key().alias("row")), leak_stats, "row", "left"
    )
    return joined.select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.zeroifnull("n_items").alias("n_items"),
        "item_id",
        F.zeroifnull("similarity").alias("similarity"),
    )
