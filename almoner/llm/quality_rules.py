"""Document quality filtering: two fixed rules, then an isolation forest over heuristic text statistics.

Texts are read once, without a shuffle. The forest, its scores and the threshold are all computed from the
statistics table, which holds only a few numbers per document.
"""

import string
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.llm.corpus import read_corpus, sanitise_text
from almoner.llm.isolation_forest import IsolationForest
from almoner.llm.workers import apply_text_udf
from almoner.operators.skew import lookup_join
from almoner.sources.scratch import materialize_with_metrics

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WORDS = 8

TREES = 200
POINTS_PER_TREE = 256

# Fallback anomaly threshold, used unless both good and bad labels are available for calibration.
DEFAULT_THRESHOLD = 0.6

_SCORE_DIGITS = 3

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_non_letters",
    "n_top_word",
)


def text_statistics(text: bytes) -> tuple[int, ...]:
    """Compute the ``STATISTICS`` for one text. Words are split on ASCII whitespace, and blank lines are ignored."""

    def count_chars(characters: str) -> int:
        return len(text) - len(text.translate(None, characters.encode()))

    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text.decode()) - count_chars(string.whitespace),
        count_chars("#*$%&|<>"),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
        len(lines),
        count_chars(string.ascii_uppercase),
        count_chars(string.digits + string.punctuation),
        max(Counter(words).values(), default=0),
    )


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    tree_count: int = TREES,
    points_per_tree: int = POINTS_PER_TREE,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``STATISTICS``, ``base_failed``, ``kept`` and ``anomaly_score`` for each row.

    A text fails the base rules if it is too short (including null and empty texts) or too repetitive. Any other
    text is kept if its score is at most the threshold that misclassifies the fewest labelled documents.
    ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad). Duplicate and conflicting labels all
    count; rows with a null or with no matching document are ignored.

    Each tree is fitted on ``points_per_tree`` random documents that pass the base rules, so at most
    ``tree_count * points_per_tree`` rows of statistics are collected to the driver.
    """
    stats_struct = apply_text_udf(
        docs.sparkSession,
        text_statistics,
        ", ".join(f"{name} long" for name in STATISTICS),
        sanitise_text(),
    )
    raw_stats_df = docs.select("doc_id", stats_struct.alias("measured")).select(
        "doc_id", "measured.*"
    )
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col(
        "n_words"
    )
    stats_df, metrics = materialize_with_metrics(
        raw_stats_df.withColumn(
            "base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive
        ),
        passed=F.count_if(~F.col("base_failed")),
    )
    samples = _sample_features(
        stats_df.where(~F.col("base_failed")),
        metrics["passed"],
        tree_count * points_per_tree,
        seed,
    )
    forest = IsolationForest.grow(samples, tree_count, points_per_tree, seed)

    @F.arrow_udf("double")
    def score(features: pa.Array) -> pa.Array:
        return pa.array(
            forest.scores(features.flatten().to_numpy().reshape(len(features), -1))
        )

    scored_df = stats_df.withColumn(
        "anomaly_score", F.round(score(F.array(*_build_features())), _SCORE_DIGITS)
    )
    threshold = _calibrate_threshold(scored_df.where(~F.col("base_failed")), labels)
    passes_filter = ~F.col("base_failed") & (F.col("anomaly_score") <= threshold)
    return scored_df.select(
        *stats_df.columns, passes_filter.alias("kept"), "anomaly_score"
    )


def _count_repeated_words(words: list[bytes]) -> int:
    """Count the words covered by duplicate n-grams of length ``REPEAT_WORDS``."""
    ngrams = list(zip(*(words[offset:] for offset in range(REPEAT_WORDS))))
    ngram_counts = Counter(ngrams)
    if len(ngram_counts) == len(ngrams):
        return 0
    starts = [start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1]
    return REPEAT_WORDS + int(np.minimum(np.diff(starts), REPEAT_WORDS).sum())


def _build_features() -> list[Column]:
    """Build ratio features, so that length alone does not make a document an outlier.

    Smoothing the denominators stabilises the ratios for short texts.
    """
    smoothed_words = F.col("n_words") + MIN_WORDS
    smoothed_chars = F.col("word_chars") + 5 * MIN_WORDS
    return [
        F.col("word_chars") / F.greatest("n_words", F.lit(1)),
        F.col("n_symbols") / smoothed_words,
        F.col("n_top_word") / smoothed_words,
        F.col("n_capitals") / smoothed_chars,
        F.col("n_non_letters") / smoothed_chars,
        F.col("n_dup_lines") / (F.col("n_lines") + 4),
    ]


def _sample_features(
    stats_df: DataFrame, row_count: int, sample_size: int, seed: int
) -> np.ndarray:
    """Collect the features of up to ``sample_size`` random rows. The sample does not depend on partitioning."""
    sample_key = F.xxhash64(F.lit(seed), *stats_df.columns) / 2.0**64 + 0.5
    # Prefilter so that the sort does not have to take the top rows of every full partition.
    prefiltered_df = stats_df.where(
        sample_key <= (2 * sample_size + 100) / max(row_count, 1)
    )
    sample_df = (
        prefiltered_df.orderBy(sample_key).limit(sample_size).select(_build_features())
    )
    return np.array(sample_df.collect(), float).reshape(-1, len(sample_df.columns))


def _calibrate_threshold(scored_df: DataFrame, labels: DataFrame) -> float:
    """Return the midpoint between adjacent scores that best separates good labels from bad ones.

    Scores are rounded, so the collected histogram has a bounded size.
    """
    label_counts_df = labels.groupBy("doc_id").agg(
        F.count_if(F.col("quality") == 1).alias("good"),
        F.count_if(F.col("quality") == 0).alias("bad"),
    )
    histogram_df = (
        lookup_join(scored_df, label_counts_df, "doc_id")
        .groupBy("anomaly_score")
        .agg(F.sum("good"), F.sum("bad"))
    )
    scores, good_counts, bad_counts = (
        np.array(sorted(histogram_df.collect()), float).reshape(-1, 3).T
    )
    if not (good_counts.any() and bad_counts.any()):
        return DEFAULT_THRESHOLD
    gain = np.cumsum(good_counts - bad_counts)
    best_index = np.flatnonzero(gain == gain.max())[-1]
    return float(np.append(scores, 1.0)[best_index : best_index + 2].mean())


def run_quality_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's rule statistics and anomaly score, and whether it passes the quality filter."""
    quality_df = evaluate_quality(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "labels")
    )
    return quality_df.select(
        "doc_id", *STATISTICS[:5], "base_failed", "kept", "anomaly_score"
    )
