"""Naive Bayes classification of expense types from purpose and amount.

Types are free text, so the number of classes is unbounded. The model is a table of counts per token (``clue``) and
type, applied with joins. Each expense is first scored against candidate types derived from its tokens. The remaining
types are also scored unless an upper bound prunes them, so the prediction is the most likely of all types.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.database import Database
from almoner.functions.text import normalise_text, words
from almoner.learning.models import is_holdout, quantise
from almoner.operators.skew import many_to_many_join, lookup_join
from almoner.sources.scratch import materialize, materialize_with_metrics
from almoner.sources.warehouse import open_database

SMOOTHING = 0.01

# Exceeds any floating-point difference that summation order can cause between a bound and a score.
_ROUNDING_TOLERANCE = 1e-6


def classify_expense_types(db: Database) -> DataFrame:
    """Predict every expense's type. About 20% of labelled expenses are ``held_out`` for evaluation.

    An expense with only out-of-vocabulary tokens is assigned the most frequent type.
    """
    known_type = F.nullif(normalise_text("expense_type"), F.lit(""))
    amount_bucket = F.concat_ws(
        " ", F.lit("size"), F.floor(F.log2(F.abs("amount") + 1)).cast("string")
    )
    tokenised_df = db.expenses.select(
        "expense_id",
        known_type.alias("known_type"),
        (known_type.isNotNull() & is_holdout("expense_id")).alias("held_out"),
        F.sort_array(
            F.array_distinct(F.array_append(words("purpose"), amount_bucket))
        ).alias("clues"),
    )
    # Expenses with the same token set share a ``case`` key, so each distinct set is scored only once.
    expenses = materialize(tokenised_df.withColumn("case", F.xxhash64("clues")))
    train_df = expenses.where(
        F.col("known_type").isNotNull() & ~F.col("held_out")
    ).withColumnRenamed("known_type", "type")
    type_stats, metrics = materialize_with_metrics(
        train_df.groupBy("type").agg(
            F.count("*").alias("examples"), F.sum(F.size("clues")).alias("all_clues")
        ),
        commonest=_argmax_type("examples"),
    )
    token_counts = materialize(
        train_df.select("type", F.explode("clues").alias("clue"))
        .groupBy("clue", "type")
        .count()
    )
    case_tokens = expenses.select("case", F.explode("clues").alias("clue")).distinct()

    predictions = lookup_join(
        expenses, _predict_types(case_tokens, token_counts, type_stats), "case", "left"
    )
    predicted_type = F.coalesce("type", F.lit(metrics["commonest"]))
    return predictions.select(
        "expense_id", "known_type", "held_out", predicted_type.alias("predicted_type")
    )


def _predict_types(
    case_tokens: DataFrame, token_counts: DataFrame, type_stats: DataFrame
) -> DataFrame:
    """Return the highest-scoring ``(case, type)`` for each case with at least one in-vocabulary token."""
    vocab_size = token_counts.select("clue").distinct().count()
    type_stats = type_stats.withColumn(
        "per_clue", F.log(F.col("all_clues") + SMOOTHING * vocab_size)
    )
    unseen_log_prob = _smoothed_log_count(F.lit(0)) - F.col("per_clue")
    max_unseen, max_unseen_with_prior = type_stats.agg(
        F.max(unseen_log_prob), F.max(F.log("examples") + unseen_log_prob)
    ).first()
    token_stats = lookup_join(token_counts, type_stats, "type").groupBy("clue")
    token_stats = token_stats.agg(
        F.count("*").alias("types"),
        _argmax_type("count").alias("type"),
        F.greatest(
            F.max(_smoothed_log_count(F.col("count")) - F.col("per_clue")),
            F.lit(max_unseen),
        ).alias("best_fit"),
    )
    known_tokens = materialize(
        lookup_join(case_tokens, materialize(token_stats), "clue")
    )

    # Upper bound: a non-candidate type never occurs with the most selective token, and at most scores best_fit on the rest.
    selectivity_key = F.struct("types", "clue")
    upper_bound = (
        F.lit(max_unseen_with_prior)
        + F.sum("best_fit")
        - F.min_by("best_fit", selectivity_key)
    )
    selective_tokens = materialize(
        known_tokens.groupBy("case").agg(
            F.min_by("clue", selectivity_key).alias("clue"), upper_bound.alias("bound")
        )
    )
    top_candidates = _best_shortlisted_type(
        known_tokens, selective_tokens, token_counts, type_stats
    ).join(selective_tokens, "case")
    top_candidates = materialize(
        top_candidates.withColumn(
            "is_sure", F.col("score") > F.col("bound") + _ROUNDING_TOLERANCE
        )
    )
    rescored_df = _best_overall_type(
        top_candidates.where(~F.col("is_sure")).select("case", "clues"),
        known_tokens,
        token_counts,
        type_stats,
    )
    return (
        top_candidates.where("is_sure")
        .select("case", "type")
        .unionAll(rescored_df.select("case", "type"))
    )


def _best_shortlisted_type(
    known_tokens: DataFrame,
    selective_tokens: DataFrame,
    token_counts: DataFrame,
    type_stats: DataFrame,
) -> DataFrame:
    """Select the best type among each token's most frequent type and all types seen with the most selective token."""
    candidates = (
        many_to_many_join(selective_tokens, token_counts, "clue")
        .select("case", "type")
        .unionAll(known_tokens.select("case", "type"))
    )
    candidate_tokens = materialize(
        candidates.distinct().join(known_tokens.select("case", "clue"), "case")
    )
    support_df = lookup_join(
        candidate_tokens, token_counts, ["clue", "type"], "left"
    ).groupBy("case", "type")
    support_df = support_df.agg(
        F.sum(_smoothed_log_count(F.zeroifnull("count"))).alias("support"),
        F.count("*").alias("clues"),
    )
    return _select_top_type(
        lookup_join(support_df, type_stats, "type", source=candidate_tokens),
        "case",
        "clues",
    )


def _best_overall_type(
    cases: DataFrame,
    known_tokens: DataFrame,
    token_counts: DataFrame,
    type_stats: DataFrame,
) -> DataFrame:
    """Select the best of all types for each case, given its in-vocabulary token count in ``clues``.

    If a type shares no token with a case, its score depends only on that count. The best fallback type is computed
    once per count, so each case is scored only against that fallback and the types it shares a token with.
    """
    unseen_log_count = _smoothed_log_count(F.lit(0))
    case_lengths = F.lit(
        [row.clues for row in cases.select("clues").distinct().collect()]
    ).cast("array<long>")
    baseline_df = type_stats.withColumn("clues", F.explode(case_lengths)).withColumn(
        "support", F.col("clues") * unseen_log_count
    )
    fallbacks = lookup_join(
        cases, _select_top_type(baseline_df, "clues"), "clues"
    ).select("case", "clues", "type", F.lit(0))
    token_matches = many_to_many_join(
        materialize(known_tokens.select("case", "clue").join(cases, "case")),
        token_counts,
        "clue",
    )
    candidate_counts = token_matches.select("case", "clues", "type", "count").unionAll(
        fallbacks
    )
    support = F.col("clues") * unseen_log_count + F.sum(
        _smoothed_log_count(F.col("count")) - unseen_log_count
    )
    support_df = materialize(
        candidate_counts.groupBy("case", "clues", "type").agg(support.alias("support"))
    )
    return _select_top_type(
        lookup_join(support_df, type_stats, "type"), "case", "clues"
    )


def _select_top_type(support_df: DataFrame, *keys: str) -> DataFrame:
    scored_df = support_df.withColumn(
        "score",
        F.log("examples") + F.col("support") - F.col("clues") * F.col("per_clue"),
    )
    return scored_df.groupBy(*keys).agg(
        _argmax_type("score").alias("type"), F.max("score").alias("score")
    )


def _smoothed_log_count(count: Column) -> Column:
    return quantise(F.log(count + SMOOTHING))


def _argmax_type(metric_col: str) -> Column:
    return F.min_by("type", F.struct(-F.col(metric_col), "type"))


def run_classify_expense_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a type for every expense, to fill in missing types in the expense breakdown."""
    return classify_expense_types(open_database(spark, data_dir))
