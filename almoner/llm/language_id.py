"""Language identification that combines a text's content with its source metadata.

The posterior of a language is the product of three terms:

- the likelihood of the text;
- the likelihood of the language declared in the markup, based on how often declarations agree with the text;
- a prior from the hostname. Languages are counted per suffix, domain and host, and each level is smoothed
  towards its parent. A record's own text is excluded from its prior (leave-one-out).

The text likelihood dominates for long texts, while short texts rely more on the metadata. Texts are read
once and never shuffled.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.functions.text import lower
from almoner.llm.corpus import read_corpus, row_key, sanitise_text, exclude_rows_by_key
from almoner.llm.language_model import UNDETERMINED, LanguageModel, language_code
from almoner.llm.spans import bind_once
from almoner.llm.workers import apply_text_udf
from almoner.operators.skew import lookup_join
from almoner.sources.scratch import materialize

MIN_CONFIDENCE = 0.5

# Smoothing pseudo-count: each hostname level weights its parent's distribution as this many records.
PARENT_WEIGHT = 10.0

# Hostname levels, from least to most specific. A hostname without dots matches only the last.
_HOST_LEVEL_PATTERNS = {
    "suffix": r"\.[a-z][^.]*$",
    "domain": r"(?<![^.])[^.]++\.[a-z][^.]*$",
    "host": r".+",
}

_MARKUP_PATTERN = (
    r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*+>|&#?\w++;"
)
_HTML_LANG_PATTERN = r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([\w-]+)"""


def extract_document_evidence(docs: DataFrame, key: Column) -> DataFrame:
    """Extract language evidence, using ``lang`` as the declared language and ``source`` as the host if present."""
    declared, host = (
        F.col(name) if name in docs.columns else F.lit(None)
        for name in ("lang", "source")
    )
    return _select_evidence(
        docs, key, sanitise_text(), declared.cast("string"), host.cast("string")
    )


def extract_page_evidence(pages: DataFrame, key: Column) -> DataFrame:
    """Extract language evidence, stripping markup, scripts and styles from ``html``.

    The host is null if ``url`` cannot be parsed.
    """
    html = sanitise_text("html")
    text = F.regexp_replace(html, _MARKUP_PATTERN, " ")
    declared = F.regexp_extract(html, _HTML_LANG_PATTERN, 1)
    return _select_evidence(
        pages, key, text, declared, F.try_parse_url(F.trim("url"), F.lit("HOST"))
    )


def identify_languages(
    evidence_df: DataFrame,
    model: LanguageModel,
    min_confidence: float = MIN_CONFIDENCE,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Return ``(key, language, confidence, kept)`` for each evidence row.

    ``evidence_df`` is the output of ``extract_document_evidence`` or ``extract_page_evidence``.

    A text that is null or has no letters is undetermined with confidence 0. A row is kept if its language is
    determined, meets ``min_confidence`` and is in ``languages``, if provided. A missing host or a missing or
    unknown declared language is ignored. Ties resolve to the first language in the model.
    """
    spark = evidence_df.sparkSession
    codes = F.lit(model.languages)
    broadcast_model = spark.sparkContext.broadcast(model)
    text_log_likelihoods = apply_text_udf(
        spark,
        lambda text: broadcast_model.value.log_likelihoods(text.decode()),
        "array<double>",
        F.col("text"),
    )
    declared_index = F.nullif(F.array_position(codes, F.col("declared")), F.lit(0)) - 1
    likelihoods_df = evidence_df.select(
        "key",
        "host",
        declared_index.alias("declared"),
        text_log_likelihoods.alias("by_text"),
    )
    predictions_df = materialize(likelihoods_df.withColumn("guess", _argmax("by_text")))

    global_prior, reliability = _corpus_statistics(predictions_df, len(model.languages))
    posteriors_df = _with_priors(predictions_df, global_prior).withColumn(
        "scores", _log_posteriors(reliability, len(model.languages))
    )
    language = F.coalesce(F.get(codes, _argmax("scores")), F.lit(UNDETERMINED))
    identified_df = posteriors_df.select(
        "key",
        language.alias("language"),
        F.zeroifnull(_max_softmax_probability("scores")).alias("confidence"),
    )
    is_allowed = F.col("language").isin(
        sorted(
            set(model.languages if languages is None else languages) - {UNDETERMINED}
        )
    )
    return identified_df.withColumn(
        "kept", is_allowed & (F.col("confidence") >= min_confidence)
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_confidence: float = MIN_CONFIDENCE,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Return the rows that ``identify_languages`` keeps, with all their columns.

    Duplicates of a rejected row are also dropped. A model trained on no languages has no basis for rejecting
    rows, so all rows are returned unless specific ``languages`` are requested.
    """
    if languages is None and model.languages == [UNDETERMINED]:
        return docs
    identified_df = identify_languages(
        extract_document_evidence(docs, row_key()), model, min_confidence, languages
    )
    verdicts_df = materialize(identified_df.select(F.col("key").alias("row"), "kept"))
    return exclude_rows_by_key(docs, verdicts_df.where(~F.col("kept")))


def _select_evidence(
    df: DataFrame, key: Column, text: Column, declared: Column, host: Column
) -> DataFrame:
    return df.select(key, text, language_code(declared), lower(host)).toDF(
        "key", "text", "declared", "host"
    )


def _corpus_statistics(df: DataFrame, language_count: int) -> tuple[list[float], float]:
    """Return the language distribution and the agreement rate of declared and predicted languages, both smoothed."""
    language_stats = df.where(F.col("guess").isNotNull()).groupBy("guess")
    language_stats = language_stats.agg(
        F.count("*").alias("texts"),
        F.count("declared").alias("declaring"),
        F.count_if(F.col("declared") == F.col("guess")).alias("agreeing"),
    ).collect()
    text_counts = {row.guess: row.texts for row in language_stats}
    global_prior = [
        (text_counts.get(language, 0) + 1)
        / (sum(text_counts.values()) + language_count)
        for language in range(language_count)
    ]
    return global_prior, (sum(row.agreeing for row in language_stats) + 3) / (
        sum(row.declaring for row in language_stats) + 4
    )


def _with_priors(df: DataFrame, global_prior: list[float]) -> DataFrame:
    """Add a ``prior`` column. Counts are aggregated per hostname level and joined back with hot keys salted."""

    def smooth_prior(parent_prior: Column, language: Column) -> Column:
        leave_one_out_count = F.zeroifnull(F.col("counts")[language]) - F.col(
            "guess"
        ).eqNullSafe(language).cast("int")
        return (leave_one_out_count + PARENT_WEIGHT * parent_prior) / (
            F.col("total") - 1 + PARENT_WEIGHT
        )

    host_levels_df = df.withColumns(
        {
            level: F.regexp_substr("host", F.lit(pattern))
            for level, pattern in _HOST_LEVEL_PATTERNS.items()
        }
    )
    result_df = host_levels_df.withColumn("prior", F.lit(global_prior))
    for level in _HOST_LEVEL_PATTERNS:
        counts_df = (
            host_levels_df.dropna(subset=[level, "guess"])
            .groupBy(level, "guess")
            .count()
        )
        counts = F.map_from_entries(F.collect_list(F.struct("guess", "count"))).alias(
            "counts"
        )
        level_stats_df = materialize(
            counts_df.groupBy(level).agg(counts, F.sum("count").alias("total"))
        )
        prior = F.when(
            F.col("total").isNotNull(), F.transform("prior", smooth_prior)
        ).otherwise(F.col("prior"))
        result_df = (
            lookup_join(result_df, level_stats_df, level, "left", host_levels_df)
            .withColumn("prior", prior)
            .drop("counts", "total")
        )
    return result_df


def _log_posteriors(reliability: float, language_count: int) -> Column:
    def compute_log_posterior(text_log_likelihood: Column, language: Column) -> Column:
        mismatch_probability = (1 - reliability) / max(language_count - 1, 1)
        markup_likelihood = F.when(
            F.col("declared") == language, reliability
        ).otherwise(mismatch_probability)
        return (
            text_log_likelihood
            + F.log(markup_likelihood)
            + F.log(F.col("prior")[language])
        )

    return F.transform("by_text", compute_log_posterior)


def _argmax(scores_col: str) -> Column:
    return (F.array_position(scores_col, F.array_max(scores_col)) - 1).cast("int")


def _max_softmax_probability(log_scores_col: str) -> Column:
    def sum_exp(max_score: Column) -> Column:
        return F.aggregate(
            log_scores_col,
            F.lit(0.0),
            lambda acc, score: acc + F.exp(score - max_score),
        )

    return 1 / bind_once(F.array_max(log_scores_col), sum_exp)


def run_language_id(
    spark: SparkSession, data_dir: str, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Identify the language of every document and web page using a model trained on the documents' labels.

    Each row has either a ``doc_id`` or a ``page_id``, depending on its source table.
    """
    docs = read_corpus(spark, data_dir)
    pages = read_corpus(spark, data_dir, "pages")
    key = F.struct("doc_id", "page_id")
    null_id = F.lit(None).cast("long")
    evidence_df = extract_document_evidence(docs.withColumn("page_id", null_id), key)
    evidence_df = evidence_df.unionAll(
        extract_page_evidence(pages.withColumn("doc_id", null_id), key)
    )
    identified_df = identify_languages(
        evidence_df, LanguageModel.fit(docs), min_confidence
    )
    return identified_df.select(
        "key.doc_id", "language", "confidence", "kept", "key.page_id"
    )
