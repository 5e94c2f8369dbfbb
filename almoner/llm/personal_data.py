"""Personal data (PII) detection with weak supervision, using only built-in Spark functions.

Regular expressions generate candidate spans, and pattern, gazetteer and context labelers vote on each. A single
aggregation counts every combination of votes and traits across the corpus. From those counts,
expectation-maximisation estimates each labeler's accuracy, and the resulting posteriors train a logistic
classifier that labels every span, including those with tied or missing votes. Texts are never shuffled.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.llm import spans
from almoner.llm.corpus import read_corpus, sanitise_text, with_text
from almoner.llm.label_model import (
    estimate_accuracies,
    fit_classifier,
    compute_posteriors,
)
from almoner.llm.pii_labelers import (
    BASE_KINDS,
    KIND_NAMES,
    LABELERS,
    TRAITS,
    candidates,
)
from almoner.sources.scratch import materialize


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic span classifier holding estimated labeler ``accuracies`` and a weight per vote, trait and kind."""

    accuracies: dict[str, float]
    weights: list[float]

    @classmethod
    def fit(cls, candidates_df: DataFrame) -> "SpanClassifier":
        """Fit on the output of ``propose_spans``.

        The data collected to the driver is bounded by the number of feature combinations, not the corpus size.
        """
        exploded_df = candidates_df.select(F.explode("candidates").alias("candidate"))
        feature_counts = sorted(
            exploded_df.groupBy(_build_features(F.col("candidate"))).count().collect()
        )
        n_features = len(LABELERS) + len(TRAITS) + len(KIND_NAMES)
        features = np.array([vector for vector, _ in feature_counts], float).reshape(
            -1, n_features
        )
        votes = features[:, : len(LABELERS)]
        counts = np.array([count for _, count in feature_counts], float)
        accuracies = estimate_accuracies(votes, counts)
        weights = fit_classifier(
            features, compute_posteriors(votes, accuracies), counts
        )
        return cls(dict(zip(LABELERS, accuracies.tolist())), weights.tolist())

    def accepted(self, candidate_spans: Column) -> Column:
        """Return all base spans plus the candidates whose predicted PII probability exceeds 0.5."""

        def is_pii(candidate: Column) -> Column:
            terms = F.zip_with(
                _build_features(candidate),
                F.lit(self.weights),
                lambda value, weight: value * weight,
            )
            return candidate["is_base"] | (
                F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term) > 0
            )

        return spans.sort_spans(F.filter(candidate_spans, is_pii), KIND_NAMES)


def propose_spans(docs: DataFrame) -> DataFrame:
    """Return ``(doc_id, candidates)`` for each row, materialized once for both training and inference."""
    texts_df = docs.select("doc_id", sanitise_text().alias("text"))
    return materialize(
        texts_df.select("doc_id", candidates(F.col("text")).alias("candidates"))
    )


def find_personal_data(
    docs: DataFrame, classifier: SpanClassifier | None = None
) -> DataFrame:
    """Return ``(doc_id, spans)`` for each row, with spans sorted by start offset, then by kind.

    Email addresses, IP addresses, card numbers with a valid check digit and international phone numbers are
    base spans and are always included. The classifier, fitted on ``docs`` unless one is provided, adds names,
    street addresses, and other account, identity and telephone numbers. Spans of different kinds may overlap.
    A null or empty text has no spans.
    """
    candidates_df = propose_spans(docs)
    classifier = classifier or SpanClassifier.fit(candidates_df)
    return candidates_df.select(
        "doc_id", classifier.accepted(F.col("candidates")).alias("spans")
    )


def redact_personal_data(
    docs: DataFrame, classifier: SpanClassifier | None = None
) -> DataFrame:
    """Replace each PII span with ``[kind]``, preserving all rows and columns. Null and PII-free texts are unchanged."""
    classifier = classifier or SpanClassifier.fit(propose_spans(docs))

    def redact(text: Column) -> Column:
        return spans.bind_once(
            classifier.accepted(candidates(text)),
            lambda pii_spans: spans.mask_spans(text, pii_spans),
        )

    return with_text(
        docs,
        F.when(F.col("text").isNotNull(), spans.bind_once(sanitise_text(), redact)),
    )


def _build_features(candidate: Column) -> Column:
    kind_one_hot = F.array(
        *((candidate["kind"] == name).cast("int") for name in KIND_NAMES)
    )
    return F.concat(candidate["votes"], candidate["traits"], kind_one_hot)


def run_personal_data_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts of email addresses, IP addresses, card and phone numbers."""
    spans_df = find_personal_data(read_corpus(spark, data_dir))
    return spans_df.select(
        "doc_id",
        *spans.summarize_spans(F.col("spans"), [kind.name for kind in BASE_KINDS])
    )
