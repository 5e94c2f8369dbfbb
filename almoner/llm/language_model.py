"""Per-language text likelihoods from a naive Bayes model over hashed byte trigrams."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almoner.functions.text import normalise_text
from almoner.llm.corpus import sanitise_text
from almoner.llm.workers import prepare_workers

UNDETERMINED = "und"

BUCKETS = 1 << 16

# The model takes 256 kB per language and is broadcast. Fitting fails if the labels have more codes than this.
MAX_LANGUAGES = 500

# The fraction of each language's trigrams modelled as uniform noise.
_LABEL_NOISE_FRACTION = 0.01

_LETTERS_ONLY = bytes(
    byte if byte >= 128 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)


@dataclass(frozen=True)
class LanguageModel:
    """Trigram log probabilities for each language.

    The first language is ``UNDETERMINED``. Its distribution is uniform, so it scores highest when no other fits.
    """

    languages: list[str]
    log_probabilities: np.ndarray

    @classmethod
    def fit(cls, labelled_df: DataFrame) -> "LanguageModel":
        """Fit on every ``text`` whose ``lang`` is a language code, pre-aggregating trigram counts within each task."""
        prepare_workers(labelled_df.sparkSession)
        training_df = labelled_df.select(
            language_code(F.col("lang")).alias("lang"), sanitise_text().alias("text")
        )
        training_df = training_df.where(F.col("lang").isNotNull())
        codes = sorted(
            row.lang for row in training_df.select("lang").distinct().collect()
        )
        if len(codes) > MAX_LANGUAGES:
            raise ValueError(
                f"the labels name {len(codes)} languages; a model holds at most {MAX_LANGUAGES}"
            )
        indexed_df = training_df.select(
            F.array_position(F.lit(codes).cast("array<string>"), F.col("lang")).alias(
                "lang"
            ),
            "text",
        )
        partial_counts_df = indexed_df.mapInArrow(
            _count_trigrams, "lang long, bucket long, count long"
        )
        totals = (
            partial_counts_df.groupBy("lang", "bucket")
            .agg(F.sum("count").alias("count"))
            .toArrow()
        )
        counts = np.zeros((BUCKETS, len(codes) + 1), np.float32)
        counts[:, 0] = 1
        counts[totals["bucket"].to_numpy(), totals["lang"].to_numpy()] = totals[
            "count"
        ].to_numpy()
        frequencies = counts / np.maximum(counts.sum(axis=0), 1)
        return cls(
            [UNDETERMINED, *codes],
            np.log(
                (1 - _LABEL_NOISE_FRACTION) * frequencies
                + _LABEL_NOISE_FRACTION / BUCKETS
            ),
        )

    def log_likelihoods(self, text: str) -> np.ndarray | None:
        """Return each language's log-likelihood, shifted so the maximum is 0, or None if the text has no letters."""
        buckets, counts = _hash_trigrams(text)
        # Each byte is in three trigrams, so the plain sum would count the evidence three times.
        scores = counts @ self.log_probabilities[buckets] / 3
        return scores - scores.max() if len(buckets) else None


def language_code(tag: Column) -> Column:
    """Extract the lowercase two- or three-letter code from a tag such as ``en-GB``; null if absent or undetermined."""
    code = F.regexp_extract(normalise_text(tag), r"^([a-z]{2,3})(?:[-_]|$)", 1)
    return F.when(~code.isin("", UNDETERMINED), code)


def _hash_trigrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    normalised = b" ".join(
        [b"", *text.lower().encode().translate(_LETTERS_ONLY).split(), b""]
    )
    byte_values = np.frombuffer(normalised, np.uint8).astype(np.uint32)
    trigrams = byte_values[:-2] << 16 | byte_values[1:-1] << 8 | byte_values[2:]
    # Multiplicative hashing by the golden ratio (Fibonacci hashing).
    return np.unique(trigrams * np.uint32(0x9E3779B1) >> 16, return_counts=True)


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(lambda: np.zeros(BUCKETS, np.int64))
    for batch in batches:
        for language, text in zip(batch["lang"].to_pylist(), batch["text"]):
            buckets, counts = _hash_trigrams(text.as_py())
            totals[language][buckets] += counts
    for language, counts in totals.items():
        nonzero_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "lang": np.full(len(nonzero_buckets), language),
                "bucket": nonzero_buckets,
                "count": counts[nonzero_buckets],
            }
        )
