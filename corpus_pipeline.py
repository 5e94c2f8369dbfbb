"""From raw documents to token ids: identify, de-duplicate, decontaminate, redact and encode.

Each stage consumes the previous stage's output, and all but the last preserve their input columns, including any
extra ones. Documents are checkpointed as Parquet to ``spark.checkpoint.dir`` between stages, so losing an
executor recomputes at most part of one stage. Empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py hdfs:///corpus hdfs:///tokens
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.llm.byte_bpe import encode
from almoner.llm.corpus import read_corpus
from almoner.llm.decontamination import drop_contaminated
from almoner.llm.jaccard_join import drop_near_duplicates
from almoner.llm.language_id import filter_by_language
from almoner.llm.language_model import LanguageModel
from almoner.llm.secret_scan import redact_secrets
from almoner.session import build_session
from almoner.sources.scratch import materialize


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep only documents confidently classified as one of the languages labelled in the ``lang`` column.

    Texts that are null, empty or contain no letters are dropped. A null ``lang`` or ``source`` is just treated as
    unknown. If no row has a ``lang``, there is no training data and all rows are kept.
    """
    return filter_by_language(docs, LanguageModel.fit(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles).

    Identical rows are deduplicated to one. Null ids sort last, and all texts with no words are kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain an item from the ``benchmark`` table in ``sf_dir``. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and recompute ``n_chars``. All rows are kept, and null texts stay null."""
    return redact_secrets(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids and the SHA-256 hash of the decoded text. A null text has no token ids."""
    return encode(docs, decoded=True).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("secret_scan", mask_secrets),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the token ids of the remaining documents."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("result_dir", help="new folder for the token ids")
    options = parser.parse_args()
    run(build_session(), options.data_dir).write.parquet(options.result_dir)
