from collections import Counter

import pytest
from pyspark.sql import functions as F

from almoner.llm.corpus import filter_rows_by_key, row_key, exclude_rows_by_key
from almoner.llm.secret_scan import redact_secrets
from tests.llm.samples import with_ids
from tests.support import settings, sorted_tuples

# The password is synthetic test data.
DUPLICATE_DOC = (None, "password=madeup123")
OTHER_DOCS = with_ids([None, "", *(f"text {n}" for n in range(40))])


@pytest.fixture
def repetitive_docs(spark, documents, as_if_large, monkeypatch, tmp_path):
    """Yield a multi-file DataFrame skewed by one duplicated row, with broadcasting of per-row results disabled."""
    monkeypatch.setattr("almoner.llm.corpus.MAX_BROADCAST_ROWS", 0)
    folder = str(tmp_path / "documents")
    documents([*OTHER_DOCS, *[DUPLICATE_DOC] * 1600]).repartition(8).write.parquet(
        folder
    )
    with settings(
        spark,
        {"spark.sql.shuffle.partitions": "16", "spark.sql.files.minPartitionNum": "8"},
    ):
        yield spark.read.parquet(folder)


def text_counts_and_max_task_size(docs) -> tuple[Counter, int]:
    texts, partition_ids = zip(
        *sorted_tuples(docs.select("text", F.spark_partition_id()))
    )
    return Counter(texts), max(Counter(partition_ids).values())


def test_key_filters_avoid_skew_on_duplicate_rows(repetitive_docs):
    keys = repetitive_docs.where(F.isnull("doc_id")).select(row_key().alias("row"))
    text_counts, max_task_size = text_counts_and_max_task_size(
        filter_rows_by_key(repetitive_docs, keys)
    )
    assert text_counts == {DUPLICATE_DOC[1]: 1600} and max_task_size <= 800
    assert (
        sorted_tuples(exclude_rows_by_key(repetitive_docs, keys), "doc_id", "text")
        == OTHER_DOCS
    )


def test_redaction_avoids_skew_on_duplicate_rows(repetitive_docs):
    text_counts, max_task_size = text_counts_and_max_task_size(
        redact_secrets(repetitive_docs)
    )
    assert (
        text_counts == {"[assign]": 1600, **{text: 1 for _, text in OTHER_DOCS}}
        and max_task_size <= 800
    )
