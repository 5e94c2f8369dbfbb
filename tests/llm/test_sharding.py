import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from almoner.llm.sharding import (
    sample_communication_matrix,
    run_shard_documents,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.samples import EDGE_CASE_TEXTS, with_ids, generate_text
from tests.support import sorted_tuples


def assert_shards_balanced_and_contiguous(assignments, shards):
    slots_by_shard = defaultdict(list)
    for shard, slot in sorted(assignments):
        slots_by_shard[shard].append(slot)
    base_size, remainder = divmod(len(assignments), shards)
    assert [slots_by_shard[shard] for shard in range(shards)] == [
        [*range(base_size + (n < remainder))] for n in range(shards)
    ]


def test_each_row_is_assigned_once_to_balanced_shards(spark, corpus, any_size):
    rows = [
        *with_ids(
            [
                *EDGE_CASE_TEXTS,
                generate_text(0, 100_000),
                *(generate_text(n, 3) for n in range(300)),
            ]
        ),
        *[(None, "copy")] * 200,
    ]
    result = sorted_tuples(run_shard_documents(spark, corpus(documents=rows)))
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert Counter(row[:3] for row in result) == Counter(
        (doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in encoded
    )
    assert {
        (strategy, resized_shard) for _, _, _, strategy, _, _, resized_shard in result
    } == {("rows", None)}
    assert_shards_balanced_and_contiguous([row[4:6] for row in result], 24)
    assert len({shard for doc_id, *_, shard, _, _ in result if doc_id is None}) == 24


@pytest.mark.parametrize("count", [0, 1, 5])
def test_handles_fewer_rows_than_shards_and_column_name_collision(documents, count):
    docs = documents(with_ids(["text"] * count)).withColumnRenamed("key", "shard")
    sharded = shuffle_into_shards(docs, 7)
    assert sharded.columns == [*docs.columns, "slot"]
    assignments = sorted_tuples(sharded, "shard", "slot")
    assert len(assignments) == count
    assert_shards_balanced_and_contiguous(assignments, 7)


def test_shuffle_is_uncorrelated_reproducible_and_written_in_order(spark, tmp_path):
    df = spark.range(0, 6000, numPartitions=5)
    shuffled_ids = [
        row[2]
        for row in sorted_tuples(shuffle_into_shards(df, 3), "shard", "slot", "id")
    ]
    assert (
        abs(np.corrcoef(shuffled_ids, range(6000))[0, 1]) < 0.05
        and abs(np.corrcoef(shuffled_ids[1:], shuffled_ids[:-1])[0, 1]) < 0.05
    )
    assert shuffled_ids != [
        row[2]
        for row in sorted_tuples(
            shuffle_into_shards(df, 3, seed=1), "shard", "slot", "id"
        )
    ]

    write_shards(shuffle_into_shards(df, 3), str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards").glob("shard=*/*.parquet"))
    assert [
        value
        for file in files
        for value in pq.ParquetFile(file).read()["id"].to_pylist()
    ] == shuffled_ids


@pytest.mark.parametrize("shards", [1, 2, 16, 17, 5000])
def test_shards_are_balanced_for_any_shard_count(spark, shards):
    sharded = shuffle_into_shards(spark.range(0, 7001, numPartitions=4), shards)
    assert_shards_balanced_and_contiguous(
        sorted_tuples(sharded, "shard", "slot"), shards
    )


def test_shuffle_is_unchanged_when_matrix_exceeds_broadcast_limit(spark, monkeypatch):
    df = spark.range(0, 500, numPartitions=4)
    broadcast_result = sorted_tuples(shuffle_into_shards(df))
    monkeypatch.setattr("almoner.llm.sharding.MAX_BROADCAST_CELLS", 0)
    assert sorted_tuples(shuffle_into_shards(df)) == broadcast_result


def test_large_shard_uses_more_tasks_than_configured_shuffle_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr("almoner.llm.sharding.TASK_BYTES", 1000)
    sharded = shuffle_into_shards(spark.range(0, 6000, numPartitions=4), 1).withColumn(
        "task", F.spark_partition_id()
    )
    assignments = sorted_tuples(sharded, "shard", "slot", "task")
    assert_shards_balanced_and_contiguous(
        [assignment[:2] for assignment in assignments], 1
    )
    assert max(Counter(task for *_, task in assignments).values()) < 500


def test_communication_matrix_has_exact_marginals_at_any_size():
    sizes = np.array([0, 7, 30_000_000_000, 1, 12_345_678_901])
    matrix = sample_communication_matrix(sizes, 24, seed=0)
    assert (
        matrix.min() >= 0
        and (matrix.sum(axis=1) == sizes).all()
        and np.ptp(matrix.sum(axis=0)) <= 1
    )


def test_communication_matrix_counts_are_hypergeometric():
    samples = np.array(
        [
            sample_communication_matrix(np.array([10, 20, 30]), 3, seed)[1, 1]
            for seed in range(1500)
        ]
    )
    assert samples.mean() == pytest.approx(20 / 3, abs=0.15)
    assert samples.var() == pytest.approx(20 * (1 / 3) * (2 / 3) * (40 / 59), rel=0.12)
