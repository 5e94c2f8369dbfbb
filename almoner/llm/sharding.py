"""Uniform random shuffle into equally sized shards, using a single exchange (Gustedt, 2008).

The number of rows each partition sends to each shard is sampled first, from the distribution induced by a
uniform permutation of the whole table. Each partition then permutes its rows locally and distributes them
according to those counts, and each shard permutes the rows it receives. Row processing uses only built-in
Spark functions.
"""

import json
import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almoner.llm.corpus import read_corpus
from almoner.session import shuffle_partitions
from almoner.sources.scratch import materialize, scratch_location
from almoner.sources.sizes import input_bytes

SHARDS = 24

# Per-record storage in a shard in addition to the text: the record id.
RECORD_OVERHEAD_BYTES = 8

# Above this many cells (8 bytes each), the communication matrix is joined with a second shuffle of the rows.
MAX_BROADCAST_CELLS = 32_000_000

# Target amount of data for one task to receive and sort, measured as Parquet size.
TASK_BYTES = 64 << 20

# monotonically_increasing_id() stores the row index within the partition in this many low bits.
_ROW_BITS = 33


def shuffle_into_shards(
    df: DataFrame, num_shards: int = SHARDS, seed: int = 0
) -> DataFrame:
    """Assign each row a ``shard`` and a zero-based ``slot`` within it. Shard row counts differ by at most one.

    Assignment ignores column values, so nulls, duplicates and hot keys cause no skew. Existing ``shard`` or
    ``slot`` columns are overwritten. If there are fewer rows than shards, the trailing shards are empty. The
    result is deterministic for the same seed and input partitions.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    hashed_df = df.select(
        F.struct("*").alias("row"),
        _seeded_hash(F.monotonically_increasing_id(), seed, "send").alias("draw"),
    )
    # Materialize so that a retried task distributes exactly the rows that were counted.
    permuted_df = materialize(
        hashed_df.sortWithinPartitions("draw").select(
            "row", F.monotonically_increasing_id().alias("id")
        )
    )
    num_tasks = max(
        shuffle_partitions(df.sparkSession),
        math.ceil(input_bytes(permuted_df) / TASK_BYTES),
    )
    assigned_df = _assign_slots(
        _assign_shards(permuted_df, num_shards, seed), num_shards, num_tasks, seed
    )
    output_row = (
        F.col("row").withField("shard", F.col("shard")).withField("slot", F.col("slot"))
    )
    return assigned_df.select(output_row.alias("row")).select("row.*")


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write ``shard=N`` partition directories. Reading their files in name order yields rows in slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)


def sample_communication_matrix(
    partition_sizes: np.ndarray, num_shards: int, seed: int
) -> np.ndarray:
    """Sample the row count each partition sends to each shard (multivariate hypergeometric, exact marginals)."""
    # Unlike np.random.Generator, RandomState supports populations larger than one billion.
    rng = np.random.RandomState(seed)
    base_size, remainder = divmod(int(partition_sizes.sum()), num_shards)
    matrix = np.zeros((len(partition_sizes), num_shards), np.int64)
    unassigned = partition_sizes.astype(np.int64)
    for shard in range(num_shards):
        matrix[:, shard] = _sample_multivariate_hypergeometric(
            unassigned, base_size + (shard < remainder), rng
        )
        unassigned -= matrix[:, shard]
    return matrix


def _sample_multivariate_hypergeometric(
    sizes: np.ndarray, num_draws: int, rng: np.random.RandomState
) -> np.ndarray:
    """Return per-group counts for ``num_draws`` draws without replacement from groups of the given ``sizes``.

    Recursively samples a count for each pair of groups, then splits that count within the pair.
    """
    if len(sizes) <= 1:
        return np.full(len(sizes), num_draws)
    left, right = np.pad(sizes, (0, len(sizes) % 2)).reshape(-1, 2).T
    pair_counts = _sample_multivariate_hypergeometric(left + right, num_draws, rng)
    left_counts = np.zeros_like(pair_counts)
    has_draws = pair_counts > 0
    left_counts[has_draws] = rng.hypergeometric(
        left[has_draws], right[has_draws], pair_counts[has_draws]
    )
    return np.column_stack([left_counts, pair_counts - left_counts]).ravel()[
        : len(sizes)
    ]


def _assign_shards(permuted_df: DataFrame, num_shards: int, seed: int) -> DataFrame:
    df = permuted_df.withColumn("sender", F.shiftright("id", _ROW_BITS))
    partition_sizes = dict(sorted(df.groupBy("sender").count().collect()))
    ends = sample_communication_matrix(
        np.array(list(partition_sizes.values())), num_shards, seed
    ).cumsum(axis=1)
    matrix_df = _materialise_matrix(
        permuted_df.sparkSession, list(partition_sizes), ends
    )
    joined_df = df.join(
        matrix_df.hint(
            "broadcast" if ends.size <= MAX_BROADCAST_CELLS else "shuffle_hash"
        ),
        "sender",
    )

    # Binary search for the first shard whose end offset exceeds the row's index in its source partition.
    joined_df = joined_df.withColumn("shard", F.lit(0))
    row_index = F.col("id") % (1 << _ROW_BITS)
    for power in reversed(range((num_shards - 1).bit_length())):
        is_past_end = F.get("ends", F.col("shard") + (2**power - 1)) <= row_index
        joined_df = joined_df.withColumn(
            "shard", F.col("shard") + F.when(is_past_end, 2**power).otherwise(0)
        )
    return joined_df.select("row", "id", "shard")


def _materialise_matrix(
    spark: SparkSession, senders: list[int], ends: np.ndarray
) -> DataFrame:
    """Write the matrix to shared scratch storage and read it back, so plan and task sizes do not grow with it."""
    lines = (
        json.dumps({"sender": sender, "ends": row.tolist()})
        for sender, row in zip(senders, ends)
    )
    file = scratch_location(spark)
    file.create_text("\n".join(lines))
    return spark.read.schema("sender long, ends array<long>").json(str(file))


def _assign_slots(
    sharded_df: DataFrame, num_shards: int, num_tasks: int, seed: int
) -> DataFrame:
    """Randomly permute each shard and add each row's position as ``slot``.

    A shard may be too large for one task, so it is salted into buckets that are sorted separately and concatenated.
    """
    buckets_per_shard = math.ceil(8 * num_tasks / num_shards)
    # Keep the join key non-nullable, or Spark pushes down a null filter that inlines every binary search step.
    salt = F.coalesce(
        F.pmod(_seeded_hash(F.col("id"), seed, "piece"), F.lit(buckets_per_shard)),
        F.lit(0),
    )
    df = sharded_df.withColumn("piece", F.col("shard") * buckets_per_shard + salt)
    running_total = F.sum("count").over(Window.partitionBy("shard").orderBy("piece"))
    offsets_df = (
        df.groupBy("shard", "piece")
        .count()
        .select("piece", (running_total - F.col("count")).alias("start"))
    )
    bucket_window = Window.partitionBy("piece").orderBy(
        _seeded_hash(F.col("id"), seed, "receive"), "id"
    )
    # The sort and the join share this exchange.
    ranked_df = df.repartition(num_tasks, "piece").withColumn(
        "place", F.row_number().over(bucket_window) - 1
    )
    return ranked_df.join(offsets_df.hint("merge"), "piece").withColumn(
        "slot", F.col("start") + F.col("place")
    )


def _seeded_hash(row_id: Column, seed: int, namespace: str) -> Column:
    return F.xxhash64(F.lit(seed), F.lit(namespace), row_id)


def run_shard_documents(
    spark: SparkSession, data_dir: str, num_shards: int = SHARDS, seed: int = 0
) -> DataFrame:
    """Shuffle documents uniformly into shards of equal row count and return their positions, sizes and checksums."""
    sharded_df = shuffle_into_shards(
        read_corpus(spark, data_dir).select("doc_id", "text"), num_shards, seed
    )
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return sharded_df.select(
        "doc_id",
        (F.length(text_bytes).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
