"""Adaptive prefix filtering over each document's rarest shingles (Wang, Li and Feng, 2012).

With tokens sorted by ascending frequency, two similar sets must share a token within a short prefix of each,
and extending the prefixes by ``k`` tokens requires ``k`` more matches. A longer prefix costs more to compare
but leaves fewer candidates to verify, so each document uses the length with the lowest estimated cost.

Token frequencies are exact counts over all documents. Texts are hash-partitioned into slices of bounded size.
Each slice pre-aggregates its token counts and shuffles them as packed arrays to one reducer per hash range,
which returns the totals in the same order. Even a very frequent token is shuffled only once per slice.
"""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from almoner.llm.corpus import row_key, sanitise_text
from almoner.llm.shingles import shingle_tokens
from almoner.llm.workers import prepare_workers
from almoner.session import shuffle_partitions

# Target size of the text that one task holds in memory at a time.
SLICE_BYTES = 6 << 20

# Maximum number of token matches that an extended prefix can require.
MAX_MATCHES = 16

# Approximate per-token cost of verifying a pair on its text, relative to comparing one prefix token.
VERIFICATION_COST = 20

_SET_SUMMARY_SCHEMA = "row struct<doc_id: long, text_hash: long>, digest binary, size int, shared int, prefix array<long>, text binary"


def summarise_shingle_sets(
    docs: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return each row's ``row_key``, text ``digest`` and shingle set ``size``.

    The remaining columns are null for documents with too few shared tokens to reach the threshold. Otherwise,
    ``shared`` counts the tokens that also occur in another document, and at least one row per digest includes
    the ``text`` and the ``prefix``. The prefix excludes tokens that occur only in that document.
    """
    prepare_workers(docs.sparkSession)
    texts = docs.select(
        row_key().alias("row"), sanitise_text().cast("binary").alias("text")
    )
    total_bytes = texts.agg(F.sum(F.length("text") + 64)).first()[0] or 0
    slice_count = max(
        math.ceil(total_bytes / SLICE_BYTES), shuffle_partitions(docs.sparkSession)
    )

    def count_tokens(rows: pa.Table) -> pa.Table:
        tokens, counts = np.unique(
            np.concatenate(_build_shingle_sets(rows, width)), return_counts=True
        )
        partition_ids, starts = np.unique(
            (tokens >> 32) * np.uint64(slice_count) >> 32, return_index=True
        )
        offsets = np.append(starts, len(tokens))
        # The high 32 bits of a hash select the partition, so only the low 32 are sent. Collisions are safe: both
        # tokens get their combined count everywhere, and any ordering that is consistent across documents is valid.
        packed = {"tokens": tokens.astype(np.int32), "counts": counts.astype(np.int32)}
        keys = {
            "part": partition_ids.astype(np.int64),
            "sender": np.full(len(partition_ids), rows["slice"][0].as_py()),
        }
        return pa.table(
            keys
            | {
                name: pa.ListArray.from_arrays(offsets, values)
                for name, values in packed.items()
            }
        )

    def summarise_slice(rows: pa.Table, token_totals: pa.Table) -> pa.Table:
        sets = _build_shingle_sets(rows, width)
        totals = pc.list_flatten(token_totals.sort_by("part")["totals"]).to_numpy()
        frequencies = totals[np.unique(np.concatenate(sets), return_inverse=True)[1]]
        summaries = rows.drop_columns("slice").to_pylist()
        seen_digests = set()
        for row, tokens, token_freqs in zip(
            summaries, sets, np.split(frequencies, np.cumsum(list(map(len, sets))))
        ):
            row["size"], shared_count = len(tokens), np.count_nonzero(token_freqs > 1)
            row["shared"] = (
                shared_count
                if shared_count and shared_count >= threshold * len(tokens)
                else None
            )
            if row["shared"] and row["digest"] not in seen_digests:
                row["prefix"] = select_adaptive_prefix(
                    tokens, token_freqs, threshold
                ).view(np.int64)
                seen_digests.add(row["digest"])
            else:
                row["text"] = None
        return pa.Table.from_pylist(summaries, summary_schema)

    summary_schema = to_arrow_schema(StructType.fromDDL(_SET_SUMMARY_SCHEMA))
    digest = F.substring(F.unhex(F.sha2("text", 256)), 1, 16)
    # Salting with the partition id spreads out identical rows, and a retried task assigns each row the same slice.
    slice_id = F.pmod(F.xxhash64("row", F.spark_partition_id()), F.lit(slice_count))
    slices = texts.withColumns({"digest": digest, "slice": slice_id})
    partial_counts = slices.groupBy("slice").applyInArrow(
        count_tokens, "part long, sender long, tokens array<int>, counts array<int>"
    )
    global_counts = partial_counts.groupBy("part").applyInArrow(
        _sum_counts, "part long, sender long, totals array<int>"
    )
    return (
        slices.groupBy("slice")
        .cogroup(global_counts.groupBy("sender"))
        .applyInArrow(summarise_slice, _SET_SUMMARY_SCHEMA)
    )


def select_adaptive_prefix(
    tokens: np.ndarray, frequencies: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return the shared tokens of the prefix with the lowest estimated cost. ``tokens`` must be in ascending order.

    The cost covers comparing prefixes with every candidate and verifying those that pass. If ``m`` matches are
    required and the prefix tokens have ``p`` postings in total, at most ``p / m`` candidates pass.
    """
    rarest_first = np.argsort(frequencies, kind="stable")
    min_overlap = math.ceil(threshold * len(tokens))
    required_matches = np.arange(1, min(MAX_MATCHES, min_overlap) + 1)
    lengths = len(tokens) - min_overlap + required_matches
    posting_counts = np.cumsum(frequencies[rarest_first] - 1.0)[lengths - 1]
    costs = (
        posting_counts[0] * lengths
        + VERIFICATION_COST * len(tokens) * posting_counts / required_matches
    )
    prefix = rarest_first[: lengths[np.argmin(costs)]]
    return tokens[prefix[frequencies[prefix] > 1]]


def _build_shingle_sets(rows: pa.Table, width: int) -> list[np.ndarray]:
    return [shingle_tokens(text.as_py(), width) for text in rows["text"]]


def _sum_counts(sent: pa.Table) -> pa.Table:
    tokens = sent["tokens"].combine_chunks()
    counts = pc.list_flatten(sent["counts"]).to_numpy()
    _, inverse = np.unique(tokens.flatten().to_numpy(), return_inverse=True)
    totals = np.minimum(np.bincount(inverse, counts), np.iinfo(np.int32).max).astype(
        np.int32
    )[inverse]
    offsets = np.cumsum([0, *tokens.value_lengths().to_numpy()])
    return sent.select(["part", "sender"]).append_column(
        "totals", pa.ListArray.from_arrays(offsets, totals)
    )
