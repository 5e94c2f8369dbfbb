"""Byte-level BPE encoding and decoding using a table of merge ranks.

Both run in a single pass over Arrow batches without a shuffle. The rank table (about 1 MB) is broadcast, and
each worker reuses its cache of common words across the tasks of a job.
"""

import base64
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.llm.corpus import read_corpus, sanitise_text
from almoner.llm.rank_queue import merge_pairs
from almoner.llm.word_cache import ID_TYPE, SPLIT_PATTERN, WordCache, read_vocabulary
from almoner.llm.workers import (
    binary_array,
    offsets_and_bytes,
    cache_per_worker,
    split_batches,
)

RANKS_FILE = "byte_bpe_50k.tiktoken"

_SPLIT = regex.compile(SPLIT_PATTERN)


def encode(
    docs: DataFrame,
    ranks_file: str | None = None,
    packed: bool = False,
    decoded: bool = False,
) -> DataFrame:
    """``(doc_id, token_ids)`` for each row; a null or empty text has no ids. There are no special tokens.

    ``ranks_file`` has a token in base 64 and its rank on each line. The ids are an array, or if ``packed``
    little-endian 32-bit integers in one binary value. ``decoded`` adds the bytes that they decode to.
    """
    get_codec = _codec_per_worker(docs.sparkSession, ranks_file)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = get_codec()
        for batch in split_batches(batches):
            offsets, ids = codec.words.encode(batch["text"])
            token_ids = (
                binary_array(offsets, ids)
                if packed
                else pa.ListArray.from_arrays(offsets, ids)
            )
            encoded = pa.record_batch(
                {"doc_id": batch["doc_id"], "token_ids": token_ids}
            )
            yield (
                encoded.append_column("decoded", codec.decode(offsets, ids))
                if decoded
                else encoded
            )

    schema = f"doc_id long, token_ids {'binary' if packed else 'array<int>'}{', decoded binary' if decoded else ''}"
    return docs.select(
        F.col("doc_id").cast("long"), sanitise_text().alias("text")
    ).mapInArrow(encode_batches, schema)


def decode(tokens: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """Decode each ``token_ids`` array to bytes and return ``(doc_id, decoded)``.

    Null arrays are treated as empty, and null or unknown ids decode to U+FFFD.
    """
    get_codec = _codec_per_worker(tokens.sparkSession, ranks_file)

    def count_tokens(batch: pa.RecordBatch) -> np.ndarray:
        return pc.list_value_length(batch["token_ids"]).to_numpy()

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = get_codec()
        for batch in split_batches(batches, count_tokens):
            offsets = np.cumsum([0, *count_tokens(batch)])
            ids = batch["token_ids"].flatten().fill_null(-1).to_numpy()
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "decoded": codec.decode(offsets, ids)}
            )

    inputs = tokens.select(
        F.col("doc_id").cast("long"),
        F.coalesce("token_ids", F.array()).alias("token_ids"),
    )
    return inputs.mapInArrow(decode_batches, "doc_id long, decoded binary")


class _Codec:
    def __init__(self, ranks_table: bytes):
        lines = filter(None, map(bytes.split, ranks_table.splitlines()))
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        token_by_rank = {rank: token for token, rank in ranks.items()}
        self._unknown = max(ranks.values()) + 1
        tokens = [
            token_by_rank.get(rank, "�".encode()) for rank in range(self._unknown + 1)
        ]
        self._tokens = pa.array(tokens, pa.large_binary())
        lengths = list(map(len, tokens))
        self.words = WordCache(partial(_tokenize, ranks, lengths), lengths)

    def decode(self, offsets: np.ndarray, ids: np.ndarray) -> pa.Array:
        valid_ids = np.where((ids >= 0) & (ids < self._unknown), ids, self._unknown)
        token_offsets, content = offsets_and_bytes(self._tokens.take(valid_ids))
        return binary_array(token_offsets[offsets], content)


def _codec_per_worker(
    spark: SparkSession, ranks_file: str | None
) -> Callable[[], _Codec]:
    return cache_per_worker(
        spark, partial(_Codec, read_vocabulary(spark, ranks_file, RANKS_FILE))
    )


def _tokenize(
    ranks: dict[bytes, int], lengths: list[int], texts: list[str]
) -> list[int]:
    return merge_pairs(
        [match.encode() for text in texts for match in _SPLIT.findall(text)],
        ranks,
        lengths,
    )


def run_bpe_round_trip(
    spark: SparkSession, data_dir: str, ranks_file: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning its token count and digests of the ids and decoded bytes."""
    return encode(
        read_corpus(spark, data_dir), ranks_file, packed=True, decoded=True
    ).select(
        "doc_id",
        (F.length("token_ids") / ID_TYPE.itemsize).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
