"""Store token ids in raw binary shards, with a minimal perfect hash index for constant-time key lookups.

A store is a directory containing:

- ``tokens-*.bin``: raw little-endian token ids, sorted by ``doc_id`` within and across shards;
- ``index-*.mph``: one file per hash partition of the keys, holding the minimal perfect hash pilots followed by
  one ``INDEX_SLOT_DTYPE`` record per key. A slot's fingerprint rejects unknown keys that hash to that slot;
- ``keys``: the keys as Parquet, since the index does not store them;
- ``manifest.json``: the list of committed files. It is written last, which makes the commit atomic.

Each task attempt writes to unique file names. Files from failed or duplicate attempts are not listed in the
manifest and are never read. The directory can be on any file system accessible to both Spark and Arrow.
"""

import hashlib
import json
import math
import os
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass
from functools import lru_cache, partial
from itertools import accumulate, chain
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from almoner.llm.corpus import read_corpus, sanitise_text
from almoner.llm.perfect_hash import (
    PILOT_TYPE,
    bucket_count,
    compute_buckets,
    find_pilots,
    compute_slots,
)
from almoner.llm.word_cache import ID_TYPE, WordCache, read_vocabulary
from almoner.llm.workers import (
    binary_array,
    offsets_and_bytes,
    cache_per_worker,
    split_batches,
    prepare_workers,
    find_equal_runs,
)
from almoner.operators.ordering import with_group_position
from almoner.session import shuffle_partitions
from almoner.sources.files import Location
from almoner.sources.scratch import materialize_with_metrics, scratch_location

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0

# Target maximum number of keys per index partition, which bounds the memory needed to build or read one.
KEYS_PER_PART = 1_000_000

INDEX_SLOT_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("shard", "<i4"), ("offset", "<i8"), ("n_tokens", "<u4")]
)


@dataclass(frozen=True)
class TokenStore:
    """A handle to a committed token store, keyed by ``(doc_id, copy)``.

    ``doc_id`` may be null, and ``copy`` is the zero-based index among rows with the same ``doc_id``.
    """

    folder: str
    id_type: str
    shard_files: list[str | None]
    shard_starts: list[int]
    part_files: list[str | None]
    part_keys: list[int]

    @classmethod
    def open(cls, store_dir: str) -> "TokenStore":
        """Load a store from its manifest. ``store_dir`` must be an absolute path or a URI."""
        with _open_input_file(store_dir, "manifest.json") as file:
            return cls(**{**json.loads(file.read()), "folder": store_dir})

    def get(self, doc_id: int | None, copy: int = 0) -> np.ndarray | None:
        """Return a document's token ids, or None for an unknown key. Needs three small reads and no Spark session."""
        digest = hashlib.md5(
            f"{'' if doc_id is None else doc_id}/{copy}".encode(), usedforsecurity=False
        ).digest()
        partition = int.from_bytes(digest[:4]) % len(self.part_files)
        key = np.frombuffer(digest, "<u8").reshape(1, 2)
        if not (num_keys := self.part_keys[partition]):
            return None
        with _open_input_file(self.folder, self.part_files[partition]) as file:
            pilot = _read(file, PILOT_TYPE, compute_buckets(key, num_keys)[0], 1)
            (slot,) = _read(
                file,
                INDEX_SLOT_DTYPE,
                compute_slots(key, pilot, num_keys)[0],
                1,
                bucket_count(num_keys) * PILOT_TYPE.itemsize,
            )
        if slot["fingerprint"] != key[0, 1]:
            return None
        return self._payload(slot["shard"], slot["offset"], slot["n_tokens"])

    def keys(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema("doc_id long, copy long").parquet(
            f"{self.folder}/keys"
        )

    def fetch(self, keys_df: DataFrame) -> DataFrame:
        """Return ``(doc_id, start, n_tokens, token_ids)`` for each ``(doc_id, copy)`` row found in the store.

        ``start`` is the document's global token offset, and ``token_ids`` holds little-endian 32-bit integers.
        Keys are sorted by index partition and then by shard and offset, so adjacent reads can be coalesced.
        """
        prepare_workers(keys_df.sparkSession)
        hashed_df = _with_key_digest(
            keys_df.select("doc_id", "copy"), len(self.part_files)
        ).hint("rebalance", "part")
        offsets_df = hashed_df.sortWithinPartitions("part").mapInArrow(
            self._look_up, "doc_id long, shard int, offset long, n_tokens long"
        )
        reads_df = offsets_df.repartition(
            shuffle_partitions(keys_df.sparkSession),
            "shard",
            F.shiftright("offset", 20),
        )
        return reads_df.sortWithinPartitions("shard", "offset").mapInArrow(
            self._read_payloads,
            "doc_id long, start long, n_tokens long, token_ids binary",
        )

    def _look_up(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        load_partition = lru_cache(maxsize=1)(self._index_part)
        for rows in (
            batch[run]
            for batch in batches
            for run in find_equal_runs(batch["part"].to_numpy())
        ):
            partition = rows["part"][0].as_py()
            keys = _split_digests(rows["digest"])
            if num_keys := self.part_keys[partition]:
                pilots, slots = load_partition(partition)
                found = slots[
                    compute_slots(
                        keys, pilots[compute_buckets(keys, num_keys)], num_keys
                    )
                ]
                fields = {
                    "shard": found["shard"],
                    "offset": found["offset"],
                    "n_tokens": found["n_tokens"].astype("i8"),
                }
                yield pa.record_batch({"doc_id": rows["doc_id"], **fields}).filter(
                    found["fingerprint"] == keys[:, 1]
                )

    def _index_part(self, partition: int) -> tuple[np.ndarray, np.ndarray]:
        with _open_input_file(self.folder, self.part_files[partition]) as file:
            pilots = _read(file, PILOT_TYPE, 0, bucket_count(self.part_keys[partition]))
            return pilots, _read(
                file, INDEX_SLOT_DTYPE, 0, self.part_keys[partition], pilots.nbytes
            )

    def _read_payloads(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        shard_starts = np.array(self.shard_starts)
        for rows in split_batches(
            batches, lambda batch: batch["n_tokens"].to_numpy() * ID_TYPE.itemsize
        ):
            shard, offset, length = (
                rows[name].to_numpy() for name in ("shard", "offset", "n_tokens")
            )
            is_gap = (shard[1:] != shard[:-1]) | (offset[1:] != (offset + length)[:-1])
            runs = find_equal_runs(np.cumsum([0, *is_gap]))
            ids = np.concatenate(
                [
                    self._payload(shard[run][0], offset[run][0], length[run].sum())
                    for run in runs
                ]
            )
            token_ids = binary_array(np.cumsum([0, *length]), ids.astype(ID_TYPE))
            start = shard_starts[shard] + offset
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "start": start,
                    "n_tokens": length,
                    "token_ids": token_ids,
                }
            )

    def _payload(self, shard: int, offset: int, length: int) -> np.ndarray:
        with _open_input_file(self.folder, self.shard_files[shard]) as file:
            return _read(file, np.dtype(self.id_type), offset, length)


def write_token_store(
    docs_df: DataFrame,
    store_dir: str,
    tokenizer_file: str | None = None,
    end_id: int = END_ID,
) -> TokenStore:
    """Tokenize each row's text, append ``end_id``, and write a store to ``store_dir``, which must not exist yet.

    Null or empty text is stored as just ``end_id``, and special tokens in the input are encoded as ordinary
    text. Null ``doc_id`` values sort first, and rows with the same ``doc_id`` are stored consecutively, ordered
    by text hash. Empty input produces a store with no keys. Token ids are stored as uint16 if they all fit,
    otherwise as uint32.
    """
    spark = docs_df.sparkSession
    location = Location(spark, store_dir)
    definition = read_vocabulary(spark, tokenizer_file, TOKENIZER_FILE)
    if location.exists():
        raise FileExistsError(store_dir)
    id_type = (
        "<u2"
        if max(end_id, *Tokenizer.from_buffer(definition).get_vocab().values()) < 2**16
        else "<u4"
    )

    offsets_df, metrics = materialize_with_metrics(
        _write_shards(docs_df, str(location), definition, end_id, id_type),
        keys=F.count("*"),
        last_shard=F.max("shard"),
    )
    keyed_df = with_group_position(offsets_df, ["doc_id"], ["shard", "offset"], "copy")
    keyed_df.select("doc_id", "copy").write.parquet(str(location / "keys"))
    num_partitions = max(
        shuffle_partitions(spark), math.ceil(metrics["keys"] / KEYS_PER_PART)
    )
    index_df = _write_index(_with_key_digest(keyed_df, num_partitions), str(location))
    shards_df = offsets_df.groupBy("shard", "file").agg(F.sum("n_tokens"))

    shard_files, shard_token_counts = _files_and_sizes(
        shards_df, (metrics["last_shard"] or 0) + 1
    )
    shard_starts = list(accumulate(shard_token_counts, initial=0))
    store = TokenStore(
        str(location),
        id_type,
        shard_files,
        shard_starts,
        *_files_and_sizes(index_df, num_partitions),
    )
    (location / "manifest.json").create_text(
        json.dumps({**asdict(store), "folder": None})
    )
    return store


def _write_shards(
    docs_df: DataFrame, store_dir: str, definition: bytes, end_id: int, id_type: str
) -> DataFrame:
    """Write one shard per ``doc_id`` range and return each document's shard, file, offset and token count."""
    get_encoder = cache_per_worker(
        docs_df.sparkSession, partial(_build_encoder, definition)
    )

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        shard = TaskContext.get().partitionId()
        encode = get_encoder()
        tokens_written = 0
        filename = f"tokens-{shard:06d}-{uuid4().hex}.bin"
        with _open_output_stream(store_dir, filename) as file:
            for batch in split_batches(chain([first_batch], batches)):
                offsets, ids = encode(batch["text"])
                file.write(np.insert(ids.astype(id_type), offsets[1:], end_id))
                offsets = tokens_written + offsets + np.arange(len(offsets))
                tokens_written = offsets[-1]
                fields = {
                    "shard": np.full(len(batch), shard, np.int32),
                    "file": [filename] * len(batch),
                    "offset": offsets[:-1],
                }
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], **fields, "n_tokens": np.diff(offsets)}
                )

    df = docs_df.select(F.col("doc_id").cast("long"), sanitise_text().alias("text"))
    sort_keys = ["doc_id", F.xxhash64("text")]
    sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    return sorted_df.mapInArrow(
        write_shard, "doc_id long, shard int, file string, offset long, n_tokens long"
    )


def _write_index(hashed_df: DataFrame, store_dir: str) -> DataFrame:
    def write_partition(table: pa.Table) -> pa.Table:
        partition = table["part"][0].as_py()
        keys = _split_digests(table["digest"].combine_chunks())
        pilots = find_pilots(keys)
        slots = np.zeros(len(keys), INDEX_SLOT_DTYPE)
        slot_indices = compute_slots(
            keys, pilots[compute_buckets(keys, len(keys))], len(keys)
        )
        for field in INDEX_SLOT_DTYPE.names:
            slots[field][slot_indices] = (
                keys[:, 1] if field == "fingerprint" else table[field].to_numpy()
            )
        filename = f"index-{partition:06d}-{uuid4().hex}.mph"
        with _open_output_stream(store_dir, filename) as file:
            file.write(pilots.tobytes() + slots.tobytes())
        return pa.table({"part": [partition], "file": [filename], "keys": [len(keys)]})

    entries_df = hashed_df.select("part", "digest", "shard", "offset", "n_tokens")
    return entries_df.groupBy("part").applyInArrow(
        write_partition, "part long, file string, keys long"
    )


def _with_key_digest(keys_df: DataFrame, num_partitions: int) -> DataFrame:
    """Add each key's 128-bit ``digest`` and index partition (``part``), computed as in ``TokenStore.get``."""
    digest = F.md5(
        F.concat_ws("/", F.coalesce(F.col("doc_id").cast("string"), F.lit("")), "copy")
    )
    partition = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % num_partitions
    return keys_df.withColumns(
        {
            "doc_id": F.col("doc_id").cast("long"),
            "digest": F.unhex(digest),
            "part": partition,
        }
    )


def _split_digests(digests: pa.Array) -> np.ndarray:
    return offsets_and_bytes(digests)[1].view("<u8").reshape(-1, 2)


def _files_and_sizes(
    files_df: DataFrame, num_files: int
) -> tuple[list[str | None], list[int]]:
    """Collect one ``(index, file, size)`` row per written file into lists of names and sizes, by file index."""
    filenames = [None] * num_files
    sizes = [0] * num_files
    for index, filename, size in files_df.collect():
        filenames[index], sizes[index] = filename, size
    return filenames, sizes


def _build_encoder(
    definition: bytes,
) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """Build a function that encodes an array of texts into offsets and token ids.

    Uses a per-word cache when that is guaranteed to give identical results, and otherwise encodes each text whole.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def tokenize(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    def encode_uncached(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = pa.array(tokenize(texts.to_pylist()), pa.large_list(pa.int32()))
        return ids.offsets.to_numpy(), ids.values.to_numpy()

    if not _is_plain_byte_bpe(tokenizer):
        return encode_uncached
    # A byte-level vocabulary represents each byte as one character, so these are byte lengths.
    lengths = [
        len(tokenizer.id_to_token(token) or "")
        for token in range(max(tokenizer.get_vocab().values()) + 1)
    ]
    return WordCache(lambda texts: chain.from_iterable(tokenize(texts)), lengths).encode


def _is_plain_byte_bpe(tokenizer: Tokenizer) -> bool:
    """Check for a byte-level BPE that uses the standard split regex and whose tokens reproduce the input bytes."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        isinstance(pre_tokenizer, ByteLevel)
        and isinstance(model, BPE)
        and pre_tokenizer.use_regex
        and tokenizer.normalizer is None
        and not (
            pre_tokenizer.add_prefix_space
            or model.continuing_subword_prefix
            or model.end_of_word_suffix
        )
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
        and tokenizer.get_vocab().keys() >= set(ByteLevel.alphabet())
    )


def _resolve_filesystem(directory: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(
        directory if os.path.isabs(directory) else quote(directory, safe=":/@")
    )


def _open_output_stream(directory: str, filename: str) -> pa.NativeFile:
    fs, path = _resolve_filesystem(directory)
    fs.create_dir(path)
    return fs.open_output_stream(f"{path}/{filename}")


def _open_input_file(directory: str, filename: str) -> pa.NativeFile:
    fs, path = _resolve_filesystem(directory)
    return fs.open_input_file(f"{path}/{filename}")


def _read(
    file: pa.NativeFile, dtype: np.dtype, start: int, count: int, byte_offset: int = 0
) -> np.ndarray:
    return np.frombuffer(
        file.read_at(
            int(count) * dtype.itemsize, byte_offset + int(start) * dtype.itemsize
        ),
        dtype,
    )


def run_token_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write all documents to a token store, then fetch each by key and return its offset, token count and checksum."""
    written_store = write_token_store(
        read_corpus(spark, data_dir),
        output_dir or str(scratch_location(spark)),
        tokenizer_file,
    )
    store = TokenStore.open(written_store.folder)
    return store.fetch(store.keys(spark)).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )
