"""Word-level token cache for byte-level tokenizers that pre-tokenize with ``SPLIT_PATTERN``.

Texts are split only where that pattern ends a match regardless of context. The resulting segments are
mostly single words, and concatenating their token IDs gives exactly the token IDs of the whole text.
"""

import os
import string
from array import array
from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from almoner.llm.workers import binary_array, offsets_and_bytes, find_equal_runs

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

ID_TYPE = np.dtype("<i4")

# Per-worker memory budget for cached words and their token IDs, enough for about 700,000 words.
CACHE_BYTES = 32 << 20
_NUM_SLOTS = 1 << 21

# Cache misses are tokenized in batches of about this size.
_BATCH_BYTES = 8 << 10

_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_IS_OTHER_ASCII = (np.arange(256) < 128) & ~_IS_LETTER
# Unicode whitespace starts with a control byte, a space, or one of these four UTF-8 lead bytes.
_STARTS_VISIBLE = (np.arange(256) > 32) & ~np.isin(
    np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3]
)


class WordCache:
    """A hash table from words to token IDs, backed by flat arrays. Each word has two candidate slots."""

    def __init__(
        self,
        tokenize: Callable[[list[str]], Iterable[int]],
        token_lengths: Sequence[int],
    ):
        """``tokenize`` returns the concatenated token IDs of texts; ``token_lengths`` holds each ID's byte length."""
        self._tokenize = tokenize
        self._token_lengths = np.array(token_lengths)
        self._words = _Arena()
        self._ids = _Arena()
        self._entry_in_slot = np.zeros(_NUM_SLOTS, np.int32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize texts into ``(offsets, token_ids)``, with a start offset per text plus a final end offset."""
        text_offsets, data = offsets_and_bytes(texts)
        boundaries = _find_safe_boundaries(data, text_offsets)
        words = binary_array(boundaries, data).dictionary_encode()
        entries = self._entries(words.dictionary)
        word_offsets, ids = offsets_and_bytes(
            self._ids.take(entries).take(words.indices)
        )
        self._make_room()
        return word_offsets[
            np.searchsorted(boundaries, text_offsets)
        ] // ID_TYPE.itemsize, ids.view(ID_TYPE)

    def _entries(self, words: pa.Array) -> np.ndarray:
        """Return the cache entry index of each word, inserting any misses. ``words`` must be distinct."""
        hashes = np.fromiter(map(hash, words.to_numpy(zero_copy_only=False)), np.int64)
        slots_a = hashes % _NUM_SLOTS
        slots_b = (hashes >> 32) % _NUM_SLOTS
        entries = np.zeros(len(words), np.int32)
        for candidates in (self._entry_in_slot[slots_a], self._entry_in_slot[slots_b]):
            entries = np.where(
                pc.equal(self._words.take(candidates), words), candidates, entries
            )

        misses = np.flatnonzero(entries == 0)
        for batch in find_equal_runs(
            np.cumsum(pc.binary_length(words).to_numpy()[misses]) // _BATCH_BYTES
        ):
            new_words = words.take(misses[batch])
            self._ids.extend(self._packed_ids(new_words))
            entries[misses[batch]] = self._words.extend(new_words)
        self._entry_in_slot[
            np.where(self._entry_in_slot[slots_a], slots_b, slots_a)[misses]
        ] = entries[misses]
        return entries

    def _packed_ids(self, words: pa.Array) -> pa.Array:
        """Return each word's packed token IDs. Words are joined at safe boundaries to reduce per-text overhead."""
        offsets, data = offsets_and_bytes(words)
        can_merge = (
            _is_space_before_word(data, " ")[offsets]
            & (offsets > 0)
            & (np.diff(offsets, append=0) > 1)
        )
        texts = (
            binary_array(offsets[~can_merge], data)
            .cast(pa.string())
            .to_numpy(zero_copy_only=False)
        )
        ids = np.fromiter(self._tokenize(texts.tolist()), ID_TYPE)
        return binary_array(
            np.searchsorted(np.cumsum(self._token_lengths[ids]), offsets, side="right"),
            ids,
        )

    def _make_room(self) -> None:
        """Evict the newest words, which are the most likely to be rare, until the cache fits its budget."""
        while self._words.size + self._ids.size > CACHE_BYTES:
            num_retained = max(1, len(self._words) * 3 // 4)
            self._entry_in_slot[self._entry_in_slot >= num_retained] = 0
            self._words.truncate(num_retained)
            self._ids.truncate(num_retained)


class _Arena:
    """A growable list of byte strings with no per-entry object overhead. Entry 0 is the empty string."""

    def __init__(self):
        self._offsets = array("q", [0, 0])
        self._content = bytearray()

    def __len__(self) -> int:
        return len(self._offsets) - 1

    @property
    def size(self) -> int:
        return len(self._content) + len(self) * self._offsets.itemsize

    def extend(self, values: pa.Array) -> np.ndarray:
        offsets, data = offsets_and_bytes(values)
        self._offsets.frombytes((offsets[1:] + len(self._content)).tobytes())
        self._content += data.tobytes()
        return np.arange(len(self) - len(values), len(self))

    def take(self, indices: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._content)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).take(
            indices
        )

    def truncate(self, length: int) -> None:
        del self._content[self._offsets[length] :], self._offsets[length + 1 :]


def read_vocabulary(spark: SparkSession, path: str | None, default_name: str) -> bytes:
    """Read a vocabulary file from any Spark-readable path, defaulting to ``default_name`` in ``$TOKENIZER_DIR``."""
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise FileNotFoundError(
                f"name the vocabulary file, or set TOKENIZER_DIR to the folder of {default_name}"
            )
        with open(
            os.path.join(os.environ["TOKENIZER_DIR"], default_name), "rb"
        ) as file:
            return file.read()
    return bytes(spark.read.format("binaryFile").load(path).first().content)


def _find_safe_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets where splitting does not change the tokenization.

    These fall between texts, after an ASCII word, before a word's leading space, and on both sides of
    a newline that precedes a word.
    """
    is_before_newline = _is_space_before_word(data, "\n")
    is_boundary = _is_space_before_word(data, " ") | is_before_newline
    # Ignore the lookahead at a text's last byte, since the next byte belongs to another text.
    is_boundary[text_offsets - 1] = False
    is_boundary[1:] |= is_before_newline[:-1]
    is_boundary[1:-1] |= _IS_LETTER.take(data[:-1]) & _IS_OTHER_ASCII.take(data[1:])
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _is_space_before_word(data: np.ndarray, whitespace: str) -> np.ndarray:
    """Return a mask over all offsets, including the end, marking ``whitespace`` followed by a visible character."""
    mask = np.zeros(len(data) + 1, bool)
    positions = np.flatnonzero(data[:-1] == ord(whitespace))
    mask[positions] = _STARTS_VISIBLE.take(data[positions + 1])
    return mask
