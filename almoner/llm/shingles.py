"""Convert text to a set of word shingles (n-grams).

Text is split on ASCII whitespace, and only ASCII letters are lowercased. Text with fewer words than the
shingle width produces a single shingle, and text with no words produces the empty set.
"""

import numpy as np
from xxhash import xxh3_64_intdigest

from almoner.llm.perfect_hash import mix64


def shingle_set(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    words = text.lower().split()
    return set(zip(*(words[offset:] for offset in range(min(width, len(words))))))


def shingle_tokens(text: bytes, width: int) -> np.ndarray:
    """Return the distinct 64-bit shingle hashes in ascending order."""
    word_hashes = np.fromiter(map(xxh3_64_intdigest, text.lower().split()), np.uint64)
    shingle_hashes = word_hashes
    for offset in range(1, min(width, len(word_hashes))):
        shingle_hashes = mix64(shingle_hashes[:-1]) + word_hashes[offset:]
    shingle_hashes = np.sort(shingle_hashes)
    return np.delete(
        shingle_hashes, np.flatnonzero(shingle_hashes[1:] == shingle_hashes[:-1])
    )
