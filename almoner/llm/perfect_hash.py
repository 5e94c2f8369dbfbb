"""Minimal perfect hashing by hash and displace (Belazzougui, Botelho and Dietzfelbinger, 2009).

Each key is a pair of independent 64-bit hashes. The first assigns it to a small bucket, and the bucket's
pilot (displacement value) maps its keys to collision-free slots. There are exactly as many slots as keys.
"""

from itertools import count

import numpy as np

PILOT_TYPE = np.dtype("<i4")

_KEYS_PER_BUCKET = 2

# The constants of the SplitMix64 finaliser.
_STEP = 0x9E3779B97F4A7C15
_FIRST_FACTOR = 0xBF58476D1CE4E5B9
_SECOND_FACTOR = 0x94D049BB133111EB


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit integers bijectively, so that every output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * np.uint64(_FIRST_FACTOR)
    values = (values ^ (values >> 27)) * np.uint64(_SECOND_FACTOR)
    return values ^ (values >> 31)


def bucket_count(key_count: int) -> int:
    return key_count // _KEYS_PER_BUCKET + 1


def compute_buckets(keys: np.ndarray, key_count: int) -> np.ndarray:
    return (mix64(keys[:, 0]) % np.uint64(bucket_count(key_count))).astype(np.int64)


def compute_slots(keys: np.ndarray, pilots: np.ndarray, key_count: int) -> np.ndarray:
    """Compute each key's slot from its bucket's pilot. A negative pilot directly encodes a singleton bucket's slot."""
    displaced = mix64(
        keys[..., 1] ^ mix64(keys[..., 0] + pilots.astype(np.uint64) * np.uint64(_STEP))
    )
    return np.where(
        pilots < 0, ~pilots, (displaced % np.uint64(key_count)).astype(np.int64)
    )


def find_pilots(keys: np.ndarray) -> np.ndarray:
    """Find a pilot for every bucket. The largest buckets are placed first, while most slots are still free."""
    if len(np.unique(keys, axis=0)) < len(keys):
        raise ValueError("a perfect hash needs distinct keys")
    buckets = compute_buckets(keys, len(keys))
    sizes = np.bincount(buckets, minlength=bucket_count(len(keys)))
    sorted_keys = keys[np.argsort(buckets)]
    offsets = np.cumsum(sizes) - sizes
    pilots = np.zeros(len(sizes), PILOT_TYPE)
    occupied = np.zeros(len(keys), bool)
    for size in range(sizes.max(), 1, -1):
        pending = np.flatnonzero(sizes == size)
        pilot_candidates = count()
        while len(pending):
            pilots[pending] = next(pilot_candidates)
            slots = compute_slots(
                sorted_keys[offsets[pending, None] + np.arange(size)],
                pilots[pending, None],
                len(keys),
            )
            _, inverse, slot_counts = np.unique(
                slots, return_inverse=True, return_counts=True
            )
            collision_free = (
                ~occupied[slots] & (slot_counts[inverse].reshape(slots.shape) == 1)
            ).all(axis=1)
            occupied[slots[collision_free]] = True
            pending = pending[~collision_free]
    pilots[sizes == 1] = ~np.flatnonzero(~occupied)
    return pilots
