"""Minimal perfect hashing with hash-and-displace, mapping n keys to slots 0 to n - 1.

A key is a pair of well-mixed unsigned 64-bit integers, the first of which selects a bucket. The
hash function is stored as one 32-bit integer per bucket: either a seed that maps the bucket's keys
to free slots or, for a single-key bucket, the slot itself. This uses 16 bits per key.
"""

from __future__ import annotations

import numpy as np

from stageloom.llm.batches import mix64

SEED_TYPE = np.dtype("<i4")


def n_buckets(n_keys: int) -> int:
    return n_keys // 2 + 1


def compute_buckets(keys: np.ndarray, n_keys: int) -> np.ndarray:
    return (keys[:, 0] % np.uint64(n_buckets(n_keys))).astype(np.int64)


def compute_slots(keys: np.ndarray, seeds: np.ndarray, n_keys: int) -> np.ndarray:
    """Compute each key's slot from its bucket's seed. Unknown keys map to arbitrary slots."""
    hashed_slots = mix64(
        keys[:, 0] ^ mix64(keys[:, 1] + seeds.astype(np.uint64))
    ) % np.uint64(n_keys)
    return np.where(seeds < 0, ~seeds, hashed_slots.astype(np.int64))


def find_seeds(keys: np.ndarray) -> np.ndarray:
    """Find seeds that map distinct keys to distinct slots, placing the largest buckets first."""
    n_keys = len(keys)
    if len(np.unique(keys, axis=0)) < n_keys:
        raise ValueError("a perfect hash function needs distinct keys")
    buckets = compute_buckets(keys, n_keys)
    sizes = np.bincount(buckets)[buckets]
    seeds = np.zeros(n_buckets(n_keys), SEED_TYPE)
    is_free = np.ones(n_keys, bool)
    by_bucket = np.argsort(buckets, kind="stable")
    slot_owners = np.empty(n_keys, np.int64)

    for size in range(sizes.max(initial=0), 1, -1):
        pending = by_bucket[sizes[by_bucket] == size].reshape(-1, size)
        while len(pending):
            # Try the next seed for all pending buckets. If keys collide, only one gets the slot.
            seeds[buckets[pending[:, 0]]] += 1
            indices = pending.ravel()
            slots = compute_slots(
                keys[indices], seeds[buckets[indices]], n_keys
            ).reshape(-1, size)
            slot_owners[slots] = pending
            is_placed = (is_free[slots] & (slot_owners[slots] == pending)).all(axis=1)
            is_free[slots[is_placed]] = False
            pending = pending[~is_placed]

    seeds[buckets[sizes == 1]] = ~np.flatnonzero(is_free)
    return seeds
