"""A log-frequency Bloom filter (Talbot and Osborne, 2007).

A count c is quantized to level 1 + floor(log2 c), and its key is inserted at every level up to
that one. A lookup probes levels 1, 2, ... until the first miss. Levels are therefore never
underestimated, and the probability of overestimating by d decays geometrically in d. All bits of
an entry lie in one 64-bit word, so each probe takes a single memory access.

The upper 32 bits of a key select its shard, and the lower 32 bits (the tag) identify it within
that shard, so only four bytes per key are shuffled. In a shard of two million keys, tag collisions
add about 0.1% to the false positive rate.
"""

from __future__ import annotations

import numpy as np

from tallymill.llm.arrays import GOLDEN_RATIO_64, RaggedArray, mix64

# Together these give a false positive rate of about 1% per probe.
BITS_PER_ENTRY = 12
BITS_PER_PROBE = 5

MAX_LEVEL = 63

_LEVEL_SALTS = np.arange(MAX_LEVEL + 1, dtype=np.uint64) * GOLDEN_RATIO_64

# Midpoint of the count range for each level.
LEVEL_COUNTS = np.array([0, *((3 * 2.0**level - 1) / 2 for level in range(MAX_LEVEL))])


def quantise(counts: np.ndarray) -> np.ndarray:
    return np.frexp(counts)[1]


def get_shard_ids(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Range-partition keys into equal-width shards, so sorted keys are also sorted by shard."""
    return ((keys >> 32) * n_shards >> 32).astype(np.int32)


def get_key_tags(keys: np.ndarray) -> np.ndarray:
    """Return the lower 32 bits of each key, which can replace the full key within its shard."""
    return keys.astype(np.uint32)


def build_shard(keys: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """Build a Bloom filter shard sized for the given keys, as an array of 64-bit words."""
    bitset = np.zeros(int(levels.sum()) * BITS_PER_ENTRY // 64 + 1, np.uint64)
    for level in range(1, levels.max(initial=0) + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        np.bitwise_or.at(bitset, *_probe_positions(keys, level, np.uint64(len(bitset))))
    return bitset


def read_levels(shards: RaggedArray, keys: np.ndarray) -> np.ndarray:
    """Look up the level of each key in its shard, returning 0 for missing keys."""
    shard_ids = get_shard_ids(keys, len(shards.sizes))
    starts = shards.bounds[shard_ids]
    sizes = shards.sizes.astype(np.uint64)[shard_ids]
    levels = np.zeros(len(keys), np.int8)
    active_indices = np.arange(len(keys))
    for level in range(1, MAX_LEVEL + 1):
        offsets, masks = _probe_positions(
            keys[active_indices], level, sizes[active_indices]
        )
        active_indices = active_indices[
            shards.values[starts[active_indices] + offsets] & masks == masks
        ]
        if not len(active_indices):
            break
        levels[active_indices] = level
    return levels


def _probe_positions(
    keys: np.ndarray, level: int, n_words: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hashes = mix64(get_key_tags(keys) + _LEVEL_SALTS[level])
    masks = np.zeros_like(hashes)
    for i in range(BITS_PER_PROBE):
        masks |= np.uint64(1) << (hashes >> 6 * i & 63)
    return ((hashes >> 32) * n_words >> 32).astype(np.int64), masks
