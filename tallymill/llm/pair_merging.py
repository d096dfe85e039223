"""Encode pretokenized pieces as BPE token ids, always merging the leftmost lowest-rank pair."""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from tallymill.llm.arrays import RaggedArray

# Per-task cache limits: the number of pieces beyond the vocabulary, and the total number of ids.
CACHED_PIECES = 100_000
MAX_CACHED_IDS = 2_000_000
# Pieces of up to this many bytes use the vectorized merge, whose cost is quadratic in their length.
SHORT_PIECE_LENGTH = 32

_NO_MERGE = np.iinfo(np.int32).max


def build_merge_table(tokens: Sequence[bytes]) -> np.ndarray:
    """Return (left id << 32 | right id, merged id) for every token pair that forms another token."""
    ranks = {token: rank for rank, token in enumerate(tokens)}
    merges = [
        (ranks[token[:split]] << 32 | ranks[token[split:]], merged_id)
        for merged_id, token in enumerate(tokens)
        for split in range(1, len(token))
        if token[:split] in ranks and token[split:] in ranks
    ]
    return np.array(merges, np.int64).reshape(-1, 2)


class PairMerger:
    """BPE encoder that merges each distinct piece in a batch once and caches results until full.

    The cache is seeded with the vocabulary, since a piece that is already a token is never split.
    """

    def __init__(self, tokens: pa.Array, merges: np.ndarray) -> None:
        vocabulary = RaggedArray.of_bytes(tokens)
        single_byte_ids = np.flatnonzero(vocabulary.sizes == 1)
        self._byte_ids = np.zeros(256, np.int32)
        self._byte_ids[vocabulary.take(single_byte_ids).values] = single_byte_ids
        self._pairs = pd.Index(merges[:, 0])
        self._merged = np.append(merges[:, 1], _NO_MERGE)
        self._merged_by_pair = dict(zip(*merges.T.tolist()))
        self._capacity = len(tokens) + CACHED_PIECES
        self._known = tokens
        self._known_ids = RaggedArray(
            np.arange(len(tokens), dtype=np.int32), np.arange(len(tokens) + 1)
        )

    def encode(self, pieces: pa.Array) -> RaggedArray:
        """Return the token ids for each piece."""
        n_cached = len(self._known)
        dict_encoded = pa.concat_arrays([self._known, pieces]).dictionary_encode()
        new_ids = self._merge(RaggedArray.of_bytes(dict_encoded.dictionary[n_cached:]))
        ids = RaggedArray(
            np.concatenate([self._known_ids.values, new_ids.values]),
            np.concatenate(
                [
                    self._known_ids.bounds,
                    self._known_ids.bounds[-1] + new_ids.bounds[1:],
                ]
            ),
        )
        n_within_limit = np.searchsorted(ids.bounds, MAX_CACHED_IDS, "right") - 1
        cache_size = max(n_cached, min(self._capacity, n_within_limit))
        self._known = dict_encoded.dictionary[:cache_size]
        self._known_ids = RaggedArray(
            ids.values[: ids.bounds[cache_size]], ids.bounds[: cache_size + 1]
        )
        return ids.take(dict_encoded.indices[n_cached:].to_numpy())

    def _merge(self, pieces: RaggedArray) -> RaggedArray:
        """Apply BPE merges, writing each piece's token ids over the start of its byte-level ids."""
        ids = pieces.holding(self._byte_ids[pieces.values])
        sizes = pieces.sizes
        n_ids = self._merge_short(ids)
        for row in np.flatnonzero(sizes > SHORT_PIECE_LENGTH):
            piece_ids = ids.values[ids.bounds[row] : ids.bounds[row + 1]]
            merged = self._merge_long(piece_ids.tolist())
            piece_ids[: len(merged)], n_ids[row] = merged, len(merged)
        return ids.where(ids.places() < ids.per_value(n_ids))

    def _merge_short(self, ids: RaggedArray) -> np.ndarray:
        """Merge short pieces in place, one matrix per width. Merged rows move to the next width down."""
        sizes, n_ids = ids.sizes, ids.sizes
        rows, matrix = np.empty(0, np.int64), np.empty(
            (0, SHORT_PIECE_LENGTH), np.int64
        )
        for width in range(SHORT_PIECE_LENGTH, 1, -1):
            columns = np.arange(width)
            new_rows = np.flatnonzero(sizes == width)
            rows = np.concatenate([rows, new_rows])
            matrix = np.concatenate(
                [matrix, ids.values[ids.bounds[new_rows, None] + columns]]
            )
            pairs = matrix[:, :-1] << 32 | matrix[:, 1:]
            ranks = self._merged[self._pairs.get_indexer(pairs.ravel())].reshape(
                pairs.shape
            )
            merge_pos = ranks.argmin(axis=1)
            min_rank = ranks[np.arange(len(rows)), merge_pos]

            is_done = min_rank == _NO_MERGE
            ids.values[ids.bounds[rows[is_done], None] + columns] = matrix[is_done]
            n_ids[rows[is_done]] = width
            rows, matrix, merge_pos, min_rank = (
                array[~is_done] for array in (rows, matrix, merge_pos, min_rank)
            )
            matrix = np.where(
                columns[:-1] < merge_pos[:, None], matrix[:, :-1], matrix[:, 1:]
            )
            matrix[np.arange(len(rows)), merge_pos] = min_rank
        ids.values[ids.bounds[rows]], n_ids[rows] = matrix[:, 0], 1
        return n_ids

    def _merge_long(self, ids: list[int]) -> list[int]:
        """Merge using a linked list and a min-heap of pairs. -1 marks both ends and deleted nodes."""
        ids = [-1, *ids, -1]
        next_pos = list(range(1, len(ids) + 1))
        prev_pos = list(range(-1, len(ids)))

        def get_rank(left: int, right: int) -> int:
            return self._merged_by_pair.get(left << 32 | right, _NO_MERGE)

        heap = sorted((get_rank(*pair), pos) for pos, pair in enumerate(pairwise(ids)))
        while heap[0][0] != _NO_MERGE:
            merged_id, pos = heapq.heappop(heap)
            right = next_pos[pos]
            if get_rank(ids[pos], ids[right]) != merged_id:
                continue
            ids[pos], ids[right] = merged_id, -1
            next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
            for left in (prev_pos[pos], pos):
                heapq.heappush(heap, (get_rank(ids[left], ids[next_pos[left]]), left))
        return [token for token in ids if token >= 0]
