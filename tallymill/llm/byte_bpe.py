"""Byte-level BPE encoding and decoding from a token ranks file, without special tokens.

Both operate row by row on whole texts with no shuffle, so duplicate rows produce duplicate
results. Only the vocabulary is broadcast.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.llm.arrays import RaggedArray
from tallymill.llm.blocks import Columns, add_columns, valid_text
from tallymill.llm.characters import class_table
from tallymill.llm.pair_merging import PairMerger, build_merge_table
from tallymill.llm.pretokenizer import Pretokenizer

DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"


def read_vocabulary(path: str | None = None) -> list[bytes]:
    """Load tokens in rank order from a file with one base64 token and its rank per line.

    `path` defaults to DEFAULT_RANKS_FILE in the directory set by the TOKENIZER_DIR env variable.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE)
    lines = [
        line.rpartition(" ") for line in Path(path).read_text().splitlines() if line
    ]
    tokens_by_rank = {int(rank): base64.b64decode(token) for token, _, rank in lines}
    if sorted(tokens_by_rank) != list(range(len(lines))):
        raise ValueError(f"the ranks in {path} are not 0, 1, 2 and so on")
    if len({token for token in tokens_by_rank.values() if len(token) == 1}) != 256:
        raise ValueError(f"{path} lacks a token for some byte")
    return [tokens_by_rank[rank] for rank in range(len(lines))]


def encode(
    docs_df: DataFrame,
    vocabulary: Sequence[bytes],
    packed: bool = False,
    verified: bool = False,
) -> DataFrame:
    """Tokenize `text`, adding `n_tokens`, `token_ids` and `token_offsets` (start offsets in bytes).

    If `packed` is set, the IDs are stored as one binary value of little-endian 32-bit integers (the
    format training jobs read) instead of an array. If `verified` is set, the IDs are also decoded
    and `round_trips` indicates whether the result matches the text. Null text is encoded as empty.
    """
    tables = (_as_array(vocabulary), build_merge_table(vocabulary), class_table())
    broadcast_tables = docs_df.sparkSession.sparkContext.broadcast(tables)

    def encode_blocks(blocks: Iterator[pa.Array]) -> Iterator[Columns]:
        tokens, merges, char_classes = broadcast_tables.value
        pretokenizer = Pretokenizer(char_classes)
        merger = PairMerger(tokens, merges)
        token_sizes = RaggedArray.of_bytes(tokens).sizes
        for block in blocks:
            pieces, piece_bounds = pretokenizer.split(block)
            ids_by_piece = merger.encode(pieces)
            ids = RaggedArray(
                ids_by_piece.values.astype("<i4", copy=False),
                ids_by_piece.bounds[piece_bounds],
            )
            sizes = token_sizes[ids.values]
            offsets = (
                np.cumsum(sizes)
                - sizes
                - ids.per_value(RaggedArray.of_bytes(block).bounds[:-1])
            )
            ids_column = ids.to_binaries() if packed else ids.to_lists()
            columns = [
                ids.sizes,
                ids_column,
                ids.holding(offsets.astype(np.int32)).to_lists(),
            ]
            if verified:
                columns += [
                    pc.equal(
                        _decode_ids(ids, tokens),
                        RaggedArray.of_bytes(block).to_binaries(),
                    )
                ]
            yield columns

    id_type = "binary" if packed else "array<int>"
    schema = f"n_tokens bigint, token_ids {id_type}, token_offsets array<int>"
    return add_columns(
        docs_df,
        valid_text(),
        schema + ", round_trips boolean" * verified,
        encode_blocks,
    )


def decode(df: DataFrame, vocabulary: Sequence[bytes]) -> DataFrame:
    """Decode `token_ids`, in array or packed format, into a binary `decoded` column.

    A slice of a text's IDs decodes to the bytes between the corresponding offsets, which may split
    a character. Null decodes as empty, and an out-of-vocabulary ID fails the job.
    """
    broadcast_vocabulary = df.sparkSession.sparkContext.broadcast(_as_array(vocabulary))

    def decode_blocks(blocks: Iterator[pa.Array]) -> Iterator[Columns]:
        for block in blocks:
            if pa.types.is_list(block.type):
                ids = RaggedArray.of_lists(block)
            else:
                packed = RaggedArray.of_bytes(block)
                ids = RaggedArray(packed.values.view("<u4"), packed.bounds // 4)
            yield (_decode_ids(ids, broadcast_vocabulary.value),)

    return add_columns(df, F.col("token_ids"), "decoded binary", decode_blocks)


def _decode_ids(ids: RaggedArray, vocabulary: pa.Array) -> pa.Array:
    tokens = RaggedArray.of_bytes(vocabulary.take(ids.values))
    return RaggedArray(tokens.values, tokens.bounds[ids.bounds]).to_binaries()


def _as_array(vocabulary: Sequence[bytes]) -> pa.Array:
    return pa.array(vocabulary, pa.large_binary())
