"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import hashlib
import random
import struct
from itertools import accumulate, pairwise, product

import pyarrow as pa
import pytest
import regex
import tiktoken
from pyspark.errors import PythonException

from tallymill.llm import byte_bpe, pair_merging, queries
from tallymill.llm.characters import class_table
from tallymill.llm.pretokenizer import Pretokenizer
from tests.helpers import assert_rows_equal, records
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def vocabulary():
    return byte_bpe.read_vocabulary()


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary)}
    encoding = tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


def generate_edge_case_texts():
    rng = random.Random(0)
    atoms = [
        *"'''   \n\t\r\x85\x1c\xa0　sStmdrevl19²Ⅷ٣.!é漢🎸́\x00",
        "<|endoftext|>",
        "the",
    ]
    texts = ["".join(rng.choices(atoms, k=rng.randrange(30))) for _ in range(500)]
    texts += ["".join(rng.choices("aeinst", k=length)) for length in range(25, 45)]
    texts += [
        unit * n
        for unit in ("a", "ab", " ", "-", "0", "漢")
        for n in (2, 3, 31, 33, 9_001)
    ]
    return [
        *texts,
        "".join(map(chr, range(0xD800))),
        generate_text(0, 250_000),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]


def test_pretokenizer_matches_regex_on_all_short_texts():
    texts = [
        "".join(text)
        for length in range(6)
        for text in product("' \nsrel1.", repeat=length)
    ]
    pieces, offsets = Pretokenizer(class_table()).split(pa.array(texts))
    pieces = [piece.decode() for piece in pieces.to_pylist()]
    actual = [pieces[start:end] for start, end in pairwise(offsets)]
    assert actual == list(map(regex.compile(PATTERN).findall, texts))


def test_full_cache_does_not_affect_encoding(vocabulary, expected_ids, monkeypatch):
    monkeypatch.setattr(pair_merging, "CACHED_PIECES", 50)
    tokens = pa.array(vocabulary, pa.large_binary())
    merger = pair_merging.PairMerger(tokens, pair_merging.build_merge_table(vocabulary))
    for seed in (0, 1, 0, 2):
        pieces, _ = Pretokenizer(class_table()).split(
            pa.array([generate_text(seed, 300)])
        )
        assert merger.encode(pieces).values.tolist() == expected_ids(
            generate_text(seed, 300)
        )


def test_token_ids_offsets_and_round_trip(spark, vocabulary, expected_ids):
    texts = generate_edge_case_texts()
    docs_df = with_conflicting_columns(
        documents(spark, texts, None), "token_ids", "decoded"
    )
    result_df = byte_bpe.decode(byte_bpe.encode(docs_df, vocabulary), vocabulary)
    actual = collect_sorted_by_id(
        result_df, "n_tokens", "token_ids", "token_offsets", "decoded"
    )
    for text, (n_tokens, ids, offsets, decoded) in zip(texts, actual, strict=True):
        assert ids == expected_ids(text) and n_tokens == len(ids)
        assert (
            offsets
            == list(
                accumulate((len(vocabulary[token_id]) for token_id in ids), initial=0)
            )[:-1]
        )
        assert decoded == (text or "").encode()
    assert preserves_conflicting_columns(result_df)


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_empty_table_and_null_or_empty_texts(spark, vocabulary, texts):
    encoded_df = byte_bpe.encode(documents(spark, texts), vocabulary, packed=True)
    actual = collect_sorted_by_id(
        byte_bpe.decode(encoded_df, vocabulary), "n_tokens", "token_ids", "decoded"
    )
    assert actual == [(0, b"", b"")] * len(texts)


def test_replaces_invalid_utf8_bytes(spark, vocabulary):
    encoded_df = byte_bpe.encode(
        spark.sql("SELECT CAST(X'61FF' AS STRING) AS text"), vocabulary
    )
    assert byte_bpe.decode(encoded_df, vocabulary).first().decoded == "a�".encode()


def test_null_ids_decode_as_empty_and_unknown_ids_raise(spark, vocabulary):
    def decode(ids):
        df = spark.sql(f"SELECT CAST({ids} AS ARRAY<INT>) AS token_ids")
        return byte_bpe.decode(df, vocabulary).first().decoded

    assert decode("NULL") == b""
    with pytest.raises(PythonException, match="out of bounds"):
        decode("array(99999)")


def test_rejects_incomplete_vocabulary_file(tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="lacks a token"):
        byte_bpe.read_vocabulary(f"{tmp_path}/ranks")


def test_token_digests_query_matches_reference(spark, small_dir, expected_ids):
    expected = []
    for doc in records(small_dir, "documents"):
        ids = expected_ids(doc.text)
        contents = struct.pack(f"<{len(ids)}I", *ids), doc.text.encode()
        expected.append(
            (doc.doc_id, len(ids), *(hashlib.sha256(c).hexdigest() for c in contents))
        )
    assert_rows_equal(queries.token_digests(spark, small_dir), expected)
