"""Tests that tree-reduction BPE produces the same token ids as tiktoken, regardless of where the text is split."""

import base64
import hashlib
import time
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from firmbell.llm import queries
from firmbell.llm.pretokens import SPLIT_PATTERN
from firmbell.llm.tokenizer import vocabulary_path
from firmbell.llm.tree_bpe import Ranks, decode_documents, encode_documents
from tests.llm.support import (
    make_edge_case_rows,
    to_multiset,
    documents,
    unpack_token_ids,
)

RANKS_PATH = vocabulary_path(queries.RANK_FILE)
VOCABULARY_PATHS = [RANKS_PATH, vocabulary_path("byte_bpe_multi_50k.tiktoken")]
TEXT_FRAGMENTS = [
    *" \n'sa=-0é語😀",
    "'ll",
    " ",
    "the",
    "ing",
    "a" * 9,
    "=" * 33,
    " " * 5,
    "international",
]


@cache
def library(path: str) -> tiktoken.Encoding:
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@cache
def own(path: str) -> Ranks:
    return Ranks(Path(path).read_bytes())


@pytest.mark.parametrize("path", VOCABULARY_PATHS)
@settings(max_examples=300, deadline=None, database=None)
@given(
    text=st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join)
    | st.text(),
    leaf=st.integers(1, 9),
)
def test_token_ids_match_tiktoken_for_any_leaf_size(path, text, leaf):
    (flagged_ids,) = own(path).encode(
        pa.array([text]), np.array([0]), np.array([len(text.encode())]), leaf
    )
    assert (flagged_ids % 2**31).tolist() == library(path).encode_ordinary(text)


@pytest.mark.parametrize("path", VOCABULARY_PATHS)
def test_merging_token_bytes_returns_single_token_id(path):
    tokens = library(path).token_byte_values()
    assert all(
        own(path).merge(token) == [library(path).encode_single_token(token)]
        for token in tokens
    )


def test_encodes_long_run_with_misaligned_leaf_boundaries_within_time_limit():
    text = "x" + "a" * 60_000
    start_time = time.perf_counter()
    (flagged_ids,) = own(RANKS_PATH).encode(
        pa.array([text]), np.array([0]), np.array([len(text)]), 1024
    )
    assert time.perf_counter() - start_time < 20
    assert (flagged_ids % 2**31).tolist() == library(RANKS_PATH).encode_ordinary(text)


@pytest.mark.parametrize(("leaf_bytes", "block_bytes"), [(1024, 2**16), (5, 23)])
def test_documents_round_trip_even_when_split_across_tasks(
    spark, leaf_bytes, block_bytes
):
    encoded_df = encode_documents(
        documents(spark, make_edge_case_rows()), RANKS_PATH, leaf_bytes, block_bytes
    )
    rows = decode_documents(encoded_df, RANKS_PATH).collect()
    texts = [(doc_id, text or "") for doc_id, text in make_edge_case_rows()]
    expected = [
        (doc_id, text.encode(), *library(RANKS_PATH).encode_ordinary(text))
        for doc_id, text in texts
    ]
    assert to_multiset(
        (row.doc_id, bytes(row.decoded), *unpack_token_ids(row.ids)) for row in rows
    ) == to_multiset(expected)


def test_invalid_token_ids_decode_to_null(spark):
    rows = [
        (1, None),
        (2, b"\x01\x00"),
        (3, b"\xff\xff\xff\x00"),
        (4, b""),
        (5, b"\x00\x00\x00\x00"),
    ]
    decoded_df = decode_documents(
        spark.createDataFrame(rows, "doc_id bigint, ids binary"), RANKS_PATH
    )
    assert [row.decoded for row in decoded_df.orderBy("doc_id").collect()] == [
        None,
        None,
        None,
        b"",
        b"!",
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        decode_documents(
            encode_documents(documents(spark, []), RANKS_PATH), RANKS_PATH
        ).collect()
        == []
    )


def test_round_trip_query_on_sample_corpus(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    expected = []
    for row in queries.corpus_table(spark, data_dir, "documents").collect():
        token_ids = np.array(library(RANKS_PATH).encode_ordinary(row.text), "<u4")
        digests = (
            hashlib.sha256(data).hexdigest() for data in (token_ids, row.text.encode())
        )
        expected.append((row.doc_id, len(token_ids), *digests))
    assert to_multiset(queries.bpe_round_trip(spark, data_dir)) == to_multiset(expected)
