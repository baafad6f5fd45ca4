"""Test chunk-reuse encoding against the tokenizers library. All test texts are synthetic."""

import hashlib
import random
from functools import cache
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from firmbell.llm import batches, chunk_codec, chunk_reuse, queries
from firmbell.llm.chunk_codec import ChunkCodec, Chunks, Reused
from firmbell.llm.chunk_reuse import decode_ids, encode_reusing_chunks
from firmbell.llm.tokenizer import (
    TokenCache,
    read_byte_level_definition,
    vocabulary_path,
)
from tests.llm.support import (
    make_edge_case_rows,
    to_multiset,
    documents,
    library_ids,
    library_tokenizer,
    generate_text,
    unpack_token_ids,
)

TEXT_FRAGMENTS = [
    *"as '\n\t1.é日😀\xa0",
    "re",
    "ll",
    "  ",
    "the",
    "ing",
    "<|endoftext|>",
    "<|endof",
    "text|>",
]
CHUNK_STRATEGY = st.tuples(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=1, max_size=6).map("".join),
    st.booleans(),
)


def tokenizer_path() -> str:
    return vocabulary_path(queries.TOKENIZER_FILE)


@cache
def codec() -> ChunkCodec:
    return ChunkCodec(read_byte_level_definition(tokenizer_path()))


def encode_shared_chunks(chunks: list[tuple[str, bool]]) -> Reused:
    """Given consecutive chunks, encode those marked as shared with the reference tokenizer."""
    ids, token_offsets, boundaries, start = [], [], [], 0
    for chunk, is_shared in chunks:
        end = start + len(chunk.encode())
        if is_shared:
            ids += (chunk_token_ids := library_ids(chunk))
            token_offsets += (
                start + codec().decode(np.array(chunk_token_ids))[1][:-1]
            ).tolist()
            boundaries += [start, end]
        start = end
    return Reused(
        *(np.array(values, np.int64) for values in (ids, token_offsets, boundaries))
    )


@settings(max_examples=600, deadline=None, database=None)
@given(
    texts=st.lists(st.lists(CHUNK_STRATEGY, max_size=5), min_size=1, max_size=3),
    stretch=st.sampled_from([0, 5, 2**22]),
)
def test_encoding_matches_library_for_any_chunk_boundaries(texts, stretch):
    full_texts = ["".join(chunk for chunk, _ in text) for text in texts]
    with patch.object(batches, "STRETCH_BYTES", stretch):
        ids, counts = codec().encode(
            pa.array(full_texts),
            encode_shared_chunks([chunk for text in texts for chunk in text]),
        )
    assert [
        token_ids.tolist() for token_ids in np.split(ids, np.cumsum(counts)[:-1])
    ] == list(map(library_ids, full_texts))


def test_reencodes_only_words_at_chunk_boundaries():
    text = generate_text(3000, seed=0)
    chunks = [
        (chunk.decode(), True)
        for chunk in Chunks.of(pa.array([text]), 256).values().to_pylist()
    ]
    with patch.object(
        TokenCache, "encode", autospec=True, side_effect=TokenCache.encode
    ) as encode_spy:
        assert codec().encode(pa.array([text]), encode_shared_chunks(chunks))[
            0
        ].tolist() == library_ids(text)
    assert (
        0 < sum(len(call.args[1]) for call in encode_spy.call_args_list) < len(chunks)
    )


def test_chunking_is_independent_of_passage_offset(monkeypatch):
    def split_into_chunks(*texts):
        return Chunks.of(pa.array(texts), 64).values().to_pylist()

    passage = generate_text(2000, seed=1)
    passage_chunks = split_into_chunks(passage)
    assert (
        len(
            set(passage_chunks)
            - set(split_into_chunks(f"{generate_text(7, seed=2)} {passage} the end"))
        )
        <= 3
        < len(passage_chunks) / 10
    )
    monkeypatch.setattr(chunk_codec, "SLICE_BYTES", 50)
    assert split_into_chunks("before", "", passage, passage) == [
        b"before",
        *passage_chunks,
        *passage_chunks,
    ]


@pytest.mark.parametrize(
    ("mean_chunk_bytes", "filter_words"), [(512, 2**22), (12, 2**22), (100, 1)]
)
def test_edge_case_rows_and_shared_passages_round_trip(
    spark, mean_chunk_bytes, filter_words
):
    rng = random.Random(0)
    edge_case_texts = [
        text for _, text in make_edge_case_rows() if text and len(text) < 5000
    ]
    mixed_texts = [
        "".join(
            rng.choices(
                [*edge_case_texts, generate_text(200, 0), generate_text(30, i)], k=4
            )
        )
        for i in range(60)
    ]
    rows = [*make_edge_case_rows(), *enumerate(mixed_texts, 1000)]
    encoded_df = encode_reusing_chunks(
        documents(spark, rows), tokenizer_path(), mean_chunk_bytes, filter_words
    )
    actual = [
        (row.doc_id, *unpack_token_ids(row.ids), row.text)
        for row in decode_ids(encoded_df, tokenizer_path()).collect()
    ]
    assert to_multiset(actual) == to_multiset(
        (doc_id, *library_ids(text), text or "") for doc_id, text in rows
    )


def test_each_shared_chunk_is_encoded_once(spark, monkeypatch):
    passage = generate_text(1500, seed=3)
    original_encode = chunk_reuse._encoded_once
    encoded_dfs = []

    def encode_spy(*args):
        encoded_dfs.append(original_encode(*args))
        return encoded_dfs[0]

    monkeypatch.setattr(chunk_reuse, "_encoded_once", encode_spy)
    encode_reusing_chunks(
        documents(spark, [*enumerate([passage] * 50), (50, "shared by none")]),
        tokenizer_path(),
    )
    assert encoded_dfs[0].count() == len(
        Chunks.of(pa.array([passage]), chunk_reuse.MEAN_CHUNK_BYTES).values()
    )


def test_decoding_arbitrary_ids_matches_library(spark):
    rng = random.Random(0)
    id_lists = [
        [
            rng.choice([rng.randrange(256), rng.randrange(60_000), 50256])
            for _ in range(30)
        ]
        for _ in range(200)
    ]
    rows = [
        (doc_id, np.array(ids, "<u4").tobytes(), "own")
        for doc_id, ids in enumerate(id_lists)
    ] + [(None, None, None)]
    decoded_df = decode_ids(
        spark.createDataFrame(rows, "doc_id bigint, ids binary, text string"),
        tokenizer_path(),
    )
    expected = [
        library_tokenizer().decode(ids, skip_special_tokens=False) for ids in id_lists
    ]
    assert to_multiset(decoded_df.drop("ids")) == to_multiset(
        [*enumerate(expected), (None, "")]
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        decode_ids(
            encode_reusing_chunks(documents(spark, []), tokenizer_path()),
            tokenizer_path(),
        ).collect()
        == []
    )


def test_query_on_sample_corpus(spark, data_root):
    def expected_digests(text):
        ids = np.array(library_ids(text), "<u4")
        return (
            len(ids),
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    data_dir = str(data_root / "sf0.01")
    rows = (
        queries.corpus_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert to_multiset(queries.chunked_bpe_round_trip(spark, data_dir)) == to_multiset(
        (row[0], *expected_digests(row[1])) for row in rows
    )
