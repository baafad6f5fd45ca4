"""Test pre-tokenization, token counts, token files and sequence packing against the tokenizers library."""

import zlib
from collections import Counter
from itertools import accumulate, pairwise
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from firmbell.llm import batches, queries, tokenizer
from firmbell.llm.frequent import most_frequent
from firmbell.llm.grammar import MIN_USES, Grammar, compress
from firmbell.llm.packing import pack_by_powers_of_two
from firmbell.llm.token_counts import count_tokens
from firmbell.llm.token_files import read_documents, read_span, write_token_files
from firmbell.llm.tokenizer import Encoder, TokenCache, load_encoder, vocabulary_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_edge_case_rows,
    to_multiset,
    documents,
    library_ids,
    library_tokenizer,
    unpack_token_ids,
)

TOKENIZER_PATH = vocabulary_path(queries.TOKENIZER_FILE)
TEXT_FRAGMENTS = [
    *" \n\t'sretvmld.!1é",
    "'s",
    "'ll",
    " ",
    "　",
    "\x1c",
    "語",
    "٣",
    "😀",
    "<|endoftext|>",
    "<|",
]
TEXT_STRATEGY = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map(
    "".join
) | st.text(max_size=12)


@pytest.fixture(scope="module")
def encoder():
    return Encoder(library_tokenizer().to_str())


@settings(max_examples=500, deadline=None, database=None)
@given(texts=st.lists(TEXT_STRATEGY, min_size=1, max_size=6))
def test_batch_encoding_matches_library(encoder, texts):
    ids, offsets = encoder.encode_documents(
        pa.array(["skipped", *texts]).slice(1), end_id=7
    )
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == [
        library_ids(text) + [7] for text in texts
    ]


@settings(max_examples=500, deadline=None, database=None)
@given(
    texts=st.lists(
        TEXT_STRATEGY | st.sampled_from(EDGE_CASE_TEXTS[1:]), min_size=1, max_size=6
    ),
    size=st.integers(0, 9),
)
def test_text_segmentation_preserves_token_ids(encoder, texts, size):
    with patch.object(batches, "STRETCH_BYTES", size):
        ids, offsets = encoder.encode_documents(pa.array(texts), end_id=7)
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == [
        library_ids(text) + [7] for text in texts
    ]


def test_long_text_is_split_at_first_word_end_after_byte_limit(monkeypatch):
    monkeypatch.setattr(batches, "STRETCH_BYTES", 8)
    segments = [
        (row_slice.start, values.to_pylist())
        for row_slice, values in batches.iter_text_segments(
            pa.array(["", "one two " * 3, "z"])
        )
    ]
    assert segments == [
        (0, [b"", b"one two one"]),
        (1, [b" two one two"]),
        (1, [b" ", b"z"]),
    ]


def test_multi_word_special_token_is_never_split(monkeypatch):
    extended_tokenizer = Tokenizer.from_str(library_tokenizer().to_str())
    text = "one <end of turn> two"
    extended_tokenizer.add_special_tokens(["<end of turn>"])
    monkeypatch.setattr(batches, "STRETCH_BYTES", 1)
    ids, _ = Encoder(extended_tokenizer.to_str()).encode_documents(
        pa.array([text]), end_id=7
    )
    assert ids.tolist() == extended_tokenizer.encode(
        text, add_special_tokens=False
    ).ids + [7]


def test_pre_tokens_match_library(encoder):
    for text in (text for text in EDGE_CASE_TEXTS if text and "<|" not in text):
        expected = [
            text[start:end]
            for _, (start, end) in library_tokenizer().pre_tokenizer.pre_tokenize_str(
                text
            )
        ]
        assert (
            encoder.splitter.split(pa.array([text]))
            .values()
            .cast(pa.string())
            .to_pylist()
            == expected
        )


def test_cache_encodes_frequent_word_once_and_is_correct_after_eviction(monkeypatch):
    miss_counts = Counter()
    cache = TokenCache(lambda word: miss_counts.update([word]) or list(word))
    monkeypatch.setattr(tokenizer, "MEMO_BYTES", 300)
    for i in range(60):
        words = [b"always", b"%d" % i, b"always", b"%d" % (i // 7)]
        assert bytes(cache.encode(pa.array(words))[0].tolist()) == b"".join(words)
    assert miss_counts[b"always"] == 1
    assert max(miss_counts.values()) > 1


def test_batch_slicing_preserves_rows_and_limits_bytes(monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 10)
    texts = ["four", None, "x" * 35, "", "sixsix", "sixsix", "y"]
    slices = [
        batch["text"].to_pylist()
        for batch in batches.slice_batches([pa.record_batch({"text": texts})])
    ]
    assert sum(slices, []) == texts
    assert all(
        sum(len(text or "") for text in batch_slice[:-1]) < 10 for batch_slice in slices
    )


@pytest.mark.parametrize(
    "most, expected",
    [(0, []), (2, [900]), (3, [40, 40, 900]), (99, [1, 1, 1, 40, 40, 900])],
)
def test_most_frequent_respects_key_limit(spark, most, expected):
    counts_df = spark.range(1).selectExpr(
        "explode(array(1, 40, 1, 900, 1, 40)) AS uses"
    )
    assert (
        sorted(row.uses for row in most_frequent(counts_df, "uses", most).collect())
        == expected
    )


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        load_encoder(spark, vocabulary_path("word_bpe_49k.json"))


@pytest.mark.parametrize("broadcast", [0, 20, 100_000])
def test_token_counts_are_independent_of_broadcast_limit(spark, broadcast):
    expected = [
        (doc_id, len((text or "").encode()), len(library_ids(text)))
        for doc_id, text in make_edge_case_rows()
    ]
    assert to_multiset(
        count_tokens(documents(spark, make_edge_case_rows()), TOKENIZER_PATH, broadcast)
    ) == to_multiset(expected)


@settings(max_examples=200, deadline=None, database=None)
@given(texts=st.lists(TEXT_STRATEGY, min_size=1, max_size=6), size=st.integers(0, 9))
def test_text_segmentation_preserves_pre_tokens(encoder, texts, size):
    actual = [[] for _ in texts]
    with patch.object(batches, "STRETCH_BYTES", size):
        for row_slice, pre_tokens in encoder.split_by_stretch(pa.array(texts)):
            for row_index, value in zip(
                pre_tokens.owners(), pre_tokens.values().to_pylist()
            ):
                actual[row_slice][row_index].append(value)
    assert actual == [
        encoder.splitter.split(pa.array([text])).values().to_pylist() for text in texts
    ]


def test_counts_all_tokens_in_multi_segment_text(spark):
    sentence = " It's the 7th  zyxwv café,\n<|endoftext|> twice."
    repeats = 3 * batches.STRETCH_BYTES // len(sentence)
    rows = [(1, "first"), (2, None), (3, sentence * repeats), (4, "last one")]
    counts_df = count_tokens(
        documents(spark, rows).coalesce(1), TOKENIZER_PATH, broadcast=5
    ).select("doc_id", "n_tokens")
    assert to_multiset(counts_df) == to_multiset(
        [(1, 1), (2, 0), (3, repeats * len(library_ids(sentence))), (4, 2)]
    )


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.lists(st.integers(0, 3), max_size=4), st.integers(1, 30)),
        max_size=8,
    ),
    st.data(),
)
def test_grammar_replaces_all_frequent_pairs_and_decodes_any_span(runs, data):
    ids = [token_id for run, repeats in runs for token_id in run * repeats]
    grammar = Grammar.from_bytes(compress(np.array(ids, np.uint32)).to_bytes())
    assert max(Counter(pairwise(grammar.sequence)).values(), default=0) < MIN_USES
    assert grammar.decode(0, len(ids)).tolist() == ids
    start, end = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert grammar.decode(start, end).tolist() == ids[start:end]


def test_repeated_passage_is_stored_once():
    passage = np.random.default_rng(0).integers(0, 50_000, 1000)
    grammar = compress(np.tile(passage, 200))
    assert len(grammar.to_bytes()) < 8 * len(passage)
    assert grammar.decode(150_000, 151_000).tolist() == passage.tolist()


def test_token_files_round_trip_documents_in_order(spark, output):
    write_token_files(
        documents(spark, make_edge_case_rows()),
        output,
        TOKENIZER_PATH,
        end_id=2,
        shard_ids=1000,
    )
    rows = sorted(read_documents(spark, output).collect(), key=lambda row: row.start)
    expected = [
        (doc_id, *library_ids(text), 2) for doc_id, text in make_edge_case_rows()
    ]
    assert to_multiset(
        (row.doc_id, *unpack_token_ids(row.ids)) for row in rows
    ) == to_multiset(expected)
    assert [row.doc_id for row in rows] == [
        None,
        None,
        *sorted(row[0] for row in expected if row[0] is not None),
    ]
    assert [row.start for row in rows] == list(
        accumulate((row.n_tokens for row in rows[:-1]), initial=0)
    )

    rows_in_range = [row for row in rows[2:] if 11 <= row.doc_id <= 60]
    assert to_multiset(read_documents(spark, output, between=(11, 60))) == to_multiset(
        rows_in_range
    )
    stream = b"".join(row.ids for row in rows)
    for start, end in [(0, 1), (990, 3010), (70_000, 10**9), (5, 5)]:
        span_rows = sorted(read_span(spark, output, start, end).collect())
        assert (
            b"".join(span_row.ids for span_row in span_rows)
            == stream[4 * start : 4 * end]
        )


def test_packing_splits_documents_into_power_of_two_sequences(spark):
    expected = []
    for doc_id, text in make_edge_case_rows():
        ids, start = library_ids(text) + [0], 0
        while start < len(ids):
            length = min(64, 2 ** ((len(ids) - start).bit_length() - 1))
            expected.append(
                (doc_id, start, length, len(ids), *ids[start : start + length])
            )
            start += length
    packed_df = pack_by_powers_of_two(
        documents(spark, make_edge_case_rows()), TOKENIZER_PATH, max_length=64, end_id=0
    )
    rows = sorted(packed_df.collect(), key=lambda row: row.sequence_id)
    assert to_multiset(
        (*row[:4], *unpack_token_ids(row.ids)) for row in rows
    ) == to_multiset(expected)
    assert [row.sequence_id for row in rows] == list(range(len(rows)))
    buckets = sorted(Counter(row.length for row in rows).items(), reverse=True)
    expected_positions = [
        (length, pos) for length, count in buckets for pos in range(count)
    ]
    assert [(row.length, row.bucket_position) for row in rows] == expected_positions


def test_sequence_ids_of_sorted_documents_are_independent_of_input_layout(spark):
    rows = list(enumerate(EDGE_CASE_TEXTS * 3))
    sorted_dfs = (
        documents(spark, input_rows, num_partitions).orderBy("doc_id")
        for input_rows, num_partitions in [(rows, 1), (rows[::-1], 5)]
    )
    expected, actual = (
        to_multiset(pack_by_powers_of_two(df, TOKENIZER_PATH, max_length=64, end_id=0))
        for df in sorted_dfs
    )
    assert expected == actual


def test_max_length_must_be_power_of_two(spark):
    with pytest.raises(ValueError, match="power of two"):
        pack_by_powers_of_two(
            documents(spark, []), TOKENIZER_PATH, max_length=1000, end_id=0
        )


def test_empty_input_returns_no_rows(spark, output):
    empty_df = documents(spark, [])
    write_token_files(empty_df, output, TOKENIZER_PATH, end_id=2)
    assert read_documents(spark, output).collect() == []
    assert count_tokens(empty_df, TOKENIZER_PATH).collect() == []
    assert (
        pack_by_powers_of_two(
            empty_df, TOKENIZER_PATH, max_length=8, end_id=0
        ).collect()
        == []
    )


def test_queries_on_sample_corpus(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    texts = dict(
        sorted(
            queries.corpus_table(spark, data_dir, "documents")
            .select("doc_id", "text")
            .collect()
        )
    )
    ids_by_doc = {doc_id: library_ids(text) for doc_id, text in texts.items()}

    def checksum(ids):
        return zlib.crc32(np.array(ids, "<u4"))

    expected_counts = [
        (doc_id, len(texts[doc_id].encode()), len(ids), len(ids) > 1024)
        for doc_id, ids in ids_by_doc.items()
    ]
    assert to_multiset(queries.token_counts(spark, data_dir)) == to_multiset(
        expected_counts
    )

    offsets = accumulate((len(ids) + 1 for ids in ids_by_doc.values()), initial=0)
    expected_file_rows = [
        (doc_id, start, len(ids) + 1, checksum(ids + [2]))
        for (doc_id, ids), start in zip(ids_by_doc.items(), offsets)
    ]
    assert to_multiset(queries.token_files(spark, data_dir)) == to_multiset(
        expected_file_rows
    )

    sequences = queries.packed_sequences(spark, data_dir).collect()
    assert sum(sequence.length for sequence in sequences) == sum(
        len(ids) + 1 for ids in ids_by_doc.values()
    )
    for sequence in sequences:
        assert sequence.ids_crc32 == checksum(
            (ids_by_doc[sequence.doc_id] + [0])[
                sequence.start : sequence.start + sequence.length
            ]
        )
