"""Count tokens without materialising ids: tokenize each distinct pre-token once and join its count to its frequencies.

The join is split by key to handle skew. A few pre-tokens make up most of any corpus; those are broadcast with their
token counts and joined map-side. The rest are rare, so they can be shuffled without hot keys.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmbell.llm.batches import (
    count_values,
    select_id_and_text,
    lengths_to_offsets,
    slice_batches,
)
from firmbell.llm.frequent import most_frequent, sample_for_hot_keys, sum_by_word
from firmbell.llm.pretokens import PreTokens
from firmbell.llm.tokenizer import Encoder, load_encoder
from firmbell.operators.joins import lookup_join
from firmbell.sources.scratch import checkpoint_as_table

# Together these limits bound the broadcast size.
MAX_BROADCAST_PRE_TOKENS = 2**18
_MAX_BROADCAST_PRE_TOKEN_LENGTH = 64

_FREQUENCIES_SCHEMA = "doc_id bigint, n_bytes bigint, common_tokens bigint, rare array<struct<pre_token binary, uses bigint>>"


def _with_piece_counts(
    pre_tokens_df: DataFrame, get_encoder: Callable[[], Encoder]
) -> DataFrame:
    """Return each ``pre_token`` with ``pieces``, the number of tokens it encodes to."""

    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encode = get_encoder().encode_pre_token
            piece_counts = [
                len(encode(pre_token))
                for pre_token in batch["pre_token"].to_numpy(zero_copy_only=False)
            ]
            yield batch.append_column("pieces", pa.array(piece_counts, pa.int64()))

    return pre_tokens_df.select("pre_token").mapInArrow(
        count_pieces, "pre_token binary, pieces bigint"
    )


def _common_pre_tokens(
    texts_df: DataFrame, get_encoder: Callable[[], Encoder], limit: int
) -> DataFrame:
    def count_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        segments = (
            pre_tokens
            for batch in slice_batches(batches)
            for _, pre_tokens in get_encoder().split_by_stretch(batch["text"])
        )
        segment_counts = (pre_tokens.values().value_counts() for pre_tokens in segments)
        return sum_by_word(
            pa.table(counts.flatten(), names=["pre_token", "uses"])
            for counts in segment_counts
        )

    sample_df, _ = sample_for_hot_keys(texts_df.select("text"))
    counts_df = sample_df.mapInArrow(count_occurrences, "pre_token binary, uses bigint")
    eligible_df = counts_df.filter(
        F.length("pre_token") <= _MAX_BROADCAST_PRE_TOKEN_LENGTH
    )
    return most_frequent(
        eligible_df.groupBy("pre_token").agg(F.sum("uses").alias("uses")), "uses", limit
    )


def _count_pre_tokens(
    pre_tokens: PreTokens, common_lookup: pa.Table
) -> tuple[np.ndarray, pa.StructArray]:
    """Return per-text totals (tokens from common pre-tokens, distinct rare pre-tokens) and the flattened rare entries."""
    dict_encoded = pre_tokens.values().dictionary_encode()
    num_texts = len(pre_tokens.firsts) - 1
    packed_pairs, frequencies = count_values(
        pre_tokens.owners() << 32 | dict_encoded.indices.to_numpy()
    )
    row_indices, codes = np.divmod(packed_pairs, 2**32)

    common_codes = (
        pc.index_in(common_lookup["pre_token"], value_set=dict_encoded.dictionary)
        .fill_null(-1)
        .to_numpy()
    )
    piece_counts = np.zeros(len(dict_encoded.dictionary), np.int64)
    piece_counts[common_codes[common_codes >= 0]] = common_lookup["pieces"].to_numpy()[
        common_codes >= 0
    ]
    token_counts = piece_counts[codes] * frequencies
    rare_indices = np.flatnonzero(token_counts == 0)
    totals = np.array(
        [
            np.bincount(row_indices, token_counts, num_texts),
            np.bincount(row_indices[rare_indices], None, num_texts),
        ],
        np.int64,
    )
    return totals, pa.StructArray.from_arrays(
        [dict_encoded.dictionary.take(codes[rare_indices]), frequencies[rare_indices]],
        ["pre_token", "uses"],
    )


def _compute_frequencies(
    texts_df: DataFrame, get_encoder: Callable[[], Encoder], common_lookup: pa.Table
) -> DataFrame:
    """Return each document's token count from common pre-tokens and its per-segment frequencies of rare pre-tokens."""
    broadcast_lookup = texts_df.sparkSession.sparkContext.broadcast(
        common_lookup.combine_chunks()
    )

    def count_per_document(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            totals = np.zeros((2, len(batch)), np.int64)
            rare_entries = []
            for row_slice, pre_tokens in get_encoder().split_by_stretch(batch["text"]):
                counts, entries = _count_pre_tokens(pre_tokens, broadcast_lookup.value)
                totals[:, row_slice] += counts
                rare_entries.append(entries)
            common_tokens, rare_counts = totals
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                    "common_tokens": common_tokens,
                    "rare": pa.ListArray.from_arrays(
                        lengths_to_offsets(rare_counts), pa.concat_arrays(rare_entries)
                    ),
                }
            )

    return texts_df.mapInArrow(count_per_document, _FREQUENCIES_SCHEMA)


def count_tokens(
    documents_df: DataFrame,
    tokenizer_path: str,
    broadcast: int = MAX_BROADCAST_PRE_TOKENS,
) -> DataFrame:
    """Map (doc_id, text) to (doc_id, n_bytes, n_tokens) using the byte-level BPE file at ``tokenizer_path``.

    No special tokens are added, and a special token in the text counts as one token. Each input row produces one
    output row, including duplicates and null ids. Null text is treated as empty, and very long text is processed in
    segments. Other columns are ignored, and empty input produces empty output.
    ``broadcast`` is the number of common pre-tokens to join without a shuffle; it does not affect the counts.
    """
    texts_df = select_id_and_text(documents_df)
    get_encoder = load_encoder(documents_df.sparkSession, tokenizer_path)
    common_lookup = _with_piece_counts(
        _common_pre_tokens(texts_df, get_encoder, broadcast), get_encoder
    ).toArrow()
    frequencies_df = checkpoint_as_table(
        _compute_frequencies(texts_df, get_encoder, common_lookup).withColumn(
            "row_id", F.monotonically_increasing_id()
        )
    )

    rare_df = frequencies_df.select("row_id", F.inline("rare"))
    piece_counts_df = _with_piece_counts(
        rare_df.select("pre_token").distinct(), get_encoder
    ).hint("merge")
    rare_totals_df = (
        lookup_join(rare_df, piece_counts_df, "pre_token", "inner")
        .groupBy("row_id")
        .agg(F.expr("sum(uses * pieces) AS rare_tokens"))
    )
    counts_df = frequencies_df.drop("rare").join(rare_totals_df, "row_id", "left")
    return counts_df.selectExpr(
        "doc_id", "n_bytes", "common_tokens + coalesce(rare_tokens, 0) AS n_tokens"
    )
