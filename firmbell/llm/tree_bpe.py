"""Byte-level BPE as a monoid: a text is encoded by encoding its halves and joining the results.

An element of the monoid is the encoding of a byte span, with a marker bit set on each token that starts a match of
the split pattern. A span may end anywhere, even inside a word or a character. Joining two elements re-encodes a
window of tokens around the boundary, expanding the window until its first and last tokens are unchanged.

This is sufficient because a token sequence is the encoding of its bytes if and only if every adjacent pair, encoded
in isolation, yields the same two tokens. Pairs outside the window inherit this property from the halves, pairs inside
it from the re-encoding, and no pair crosses a marker. The join is therefore exact and associative, so Spark can split
a long text into blocks, encode them in separate tasks, and join the results.
"""

import base64
from collections.abc import Callable, Iterator, Sequence
from heapq import heapify, heappop, heappush
from itertools import pairwise, takewhile
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from firmbell.llm.batches import (
    TOKEN_ID,
    to_binary_array,
    flatten_bytes,
    select_id_and_text,
    lengths_to_offsets,
    cache_per_worker,
    expand_ranges,
    slice_batches,
)
from firmbell.llm.pretokens import Splitter
from firmbell.llm.tokenizer import TokenCache

# Maximum leaf size. Spans up to this length are encoded with standard BPE instead of being split further.
LEAF_BYTES = 2**10
# Texts longer than this are split across tasks.
BLOCK_BYTES = 2**16

_LEAF_TOKENS = 2**9
_WINDOW_GROWTH = 4
# Detecting the start of a match needs four characters of lookbehind and two of lookahead.
_CONTEXT_BYTES = 32
_MARKER_BIT = 2**31


def reduce_tree[Node](
    nodes: Sequence[Node], combine: Callable[[Node, Node], Node]
) -> Node:
    """Reduce a non-empty sequence by recursively reducing each half and combining the results."""
    if len(nodes) == 1:
        return nodes[0]
    middle = len(nodes) // 2
    return combine(
        reduce_tree(nodes[:middle], combine), reduce_tree(nodes[middle:], combine)
    )


class Ranks:
    """A BPE vocabulary parsed from a rank file, where each line holds a base64-encoded token and its rank (its ID).

    Applying BPE to a token's bytes must yield that token, which holds for any vocabulary produced by BPE training.
    """

    def __init__(self, rank_file: bytes):
        lines = (line.split() for line in rank_file.splitlines() if line.strip())
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._tokens = {rank: token for token, rank in self._ranks.items()}
        self._splitter, self._memo = Splitter(), TokenCache(self.merge)

    def merge(self, word: bytes) -> list[int]:
        """Apply standard BPE: repeatedly merge the lowest-ranked adjacent pair, taking the leftmost on ties."""
        ranks, size = self._ranks, len(word)
        end_of = dict(pairwise(range(size + 1)))
        start_of = list(range(-1, size))
        heap = [
            (ranks[pair], pos, pos + 2)
            for pos in range(size - 1)
            if (pair := word[pos : pos + 2]) in ranks
        ]
        heapify(heap)
        while heap:
            _, start, end = heappop(heap)
            if end_of.get(end_of.get(start)) != end:
                continue
            del end_of[end_of[start]]
            end_of[start], start_of[end] = end, start
            if start and (pair := word[start_of[start] : end]) in ranks:
                heappush(heap, (ranks[pair], start_of[start], end))
            if end < size and (pair := word[start : end_of[end]]) in ranks:
                heappush(heap, (ranks[pair], start, end_of[end]))
        return [ranks[word[start:end]] for start, end in end_of.items()]

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Combine the encodings of two adjacent spans, preserving marker bits."""
        if not len(left) or not len(right) or right[0] >= _MARKER_BIT:
            return np.concatenate([left, right])
        left_width = right_width = 4
        while True:
            before = left[-left_width:].tolist()
            before = before[
                max(
                    (i for i, token in enumerate(before) if token >= _MARKER_BIT),
                    default=0,
                ) :
            ]
            after = list(
                takewhile(
                    lambda token: token < _MARKER_BIT, right[:right_width].tolist()
                )
            )
            window = self.merge(
                b"".join(self._tokens[token % _MARKER_BIT] for token in before + after)
            )
            window[0] |= before[0] & _MARKER_BIT
            outer_left = left[: -len(before)]
            outer_right = right[len(after) :]
            left_stable = (
                window[0] == before[0]
                or before[0] >= _MARKER_BIT
                or not len(outer_left)
            )
            right_stable = (
                window[-1] == after[-1]
                or not len(outer_right)
                or outer_right[0] >= _MARKER_BIT
            )
            if left_stable and right_stable:
                return np.concatenate(
                    [outer_left, np.array(window, TOKEN_ID), outer_right]
                )
            left_width *= 1 if left_stable else _WINDOW_GROWTH
            right_width *= 1 if right_stable else _WINDOW_GROWTH

    def encode(
        self,
        values: pa.Array,
        span_starts: np.ndarray,
        sizes: np.ndarray,
        leaf_bytes: int,
    ) -> list[np.ndarray]:
        """Encode one span per binary value, with marker bits. Surrounding bytes are only used to find match starts."""
        data, offsets = flatten_bytes(values)
        bound_counts = np.maximum(-(-sizes // leaf_bytes), 1) + 1
        leaf_offsets = np.minimum(
            expand_ranges(np.zeros_like(sizes), bound_counts) * leaf_bytes,
            np.repeat(sizes, bound_counts),
        )
        leaf_bounds = np.repeat(offsets[:-1] + span_starts, bound_counts) + leaf_offsets

        is_match_start = self._splitter.starts(data, offsets)
        is_split_point = is_match_start.copy()
        is_split_point[leaf_bounds] = True
        split_points = np.flatnonzero(is_split_point)
        ids, token_offsets = self._memo.encode(to_binary_array(data, split_points))
        ids[token_offsets[:-1][is_match_start[split_points[:-1]]]] |= _MARKER_BIT

        token_bounds = token_offsets[
            np.searchsorted(split_points, leaf_bounds)
        ].tolist()
        return [
            reduce_tree(
                [ids[start:end] for start, end in pairwise(token_bounds[first:last])],
                self.join,
            )
            for first, last in pairwise(lengths_to_offsets(bound_counts))
        ]

    def decode(self, ids: bytes | None) -> bytes | None:
        """Decode serialized token IDs by tree reduction. Return None for null input or a truncated or unknown ID."""
        if ids is None or len(ids) % TOKEN_ID.itemsize:
            return None
        token_ids = np.frombuffer(ids, TOKEN_ID)
        leaves = (
            token_ids[start : start + _LEAF_TOKENS].tolist()
            for start in range(0, len(token_ids) + 1, _LEAF_TOKENS)
        )
        try:
            return reduce_tree(
                [b"".join(map(self._tokens.__getitem__, leaf)) for leaf in leaves],
                bytes.__add__,
            )
        except KeyError:
            return None


def _load_ranks(spark: SparkSession, path: str) -> Callable[[], Ranks]:
    return cache_per_worker(spark, Ranks, Path(path).read_bytes())


def _serialize_encodings(encodings: Sequence[np.ndarray], marked: bool) -> pa.Array:
    return pa.array(
        [(ids if marked else ids % _MARKER_BIT).tobytes() for ids in encodings],
        pa.binary(),
    )


def _split_into_blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Split long texts into numbered blocks with context bytes, shuffled across tasks.

    Blocks from duplicate rows are deduplicated and counted in ``copies``.
    """
    lead_expr = f"least(block * {block_bytes}, {_CONTEXT_BYTES})"
    blocks = texts.selectExpr(
        "doc_id", "sha2(text, 256) AS digest", "binary(text) AS whole"
    ).selectExpr(
        "doc_id",
        "digest",
        f"""inline(transform(sequence(0, int((length(whole) - 1) div {block_bytes})), block -> struct(
                block AS block,
                {lead_expr} AS lead,
                least(length(whole) - block * {block_bytes}, {block_bytes}) AS size,
                substring(whole, block * {block_bytes} - {lead_expr} + 1, {block_bytes + 2 * _CONTEXT_BYTES}) AS data)))""",
    )
    return blocks.groupBy(*blocks.columns).agg(F.count("*").alias("copies"))


def encode_documents(
    documents: DataFrame,
    ranks_path: str,
    leaf_bytes: int = LEAF_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Tokenize (doc_id, text) into (doc_id, ids), with token IDs stored as little-endian unsigned 32-bit integers.

    Each match of the split pattern is encoded independently, with no special tokens. Every input row produces one
    output row, including duplicates and rows with a null doc_id. Null or empty text produces no token IDs. Other
    columns are ignored, and empty input produces empty output. ``leaf_bytes`` and ``block_bytes`` control the shape
    of the tree and do not affect the result.
    """
    get_ranks = _load_ranks(documents.sparkSession, ranks_path)

    def encode_spans(spans: DataFrame, marked: bool) -> DataFrame:
        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches, "data"):
                span_starts = batch["lead"].to_numpy()
                sizes = batch["size"].to_numpy()
                encodings = get_ranks().encode(
                    batch["data"], span_starts, sizes, leaf_bytes
                )
                yield batch.drop_columns(["data", "lead", "size"]).append_column(
                    "ids", _serialize_encodings(encodings, marked)
                )

        passthrough_schema = spans.drop("data", "lead", "size").schema
        return spans.mapInArrow(
            encode_batches,
            StructType([*passthrough_schema, StructField("ids", BinaryType())]),
        )

    def join_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                blocks = [
                    np.frombuffer(ids, TOKEN_ID) for ids in batch["blocks"][row].as_py()
                ]
                ids = _serialize_encodings(
                    [reduce_tree(blocks, get_ranks().join)], marked=False
                )
                yield batch.slice(row, 1).drop_columns("blocks").append_column(
                    "ids", ids
                )

    texts = select_id_and_text(documents)
    is_long = F.octet_length("text") > block_bytes
    full_span_exprs = (
        "binary(text) AS data",
        "0 AS lead",
        "octet_length(text) AS size",
    )
    short_docs = texts.filter(~is_long).selectExpr("doc_id", *full_span_exprs)

    blocks = encode_spans(
        _split_into_blocks(texts.filter(is_long), block_bytes), marked=True
    )
    # Each group holds the blocks of a single text, so it is no larger than its output row.
    sorted_blocks = F.expr("sort_array(collect_list(struct(block, ids))).ids AS blocks")
    blocks_by_doc = (
        blocks.groupBy("doc_id", "digest", "copies").agg(sorted_blocks).drop("digest")
    )
    distinct_long_docs = blocks_by_doc.mapInArrow(
        join_blocks, "doc_id bigint, copies bigint, ids binary"
    )
    long_docs = distinct_long_docs.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    ).select("doc_id", "ids")
    return encode_spans(short_docs, marked=False).union(long_docs)


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Decode (doc_id, ids) into (doc_id, ids, decoded), where ``decoded`` holds the bytes of the tokens.

    ``decoded`` is null if ``ids`` is null, ends partway through an ID, or contains an out-of-vocabulary ID.
    """
    get_ranks = _load_ranks(encoded.sparkSession, ranks_path)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "ids"):
            yield batch.append_column(
                "decoded",
                pa.array(
                    map(get_ranks().decode, batch["ids"].to_pylist()), pa.binary()
                ),
            )

    df = encoded.select(F.col("doc_id").cast("bigint"), "ids")
    return df.mapInArrow(decode_batches, "doc_id bigint, ids binary, decoded binary")
