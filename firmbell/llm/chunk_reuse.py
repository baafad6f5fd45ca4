"""BPE encoding and decoding, with chunk deduplication so that text shared across documents is encoded only once.

1. A rolling hash splits every text into content-defined chunks, and Spark counts their digests.
2. Chunks that occur more than once are extracted from their documents, encoded once each, and joined back as ids.
3. Chunking ignores word boundaries, so the ids next to a chunk boundary may be wrong. They are re-encoded outwards
   from the boundary until they match the chunk's ids exactly.

Documents with no shared chunks are encoded without a shuffle. A size-bounded Bloom filter identifies them. A false
positive only sends a chunk through the join unnecessarily, so a saturated filter costs time but never changes the ids.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmbell.llm.batches import (
    TOKEN_ID,
    to_binary_array,
    flatten_bytes,
    select_id_and_text,
    lengths_to_offsets,
    cache_per_worker,
    slice_batches,
)
from firmbell.llm.chunk_codec import ChunkCodec, Chunks, Decoder, Reused
from firmbell.llm.tokenizer import read_byte_level_definition
from firmbell.operators.joins import lookup_join
from firmbell.sources.scratch import checkpoint_as_table

MEAN_CHUNK_BYTES = 512

# Maximum Bloom filter size in 64-bit words (32 MB). Each key sets bits in a single word, at the positions given
# by the key's 6-bit fields at the _PROBES offsets.
MAX_FILTER_WORDS = 2**22
_PROBES = (40, 46, 52, 58)
_KEYS_PER_WORD = 3

_ENCODED = "doc_id bigint, ids binary"
_SHARING = "doc_id bigint, text binary, shared array<struct<start bigint, high bigint, low bigint, chunk binary>>"


def _build_shared_chunk_filter(
    texts: DataFrame, mean_bytes: int, max_words: int
) -> np.ndarray:
    """Build a Bloom filter of the chunks that occur more than once, keyed on the first 64 bits of their digests."""

    def extract_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield pa.record_batch(
                {"key": Chunks.of(batch["text"], mean_bytes).digests()[:, 0]}
            )

    key_counts = (
        texts.select("text")
        .mapInArrow(extract_keys, "key bigint")
        .groupBy("key")
        .count()
    )
    shared_keys = checkpoint_as_table(key_counts.filter("count > 1").select("key"))
    words = np.zeros(
        min(shared_keys.count() // _KEYS_PER_WORD + 1, max_words), np.int64
    )
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(key, {probe}) & 63))" for probe in _PROBES
        )
    )
    word_masks = (
        shared_keys.groupBy(F.pmod("key", F.lit(len(words))).cast("int"))
        .agg(F.bit_or(bitmask))
        .toArrow()
    )
    words[word_masks[0].to_numpy()] = word_masks[1].to_numpy()
    return words


def _bloom_might_contain(digests: np.ndarray, words: np.ndarray) -> np.ndarray:
    keys = digests[:, 0]
    return np.all(
        [words[keys % len(words)] >> (keys >> probe & 63) & 1 for probe in _PROBES],
        axis=0,
    )


def _extract_shared_chunks(
    batch: pa.RecordBatch, mean_bytes: int, words: np.ndarray
) -> pa.RecordBatch:
    """Return the documents that have shared chunks, with those chunks zeroed out in the text so it compresses well."""
    chunks = Chunks.of(batch["text"], mean_bytes)
    digests = chunks.digests()
    is_shared = _bloom_might_contain(digests, words)
    shared_indices = np.flatnonzero(is_shared)
    digests = digests[is_shared]
    doc_indices = chunks.owners()[is_shared]
    # Only the first occurrence of a chunk in the batch includes its text.
    is_duplicate = np.ones(len(shared_indices), bool)
    is_duplicate[np.unique(digests, axis=0, return_index=True)[1]] = False
    texts = chunks.values().take(pa.array(shared_indices, mask=is_duplicate))
    fields = [
        chunks.cuts[shared_indices] - chunks.offsets[doc_indices],
        *digests.T,
        texts,
    ]
    uses = pa.StructArray.from_arrays(fields, ["start", "high", "low", "chunk"])
    counts = np.bincount(doc_indices, minlength=len(batch))
    masked_texts = to_binary_array(
        chunks.data * np.repeat(~is_shared, np.diff(chunks.cuts)), chunks.offsets
    )
    columns = {
        "doc_id": batch["doc_id"],
        "text": masked_texts,
        "shared": pa.ListArray.from_arrays(lengths_to_offsets(counts), uses),
    }
    return pa.record_batch(columns).filter(counts > 0)


def _build_ids_batch(
    batch: pa.RecordBatch, ids: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "ids": to_binary_array(ids, lengths_to_offsets(counts)),
        }
    )


def _reassemble_documents(batch: pa.RecordBatch, codec: ChunkCodec) -> pa.RecordBatch:
    """Build each document's token ids from its masked text and the (start, ids) of its shared chunks."""
    data, offsets = flatten_bytes(batch["text"])
    starts, chunk_ids = batch["reused"].flatten().flatten()
    starts = starts.to_numpy() + np.repeat(
        offsets[:-1], pc.list_value_length(batch["reused"])
    )
    ids, bounds = flatten_bytes(chunk_ids)
    ids = ids.view(codec.short_id)
    bounds = bounds // codec.short_id.itemsize

    chunk_bytes, id_offsets = codec.decode(ids)
    chunk_boundaries = np.column_stack(
        [starts, starts + np.diff(id_offsets[bounds])]
    ).ravel()
    data = data.copy()
    data[
        np.repeat(
            np.arange(len(chunk_boundaries) + 1) % 2 == 1,
            np.diff(chunk_boundaries, prepend=0, append=len(data)),
        )
    ] = chunk_bytes
    token_starts = id_offsets[:-1] + np.repeat(
        starts - id_offsets[bounds[:-1]], np.diff(bounds)
    )
    return _build_ids_batch(
        batch,
        *codec.encode(
            to_binary_array(data, offsets), Reused(ids, token_starts, chunk_boundaries)
        ),
    )


def _encoded_once(uses: DataFrame, codec: Callable[[], ChunkCodec]) -> DataFrame:
    """Return (high, low, ids) for each distinct chunk, using the smallest id dtype that fits the vocabulary."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "chunk"):
            ids, counts = codec().encode(batch["chunk"])
            packed = to_binary_array(
                ids.astype(codec().short_id), lengths_to_offsets(counts)
            )
            yield batch.drop_columns("chunk").append_column("ids", packed)

    distinct_chunks = (
        uses.filter("chunk IS NOT NULL").select("high", "low", "chunk").distinct()
    )
    return distinct_chunks.mapInArrow(encode, "high bigint, low bigint, ids binary")


def encode_reusing_chunks(
    documents: DataFrame,
    tokenizer_path: str,
    mean_chunk_bytes: int = MEAN_CHUNK_BYTES,
    max_filter_words: int = MAX_FILTER_WORDS,
) -> DataFrame:
    """Encode (doc_id, text) to (doc_id, ids), matching whole-text encoding by the byte-level BPE at ``tokenizer_path``.

    Ids are little-endian unsigned 32-bit integers. No special tokens are added, but those in the text are recognized.
    Chunks are compared by 128-bit digests; neither the chunk size nor the filter size affects the ids.

    Each input row produces one output row, including duplicates and rows with a null id. Null or empty text has no
    ids, invalid UTF-8 is replaced with U+FFFD, and very long texts are processed in segments. Other columns are
    ignored, and empty input gives empty output. The input is scanned three times, so pass a materialized table.
    """
    spark = documents.sparkSession
    texts = select_id_and_text(documents).withColumn("text", F.make_valid_utf8("text"))
    codec = cache_per_worker(
        spark, ChunkCodec, read_byte_level_definition(tokenizer_path)
    )
    bloom_filter = spark.sparkContext.broadcast(
        _build_shared_chunk_filter(texts, mean_chunk_bytes, max_filter_words)
    )

    def extract_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _extract_shared_chunks(batch, mean_chunk_bytes, bloom_filter.value)
            for batch in slice_batches(batches)
        )

    def reassemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _reassemble_documents(batch, codec()) for batch in slice_batches(batches)
        )

    def encode_unshared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            chunks = Chunks.of(batch["text"], mean_chunk_bytes)
            shared_doc_indices = chunks.owners()[
                _bloom_might_contain(chunks.digests(), bloom_filter.value)
            ]
            if len(
                unshared := batch.filter(
                    np.bincount(shared_doc_indices, minlength=len(batch)) == 0
                )
            ):
                yield _build_ids_batch(unshared, *codec().encode(unshared["text"]))

    masked_docs = checkpoint_as_table(
        texts.mapInArrow(extract_chunks, _SHARING).withColumn(
            "row_id", F.monotonically_increasing_id()
        )
    )
    encoded_chunks = _encoded_once(masked_docs.select(F.inline("shared")), codec).hint(
        "merge"
    )
    uses = masked_docs.selectExpr(
        "row_id", "inline(arrays_zip(shared.start, shared.high, shared.low))"
    )
    chunks_by_row = (
        lookup_join(uses, encoded_chunks, ["high", "low"], "inner")
        .select("row_id", "start", "ids")
        .repartition("row_id")
    )
    reused = chunks_by_row.groupBy("row_id").agg(
        F.sort_array(F.collect_list(F.struct("start", "ids"))).alias("reused")
    )
    joined = masked_docs.join(reused.hint("merge"), "row_id").select(
        "doc_id", "text", "reused"
    )
    return joined.mapInArrow(reassemble, _ENCODED).union(
        texts.mapInArrow(encode_unshared, _ENCODED)
    )


def _decode_utf8(decoded: pa.Array) -> pa.Array:
    try:
        return decoded.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [value.decode(errors="replace") for value in decoded.to_pylist()]
        )


def decode_ids(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode (doc_id, ids) to (doc_id, ids, text), matching the tokenizer's output with special tokens kept.

    Out-of-vocabulary ids are skipped, and invalid UTF-8 becomes U+FFFD. Each input row produces one output row, and
    null or empty ids decode to an empty string. Other columns are ignored, and empty input gives empty output.
    """
    decoder = cache_per_worker(
        encoded.sparkSession, Decoder, read_byte_level_definition(tokenizer_path)
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "ids"):
            ids, bounds = flatten_bytes(batch["ids"].fill_null(b""))
            data, offsets = decoder().decode(ids.view(TOKEN_ID))
            yield batch.append_column(
                "text",
                _decode_utf8(
                    to_binary_array(data, offsets[bounds // TOKEN_ID.itemsize])
                ),
            )

    return encoded.select(F.col("doc_id").cast("bigint"), "ids").mapInArrow(
        decode, f"{_ENCODED}, text string"
    )
