"""Sequence packing by dataset decomposition (Pouransari et al., 2024), without padding or mixing documents.

Each document is split into power-of-two chunks following the binary representation of its length, so 2,600 tokens
become 1024 + 1024 + 512 + 32 + 8. Each chunk is a training sequence, and sequences of equal length form a bucket from
which a trainer samples whole batches. Token ids are never shuffled.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmbell.llm.batches import (
    to_binary_array,
    select_id_and_text,
    expand_ranges,
    slice_batches,
)
from firmbell.llm.tokenizer import load_encoder
from firmbell.sources.scratch import new_scratch_path

# Limits the size of the offset table used to assign sequence ids, which has one row per length and write task.
MAX_WRITE_TASKS = 2**16

_PIECE_SCHEMA = "doc_id bigint, start bigint, doc_tokens bigint, ids binary, part bigint, place bigint, length bigint"


def _iter_power_of_two_pieces(
    sizes: np.ndarray, max_length: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (length, document indices, start offsets within the documents) for each chunk length, longest first."""
    counts = sizes // max_length
    yield max_length, np.repeat(np.arange(len(sizes)), counts), expand_ranges(
        np.zeros_like(counts), counts
    ) * max_length
    length = max_length
    while length := length // 2:
        doc_indices = np.flatnonzero(sizes & length)
        yield length, doc_indices, sizes[doc_indices] & -(2 * length)


def pack_by_powers_of_two(
    documents: DataFrame,
    tokenizer_path: str,
    max_length: int,
    end_id: int,
    output_dir: str | None = None,
) -> DataFrame:
    """Tokenize (doc_id, text) rows, append ``end_id``, and split them into sequences of up to ``max_length`` tokens.

    Buckets are written to ``<output_dir>/length=<n>``, by default in the cluster's shared scratch directory. Returns
    one row per sequence: doc_id, start (token offset in the document), length, doc_tokens, ids (little-endian uint32),
    sequence_id and bucket_position. The last two are contiguous and zero-based: sequence_id spans all buckets, longest
    first, while bucket_position restarts in each. Order within a bucket follows the input read order, so sort the
    documents first if the numbering must be independent of the storage layout.

    Every row is packed, including duplicates and rows with a null id. Null or empty text produces only ``end_id``.
    Very long text is encoded in segments without truncation. Other columns are ignored. Empty input produces no
    sequences.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError("max_length must be a power of two")
    spark = documents.sparkSession
    get_encoder = load_encoder(spark, tokenizer_path)
    output_dir = output_dir or new_scratch_path(spark)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts_by_length = Counter()
        for batch in slice_batches(batches):
            token_ids, offsets = get_encoder().encode_documents(batch["text"], end_id)
            doc_lengths = np.diff(offsets)
            for length, doc_indices, starts in _iter_power_of_two_pieces(
                doc_lengths, max_length
            ):
                sequence_tokens = token_ids[
                    (
                        (offsets[doc_indices] + starts)[:, None] + np.arange(length)
                    ).ravel()
                ]
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(doc_indices),
                        "start": starts,
                        "doc_tokens": doc_lengths[doc_indices],
                        "ids": to_binary_array(
                            sequence_tokens, np.arange(len(doc_indices) + 1) * length
                        ),
                        "part": np.full(
                            len(doc_indices), TaskContext.get().partitionId()
                        ),
                        "place": counts_by_length[length] + np.arange(len(doc_indices)),
                        "length": np.full(len(doc_indices), length),
                    }
                )
                counts_by_length[length] += len(doc_indices)

    texts = select_id_and_text(documents).coalesce(MAX_WRITE_TASKS)
    texts.mapInArrow(tokenize_and_split, _PIECE_SCHEMA).write.parquet(
        output_dir, partitionBy="length", compression="zstd"
    )
    sequences = spark.read.schema(_PIECE_SCHEMA).parquet(output_dir)

    partition_counts = sequences.groupBy("length", "part").agg(
        F.count("*").alias("pieces")
    )
    partition_offsets = partition_counts.selectExpr(
        "length",
        "part",
        "sum(pieces) OVER (ORDER BY length DESC, part) - pieces AS in_all_buckets",
        "sum(pieces) OVER (PARTITION BY length ORDER BY part) - pieces AS in_bucket",
    )
    return sequences.join(
        F.broadcast(partition_offsets), ["length", "part"]
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        "ids",
        "in_all_buckets + place AS sequence_id",
        "in_bucket + place AS bucket_position",
    )
