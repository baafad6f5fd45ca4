"""An inverted index of a corpus's shingles, aggregated into per-document posting list statistics.

Posting lists are never materialised per document. Each is summarised by its ``grade`` (log-scaled length) and
``leader`` (minimum row id). Very frequent shingles are detected by sampling and excluded from the postings shuffle
to avoid hot keys. The remaining postings are shuffled in packed form, at about five bytes each.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmbell.llm.batches import (
    count_values,
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    run_starts,
    slice_batches,
)
from firmbell.llm.frequent import most_frequent, sample_for_hot_keys
from firmbell.llm.shingles import shingle_sets

# Maximum number of hot shingles to broadcast (24 bytes each), and the minimum sample document frequency to qualify.
MAX_LONG_LISTS = 2**18
_MIN_SAMPLED_DOCUMENTS = 8

POSTINGS_PER_BUCKET = 2**21
_MIN_BUCKETS = 512
_GRADES_PER_DOUBLING = 4

_PROFILE_SCHEMA = (
    "row_id bigint, doc_id bigint, n_shingles bigint, digest binary, "
    "long_lists array<struct<grade bigint, leader bigint, lists bigint>>"
)


def _build_postings(
    batch: pa.RecordBatch, shingle_size: int
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Return a batch's per-row shingle sets, the flattened shingles and each shingle's source row index."""
    sets = shingle_sets(batch["text"], shingle_size)
    return (
        sets,
        np.concatenate(sets),
        np.repeat(np.arange(len(sets)), [len(shingles) for shingles in sets]),
    )


def _lookup_long_list_indices(long_lists: pa.Table, shingles: np.ndarray) -> np.ndarray:
    return (
        pc.index_in(shingles, value_set=long_lists["shingle"]).fill_null(-1).to_numpy()
    )


def _count_lists(
    row_ids: np.ndarray, grades: np.ndarray, leaders: np.ndarray
) -> pa.Table:
    """Count each row's posting lists by grade and leader, returning (row_id, grade, leader, lists)."""
    postings = pa.table({"row_id": row_ids, "grade": grades, "leader": leaders})
    counts = postings.group_by(postings.column_names, use_threads=False).aggregate(
        [([], "count_all")]
    )
    return counts.rename_columns({"count_all": "lists"})


def find_long_lists(
    documents: DataFrame, shingle_size: int, max_lists: int = MAX_LONG_LISTS
) -> Broadcast:
    """Sample (row_id, text) rows and broadcast (shingle, grade, leader) for up to ``max_lists`` hot shingles."""

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            _, shingles, row_indices = _build_postings(batch, shingle_size)
            yield pa.record_batch(
                {"shingle": shingles, "row_id": batch["row_id"].take(row_indices)}
            )

    sample, fraction = sample_for_hot_keys(documents.select("row_id", "text"))
    by_shingle = sample.mapInArrow(
        emit_postings, "shingle bigint, row_id bigint"
    ).groupBy("shingle")
    counts = by_shingle.agg(F.count("*").alias("seen"), F.min("row_id").alias("leader"))
    hot_shingles = most_frequent(
        counts.filter(F.col("seen") >= _MIN_SAMPLED_DOCUMENTS), "seen", max_lists
    )
    list_stats = hot_shingles.selectExpr(
        "shingle",
        f"floor({_GRADES_PER_DOUBLING} * log2(seen / {fraction}D)) AS grade",
        "leader",
    )
    return documents.sparkSession.sparkContext.broadcast(
        list_stats.toArrow().combine_chunks()
    )


def profile_documents(
    documents: DataFrame, shingle_size: int, long_lists: Broadcast
) -> DataFrame:
    """Return the shingle count, shingle set digest and long posting list counts for each (row_id, doc_id, text)."""

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            sets, shingles, row_indices = _build_postings(batch, shingle_size)
            list_indices = _lookup_long_list_indices(long_lists.value, shingles)
            list_stats = long_lists.value.take(list_indices[list_indices >= 0])
            list_counts = _count_lists(
                row_indices[list_indices >= 0],
                list_stats["grade"],
                list_stats["leader"],
            ).sort_by("row_id")
            offsets = np.searchsorted(
                list_counts["row_id"].to_numpy(), np.arange(len(batch) + 1)
            )
            entries = list_counts.drop_columns("row_id")
            entries = pa.StructArray.from_arrays(
                [column.to_numpy() for column in entries], entries.column_names
            )
            yield pa.record_batch(
                {
                    "row_id": batch["row_id"],
                    "doc_id": batch["doc_id"],
                    "n_shingles": [len(shingle_set) for shingle_set in sets],
                    "digest": [
                        hashlib.blake2b(shingle_set, digest_size=16).digest()
                        for shingle_set in sets
                    ],
                    "long_lists": pa.ListArray.from_arrays(offsets, entries),
                }
            )

    return documents.select("row_id", "doc_id", "text").mapInArrow(
        profile_batches, _PROFILE_SCHEMA
    )


def _pack_postings(
    shingles: np.ndarray, row_ids: np.ndarray, num_buckets: int
) -> pa.RecordBatch:
    """Pack postings into one row per bucket. A hash's low 32 bits select the bucket; only the high 32 are shuffled.

    Hash collisions can merge posting lists. This only overestimates document overlap, so no matching pair is missed.
    """
    bucket_ids = (shingles.astype(np.uint32) % np.uint32(num_buckets)).astype(
        np.min_scalar_type(num_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    bucket_ids = bucket_ids[order]
    row_ids = row_ids[order]
    keys = (shingles >> 32).astype("<u4")[order]
    starts = run_starts(bucket_ids)
    deltas = np.diff(row_ids, prepend=0).view(np.uint64)
    deltas[starts] = 0
    offsets = np.append(starts, len(keys))
    return pa.record_batch(
        {
            "bucket": bucket_ids[starts].astype(np.int64),
            "keys": to_binary_array(keys, offsets),
            "first_owner": row_ids[starts],
            "steps": to_binary_array(
                deltas.astype(np.min_scalar_type(deltas.max(initial=0))), offsets
            ),
        }
    )


def _unpack_postings(packed: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Decode packed postings, yielding (keys, row ids) for each byte width used in the delta encoding."""
    counts = pc.binary_length(packed["keys"]).to_numpy() // 4
    widths = pc.binary_length(packed["steps"]).to_numpy() // counts
    for width in count_values(widths)[0]:
        rows = packed.filter(widths == width)
        sizes = counts[widths == width]
        prefix_sums = np.cumsum(
            flatten_bytes(rows["steps"].combine_chunks())[0].view(f"u{width}"),
            dtype=np.int64,
        )
        row_ids = prefix_sums + np.repeat(
            rows["first_owner"].to_numpy()
            - prefix_sums[lengths_to_offsets(sizes)[:-1]],
            sizes,
        )
        yield flatten_bytes(rows["keys"].combine_chunks())[0].view("<u4"), row_ids


def _summarize_bucket(packed: pa.Table) -> pa.Table:
    keys, row_ids = map(np.concatenate, zip(*_unpack_postings(packed)))
    sorted_entries = np.sort(keys.astype(np.int64) << 31 | np.arange(len(keys)))
    row_ids = row_ids[sorted_entries & (2**31 - 1)]
    starts = run_starts(sorted_entries >> 31)
    lengths = np.diff(starts, append=len(row_ids))
    row_ids = row_ids[np.repeat(lengths > 1, lengths)]
    lengths = lengths[lengths > 1]
    leaders = np.minimum.reduceat(row_ids, lengths_to_offsets(lengths)[:-1])
    grades = (_GRADES_PER_DOUBLING * np.log2(lengths)).astype(np.int64)
    return _count_lists(
        row_ids, np.repeat(grades, lengths), np.repeat(leaders, lengths)
    )


def count_shared_lists(
    documents: DataFrame, profiles: DataFrame, shingle_size: int, long_lists: Broadcast
) -> DataFrame:
    """Count the posting lists each document shares with any other, returning (row_id, grade, leader, lists)."""
    num_postings = profiles.agg(F.sum("n_shingles")).first()[0] or 0
    num_buckets = max(_MIN_BUCKETS, num_postings // POSTINGS_PER_BUCKET + 1)

    def emit_packed_postings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            batch = batch.sort_by("row_id")
            _, shingles, row_indices = _build_postings(batch, shingle_size)
            non_hot_indices = np.flatnonzero(
                _lookup_long_list_indices(long_lists.value, shingles) < 0
            )
            yield _pack_postings(
                shingles[non_hot_indices],
                batch["row_id"].to_numpy()[row_indices[non_hot_indices]],
                num_buckets,
            )

    packed = documents.select("row_id", "text").mapInArrow(
        emit_packed_postings, "bucket long, keys binary, first_owner long, steps binary"
    )
    partial_counts = packed.groupBy("bucket").applyInArrow(
        _summarize_bucket, "row_id long, grade long, leader long, lists long"
    )
    all_counts = partial_counts.unionByName(
        profiles.select("row_id", F.inline("long_lists"))
    )
    return all_counts.groupBy("row_id", "grade", "leader").agg(
        F.sum("lists").alias("lists")
    )
