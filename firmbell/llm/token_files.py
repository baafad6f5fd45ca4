"""Random-access storage for token ids, compressed as one Re-Pair grammar per shard.

A token directory contains two Parquet tables::

    shards/   one row per shard of consecutive documents: their ids and lengths, and the serialised grammar
    parts/    one row per write task: the global offset of its first shard in the token stream

Documents never span shards. A document that exceeds the shard size gets its own shard with multiple grammars.
``parts`` is written last, so its presence marks the directory as complete.
"""

from collections.abc import Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from firmbell.llm.batches import (
    to_binary_array,
    select_id_and_text,
    lengths_to_offsets,
    slice_batches,
)
from firmbell.llm.grammar import MAX_IDS, Grammar, compress
from firmbell.llm.tokenizer import load_encoder

_SHARDS_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "start_in_part": pa.int64(),
        "n_ids": pa.int64(),
        "min_doc_id": pa.int64(),
        "max_doc_id": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_lengths": pa.list_(pa.int64()),
        "ids_per_grammar": pa.int64(),
        "grammars": pa.list_(pa.binary()),
    }
)
_PARTS_SCHEMA = "part int, part_start bigint"

# Rows are about 1 MB each. Small row groups let readers skip most of a file and bound their memory use.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": str(2**23),
    "parquet.page.size.row.check.min": "1",
}

Document = tuple[int | None, np.ndarray]


def _split_into_shards(
    documents: Iterable[Document], shard_ids: int
) -> Iterator[list[Document]]:
    shard, size = [], 0
    for document in documents:
        if shard and size + len(document[1]) > shard_ids:
            yield shard
            shard, size = [], 0
        shard.append(document)
        size += len(document[1])
    if shard:
        yield shard


def _compress_shard(documents: list[Document], shard_ids: int) -> dict[str, Any]:
    doc_ids, encoded_docs = zip(*documents)
    token_ids = np.concatenate(encoded_docs)
    non_null_doc_ids = [doc_id for doc_id in doc_ids if doc_id is not None]
    return {
        "n_ids": len(token_ids),
        "min_doc_id": min(non_null_doc_ids, default=None),
        "max_doc_id": max(non_null_doc_ids, default=None),
        "doc_ids": doc_ids,
        "doc_lengths": list(map(len, encoded_docs)),
        "ids_per_grammar": shard_ids,
        "grammars": [
            compress(token_ids[start : start + shard_ids]).to_bytes()
            for start in range(0, len(token_ids), shard_ids)
        ],
    }


def write_token_files(
    documents_df: DataFrame,
    token_dir: str,
    tokenizer_path: str,
    end_id: int,
    shard_ids: int = MAX_IDS,
) -> None:
    """Encode (doc_id, text) rows, append ``end_id`` to each, and write the tokens to a new directory in doc_id order.

    Every row is written, with null text treated as empty. Null ids sort first, and ties on doc_id are broken by a
    hash of the text. Other columns are ignored. Empty input produces a directory with no documents.
    """
    if not 0 < shard_ids <= MAX_IDS:
        raise ValueError(f"shard_ids must be between 1 and {MAX_IDS}")
    spark = documents_df.sparkSession
    get_encoder = load_encoder(spark, tokenizer_path)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Document]:
        for batch in slice_batches(batches):
            token_ids, offsets = get_encoder().encode_documents(batch["text"], end_id)
            yield from zip(
                batch["doc_id"].to_pylist(), np.split(token_ids, offsets[1:-1])
            )

    def compress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        position = {"part": TaskContext.get().partitionId(), "start_in_part": 0}
        for shard in _split_into_shards(encode_batches(batches), shard_ids):
            row = position | _compress_shard(shard, shard_ids)
            yield pa.RecordBatch.from_pylist([row], _SHARDS_SCHEMA)
            position["start_in_part"] += row["n_ids"]

    texts_df = select_id_and_text(documents_df).withColumn("tie", F.xxhash64("text"))
    sorted_df = texts_df.repartitionByRange("doc_id", "tie").sortWithinPartitions(
        "doc_id", "tie"
    )
    shards_df = sorted_df.mapInArrow(
        compress_partition, from_arrow_schema(_SHARDS_SCHEMA)
    )
    shards_df.write.options(**_SMALL_ROW_GROUP_OPTIONS).parquet(f"{token_dir}/shards")

    written_df = spark.read.schema(shards_df.schema).parquet(f"{token_dir}/shards")
    parts_df = written_df.groupBy("part").agg(F.sum("n_ids").alias("ids"))
    parts_df.selectExpr(
        "part", "sum(ids) OVER (ORDER BY part) - ids AS part_start"
    ).write.parquet(f"{token_dir}/parts")


def _read_shards(spark: SparkSession, token_dir: str) -> DataFrame:
    shards_df = spark.read.schema(from_arrow_schema(_SHARDS_SCHEMA)).parquet(
        f"{token_dir}/shards"
    )
    # Safe to broadcast: only 12 bytes per write task.
    parts_df = F.broadcast(
        spark.read.schema(_PARTS_SCHEMA).parquet(f"{token_dir}/parts")
    )
    return shards_df.join(parts_df, "part").withColumn(
        "start", F.expr("part_start + start_in_part")
    )


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
    return (
        batch.slice(row_index, 1).to_pylist()[0]
        for batch in batches
        for row_index in range(len(batch))
    )


def _decode(shard: dict[str, Any], start: int, end: int) -> np.ndarray:
    """Decode a shard's token ids in the range [start, end). Requires ``start < end``."""
    ids_per_grammar = shard["ids_per_grammar"]
    return np.concatenate(
        [
            Grammar.from_bytes(shard["grammars"][offset // ids_per_grammar]).decode(
                max(start - offset, 0), min(end - offset, ids_per_grammar)
            )
            for offset in range(
                start // ids_per_grammar * ids_per_grammar, end, ids_per_grammar
            )
        ]
    )


def read_documents(
    spark: SparkSession, token_dir: str, between: tuple[int, int] | None = None
) -> DataFrame:
    """Read a token directory as (doc_id, start, n_tokens, ids), optionally filtered to an inclusive doc_id range.

    ``start`` is the document's global token offset, and ``ids`` holds little-endian unsigned 32-bit integers.
    """

    def decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_rows(batches):
            doc_ids = shard["doc_ids"]
            match_indices = [
                index
                for index, doc_id in enumerate(doc_ids)
                if between is None
                or (doc_id is not None and between[0] <= doc_id <= between[1])
            ]
            if match_indices:
                offsets = lengths_to_offsets(shard["doc_lengths"])[
                    match_indices[0] : match_indices[-1] + 2
                ]
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(
                            doc_ids[match_indices[0] : match_indices[-1] + 1],
                            pa.int64(),
                        ),
                        "start": shard["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": to_binary_array(
                            _decode(shard, offsets[0], offsets[-1]),
                            offsets - offsets[0],
                        ),
                    }
                )

    shards_df = _read_shards(spark, token_dir)
    if between:
        shards_df = shards_df.where(
            (F.col("max_doc_id") >= between[0]) & (F.col("min_doc_id") <= between[1])
        )
    return shards_df.mapInArrow(
        decode_documents, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def read_span(spark: SparkSession, token_dir: str, start: int, end: int) -> DataFrame:
    """Read the token ids at global offsets [start, end), as one (start, ids) row per overlapping shard."""

    def decode_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_rows(batches):
            token_ids = _decode(
                shard,
                shard["span_start"] - shard["start"],
                shard["span_end"] - shard["start"],
            )
            yield pa.record_batch(
                {"start": [shard["span_start"]], "ids": [token_ids.tobytes()]}
            )

    spans_df = _read_shards(spark, token_dir).withColumns(
        {
            "span_start": F.greatest("start", F.lit(start)),
            "span_end": F.least(F.expr("start + n_ids"), F.lit(end)),
        }
    )
    return spans_df.where("span_start < span_end").mapInArrow(
        decode_spans, "start bigint, ids binary"
    )
