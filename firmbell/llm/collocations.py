"""Exact frequent phrase counting and collocation mining using Rabin-Karp fingerprints.

1. Texts are stored as blocks of normalized words, and polynomial prefix hashes give the fingerprint of every phrase.
2. Each block shuffles one entry per distinct phrase: its fingerprint, its count, and a pointer to one occurrence.
   Even the most common phrase therefore adds at most one entry per block, and no text is shuffled.
3. Entries with frequent fingerprints are joined back to their blocks. Phrases of three or more words use a second
   pass, which emits only those whose bigrams all passed the first, since no others can be frequent.
4. The text at those pointers is read and shuffled to the fingerprint's bucket, where it is counted by exact match.
   This resolves fingerprint collisions, and only phrases that are still frequent are output.

Phrases are never broadcast or collected, and a collision costs a little time but never changes a count. A phrase in
every block would be a hot key whose bucket grows with the corpus. To limit this skew, buckets are salted: blocks are
hashed into size-bounded lanes, each lane has its own buckets, and only their partial sums are merged.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from firmbell.llm.batches import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    run_starts,
)
from firmbell.llm.phrase_blocks import BLOCK_SCHEMA, Block, build_blocks
from firmbell.operators.joins import lookup_join
from firmbell.operators.ordering import number_rows_in_groups
from firmbell.sources.scratch import checkpoint_as_table

UNKNOWN_LANGUAGE = "und"
SCORE_SCALE = 1000

# A block's entries for one bucket are packed into binary values of this dtype, one value per field.
_FIELD = np.dtype("<u4")
_POINTERS = "block bigint, length bigint, starts binary, counts binary, bucket bigint"
_ENTRIES = f"{_POINTERS}, fingerprints binary"
_SPELT = "block bigint, lang string, length bigint, bucket bigint, counts binary, sizes binary, letters binary"


class PhraseSettings(NamedTuple):
    """Minimum count and maximum words per phrase, plus partitioning settings that do not affect the results."""

    min_count: int = 100
    max_words: int = 5
    block_bytes: int = 2**23
    bucket_entries: int = 2**21
    bits_in_bucket: int = 32
    lane_blocks: int = 2**16


def _unpack_numbers(values: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Unpack binary values into a flat integer array and the offsets that delimit each value's integers."""
    data, offsets = flatten_bytes(values.combine_chunks())
    return data.view(_FIELD), offsets // _FIELD.itemsize


def _entries(
    number: int,
    block: Block,
    lengths: Iterable[int],
    bucket_bits: int,
    fingerprint_bits: int,
) -> list[pa.RecordBatch]:
    batches = []
    for length in lengths:
        fingerprints, starts, counts = block.tally(
            length, bucket_bits + fingerprint_bits
        )
        buckets = (fingerprints >> np.uint64(fingerprint_bits)).astype(np.int64)
        bucket_starts = run_starts(buckets)
        bounds = np.append(bucket_starts, len(buckets))
        starts, counts, fingerprints = (
            to_binary_array(field.astype(_FIELD), bounds)
            for field in (starts, counts, fingerprints)
        )
        columns = [
            np.full(len(bucket_starts), number),
            np.full(len(bucket_starts), length),
            starts,
            counts,
            buckets[bucket_starts],
        ]
        names = ["block", "length", "starts", "counts", "bucket", "fingerprints"]
        batches.append(pa.record_batch([*columns, fingerprints], names=names))
    return batches


def _buckets(rows: DataFrame, lanes: int) -> GroupedData:
    """Group rows by phrase length, bucket and lane. Block ids -1, -2 and so on denote lanes 0, 1 and so on."""
    lane = F.expr(f"if(block < 0, ~block, pmod(xxhash64(block), {lanes}))")
    return rows.withColumn("lane", lane).groupBy("length", "bucket", "lane")


def _aggregate_lane_bucket(bucket: pa.Table, min_count: int) -> pa.Table:
    """Aggregate a lane's bucket into one row, with counts capped at ``min_count`` and fingerprints as the pointers."""
    dict_encoded = pa.array(
        _unpack_numbers(bucket["fingerprints"])[0]
    ).dictionary_encode()
    counts = np.minimum(
        np.bincount(dict_encoded.indices, _unpack_numbers(bucket["counts"])[0]),
        min_count,
    )
    fields = dict.fromkeys(
        ["starts", "fingerprints"], dict_encoded.dictionary.to_numpy()
    ) | {"counts": counts}
    key_columns = {
        "block": [~bucket["lane"][0].as_py()],
        "length": bucket["length"][:1],
        "bucket": bucket["bucket"][:1],
    }
    return pa.table(
        key_columns
        | {name: [values.astype(_FIELD).tobytes()] for name, values in fields.items()}
    )


def _find_frequent_pointers(
    entries: DataFrame, min_count: int, lanes: int
) -> DataFrame:
    """Return the pointers and counts of entries whose fingerprint reaches ``min_count`` across all blocks.

    With multiple lanes, the partial sums are merged and filtered first. Each lane then receives its frequent
    fingerprints as extra marker entries, which reach ``min_count`` on their own.
    """

    def filter_frequent(bucket: pa.Table) -> pa.Table:
        (fingerprints, offsets), (counts, _) = _unpack_numbers(
            bucket["fingerprints"]
        ), _unpack_numbers(bucket["counts"])
        group_ids = pa.array(fingerprints).dictionary_encode().indices.to_numpy()
        frequent_indices = np.flatnonzero(
            np.bincount(group_ids, counts)[group_ids] >= min_count
        )
        bounds = np.searchsorted(frequent_indices, offsets)
        pointers = {
            name: to_binary_array(
                _unpack_numbers(bucket[name])[0][frequent_indices], bounds
            )
            for name in ("starts", "counts")
        }
        key_columns = {name: bucket[name] for name in ("block", "length", "bucket")}
        return pa.table(key_columns | pointers).filter(np.diff(bounds) > 0)

    def build_markers(partial_sums: pa.Table) -> pa.Table:
        frequent = filter_frequent(partial_sums)
        fingerprints, bounds = _unpack_numbers(frequent["starts"])
        marker_counts = to_binary_array(
            np.full(len(fingerprints), min_count, _FIELD), bounds
        )
        return frequent.drop_columns("counts").append_column("counts", marker_counts)

    if lanes > 1:
        entries = checkpoint_as_table(entries)
        partial_sums = _buckets(entries, lanes).applyInArrow(
            lambda bucket: _aggregate_lane_bucket(bucket, min_count), _ENTRIES
        )
        markers = partial_sums.groupBy("length", "bucket").applyInArrow(
            build_markers, _POINTERS
        )
        entries = entries.union(markers.withColumn("fingerprints", F.col("starts")))
    return checkpoint_as_table(
        _buckets(entries, lanes)
        .applyInArrow(filter_frequent, _POINTERS)
        .filter("block >= 0")
    )


def _unpack_blocks(rows: pa.Table | pa.RecordBatch) -> Iterator[tuple[int, Block]]:
    for index in range(len(rows)):
        (row,) = rows.slice(index, 1).to_pylist()
        yield row.pop("block"), Block(**row)
        pa.default_memory_pool().release_unused()


def _map_referenced_blocks(
    blocks: DataFrame,
    pointers: DataFrame,
    func: Callable[[int, Block, pa.Table], list[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each block that has pointers, passing the block id, the block and its pointers."""

    def process_block(block_rows: pa.Table, pointed: pa.Table) -> pa.Table:
        if not len(pointed):
            return pa.table({})
        return pa.Table.from_batches(
            [
                batch
                for id_and_block in _unpack_blocks(block_rows)
                for batch in func(*id_and_block, pointed)
            ]
        )

    return (
        blocks.groupBy("block")
        .cogroup(pointers.groupBy("block"))
        .applyInArrow(process_block, schema)
    )


def _resolve_phrase_text(
    number: int, block: Block, pointed: pa.Table
) -> list[pa.RecordBatch]:
    """Resolve each row's pointers to the concatenated phrase bytes (``letters``) and their lengths (``sizes``)."""
    batches = []
    for length in pointed["length"].unique().to_pylist():
        rows = pointed.filter(pc.equal(pointed["length"], length))
        starts, bounds = _unpack_numbers(rows["starts"])
        phrase_bytes, offsets = flatten_bytes(
            block.phrases(starts.astype(np.int64), length)
        )
        columns = {
            "block": np.full(len(rows), number),
            "lang": pa.repeat(block.lang, len(rows)),
        }
        columns |= {
            name: rows[name].combine_chunks() for name in ("length", "bucket", "counts")
        }
        columns["sizes"] = to_binary_array(np.diff(offsets).astype(_FIELD), bounds)
        batches.append(
            pa.record_batch(
                columns | {"letters": to_binary_array(phrase_bytes, offsets[bounds])}
            )
        )
    return batches


def _verify_phrase_counts(
    resolved_phrases: DataFrame, min_count: int, lanes: int
) -> DataFrame:
    """Recount phrases by exact text and return (lang, phrase, count) for those that reach ``min_count``."""

    def count_phrases(bucket: pa.Table) -> pa.Table:
        (sizes, bounds), (counts, _) = _unpack_numbers(
            bucket["sizes"]
        ), _unpack_numbers(bucket["counts"])
        phrases = to_binary_array(
            flatten_bytes(bucket["letters"].combine_chunks())[0],
            lengths_to_offsets(sizes),
        )
        langs = bucket["lang"].take(np.repeat(np.arange(len(bucket)), np.diff(bounds)))
        entries = pa.table(
            {"lang": langs, "phrase": phrases, "uses": counts.astype(np.int64)}
        )
        return entries.group_by(["lang", "phrase"], use_threads=False).aggregate(
            [("uses", "sum")]
        )

    phrase_counts = _buckets(resolved_phrases, lanes).applyInArrow(
        count_phrases, "lang string, phrase binary, uses_sum bigint"
    )
    if lanes > 1:
        phrase_counts = phrase_counts.groupBy("lang", "phrase").agg(
            F.sum("uses_sum").alias("uses_sum")
        )
    return phrase_counts.selectExpr(
        "lang", "string(phrase) AS phrase", "uses_sum AS count"
    ).filter(f"count >= {min_count}")


def _materialize_blocks(documents: DataFrame, settings: PhraseSettings) -> DataFrame:
    texts = documents.select(
        F.coalesce(
            F.make_valid_utf8(F.col("lang").cast("string")), F.lit(UNKNOWN_LANGUAGE)
        ).alias("lang"),
        F.coalesce("text", F.lit("")).cast("binary").alias("text"),
    )
    block_bytes = settings.block_bytes
    overlap = settings.max_words - 1
    blocks = texts.mapInArrow(
        lambda batches: build_blocks(batches, block_bytes, overlap), BLOCK_SCHEMA
    )
    # Checkpoint so that pointers stay valid across task retries.
    return checkpoint_as_table(
        blocks.withColumn("block", F.monotonically_increasing_id())
    )


def frequent_phrases(
    documents: DataFrame, settings: PhraseSettings = PhraseSettings()
) -> DataFrame:
    """Map (text, lang) to (lang, phrase, count, n) for words and phrases that reach ``min_count`` in a language.

    ASCII letters are lowercased. Texts are split into clauses at .,;:!? and line breaks, then into words at spaces and
    tabs. Phrases never span clauses, and overlapping occurrences all count. ``n`` is the language's total word count.

    Rows are not deduplicated. Null text is treated as empty and null lang as 'und'. Very long texts are split across
    multiple blocks. Other columns are ignored, and empty input gives empty output.
    """
    if settings.max_words < 2 or not 0 < settings.bits_in_bucket <= 8 * _FIELD.itemsize:
        raise ValueError(
            "phrases need room for two words, and a bucket tells fingerprints apart by 1 to 32 bits"
        )
    blocks = _materialize_blocks(documents, settings)
    total_words, lanes = blocks.selectExpr(
        "coalesce(sum(words), 0)", f"count(*) div {settings.lane_blocks} + 1"
    ).first()
    num_partitions = int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    bit_widths = (
        math.ceil(
            math.log2(max(num_partitions, total_words / settings.bucket_entries))
        ),
        settings.bits_in_bucket,
    )

    def build_short_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, block in _unpack_blocks(batch):
                yield from _entries(number, block, (1, 2), *bit_widths)

    def build_long_entries(
        number: int, block: Block, bigrams: pa.Table
    ) -> list[pa.RecordBatch]:
        block.keep_pairs(_unpack_numbers(bigrams["starts"])[0].astype(np.int64))
        return _entries(number, block, range(3, settings.max_words + 1), *bit_widths)

    pointers = _find_frequent_pointers(
        blocks.mapInArrow(build_short_entries, _ENTRIES), settings.min_count, lanes
    )
    if settings.max_words > 2:
        long_entries = _map_referenced_blocks(
            blocks, pointers.filter("length = 2"), build_long_entries, _ENTRIES
        )
        pointers = pointers.union(
            _find_frequent_pointers(long_entries, settings.min_count, lanes)
        )
    phrase_counts = checkpoint_as_table(
        _verify_phrase_counts(
            _map_referenced_blocks(blocks, pointers, _resolve_phrase_text, _SPELT),
            settings.min_count,
            lanes,
        )
    )
    return lookup_join(
        phrase_counts,
        checkpoint_as_table(blocks.groupBy("lang").agg(F.sum("words").alias("n"))),
        "lang",
    )


def _score_weakest_splits(phrases: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return l, r and score for each candidate's lowest-scoring split. Both parts of a frequent phrase are frequent."""
    splits = candidates.selectExpr(
        "*", "explode(sequence(1, words - 1)) AS k"
    ).selectExpr(
        "*",
        "substring_index(phrase, ' ', k) AS head",
        "substring_index(phrase, ' ', k - words) AS rest",
    )
    for part_col, count_col in (("head", "l"), ("rest", "r")):
        splits = lookup_join(
            splits,
            phrases.selectExpr(
                "lang", f"phrase AS {part_col}", f"count AS {count_col}"
            ),
            ["lang", part_col],
        )
    a, n, left, right = (f"CAST({name} AS decimal(19, 0))" for name in "anlr")
    weakest_split = F.expr(
        f"min(struct(({a} * {n} * {SCORE_SCALE}) div ({left} * {right}) AS score, k, l, r)) AS cut"
    )
    scored = splits.groupBy("lang", "phrase", "a", "n").agg(weakest_split)
    return scored.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def _drop_subsumed_phrases(candidates: DataFrame, percent: int) -> DataFrame:
    """Drop candidates subsumed by a longer phrase. It is sufficient to check phrases that are one word longer."""
    subphrase_expr = "explode(array(substring_index(phrase, ' ', words - 1), substring_index(phrase, ' ', 1 - words)))"
    subphrases = candidates.filter("words > 2").selectExpr(
        "lang", f"{subphrase_expr} AS phrase", "a"
    )
    joined = lookup_join(
        candidates,
        subphrases.groupBy("lang", "phrase").agg(F.max("a").alias("longer")),
        ["lang", "phrase"],
    )
    return joined.filter(f"longer IS NULL OR 100 * longer < {percent} * a").drop(
        "longer"
    )


def mine_collocations(
    documents: DataFrame,
    top_k: int,
    subsumption_percent: int = 100,
    settings: PhraseSettings = PhraseSettings(),
) -> DataFrame:
    """Map (text, lang) to (lang, rank, phrase, a, l, r, n, score) for the ``top_k`` collocations in each language.

    A frequent multi-word phrase occurs a times. When split in two, its parts occur l and r times, and its score is
    floor(1000 * a * n / (l * r)), computed exactly. The lowest-scoring split is used, the first on a tie. A phrase is
    dropped if a longer frequent phrase contains it and has at least ``subsumption_percent`` percent of its count.
    Score ties are broken by descending a, then by the phrase in byte order.

    Edge cases are handled as in ``frequent_phrases``; a language with no frequent phrases produces no rows.
    """
    phrases = frequent_phrases(documents, settings)
    with_lengths = phrases.selectExpr(
        "lang", "phrase", "count AS a", "n", "size(split(phrase, ' ')) AS words"
    )
    scored = _score_weakest_splits(
        phrases,
        _drop_subsumed_phrases(with_lengths.filter("words > 1"), subsumption_percent),
    )
    ranked = number_rows_in_groups(
        scored, "lang", [F.desc("score"), F.desc("a"), "phrase"], "rank", "candidates"
    )
    return ranked.filter(F.col("rank") <= top_k).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )
