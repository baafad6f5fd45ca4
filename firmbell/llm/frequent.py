"""Utilities for finding hot keys: the few keys frequent enough to be worth broadcasting."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmbell.sources.scratch import checkpoint

_MIN_SAMPLE_ROWS = 2**13
_MIN_SAMPLE_FRACTION = 2**-8
_LEVELS_PER_DOUBLING = 8

# Number of counts a task buffers before pre-aggregating them by word and flushing them to the shuffle.
_MAX_BUFFERED_COUNTS = 2**20


def sample_for_hot_keys(texts: DataFrame) -> tuple[DataFrame, float]:
    """Return a sample large enough to detect hot keys, along with the sampling fraction.

    Used to choose keys for a fast path, so sampling error affects only performance, not results.
    """
    fraction = min(
        1.0, max(_MIN_SAMPLE_FRACTION, _MIN_SAMPLE_ROWS / max(texts.count(), 1))
    )
    return texts.sample(fraction, seed=0), fraction


def sum_by_word(counts: Iterable[pa.Table]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate counts by word within a task, in bounded memory. The output may still repeat a word."""

    def aggregate_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        word_col, *count_cols = columns = tables[0].column_names
        sums = (
            pa.concat_tables(tables)
            .group_by(word_col, use_threads=False)
            .aggregate([(c, "sum") for c in count_cols])
        )
        return (
            sums.select([word_col, *(f"{c}_sum" for c in count_cols)])
            .rename_columns(columns)
            .to_batches()
        )

    buffer = []
    for table in counts:
        buffer.append(table)
        if sum(map(len, buffer)) >= _MAX_BUFFERED_COUNTS:
            yield from aggregate_counts(buffer)
            buffer = []
    if buffer:
        yield from aggregate_counts(buffer)


def most_frequent(counts: DataFrame, count_col: str, limit: int) -> DataFrame:
    """Return up to ``limit`` rows with the highest counts, keeping or dropping each log-scale count bucket whole.

    The cutoff comes from a histogram, since a top-k would send ``limit`` rows from every partition to a single node.
    """
    counts = checkpoint(counts)
    bucket_expr = F.floor(_LEVELS_PER_DOUBLING * F.log2(count_col))
    for bucket, row_count in sorted(
        counts.groupBy(bucket_expr).count().collect(), reverse=True
    ):
        if (limit := limit - row_count) < 0:
            return counts.filter(bucket_expr > bucket)
    return counts
