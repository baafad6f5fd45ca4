"""Joins on keys that may be heavily skewed, such as the name of a best-selling product."""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The size limit for broadcast hints, and the estimated per-row overhead on top of the values' string length.
MAX_BROADCAST_BYTES = 2**26
_BYTES_PER_ROW = 32

# The prefilter is a Bloom filter stored as a table of 64-bit words. Each key sets a few bits in one word.
_BITS_PER_KEY = 4
_KEYS_PER_WORD, _KEYS_THAT_FILL_A_WORD = 4, 32
_BYTES_PER_WORD = 64

_lookup_counter = count()


def lookup_join(
    df: DataFrame, other: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on same-named columns in a way that lets Spark split a hot key of ``df`` across tasks.

    No broadcast hint is added: Spark broadcasts ``other`` when it is small and shuffles both sides otherwise.
    Adaptive query execution then splits skewed partitions, but only if both sides come directly from a shuffle,
    which is not the case for a side just aggregated or joined on the key. An extra join key, a uniquely seeded hash
    of the other keys, forces that shuffle: it does not affect the result, but no existing partitioning satisfies it.
    Spark measures skew in compressed bytes, so highly repetitive rows should be pre-aggregated into counts instead.
    """
    keys = [on] if isinstance(on, str) else list(on)
    right_keys = [f"_other_{key}" for key in keys]
    seed = f"'lookup {next(_lookup_counter)}'"
    conditions = [f"{key} = {right_key}" for key, right_key in zip(keys, right_keys)]
    conditions.append(
        f"hash({seed}, {', '.join(keys)}) = hash({seed}, {', '.join(right_keys)})"
    )
    renamed = other.withColumnsRenamed(dict(zip(keys, right_keys)))
    return df.join(renamed, F.expr(" AND ".join(conditions)), how).drop(*right_keys)


def semi_join(df: DataFrame, other: DataFrame, *keys: str) -> DataFrame:
    """Return the rows of ``df`` whose key exists in ``other``."""
    return lookup_join(df, other.select(*keys).distinct(), keys, "left_semi")


def anti_join(df: DataFrame, other: DataFrame, *keys: str) -> DataFrame:
    """Return the rows of ``df`` whose key does not exist in ``other``."""
    return lookup_join(df, other.select(*keys).distinct(), keys, "left_anti")


def flag_matching(
    df: DataFrame, other: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add a boolean column indicating whether each row's key exists in ``other``."""
    flagged_keys = other.select(key).distinct().withColumn(flag_col, F.lit(True))
    return lookup_join(df, flagged_keys, key).withColumn(
        flag_col, F.isnotnull(flag_col)
    )


def skew_safe_left_join(requests: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Left join ``requests`` to a skewed ``table``, returning all matches for each request or one null-padded row.

    Spark cannot split the right side of a left outer join, so matched and unmatched rows are computed separately.
    """
    matches = lookup_join(table, requests, key, "inner")
    return anti_join(requests, table, key).unionByName(
        matches, allowMissingColumns=True
    )


def _count_rows_and_bytes(df: DataFrame) -> tuple[int, int]:
    row_text = F.concat_ws("", *(F.col(name).cast("string") for name in df.columns))
    num_rows, size_bytes = df.agg(
        F.count("*"), F.sum(F.octet_length(row_text) + _BYTES_PER_ROW)
    ).first()
    return num_rows, size_bytes or 0


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Measure a narrow DataFrame, and hint a broadcast join if it is small or a sort-merge join otherwise.

    Use this when Spark would misestimate the size, such as after an explode or a highly selective filter. Measuring
    evaluates ``df`` an extra time, so checkpoint it first if it is expensive to compute.
    """
    _, size_bytes = _count_rows_and_bytes(df)
    return F.broadcast(df) if size_bytes <= MAX_BROADCAST_BYTES else df.hint("merge")


def prefilter_by_keys(
    df: DataFrame, wanted: DataFrame, *keys: str, wanted_rows: int | None = None
) -> DataFrame:
    """Return all rows whose key exists in ``wanted``, plus some false positives, without shuffling ``df``.

    Use this to reduce the input of an exact join. The Bloom filter's size is capped, so beyond that, more keys only
    raise the false positive rate. ``wanted`` is read twice unless its row count is passed as ``wanted_rows``.
    """
    wanted_rows = wanted.count() if wanted_rows is None else wanted_rows
    num_words = min(
        wanted_rows // _KEYS_PER_WORD + 1, MAX_BROADCAST_BYTES // _BYTES_PER_WORD
    )
    if wanted_rows >= _KEYS_THAT_FILL_A_WORD * num_words:
        return df
    key_hash = f"xxhash64({', '.join(keys)})"
    word_index = f"shiftrightunsigned({key_hash}, {6 * _BITS_PER_KEY}) % {num_words}"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {6 * bit}) & 63))"
        for bit in range(_BITS_PER_KEY)
    )
    bloom_filter = wanted.groupBy(F.expr(f"{word_index} AS _word")).agg(
        F.expr(f"bit_or({bitmask}) AS _bits")
    )
    return df.join(
        F.broadcast(bloom_filter),
        F.expr(f"{word_index} = _word AND (({bitmask}) & ~_bits) = 0"),
        "left_semi",
    )


def selective_semi_join(df: DataFrame, wanted: DataFrame, *keys: str) -> DataFrame:
    """Like ``semi_join``, for a key set expected to be small. If it is, it is broadcast and ``df`` is not shuffled.

    Otherwise, only rows that pass ``prefilter_by_keys`` are shuffled. The keys are then deduplicated before the join,
    because Spark cannot split a hot key on the right side.
    """
    wanted = wanted.select(*keys)
    wanted_rows, size_bytes = _count_rows_and_bytes(wanted)
    if size_bytes <= MAX_BROADCAST_BYTES:
        return lookup_join(df, F.broadcast(wanted), keys, "left_semi")
    candidates = prefilter_by_keys(df, wanted, *keys, wanted_rows=wanted_rows)
    return lookup_join(candidates, wanted.distinct().hint("merge"), keys, "left_semi")
