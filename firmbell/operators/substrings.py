"""Multi-pattern substring matching without a cross join of terms and texts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmbell.operators.joins import (
    broadcast_if_small,
    selective_semi_join,
    lookup_join,
)

_PREFIX_LENGTH = 3


def count_contained_terms(
    texts: DataFrame, terms: DataFrame, group_col: str
) -> DataFrame:
    """Count the rows whose ``text`` contains each literal ``term``, returning ``matches`` and ``first_id`` per group.

    Terms are indexed by prefix and length. Wherever an indexed prefix occurs in a text, the substring of that
    length is extracted and equi-joined to the terms. The work per text is bounded by its number of substrings,
    regardless of how many terms there are or how similar they are.
    """
    prefix_index = terms.selectExpr(
        f"left(term, {_PREFIX_LENGTH}) AS _opening", "length(term) AS _length"
    ).distinct()
    ngrams = (
        texts.withColumn(
            "_start", F.expr("explode(sequence(1, greatest(length(text), 1)))")
        )
        # Generate the empty prefix only once per text, at the first position.
        .withColumn(
            "_size",
            F.expr(f"explode(sequence(if(_start = 1, 0, 1), {_PREFIX_LENGTH}))"),
        )
        .withColumn("_opening", F.expr("substring(text, _start, _size)"))
        .filter("length(_opening) = _size")
    )
    candidates = (
        lookup_join(
            ngrams, broadcast_if_small(prefix_index), "_opening", "inner"
        ).withColumn("term", F.expr("substring(text, _start, _length)"))
        # Keep only the first occurrence of each substring to deduplicate the pairs without a shuffle.
        .filter("length(term) = _length AND (_start = 1 OR instr(text, term) = _start)")
    )
    grouped_matches = selective_semi_join(candidates, terms, "term").groupBy(
        "term", group_col
    )
    return grouped_matches.agg(
        F.expr("count(*) AS matches"), F.expr("min(id) AS first_id")
    )
