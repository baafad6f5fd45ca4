"""Matches misspelt texts to the nearest known name by edit distance, with exact results and no cross join.

Two edits leave at least one third of a name unchanged, so thirds serve as blocking keys. When too many names share a
third, it is removed from those names and their candidate texts, along with any long prefix and suffix common to the
names. The remainder, ``rest``, is searched in the same way. Buckets still oversized after a few rounds are matched by
deletion variants, whose cost is independent of the number of similar names and quadratic in the now short remainder.
"""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmbell.operators.joins import (
    broadcast_if_small,
    selective_semi_join,
    lookup_join,
)
from firmbell.operators.merge import first_per_key
from firmbell.sources.scratch import checkpoint

MAX_EDITS = 2
MAX_NAMES_PER_THIRD = 256

_CUTS = 4


def _repartition_for_explode(df: DataFrame) -> DataFrame:
    """Repartition before each row explodes into dozens, as Spark sizes partitions by bytes and cannot predict fan-out."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def _drop_each_third(df: DataFrame, max_edits_expr: str) -> DataFrame:
    """Emit a row and its ``bucket`` for each way to remove a candidate name's third from ``rest`` within the edit budget.

    ``shift`` and ``overhang`` are the length differences between text and name before and after the third.
    At least one unchanged third has no more edits on each side than there are thirds on that side.
    """
    offsets = range(-MAX_EDITS, MAX_EDITS + 1)
    alignments = (
        f"struct({third}, {shift}, {overhang})"
        for third in range(3)
        for shift in offsets
        for overhang in offsets
        if abs(shift) <= third and abs(overhang) <= 2 - third
    )
    start = "(int(size * third div 3) + shift)"
    end = "(int(size * (third + 1) div 3) + shift)"
    return (
        df.selectExpr(
            "*", f"inline(array({', '.join(alignments)})) AS (third, shift, overhang)"
        )
        .withColumn("size", F.expr("length(rest) - shift - overhang"))
        .filter(
            f"abs(shift) + abs(overhang) <= {max_edits_expr} AND size >= 0 AND {start} >= 0 AND {end} <= length(rest)"
        )
        .withColumn(
            "cut",
            F.expr(
                f"concat_ws(' ', cut, size, third, substring(rest, {start} + 1, {end} - {start}))"
            ),
        )
        .withColumn(
            "rest", F.expr(f"concat(left(rest, {start}), substring(rest, {end} + 1))")
        )
        .select(*df.columns, F.xxhash64("cut").alias("bucket"))
    )


def _strip_common_affixes(
    texts: DataFrame, names: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Strip from both inputs the prefix and suffix common to all names of a ``cut``, if they total a third or more.

    Such thirds are useless as blocking keys. Any edits a text needs there are deducted from its ``spare`` edit budget.
    """
    common_prefix = "left({0}, array_max(filter(sequence(0, length({0})), n -> left({0}, n) = left({1}, n))))"
    bounds = (
        "min(rest) AS low",
        "max(rest) AS high",
        "min(reverse(rest)) AS first",
        "max(reverse(rest)) AS last",
    )
    affixes = checkpoint(
        names.groupBy("cut")
        .agg(*map(F.expr, bounds))
        .withColumn("head", F.expr(common_prefix.format("low", "high")))
        .withColumn(
            "tail",
            F.expr(
                f"reverse(left({common_prefix.format('first', 'last')}, length(low) - length(head)))"
            ),
        )
        .filter("3 * length(head || tail) >= length(low)")
        .select("cut", "head", "tail")
    )
    if affixes.isEmpty():
        return texts, names
    affixes = broadcast_if_small(affixes)
    text_rows, name_rows = (
        lookup_join(df, affixes, "cut").fillna("", ["head", "tail"])
        for df in (texts, names)
    )
    affix_lengths = "explode(sequence(greatest(length({0}) - spare, 0), if({0} = '', 0, length({0}) + spare)))"
    strip_template = "substring(rest, {0} + 1, length(rest) - {0} - {1})"
    text_rows = (
        text_rows.withColumn("front", F.expr(affix_lengths.format("head")))
        .withColumn("back", F.expr(affix_lengths.format("tail")))
        .withColumn(
            "spent",
            F.expr(
                "levenshtein(left(rest, front), head) + levenshtein(right(rest, back), tail)"
            ),
        )
        .filter("front + back <= length(rest) AND spent <= spare")
        .withColumns(
            {
                "rest": F.expr(strip_template.format("front", "back")),
                "spare": F.expr("spare - spent"),
            }
        )
    )
    name_rows = name_rows.withColumn(
        "rest", F.expr(strip_template.format("length(head)", "length(tail)"))
    )
    return text_rows.select(*texts.columns), name_rows.select(*names.columns)


def _deletion_variants(df: DataFrame) -> DataFrame:
    """Generate all variants of ``rest`` with up to two characters deleted. Positions are 1-based; 0 means no deletion."""
    return (
        _repartition_for_explode(df)
        .withColumn("second", F.expr("explode(sequence(0, length(rest)))"))
        .withColumn(
            "shortened",
            F.expr("concat(left(rest, second - 1), substring(rest, second + 1))"),
        )
        .withColumn("first", F.expr("explode(sequence(0, greatest(second - 1, 0)))"))
        .withColumn(
            "variant",
            F.expr(
                "concat(left(shortened, first - 1), substring(shortened, first + 1))"
            ),
        )
        .drop("shortened", "rest")
    )


def _candidates_by_variant(texts: DataFrame, names: DataFrame) -> DataFrame:
    """Find candidate pairs by symmetric deletion: strings within two edits share a variant with up to two deletions.

    Names that produce a variant by deleting the same positions need the same edits to match a text, so only the
    smallest is kept. This bounds the candidates per text regardless of how many names are similar to it.
    """
    text_variants = _deletion_variants(texts).select("text", "cut", "variant")
    name_variants = first_per_key(
        _deletion_variants(names), ["variant", "cut", "first", "second"], ["name"]
    )
    return lookup_join(
        text_variants, name_variants.hint("merge"), ["variant", "cut"], "inner"
    )


def _candidates(
    texts: DataFrame, names: DataFrame, max_names_per_third: int
) -> Iterator[DataFrame]:
    """Yield DataFrames of candidate (text, name) pairs that together include each text's nearest match."""
    for _ in range(_CUTS):
        text_buckets = _drop_each_third(_repartition_for_explode(texts), "spare")
        name_buckets = _drop_each_third(names, "0")
        hot_buckets = checkpoint(
            name_buckets.groupBy("bucket")
            .count()
            .filter(f"count > {max_names_per_third}")
            .drop("count")
        )
        small_buckets = lookup_join(
            name_buckets,
            hot_buckets := broadcast_if_small(hot_buckets),
            "bucket",
            "left_anti",
        )
        # Force a sort-merge join so that Spark does not broadcast a side based on its pre-explode size estimate.
        yield lookup_join(
            text_buckets.select("text", "bucket"),
            small_buckets.hint("merge"),
            "bucket",
            "inner",
        )
        if hot_buckets.isEmpty():
            return
        hot_texts = checkpoint(
            lookup_join(text_buckets, hot_buckets, "bucket", "left_semi").distinct()
        )
        hot_names = checkpoint(
            selective_semi_join(
                name_buckets, hot_texts.select("bucket").distinct(), "bucket"
            ).drop("bucket")
        )
        texts, names = _strip_common_affixes(hot_texts.drop("bucket"), hot_names)
    yield _candidates_by_variant(texts, names)


def find_nearest_names(
    texts: DataFrame, names: DataFrame, max_names_per_third: int = MAX_NAMES_PER_THIRD
) -> DataFrame:
    """For each distinct ``text``, return the ``name`` with the closest ``spelling`` and its Levenshtein ``distance``.

    Ties are broken by the smallest name. Texts more than two edits from every spelling are omitted.
    """
    names = checkpoint(names.groupBy("spelling").agg(F.expr("min(name) AS name")))
    names = names.selectExpr("*", "'' AS cut", "spelling AS rest")
    texts = (
        texts.select("text")
        .distinct()
        .selectExpr("*", "'' AS cut", "text AS rest", f"{MAX_EDITS} AS spare")
    )
    scored_pairs = (
        pairs.selectExpr(
            "text", "name", f"levenshtein(text, spelling, {MAX_EDITS}) AS distance"
        )
        for pairs in _candidates(texts, names, max_names_per_third)
    )
    return first_per_key(
        reduce(DataFrame.union, scored_pairs).filter("distance >= 0"),
        ["text"],
        ["distance", "name"],
    )
