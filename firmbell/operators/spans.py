"""Point-in-interval range join that avoids comparing every span with every point.

A sweep line resolves points covered by exactly one span: of the spans already started, it is the one that ends last.

The remaining points are numbered in order per key, so each span covers a range of indexes. Each range is split into
aligned blocks of size 1, 16, 256 and so on, a few per size, and a point joins to its enclosing block of each size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmbell.operators.joins import lookup_join, prefilter_by_keys
from firmbell.operators.ordering import Running, with_running_aggregates
from firmbell.sources.scratch import checkpoint


def _explode_block_sizes(count_expr: str) -> str:
    return f"explode(transform(sequence(0, length(hex({count_expr})) - 1), level -> shiftleft(1L, 4 * level))) AS size"


def _split_into_blocks(ranges: DataFrame) -> DataFrame:
    """Split each index range [``low``, ``high``) into maximal aligned blocks."""
    boundary_blocks = "array_union(sequence(a, least(a + 16, b) - 1), sequence(greatest(b - 16, a), b - 1))"
    return (
        ranges.selectExpr("*", _explode_block_sizes("high - low"))
        .selectExpr("*", "(low + size - 1) div size AS a", "high div size AS b")
        .filter("a < b")
        .withColumn(
            "block",
            F.expr(
                f"explode(filter({boundary_blocks}, n -> n - n % 16 < a OR n - n % 16 + 16 > b))"
            ),
        )
    )


def _join_by_blocks(
    spans: DataFrame, points: DataFrame, least_only: str, detect_skew: bool
) -> DataFrame:
    endpoints = spans.selectExpr(
        "key", "span", "explode(array(start, stop)) AS position", "false AS is_point"
    )
    events = endpoints.unionByName(
        points.withColumn("is_point", F.lit(True)), allowMissingColumns=True
    )
    counts = {
        "number": Running("sum", "int(is_point)"),
        "later": Running("sum", "int(is_point)", "after"),
    }
    numbered = with_running_aggregates(
        events, "key", ["position", "is_point"], counts, detect_skew
    ).fillna(0, list(counts))
    numbered = checkpoint(numbered.filter("is_point OR number + later > 0"))

    bounds = (F.min("number").alias("low"), F.max("number").alias("high"))
    ranges = (
        numbered.filter("NOT is_point")
        .groupBy("key", "span")
        .agg(*bounds)
        .filter("low < high")
    )
    span_group = F.expr(f"if({least_only}, NULL, span) AS apart")
    min_span = F.min("span").alias("span")
    blocks = (
        _split_into_blocks(ranges)
        .groupBy("key", "size", "block", span_group)
        .agg(min_span)
    )
    exploded_points = numbered.filter("is_point").selectExpr(
        "key", "number", "point", _explode_block_sizes("number + later + 1")
    )
    pairs = lookup_join(
        exploded_points.selectExpr("*", "number div size AS block"),
        blocks,
        ["key", "size", "block"],
        "inner",
    )
    return (
        pairs.groupBy("key", "number", "point", "apart")
        .agg(min_span)
        .select("span", "point")
    )


def join_points_to_spans(
    spans: DataFrame,
    points: DataFrame,
    least_only: str = "false",
    detect_skew: bool = True,
) -> DataFrame:
    """Join (key, start, stop, span) to (key, position, point), returning (span, point) where start <= position < stop.

    ``span`` must be unique within a key. For keys that satisfy the SQL condition ``least_only``, each point matches only
    the minimum ``span`` containing it, at no extra cost however many spans overlap. Both inputs are read several times.
    The result is checkpointed and cheap to reuse.
    """
    spans = spans.filter("start < stop")
    endpoints_expr = "stack(2, start, 1, struct(stop, span), stop, -1, NULL) AS (position, opens, begun)"
    endpoints = prefilter_by_keys(spans, points, "key").selectExpr(
        "key", endpoints_expr, "false AS is_point"
    )
    events = endpoints.unionByName(
        points.withColumn("is_point", F.lit(True)), allowMissingColumns=True
    )
    aggregates = {"open": Running("sum", "opens"), "longest": Running("max", "begun")}
    sweep_state = with_running_aggregates(
        events, "key", ["position", "is_point"], aggregates, detect_skew
    )
    matched = checkpoint(
        sweep_state.filter("is_point AND open > 0").select(
            *points.columns, "open", "longest.span"
        )
    )

    single_match = matched.filter("open = 1").select("span", "point")
    multi_match = matched.filter("open > 1")
    if not (multi_match_count := multi_match.count()):
        return single_match
    overlapping = prefilter_by_keys(
        spans, multi_match, "key", wanted_rows=multi_match_count
    )
    return single_match.union(
        checkpoint(
            _join_by_blocks(
                overlapping,
                multi_match.select(*points.columns),
                least_only,
                detect_skew,
            )
        )
    )
