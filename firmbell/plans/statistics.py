"""Weekly metrics per product name, and the data for the bar and pie charts."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmbell.functions.dates import date_literal, parse_date
from firmbell.operators.ordering import number_rows
from firmbell.plans.catalogue import IS_REAL_PRODUCT, with_subscriber_count
from firmbell.settings import OTHER_COLOUR, RECENT_DAYS, SOCKET_COLOURS

MIN_SUBSCRIBERS_FOR_BAR = 2


def compute_product_metrics(
    subscribers: DataFrame, products: DataFrame, snapshot_date: date
) -> DataFrame:
    """Return one row per product name that has subscribers or a recent release. Future dates count as recent.

    A subscriber is counted once per catalogue row with their product's name. Both sides are pre-aggregated by name
    and the counts multiplied, which avoids a many-to-many join.
    """
    is_recent = f">= DATE'{snapshot_date - timedelta(days=RECENT_DAYS)}'"
    subscriber_counts = (
        subscribers.filter("signupdate IS NOT NULL")
        .withColumns(
            {
                name: parse_date(name)
                for name in ("signupdate", "lastcontacted", "givendate")
            }
        )
        .groupBy(F.expr("mobo AS model"))
        .agg(
            F.expr("count(*) AS followers"),
            F.expr(f"count_if(signupdate {is_recent}) AS newcomers"),
            F.expr(
                f"count_if(lastcontacted {is_recent} AND givendate {is_recent}) AS mailed"
            ),
        )
    )
    has_description = "socket <> '' AND maker <> ''"
    has_recent_release = f"helddate {is_recent} AND heldversion <> ''"
    product_stats = (
        products.filter(IS_REAL_PRODUCT)
        .withColumn("helddate", parse_date("helddate"))
        .groupBy("model")
        .agg(
            F.expr(f"count_if({has_description}) AS described_rows"),
            F.expr(
                f"max_by(struct(socket, maker), id) FILTER (WHERE {has_description}) AS description"
            ),
            F.expr(f"count_if({has_recent_release}) AS updated_rows"),
            F.expr(
                f"max_by(struct(heldversion, helddate), id) FILTER (WHERE {has_recent_release}) AS release"
            ),
        )
    )
    return (
        product_stats.join(subscriber_counts, "model", "left")
        .withColumn("snapshot_date", date_literal(snapshot_date))
        .selectExpr(
            "model",
            "snapshot_date",
            "description.*",
            "described_rows * coalesce(followers, 0) AS subscribers",
            "described_rows * coalesce(newcomers, 0) AS signups",
            "release.*",
            "updated_rows * coalesce(mailed, 0) AS notified",
        )
        .filter("subscribers > 0 OR helddate IS NOT NULL")
    )


def recent_updates(figures: DataFrame) -> DataFrame:
    """Return the product names with a recent release, whether or not they have subscribers."""
    return figures.filter("helddate IS NOT NULL").select(
        "model", "helddate", "heldversion", "notified"
    )


def _socket_colour() -> Column:
    branches = " ".join(
        f"WHEN '{socket}' THEN '{colour}'" for socket, colour in SOCKET_COLOURS.items()
    )
    return F.expr(f"CASE socket {branches} END")


def bar_chart(figures: DataFrame) -> DataFrame:
    """Return one bar per product that meets the subscriber threshold, ranked by descending subscriber count."""
    bars = (
        figures.filter(f"subscribers >= {MIN_SUBSCRIBERS_FOR_BAR}")
        .select("model", "socket", "maker", "subscribers", "signups")
        .withColumn("colour", F.coalesce(_socket_colour(), F.lit(OTHER_COLOUR)))
    )
    return number_rows(bars, [F.desc("subscribers"), "model"], "bar_position")


def pie_chart(figures: DataFrame) -> DataFrame:
    """Return one slice per socket that has subscribers, ranked by descending subscriber count."""
    socket_totals = (
        figures.filter("subscribers > 0")
        .groupBy("socket")
        .agg(F.expr("count(*) AS models"), F.expr("sum(subscribers) AS subscribers"))
    )
    slices = number_rows(socket_totals, [F.desc("subscribers"), "socket"], "place")
    total_subscribers = slices.selectExpr("sum(subscribers)").scalar()
    return slices.withColumns(
        {"everyone": total_subscribers, "colour": _socket_colour()}
    ).selectExpr(
        "socket",
        "models",
        "subscribers",
        "subscribers / everyone AS share",
        "colour",
        "int(place) AS slice_position",
    )


def find_duplicate_names(products: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Return the names stored under multiple ids, with the extra subscriber-product pairs each adds to the metrics."""
    duplicates = (
        products.filter("model IS NOT NULL")
        .withColumn("held_day", parse_date("helddate"))
        .groupBy("model")
        .agg(
            F.expr("count(*) AS product_rows"),
            F.expr("max(id) AS winning_id"),
            F.expr("count(DISTINCT held_day) AS held_days"),
        )
        .filter("product_rows > 1")
    )
    with_counts = with_subscriber_count(duplicates, subscribers)
    return with_counts.selectExpr(
        "*", "subscribers * (product_rows - 1) AS extra_pairs"
    )
