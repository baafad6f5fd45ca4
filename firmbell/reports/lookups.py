"""Batch lookups and catalogue searches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmbell.functions.text import searchable_text
from firmbell.operators.joins import skew_safe_left_join, semi_join, lookup_join
from firmbell.operators.substrings import count_contained_terms
from firmbell.plans.catalogue import IS_PUBLISHABLE, matches_search
from firmbell.plans.commands import ID_OR_EMAIL, filter_commands_by_name
from firmbell.sources.scratch import checkpoint
from firmbell.sources.tables import Source, read_table, read_tables


def _point_lookup(
    df: DataFrame, column: str, argument: str, **extra_columns: str
) -> DataFrame:
    """Return rows where ``column`` equals ``argument``, in the batch lookup schema. The filter is pushed down."""
    literal_columns = (
        F.lit(value).alias(name)
        for name, value in {"argument": argument, **extra_columns}.items()
    )
    return df.filter(F.col(column) == argument).select(
        F.expr("bigint(NULL) AS command_id"), *literal_columns, "*"
    )


def subscribers_by_identifier(
    spark: SparkSession, source: Source, identifier: str | None = None
) -> DataFrame:
    """Resolve all pending subscriber lookups, by email if the argument contains '@' and by id otherwise.

    If ``identifier`` is given, return only the rows that match it.
    """
    if identifier is not None:
        column = "email" if "@" in identifier else "id"
        return _point_lookup(
            read_table(spark, source, "subscribers"),
            column,
            identifier,
            matched_by=column,
        )
    commands, subscribers = read_tables(spark, source, "admin_commands", "subscribers")
    requests = (
        filter_commands_by_name(commands, "find_subscriber")
        .filter("argument <> ''")
        .selectExpr("command_id", "argument", f"{ID_OR_EMAIL} AS matched_by")
    )
    by_id, by_email = (
        subscribers.selectExpr(f"{join_key} AS argument", "*")
        for join_key in ("id", "email")
    )
    # Ids are unique, so only the email join can match many rows per key and needs skew handling.
    return lookup_join(
        requests.filter("matched_by = 'id'"), by_id, "argument"
    ).unionByName(
        skew_safe_left_join(
            requests.filter("matched_by = 'email'"),
            semi_join(by_email, requests, "argument"),
            "argument",
        )
    )


def product_by_name(
    spark: SparkSession, source: Source, name: str | None = None
) -> DataFrame:
    """Resolve all pending product lookups by exact name, or return only the products matching ``name`` if given."""
    if name is not None:
        return _point_lookup(read_table(spark, source, "products"), "model", name)
    commands, products = read_tables(spark, source, "admin_commands", "products")
    requests = (
        filter_commands_by_name(commands, "find_product")
        .filter("argument <> ''")
        .drop("command")
    )
    matched_products = semi_join(
        products.selectExpr("model AS argument", "*"), requests, "argument"
    )
    return skew_safe_left_join(requests, matched_products, "argument")


def browse_search(
    spark: SparkSession,
    source: Source,
    category: str | None = "AM5",
    term: str | None = "WiFi amd",
) -> DataFrame:
    """Run one catalogue search against the product table to preview the results visitors get after publishing."""
    products = read_table(spark, source, "products").filter(IS_PUBLISHABLE)
    return products.filter(matches_search(category, term))


def browse_search_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count the matching products for each logged catalogue search, including searches with no matches."""
    request_log, products = read_tables(spark, source, "request_log", "products")
    searches = checkpoint(
        request_log.filter("search_term IS NOT NULL")
        .groupBy("search_socket", "search_term")
        .agg(F.expr("count(DISTINCT request_id) AS searches"))
        .withColumn("term", F.lower("search_term"))
        # A search's scope is its category, or an empty array for all categories.
        .withColumn(
            "scope", F.expr("if(search_socket IS NULL, array(), array(search_socket))")
        )
    )
    product_texts = products.filter(IS_PUBLISHABLE).withColumn(
        "text", searchable_text("model", "maker", "socket")
    )
    match_counts = (
        count_contained_terms(
            product_texts.select("id", "socket", "text"), searches, "socket"
        )
        .withColumn("scope", F.expr("explode(array(array(), array(socket)))"))
        .groupBy("term", "scope")
        .agg(F.expr("sum(matches) AS matches"), F.expr("min(first_id) AS first_id"))
    )
    return lookup_join(searches, match_counts, ["term", "scope"]).selectExpr(
        "search_socket",
        "search_term",
        "searches",
        "coalesce(matches, 0) AS matches",
        "first_id",
    )
