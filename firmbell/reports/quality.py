"""Data quality checks and cleanup suggestions for the stored tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmbell.functions.dates import format_date, parse_date, parse_date_lenient
from firmbell.functions.text import normalize_text
from firmbell.operators.components import connected_components
from firmbell.operators.joins import anti_join, lookup_join
from firmbell.operators.spelling import find_nearest_names
from firmbell.plans.catalogue import IS_REAL_SUBSCRIBER
from firmbell.plans.statistics import find_duplicate_names
from firmbell.sources.schemas import PRODUCT_DATES, SUBSCRIBER_DATES
from firmbell.sources.scratch import checkpoint
from firmbell.sources.tables import Source, read_table, read_tables


def _profile_table(df: DataFrame, table_name: str) -> DataFrame:
    def build_profile_expr(ordinal: int, name: str, data_type: str) -> str:
        is_string = data_type == "string"
        return f"""struct('{table_name}' AS table_name, '{name}' AS column_name, {ordinal} AS ordinal,
                          '{data_type}' AS data_type, count(*) AS row_count, count_if({name} IS NULL) AS null_count,
                          {f"count_if({name} = '')" if is_string else "0L"} AS empty_count,
                          {f"max(length({name}))" if is_string else "int(NULL)"} AS max_length)"""

    profile_exprs = (
        build_profile_expr(ordinal, *column)
        for ordinal, column in enumerate(df.dtypes, start=1)
    )
    return df.selectExpr(f"array({', '.join(profile_exprs)}) AS profiles").selectExpr(
        "inline(profiles)"
    )


def describe_tables(spark: SparkSession, source: Source) -> DataFrame:
    """Profile each product and subscriber column: data type, null and empty counts, and maximum string length."""
    products, subscribers = read_tables(spark, source, "products", "subscribers")
    return _profile_table(products, "products").union(
        _profile_table(subscribers, "subscribers")
    )


def parse_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Audit each distinct stored date string, showing its strict and lenient parse results and normalized formats."""
    products, subscribers, sightings = read_tables(
        spark, source, "products", "subscribers", "release_sightings"
    )
    sources = [
        (products, PRODUCT_DATES),
        (subscribers, SUBSCRIBER_DATES),
        (sightings.select("sighting_id", "founddate").distinct(), ["founddate"]),
    ]
    date_text_dfs = (
        df.selectExpr(f"explode(array({', '.join(columns)})) AS date_text")
        for df, columns in sources
    )
    return (
        reduce(DataFrame.union, date_text_dfs)
        .filter("date_text IS NOT NULL")
        .groupBy("date_text")
        .agg(F.expr("count(*) AS occurrences"))
        .withColumns(
            {
                "strict_date": parse_date("date_text"),
                "lenient_date": parse_date_lenient("date_text"),
            }
        )
        .withColumn("plain_text", format_date(F.col("strict_date")))
        .selectExpr(
            "date_text",
            "occurrences",
            "strict_date IS NOT NULL AS is_valid",
            "strict_date",
            "lenient_date",
            "plain_text",
            "string(strict_date) AS hyphen_text",
        )
    )


def duplicate_product_names(spark: SparkSession, source: Source) -> DataFrame:
    """Find product names with multiple ids, which inflate statistics and make the notification lookup ambiguous."""
    return find_duplicate_names(*read_tables(spark, source, "products", "subscribers"))


def duplicate_addresses(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate emails, after trimming and lowercasing, to check the one-product-per-address constraint."""
    subscribers = read_table(spark, source, "subscribers").filter(IS_REAL_SUBSCRIBER)
    normalized_subscribers = subscribers.withColumn("mailbox", normalize_text("email"))
    # Multiple distinct counts multiply the shuffled rows, so compute them only for the few duplicate emails.
    duplicate_emails = (
        normalized_subscribers.groupBy("mailbox")
        .count()
        .filter("count > 1 AND mailbox <> ''")
    )
    return (
        lookup_join(normalized_subscribers, duplicate_emails, "mailbox", "left_semi")
        .groupBy("mailbox")
        .agg(
            F.expr("count(*) AS subscriber_rows"),
            F.expr("count(DISTINCT email) AS spellings"),
            F.expr("count(DISTINCT mobo) AS products"),
            F.expr("count_if(verified) AS verified_rows"),
            F.expr("min(id) AS first_id"),
        )
    )


def orphan_name_suggestions(spark: SparkSession, source: Source) -> DataFrame:
    """Suggest the nearest catalogue name, within edit distance 2, for subscriptions with no matching product."""
    subscribers, products = read_tables(spark, source, "subscribers", "products")
    subscriber_counts = (
        subscribers.filter(f"{IS_REAL_SUBSCRIBER} AND mobo <> ''")
        .groupBy("mobo")
        .count()
    )
    orphans = checkpoint(
        anti_join(subscriber_counts, products.selectExpr("model AS mobo"), "mobo")
    )
    orphans = orphans.withColumn("text", normalize_text("mobo"))
    names = (
        products.filter("model <> ''")
        .selectExpr("model AS name")
        .withColumn("spelling", normalize_text("name"))
    )
    suggestions = lookup_join(orphans, find_nearest_names(orphans, names), "text")
    return suggestions.selectExpr(
        "mobo", "count AS subscribers", "name AS suggestion", "distance"
    )


def product_identity_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group ids that refer to the same product, using connected components over shared names or release pages."""
    products, saves = read_tables(spark, source, "products", "product_saves")
    records = products.select("id", "model", "biospage").union(
        saves.select("id", "model", "biospage")
    )
    attrs = records.selectExpr(
        "id", "stack(2, 'name', model, 'page', biospage) AS (trait, value)"
    ).filter("value <> ''")
    # Linking each id to the minimum id that shares its value gives the same components as linking all pairs.
    id_bounds = attrs.groupBy("trait", "value").agg(
        F.expr("min(id) AS other"), F.expr("max(id) AS last")
    )
    edges = lookup_join(
        attrs, id_bounds.filter("other <> last"), ["trait", "value"], "inner"
    ).filter("id <> other")
    components = connected_components(edges.selectExpr("id AS one", "other"))
    groups = components.groupBy("root").agg(
        F.expr("min(node) AS group_id"), F.expr("count(*) AS group_size")
    )
    group_assignments = lookup_join(components, groups, "root").withColumnRenamed(
        "node", "id"
    )
    return (
        records.select("id")
        .distinct()
        .join(group_assignments, "id", "left")
        .selectExpr(
            "id",
            "coalesce(group_id, id) AS group_id",
            "coalesce(group_size, 1) AS group_size",
        )
    )
