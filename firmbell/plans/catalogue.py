"""Transformations for the catalogue table and JSON snapshot. Subscribers reference products by name, which is not unique."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmbell.functions.embedded import parse_json_objects
from firmbell.functions.text import searchable_text
from firmbell.operators.joins import lookup_join
from firmbell.operators.merge import first_per_key
from firmbell.operators.ordering import number_rows
from firmbell.settings import TEST_ROW_MARKER
from firmbell.sources.schemas import PRODUCT_COLUMNS, PRODUCT_FIELDS

IS_PUBLISHABLE = "link <> '' AND biospage <> ''"
IS_REAL_PRODUCT = f"model <> '{TEST_ROW_MARKER}'"
IS_REAL_SUBSCRIBER = f"(id IS DISTINCT FROM '{TEST_ROW_MARKER}')"
IS_ENTRY = "entry_number IS NOT NULL"


def unpack_json_files(
    json_files: DataFrame, file_kind: str, fields: dict[str, str]
) -> DataFrame:
    """Explode the JSON files of the given kind into one row per object, numbered by ``entry_number`` within each file.

    A file without objects yields one row with a null entry_number; ``readable`` distinguishes empty files from
    corrupt ones. Booleans are parsed as variants, so a value of the wrong type becomes null without affecting others.
    If a body is only a chunk of its file, numbering starts at ``first_entry``.
    """
    schema = ",".join(
        f"{name}:{'variant' if dtype == 'boolean' else dtype}"
        for name, dtype in fields.items()
    )
    boolean_cast = "CASE to_json(entry.{0}) WHEN 'true' THEN true WHEN 'false' THEN false END AS {0}"
    field_exprs = (
        boolean_cast.format(name) if dtype == "boolean" else f"entry.{name}"
        for name, dtype in fields.items()
    )
    first_entry = (
        "coalesce(first_entry, 1)" if "first_entry" in json_files.columns else "1"
    )
    return (
        json_files.filter(f"file_kind = '{file_kind}'")
        .withColumn("entries", parse_json_objects("body", schema))
        .selectExpr(
            "file_id",
            "file_name",
            f"{first_entry} AS first",
            "entries IS NOT NULL AS readable",
            "entries",
        )
        .selectExpr(
            "file_id",
            "file_name",
            "first",
            "readable",
            "posexplode_outer(entries) AS (place, entry)",
        )
        .selectExpr(
            "file_id",
            "file_name",
            "readable",
            "first + place AS entry_number",
            *field_exprs,
        )
    )


def unpack_snapshot(json_files: DataFrame) -> DataFrame:
    """Apply ``unpack_json_files`` to the files of the published catalogue snapshot."""
    return unpack_json_files(json_files, "catalogue", PRODUCT_FIELDS)


def file_entries(unpacked: DataFrame) -> DataFrame:
    """Return the parsed entries, dropping the placeholder rows of empty and corrupt files."""
    return unpacked.filter(IS_ENTRY).drop("file_name", "readable")


def corrupt_files(unpacked: DataFrame) -> DataFrame:
    """Return the files that could not be parsed as a single complete JSON array of objects."""
    return unpacked.filter("NOT readable").select("file_id", "file_name")


def merge_by_name(snapshot: DataFrame, products: DataFrame) -> DataFrame:
    """Keep one whole row per name, with its ``origin``: the last snapshot entry, else the table row with the lowest id."""
    combined = snapshot.withColumn("origin", F.lit("snapshot")).unionByName(
        products.withColumn("origin", F.lit("table")), allowMissingColumns=True
    )
    precedence = ["origin = 'table'", "~file_id", "~entry_number", "id"]
    return first_per_key(
        combined.filter("model IS NOT NULL"), ["model"], precedence
    ).drop("file_id", "entry_number")


def product_per_name(products: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate products by name, keeping the highest id, and return the given columns keyed by ``mobo``."""
    max_id_row = F.expr(f"max_by(struct({', '.join(columns)}), id) AS chosen")
    return (
        products.groupBy("model")
        .agg(max_id_row)
        .selectExpr("model AS mobo", "chosen.*")
    )


def with_subscriber_count(df: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Add the ``subscribers`` count for each row's model. Aggregating before the join avoids fan-out."""
    counts = (
        subscribers.selectExpr("mobo AS model")
        .groupBy("model")
        .agg(F.expr("count(*) AS subscribers"))
    )
    return lookup_join(df, counts, "model").withColumn(
        "subscribers", F.expr("coalesce(subscribers, 0)")
    )


def matches_search(category: str | None, term: str | None) -> Column:
    """Build a predicate for products in the category whose name, maker and socket text contains the term, ignoring case."""
    matches_term = F.contains(
        searchable_text("model", "maker", "socket"), F.lower(F.lit(term or ""))
    )
    return (
        matches_term
        if category is None
        else matches_term & F.equal_null("socket", F.lit(category))
    )


def public_list(
    snapshot: DataFrame, category: str | None, term: str | None
) -> DataFrame:
    """Return publishable entries with their ``list_position`` in category order, flagging search matches as ``visible``."""
    publishable = snapshot.filter(IS_PUBLISHABLE).select(
        "file_id", "entry_number", *PRODUCT_COLUMNS[1:6]
    )
    order_by = [
        F.asc_nulls_last(F.lower("socket")),
        F.desc("socket"),
        "file_id",
        "entry_number",
    ]
    return number_rows(publishable, order_by, "list_position").withColumn(
        "visible", matches_search(category, term)
    )
