"""Clusters unclassified crawl errors into families, as candidates for new error classes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmbell.functions.errors import classify_known_error
from firmbell.functions.text import SPACE_CLASS
from firmbell.operators.components import connected_components
from firmbell.operators.joins import lookup_join
from firmbell.operators.merge import first_per_key
from firmbell.sources.scratch import checkpoint
from firmbell.sources.tables import Source, read_table

MIN_SIMILARITY = 0.6

# Each word's unmatched templates are salted into buckets (``lane``) of about this size, to be processed in parallel.
TEMPLATES_PER_LANE = 256

# Patterns for the parts of a message that vary between occurrences, mapped to their placeholders.
VARIABLE_PARTS = {
    r"(?i)\b[a-z]++://\S++": "<url>",
    r"(?i)\b(?=[a-f]*+[0-9])[0-9a-f]{8,}+(?:-[0-9a-f]{4,}+)*+\b": "<n>",
    r"[0-9]++(?:[.:][0-9]++)*+": "<n>",
    rf"[{SPACE_CLASS}&&[^\n]]++": " ",
}


def message_template(message: str) -> Column:
    """Build a template from the full message by masking its variable parts and deduplicating its lines."""
    masked = F.expr(message)
    for pattern, placeholder in VARIABLE_PARTS.items():
        masked = F.regexp_replace(masked, pattern, placeholder)
    lines = F.array_remove(F.array_distinct(F.split(F.trim(masked), r" ?\n ?")), "")
    return F.array_join(lines, " | ")


def _index_by_rarest_words(templates: DataFrame, min_similarity: float) -> DataFrame:
    """Index each template by enough of its rarest words that any two similar templates share one (prefix filtering).

    The overlap of two templates is limited to their rarest shared word and the words after it in frequency order.
    This gives ``largest_partner``, an upper bound on the size of a matching template.
    """
    words = F.array_distinct(
        F.regexp_extract_all(F.lower("template"), F.lit(r"[\p{L}_<>]++"), 0)
    )
    postings = templates.select(
        "template_id", "fetches", words.alias("words")
    ).withColumn("word", F.explode("words"))
    max_match_size = f"commoner_words * (1 + {min_similarity}BD) div {min_similarity}BD - size(words)"
    return (
        lookup_join(
            postings, postings.groupBy("word").count().hint("merge"), "word", "inner"
        )
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY template_id ORDER BY count DESC, word) AS commoner_words",
        )
        .filter(f"count > 1 AND commoner_words >= {min_similarity} * size(words)")
        .selectExpr(
            "word",
            "template_id",
            "fetches",
            "words",
            f"{max_match_size} AS largest_partner",
        )
    )


def _size_bucket(size: str) -> str:
    return f"int(4 * log2({size}))"


def _pairs_still_open(members: DataFrame, min_similarity: float) -> DataFrame:
    """Pair each template outside a word's ``main_family`` with its candidate matches in other families.

    The join key includes a size bucket as well as the word, so templates are never paired on a common word that
    cannot link them on its own.
    """
    unmatched = members.filter("family <> main_family")
    salt_counts = checkpoint(
        unmatched.groupBy("word").agg(
            F.ceil(F.count("*") / TEMPLATES_PER_LANE).alias("lanes")
        )
    )
    min_bucket = _size_bucket(f"ceil({min_similarity} * size(words))")
    max_bucket = _size_bucket("largest_partner")
    salted = lookup_join(
        unmatched, salt_counts.hint("merge"), "word", "inner"
    ).selectExpr(
        "word",
        "pmod(xxhash64(template_id), lanes) AS lane",
        f"explode(sequence({min_bucket}, {max_bucket})) AS size_class",
        *(
            f"{name} AS other_{name}"
            for name in ("template_id", "words", "largest_partner", "family")
        ),
    )
    replicated = lookup_join(
        members, salt_counts.hint("merge"), "word", "inner"
    ).selectExpr(
        "*",
        "explode(sequence(0, lanes - 1)) AS lane",
        f"{_size_bucket('size(words)')} AS size_class",
    )
    # Set the partition count explicitly: cost scales with the number of pairs, but Spark would coalesce by byte size.
    keys = ["word", "lane", "size_class"]
    num_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = replicated.repartition(num_partitions, *keys).join(
        salted.repartition(num_partitions, *keys).hint("merge"), keys
    )
    size_filter = (
        "size(words) <= other_largest_partner AND size(other_words) <= largest_partner"
    )
    return pairs.filter(f"family <> other_family AND {size_filter}")


def link_similar_templates(templates: DataFrame, min_similarity: float) -> DataFrame:
    """Return template_id edges (one, other) connecting all templates whose word sets meet the Jaccard threshold.

    Templates indexed by a word are first compared with the most frequent one among them, which links a large family
    in linear time. Only templates not transitively connected to that family are compared further.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("the similarity must be above 0 and at most 1")
    members = checkpoint(_index_by_rarest_words(templates, min_similarity))
    is_similar = f"size(array_intersect(words, other_words)) >= {min_similarity} * size(array_union(words, other_words))"
    leaders = first_per_key(members, ["word"], ["-fetches", "template_id"])
    leaders = leaders.selectExpr(
        "word", "template_id AS leader", "words AS other_words"
    ).hint("merge")
    compared = lookup_join(members, leaders, "word", "inner").selectExpr(
        *members.columns, "leader", f"{is_similar} AS follows"
    )
    compared = checkpoint(compared)
    edges = compared.filter("follows AND template_id <> leader").selectExpr(
        "template_id AS one", "leader AS other"
    )

    roots = connected_components(edges)
    for template_col, family_col in (
        ("template_id", "family"),
        ("leader", "main_family"),
    ):
        compared = lookup_join(
            compared, roots.toDF(template_col, family_col), template_col
        )
        compared = compared.withColumn(family_col, F.coalesce(family_col, template_col))
    cross_family_matches = _pairs_still_open(
        checkpoint(compared), min_similarity
    ).filter(is_similar)
    return edges.union(cross_family_matches.select("template_id", "other_template_id"))


def error_message_clusters(
    spark: SparkSession, source: Source, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Cluster the unclassified crawl errors into families of similar messages.

    Returns one row per family: its most frequent ``template`` with an ``example``, its template, fetch and product
    counts, and the first and last run in which it occurred.
    """
    failures = checkpoint(
        read_table(spark, source, "crawl_pages")
        .filter("error IS NOT NULL")
        .filter(F.isnull(classify_known_error("error")))
        .select("fetch_id", "run_date", "product_id", "error")
        .distinct()
        .withColumn("template", message_template("error"))
        .withColumn("template_id", F.sha1("template"))
    )
    templates = checkpoint(
        failures.groupBy("template_id", "template").agg(
            F.expr("min(error) AS example"),
            F.expr("count(*) AS fetches"),
            F.expr("min(run_date) AS first_run"),
            F.expr("max(run_date) AS last_run"),
        )
    )
    roots = connected_components(
        link_similar_templates(templates, min_similarity)
    ).withColumnRenamed("node", "template_id")
    family = F.expr("coalesce(root, template_id) AS family")
    failures_by_family = lookup_join(failures, roots, "template_id").groupBy(family)
    product_counts = failures_by_family.agg(
        F.expr("count(DISTINCT product_id) AS products")
    )
    return (
        templates.join(roots, "template_id", "left")
        .groupBy(family)
        .agg(
            F.expr(
                "min_by(struct(template, example), struct(-fetches, template)) AS leader"
            ),
            F.expr("count(*) AS templates"),
            F.expr("sum(fetches) AS fetches"),
            F.expr("min(first_run) AS first_run"),
            F.expr("max(last_run) AS last_run"),
        )
        .join(product_counts, "family")
        .select("leader.*", "templates", "fetches", "products", "first_run", "last_run")
    )
