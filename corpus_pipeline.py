"""Build training sequences from raw documents: filter toxic text, drop near duplicates, redact secrets, and pack.

Every stage requires only the doc_id and text columns, processes text without truncation, and returns no rows for empty
input. All stages except the last pass other columns through unchanged, regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmbell.llm.jaccard_join import drop_near_duplicates
from firmbell.llm.queries import (
    TOXICITY_THRESHOLD,
    corpus_table,
    train_toxicity_classifier,
    starter_secret_model,
    training_sequences,
)
from firmbell.llm.secret_scan import redact_secrets
from firmbell.llm.toxicity import toxicity_score
from firmbell.sources.scratch import new_scratch_path, own_scratch


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the documents and their labels, and keep those scoring below the threshold.

    Scores depend only on the text, so duplicate rows are kept or dropped together and null ids have no effect. Null
    text is scored as empty text, which gets the lowest score. If no document is labeled toxic, all rows are kept.
    """
    model = train_toxicity_classifier(docs, corpus_table(spark, sf_dir, "labels"))
    return docs.filter(toxicity_score("text", model) < TOXICITY_THRESHOLD)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the first of each group of exact and near duplicates.

    Exactly one row is kept per group, even if ids are tied or null. Null and empty texts never match, so all are kept.
    """
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials from the text, preserving all rows, including duplicates. Null text stays null.

    When present, ``source`` is used as the path and ``n_chars`` is adjusted by the change in text length.
    """
    model = starter_secret_model(spark)
    path_col = "source" if "source" in docs.columns else None
    if "n_chars" not in docs.columns:
        return redact_secrets(docs, model, path_col)
    text_length = F.coalesce(F.length("text"), F.lit(0))
    redacted_df = redact_secrets(
        docs.withColumn("n_chars", F.col("n_chars") - text_length), model, path_col
    )
    return redacted_df.withColumn("n_chars", F.col("n_chars") + text_length)


def pack(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Tokenize the documents and split them into sequences of power-of-two lengths, partitioned by length.

    Every row is packed, including duplicates and rows with a null id. Null or empty text yields only the end token id.
    """
    return training_sequences(docs, folder)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("secrets", remove_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the pipeline on the documents in a data directory, materializing each stage as Parquet for the next.

    The sequences are written once, to the new directory ``output_dir`` (by default, a shared scratch path), and read
    back from there. All intermediate copies of the text are deleted, even if the run fails.
    """
    output_dir = output_dir or new_scratch_path(spark)
    docs = corpus_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with own_scratch(spark):
        for _, stage in filter_stages:
            stage_path = new_scratch_path(spark)
            with own_scratch(spark):
                stage(spark, docs, sf_dir).write.parquet(stage_path)
            docs = spark.read.parquet(stage_path)
        return final_stage(spark, docs, sf_dir, output_dir)
