"""Credential detection and redaction: regexes find candidates, and a random forest filters out false positives.

MLlib trains the forest on labelled findings. Its trees are exported to arrays and evaluated in the tasks that read
the texts, so a scan is a single pass with no shuffle and never copies a secret into an intermediate table.
"""

from collections.abc import Collection, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmbell.llm.batches import lengths_to_offsets, slice_batches
from firmbell.llm.secret_candidates import (
    FEATURES,
    Candidate,
    extract_features,
    find_candidates,
)
from firmbell.sources.scratch import new_scratch_path, own_scratch, checkpoint_as_table

NUM_TREES = 48
MAX_DEPTH = 12
THRESHOLD = 0.5
REDACTED = "[REDACTED]"

FINDING_COLUMNS = ("path", "before", "value", "after")
_FINDING_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "kind": pa.string(),
        "score": pa.float64(),
        "is_secret": pa.bool_(),
    }
)
_SCAN_RESULT_SCHEMA = "text string, findings array<struct<start long, end long, kind string, score double, is_secret boolean>>"


class SecretModel(NamedTuple):
    """A random forest stored as flat node arrays, plus its feature dictionary. Leaf nodes point to themselves."""

    roots: np.ndarray
    features: np.ndarray
    thresholds: np.ndarray
    lefts: np.ndarray
    rights: np.ndarray
    secret_shares: np.ndarray
    dictionary: frozenset[str]

    def scores(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Return each row's secret probability: the positive-class fraction at its leaf, averaged over all trees."""
        nodes = np.tile(self.roots, (len(feature_matrix), 1))
        rows = np.arange(len(feature_matrix))[:, None]
        while (self.lefts[nodes] != nodes).any():
            goes_left = (
                feature_matrix[rows, self.features[nodes]] <= self.thresholds[nodes]
            )
            nodes = np.where(goes_left, self.lefts[nodes], self.rights[nodes])
        return self.secret_shares[nodes].mean(axis=1)


def feature_vectors(findings: DataFrame, dictionary: frozenset[str]) -> DataFrame:
    """Build MLlib (features, label) rows from labelled findings with a non-empty value."""

    @F.arrow_udf("array<double>")
    def compute_features(*columns: pa.Array) -> pa.Array:
        rows = zip(*(column.fill_null("").to_pylist() for column in columns))
        return pa.array(
            [np.array(extract_features(*row, dictionary), float) for row in rows],
            pa.list_(pa.float64()),
        )

    valid_findings = findings.filter("is_secret IS NOT NULL AND value <> ''")
    vectors = array_to_vector(compute_features(*FINDING_COLUMNS))
    return valid_findings.select(
        vectors.alias("features"), F.col("is_secret").cast("double").alias("label")
    )


def export_forest(
    forest: RandomForestClassificationModel, dictionary: frozenset[str]
) -> SecretModel:
    """Export an MLlib forest trained on ``FEATURES``. Python can only access its nodes through the saved model."""
    spark = SparkSession.active()
    with own_scratch(spark):
        forest.save(model_dir := new_scratch_path(spark))
        nodes = spark.read.parquet(f"{model_dir}/data").select("treeID", "nodeData.*")
        flat_nodes = nodes.selectExpr(
            "treeID",
            "id",
            "greatest(split.featureIndex, 0)",
            "coalesce(get(split.leftCategoriesOrThreshold, 0), 0)",
            "greatest(leftChild - id, 0)",
            "greatest(rightChild - id, 0)",
            "coalesce(try_divide(impurityStats[1], impurityStats[0] + impurityStats[1]), 0.5D)",
        )
        table = flat_nodes.toArrow().sort_by(
            [("treeID", "ascending"), ("id", "ascending")]
        )
    _, ids, features, thresholds, left_offsets, right_offsets, probs = (
        column.to_numpy() for column in table
    )
    indices = np.arange(len(ids))
    return SecretModel(
        indices[ids == 0],
        features,
        thresholds,
        indices + left_offsets,
        indices + right_offsets,
        probs,
        dictionary,
    )


def fit_secret_model(
    findings: DataFrame,
    dictionary: Collection[str],
    num_trees: int = NUM_TREES,
    max_depth: int = MAX_DEPTH,
) -> SecretModel:
    """Train on all (path, before, value, after, is_secret) rows. ``dictionary`` must contain lowercase words.

    Findings without a label or value are dropped, and other nulls are treated as empty strings. With no training
    examples, every candidate scores 1, so none is filtered out. ``num_trees`` and ``max_depth`` bound the model size.
    """
    dictionary = frozenset(dictionary)
    train_df = checkpoint_as_table(feature_vectors(findings, dictionary))
    positive_rate = train_df.selectExpr("coalesce(avg(label), 1)").first()[0]
    if positive_rate in (0, 1):
        leaf = np.zeros(1, np.int64)
        return SecretModel(
            leaf, leaf, leaf, leaf, leaf, np.array([positive_rate]), dictionary
        )
    forest = RandomForestClassifier(
        numTrees=num_trees, maxDepth=max_depth, maxBins=64, seed=0
    ).fit(train_df)
    return export_forest(forest, dictionary)


def _drop_overlapping_candidates(
    scored: Iterable[tuple[Candidate, float]], text_length: int, threshold: float
) -> Iterator[tuple]:
    """Yield the scored candidates that do not overlap a higher-precedence secret."""
    secret_mask = bytearray(text_length)
    for candidate, score in scored:
        if secret_mask.find(1, candidate.start, candidate.end) < 0:
            secret_mask[candidate.start : candidate.end] = bytes(
                [score >= threshold]
            ) * (candidate.end - candidate.start)
            yield candidate, score


def _redact_text(text: str, secrets: list[Candidate]) -> str:
    starts = [0, *(secret.end for secret in secrets)]
    ends = [*(secret.start for secret in secrets), len(text)]
    return REDACTED.join(text[start:end] for start, end in zip(starts, ends))


def _scan_batch(
    batch: pa.RecordBatch, model: SecretModel, threshold: float
) -> pa.Array:
    texts = batch["text"].to_pylist()
    paths = batch["path"].fill_null("")
    candidates_by_row = find_candidates(batch["text"])
    contexts = [
        (paths[row].as_py(), *candidate.in_context(texts[row]))
        for row in candidates_by_row
        for candidate in candidates_by_row[row]
    ]
    feature_matrix = np.array(
        [extract_features(*context, model.dictionary) for context in contexts], float
    )
    scores = iter(model.scores(feature_matrix.reshape(-1, len(FEATURES))).tolist())

    findings = []
    counts = np.zeros(len(batch), np.int64)
    for row, candidates in candidates_by_row.items():
        scored = sorted(
            _drop_overlapping_candidates(
                zip(candidates, scores), len(texts[row]), threshold
            )
        )
        findings += [
            (*candidate, score, score >= threshold) for candidate, score in scored
        ]
        texts[row] = _redact_text(
            texts[row], [candidate for candidate, score in scored if score >= threshold]
        )
        counts[row] = len(scored)
    columns = [
        pa.array(texts, pa.string()),
        pa.ListArray.from_arrays(
            lengths_to_offsets(counts), pa.array(findings, _FINDING_TYPE)
        ),
    ]
    return pa.StructArray.from_arrays(columns, ["text", "findings"])


def _scan_column(
    documents: DataFrame, model: SecretModel, path: str | None, threshold: float
) -> Column:
    broadcast_model = documents.sparkSession.sparkContext.broadcast(tuple(model))

    @F.arrow_udf(_SCAN_RESULT_SCHEMA)
    def scan(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for batch in slice_batches(
            pa.record_batch(list(pair), names=["text", "path"]) for pair in columns
        ):
            yield _scan_batch(batch, SecretModel(*broadcast_model.value), threshold)

    return scan(
        F.make_valid_utf8("text"), F.col(path).cast("string") if path else F.lit("")
    )


def scan_secrets(
    documents: DataFrame,
    model: SecretModel,
    path: str | None = None,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Scan (doc_id, text) rows and return (doc_id, text, findings), replacing each secret with '[REDACTED]'.

    ``findings`` lists (start, end, kind, score, is_secret) for each candidate not overlapping a higher-precedence
    secret, with zero-based character offsets into the original text. ``path`` names the column containing each
    text's file path or source. Texts and values are never truncated.

    Each input row produces one output row, including duplicates and rows with a null id. A null text stays null and
    has no findings; a null path is treated as empty. Other columns are ignored, and empty input gives empty output.
    """
    scanned = documents.select(
        "doc_id", _scan_column(documents, model, path, threshold).alias("scanned")
    )
    return scanned.select("doc_id", "scanned.*")


def redact_secrets(
    documents: DataFrame,
    model: SecretModel,
    path: str | None = None,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Redact the ``text`` column as in ``scan_secrets``, preserving all rows and other columns."""
    return documents.withColumn(
        "text", _scan_column(documents, model, path, threshold)["text"]
    )
