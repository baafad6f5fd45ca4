"""Positive-unlabelled (PU) toxicity classifier, trained on confirmed toxic and unlabelled texts with no negative labels.

It minimises the non-negative risk of Kiryo, Niu, du Plessis and Sugiyama (2017). Unlabelled texts are treated as
negatives, minus the expected contribution of their toxic fraction (the class prior); that estimate is clamped at zero.

Spark selects the words and stems that are more frequent in the toxic texts than in the corpus. Feature hashing maps
them to a fixed number of slots, which bounds the model size without dropping any term. Spark then distributes all
texts across shards, each shard trains a linear classifier with NumPy, and their weights are averaged.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmbell.llm.batches import (
    map_text_segments,
    count_values,
    lengths_to_offsets,
    run_starts,
    slice_batches,
)
from firmbell.llm.frequent import sum_by_word
from firmbell.llm.pretokens import Splitter
from firmbell.llm.shingles import shingle_sets, word_hashes
from firmbell.operators.joins import broadcast_if_small, lookup_join
from firmbell.sources.scratch import checkpoint_as_table

# Each occupied slot takes 32 bytes, which caps the model at 64 MB.
SLOT_BITS = 21

# Rows per training task. The number of tasks scales to cover all texts.
UNLABELLED_PER_SHARD = 2**16
POSITIVES_PER_SHARD = 2**14

# Each word yields a term for itself and for its prefixes of these lengths, followed by '*'.
_STEM_LENGTHS = (5, 7)
# Select a term if it is significantly overrepresented and at least this fraction of the texts containing it is toxic.
_MIN_LOG_LIKELIHOOD_RATIO = 3.0
_MIN_TOXIC_FRACTION = 0.4

# Shingle hashes are banded by their leading bits. Texts that share the lowest hashes of a band are near-duplicates.
_SHINGLE_WORDS = 5
_BAND_BITS = 3
_HASHES_PER_BAND = 8

_TRAINING_STEPS = 400
_LEARNING_RATE = 0.3
_WEIGHT_DECAY = 1e-5
# Term counts are normalised relative to a text of this many words. Shorter texts are not scaled up.
_TYPICAL_WORD_COUNT = 100


def _hash_terms(terms: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each full term, used as its key downstream."""
    return word_hashes(terms.cast(pa.binary()))[0].view(np.int64)


class HashSlots(NamedTuple):
    """The occupied hash slots, sorted by ``numbers``, which are the low ``bits`` bits of their term keys.

    Each slot stores the bitwise AND and OR of its keys, and only matches keys consistent with both masks. A benign
    word therefore shares a toxic term's weight only once there are several times more terms than slots.
    """

    bits: int
    numbers: np.ndarray
    in_all: np.ndarray
    in_any: np.ndarray

    def places(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's index into the occupied slots, or -1 if there is no match."""
        if not len(self.numbers):
            return np.full(len(keys), -1)
        indices = np.searchsorted(self.numbers[:-1], keys & (2**self.bits - 1))
        return np.where(
            self.in_all[indices] & ~keys | keys & ~self.in_any[indices], -1, indices
        )


class ToxicityModel(NamedTuple):
    """A linear classifier over term counts, normalised by the square root of the text length."""

    slots: HashSlots
    weights: np.ndarray
    bias: float

    def weights_of(self, terms: Sequence[str]) -> np.ndarray:
        """Return the weight of each term (a lowercase word, or a stem ending in '*'), or 0 if it is uninformative."""
        return np.append(self.weights, 0)[
            self.slots.places(_hash_terms(pa.array(terms, pa.string())))
        ]


class Features(NamedTuple):
    """A sparse document-term matrix with ``texts`` rows and one column per term."""

    texts: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def scores(self, weights: np.ndarray, bias: float) -> np.ndarray:
        """Return the classifier's score for each text, from 0 to 1."""
        return 0.5 + 0.5 * np.tanh(
            (
                np.bincount(self.rows, self.values * weights[self.columns], self.texts)
                + bias
            )
            / 2
        )

    def mean_score(self, parameters: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the mean score and its gradient. ``parameters`` holds the weights followed by the bias."""
        scores = self.scores(parameters, parameters[-1])
        logit_gradients = scores * (1 - scores) / self.texts
        gradient = np.bincount(
            self.columns, self.values * logit_gradients[self.rows], len(parameters) - 1
        )
        return scores.mean(), np.append(gradient, logit_gradients.sum())


class _TokenizedBatch:
    """The lowercased words of a batch of texts, dictionary-encoded per segment."""

    def __init__(self, texts: pa.Array, splitter: Splitter):
        vocabularies = []

        def encode_segment(segment: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            pre_tokens = splitter.split(segment)
            dict_encoded = pre_tokens.values().dictionary_encode()
            lowercased = pc.utf8_lower(
                pc.ascii_ltrim(dict_encoded.dictionary.cast(pa.string()), " ")
            )
            is_word = np.asarray(pc.utf8_is_alpha(lowercased))
            codes = dict_encoded.indices.to_numpy()
            word_ids = sum(map(len, vocabularies)) + np.cumsum(is_word) - 1
            word_positions = np.flatnonzero(is_word[codes])
            vocabularies.append(lowercased.filter(is_word))
            return word_ids[codes[word_positions]], np.bincount(
                pre_tokens.owners()[word_positions], minlength=len(segment)
            )

        self._words, self._lengths = map_text_segments(
            texts.fill_null(""), encode_segment
        )
        words = pa.concat_arrays(vocabularies)
        word_lengths = pc.utf8_length(words).to_numpy()
        self._has_form = np.concatenate(
            [word_lengths >= length for length in (1, *_STEM_LENGTHS)]
        )
        stems = (
            pc.utf8_slice_codeunits(words.filter(word_lengths >= length), 0, length)
            for length in _STEM_LENGTHS
        )
        self.keys = _hash_terms(
            pa.concat_arrays(
                [words, *(pc.binary_join_element_wise(stem, "*", "") for stem in stems)]
            )
        )

    def features(self, key_columns: np.ndarray) -> Features:
        """Build the normalised term count matrix, given the column index for each of ``keys`` (-1 to skip it)."""
        num_texts = len(self._lengths)
        column_lookup = np.full(len(self._has_form), -1)
        pair_chunks = []
        column_lookup[self._has_form] = key_columns
        row_indices = np.repeat(np.arange(num_texts), self._lengths)
        for word_to_column in np.split(column_lookup, len(_STEM_LENGTHS) + 1):
            hits = np.flatnonzero((columns := word_to_column[self._words]) >= 0)
            pair_chunks.append(row_indices[hits] << 32 | columns[hits])
        packed_pairs, term_counts = count_values(np.concatenate(pair_chunks))
        rows, columns = np.divmod(packed_pairs, 2**32)
        return Features(
            num_texts,
            rows,
            columns,
            term_counts
            / np.sqrt(np.maximum(self._lengths / _TYPICAL_WORD_COUNT, 1))[rows],
        )


def _tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[_TokenizedBatch]:
    splitter = Splitter()
    return (
        _TokenizedBatch(batch["text"], splitter) for batch in slice_batches(batches)
    )


def _document_frequencies(texts: DataFrame) -> DataFrame:
    """Return the document frequency of every term as (key, texts)."""

    def count_documents(tokenized: _TokenizedBatch) -> pa.Table:
        dict_encoded = pa.array(tokenized.keys).dictionary_encode()
        columns, doc_counts = count_values(
            tokenized.features(dict_encoded.indices.to_numpy()).columns
        )
        return pa.table(
            {"key": dict_encoded.dictionary.take(columns), "texts": doc_counts}
        )

    partial_counts_df = texts.mapInArrow(
        lambda batches: sum_by_word(map(count_documents, _tokenize_batches(batches))),
        "key bigint, texts bigint",
    )
    return partial_counts_df.groupBy("key").agg(F.sum("texts").alias("texts"))


def _compute_fingerprints(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Return (digest, mark, marks) per fingerprint: a text's digest, and the sum of each full band's lowest hashes."""
    digests = batch["digest"].to_numpy()
    shingles = shingle_sets(batch["text"], _SHINGLE_WORDS)
    hashes = np.concatenate(shingles)
    hash_rows = np.repeat(np.arange(len(shingles)), list(map(len, shingles)))
    band_starts = run_starts(hash_rows, hashes >> (64 - _BAND_BITS))
    full_band_starts = band_starts[
        np.diff(band_starts, append=len(hashes)) >= _HASHES_PER_BAND
    ]
    fingerprints = np.append(
        digests,
        hashes[full_band_starts[:, None] + np.arange(_HASHES_PER_BAND)].sum(axis=1),
    )
    row_indices = np.append(np.arange(len(shingles)), hash_rows[full_band_starts])
    return pa.record_batch(
        {
            "digest": digests[row_indices],
            "mark": fingerprints,
            "marks": np.bincount(row_indices)[row_indices],
        }
    )


def _deduplicate_texts(texts: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct texts that share no fingerprint with a lower-digest text, and their count.

    Near-duplicates are detected from fingerprints alone. Only texts with exact duplicates go through ``dropDuplicates``.
    """
    texts = texts.withColumn("digest", F.xxhash64("text"))
    fingerprints_df = texts.mapInArrow(
        lambda batches: map(_compute_fingerprints, slice_batches(batches)),
        "digest bigint, mark bigint, marks bigint",
    )
    min_digest_aggs = (
        F.min("digest").alias("digest"),
        F.min_by("marks", "digest").alias("marks"),
    )
    min_digests_df = fingerprints_df.groupBy("mark").agg(
        *min_digest_aggs, F.expr("count_if(mark = digest) AS copies")
    )
    dedup_flags_df = min_digests_df.groupBy("digest").agg(
        F.expr("count(*) = min(marks) AS stays"), F.sum("copies").alias("copies")
    )
    dedup_flags_df = checkpoint_as_table(dedup_flags_df)
    joined_df = lookup_join(
        texts,
        broadcast_if_small(dedup_flags_df.filter("copies > 1 OR NOT stays")),
        "digest",
    )
    deduplicated_df = joined_df.filter("stays IS NULL").union(
        joined_df.filter("stays").dropDuplicates(["digest"])
    )
    return deduplicated_df.select("text"), dedup_flags_df.filter("stays").count()


def _select_toxic_terms(
    positives_df: DataFrame,
    unlabelled_df: DataFrame,
    row_counts: tuple[int, int],
    prior: float,
) -> DataFrame:
    """Return the ``key`` of every term that is overrepresented in toxic texts, using a log-likelihood ratio test.

    Exact and near-duplicates count once. Otherwise every benign word in a heavily duplicated toxic text would qualify.
    """
    (positives_df, unlabelled_df), dedup_counts = zip(
        *map(_deduplicate_texts, (positives_df, unlabelled_df))
    )
    # Rescale the prior: it is a fraction of the original rows, and duplicates may be mostly toxic or mostly clean.
    prior *= (dedup_counts[0] / row_counts[0]) / (dedup_counts[1] / row_counts[1])
    corpus_frequencies_df = _document_frequencies(unlabelled_df).withColumnRenamed(
        "texts", "all_texts"
    )
    toxic_rate = F.col("texts") / (dedup_counts[0] + 1)
    corpus_rate = (F.coalesce("all_texts", F.lit(0)) + 1) / (dedup_counts[1] + 2)
    log_likelihood_ratio = dedup_counts[0] * (
        toxic_rate * F.log(toxic_rate / corpus_rate)
        + (1 - toxic_rate) * F.log((1 - toxic_rate) / (1 - corpus_rate))
    )
    is_informative = (
        (toxic_rate > corpus_rate)
        & (prior * toxic_rate / corpus_rate >= _MIN_TOXIC_FRACTION)
        & (log_likelihood_ratio >= _MIN_LOG_LIKELIHOOD_RATIO)
    )
    return (
        _document_frequencies(positives_df)
        .filter("texts > 1")
        .join(corpus_frequencies_df, "key", "left")
        .filter(is_informative)
        .select("key")
    )


def _build_slots(terms: DataFrame, bits: int) -> HashSlots:
    slots_df = terms.groupBy(F.expr(f"key & {2**bits - 1} AS number")).agg(
        F.bit_and("key"), F.bit_or("key")
    )
    return HashSlots(
        bits, *(column.to_numpy() for column in slots_df.toArrow().sort_by("number"))
    )


def _extract_features(texts: DataFrame, slots: HashSlots, num_groups: int) -> DataFrame:
    """Return each text's sparse features as (columns, values), with a zero-based ``group`` assigned round-robin."""

    def vectorise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokenized in _tokenize_batches(batches):
            features = tokenized.features(slots.places(tokenized.keys))
            offsets = lengths_to_offsets(
                np.bincount(features.rows, minlength=features.texts)
            )
            list_arrays = [
                pa.ListArray.from_arrays(offsets, values)
                for values in (features.columns, features.values)
            ]
            yield pa.record_batch(list_arrays, names=["columns", "values"])

    group_id = F.pmod(
        F.monotonically_increasing_id() + F.hash(F.spark_partition_id()),
        F.lit(num_groups),
    )
    return texts.mapInArrow(
        vectorise, "columns array<bigint>, values array<double>"
    ).withColumn("group", group_id)


def non_negative_risk(
    positives: Features, unlabelled: Features, parameters: np.ndarray, prior: float
) -> tuple[float, np.ndarray]:
    """Return the sigmoid-loss risk of ``parameters`` (the weights followed by the bias) and the gradient to descend.

    If the estimated risk on clean texts is negative, the model has started to overfit the positives. That term is
    then clamped to 0, and its negated gradient is returned instead to push it back up to zero.
    """
    positive_mean, positive_gradient = positives.mean_score(parameters)
    unlabelled_mean, unlabelled_gradient = unlabelled.mean_score(parameters)
    toxic_risk = prior * (1 - positive_mean)
    clean_risk = unlabelled_mean - prior * positive_mean
    clean_gradient = unlabelled_gradient - prior * positive_gradient
    if clean_risk < 0:
        return toxic_risk, -clean_gradient
    return toxic_risk + clean_risk, clean_gradient - prior * positive_gradient


def minimise_risk(
    positives: Features, unlabelled: Features, terms: int, prior: float
) -> np.ndarray:
    """Minimise ``non_negative_risk`` with Adam and return the weights followed by the bias.

    Weights are constrained to be non-negative, since every term indicates toxicity.
    """
    parameters = np.append(np.zeros(terms), np.log(prior / (1 - prior)))
    first_moment = np.zeros(terms + 1)
    second_moment = np.zeros(terms + 1)
    for step in range(1, _TRAINING_STEPS + 1):
        _, gradient = non_negative_risk(positives, unlabelled, parameters, prior)
        gradient[:-1] += _WEIGHT_DECAY * prior * parameters[:-1]

        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12)
        )
        parameters -= _LEARNING_RATE * (1 - step / _TRAINING_STEPS) * direction
        parameters[:-1] = np.maximum(parameters[:-1], 0)
    return parameters


def _train_shard(shard: pa.Table, prior: float) -> pa.Table:
    """Train on one shard and return the weights of its active feature columns, with the bias at ``place`` -1."""
    active_columns, _ = count_values(np.asarray(pc.list_flatten(shard["columns"])))

    def to_features(table: pa.Table) -> Features:
        row_indices = np.asarray(pc.list_parent_indices(table["columns"]))
        columns, values = (
            np.asarray(pc.list_flatten(table[name])) for name in ("columns", "values")
        )
        return Features(
            len(table), row_indices, np.searchsorted(active_columns, columns), values
        )

    positives = shard.filter(shard["confirmed"])
    unlabelled = shard.filter(pc.invert(shard["confirmed"]))
    if not len(positives) or not len(unlabelled):
        return pa.table({})
    parameters = minimise_risk(
        to_features(positives), to_features(unlabelled), len(active_columns), prior
    )
    return pa.table({"place": np.append(active_columns, -1), "parameter": parameters})


def fit_toxicity(
    positives_df: DataFrame,
    unlabelled_df: DataFrame,
    prior: float,
    unlabelled_per_shard: int = UNLABELLED_PER_SHARD,
    slot_bits: int = SLOT_BITS,
) -> ToxicityModel:
    """Fit a model on the ``text`` column of confirmed toxic rows and unlabelled rows with toxic fraction ``prior``.

    Rows are neither sampled nor truncated; very long text is processed in segments. Every informative term is used
    regardless of length, and terms that collide in one of the 2 ** ``slot_bits`` slots share a weight. Exact and
    near-duplicates are removed for feature selection but kept for training. Null text is treated as empty, and other
    columns are ignored. If either input is empty, or no term distinguishes them, the model scores every text 0. The
    prior is clamped to [0.001, 0.999].
    """
    text_col = F.coalesce(F.make_valid_utf8("text"), F.lit("")).alias("text")
    positives_df = positives_df.select(text_col)
    unlabelled_df = unlabelled_df.select(text_col)
    row_counts, prior = (positives_df.count(), unlabelled_df.count()), min(
        max(prior, 0.001), 0.999
    )
    slots = HashSlots(slot_bits, *np.empty((3, 0), np.int64))
    if all(row_counts):
        slots = _build_slots(
            _select_toxic_terms(positives_df, unlabelled_df, row_counts, prior),
            slot_bits,
        )
    if not len(slots.numbers):
        return ToxicityModel(slots, np.empty(0), -np.inf)

    num_positive_groups = -(-row_counts[0] // POSITIVES_PER_SHARD)
    num_shards = max(num_positive_groups, -(-row_counts[1] // unlabelled_per_shard))
    positive_features_df = _extract_features(
        positives_df, slots, num_positive_groups
    ).selectExpr(
        "columns",
        "values",
        "true AS confirmed",
        f"explode(sequence(group, {num_shards - 1}L, {num_positive_groups}L)) AS shard",
    )
    unlabelled_features_df = _extract_features(
        unlabelled_df, slots, num_shards
    ).selectExpr("columns", "values", "false", "group")

    def train(shard: pa.Table) -> pa.Table:
        return _train_shard(shard, prior)

    # Checkpoint first so that a retried task cannot reassign its rows to different shards.
    shard_parameters_df = (
        checkpoint_as_table(positive_features_df.union(unlabelled_features_df))
        .groupBy("shard")
        .applyInArrow(train, "place bigint, parameter double")
    )
    indices, means = shard_parameters_df.groupBy("place").avg("parameter").toArrow()
    parameters = np.zeros(len(slots.numbers) + 1)
    parameters[indices.to_numpy()] = means.to_numpy()
    return ToxicityModel(slots, parameters[:-1], float(parameters[-1]))


def toxicity_score(text_col: Column | str, model: ToxicityModel) -> Column:
    """Score the toxicity of the full text from 0 to 1. Null and empty texts get the model's minimum score."""

    @F.arrow_udf("double")
    def score(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for tokenized in _tokenize_batches(
            pa.record_batch({"text": texts}) for texts in arrays
        ):
            yield pa.array(
                tokenized.features(model.slots.places(tokenized.keys)).scores(
                    model.weights, model.bias
                )
            )

    return score(F.make_valid_utf8(text_col))
