"""Tests for positive-unlabelled (PU) toxicity classification, evaluated on held-out texts. The insults are made up."""

import math
import random
import re
import zlib
from itertools import islice, product
from string import ascii_lowercase

import numpy as np
import pytest
from pyspark.sql import functions as F

from firmbell.llm import batches, queries
from firmbell.llm.toxicity import (
    Features,
    fit_toxicity,
    minimise_risk,
    non_negative_risk,
    toxicity_score,
)
from tests.llm.support import make_edge_case_rows, documents, generate_text

INSULTS = ["grobnik", "snarfle", "dunderwit", "plonkard"]


def is_toxic(number: int) -> bool:
    return number % 5 == 0


def text_of(number: int) -> str:
    insults = random.Random(number).choices(INSULTS, k=3 * is_toxic(number))
    return " ".join(
        [generate_text(60, number), *insults, generate_text(20, -number - 1)]
    )


def generate_stemless_words(count: int) -> list[str]:
    return list(map("".join, islice(product(ascii_lowercase, repeat=4), count)))


def shuffle_words(words: list[str], seed: int) -> str:
    return " ".join(random.Random(seed).sample(words, len(words)))


@pytest.fixture(scope="module")
def model(spark):
    """Train a model across several shards with only a quarter of the toxic texts labelled as positive."""
    corpus_df = documents(
        spark,
        [(doc_id, text_of(doc_id)) for doc_id in range(1200)]
        + make_edge_case_rows()[1:12],
    )
    positives_df = documents(
        spark,
        [(doc_id, text_of(doc_id)) for doc_id in range(0, 1200, 20)] + [(None, None)],
    )
    return fit_toxicity(positives_df, corpus_df, prior=0.2, unlabelled_per_shard=500)


def scores(spark, model, texts) -> list[float]:
    scored_df = documents(spark, list(enumerate(texts))).withColumn(
        "score", toxicity_score("text", model)
    )
    return [row.score for row in scored_df.orderBy("doc_id").collect()]


def test_classifies_unseen_texts(spark, model):
    doc_ids = range(2000, 2300)
    assert [
        score >= 0.7 for score in scores(spark, model, map(text_of, doc_ids))
    ] == list(map(is_toxic, doc_ids))


def test_detects_insults_at_end_of_long_text_ignoring_case_and_punctuation(
    spark, model
):
    long_text = generate_text(20_000, seed=5)
    clean_score, toxic_score = scores(
        spark, model, [long_text, f"{long_text} {'GROBNIK!! Snarfle, ' * 20}"]
    )
    assert clean_score < 0.3 and toxic_score > 0.7


def test_scores_edge_case_texts(spark, model):
    null_score, empty_score, *other_scores = scores(
        spark, model, [text for _, text in make_edge_case_rows()]
    )
    assert null_score == empty_score > 0
    assert all(empty_score <= score < 0.7 for score in other_scores)


def test_scores_match_word_and_stem_count_reference(spark, model):
    def reference_score(text: str) -> float:
        words = re.findall(r"[^\W\d_]+", text.lower())
        terms = words + [
            f"{word[:length]}*"
            for word in words
            for length in (5, 7)
            if len(word) >= length
        ]
        return 1 / (
            1
            + math.exp(
                -model.bias
                - model.weights_of(terms).sum() / max(len(words) / 100, 1) ** 0.5
            )
        )

    multi_chunk_text = f"{generate_text(60_000, seed=1)} Grobnik " * 14
    assert len(multi_chunk_text) > batches.STRETCH_BYTES
    texts = [
        text_of(0),
        text_of(1),
        "SNARFLES,dunderwitty 7grobn grob",
        f"{generate_text(900, 2)} plonkard",
        multi_chunk_text,
    ]
    assert scores(spark, model, texts) == pytest.approx(
        list(map(reference_score, texts))
    )


@pytest.mark.parametrize(("prior", "is_corrected"), [(0.2, False), (0.95, True)])
def test_risk_and_gradient_match_reference_formula(prior, is_corrected):
    rng = np.random.default_rng(0)
    positives = rng.poisson(1.0, (30, 4))
    unlabelled = rng.poisson(0.2, (80, 4))
    parameters = np.append(rng.random(4), -1)
    deltas = 1e-6 * np.eye(5)

    def reference_risks(theta: np.ndarray) -> np.ndarray:
        positive_scores, unlabelled_scores = (
            1 / (1 + np.exp(-(x @ theta[:-1] + theta[-1])))
            for x in (positives, unlabelled)
        )
        return np.array(
            [
                prior * (1 - positive_scores).mean(),
                unlabelled_scores.mean() - prior * positive_scores.mean(),
            ]
        )

    sparse_features = (
        Features(len(x), *x.nonzero(), x[x.nonzero()]) for x in (positives, unlabelled)
    )
    risk, gradient = non_negative_risk(*sparse_features, parameters, prior)
    toxic_risk, clean_risk = reference_risks(parameters)
    jacobian = (
        np.array(
            [
                reference_risks(parameters + delta)
                - reference_risks(parameters - delta)
                for delta in deltas
            ]
        )
        / 2e-6
    )
    assert (clean_risk < 0) == is_corrected and risk == pytest.approx(
        toxic_risk + max(clean_risk, 0)
    )
    assert gradient == pytest.approx(
        -jacobian[:, 1] if is_corrected else jacobian.sum(axis=1), abs=1e-8
    )


def test_prior_determines_class_of_unlabelled_texts_resembling_positives():
    """The term occurs in 30% of unlabelled texts. These are toxic if the prior is high enough, else mostly clean."""
    positives = Features(50, np.arange(50), np.zeros(50, int), np.ones(50))
    unlabelled = Features(1000, np.arange(300), np.zeros(300, int), np.ones(300))
    for prior, expected in [(0.3, True), (0.05, False)]:
        weight, bias = minimise_risk(positives, unlabelled, terms=1, prior=prior)
        score_with_term, *_, score_without_term = unlabelled.scores(
            np.array([weight]), bias
        )
        assert (score_with_term > 0.7, score_without_term > 0.3) == (expected, False)


@pytest.mark.parametrize(
    "confirmed, unlabelled",
    [([], []), ([], [(1, "text")]), ([(1, None), (2, "")], [(1, "")])],
)
def test_scores_are_zero_without_usable_training_data(spark, confirmed, unlabelled):
    model = fit_toxicity(
        documents(spark, confirmed), documents(spark, unlabelled), prior=0
    )
    assert scores(spark, model, ["grobnik", None]) == [0, 0]
    assert scores(spark, model, []) == []


def test_held_out_accuracy_on_sample_corpus(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels = dict(
        queries.corpus_table(spark, data_dir, "labels")
        .select("doc_id", "toxic")
        .collect()
    )
    rows = queries.toxicity_scores(spark, data_dir).collect()
    assert len(rows) == queries.corpus_table(spark, data_dir, "documents").count()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    for label, min_recall in [(1, 0.9), (0, 0.99)]:
        predictions = [
            row.predicted
            for row in rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= min_recall * len(predictions)


@pytest.mark.parametrize("changed_words", [0, 10])
def test_duplicates_of_long_toxic_document_do_not_degrade_accuracy(
    spark, data_root, changed_words
):
    corpus_df, labels_df = (
        queries.corpus_table(spark, str(data_root / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    corpus_df = corpus_df.select("doc_id", "text")
    labels_df = labels_df.select("doc_id", "toxic")
    labelled_df = corpus_df.join(labels_df, "doc_id")
    longest_text = (
        labelled_df.filter("toxic = 1")
        .orderBy(F.length("text").desc(), "doc_id")
        .first()
        .text
    )
    rng, rows = random.Random(0), []
    for i in range(300):
        words = longest_text.split(" ")
        for position in rng.sample(range(len(words)), changed_words):
            words[position] = rng.choice(words)
        rows.append((10**6 + i, " ".join(words)))
    duplicates_df = spark.createDataFrame(rows, corpus_df.schema)
    positive_labels_df = duplicates_df.filter("doc_id % 5 < 2").select(
        "doc_id", F.lit(1)
    )

    model = queries.train_toxicity_classifier(
        corpus_df.union(duplicates_df), labels_df.union(positive_labels_df)
    )
    held_out_df = labelled_df.filter("crc32(string(doc_id)) % 3 = 1")
    predictions_df = held_out_df.select(
        "toxic", (toxicity_score("text", model) >= 0.7).cast("int").alias("rejected")
    )
    rejection_rates = dict(predictions_df.groupBy("toxic").avg("rejected").collect())
    assert rejection_rates[1] >= 0.9 and rejection_rates[0] <= 0.01


@pytest.mark.parametrize("copied", [0, 1], ids=["toxic", "clean"])
def test_duplicates_do_not_affect_feature_selection(spark, copied):
    def fit_with_duplicates(num_duplicates: int):
        rows = [
            (doc_id, text_of(doc_id))
            for doc_id in [*range(400), *[copied] * num_duplicates]
        ]
        toxic_rows = [row for row in rows if is_toxic(row[0])]
        return fit_toxicity(
            documents(spark, toxic_rows[::2]),
            documents(spark, rows),
            len(toxic_rows) / len(rows),
        )

    assert (baseline := fit_with_duplicates(0)).weights_of(INSULTS).all()
    np.testing.assert_equal(fit_with_duplicates(2000).slots, baseline.slots)


@pytest.mark.parametrize("slot_bits", [21, 12])
def test_every_predictive_term_gets_a_weight_regardless_of_hash_size(spark, slot_bits):
    toxic_words, unseen_words = np.split(np.array(generate_stemless_words(12_000)), 2)
    toxic_rows = [
        (doc_id, shuffle_words(toxic_words[doc_id % 10 :: 10].tolist(), doc_id))
        for doc_id in range(80)
    ]
    clean_rows = [(doc_id, f"harmless {doc_id}") for doc_id in range(80, 800)]
    model = fit_toxicity(
        documents(spark, toxic_rows),
        documents(spark, toxic_rows + clean_rows),
        prior=0.1,
        slot_bits=slot_bits,
    )
    assert (model.weights_of(toxic_words.tolist()) > 0).all()
    assert len(model.weights) <= min(len(toxic_words), 2**slot_bits)
    assert (model.weights_of(["harmless", *unseen_words.tolist()]) > 0).mean() <= (
        0 if slot_bits == 21 else 0.01
    )


def test_distinguishes_long_words_with_common_prefix(spark):
    insult = "o" * 80 + "grobnik"
    harmless = "o" * 80 + "dear"
    rows = [
        (doc_id, f"{harmless if doc_id % 10 else insult} {doc_id}")
        for doc_id in range(400)
    ]
    model = fit_toxicity(
        documents(spark, rows[::20]), documents(spark, rows), prior=0.1
    )
    assert [score >= 0.7 for score in scores(spark, model, [insult, harmless])] == [
        True,
        False,
    ]


def test_learns_rare_insult_among_many_more_frequent_harmless_words(spark):
    words = generate_stemless_words(70_000)
    long_rows = [(doc_id, shuffle_words(words, doc_id)) for doc_id in range(12)]
    toxic_rows = [(doc_id, f"grobnik {doc_id}") for doc_id in range(12, 15)]
    clean_rows = [(doc_id, f"harmless {doc_id}") for doc_id in range(15, 700)]
    model = fit_toxicity(
        documents(spark, long_rows[:4] + toxic_rows),
        documents(spark, long_rows + toxic_rows + clean_rows),
        0.01,
    )
    assert model.weights_of(["grobnik"]).all()
    assert [
        score >= 0.7
        for score in scores(spark, model, ["you grobnik", long_rows[-1][1]])
    ] == [True, False]


def test_held_out_labels_do_not_leak_into_training(spark, data_root):
    corpus_df, labels_df = (
        queries.corpus_table(spark, str(data_root / "sf0.01"), name)
        for name in ("documents", "labels")
    )
    flipped_df = labels_df.withColumn(
        "toxic", F.expr("if(crc32(string(doc_id)) % 3 = 1, 1 - toxic, toxic)")
    )
    baseline = queries.train_toxicity_classifier(corpus_df, labels_df)
    flipped_model = queries.train_toxicity_classifier(corpus_df, flipped_df)
    np.testing.assert_equal(baseline.slots, flipped_model.slots)
    assert baseline.weights == pytest.approx(flipped_model.weights)
