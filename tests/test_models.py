"""Tests for model accuracy on held-out data and for leakage of held-out data into scores."""

import random
from collections import Counter
from datetime import timedelta
from itertools import combinations, product

import pytest

from firmbell.models import error_families
from firmbell.models.error_families import error_message_clusters
from firmbell.models.release_forecast import (
    FORECAST_CUTOFF,
    release_likelihood_model,
    build_release_features,
)
from firmbell.models.spam import TRAINING_CUTOFF, spam_signup_model
from firmbell.plans.duckdb_sql import DATED_SIGHTINGS, SUBMITS
from firmbell.sources.warehouse import Warehouse
from tests.support import (
    to_multiset,
    make_event,
    make_fetch,
    load_tables,
    collect_as_dict,
    run_sql,
    sighting,
    create_skew_session,
    values,
    write_tables,
)


@pytest.fixture(scope="module")
def data(data_root):
    return str(data_root / "sf0.01")


def pairwise_auc(scored_df, label_col, score_col):
    rows = scored_df.select(label_col, score_col).collect()
    concordance = [
        (pos > neg) + (pos == neg) / 2
        for label, pos in rows
        if label
        for other_label, neg in rows
        if not other_label
    ]
    return sum(concordance) / len(concordance)


def test_spam_scores(spark, data, tmp_path, output):
    scored_df = spam_signup_model(spark, data, output)
    labels_sql = f"SELECT event_id, coalesce(honeypot, '') <> '' FROM ({SUBMITS}) WHERE ts >= '{TRAINING_CUTOFF}'"
    assert to_multiset(scored_df.drop("spam_score")) == to_multiset(
        run_sql(data, labels_sql)
    )
    metrics = Warehouse(spark, data, output).read("spam_model_quality").first()
    assert (
        metrics.auc == pytest.approx(pairwise_auc(scored_df, "is_spam", "spam_score"))
        and metrics.auc > 0.9
    )

    events = load_tables(data)["subscription_events"][::-1]
    masked_events = [
        {**row, "honeypot": None} if row["ts"] >= TRAINING_CUTOFF else row
        for row in events
    ]
    rescored_df = spam_signup_model(
        create_skew_session(spark),
        write_tables(tmp_path, subscription_events=masked_events),
    )
    assert collect_as_dict(rescored_df, "event_id", "spam_score") == collect_as_dict(
        scored_df, "event_id", "spam_score"
    )


def test_release_scores(spark, data, tmp_path, output):
    scored_df = release_likelihood_model(spark, data, output)
    labels_sql = f"""
        SELECT product_id, max(release_date) FILTER (seen_at < '{FORECAST_CUTOFF}') AS latest,
            max(release_date) > latest
        FROM ({DATED_SIGHTINGS}) WHERE seen_at < '2025-10-01 00:00:00+00' GROUP BY 1 HAVING latest IS NOT NULL"""
    assert to_multiset(scored_df.drop("release_score")) == to_multiset(
        run_sql(data, labels_sql)
    )
    metrics = Warehouse(spark, data, output).read("release_model_quality").first()
    assert (
        metrics.auc
        == pytest.approx(pairwise_auc(scored_df, "released", "release_score"))
        and metrics.auc > 0.68
    )
    assert metrics.converged

    training_rows = [
        row
        for row in load_tables(data)["release_sightings"][::-1]
        if row["seen_at"] < FORECAST_CUTOFF
    ]
    rescored_df = release_likelihood_model(
        create_skew_session(spark),
        write_tables(tmp_path, release_sightings=training_rows),
    )
    assert collect_as_dict(
        rescored_df, "product_id", "release_score"
    ) == collect_as_dict(scored_df, "product_id", "release_score")


@pytest.mark.parametrize("model", [spam_signup_model, release_likelihood_model])
def test_returns_scores_without_training_examples(spark, tmp_path, model):
    data = write_tables(
        tmp_path,
        subscription_events=[make_event("submit", TRAINING_CUTOFF)],
        release_sightings=[
            sighting("p1", FORECAST_CUTOFF - timedelta(days=1), None, "2031/1/1")
        ],
    )
    (row,) = model(spark, data).collect()
    assert 0 < row[-1] < 1


def test_clusters_error_messages(spark, tmp_path):
    # Synthetic browser error messages.
    messages = [
        *(
            f"socket {i} was closed by the remote peer at https://x/{i}"
            for i in range(3)
        ),
        "socket 9 was reset by the remote peer at https://x/y",
        "renderer 0a1b2c3d4e crashed\n  retrying\n  retrying\n",
        " renderer  7 crashed\r\nretrying",
        "Timeout 5s exceeded",
        "",
    ]
    fetches = [
        make_fetch(f"p{i % 2}", error=message) for i, message in enumerate(messages)
    ]
    clusters_df = error_message_clusters(
        spark,
        write_tables(tmp_path, crawl_pages=[*fetches, fetches[0], make_fetch("p1")]),
    )
    assert to_multiset(
        clusters_df.select("template", "templates", "fetches", "products")
    ) == to_multiset(
        [
            ("socket <n> was closed by the remote peer at <url>", 2, 4, 2),
            ("renderer <n> crashed | retrying", 1, 2, 2),
            ("", 1, 1, 1),
        ]
    )


def test_similar_templates_merge_despite_more_frequent_dissimilar_templates(
    spark, tmp_path
):
    fetches = []
    for prefix in "abcdefghijklmnopqrst":
        shared_words = [f"{prefix}{suffix}" for suffix in "stuvwxyz"]
        near_duplicates = [
            " ".join([*shared_words, ending]) for ending in ("left", "right")
        ]
        decoys = [f"{word} {word}decoy {word}other" for word in shared_words]
        fetches += [
            make_fetch("p1", error=message) for message in near_duplicates + 2 * decoys
        ]
    clusters_df = error_message_clusters(
        spark, write_tables(tmp_path, crawl_pages=fetches), min_similarity=0.8
    )
    assert values(clusters_df, "templates") == [1] * 160 + [2] * 20


def test_error_clusters_match_all_pairs_comparison(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(error_families, "TEMPLATES_PER_LANE", 8)
    rng = random.Random(0)
    vocabulary = list(map("".join, product("ghijkl", repeat=2)))
    word_sets = {
        frozenset(rng.sample(vocabulary, rng.randint(1, 7))) for _ in range(500)
    }
    cluster_ids = {words: words for words in word_sets}
    for left, right in combinations(word_sets, 2):
        if 5 * len(left & right) >= 3 * len(left | right):
            cluster_ids |= {
                words: cluster_ids[left]
                for words in word_sets
                if cluster_ids[words] == cluster_ids[right]
            }
    data = write_tables(
        tmp_path,
        crawl_pages=[make_fetch("p1", error=" ".join(words)) for words in word_sets],
    )
    assert values(error_message_clusters(spark, data), "templates") == sorted(
        Counter(cluster_ids.values()).values()
    )


def test_prunes_candidate_pairs_when_common_words_cannot_meet_threshold(
    spark, tmp_path, monkeypatch
):
    """All templates share four of their six words, so each pair has a Jaccard similarity of only 0.5."""
    unique_names = map("".join, product("ghijkl", repeat=3))
    fetches = [
        make_fetch("p1", error=f"could not open page {name}one {name}two")
        for name in unique_names
    ]
    find_pairs = error_families._pairs_still_open
    candidate_dfs = []
    monkeypatch.setattr(
        error_families,
        "_pairs_still_open",
        lambda *args: candidate_dfs.append(df := find_pairs(*args)) or df,
    )
    assert error_message_clusters(
        spark, write_tables(tmp_path, crawl_pages=fetches)
    ).count() == len(fetches)
    assert [df.count() for df in candidate_dfs] == [0]


def test_release_features_cover_every_period(spark, tmp_path):
    timestamps = [FORECAST_CUTOFF - timedelta(days=days) for days in (365, 340)]
    rows = [
        sighting("p1", timestamp, "1", f"{timestamp:%Y/%m/%d}")
        for timestamp in timestamps
    ]
    sightings_df = Warehouse(
        spark, write_tables(tmp_path, release_sightings=rows)
    ).read("release_sightings")
    labels = collect_as_dict(
        build_release_features(sightings_df, FORECAST_CUTOFF, 30),
        "periods_ago",
        "released",
    )
    assert labels == dict.fromkeys(range(12), False) | {12: True}
