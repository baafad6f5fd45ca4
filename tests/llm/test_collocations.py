"""Test phrase counts and collocations against brute-force n-gram counting. All test texts are synthetic."""

import random
import re
from collections import Counter

import pytest

from firmbell.llm import collocations, duckdb_sql, queries
from firmbell.llm.collocations import (
    PhraseSettings,
    frequent_phrases,
    mine_collocations,
)
from tests.llm.support import EDGE_CASE_TEXTS, CONFLICTING_COLUMNS, to_multiset, run_sql


def create_corpus_df(spark, rows):
    df = spark.createDataFrame(rows, "text string, lang string").repartition(3)
    return df.selectExpr(
        "*",
        *(
            f"'own' AS {name}"
            for name in [*CONFLICTING_COLUMNS, "words", "phrase", "count", "n", "a"]
        ),
    )


def generate_random_rows(seed: int) -> list[tuple[str | None, str | None]]:
    rng = random.Random(seed)
    fragments = [
        "a",
        "A",
        "b",
        "É",
        "é",
        "new york city",
        "ad hoc",
        "😀",
        "x\xa0y",
        "\x00",
        "\x1c",
        "one two three four five",
    ]
    separators = [" "] * 12 + ["  ", "\t", ".", " , ", "\r\n", "\x0b", "?!", ";", ":"]
    texts = [
        "".join(
            rng.choice(fragments) + rng.choice(separators)
            for _ in range(rng.randrange(60))
        )
        for _ in range(120)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *texts[:9],
        "la " * 700,
        " ".join(rng.choices(fragments, k=3000)),
    ]
    return [(text, rng.choice(["en", "en", "de", "und", "", None])) for text in texts]


def reference_ngram_counts(rows, max_words: int) -> Counter:
    counts = Counter()
    for text, lang in rows:
        for clause in re.split(rb"[.,;:!?\x0A-\x0D]", (text or "").encode().lower()):
            words = tuple(re.findall(rb"[^\x20\x09]+", clause))
            spans = (
                (start, size)
                for size in range(1, max_words + 1)
                for start in range(len(words) - size + 1)
            )
            counts.update(
                ("und" if lang is None else lang, words[start : start + size])
                for start, size in spans
            )
    return counts


def reference_collocations(
    rows, top_k: int, percent: int, settings: PhraseSettings
) -> list[tuple]:
    counts = reference_ngram_counts(rows, settings.max_words)
    results = []
    for lang in {lang for lang, _ in counts}:
        lang_counts = {
            words: count
            for (ngram_lang, words), count in counts.items()
            if ngram_lang == lang
        }
        total_words = sum(
            count for words, count in lang_counts.items() if len(words) == 1
        )
        frequent = {
            b" ".join(words): words
            for words, freq in lang_counts.items()
            if len(words) > 1 and freq >= settings.min_count
        }
        scored = []
        for phrase, words in frequent.items():
            freq = lang_counts[words]
            superphrase_counts = [
                lang_counts[ngram]
                for other, ngram in frequent.items()
                if b" %b " % phrase in b" %b " % other and ngram != words
            ]
            if 100 * max(superphrase_counts, default=0) < percent * freq:
                split_counts = [
                    (lang_counts[words[:k]], lang_counts[words[k:]])
                    for k in range(1, len(words))
                ]
                left, right = min(
                    split_counts,
                    key=lambda pair: 1000 * freq * total_words // (pair[0] * pair[1]),
                )
                scored.append(
                    (
                        phrase,
                        freq,
                        left,
                        right,
                        total_words,
                        1000 * freq * total_words // (left * right),
                    )
                )
        scored.sort(key=lambda row: (-row[5], -row[1], row[0]))
        results += [
            (lang, rank, phrase.decode(), *rest)
            for rank, (phrase, *rest) in enumerate(scored[:top_k], 1)
        ]
    return results


@pytest.mark.parametrize(
    "settings",
    [
        pytest.param(PhraseSettings(4), id="usual"),
        pytest.param(
            PhraseSettings(9, 7, block_bytes=150, bucket_entries=500), id="tiny blocks"
        ),
        pytest.param(PhraseSettings(6, bits_in_bucket=2), id="colliding fingerprints"),
        pytest.param(PhraseSettings(7, block_bytes=400, lane_blocks=20), id="lanes"),
        pytest.param(
            PhraseSettings(5, block_bytes=900, bits_in_bucket=9, lane_blocks=9),
            id="collisions across lanes",
        ),
    ],
)
def test_counts_are_exact(spark, settings):
    rows = generate_random_rows(settings.min_count)
    counts = reference_ngram_counts(rows, settings.max_words).items()
    expected = [
        (lang, b" ".join(words).decode(), freq)
        for (lang, words), freq in counts
        if freq >= settings.min_count
    ]
    assert to_multiset(
        frequent_phrases(create_corpus_df(spark, rows), settings).drop("n")
    ) == to_multiset(expected)


def test_group_size_is_bounded_when_phrase_occurs_in_every_block(spark, monkeypatch):
    original_buckets = collocations._buckets
    groupings = []
    monkeypatch.setattr(
        collocations,
        "_buckets",
        lambda *args: groupings.append(original_buckets(*args)) or groupings[-1],
    )
    settings = PhraseSettings(300, block_bytes=20, lane_blocks=25)
    result_df = frequent_phrases(
        create_corpus_df(spark, [("all rights reserved", "en")] * 300), settings
    )
    assert to_multiset(result_df.select("count")) == to_multiset([(300,)] * 6)
    assert (
        max(
            group["count"] for groups in groupings for group in groups.count().collect()
        )
        < 2 * settings.lane_blocks
    )


@pytest.mark.parametrize(
    ("top", "percent", "max_words"), [(2000, 100, 5), (7, 60, 4), (30, 100, 2)]
)
def test_scoring_subphrase_pruning_and_ranking(spark, top, percent, max_words):
    rows = generate_random_rows(top)
    settings = PhraseSettings(5, max_words)
    result_df = mine_collocations(create_corpus_df(spark, rows), top, percent, settings)
    assert to_multiset(result_df) == to_multiset(
        reference_collocations(rows, top, percent, settings)
    )


def test_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    freq = 10**15 + 1
    left = 3 * 10**15 + 7
    right = 7 * 10**15 + 3
    total_words = 9 * 10**16 + 11
    rows = [
        ("en", "x y", freq, total_words),
        ("en", "x", left, total_words),
        ("en", "y", right, total_words),
    ]
    counts_df = spark.createDataFrame(
        rows, "lang string, phrase string, count bigint, n bigint"
    )
    monkeypatch.setattr(collocations, "frequent_phrases", lambda *_: counts_df)
    assert mine_collocations(
        counts_df, 1
    ).first().score == 1000 * freq * total_words // (left * right)


@pytest.mark.parametrize(
    "rows", [[], [(None, None), ("", "en"), (" .\n", "en")], [("too rare", "en")]]
)
def test_returns_no_rows_without_frequent_phrases(spark, rows):
    assert mine_collocations(create_corpus_df(spark, rows), 10).collect() == []


def test_query_on_sample_corpus(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    expected = run_sql(data_dir, "documents", duckdb_sql.PHRASE_COLLOCATIONS)
    assert expected and to_multiset(
        queries.phrase_collocations(spark, data_dir)
    ) == to_multiset(expected)
