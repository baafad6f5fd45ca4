"""Small test corpora and helpers. All texts are synthetic, and many target edge cases."""

import random
import re
from collections import Counter
from functools import cache
from itertools import combinations

import duckdb
import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from firmbell.llm.queries import TOKENIZER_FILE
from firmbell.llm.tokenizer import vocabulary_path

# Column names that the operators use internally or add to their output.
CONFLICTING_COLUMNS = "ids score start length shard slot size row_id digest block vector rank first original place path".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "a",
    "it's they're we've I'm you'll he'd don't 'tis ''s 'S a'sb'll",
    "two  blanks   three\n\nlines \n trailing   ",
    "no break   wide　　space next\x85line\x1c\x1f",
    "Straße ÉCOLE école 日本語のテキスト ١٢٣ ½ é 👩‍👩‍👧 \x00 nul",
    "a<|endoftext|>b  <|endoftext|><|endoftext|> <|endoftext| 's<|endoftext|>'s",
    "=" * 3000,
    "ab" * 1500,
    "0123456789" * 200,
]


@cache
def library_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(vocabulary_path(TOKENIZER_FILE))


def library_ids(text: str | None) -> list[int]:
    return library_tokenizer().encode(text or "", add_special_tokens=False).ids


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()


def generate_text(num_words: int, seed: int) -> str:
    rng = random.Random(seed)
    syllables = "ba be ko lu mi ne or pa qui ra se tu vo wen zö".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering edge-case texts, a very long text, duplicate rows, and duplicate, null and boundary ids."""
    long_text = generate_text(30_000, seed=1)
    rows = [(10 * index, text) for index, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (5, long_text),
        (5, long_text),
        (15, "one id"),
        (15, "two texts"),
        (25, "same"),
        (25, "same"),
        (35, "same"),
    ]
    return rows + [
        (None, "no id"),
        (None, None),
        (-(2**63), "least"),
        (2**63 - 1, "greatest"),
    ]


def _create_df_with_conflicting_columns(
    spark, columns: dict[str, pa.Array], num_partitions: int
):
    num_rows = len(next(iter(columns.values())))
    extra_columns = {
        name: pa.array([f"own {name}"] * num_rows, pa.string())
        for name in CONFLICTING_COLUMNS
    }
    return spark.createDataFrame(pa.table(columns | extra_columns)).repartition(
        num_partitions
    )


def documents(spark, rows, num_partitions: int = 3):
    """Create a DataFrame from (doc_id, text) rows, with extra columns to test for name collisions."""
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    return _create_df_with_conflicting_columns(
        spark, {"doc_id": ids, "text": texts}, num_partitions
    )


def embeddings(spark, rows, num_partitions: int = 3):
    """Create a DataFrame from (vec_id, embedding) rows, with extra columns to test for name collisions."""
    ids = pa.array([row[0] for row in rows], pa.int64())
    vectors = [row[1] for row in rows]
    return _create_df_with_conflicting_columns(
        spark,
        {"vec_id": ids, "embedding": pa.array(vectors, pa.list_(pa.float64()))},
        num_partitions,
    )


def to_multiset(rows) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if hasattr(rows, "collect") else rows))


def run_sql(data_dir: str, table: str, sql: str) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        return connection.sql(sql).fetchall()


def reference_shingles(
    text: str | None, shingle_size: int = 5
) -> set[tuple[bytes, ...]]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def reference_connected_components(sets: list[set], percent: int = 80) -> list[int]:
    """Label each set with the lowest index in its connected component, using all-pairs Jaccard similarity."""
    labels = list(range(len(sets)))
    for i, j in combinations(range(len(sets)), 2):
        intersection_size = len(sets[i] & sets[j])
        if intersection_size and 100 * intersection_size >= percent * (
            len(sets[i]) + len(sets[j]) - intersection_size
        ):
            min_label, max_label = sorted((labels[i], labels[j]))
            labels = [min_label if label == max_label else label for label in labels]
    return labels
