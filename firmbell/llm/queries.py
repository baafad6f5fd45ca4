"""Queries that run the corpus operators with production settings on the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmbell.llm.batches import select_id_and_text
from firmbell.llm.chunk_reuse import decode_ids, encode_reusing_chunks
from firmbell.llm.collocations import mine_collocations
from firmbell.llm.exact_search import top_inner_products
from firmbell.llm.jaccard_join import similar_groups
from firmbell.llm.multi_index_hashing import build_index, nearest_neighbours
from firmbell.llm.packing import pack_by_powers_of_two
from firmbell.llm.secret_scan import SecretModel, fit_secret_model, scan_secrets
from firmbell.llm.sharding import assign_shards
from firmbell.llm.starter_findings import generate_synthetic_findings, vocabulary_words
from firmbell.llm.token_counts import count_tokens
from firmbell.llm.token_files import read_documents, write_token_files
from firmbell.llm.tokenizer import vocabulary_path
from firmbell.llm.toxicity import ToxicityModel, fit_toxicity, toxicity_score
from firmbell.llm.tree_bpe import decode_documents, encode_documents
from firmbell.operators.joins import broadcast_if_small
from firmbell.sources.scratch import new_scratch_path, checkpoint_as_table
from firmbell.sources.tables import table_path

TOXICITY_THRESHOLD = 0.7

NUM_NEIGHBOURS = 5
QUERY_STRIDE = 50
QUANTISATION_SCALE = 256

TOKENIZER_FILE = "byte_bpe_50k.json"
RANK_FILE = "byte_bpe_50k.tiktoken"
CONTEXT_TOKENS = 1024
FILE_END_ID = 2
SEQUENCE_END_ID = 0

NUM_SHARDS = 24
BYTES_PER_ROW = 8

COLLOCATIONS_PER_LANGUAGE = 2000


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``embeddings`` or ``conversations``."""
    return spark.read.parquet(table_path(data_dir, name))


def _is_holdout() -> Column:
    """Return a predicate for the holdout set: a deterministic third of the documents, reserved for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def train_toxicity_classifier(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on the non-holdout documents, using their labels to select positives and estimate the class prior.

    Null labels and labels without a doc_id are ignored. With no positive examples, no text is classified as toxic.
    """
    labels = labels.filter(~_is_holdout() & F.col("doc_id").isNotNull())
    train_df = documents.filter(~_is_holdout()).select("doc_id", "text")
    toxic_ids = broadcast_if_small(labels.filter("toxic = 1").select("doc_id"))
    positives = checkpoint_as_table(train_df.join(toxic_ids, "doc_id", "left_semi"))
    return fit_toxicity(
        positives, train_df, prior=labels.agg(F.avg("toxic")).first()[0] or 0
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag those in the holdout set."""
    documents = corpus_table(spark, data_dir, "documents")
    score = toxicity_score(
        "text",
        train_toxicity_classifier(documents, corpus_table(spark, data_dir, "labels")),
    )
    scored = documents.select(
        "doc_id", _is_holdout().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def _query_vectors(embeddings: DataFrame) -> DataFrame:
    return embeddings.filter(F.col("vec_id") % QUERY_STRIDE == 0)


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours of every 50th vector by quantised inner product, excluding self-matches."""
    embeddings = corpus_table(spark, data_dir, "embeddings")
    return top_inner_products(
        _query_vectors(embeddings), embeddings, NUM_NEIGHBOURS, QUANTISATION_SCALE
    )


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all vectors by binary code and find five approximate cosine neighbours for every 50th vector."""
    embeddings = corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        build_index(embeddings), _query_vectors(embeddings), NUM_NEIGHBOURS
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents connected by a Jaccard similarity of at least 0.8 over five-word shingles."""
    return similar_groups(corpus_table(spark, data_dir, "documents"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and tokens in every document and flag documents that exceed the context length."""
    counts = count_tokens(
        corpus_table(spark, data_dir, "documents"), vocabulary_path(TOKENIZER_FILE)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def token_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents as compressed token ids, read them back and return their offsets, lengths and checksums."""
    output_dir = output_dir or new_scratch_path(spark)
    write_token_files(
        corpus_table(spark, data_dir, "documents"),
        output_dir,
        vocabulary_path(TOKENIZER_FILE),
        FILE_END_ID,
    )
    return read_documents(spark, output_dir).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def training_sequences(
    documents: DataFrame, output_dir: str | None = None
) -> DataFrame:
    """Split documents into sequences up to the context length. Each chunk fills its sequence, so its offset is 0."""
    chunks = pack_by_powers_of_two(
        documents,
        vocabulary_path(TOKENIZER_FILE),
        CONTEXT_TOKENS,
        SEQUENCE_END_ID,
        output_dir,
    )
    return chunks.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "0L AS offset",
        "ids",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of power-of-two length and return each chunk's metadata and checksum."""
    return training_sequences(corpus_table(spark, data_dir, "documents")).drop("ids")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning digests of the token ids and the decoded bytes."""
    ranks_path = vocabulary_path(RANK_FILE)
    decoded = decode_documents(
        encode_documents(corpus_table(spark, data_dir, "documents"), ranks_path),
        ranks_path,
    )
    return decoded.selectExpr(
        "doc_id",
        "length(ids) div 4 AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def starter_secret_model(spark: SparkSession) -> SecretModel:
    """Train a random forest on synthetic findings, using the tokenizer's vocabulary words as its dictionary."""
    dictionary = vocabulary_words(vocabulary_path(RANK_FILE))
    return fit_secret_model(generate_synthetic_findings(spark, dictionary), dictionary)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan every document for credentials, and return its findings and its redacted text."""
    scanned = scan_secrets(
        corpus_table(spark, data_dir, "documents"),
        starter_secret_model(spark),
        path="source",
    )
    count_exprs = (
        "size(findings) AS n_candidates",
        "size(filter(findings, found -> found.is_secret)) AS n_secrets",
    )
    return scanned.selectExpr(
        "doc_id", *count_exprs, "findings", "text AS redacted_text"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to shards balanced by byte size, ordered by text hash so that duplicates share a shard."""
    document_sizes = select_id_and_text(
        corpus_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        f"octet_length(text) + {BYTES_PER_ROW}L AS size",
        "crc32(text) AS text_crc32",
        "unhex(sha2(text, 256)) AS digest",
    )
    sharded = assign_shards(
        document_sizes, NUM_SHARDS, group="digest", size="size", order=["doc_id"]
    )
    return sharded.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each language's frequent n-grams of two to five words by association strength."""
    return mine_collocations(
        corpus_table(spark, data_dir, "documents"), COLLOCATIONS_PER_LANGUAGE
    )


def chunked_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, encoding shared chunks once. Return digests of the token ids and text."""
    tokenizer_path = vocabulary_path(TOKENIZER_FILE)
    decoded = decode_ids(
        encode_reusing_chunks(
            corpus_table(spark, data_dir, "documents"), tokenizer_path
        ),
        tokenizer_path,
    )
    return decoded.selectExpr(
        "doc_id",
        "length(ids) div 4 AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
    )
