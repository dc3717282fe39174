"""Queries that run the operators with production parameters on a directory of Parquet tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from aerolake.llm import bpe
from aerolake.llm.exact_dedup import DigestIndex
from aerolake.llm.graph_search import nearest_neighbours
from aerolake.llm.jaccard import near_duplicate_groups
from aerolake.llm.line_dedup import drop_repeated_lines
from aerolake.llm.mixing import (
    WORD_COUNT_SQL,
    TemperatureTarget,
    sample_mixture,
    topic_by_keywords,
)
from aerolake.llm.neighbour_graph import build_graph
from aerolake.llm.quality import fit_quality, score_quality
from aerolake.llm.token_counts import count_tokens
from aerolake.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from aerolake.llm.training import in_fold
from aerolake.sources.scratch import scratch_path
from aerolake.sources.tables import table_path

TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 512
SCORE_THRESHOLD = 0.3
QUALITY_HOLDOUT = {"fold": 0, "folds": 5}
TOXICITY_HOLDOUT = {"fold": 2, "folds": 4}
QUERY_STRIDE = 50

# Keywords that determine a document's topic; documents with no match are labelled "general".
TOPIC_KEYWORDS = {
    "legal": ("license", "copyright", "rights reserved"),
    "technical": ("token", "password", "_key", "://"),
    "contact": ("@", "phone"),
}
TOPIC_TARGET = TemperatureTarget(0.9)
ORIGIN_TARGETS = {"lang": TemperatureTarget(0.7), "source": TemperatureTarget(0.3)}
MIX_KEEP_SHARE = 0.6


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_path(folder: str | None = None) -> str:
    """Return the production tokenizer's path in ``folder``, defaulting to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def sample_training_mix(
    docs: DataFrame, topic_as: str = "topic", rate_as: str = "probability"
) -> DataFrame:
    """Downsample dominant sources, languages and topics, adding topic and sampling rate columns."""
    tagged = docs.withColumn(
        topic_as, topic_by_keywords(TOPIC_KEYWORDS, otherwise="general")
    )
    return sample_mixture(
        tagged,
        {topic_as: TOPIC_TARGET} | ORIGIN_TARGETS,
        MIX_KEEP_SHARE,
        rate_as=rate_as,
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the labelled documents outside the held-out fold."""
    labels = _read_training_labels(
        spark, data_dir, "toxic", in_fold(**TOXICITY_HOLDOUT)
    )
    return fit_toxicity(read_corpus_table(spark, data_dir, "documents"), labels)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context window."""
    docs = read_corpus_table(spark, data_dir, "documents")
    with_sizes = docs.selectExpr(
        "doc_id", "text", "bigint(coalesce(octet_length(text), 0)) AS n_bytes"
    )
    return count_tokens(with_sizes, tokenizer_path()).selectExpr(
        "doc_id", "n_bytes", "n_tokens", f"n_tokens > {CONTEXT_TOKENS} AS over_limit"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(**QUALITY_HOLDOUT)
    model = fit_quality(
        docs, _read_training_labels(spark, data_dir, "quality", held_out)
    )
    return _select_predictions(score_quality(docs, model), held_out)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = score_toxicity(docs, train_toxicity_model(spark, data_dir))
    return _select_predictions(scored, in_fold(**TOXICITY_HOLDOUT))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines removed."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return drop_repeated_lines(docs.select("doc_id", "text"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents using a Jaccard similarity threshold of 0.8 on five-word shingles."""
    return near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))


def mixed_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sampled training documents with their strata, word counts and sampling rates."""
    return sample_training_mix(
        read_corpus_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "source",
        "lang",
        "topic",
        f"{WORD_COUNT_SQL} AS n_tokens",
        "probability",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest cosine neighbours of every 50th embedding, excluding self-matches."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        build_graph(vectors), vectors.filter(f"vec_id % {QUERY_STRIDE} = 0")
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the documents into a new digest index and report which ones deduplication keeps."""
    index = DigestIndex(spark, scratch_path(spark, "digest-index"))
    return index.add(read_corpus_table(spark, data_dir, "documents"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return bpe.round_trip(docs, bpe.load_vocabulary(tokenizer_path())).selectExpr(
        "doc_id",
        "length(packed_ids) div 4 AS n_tokens",
        "sha2(packed_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def _read_training_labels(
    spark: SparkSession, data_dir: str, name: str, held_out: Column
) -> DataFrame:
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.filter(~held_out).select("doc_id", col(name).alias("label"))


def _select_predictions(scored: DataFrame, held_out: Column) -> DataFrame:
    predicted = (col("score") >= SCORE_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)
