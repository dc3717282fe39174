"""Pipeline that builds a tokenised training mix from raw documents.

Removes toxic documents, repeated lines and near duplicates, in that order, then samples the rest to
the target mix and tokenises it. Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the
directory of Parquet tables. All stages except the last preserve their input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from aerolake.llm import bpe, queries
from aerolake.llm.frames import temp_column_name
from aerolake.llm.jaccard import drop_near_duplicates
from aerolake.llm.line_dedup import drop_repeated_lines
from aerolake.llm.toxicity import drop_toxic
from aerolake.sources.scratch import Workspace, materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a classifier trained on ``sf_dir`` labels. Empty texts are kept."""
    return drop_toxic(
        docs, queries.train_toxicity_model(spark, sf_dir), queries.SCORE_THRESHOLD
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop repeated lines and any documents left blank as a result, then recompute ``n_chars``."""
    removed_count_col = temp_column_name()
    cleaned_df = drop_repeated_lines(docs, count_as=removed_count_col)
    retained_df = cleaned_df.filter(
        (col(removed_count_col) == 0) | col("text").rlike(r"\S")
    )
    return retained_df.withColumn("n_chars", length("text").cast("long")).drop(
        removed_count_col
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group. Texts without words are kept."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample to the target source, language and topic proportions, treating null as a category."""
    topic_col = temp_column_name()
    probability_col = temp_column_name()
    return queries.sample_training_mix(docs, topic_col, probability_col).drop(
        topic_col, probability_col
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as packed token ids and flag whether the round trip is lossless."""
    return bpe.round_trip(
        docs, bpe.load_vocabulary(queries.tokenizer_path())
    ).selectExpr(
        "doc_id",
        "lang",
        "source",
        "length(packed_ids) div 4 AS n_tokens",
        "packed_ids",
        "decoded = coalesce(text, '') AS lossless",
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("mixing", mix_sources),
    ("bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing intermediate results in shared storage."""
    *cleaning_stages, (_, final_stage) = STAGES
    docs = source_df = queries.read_corpus_table(spark, sf_dir, "documents")
    with Workspace(spark, "corpus") as workspace:
        for _, stage in cleaning_stages:
            previous_df, docs = docs, workspace.store(stage(spark, docs, sf_dir))
            if previous_df is not source_df:
                workspace.release(previous_df)
        return materialize(final_stage(spark, docs, sf_dir), "training-corpus")
