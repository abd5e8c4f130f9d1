"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes (spark, docs, folder) and returns the documents it keeps, with the same
columns; the last adds their tokens. Columns that a stage doesn't use may have any name:
they are renamed while it works. ``run`` writes every stage as a table in the shared
checkpoint folder and reads it back, so a lost executor costs no earlier stage.
"""

from __future__ import annotations

from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantledger.llm import bpe, decontaminate, ngram_join, passages, quality_classifier
from plantledger.llm.jobs import read_table, word_vocabulary
from plantledger.session import materialize


def _sheltered(stage):
    """The stage with all columns that it doesn't know under names that it can't take."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        away = [c if c in ("doc_id", "text", "n_chars") else f"document_column_{i}" for i, c in enumerate(docs.columns)]
        return stage(spark, docs.toDF(*away), folder).toDF(*docs.columns)

    return run_stage


@_sheltered
def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the classifier takes for junk."""
    return quality_classifier.score_quality(docs, "text").where("keep").select(docs.columns)


@_sheltered
def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group linked by 80 % similarity on five-word shingles: that of the smallest id.

    Rows are told apart by a stored key, not by their id. A row without an id stays unless
    its group has one with an id, and of rows that share the smallest id one stays.
    """
    keyed = materialize(docs.withColumn("row_key", F.monotonically_increasing_id()), spark, "keyed-documents")
    groups = ngram_join.similarity_components(keyed, "row_key", "text", width=5, percent=80)
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")
    first = (groups.join(keyed.select("row_key", "doc_id"), "row_key").groupBy("component_id")
             .agg(F.min(order).alias("first")).select(F.col("first.row_key").alias("row_key")))
    return keyed.join(first, "row_key", "left_semi").select(docs.columns)


@_sheltered
def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 20 or more words that an earlier document holds; drop texts that this empties."""
    cleaned = passages.remove_repeats(docs, "doc_id", "text", least_words=20)
    emptied = (F.size("removed") > 0) & (F.trim(F.col("text")) == "")
    cleaned = cleaned.where(~F.coalesce(emptied, F.lit(False)))
    if "n_chars" in docs.columns:
        changed = F.when(F.size("removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
        cleaned = cleaned.withColumn("n_chars", changed.cast(docs.schema["n_chars"].dataType))
    return cleaned.select(docs.columns)


@_sheltered
def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold 80 % or more of a benchmark item's five-word shingles."""
    leaks = decontaminate.contained_items(docs, "doc_id", "text", read_table(spark, folder, "benchmark"), "item_id", "text")
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the token ids of each text and the text they decode to."""
    return bpe.encode_texts(docs, "text", word_vocabulary())


STAGES = [
    ("quality classifier", keep_good_quality),
    ("n-gram Jaccard join", drop_near_copies),
    ("substring dedup", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("BPE encoding and decoding", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the last stage's table."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), spark, name.lower().replace(" ", "-"))
    return docs
