"""Jobs over the tables of an input folder: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantledger.llm import alignment, bpe, decontaminate, line_labels, naming, ngram_join, passages, phrases
from plantledger.llm import ppm, quality_classifier, sharding, toxicity, warc
from plantledger.llm.sampling import draw_labelled
from plantledger.session import materialize, work_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of near-equal bytes; equal texts lie next to each other in the order."""
    text = F.coalesce("text", F.lit(""))
    sized = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    spread = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 31))
    keyed = materialize(sized.withColumn("sort_key", F.col("text_crc32") * F.lit(1 << 31) + spread), spark, "shard-keys")
    return sharding.histogram_sort(keyed, "sort_key", "size", shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written to web archives and read back; equal payloads are stored once."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    path = work_path(spark, "archives")
    warc.write_archives(warc.mark_revisits(pages, "page_id", "html", least_bytes=100), path, "page_id", "url", "html")
    id_type = pages.schema["page_id"].dataType
    records = materialize(
        warc.read_archives(spark, path).where("problem is null").select(
            F.col("record_id").cast(id_type).alias("page_id"),
            F.octet_length("payload").cast("long").alias("payload_bytes"), "payload_digest", "record_type",
            F.col("refers_to").cast(id_type).alias("refers_to")), spark, "archive-records")
    responses = records.where("record_type = 'response'")
    sizes = responses.select(F.col("page_id").alias("refers_to"), F.col("payload_bytes").alias("stored_bytes"),
                             F.col("payload_digest").alias("stored_digest"))
    revisits = records.where("record_type = 'revisit'").join(sizes.dropDuplicates(["refers_to"]), "refers_to", "left")
    return responses.unionByName(revisits.select(
        "page_id", F.col("stored_bytes").alias("payload_bytes"),
        F.coalesce("stored_digest", "payload_digest").alias("payload_digest"), "record_type", "refers_to"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The component of each document under links of 90 % similarity on three-word shingles."""
    return ngram_join.similarity_components(read_table(spark, folder, "documents"), "doc_id", "text", width=3, percent=90)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of 20 or more words that an earlier document holds."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return passages.remove_repeats(docs, "doc_id", "text", least_words=20)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold 80 % or more of a benchmark item's five-word shingles, with the item."""
    return decontaminate.contained_items(read_table(spark, folder, "documents"), "doc_id", "text",
                                         read_table(spark, folder, "benchmark"), "item_id", "text")


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts of each document and the document that stays for it."""
    return naming.exact_duplicates(read_table(spark, folder, "documents"), "doc_id", "text")


def classified_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and verdict of each document by the classifier learned from heuristics."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return quality_classifier.score_quality(docs, "text").drop("text")


def line_judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measurements of each document and the verdict of the line labels."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").select("doc_id", "quality")
    sample = draw_labelled(docs, labels, "doc_id", "text", "quality", most=4_000)
    weights, change = line_labels.learn_lines(sample, "text", "quality")
    return line_labels.judge_lines(docs, "doc_id", "text", weights, change)


def fold_of(doc_id: str) -> Column:
    """One of five folds that depend on the id alone."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(5))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document; the labels of fold 0 are held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").select("doc_id", "toxic").where(fold_of("doc_id") != 0)
    sample = draw_labelled(docs, labels, "doc_id", "text", "toxic", most=1_500, each_label=True)
    scored = toxicity.score_toxicity(docs, "doc_id", "text", sample, "toxic")
    return scored.select("doc_id", (fold_of("doc_id") == 0).alias("held_out"), "score", "predicted")


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of each document under a byte-context model; fold 1 is held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", (fold_of("doc_id") != 1).alias("training"))
    scored = ppm.score_texts(docs, "doc_id", "text", "training")
    return scored.select("doc_id", (fold_of("doc_id") == 1).alias("held_out"), "n_tokens", "n_known",
                         F.col("train_tokens").cast("long"), "base_score", "score")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return bpe.encoding_digests(read_table(spark, folder, "documents"), "doc_id", "text", word_vocabulary())


def mined_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 best phrases of each language with their counts."""
    return phrases.mine_phrases(read_table(spark, folder, "documents"), "text", "lang")


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary stand for each other in each document."""
    return alignment.align_tokenizers(read_table(spark, folder, "documents"), "doc_id", "text",
                                      vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model"))[0]


def vocabulary(name: str) -> str:
    """A vocabulary file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def word_vocabulary() -> str:
    """The word-level vocabulary file."""
    return vocabulary("word_bpe_49k.json")
