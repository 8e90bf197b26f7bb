"""The operators applied to the tables of a folder: ``documents``, ``labels``, ``benchmark``, ``pages``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fulgur.llm import addressable_ids, collocations, curriculum, decontamination, language, line_dedup, near_duplicates, quality_model, quality_rules, toxicity


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(id_column: Column) -> Column:
    """A third of all ids, never learnt from."""
    return F.coalesce(F.crc32(id_column.cast("string")) % 3 == 1, F.lit(False))


def _with_verdict(scored: DataFrame, least: float) -> DataFrame:
    verdict = (F.col("score") >= least).cast("int")
    others = [c for c in scored.columns if c not in ("doc_id", "score")]
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", verdict.alias("predicted"), *others)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of good quality, learnt from the labels that aren't held out."""
    docs = _table(spark, folder, "documents")
    weights = quality_model.train_quality_model(docs, _table(spark, folder, "labels"), ~held_out(F.col("id")))
    return _with_verdict(quality_model.score_quality(docs, weights), 0.5)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of being toxic, with its offending sentences."""
    docs = _table(spark, folder, "documents")
    weights = toxicity.train_toxicity_model(docs, _table(spark, folder, "labels"), ~held_out(F.col("id")))
    return _with_verdict(toxicity.score_toxicity(docs, weights), 0.7)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text statistics and whether the voting rules keep it."""
    return quality_rules.judge_quality(_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the training mix takes, and when."""
    return curriculum.assign_positions(_table(spark, folder, "documents")).drop("source", "text_key").orderBy(F.get("copies", F.lit(0))["position"], "doc_id")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is benchmark text, and of which items."""
    found = decontamination.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated")
    )


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document and every web page, from one model of both."""
    docs, pages = _table(spark, folder, "documents"), _table(spark, folder, "pages")
    triples = language.learn_triples(docs.select("text", F.col("lang").alias("language")))
    key = F.struct(F.col("doc_id"), F.lit(None).cast("long").alias("page_id"))
    texts = language.document_evidence(docs).withColumnRenamed("id", "doc_id").withColumn("id", key)
    web_key = F.struct(F.lit(None).cast("long").alias("doc_id"), F.col("page_id"))
    web = language.page_evidence(pages).withColumnRenamed("id", "page_id").withColumn("id", web_key)
    columns = ["id", "text", "declared", "host", "suffix"]
    return language.identify_language(texts.select(*columns).unionByName(web.select(*columns)), triples).select("id.*", "language", "confidence", "text_language")


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their four-word shingles."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"), width=4).drop("text_key")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of a document that nearly repeats an earlier line of the corpus."""
    return line_dedup.repeated_lines(_table(spark, folder, "documents")).drop("text_key")


def document_ids(spark: SparkSession, folder: str, tokenizer_file: str | None = None, end_id: int = 2) -> DataFrame:
    """Place, length and checksum of every document in the token files written from all texts.

    The tokenizer is ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names, unless given.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return addressable_ids.read_id_files(addressable_ids.write_id_files(_table(spark, folder, "documents"), tokenizer_file, end_id))


def phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of two or three words that stick together most, for each language."""
    return collocations.collocations(_table(spark, folder, "documents"))
