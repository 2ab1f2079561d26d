"""The corpus operators over a folder of source tables, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from salesforge.llm import centroid_clusters, compression_rules, contamination, language, main_text, near_duplicates, quality, url_rules, warc, word_bpe
from salesforge.llm.tables import read_table

#: Hosts and paths that a crawl blocks or allows.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is wanted; sources are its sites, languages their sections."""
    docs = read_table(spark, data_dir, "documents")
    model = quality.fit_quality_model(docs, read_table(spark, data_dir, "labels"))
    shares = quality.site_posteriors(docs, model, "source", "lang")
    scored = quality.with_quality(docs, model, shares, "source", "lang")
    return scored.select("doc_id", "source", "lang", "quality_score", (F.col("quality_score") >= 0.5).alias("kept"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document, at 85 percent shared five-word shingles."""
    return near_duplicates.near_duplicate_groups(read_table(spark, data_dir, "documents"), percent=85)


def word_tokens(spark: SparkSession, data_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    vocabulary = word_bpe.read_vocabulary(vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    docs = read_table(spark, data_dir, "documents")
    table = word_bpe.distinct_words(docs, vocabulary)
    encoded = docs.select("doc_id", word_bpe.encode_text(vocabulary, "text", table).alias("ids"))
    decoded = encoded.withColumn("decoded", word_bpe.decode_ids(vocabulary, "ids"))
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(word_bpe.id_bytes(vocabulary, "ids"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of those that name theirs."""
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    model = language.fit_language_model(docs.filter("not held_out"))
    found = docs.select("doc_id", "held_out", language.predict_language(model, "text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold at least 80 percent of a benchmark item's five-word shingles."""
    return contamination.contaminated_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, matching rule and verdict of every page's URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.match_url_rules(read_table(spark, data_dir, "pages"), rules)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as read back from the archives that it was written to."""
    records = warc.read_archives(warc.write_archives(read_table(spark, data_dir, "pages"), date="2024-01-01T00:00:00Z"))
    return records.select(F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    texts = main_text.extract_main_text(pages)
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every 64-component vector around 16 centroids after three rounds."""
    return centroid_clusters.cluster_vectors(read_table(spark, data_dir, "embeddings"))


def document_text_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition and compression measures of every document, and whether it passes the rules."""
    judged = compression_rules.with_text_rules(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return judged.select("doc_id", *compression_rules.MEASURES, "base_failed", "kept", "ratio")
