"""From raw documents to token ids: a training corpus in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and returns a table.  ``run`` writes each
result to the shared folder and hands it to the next stage.  All stages but the
last keep the columns of ``docs`` and only leave out rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from salesforge.llm import language, quality, word_bpe
from salesforge.llm.contamination import contaminated_documents
from salesforge.llm.near_duplicates import near_duplicate_groups
from salesforge.llm.tables import read_table, size_batches, stored, with_row_key

#: Score from which a text counts as written in the language found for it: one document in
#: a thousand is below it, and so are random letters, program code and unknown scripts.
LEAST_LANGUAGE_SCORE = 0.6


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of no known language.

    These are null texts, texts without letters, and texts that resemble none of the
    languages that ``docs`` names.  A weak resemblance is enough if it is to the
    document's own language.  If no document names one, all texts with letters stay.
    """
    size_batches(spark)
    model = language.fit_language_model(docs)
    if not model.families:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = docs.withColumn("_found", language.predict_language(model, "text"))
    known = (F.col("_found.score") >= LEAST_LANGUAGE_SCORE) | F.col("_found.lang").eqNullSafe(F.col("lang"))
    return found.filter((F.col("_found.lang") != language.UNKNOWN) & known).select(*docs.columns)


def _free_name(docs: DataFrame) -> str:
    """A name for a row key that no column of ``docs`` has."""
    return "_" * max(map(len, docs.columns)) + "_row"


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely junk or toxic than not.

    Null and empty texts are judged by their style, which is that of no text, and by
    their site and section.  Documents without a site or section share one.
    """
    model = quality.fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    shares = quality.site_posteriors(docs, model, "source", "lang")
    scored = quality.with_quality(docs, model, shares, "source", "lang", out_col="_quality_score")
    return scored.filter("_quality_score >= 0.5").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 percent of its shingles.

    Rows are told apart by a key of their own, as ids can be missing or repeated.
    """
    size_batches(spark)
    key = _free_name(docs)
    keyed = with_row_key(docs, key)
    groups = near_duplicate_groups(keyed, percent=80, id_col=key)
    dropped = stored(groups.filter("not kept").select(F.col("doc_id").alias(key)), "near_duplicates")
    return keyed.join(dropped, key, "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, with or without an id."""
    items = read_table(spark, sf_dir, "benchmark")
    key = _free_name(docs)
    keyed = with_row_key(docs, key)
    found = contaminated_documents(keyed, items, id_col=key)
    dropped = stored(found.select(F.col("doc_id").alias(key)).distinct(), "contaminated")
    return keyed.join(dropped, key, "left_anti").select(*docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and the text that they decode to.

    A null or blank text has no ids and decodes to an empty text.
    """
    size_batches(spark)
    vocabulary = word_bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    table = word_bpe.distinct_words(docs, vocabulary)
    encoded = docs.select("doc_id", "lang", "source", word_bpe.encode_text(vocabulary, "text", table).alias("ids"))
    return encoded.withColumn("n_tokens", F.size("ids")).withColumn("decoded", word_bpe.decode_ids(vocabulary, "ids"))


STAGES = [
    ("language", identify_language),
    ("quality", filter_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark contamination", drop_contaminated),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
