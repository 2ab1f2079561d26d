"""Stages of the corpus pipeline on small made-up documents."""

from pyspark.sql import functions as F

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string"
ENGLISH = ["The cat sat on the mat and looked at the birds.", "There is nothing in the house that we would need.", "They went to the shore with their friends."]
GERMAN = ["Die Katze sitzt auf der Matte und schaut den Vögeln zu.", "Im Haus ist nichts, was wir noch brauchen würden.", "Sie gingen mit ihren Freunden an das Ufer."]


def kept_texts(spark, rows):
    docs = spark.createDataFrame([(i, text, lang, "s") for i, (text, lang) in enumerate(rows)], DOCS)
    found = corpus_pipeline.identify_language(spark, docs, "")
    assert found.columns == docs.columns
    return {r.text for r in found.collect()}


def test_texts_stay_if_no_document_names_a_language(spark):
    assert kept_texts(spark, [(text, None) for text in [*ENGLISH, *GERMAN, "12 !?", "", None]]) == {*ENGLISH, *GERMAN}


def test_texts_of_no_known_language_go(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang", "source")
    noise = ["qzx vkj wqp zzxv kqj " * 10, "if (x) { return y[i]++; }" * 10, "12 !?", None]
    odd = spark.createDataFrame([(-1 - i, text, None, "s") for i, text in enumerate(noise)], DOCS)
    kept = {r.doc_id for r in corpus_pipeline.identify_language(spark, docs.unionByName(odd), "").select("doc_id").collect()}
    assert kept == {r.doc_id for r in docs.filter(F.col("text").rlike(r"\p{L}")).select("doc_id").collect()}


def test_rows_with_missing_or_repeated_ids_are_judged_one_by_one(spark, data_dir):
    item = spark.read.parquet(f"{data_dir}/benchmark.parquet").first().text
    rows = [(None, ENGLISH[0]), (None, ENGLISH[0]), (1, ENGLISH[1]), (1, ENGLISH[1]), (1, ENGLISH[2]), (None, f"so {item} it"), (2, f"and {item} too"), (2, GERMAN[0])]
    docs = spark.createDataFrame([(i, text, "en", "s") for i, text in rows], DOCS).withColumn("_row", F.lit(1))
    texts = lambda found: sorted(r.text for r in found.collect())
    assert texts(corpus_pipeline.drop_near_duplicates(spark, docs.limit(5), data_dir)) == sorted(ENGLISH)
    assert texts(corpus_pipeline.drop_contaminated(spark, docs, data_dir)) == sorted([*[ENGLISH[0]] * 2, *[ENGLISH[1]] * 2, ENGLISH[2], GERMAN[0]])


def test_clean_documents_pass_the_quality_stage_and_junk_goes(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    odd = spark.createDataFrame([(-1, None, None, None), (-2, "", "en", None)], DOCS)
    kept = corpus_pipeline.filter_quality(spark, docs.select("doc_id", "text", "lang", "source").unionByName(odd), data_dir)
    judged = labels.join(kept.select("doc_id", F.lit(True).alias("kept")), "doc_id", "left").toPandas()
    wanted = (judged.quality == 1) & (judged.toxic == 0)
    assert judged.kept[wanted].notna().mean() > 0.95 and judged.kept[~wanted].notna().mean() < 0.2


def test_tokens_of_missing_and_plain_texts(spark):
    docs = spark.createDataFrame([(1, None, None, None), (2, "", "en", "s"), (3, "A cat", "en", "s")], DOCS)
    rows = corpus_pipeline.encode_tokens(spark, docs, "").orderBy("doc_id").collect()
    assert [(r.n_tokens, r.decoded) for r in rows] == [(0, ""), (0, ""), (2, "a</w> cat</w>")]
