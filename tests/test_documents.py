"""Replacing collections of a document store, with made-up documents."""

import os

import pytest
from pyspark.sql import functions as F

from salesforge.sources import documents


def texts(spark, path):
    """Collection and document of everything in a store."""
    return sorted((r.collection or "", r.doc) for r in documents.read_store(spark, path).collect())


def docs_of(spark, name, *values):
    return documents.to_documents(spark.createDataFrame([(v,) for v in values], "v string"), name)


def files_below(path):
    return {os.path.join(folder, name): os.stat(os.path.join(folder, name)).st_mtime_ns for folder, _, names in os.walk(path) for name in names}


@pytest.fixture()
def store(spark, scratch_dir):
    """A store that began as a table with two collections, of which one was replaced."""
    old = docs_of(spark, "a", "1", "2").unionByName(docs_of(spark, "b", "3")).unionByName(docs_of(spark, "c", "4").withColumn("collection", F.lit(None).cast("string")))
    old.write.parquet(f"{scratch_dir}/table")
    documents.replace_collections(spark, f"{scratch_dir}/store", {"a": docs_of(spark, "a", "5")}, start=f"{scratch_dir}/table")
    return f"{scratch_dir}/store"


def test_other_collections_stay_untouched(spark, store, scratch_dir):
    assert texts(spark, store) == [("", '{"v":"4"}'), ("a", '{"v":"5"}'), ("b", '{"v":"3"}')]
    before = files_below(scratch_dir)
    documents.replace_collections(spark, store, {"b": docs_of(spark, "b"), "new": docs_of(spark, "new", "6")})
    assert texts(spark, store) == [("", '{"v":"4"}'), ("a", '{"v":"5"}'), ("new", '{"v":"6"}')]
    assert before.items() <= files_below(scratch_dir).items()
    assert len(texts(spark, f"{scratch_dir}/table")) == 4


def test_a_write_that_stops_changes_nothing(spark, store):
    before = texts(spark, store)
    broken = docs_of(spark, "b", "7").withColumn("doc", F.raise_error(F.lit("stopped")).cast("string"))
    with pytest.raises(Exception, match="stopped"):
        documents.replace_collections(spark, store, {"a": docs_of(spark, "a", "8"), "b": broken})
    assert texts(spark, store) == before


def test_two_writers_at_once(spark, store, monkeypatch):
    number, folders = documents._newest_manifest(spark, store)
    documents.replace_collections(spark, store, {"a": docs_of(spark, "a", "first")})
    after = texts(spark, store)
    monkeypatch.setattr(documents, "_newest_manifest", lambda *_: (number, folders))
    with pytest.raises(RuntimeError, match="another writer"):
        documents.replace_collections(spark, store, {"a": docs_of(spark, "a", "second")})
    monkeypatch.undo()
    assert texts(spark, store) == after
