"""The dashboard document store: collections of JSON documents.

One row per document: ``doc_id`` (24 hex digits), ``collection``, ``doc``
(a JSON object) and ``written_at``.  A store is a folder with one Parquet folder
for each replaced collection and numbered manifests.  The newest manifest lists
the folders that count, so replacing collections writes their documents only and
then switches all of them at once.  Readers see the old or the new documents, also
if a write stops half-way, and other collections' files stay as they are.

Documents are produced by the executors; none travels through the driver.
``write_store`` sends a whole store to any Spark sink, such as a document database.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DOC_ID = "doc_id"
COLLECTION = "collection"
DOC = "doc"
WRITTEN_AT = "written_at"

STORE_SCHEMA = T.StructType(
    [
        T.StructField(DOC_ID, T.StringType()),
        T.StructField(COLLECTION, T.StringType()),
        T.StructField(DOC, T.StringType()),
        T.StructField(WRITTEN_AT, T.TimestampType()),
    ]
)


def to_documents(df: DataFrame, collection: str, run_token: str | None = None) -> DataFrame:
    """One JSON document per row, under the row's own column names.

    Numbers stay JSON numbers and NULL fields are written as ``null``.  Ids
    are the first 24 hex digits of a SHA-256 over the run token, collection
    and the row's position, so they are unique and stable within a write.
    """
    token = run_token or uuid.uuid4().hex
    doc = F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"})
    doc_id = F.substring(
        F.sha2(F.concat_ws("|", F.lit(token), F.lit(collection), F.monotonically_increasing_id().cast("string")), 256),
        1,
        24,
    )
    return df.select(
        doc_id.alias(DOC_ID),
        F.lit(collection).alias(COLLECTION),
        doc.alias(DOC),
        F.current_timestamp().alias(WRITTEN_AT),
    )


def replace_collections(spark: SparkSession, path: str, new_docs: dict[str, DataFrame], start: str | None = None) -> None:
    """Replace each named collection of the store at ``path`` by its new documents.

    Names compare exactly; other collections keep every document.  A store that does
    not exist yet starts with the documents of ``start``, a store or a Parquet table,
    which are listed where they are and not copied.  If another writer finishes
    first, this one raises an error and changes nothing.
    """
    number, folders = _newest_manifest(spark, path)
    if not number and start is not None:
        folders = _newest_manifest(spark, start)[1] or [{"folder": start, "without": []}]
    listed = [f | {"without": sorted({*f["without"], *new_docs})} for f in folders if f.get("collection") not in new_docs]
    for name, docs in new_docs.items():
        folder = f"{path}/collections/{uuid.uuid4().hex}"
        docs.select(DOC_ID, COLLECTION, DOC, WRITTEN_AT).write.parquet(folder)
        listed.append({"folder": folder, "collection": name, "without": []})
    _write_manifest(spark, path, number + 1, listed)


def _manifests(spark: SparkSession, path: str):
    """The manifests' folder and its file system."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/manifests")
    return folder, folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _newest_manifest(spark: SparkSession, path: str) -> tuple[int, list[dict]]:
    """Number and folders of the newest manifest; 0 and none if there is none."""
    folder, files = _manifests(spark, path)
    names = [s.getPath().getName() for s in files.listStatus(folder)] if files.exists(folder) else []
    numbers = [int(name.removesuffix(".json")) for name in names if name.endswith(".json")]
    if not numbers:
        return 0, []
    text = spark.read.text(f"{path}/manifests/{max(numbers):08d}.json", wholetext=True).first()[0]
    return max(numbers), json.loads(text)


def _write_manifest(spark: SparkSession, path: str, number: int, folders: list[dict]) -> None:
    """Write a manifest under another name, then give it its own in one step."""
    folder, files = _manifests(spark, path)
    new_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    draft, final = new_path(folder, f"{uuid.uuid4().hex}.draft"), new_path(folder, f"{number:08d}.json")
    out = files.create(draft)
    out.write(json.dumps(folders).encode())
    out.close()
    if files.exists(final) or not files.rename(draft, final):
        raise RuntimeError(f"the store at {path} was changed by another writer")


def collection_counts(store: DataFrame) -> DataFrame:
    """(collection, documents) for every collection that holds documents."""
    return store.groupBy(COLLECTION).agg(F.count(F.lit(1)).alias("documents"))


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """All documents of a store, or of a plain Parquet table of documents."""
    number, folders = _newest_manifest(spark, path)
    if not number:
        return spark.read.parquet(path)
    out = spark.createDataFrame([], STORE_SCHEMA)
    for f in folders:
        docs = spark.read.parquet(f["folder"]).select(DOC_ID, COLLECTION, DOC, WRITTEN_AT)
        # A document without a collection is in none of those replaced.
        out = out.unionByName(docs.filter(F.coalesce(~F.col(COLLECTION).isin(f["without"]), F.lit(True))) if f["without"] else docs)
    return out


def write_store(store: DataFrame, path: str, fmt: str = "parquet", options: dict | None = None) -> None:
    """Write a whole store to any Spark sink, named by ``fmt`` and ``options``."""
    store.write.format(fmt).options(**(options or {})).mode("overwrite").save(path)


def collection_fields(store: DataFrame, collection: str, fields: dict[str, T.DataType]) -> DataFrame:
    """Fields of one collection's documents, read as the given types.

    Documents that stored numbers as strings are cast; text that does not
    parse becomes NULL.
    """
    docs = store.filter(F.col(COLLECTION) == collection)
    return docs.select(
        *[
            F.get_json_object(F.col(DOC), f"$.{name}").try_cast(dtype).alias(name)
            if not isinstance(dtype, T.StringType)
            else F.get_json_object(F.col(DOC), f"$.{name}").alias(name)
            for name, dtype in fields.items()
        ]
    )
