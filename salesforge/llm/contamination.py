"""Benchmark items inside documents, by size-partitioned MinHash and exact containment."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from salesforge.llm.hash_table import hash_table, may_hold
from salesforge.llm.shingles import row_slices, shingle_hashes, shingle_sets, text_bytes
from salesforge.llm.tables import stored

#: Slots of a signature for each shingle that a text of its size class can have.
SLOTS_PER_SHINGLE = 8
#: Items of up to so many shingles are looked up by the rarest of them: one or two slots
#: of a signature can all be taken by smaller hashes.
SHORT_ITEM = 8
#: Size classes are powers of two, up to texts of two to this power shingles.
LARGEST_CLASS = 32


def contaminated_documents(
    docs: DataFrame, items: DataFrame, percent: int = 80, width: int = 5,
    id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """One row per document and item of which it holds ``percent`` percent of the shingles.

    Returns ``doc_id``, ``item_id``, ``item_shingles``, ``shared_shingles`` and
    ``containment`` (0 to 1).

    A short item is hard to find by the similarity of whole texts, so documents
    are partitioned by size, and each size class has signatures with as many
    slots as suit it: the hash range is cut into slots, and a signature is the
    smallest shingle hash in each.  An item's signature is made for every class.
    Documents that agree with an item in enough slots are then compared exactly.  Items
    of up to ``SHORT_ITEM`` shingles are compared with all documents that hold one of
    their rarest, of which a match cannot lack all.
    Each document is read once; what is kept of it are the shingles that may be
    in an item.

    Items and documents without words match nothing; an item of fewer than
    ``width`` words matches documents that consist of just these words.  Rows
    without an id are left out, and rows that repeat one are taken together.
    """
    wanted = items.select(F.col(item_id_col).cast("long").alias("item_id"), F.col(item_text_col).cast("string").alias("text"))
    sets = wanted.filter("item_id is not null").mapInArrow(_item_shingles(width), "item_id long, shingle long").distinct()
    shingles = stored(sets, "item_shingles")
    table = hash_table(shingles.select("shingle"))

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    scanned = texts.filter("doc_id is not null").mapInArrow(
        _document_scanner(table, width), "doc_id long, size_class int, signature array<long>, held array<long>"
    )
    found = stored(scanned, "item_traces")

    sizes = shingles.groupBy("item_id").agg(F.count("*").alias("item_shingles"))
    short = shingles.join(sizes.filter(F.col("item_shingles") <= SHORT_ITEM), "item_id")
    held = found.select("doc_id", F.explode("held").alias("shingle")).distinct()
    by_rarest = held.join(_rarest(short, held, percent), "shingle").select("doc_id", "item_id")
    pairs = _candidates(found, shingles.join(short, "item_id", "left_anti"), percent).unionByName(by_rarest).distinct()
    both = pairs.join(shingles, "item_id").join(held, ["doc_id", "shingle"])
    shared = both.groupBy("doc_id", "item_id").agg(F.count("*").alias("shared_shingles"))
    return (
        shared.join(sizes, "item_id")
        .filter(F.col("shared_shingles") * 100 >= F.col("item_shingles") * percent)
        .select("doc_id", "item_id", "item_shingles", "shared_shingles", (F.col("shared_shingles") / F.col("item_shingles")).alias("containment"))
    )


def _rarest(short: DataFrame, held: DataFrame, percent: int) -> DataFrame:
    """As many of each short item's shingles, those in the fewest documents, as a match cannot lack all of."""
    uses = held.join(short.select("shingle").distinct(), "shingle").groupBy("shingle").agg(F.count("*").alias("uses"))
    order = Window.partitionBy("item_id").orderBy(F.coalesce("uses", F.lit(0)), "shingle")
    enough = F.col("item_shingles") - F.ceil(F.col("item_shingles") * percent / 100) + 1
    return short.join(uses, "shingle", "left").withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= enough).select("item_id", "shingle")


def _candidates(found: DataFrame, shingles: DataFrame, percent: int) -> DataFrame:
    """Documents and items whose signatures agree in enough slots."""
    classes = shingles.crossJoin(F.broadcast(found.select("size_class").distinct()))
    slot = F.expr("shiftrightunsigned(shingle, 64 - size_class)")
    order = F.col("shingle").bitwiseXOR(F.lit(-(1 << 63)))  # as unsigned
    item_slots = classes.groupBy("item_id", "size_class", slot.alias("slot")).agg(F.min_by("shingle", order).alias("shingle"))
    slots = item_slots.groupBy("item_id", "size_class").agg(F.count("*").alias("slots"))
    seen = found.select("doc_id", "size_class", F.explode("signature").alias("shingle"))
    agreeing = seen.join(item_slots, ["size_class", "shingle"]).groupBy("doc_id", "size_class", "item_id").agg(F.count("*").alias("agreeing"))
    # A slot of a true match differs only if a smaller hash falls into it, once in 16 times.
    needed = F.greatest(F.lit(1), F.floor(F.col("slots") * (percent / 200)) - 1)
    return agreeing.join(slots, ["item_id", "size_class"]).filter(F.col("agreeing") >= needed).select("doc_id", "item_id").distinct()


def _item_shingles(width: int):
    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, shingles in zip(batch["item_id"].to_pylist(), shingle_sets(batch["text"], width)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(shingles), item, np.int64)), pa.array(shingles.view(np.int64))], ["item_id", "shingle"]
                )

    return explode


def _document_scanner(table: np.ndarray, width: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            data, bounds = text_bytes(batch["text"])
            for a, b in row_slices(bounds):
                hashes, ends = shingle_hashes(data[bounds[a] : bounds[b]], bounds[a : b + 1] - bounds[a], width)
                hits = np.concatenate([[0], np.cumsum(may_hold(table, hashes))])
                rows = []
                for i in np.flatnonzero(hits[ends[1:]] > hits[ends[:-1]]):
                    distinct = np.unique(hashes[ends[i] : ends[i + 1]])
                    size_class = min(int(len(distinct) - 1).bit_length() + SLOTS_PER_SHINGLE.bit_length() - 1, LARGEST_CLASS)
                    slot = distinct >> np.uint64(64 - size_class)
                    least = np.concatenate([[True], slot[1:] != slot[:-1]])
                    held = may_hold(table, distinct)
                    rows.append((ids[a + i], size_class, distinct[least & held].view(np.int64), distinct[held].view(np.int64)))
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(column, kind) for column, kind in zip(zip(*rows), (pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64())))],
                        ["doc_id", "size_class", "signature", "held"],
                    )

    return scan
