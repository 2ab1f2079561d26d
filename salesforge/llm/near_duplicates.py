"""Groups of near-duplicate texts, found with SuperMinHash and confirmed on full sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from salesforge.llm.components import connected_components
from salesforge.llm.hash_table import hash_table, may_hold
from salesforge.llm.shingles import mix, shingle_sets
from salesforge.llm.superminhash import band_keys, signatures
from salesforge.llm.tables import stored

#: A pair of similarity 0.8 shares no band once in 5,000 cases, one of 0.85 once in 500,000.
BANDS = 28
ROWS_PER_BAND = 6
#: Texts and shingles of one side of a block of comparisons.
BLOCK_TEXTS = 500
BLOCK_SHINGLES = 1_000_000


def near_duplicate_groups(
    docs: DataFrame, percent: int = 80, width: int = 5, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Two texts are linked if their sets of ``width``-word shingles share at least
    ``percent`` percent of their union.  ``component_id`` is the smallest id that
    links reach; ``kept`` marks the row that has it.

    1. Texts with equal sets count as one from here on.
    2. Texts whose signatures agree on a whole band are candidates.  Each is tied
       to the smallest id of its bucket only, so a bucket of any size brings as
       many ties as members.  Tied texts form a neighbourhood, outside of which
       a text has no partner.
    3. Neighbourhoods are cut into sides of bounded size.  One side is compared with
       all others exactly, which joins up most of a large group in a number of
       comparisons that grows with its size.
    4. What is still apart from a neighbourhood's largest group is compared with all
       of it.  Each comparison returns only as many links as hold its groups together.
    5. Confirmed links are joined into components.

    Null and blank texts have no shingles and are linked with nothing.  Rows that
    repeat an id are judged by their own texts.  A row without an id takes part
    in no group: its ``component_id`` is null and it is kept.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    sketched = texts.mapInArrow(_sketcher(width), "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>")
    sketches = stored(sketched, "sketches")
    same_set = ["n_shingles", "set_a", "set_b"]
    sets = sketches.filter("n_shingles > 0 and doc_id is not null").groupBy(*same_set).agg(F.min("doc_id").alias("first_id"))

    firsts = sketches.join(sets.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    hoods = stored(connected_components(_ties(firsts)), "neighbourhoods")
    components = _confirmed_groups(texts, hoods, sketches, percent, width).withColumnRenamed("node", "first_id")

    grouped = sets.join(components, "first_id", "left").select(*same_set, F.coalesce("component", "first_id").alias("component_id"))
    found = sketches.drop("bands").join(grouped, same_set, "left")
    alone = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return found.select("doc_id", "n_shingles", alone.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))
    )


def _sketcher(width: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                sets = list(shingle_sets(part["text"], width))
                keys = band_keys(signatures(sets, BANDS * ROWS_PER_BAND), BANDS)
                # A sum and a sum of mixed values identify a set.
                sums = np.array([[s.sum(), mix(s).sum()] for s in sets], np.uint64).reshape(-1, 2).view(np.int64)
                bounds = np.arange(0, keys.size + 1, BANDS, dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array([len(s) for s in sets], pa.int64()), pa.array(sums[:, 0]), pa.array(sums[:, 1]),
                     pa.ListArray.from_arrays(pa.array(bounds), pa.array(keys.ravel()))],
                    ["doc_id", "n_shingles", "set_a", "set_b", "bands"],
                )

    return sketch


def _ties(sketches: DataFrame) -> DataFrame:
    """An edge from each text to the smallest id in each of its buckets."""
    keys = sketches.select("doc_id", F.posexplode("bands").alias("band", "key")).select("doc_id", F.xxhash64("band", "key").alias("key"))
    buckets = keys.groupBy("key").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("last")).filter("b < last")
    return keys.join(buckets, "key").select(F.col("doc_id").alias("a"), "b")


def _confirmed_groups(texts: DataFrame, hoods: DataFrame, sketches: DataFrame, percent: int, width: int) -> DataFrame:
    """Components (``node``, ``component``) of the links within each neighbourhood."""
    members = hoods.select(F.col("node").alias("doc_id"), F.col("component").alias("hood"))
    sized = stored(members.join(sketches.groupBy("doc_id").agg(F.max("n_shingles").alias("n")), "doc_id"), "members")
    hood_sizes = sized.groupBy("hood").agg(_sides(F.count("*"), F.sum("n")).alias("sides"))
    sided = sized.join(hood_sizes, "hood").select(
        "doc_id", "hood", F.pmod(F.xxhash64("doc_id"), "sides").cast("int").alias("side"), "sides", F.lit(1).alias("first_sides")
    )
    links = stored(_links(texts, sided, percent, width), "links")
    groups = connected_components(links)

    # Comparing two sides also compares each with itself, so up to two sides are done.
    large = sized.join(hood_sizes.filter("sides > 2"), "hood").join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    grouped = large.select("doc_id", "hood", "n", F.coalesce("component", "doc_id").alias("component"))
    largest = grouped.groupBy("hood", "component").agg(F.count("*").alias("size")).groupBy("hood").agg(F.max_by("component", "size").alias("largest"))
    apart = F.col("component") != F.col("largest")
    split = stored(grouped.join(largest, "hood").select("doc_id", "hood", "n", apart.alias("apart")), "split_neighbourhoods")
    sides_of = lambda part: _sides(F.count_if(part), F.sum(F.when(part, F.col("n")).otherwise(0)))
    open_hoods = split.groupBy("hood").agg(
        sides_of(F.col("apart")).alias("first_sides"), sides_of(~F.col("apart")).alias("other_sides")
    ).filter("first_sides > 0")
    if open_hoods.isEmpty():
        return groups
    key = F.xxhash64("doc_id")
    side = F.when(F.col("apart"), F.pmod(key, "first_sides")).otherwise(F.col("first_sides") + F.pmod(key, "other_sides"))
    resided = split.join(open_hoods, "hood").select(
        "doc_id", "hood", side.cast("int").alias("side"), (F.col("first_sides") + F.col("other_sides")).alias("sides"), "first_sides"
    )
    return connected_components(links.unionByName(_links(texts, resided, percent, width)))


def _sides(texts: Column, shingles: Column) -> Column:
    """Sides of bounded size that so many texts and shingles make."""
    return F.ceil(F.greatest(texts / BLOCK_TEXTS, shingles / BLOCK_SHINGLES)).cast("int")


def _links(texts: DataFrame, sided: DataFrame, percent: int, width: int) -> DataFrame:
    """Links (``a``, ``b``) that the ``first_sides`` of each neighbourhood have with each other and with all other sides."""
    # Most texts have no neighbours; they go before anything is shuffled.
    wanted = hash_table(sided.select(F.xxhash64("doc_id")))
    sets = texts.withColumn("key", F.xxhash64("doc_id")).mapInArrow(_set_packer(wanted, width), "doc_id long, shingles binary")
    held = sets.join(sided, "doc_id")
    met = F.when(F.col("side") < F.col("first_sides"), F.col("sides")).otherwise(F.col("first_sides"))
    # Two sides meet in a block of their own.
    blocks = held.withColumn("other", F.explode(F.sequence(F.lit(0), met - 1))).select(
        "hood", F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high"), "doc_id", "shingles"
    )
    return blocks.groupBy("hood", "low", "high").applyInArrow(_comparer(percent), "a long, b long")


def _set_packer(wanted: np.ndarray, width: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(may_hold(wanted, batch["key"].to_numpy().view(np.uint64))))
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                sets = [s.tobytes() for s in shingle_sets(part["text"], width)]
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(sets, pa.binary())], ["doc_id", "shingles"])

    return pack


def _comparer(percent: int):
    def compare(block: pa.Table) -> pa.Table:
        ids = block["doc_id"].to_numpy()
        sets = [np.frombuffer(s, np.uint64) for s in block["shingles"].to_pylist()]
        forest = [(ids[a], ids[b]) for a, b in spanning_forest(linked_pairs(sets, percent))]
        return pa.table({"a": pa.array([a for a, _ in forest], pa.int64()), "b": pa.array([b for _, b in forest], pa.int64())})

    return compare


def linked_pairs(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which pairs of sets share ``percent`` percent of their union, as a matrix."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = uses[column] > 1
    owner, column = owner[shared], (np.cumsum(uses > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, [first, first + 4096])
        holds = np.zeros((len(sets), min(4096, int(column[b - 1]) - first + 1)), np.float32)
        holds[owner[a:b], column[a:b] - first] = 1
        common += holds @ holds.T
    common = common.astype(np.int64)
    return (100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)) & (common > 0)


def spanning_forest(linked: np.ndarray) -> list[tuple[int, int]]:
    """As few of the links in a symmetric matrix as keep its components together."""
    forest, unseen = [], np.ones(len(linked), bool)
    for root in range(len(linked)):
        if not unseen[root]:
            continue
        unseen[root], open_nodes = False, [root]
        while open_nodes:
            node = open_nodes.pop()
            found = np.flatnonzero(linked[node] & unseen)
            unseen[found] = False
            open_nodes += found.tolist()
            forest += [(node, other) for other in found.tolist()]
    return forest
