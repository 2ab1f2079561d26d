"""Hard negatives: rows of another label that score nearly as high as an anchor's positives.

A positive's score p asks for negatives with scores between a share of p and p.
These windows overlap, so they are not searched one by one.  The upper limits of
an anchor's windows cut all scores into disjoint slots.  Each task keeps the best
rows of each slot, and so does each merge of tasks; the answer of a window then is
the best of its own slot and those below it, read off one list in falling order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from salesforge.llm.tables import stored
from salesforge.llm.vectors import products, usable, whole_components

#: Rows and anchors of one block of scores.
BLOCK_ROWS = 4096
BLOCK_ANCHORS = 1024
#: Anchors whose scores are held at a time.
SLICE_ANCHORS = 128

LOWEST = np.iinfo(np.int64).min

_BLOCK = "rows array<long>, ids array<long>, labels array<long>, vectors binary"
_ANCHORS = "anchor_rows array<long>, anchor_ids array<long>, anchor_labels array<long>, anchor_vectors binary, anchor_limits array<long>"
_FOUND = "anchor long, anchor_id long, slot int, row long, row_id long, score long"


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80, scale: int = 256,
    id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
) -> DataFrame:
    """Negatives of each anchor and positive: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``.

    A row's score is the inner product of its vector with the anchor's, both as
    whole numbers ``floor(scale * x)``.  An anchor's positives are the ``positives``
    best other rows of its label; each gets the ``negatives`` best rows of other
    labels that score at most as high as it does and at least ``percent`` percent
    of that.  Equal scores are ranked by id.  A positive without such rows, or with
    a negative score, has none.

    Rows without id, label or vector, or with null or non-finite components, take
    no part.  Of vectors that differ in length, the components that both have
    count.  Rows that repeat an id are rows of their own.  All rows are searched for
    every anchor, in blocks of bounded size.
    """
    named = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).alias("vector"), is_anchor.alias("anchor")
    )
    usable_rows = named.filter(F.col("id").isNotNull() & F.col("label").isNotNull() & usable(F.col("vector")))
    rows = stored(usable_rows.withColumn("row", F.monotonically_increasing_id()), "vectors")
    blocks = rows.select("row", "id", "label", "vector").mapInArrow(_packer(BLOCK_ROWS, scale), _BLOCK)
    anchors = rows.filter("anchor").drop("anchor")

    unlimited = anchors.withColumn("limits", F.array().cast("array<long>"))
    best = stored(_best(_scored(unlimited, blocks, scale, _best_of_label(positives)), positives), "positives")
    limits = best.groupBy(F.col("anchor").alias("row")).agg(F.sort_array(F.collect_list("score"), asc=False).alias("limits"))
    slots = _best(_scored(anchors.join(limits, "row"), blocks, scale, _best_of_slots(negatives, percent)), negatives)

    # At most positives * negatives rows for an anchor.
    merged = slots.groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct("score", (-F.col("row_id")).alias("minus_id"))), asc=False).alias("ranked"))
    p, wide = F.col("score"), "decimal(38,0)"
    fits = lambda n: (n["score"] <= p) & (100 * n["score"].cast(wide) >= percent * p.cast(wide))
    answers = best.join(merged, "anchor").withColumn("chosen", F.slice(F.filter("ranked", fits), 1, negatives))
    return answers.select("anchor_id", "row_id", p, F.posexplode("chosen").alias("place", "chosen")).select(
        "anchor_id", F.col("row_id").alias("positive_id"), (F.col("place") + 1).alias("rank"), (-F.col("chosen.minus_id")).alias("negative_id"),
        p.alias("positive_score"), F.col("chosen.score").alias("negative_score"),
    )


def _best(found: DataFrame, most: int) -> DataFrame:
    """The best rows of each anchor and slot; Spark also keeps only those before it sends them."""
    order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "row_id", "row")
    return found.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= most).drop("place")


def _packer(most: int, scale: int, prefix: str = "") -> Callable:
    """Pack rows into blocks, ordered by id; limits, if any, are filled up with the lowest number."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), most):
                part = batch.slice(start, most).sort_by([("id", "ascending"), ("row", "ascending")])
                whole = whole_components(part["vector"], scale).astype(np.int32)
                columns = {f"{prefix}{name}s": pa.array([part[name].to_numpy()]) for name in ("row", "id", "label")}
                columns[f"{prefix}vectors"] = pa.array([whole.tobytes()], pa.binary())
                if "limits" in part.schema.names:
                    filled = np.full((len(part), part["limits"].value_lengths().to_numpy().max()), LOWEST)
                    for row, values in zip(filled, part["limits"].to_pylist()):
                        row[: len(values)] = values
                    columns[f"{prefix}limits"] = pa.array([filled.ravel()], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_pydict(columns)

    return pack


def _scored(anchors: DataFrame, blocks: DataFrame, scale: int, choose: Callable) -> DataFrame:
    """What ``choose`` finds among the scores of every block of anchors with every block of rows."""
    parts = max(1, -(-anchors.count() // BLOCK_ANCHORS))
    packed = stored(anchors.repartition(parts).mapInArrow(_packer(BLOCK_ANCHORS, scale, "anchor_"), _ANCHORS), "anchors")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pair in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
            rows, own = _unpacked(pair, ""), _unpacked(pair, "anchor_")
            limits = pair["anchor_limits"].flatten().to_numpy().reshape(len(own[0]), -1)
            for start in range(0, len(own[0]), SLICE_ANCHORS):
                part = slice(start, start + SLICE_ANCHORS)
                anchor, slot, row, value = choose([column[part] for column in own], rows, limits[part])
                anchor = anchor + start
                values = [own[0][anchor], own[1][anchor], slot.astype(np.int32), rows[0][row], rows[1][row], value.astype(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(v) for v in values], ["anchor", "anchor_id", "slot", "row", "row_id", "score"])

    # The anchors are a stated set of queries that meets all rows.
    return packed.crossJoin(blocks).mapInArrow(score, _FOUND)


def _unpacked(block: pa.RecordBatch, prefix: str) -> list[np.ndarray]:
    """Rows, ids, labels and vectors of a block."""
    columns = [block[f"{prefix}{name}"].flatten().to_numpy() for name in ("rows", "ids", "labels")]
    return [*columns, np.frombuffer(block[f"{prefix}vectors"][0].as_buffer(), np.int32).reshape(len(columns[0]), -1)]


def _best_of_label(most: int) -> Callable:
    """The best ``most`` rows with an anchor's label, itself left out."""

    def choose(anchors: list[np.ndarray], rows: list[np.ndarray], limits: np.ndarray) -> list[np.ndarray]:
        found = [np.zeros((4, 0), np.int64)]
        for label in np.unique(anchors[2]):
            own, same = np.flatnonzero(anchors[2] == label), np.flatnonzero(rows[2] == label)
            scores = products(anchors[3][own], rows[3][same])
            none = LOWEST if scores.dtype == np.int64 else -np.inf
            _, itself, column = np.intersect1d(anchors[0][own], rows[0][same], return_indices=True)
            scores[itself, column] = none
            for _ in range(min(most, len(same))):
                best = scores.argmax(1)  # the first of equals, which has the smallest id
                value = scores[np.arange(len(own)), best]
                scores[np.arange(len(own)), best] = none
                left = value > none
                found.append(np.stack([own[left], np.zeros(left.sum(), np.int64), same[best[left]], value[left].astype(np.int64)]))
        return list(np.concatenate(found, axis=1))

    return choose


def _best_of_slots(most: int, percent: int) -> Callable:
    """The best ``most`` rows of other labels in each slot between an anchor's limits.

    Slot i holds scores up to limit i and above limit i + 1.  Rows below the window
    of their slot's own limit are in no window, as those of higher limits start higher.
    """

    def choose(anchors: list[np.ndarray], rows: list[np.ndarray], limits: np.ndarray) -> list[np.ndarray]:
        scores = products(anchors[3], rows[3])
        lowest = limits - _part(limits, 100 - percent)
        reach = lowest.min(1, where=limits >= 0, initial=np.iinfo(np.int64).max)
        anchor, row = np.nonzero((scores <= limits[:, :1]) & (scores >= reach[:, None]) & (anchors[2][:, None] != rows[2]))
        value = scores[anchor, row].astype(np.int64)
        slot = (limits[anchor] >= value[:, None]).sum(1) - 1
        fits = value >= lowest[anchor, slot]
        anchor, slot, row, value = anchor[fits], slot[fits], row[fits], value[fits]
        order = np.lexsort((row, -value, slot, anchor))  # rows are in order of their ids
        group = anchor[order] * limits.shape[1] + slot[order]
        order = order[np.arange(len(order)) - np.searchsorted(group, group) < most]
        return [anchor[order], slot[order], row[order], value[order]]

    return choose


def _part(values: np.ndarray, percent: int) -> np.ndarray:
    """``floor(values * percent / 100)`` without overflow."""
    return values // 100 * percent + values % 100 * percent // 100
