"""A small table that tells which hashes are surely not in a large set, so that rows can go before a shuffle."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

#: A table holds two to one of these powers bits: 16 to 32 for each hash, and 32 MB at most.
TABLE_BITS = range(20, 29)


def hash_table(hashes: DataFrame) -> np.ndarray:
    """A bit for each value of the low bits of a hash, set if the only column of ``hashes`` has it."""
    size = min(max(hashes.count().bit_length() + 4, TABLE_BITS[0]), TABLE_BITS[-1])
    hashed = hashes.toDF("hash")
    word = F.shiftright(F.col("hash").bitwiseAND((1 << size) - 1), 6).alias("word")
    words = hashed.groupBy(word).agg(F.bit_or(F.expr("shiftleft(1L, int(hash & 63))")).alias("bits")).toArrow()
    table = np.zeros(1 << (size - 6), np.int64)
    table[words["word"].to_numpy()] = words["bits"].to_numpy()
    return table


def may_hold(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """False for hashes (unsigned) that are surely not in the set of ``table``."""
    words = table.view(np.uint64)[(hashes & np.uint64(64 * len(table) - 1)) >> np.uint64(6)]
    return (words >> (hashes & np.uint64(63))) & np.uint64(1) != 0
