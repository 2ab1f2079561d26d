"""Misspelt product categories, found without comparing all pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesforge.schema import CATEGORY

#: Texts of up to so many characters are matched by deletions, longer ones by thirds.
SHORT_TEXT = 40
EDITS = 2


def _one_shorter(text: Column) -> Column:
    """The text itself, and every text with one of its characters left out."""
    size = F.char_length(text)
    return F.transform(F.sequence(F.lit(0), size), lambda i: F.concat(F.substring(text, F.lit(1), i), F.substring(text, i + 2, size)))


def _deletions(text: Column) -> Column:
    """Keys of a short text: two texts that differ by two edits agree once each loses two characters."""
    return F.array_distinct(F.transform(F.flatten(F.transform(_one_shorter(text), _one_shorter)), lambda t: F.xxhash64(t)))


def _thirds(text: Column, size: Column, shifts: range) -> Column:
    """Keys of a long text, cut as a text of ``size`` characters is cut into thirds.

    Two edits leave one third whole, moved by at most two places.
    """
    keys = []
    for third in range(EDITS + 1):
        start, end = F.floor(size * third / 3).cast("int"), F.floor(size * (third + 1) / 3).cast("int")
        keys += [F.xxhash64(size, F.lit(third), F.substring(text, start + 1 + shift, end - start)) for shift in shifts]
    return F.array(*keys)


def _pairs(texts: DataFrame) -> DataFrame:
    """Texts (``a``, ``b``) that may be two edits apart, each pair once or more, in either order."""
    text, size = F.col("text"), F.char_length("text")
    short = texts.filter(size <= SHORT_TEXT).select("text", "rows", F.explode(_deletions(text)).alias("key"))
    long = texts.filter(size > SHORT_TEXT - EDITS)
    own = long.select("text", "rows", F.explode(_thirds(text, size, range(1))).alias("key"))
    # A longer text looks for the thirds of texts that are up to two characters shorter.
    sizes = [_thirds(text, size - less, range(-EDITS, EDITS + 1)) for less in range(EDITS + 1)]
    sought = long.select("text", "rows", F.explode(F.array_distinct(F.concat(*sizes))).alias("key"))

    def joined(left: DataFrame, right: DataFrame) -> DataFrame:
        a = left.select("key", F.struct("text", "rows").alias("a"))
        return a.join(right.select("key", F.struct("text", "rows").alias("b")), "key").select("a", "b")

    return joined(short, short).unionByName(joined(own, sought)).unionByName(joined(sought, own))


def category_spelling_merges(silver: DataFrame, times: int = 10) -> DataFrame:
    """For each probably misspelt category, the more common one to merge it into.

    A category counts as misspelt if another one with at least ``times`` its rows is
    one or two edits away (inserted, deleted or replaced characters).  The nearest is
    suggested, then the one with more rows, then the first by text.  As suggestions
    always have more rows, following them never leads back.

    Only texts that share a key are compared, so the work follows the number of
    similar texts and not that of all pairs.
    """
    texts = silver.filter(F.col(CATEGORY).isNotNull()).groupBy(F.col(CATEGORY).alias("text")).agg(F.count(F.lit(1)).alias("rows"))
    likely = _pairs(texts).filter((F.col("b.rows") >= times * F.col("a.rows")) & (F.col("a.text") != F.col("b.text")))
    edits = F.levenshtein("a.text", "b.text", EDITS)
    near = likely.select("a", "b", edits.alias("edits")).filter("edits > 0")
    best = near.groupBy("a").agg(F.min(F.struct("edits", -F.col("b.rows"), F.col("b.text").alias("text"))).alias("best"))
    return best.select(
        F.col("a.text").alias(CATEGORY), F.col("best.text").alias("suggested_category"), F.col("best.edits").alias("edits"),
        F.col("a.rows").alias("rows_affected"),
    )
