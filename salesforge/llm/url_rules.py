"""Allow and block rules for URLs, matched by a sorted sweep over reversed host names."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

#: Keys that are drawn for each range of the sweep, to make the ranges even.
KEYS_PER_RANGE = 20


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with ``A-Z`` in lower case."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), upper, upper.lower())


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """``www.example.net`` as ``net.example.www.``: a host's key starts with that of each parent."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def match_url_rules(pages: DataFrame, rules: DataFrame, default: str = "allow", id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """The rule and verdict for each row of ``pages``: id, ``host``, ``path``, ``rule``, ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``.  A rule fits its host and all
    subdomains, if the URL's path starts with the rule's.  The longest rule
    (host and path together) wins, and among equals that of the longer host; of
    two verdicts for one rule, ``block`` wins.  Without a rule, ``rule`` is null
    and the verdict is ``default``.  A null URL, or one without ``://``, has an
    empty host and path and no rule.  Rules without a host fit nothing.

    A rule's host is an interval of keys.  The keys are cut into even ranges;
    every rule goes to the ranges that its interval meets, and a key that fills
    several ranges is dealt over them.  Each range is then swept in key order,
    with a stack of the rules that are open at that point.
    """
    spark = pages.sparkSession
    host, path = url_host(F.col(url_col)), url_path(F.col(url_col))
    asked = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path")).withColumn("key", host_key(F.col("host")))
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    drawn = sorted((r["key"] for r in asked.select("key").orderBy(F.rand(7)).limit(KEYS_PER_RANGE * ranges).collect()), key=str.encode)
    cuts = [k.encode() for k in drawn[KEYS_PER_RANGE::KEYS_PER_RANGE]]

    opened = rules.filter("host <> ''").select(
        F.lit(None).cast(pages.schema[id_col].dataType).alias("id"), F.lower("host").alias("host"), F.coalesce("path", F.lit("/")).alias("path"),
        host_key(F.lower("host")).alias("key"), F.coalesce("verdict", F.lit(default)).alias("verdict"),
    )
    dealt = opened.withColumn("range", F.explode(_ranges_met(cuts)("key"))).unionByName(
        asked.withColumn("range", _range_of(cuts)("key")).withColumn("verdict", F.lit(None).cast("string"))
    )
    swept = dealt.repartition(ranges, "range").sortWithinPartitions("range", "key", F.col("verdict").isNull())
    id_type = pages.schema[id_col].dataType.simpleString()
    found = swept.mapInArrow(_sweeper(default), f"id {id_type}, host string, path string, rule string, verdict string")
    return found.withColumnRenamed("id", id_col)


def _ranges_met(cuts: list[bytes]):
    """All ranges that hold keys below a parent's key."""

    @F.arrow_udf("array<int>")
    def ranges(keys: pa.Array) -> pa.Array:
        ends = ((k.encode(), k[:-1].encode() + b"/") for k in keys.to_pylist())  # "/" follows "."
        return pa.array([list(range(bisect_left(cuts, low), bisect_right(cuts, high) + 1)) for low, high in ends], pa.list_(pa.int32()))

    return ranges


def _range_of(cuts: list[bytes]):
    """The range of a key; rows whose key is several cuts take turns."""

    @F.arrow_udf("int")
    def range_of(keys: pa.Array) -> pa.Array:
        found = []
        for row, key in enumerate(keys.to_pylist()):
            low, high = bisect_left(cuts, key.encode()), bisect_right(cuts, key.encode())
            found.append(low + row % (high - low + 1))
        return pa.array(found, pa.int32())

    return range_of


class _Open:
    """The rules of one host whose interval is open."""

    def __init__(self, key: str, host: str):
        self.key, self.host, self.verdicts, self.lengths = key, host, {}, []

    def add(self, path: str, verdict: str) -> None:
        if self.verdicts.get(path) != "block":
            self.verdicts[path] = verdict
        self.lengths = sorted({len(p) for p in self.verdicts}, reverse=True)

    def longest(self, path: str) -> str | None:
        return next((path[:n] for n in self.lengths if n <= len(path) and path[:n] in self.verdicts), None)


def _sweeper(default: str):
    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stack: list[_Open] = []
        current = None
        for batch in batches:
            rows, matched, verdicts = [], [], []
            columns = [batch[c].to_pylist() for c in ("range", "key", "host", "path", "verdict")]
            for row, (part, key, host, path, verdict) in enumerate(zip(*columns)):
                if part != current:
                    stack, current = [], part
                while stack and not key.startswith(stack[-1].key):
                    stack.pop()
                if verdict is not None:
                    if not stack or stack[-1].key != key:
                        stack.append(_Open(key, host))
                    stack[-1].add(path, verdict)
                    continue
                fitting = [(len(o.host) + len(p), len(o.host), o, p) for o in stack if (p := o.longest(path)) is not None]
                _, _, best, start = max(fitting, key=lambda f: f[:2], default=(0, 0, None, None))
                rows.append(row)
                matched.append(best and best.host + start)
                verdicts.append(best.verdicts[start] if best else default)
            kept = batch.take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [kept["id"], kept["host"], kept["path"], pa.array(matched, pa.string()), pa.array(verdicts, pa.string())],
                ["id", "host", "path", "rule", "verdict"],
            )

    return sweep
