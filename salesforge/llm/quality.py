"""Document quality: text evidence combined with what sites and their sections are known for."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from salesforge.llm.shingles import row_slices, text_bytes, word_hashes
from salesforge.llm.tables import stored

#: Labelled documents to learn from.
SAMPLE_DOCS = 20_000
#: Sampled documents that must hold a word before it counts.
WORD_DOCS = 8

_LETTER = np.zeros(256, bool)
_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True
_CLASSES = np.zeros((256, 5), np.float32)
_CLASSES[ord("A") : ord("Z") + 1, 0] = 1
_CLASSES[_LETTER, 1] = 1
_CLASSES[ord("0") : ord("9") + 1, 2] = 1
_CLASSES[[ord(c) for c in "!\"#$%&*+/<=>@[\\]^_`{|}~"], 3] = 1
_CLASSES[[0x20, *range(0x09, 0x0E)], 4] = 1


@dataclass(frozen=True)
class QualityModel:
    """A logistic regression over style and the words that speak against a document; ``prior`` is its mean log odds."""

    words: np.ndarray
    word_weights: np.ndarray
    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    prior: float


def document_features(column: pa.Array, words: np.ndarray, word_weights: np.ndarray) -> Iterator[np.ndarray]:
    """Style shares, and the weight of the words that speak against each text."""
    data, bounds = text_bytes(column)
    for a, b in row_slices(bounds, most_rows=4096):
        part, ends = data[bounds[a] : bounds[b]], bounds[a : b + 1] - bounds[a]
        totals = np.zeros((len(part) + 1, 5), np.float64)
        np.cumsum(_CLASSES[part], axis=0, dtype=np.float64, out=totals[1:])
        upper, letters, digits, symbols, spaces = (totals[ends[1:]] - totals[ends[:-1]]).T
        hashes, word_ends = word_hashes(part, ends, ~_LETTER)
        again = np.concatenate([[0], np.cumsum(np.concatenate([[False], hashes[1:] == hashes[:-1]]))]) if len(hashes) else np.zeros(1)
        n_words = np.diff(word_ends)
        repeats = again[word_ends[1:]] - again[word_ends[:-1]]
        against = np.zeros((2, b - a))
        if len(hashes) and len(words):
            at = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
            hit = np.flatnonzero(words[at] == hashes)
            owner = np.searchsorted(word_ends, hit, side="right") - 1
            np.maximum.at(against[0], owner, word_weights[at[hit]])
        against[1] = against[0] > 3
        size, n = np.maximum(np.diff(ends), 1), np.maximum(n_words, 1)
        yield np.stack(
            [upper / np.maximum(letters, 1), np.sqrt(symbols / size), digits / size, np.sqrt(repeats / n),
             letters / n / 10, np.log1p(n_words) / 5, (symbols / size > 0.03), (repeats / n > 0.2), (upper > 0.5 * letters), *against],
            axis=1,
        ).astype(np.float64)


def fit_quality_model(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> QualityModel:
    """Learn to tell wanted documents (quality 1, not toxic) from about ``sample_docs`` labelled ones.

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id``, ``quality`` and
    ``toxic``.  Rows with a null label count for nothing.  Without labels of both
    kinds, every text gets even odds.
    """
    wanted = labels.filter("quality is not null and toxic is not null").select(
        "doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).cast("int").alias("wanted")
    )
    known = wanted.count()
    drawn = wanted.sample(fraction=min(1.0, sample_docs / max(known, 1)), seed=7)
    sample = stored(docs.select("doc_id", "text").join(drawn, "doc_id").select("text", "wanted"), "labelled")
    sizes = {r["wanted"]: r["count"] for r in sample.groupBy("wanted").count().collect()}
    good, bad = sizes.get(1, 0), sizes.get(0, 0)
    none = np.empty(0)
    if not good or not bad:
        return QualityModel(none.astype(np.uint64), none, np.zeros(1), np.ones(1), np.zeros(2), 0.0)

    # Log odds of each word, less two standard errors, so that rare words must prove themselves.
    counts = sample.mapInArrow(_distinct_words, "word long, wanted int").groupBy("word").agg(
        F.count("*").alias("n"), F.sum(1 - F.col("wanted")).alias("bad")
    )
    odds = F.log((F.col("bad") + 0.5) / (bad + 1)) - F.log((F.col("n") - F.col("bad") + 0.5) / (good + 1))
    error = F.sqrt(1 / (F.col("bad") + 0.5) + 1 / (F.col("n") - F.col("bad") + 0.5))
    worst = counts.filter(F.col("n") >= WORD_DOCS).select("word", (odds - error).alias("weight")).filter("weight > 0.5")
    rows = worst.collect()  # the sample bounds how many words can pass
    words = np.array([r["word"] for r in rows], np.int64).view(np.uint64)
    weights = np.array([r["weight"] for r in rows], np.float64)
    order = np.argsort(words)
    words, weights = words[order], weights[order]

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [r.tobytes() for part in document_features(batch["text"], words, weights) for r in part]
            yield pa.RecordBatch.from_arrays([batch["wanted"], pa.array(rows, pa.binary())], ["wanted", "x"])

    rows = sample.mapInArrow(featurize, "wanted int, x binary").collect()
    x = np.stack([np.frombuffer(r["x"]) for r in rows])
    y = np.array([r["wanted"] for r in rows], float)
    mean, spread = x.mean(axis=0), x.std(axis=0) + 1e-3
    return QualityModel(words, weights, mean, spread, fit_logistic((x - mean) / spread, y), float(np.log(good / bad)))


def _distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, bounds = text_bytes(batch["text"])
        wanted = batch["wanted"].to_numpy()
        for a, b in row_slices(bounds, most_rows=4096):
            hashes, ends = word_hashes(data[bounds[a] : bounds[b]], bounds[a : b + 1] - bounds[a], ~_LETTER)
            sets = [np.unique(hashes[i:j]) for i, j in zip(ends[:-1], ends[1:])]
            label = np.repeat(wanted[a:b], [len(s) for s in sets])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(sets).view(np.int64)), pa.array(label, pa.int32())], ["word", "wanted"])


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 25) -> np.ndarray:
    """Weights of a logistic regression, the intercept last, by Newton's method."""
    x = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (y - p) - penalty * w
        curve = (x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(w))
        w = w + np.linalg.solve(curve, slope)
    return w


def text_evidence(model: QualityModel, text: str | Column) -> Column:
    """Log likelihood ratio of a wanted against an unwanted document, from its text alone.

    Null and empty texts are evidence for neither: 0.
    """

    @F.arrow_udf("double")
    def evidence(texts: pa.Array) -> pa.Array:
        if not len(model.words) and len(model.weights) == 2:
            return pa.array(np.zeros(len(texts)))
        parts = [(x - model.mean) / model.spread @ model.weights[:-1] for x in document_features(texts, model.words, model.word_weights)]
        found = np.concatenate([*parts, []]) + model.weights[-1] - model.prior
        _, bounds = text_bytes(texts)
        return pa.array(np.where(np.diff(bounds) > 0, np.clip(found, -20, 20), 0.0))

    return evidence(text)


def site_posteriors(
    docs: DataFrame, model: QualityModel, site_col: str, section_col: str, text_col: str = "text", weight: float = 20.0
) -> DataFrame:
    """Expected share of wanted documents per ``site`` and ``section``, over all of ``docs``.

    Each document counts by the probability that its text gives it.  A section's
    share is drawn toward its site's, and the site's toward that of all
    documents, as if ``weight`` more documents of the parent had been seen; small
    sites and sections thus stay near their parent.  The counts are partial
    sums per task first, so a site of any size costs no more than others.
    """
    chance = 1 / (1 + F.exp(-(text_evidence(model, text_col) + F.lit(model.prior))))
    scored = docs.select(F.col(site_col).alias("site"), F.col(section_col).alias("section"), chance.alias("p"))
    sections = stored(scored.groupBy("site", "section").agg(F.count("*").alias("n"), F.sum("p").alias("good")), "sections")
    everything = sections.agg((F.sum("good") / F.sum("n")).alias("all_share"))
    sites = sections.groupBy("site").agg(F.sum("n").alias("site_n"), F.sum("good").alias("site_good")).crossJoin(F.broadcast(everything))
    site_share = (F.col("site_good") + weight * F.col("all_share")) / (F.col("site_n") + weight)
    sites = sites.select(F.col("site").alias("of_site"), site_share.alias("site_share"), "all_share")
    share = (F.col("good") + weight * F.col("site_share")) / (F.col("n") + weight)
    shares = sections.join(sites, F.col("site").eqNullSafe(F.col("of_site"))).select("site", "section", "site_share", share.alias("section_share"))
    return stored(shares, "site_shares")


def with_quality(
    docs: DataFrame, model: QualityModel, posteriors: DataFrame, site_col: str, section_col: str,
    text_col: str = "text", out_col: str = "quality_score",
) -> DataFrame:
    """``docs`` with the probability that each one is wanted.

    The section's share takes the place of the prior; the text's evidence is added
    to its log odds.  A null site or section is one of its own.  ``posteriors``
    is a stored table, which Spark broadcasts only if it is small.
    """
    share = posteriors.select(F.struct("site", "section").alias("_section_key"), F.col("section_share").alias("_section_share"))
    joined = docs.join(share, F.struct(docs[site_col].alias("site"), docs[section_col].alias("section")).eqNullSafe(F.col("_section_key")), "left")
    odds = text_evidence(model, docs[text_col]) + F.log(F.col("_section_share") / (1 - F.col("_section_share")))
    return joined.withColumn(out_col, 1 / (1 + F.exp(-odds))).drop("_section_key", "_section_share")
