"""Language identification in two steps: the language family, then the language within it."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from salesforge.llm.shingles import row_slices, text_bytes

#: Families of languages by ISO 639-1 code; any other language is a family of its own.
FAMILIES = {
    "germanic": ["af", "da", "de", "en", "fy", "is", "lb", "nb", "nl", "nn", "no", "sv", "yi"],
    "romance": ["ca", "es", "fr", "gl", "it", "la", "oc", "pt", "ro"],
    "slavic": ["be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
    "indo-aryan": ["bn", "gu", "hi", "mr", "ne", "pa", "ur"],
    "uralic": ["et", "fi", "hu"],
    "turkic": ["az", "kk", "ky", "tr", "uz"],
}
UNKNOWN = "und"
BUCKET_BITS = 12
BUCKETS = 1 << BUCKET_BITS
#: Documents to learn from, over all languages; each language gets an equal part.
SAMPLE_DOCS = 1200

# ASCII letters count as lower case, all other ASCII characters as a space.
_FOLDED = np.arange(256, dtype=np.uint32)
_FOLDED[:0x80] = 0x20
_FOLDED[ord("a") : ord("z") + 1] = _FOLDED[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)


@dataclass(frozen=True)
class LanguageModel:
    """Linear machines over n-gram frequencies; column ``i`` of ``weights`` is machine ``i``.

    The first machines tell one family from the others, in the order of
    ``families``.  ``pairs`` maps two languages of a family to the machine that
    is positive for the first of them.
    """

    families: dict[str, list[str]]
    pairs: dict[tuple[str, str], int]
    weights: np.ndarray
    bias: np.ndarray


def gram_frequencies(column: pa.Array) -> Iterator[np.ndarray]:
    """Shares of hashed two- and three-byte sequences in each text, some rows at a time."""
    data, bounds = text_bytes(column)
    for a, b in row_slices(bounds, most_rows=256):
        codes = _FOLDED[data[bounds[a] : bounds[b]]]
        owner = np.repeat(np.arange(b - a), np.diff(bounds[a : b + 1]))
        counts = np.zeros((b - a) * BUCKETS, np.float32)
        gram = codes
        for width in (2, 3):
            gram = gram[:-1] * np.uint32(0x01000193) ^ codes[width - 1 :]
            bucket = (gram * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)
            inside = (owner[width - 1 :] == owner[: len(gram)]) & ((codes[width - 1 :] != 0x20) | (codes[width - 2 : -1] != 0x20))
            counts += np.bincount(owner[: len(gram)][inside] * BUCKETS + bucket[inside], minlength=len(counts))
        counts = counts.reshape(b - a, BUCKETS)
        yield counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def fit_language_model(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", sample_docs: int = SAMPLE_DOCS) -> LanguageModel:
    """Learn from about ``sample_docs`` of the rows that have a language and text.

    Languages share the sample equally, as far as they have rows.
    """
    labelled = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).filter("lang is not null and trim(text) <> ''")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel({}, {}, np.zeros((BUCKETS, 0), np.float32), np.zeros(0, np.float32))
    shares = {lang: min(1.0, sample_docs / len(counts) / n) for lang, n in counts.items()}
    rows = labelled.sampleBy("lang", shares, seed=7).mapInArrow(_featurize, "lang string, grams binary").collect()
    rows.sort(key=lambda r: (r["lang"], bytes(r["grams"])))
    langs = np.array([r["lang"] for r in rows])
    grams = np.stack([np.frombuffer(r["grams"], np.float32) for r in rows])

    present = sorted(set(langs.tolist()))
    family_of = {lang: family for family, members in FAMILIES.items() for lang in members}
    families: dict[str, list[str]] = {}
    for lang in present:
        families.setdefault(family_of.get(lang, lang), []).append(lang)
    machines = [train_svm(grams, np.isin(langs, members)) for members in families.values()]
    pairs = {}
    for members in families.values():
        for one, other in combinations(members, 2):
            rows_of_pair = np.isin(langs, [one, other])
            pairs[one, other] = len(machines)
            machines.append(train_svm(grams[rows_of_pair], langs[rows_of_pair] == one))
    return LanguageModel(families, pairs, np.stack([w for w, _ in machines], axis=1), np.array([b for _, b in machines], np.float32))


def _featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        grams = [row.tobytes() for rows in gram_frequencies(batch["text"]) for row in rows.astype(np.float32)]
        yield pa.RecordBatch.from_arrays([batch["lang"], pa.array(grams, pa.binary())], ["lang", "grams"])


def train_svm(x: np.ndarray, positive: np.ndarray, steps: int = 100, penalty: float = 1e-3) -> tuple[np.ndarray, float]:
    """Weights and bias of a linear support vector machine (squared hinge loss).

    Both classes weigh the same.  With one class only, the answer is constant.
    """
    if positive.all() or not positive.any():
        return np.zeros(x.shape[1], np.float32), 1.0 if positive.all() else -1.0
    mean, spread = x.mean(axis=0), x.std(axis=0) + 1e-4
    z = (x - mean) / spread / np.sqrt(x.shape[1])
    z = np.hstack([z, np.ones((len(z), 1))]).astype(np.float32)
    y = np.where(positive, 1, -1).astype(np.float32)
    cost = np.where(positive, 0.5 / positive.sum(), 0.5 / (~positive).sum()).astype(np.float32)
    w = ahead = np.zeros(z.shape[1], np.float32)
    rate = 0.5 / max(float(((z * z).sum(axis=1) * cost).sum()), 1e-6)
    for step in range(steps):  # Nesterov's accelerated gradient
        slack = np.maximum(0, 1 - y * (z @ ahead))
        gradient = penalty * ahead - 2 * z.T @ (cost * slack * y)
        new = ahead - rate * gradient
        ahead = new + step / (step + 3) * (new - w)
        w = new
    weights = w[:-1] / spread / np.sqrt(x.shape[1])
    return weights.astype(np.float32), float(w[-1] - mean @ weights)


def predict_language(model: LanguageModel, text: str | Column) -> Column:
    """A struct of ``lang`` (a learned language) and ``score`` (0 to 1) for a text column.

    The language is ``und``, with score 0, if the text is null or has no letter, or
    if no language was learned.  Equal texts get equal answers.
    """

    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        lettered = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_numpy(zero_copy_only=False)
        found = [answer for grams in gram_frequencies(texts) for answer in classify(model, grams)]
        langs = [lang if ok else UNKNOWN for ok, (lang, _) in zip(lettered, found)]
        scores = [score if ok else 0.0 for ok, (_, score) in zip(lettered, found)]
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return predict(text)


def classify(model: LanguageModel, grams: np.ndarray) -> Iterator[tuple[str, float]]:
    """The language and score of each row of n-gram frequencies."""
    if not model.families:
        yield from ((UNKNOWN, 0.0) for _ in grams)
        return
    margins = grams.astype(np.float32) @ model.weights + model.bias
    chance = 1 / (1 + np.exp(-3 * margins))
    names = list(model.families)
    best = margins[:, : len(names)].argmax(axis=1)
    for row, family in enumerate(best):
        members = model.families[names[family]]
        wins = dict.fromkeys(members, 1.0)
        for one, other in combinations(members, 2):
            p = float(chance[row, model.pairs[one, other]])
            wins[one], wins[other] = min(wins[one], p), min(wins[other], 1 - p)
        lang = max(members, key=lambda m: wins[m])
        yield lang, float(chance[row, family]) * wins[lang]
