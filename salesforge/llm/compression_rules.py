"""Quality rules: repeated words and lines, and how far a text can be compressed.

Prose compresses within a narrow band that rises with its length.  Text above the
band repeats itself; text below it is noise, such as encoded binary data.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T
from zstandard import ZstdCompressor

from salesforge.llm.shingles import EXACT_BYTES, SPACE, mix, row_slices, run_hashes, text_bytes

#: Texts of up to so many bytes: the least and the greatest ratio of text to compressed text.
#: The limits leave room around prose in any language: European ones are near 1.2 for 150 bytes
#: and 2.2 for 10,000, Chinese near 1.2 for 600.  Random letters and digits stay below 1.34.
BANDS = [
    (128, 0.7, 2.0), (256, 0.9, 2.4), (512, 1.0, 2.8), (1024, 1.1, 3.0), (2048, 1.3, 3.5), (4096, 1.36, 3.5), (65_536, 1.38, 4.5), (np.inf, 1.38, 6.0)
]
#: Longer texts are also compressed in pieces of this many bytes; a text goes if
#: over a share of them is out of its band.
CHUNK_BYTES = 4096
ODD_CHUNKS = 0.3
#: Compression level; others give other ratios.
LEVEL = 3
#: Words of a window that is looked for again in the same text.
WINDOW = 8

_NEWLINE = np.zeros(256, bool)
_NEWLINE[ord("\n")] = True
_SYMBOL = np.zeros(256, bool)
_SYMBOL[[ord(c) for c in "#*$%&|<>"]] = True
# UTF-8 bytes that continue a character.
_CONTINUES = np.zeros(256, bool)
_CONTINUES[0x80:0xC0] = True

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def with_text_rules(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the measures of each text and its verdict ``kept``.

    ========================  ==================================================
    ``n_words``               words, parted by spaces and control characters 9-13
    ``word_chars``            characters in words
    ``n_symbols``             characters of ``#*$%&|<>``
    ``n_dup_lines``           lines with a word that equal an earlier line
    ``n_repeat_words``        words in eight-word windows that occur more than once
    ``ratio``                 size of the text over its compressed size
    ``odd_chunks``            share of the text's pieces that are out of their band
    ``base_failed``           under 20 words, or over 30 percent of words repeated
    ========================  ==================================================

    A text is kept if it passes the base rules, its ratio is within the band of its
    length and few of its pieces are out of theirs.  A null or empty text has only
    zeros and fails.  Columns of these names are replaced.
    """
    # Spark repeats a deterministic function for each use of its result.
    measured = docs.withColumn("_rules", text_measures.asNondeterministic()(F.col(text_col).cast("string")))
    base_failed = (F.col("_rules.n_words") < 20) | (100 * F.col("_rules.n_repeat_words") > 30 * F.col("_rules.n_words"))
    values = {name: F.col(f"_rules.{name}") for name in [*MEASURES, "ratio", "odd_chunks"]}
    in_band = F.col("_rules.in_band") & (F.col("_rules.odd_chunks") <= ODD_CHUNKS)
    return measured.withColumns(values | {"base_failed": base_failed, "kept": ~base_failed & in_band}).drop("_rules")


_RULES = T.StructType([T.StructField(name, T.LongType()) for name in MEASURES])
_RULES.add("ratio", "double").add("in_band", "boolean").add("odd_chunks", "double")


@F.arrow_udf(_RULES)
def text_measures(texts: pa.Array) -> pa.Array:
    data, bounds = text_bytes(texts)
    zstd = ZstdCompressor(level=LEVEL)
    counts, ratios = [np.zeros((len(MEASURES), 0), np.int64)], []
    for a, b in row_slices(bounds):
        part, ends = data[bounds[a] : bounds[b]], bounds[a : b + 1] - bounds[a]
        counts.append(_counts(part, ends))
        ratios += [_compression(zstd, part[start:end].tobytes()) for start, end in zip(ends, ends[1:])]
    columns = [*np.concatenate(counts, axis=1), *(np.array([r[i] for r in ratios], kind) for i, kind in enumerate((float, bool, float)))]
    return pa.StructArray.from_arrays([pa.array(c) for c in columns], [*MEASURES, "ratio", "in_band", "odd_chunks"])


def _per_row(marks: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many ``marks`` each row has."""
    return np.diff(np.concatenate([[0], np.cumsum(marks)])[bounds])


def _counts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The ``MEASURES`` of each row of a slice of texts."""
    words, word_at = run_hashes(data, bounds, SPACE, EXACT_BYTES)
    lines, line_at = run_hashes(data, bounds, _NEWLINE, EXACT_BYTES)
    word_bounds = np.searchsorted(word_at, bounds)

    # Lines with a word, and the first of each kind in its row.
    spoken = np.unique(np.searchsorted(line_at, word_at, side="right") - 1)
    row = np.searchsorted(bounds, line_at[spoken], side="right") - 1
    _, first = np.unique(_in_row(lines[spoken], row), return_index=True)
    repeated = np.bincount(row, minlength=len(bounds) - 1) - np.bincount(row[first], minlength=len(bounds) - 1)

    return np.stack([
        np.diff(word_bounds), _per_row(~SPACE[data] & ~_CONTINUES[data], bounds), _per_row(_SYMBOL[data], bounds), repeated,
        _per_row(_repeated_words(words, word_bounds), word_bounds),
    ])


def _in_row(hashes: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Hashes that differ between rows."""
    return mix(hashes ^ mix(row.astype(np.uint64) + np.uint64(1)))


def _repeated_words(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Marks the words in windows that occur more than once in their row."""
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    starts = np.flatnonzero(np.arange(len(words)) + WINDOW <= bounds[1:][row])
    windows = np.zeros(len(starts), np.uint64)
    for k in range(WINDOW):
        windows = mix(windows + words[starts + k])
    _, kind, uses = np.unique(_in_row(windows, row[starts]), return_inverse=True, return_counts=True)
    again = starts[uses[kind] > 1]
    depth = np.zeros(len(words) + WINDOW + 1, np.int64)
    depth[again] += 1
    depth[again + WINDOW] -= 1
    return np.cumsum(depth)[: len(words)] > 0


def _ratio(zstd: ZstdCompressor, text: bytes) -> float:
    return len(text) / len(zstd.compress(text))


def in_band(size: int, ratio: float) -> bool:
    """Whether a text of ``size`` bytes compresses like prose of its length."""
    low, high = next((low, high) for most, low, high in BANDS if size <= most)
    return low <= ratio <= high


def _compression(zstd: ZstdCompressor, text: bytes) -> tuple[float, bool, float]:
    """The ratio of a text, whether it is in its band, and the share of pieces that are not in theirs."""
    ratio = _ratio(zstd, text)
    pieces = [text[i : i + CHUNK_BYTES] for i in range(0, len(text), CHUNK_BYTES)] if len(text) > CHUNK_BYTES else []
    odd = sum(not in_band(len(piece), _ratio(zstd, piece)) for piece in pieces)
    return ratio, in_band(len(text), ratio), odd / max(1, len(pieces))
