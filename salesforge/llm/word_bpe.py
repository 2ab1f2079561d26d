"""Byte-pair encoding by a table of distinct words, and decoding by a table of pieces.

The vocabulary is a file of the ``tokenizers`` library whose words are encoded
apart from each other.  The file's own rules (lower case, word pattern, special
strings) decide what a word is.

Spark splits all texts into words, counts them and encodes each frequent word
once.  Tasks get that table and join its ids to their words by position.  Words
too rare or too long for the table are encoded where they stand, since sending
them to be joined would cost more than encoding them again.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, functions as F
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from salesforge.llm.tables import stored

#: Words of the table that all tasks get, at most, and their greatest length in bytes.
TABLE_WORDS = 60_000
WORD_BYTES = 64
#: Further words that a task remembers; beyond that it forgets them.
TASK_WORDS = 60_000
#: Texts that are encoded at a time.
SLICE_TEXTS = 50

# Below U+0300 no characters combine, and normalizing a text only lowers its case.
_COMBINING = re.compile("[^\x00-\u02ff]")


class WordTable:
    """The token ids of distinct words: those of a given table, and others once they are seen.

    A word is what the vocabulary's pattern finds, such as a run of letters or a digit.
    """

    def __init__(self, vocabulary: str, given: pa.Table | None = None):
        # Spark runs a task on each core already.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.encoder = Tokenizer.from_str(vocabulary)
        # The parts' own settings are small; the vocabulary's take much memory when parsed.
        splitting = json.loads(self.encoder.pre_tokenizer.__getstate__())
        self.pattern = regex.compile(splitting["pretokenizers"][0]["pattern"]["Regex"])
        self.special = {token.content: i for i, token in self.encoder.get_added_tokens_decoder().items()}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.normalize = self.encoder.normalizer.normalize_str
        self.encoder.no_padding()
        self.encoder.no_truncation()
        self.encoder.normalizer = normalizers.Sequence([])
        self.encoder.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.given = given
        self._forget()

    def _forget(self) -> None:
        """Start with the special strings and the given words."""
        self.places = {text: place for place, text in enumerate(self.special)}
        self.ids = np.array(list(self.special.values()), np.int32)
        self.bounds = np.arange(len(self.special) + 1)
        if self.given is not None:
            self._add(self.given["word"].to_pylist(), self.given["ids"].combine_chunks())

    def _add(self, words: list[str], ids: pa.ListArray) -> None:
        self.places.update(zip(words, range(len(self.places), len(self.places) + len(words))))
        self.ids = np.concatenate([self.ids, ids.flatten().to_numpy()])
        self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(ids.value_lengths().to_numpy(), dtype=np.int64)])

    def _words(self, text: str) -> list[str]:
        """What the vocabulary's rules split a text into; special strings stay whole."""
        if self.special_pattern and self.special_pattern.search(text):
            split = self.special_pattern.split(text)
            return [w for i, part in enumerate(split) for w in ([part] if i % 2 else self._words(part))]
        return self.pattern.findall(self.normalize(text) if _COMBINING.search(text) else text.lower())

    def encode_words(self, words: list[str]) -> pa.ListArray:
        """The ids of each word, which must not hold a special string."""
        return pa.array([e.ids for e in self.encoder.encode_batch_fast(words, add_special_tokens=False)], pa.list_(pa.int32()))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts, and each text's bounds in them."""
        words = [self._words(text) for text in texts]
        if len(self.places) > TABLE_WORDS + TASK_WORDS:
            self._forget()
        new = list(set(chain.from_iterable(words)).difference(self.places))
        for start in range(0, len(new), 5000):
            self._add(new[start : start + 5000], self.encode_words(new[start : start + 5000]))

        # Join back by position: each word's place in the table gives its run of ids.
        ends = np.concatenate([[0], np.cumsum([len(row) for row in words], dtype=np.int64)])
        place = np.fromiter(map(self.places.__getitem__, chain.from_iterable(words)), np.int64, ends[-1])
        lengths = self.bounds[place + 1] - self.bounds[place]
        id_ends = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.ids[np.arange(id_ends[-1]) + np.repeat(self.bounds[place] - id_ends[:-1], lengths)]
        return ids, id_ends[ends]


@lru_cache(maxsize=1)
def _word_table(vocabulary: str, table: Broadcast | None) -> WordTable:
    return WordTable(vocabulary, table and table.value)


def read_vocabulary(path: str) -> str:
    """The vocabulary file's text, read once where the job starts; it has a fixed size."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def distinct_words(docs: DataFrame, vocabulary: str, text_col: str = "text", most: int = TABLE_WORDS) -> Broadcast:
    """The frequent words of all texts with their ids, each encoded once, for all tasks.

    The table holds ``most`` words at most, all of them runs of letters: other
    words are few.  Which words it holds makes no difference to results.
    """
    words = docs.select(F.explode(F.split(F.lower(text_col), r"[^\p{L}]+")).alias("word")).filter("word <> ''")
    counts = stored(words.groupBy("word").agg(F.floor(F.log2(F.count("*"))).alias("level")).filter(F.octet_length("word") <= WORD_BYTES), "words")
    # Levels are powers of two: take as many, from the top, as fit the table.
    least, held = 64, 0
    for row in counts.groupBy("level").count().orderBy(F.desc("level")).collect():
        held += row["count"]
        if held > most:
            break
        least = row.level

    def encode(batches):
        for batch in batches:
            ids = _word_table(vocabulary, None).encode_words(batch["word"].to_pylist())
            yield pa.RecordBatch.from_arrays([batch["word"], ids], ["word", "ids"])

    table = counts.filter(F.col("level") >= least).select("word").mapInArrow(encode, "word string, ids array<int>").toArrow()
    return docs.sparkSession.sparkContext.broadcast(table)


def encode_text(vocabulary: str, text: str | Column, table: Broadcast | None = None) -> Column:
    """Token ids (``array<int>``) of a text column; none for a null or blank text.

    No ids for the start or end of a text are added.  ``table`` is a result of
    ``distinct_words``; without one, each task encodes its own distinct words.
    """

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        words = _word_table(vocabulary, table)
        parts, bounds = [np.empty(0, np.int32)], [np.zeros(1, np.int64)]
        for start in range(0, len(texts), SLICE_TEXTS):
            ids, ends = words.encode([text or "" for text in texts.slice(start, SLICE_TEXTS).to_pylist()])
            parts.append(ids)
            bounds.append(bounds[-1][-1] + ends[1:])
        return pa.ListArray.from_arrays(pa.array(np.concatenate(bounds).astype(np.int32)), pa.array(np.concatenate(parts)))

    # Spark repeats a deterministic function for each use of its result.
    return encode.asNondeterministic()(text)


def decode_ids(vocabulary: str, ids: str | Column) -> Column:
    """The pieces of each row's ids, parted by spaces, as a vocabulary without a decoder gives them.

    Ids outside the vocabulary have an empty piece; a null row is null.  Pieces
    are looked up by id in Spark itself; they never hold a line break.
    """
    return _looked_up(_pieces(vocabulary), ids, " ")


def id_bytes(vocabulary: str, ids: str | Column) -> Column:
    """Each row's ids as little-endian unsigned 32-bit integers, one after the other."""
    return F.unhex(_looked_up([i.to_bytes(4, "little").hex() for i in range(len(_pieces(vocabulary)))], ids, ""))


def _pieces(vocabulary: str) -> list[str]:
    settings = json.loads(vocabulary)
    pieces = {i: piece for piece, i in settings["model"]["vocab"].items()} | {t["id"]: t["content"] for t in settings["added_tokens"]}
    return [pieces.get(i, "") for i in range(max(pieces) + 1)]


def _looked_up(entries: list[str], ids: str | Column, parted_by: str) -> Column:
    table = F.split(F.lit("\n".join(entries)), "\n")
    return F.array_join(F.transform(F.col(ids) if isinstance(ids, str) else ids, lambda i: F.get(table, i)), parted_by, "")
