"""Quality rules of texts against a plain count, and compression bands on made-up texts."""

import base64
import re

import numpy as np

from salesforge.llm.compression_rules import MEASURES, with_text_rules


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    seen, dup = set(), 0
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            dup += line in seen
            seen.add(line)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), dup, len(repeated)


def judged(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").withColumnRenamed("doc_id", "n_words")
    docs = docs.withColumn("id", docs["n_words"])  # a column named like a measure is replaced
    return [r for _, r in sorted((r.id, r) for r in with_text_rules(docs).collect())]


def test_counts_equal_a_plain_count(spark):
    random = np.random.default_rng(3)
    pieces = ["a", "A", "bc", "\n", "\n", " ", "\t", "é", "漢字", " ", "<b>", "100%", "\x00", "one two three four five six seven eight "]
    texts = [None, "", " \n\t", "x", "same\nsame\nsame \n same\n\n", "a " * 30, "a b c d e f g h A b c d e f g h"]
    texts += ["".join(p + str(random.choice([" ", "", "\n"])) for p in random.choice(pieces, n)) for n in random.integers(1, 300, 60)]
    for text, row in zip(texts, judged(spark, texts), strict=True):
        n_words, *_, repeated = want = plain_counts(text)
        assert tuple(row[m] for m in MEASURES) == want, text
        assert row.base_failed == (n_words < 20 or 100 * repeated > 30 * n_words)


def test_repetitive_and_incompressible_texts_go_and_prose_stays(spark, data_dir):
    random = np.random.default_rng(4)
    prose = max((r.text for r in spark.read.parquet(f"{data_dir}/documents.parquet").filter("lang = 'en' and n_chars < 20000").collect()), key=len)
    noise = lambda size: " ".join(base64.b64encode(random.bytes(size)).decode()[i : i + 60] for i in range(0, size, 60))
    # Numbers keep windows and lines apart, so only the ratio tells that the text repeats itself.
    repetitive = " ".join(f"buy now the best offer of {i} today" for i in range(1500))
    texts = [prose, prose[:3000], prose[:300], noise(3000), noise(40_000), repetitive, prose[:9000] + repetitive, None, ""]
    assert [r.kept for r in judged(spark, texts)] == [True] * 3 + [False] * 6
    assert not judged(spark, [repetitive])[0].base_failed


def test_no_texts(spark):
    docs = spark.createDataFrame([], "doc_id int, text string")
    assert with_text_rules(docs).collect() == []
