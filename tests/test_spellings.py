"""Merges of misspelt categories, against comparing all pairs of made-up ones."""

import random

import pytest

from salesforge.operators.spellings import category_spelling_merges


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(before + (x != y), row[j] + 1, row[j - 1] + 1)
    return row[-1]


def misspelt(rnd, text, times):
    for _ in range(times):
        at, letter = rnd.randrange(len(text) + 1), rnd.choice("abé\t😀")
        text = rnd.choice([text[:at] + letter + text[at:], text[:at] + text[at + 1 :], text[:at] + letter + text[at + 1 :]])
    return text


@pytest.mark.parametrize("length", [0, 1, 3, 12, 39, 41, 90])
def test_merges_equal_comparing_all_pairs(spark, length):
    rnd = random.Random(length)
    bases = ["".join(rnd.choices("abé ", k=length)) for _ in range(4)]
    counts = {misspelt(rnd, base, n % 4): rnd.choice([1, 2, 3, 10, 20, 30]) for base in bases for n in range(12)}
    counts |= {base: 30 for base in bases}
    want = set()
    for a, rows in counts.items():
        near = [(edits(a, b), -other, b) for b, other in counts.items() if other >= 10 * rows and 1 <= edits(a, b) <= 2]
        if near:
            want.add((a, min(near)[2], min(near)[0], rows))
    silver = spark.createDataFrame([(text,) for text, rows in counts.items() for _ in range(rows)], "Product_Category string")
    got = [tuple(r) for r in category_spelling_merges(silver).collect()]
    assert set(got) == want and len(got) == len(want) and want


def test_no_categories(spark):
    assert category_spelling_merges(spark.createDataFrame([], "Product_Category string")).collect() == []
