"""Spelling variants against a comparison of all pairs, on made-up words."""

from __future__ import annotations

import random
from collections import Counter

from spendlens.llm import spelling


def _near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _expected(counts: dict[str, int]):
    forms, rows = {}, {}
    for word, n in counts.items():
        near = sorted((-m, other) for other, m in counts.items() if _near(word, other))
        forms[word] = near[0][1] if near and -near[0][0] >= 2 * n else None
        rows[word] = (n, len(near), -near[0][0] if forms[word] else None)
    for word in counts:
        root = word
        while forms[root]:
            root = forms[root]
        yield (word, forms[word], root, *rows[word])


def test_variants_equal_all_pairs(spark):
    rng = random.Random(4)
    counts = {}
    for _ in range(1500):  # few letters and runs of equal ones, so that many words are near
        counts["".join(rng.choice("aabé") for _ in range(rng.choice([1, 2, 5, 6, 7, 8, 9, 12, 13])))] = rng.choice([3, 5, 5, 9, 30, 100])
    long = "".join(rng.choices("abcdef", k=90))
    counts |= {long: 50, long[:40] + long[41:]: 7, long + "x": 9, "x" + long: 3, long[:60] + "z" + long[61:]: 20, "a" * 3000: 8, "a" * 3001: 4}
    given = spark.createDataFrame([*counts.items(), (None, 9)], "word string, n long").repartition(4)
    got = spelling.spelling_variants(given)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(map(tuple, got.collect())) == sorted(_expected(counts))
    assert spelling.spelling_variants(given.limit(0)).isEmpty()


def test_words_are_runs_of_latin_letters(spark):
    rows = [("Word word WORD,ÉTÉS ÉTÉS étés",), ("words-words words1words tiny tiny tiny",), (None,), ("",), ("word" * 3 + " ÉTÉS",)]
    given = spark.createDataFrame([(*r, 1) for r in rows], "text string, n int").repartition(3)
    assert Counter(map(tuple, spelling.word_counts(given, min_length=4).collect())) == Counter([("word", 3), ("ÉtÉs", 3), ("words", 4), ("tiny", 3)])
    assert [tuple(r) for r in spelling.word_counts(given).collect()] == [("words", 4)]


def test_the_acceptor_is_minimal():
    machine = spelling.Acceptor()
    machine.add(["tap", "top"])
    assert len(machine.arcs) == 4  # end, before p, before a or o, before t
