"""Periodic runs against a search of all periods, on made-up words."""

import random

import numpy as np
import pytest

from legajo.llm.periodic_runs import find_runs
from legajo.llm.words import span_hashes


def all_runs(words, least=24):
    """Every maximal stretch, found by trying all periods from the smallest."""
    found = {}
    for q in range(1, len(words) // 3 + 1):
        i = q
        while i < len(words):
            j = i
            while j < len(words) and words[j] == words[j - q]:
                j += 1
            if j - i + q >= max(least, 3 * q):
                found.setdefault((i - q, j), q)
            i = j + 1
    return sorted((a, b - a, q) for (a, b), q in found.items())


def collapsed(words, runs):
    gone = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up(rng):
    """Stretches of repeated and of free words over a small vocabulary."""
    words = []
    while len(words) < rng.randrange(10, 400):
        unit = rng.choices("ab" if rng.random() < 0.5 else "abcdefgh", k=rng.choice([1, 2, 3, 7, 8, 9, 15, 16, 17, 33, 40]))
        words += (unit * rng.randrange(1, 30))[:rng.randrange(1, 150)]
    return words


def test_runs_equal_a_search_of_all_periods(spark, texts):
    rng = random.Random(8)
    docs = [made_up(rng) for _ in range(600)]
    found = find_runs(texts([rng.choice([" ", "\t ", "\n"]).join(d) for d in docs])).collect()
    assert sum(len(r.runs) for r in found) > 500
    for r in found:
        want = all_runs(docs[r.doc_id])
        assert [tuple(x) for x in r.runs] == sorted(want, key=lambda x: (x[0], x[2]))
        assert r.collapsed == collapsed(docs[r.doc_id], want)
        assert r.n_words == len(docs[r.doc_id])


def test_odd_texts(spark, texts):
    rows = find_runs(texts([None, "", " \n", "  é\u00a0b  c\x0b", "x " * 23, "x " * 24, "X x " * 12, "a" * 5000,
                            "w " * 300_000])).collect()
    got = {r.doc_id: (r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in rows}
    assert got == {0: (0, [], ""), 1: (0, [], ""), 2: (0, [], ""), 3: (2, [], "é\u00a0b c"),
                   4: (23, [], " ".join("x" * 23)), 5: (24, [(0, 24, 1)], "x"), 6: (24, [(0, 24, 2)], "X x"),
                   7: (1, [], "a" * 5000), 8: (300_000, [(0, 300_000, 1)], "w")}
    assert find_runs(texts(["a"]).limit(0)).count() == 0
    with pytest.raises(ValueError):
        find_runs(texts(["a"]), 5)


def test_repeated_rows_stay(spark, texts):
    one = texts(["a b c " * 9])
    assert [r.collapsed for r in find_runs(one.union(one)).collect()] == ["a b c"] * 2


def test_long_words_that_defeat_a_polynomial_hash_differ():
    # the Thue-Morse word and its complement: equal for every polynomial hash modulo 2**64
    bits = np.array([k.bit_count() & 1 for k in range(4096)], np.uint8)
    raw = np.concatenate([97 + bits, 98 - bits])
    one, other = span_hashes(raw, np.array([0, 4096]), np.array([4096, 8192]))
    assert one != other
