"""Groups of near-duplicates against a comparison of all pairs, on made-up texts."""

import random

import pytest

from legajo.llm import jobs
from legajo.llm import near_duplicates as near


def all_pairs(rows):
    sets = {}
    for i, text in rows:
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


@pytest.mark.parametrize("limit", [near.BRANCH_LIMIT, 40])
def test_equals_all_pairs(spark, monkeypatch, limit):
    monkeypatch.setattr(near, "BRANCH_LIMIT", limit)
    rng = random.Random(1)
    base, texts = [str(rng.random()) for _ in range(200)], []
    for _ in range(150):
        words = list(base)
        for _ in range(rng.choice([0, 1, 2, 3, 4, 6])):
            words[rng.randrange(200)] = str(rng.random())
        texts.append(" ".join(words))
    texts += ["a b c", "A  b\tc", "a b", "", None, " \n ", "é" * 5000, "É" * 5000] + [f"{i} x y z q" for i in range(30)]
    rows = list(zip(rng.sample(range(10**6), len(texts)), texts, strict=True))
    found = near.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == all_pairs(rows)


def test_copies_in_different_blocks(spark, monkeypatch):
    """Texts alike in one long passage only, each with one near copy, so that no likely link fails."""
    monkeypatch.setattr(near, "BRANCH_LIMIT", 4)
    rng = random.Random(4)
    passage, texts = [str(rng.random()) for _ in range(128)], []
    for _ in range(60):
        own = [str(rng.random()) for _ in range(72)]
        texts += [" ".join(passage + own), " ".join(passage + own[:-1])]
    rows = list(zip(rng.sample(range(10**6), len(texts)), texts, strict=True))
    # one tree, so that a pair dealt to different blocks does not meet elsewhere
    found = near.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), recall=0.5).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == all_pairs(rows)


def test_comparisons_grow_with_a_template_s_pages(spark, monkeypatch):
    """Pages that share one long passage: twice as many take about twice the comparisons, not four or eight times."""
    monkeypatch.setattr(near, "BRANCH_LIMIT", 128)
    rng = random.Random(7)
    passage = [str(rng.random()) for _ in range(150)]

    branches, seen = near._branches, []

    def counted(*args):
        nodes, large = branches(*args)
        seen.append(nodes.groupBy("node").count().selectExpr("sum(count * count)").first()[0])
        return nodes, large
    monkeypatch.setattr(near, "_branches", counted)
    for pages in (1000, 2000):
        rows = [(i, " ".join(passage + [str(rng.random()) for _ in range(50)])) for i in range(pages)]
        found = near.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
        assert all(r.kept for r in found)
    assert seen[1] < 3 * seen[0] < 3 * 10 * 1000 ** 2 / 2


def test_repeated_rows_and_missing_ids(spark):
    rows = [(5, "one two three four five six"), (5, "one two three four five six"), (3, "ONE two three four five six"),
            (None, "one two three four five six"), (None, None)]
    found = near.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or -1, r.component_id or -1, r.kept) for r in found) == [
        (-1, -1, True), (-1, -1, True), (3, 3, True), (5, 3, False), (5, 3, False)]


def test_documents_with_missing_or_repeated_ids_stay(spark):
    rows = [(9, "one two three four five six"), (4, "ONE two three four five six"), (4, "seven eight nine ten eleven twelve"),
            (4, "seven eight nine ten eleven twelve"), (4, None), (None, "red green blue"), (None, "black white grey")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = jobs.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted({r for r in rows if r[0] != 9}, key=str)
