"""Quality rules and benchmark search against plain Python, on made-up texts."""

import re
from collections import Counter

from legajo.llm import decontamination, jobs, quality_rules


def figures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    repeated = {k for i in range(len(words) - 2) if runs[tuple(words[i:i + 3])] > 1 for k in (i, i + 1, i + 2)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


CLEAN = " ".join(f"word{i} follows" for i in range(60))
TEXTS = [None, "", " \n\t ", "a b a b a b a", "x y z\nx y z\n\nx y z", CLEAN, CLEAN.upper(), CLEAN.replace(" ", "*** "),
         "é 你 😀 " * 20, "a\x0bb\x0cc d", "same " * 300, " ".join(f"{i}" for i in range(9000)) + " 1 2 3 4"]


def test_figures_and_verdicts(texts):
    rows = {r.doc_id: r for r in quality_rules.judge(texts(TEXTS)).collect()}
    for i, text in enumerate(TEXTS):
        r, want = rows[i], figures(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
    assert rows[5].kept and not rows[6].kept and not rows[7].kept


def test_order_does_not_change_the_verdict(texts, monkeypatch):
    def verdicts():
        return {r.doc_id: r.kept for r in quality_rules.judge(texts(TEXTS)).collect()}
    want = verdicts()
    monkeypatch.setattr(quality_rules, "ordered", lambda sample, rules: rules[::-1])
    assert verdicts() == want


def test_leaks(spark, texts):
    items = spark.createDataFrame(
        [(7, "Which river runs through the old town of Brimley? The Askel."), (8, "Name the tallest tower ever built in Norwick. Gull tower."),
         (9, ""), (10, None)], "item_id long, text string")
    filler = " ".join(f"filler{i}" for i in range(500))
    values = [f"{filler} which river RUNS through the old town of Brimley? The Askel. {filler}", filler, None, "",
              "Which river runs through the old town of Brimley? Nobody knows.",
              "Name the tallest tower ever built in Norwick. Gull tower.\nWhich river runs through the old town of Brimley? The Askel."]
    found = decontamination.find_leaks(texts(values), decontamination.split_items(items)).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(0, 7), (5, 7), (5, 8)]


def test_leaked_documents_without_an_id_are_dropped(spark, tmp_path):
    question = "Which river runs through the old town of Brimley? The Askel."
    spark.createDataFrame([(7, question)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, question), (None, "clean"), (3, question), (3, "clean too"), (4, None)]
    kept = jobs.drop_leaks(spark, spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path)).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([rows[1], rows[3], rows[4]], key=str)


def test_scores_do_not_depend_on_the_number_of_indexes(spark, texts, monkeypatch):
    # made-up items that share words, so that term weights matter, and texts that hold most of one
    items = [(i, f"What did number {i} say about the {i % 7} red boats near town {i % 5}? It said word{i} and {i % 3} more.")
             for i in range(60)] + [(None, "An item without any number asks who came? Nobody came that day.")]
    table = decontamination.split_items(spark.createDataFrame(items, "item_id long, text string"))
    docs = texts([text.replace("boats", "ships") for _, text in items])

    def found():
        return {(r.doc_id, r.item_id): round(r.score, 9) for r in decontamination.find_leaks(docs, table).collect()}
    want = found()
    assert len(want) >= 61 and (60, None) in want
    monkeypatch.setattr(decontamination, "ITEMS_AT_ONCE", 9)
    assert found() == want


def test_stages_keep_every_column(spark, data_root, tmp_path):
    base = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{base}/documents.parquet").selectExpr(
        "*", "doc_id * 0.5 as score", "'w' as words", "-1 as n_words", "'k' as kept", "'r' as rejected", "'l' as lang_pred")
    for stage in (jobs.pass_rules, jobs.pass_language, jobs.drop_near_duplicates, jobs.drop_leaks):
        left = stage(spark, docs, base)
        assert left.columns == docs.columns
        assert left.exceptAll(docs).count() == 0 and left.count() > 50
