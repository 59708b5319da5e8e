"""Held-out accuracy of the classifiers on the given tables, and odd rows."""

import os
import random

import pytest
from pyspark.sql import functions as F

from legajo.llm import jobs, language, toxicity
from legajo.llm.labelled import sample_texts


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.01")


def recalls(spark, base, scores, label):
    """Share of held-out documents of label 0, and of label 1, that are found."""
    labels = spark.read.parquet(f"{base}/labels.parquet")
    found = scores.filter("held_out").join(labels, "doc_id").groupBy(label).agg(
        F.avg((F.col("predicted") == F.col(label)).cast("int")).alias("found")).collect()
    return [r.found for r in sorted(found)]


def test_toxicity(spark, base):
    clean, toxic = recalls(spark, base, jobs.toxicity_scores(spark, base), "toxic")
    assert clean > 0.95 and toxic > 0.7


def test_quality(spark, base):
    bad, good = recalls(spark, base, jobs.quality_scores(spark, base), "quality")
    assert good > 0.95 and bad > 0.6


def test_misspellings_never_learned_count_as_toxic(spark, texts):
    rng = random.Random(6)
    plain = [made_up(rng, "aeioulmnrst", 40) for _ in range(300)]
    # made up for the test: an invented insult in every toxic text
    rows = [(i, t + (" you zorgwank " if i % 3 == 0 else " you friend ") + t[:20], int(i % 3 == 0)) for i, t in enumerate(plain)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(labelled, labelled)
    other = [made_up(rng, "aeioulmnrst", 40) for _ in range(20)]
    found = toxicity.score(texts([t + " you zorgwannk" for t in other] + other), model).collect()
    scores = {r.doc_id: r.score for r in found}
    assert sum(scores[i] > scores[i + 20] for i in range(20)) >= 19


def test_sample_is_bounded_and_needs_no_text_to_choose(spark):
    copies = spark.createDataFrame([(i, "one boilerplate text") for i in range(500)] + [(500, None), (501, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(502)] + [(900, 1), (None, 1), (3, None)], "doc_id long, good int")
    found = sample_texts(copies, labels, "good", 30)
    assert 50 <= len(found) <= 60 and found.groupby("label").size().max() <= 30
    assert len(sample_texts(copies, labels, "good", 30, max_bytes=200)) == 10
    assert sample_texts(copies.limit(0), labels, "good", 30).empty


def test_language(spark, base):
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "lang")
    found = jobs.languages(spark, base).filter("held_out").join(docs, "doc_id")
    assert found.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.97


def made_up(rng, letters, words):
    """Text of invented words, made up for the test."""
    parts = ["".join(rng.choices(letters, k=rng.choice([2, 3]))) for _ in range(60)]
    return " ".join("".join(rng.choices(parts, k=rng.choice([1, 2, 3]))) for _ in range(words))


def test_unlearned_languages_are_rejected(spark, base, texts):
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text", "lang")
    rng = random.Random(4)
    foreign = [made_up(rng, letters, words) for words in (300, 1000, 5000)
               for letters in ("абвгдежзиклмнопрстуя", "αβγδεζηθικλμνοπρστυω", "aaäeiiklmnoöpstuuvyy")]
    model = language.fit(docs.filter("doc_id % 2 = 0"))
    assert all(r.rejected for r in language.identify(texts(foreign), model).collect())
    known = language.identify(docs.filter("doc_id % 2 = 1"), model)
    assert known.agg(F.avg(F.col("rejected").cast("int"))).first()[0] < 0.01
    # a real language left out of the labelled texts
    fewer = language.fit(docs.filter("lang <> 'de'"))
    german = language.identify(docs.filter("lang = 'de' and length(text) > 1000"), fewer)
    assert german.agg(F.avg(F.col("rejected").cast("int"))).first()[0] > 0.9


def test_odd_rows(spark, texts):
    rows = [("the cat and the dog", "en"), ("der Hund und die Katze", "de")] * 5
    learned = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, lang string")
    model = language.fit(learned)
    found = language.identify(texts([None, "", "12 !?", "the dog", "x" * 3_000_000]), model).collect()
    assert [(r.lang_pred, r.rejected) for r in found[:4]] == [("und", True)] * 3 + [("en", False)]
    assert language.identify(texts([]), model).count() == 0
    nothing = toxicity.fit(learned, learned.withColumn("toxic", F.lit(0)))
    assert all(0 <= r.score < 0.7 for r in toxicity.score(texts([None, "", "a"]), nothing).collect())
