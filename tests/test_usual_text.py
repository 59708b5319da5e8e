"""Usual text takes a shorter way through trimming, ids and splitting; both ways agree."""

import pytest
from pyspark.sql import functions as F

from legajo.functions.dates import parse_iso_timestamp
from legajo.functions.identifiers import classify_case_id
from legajo.functions.text import WHITE_SPACE, clean_text, collapse_spaces, fold_accents, match_key, unicode_trim
from legajo.operators.cases import clean_register
from legajo.sources.tables import SCHEMAS
from legajo.operators.rulings import split_parts


def _each(spark, values, use):
    rows = spark.createDataFrame(list(enumerate(values)), "i int, s string").select("i", use(F.col("s")).alias("v"))
    return [r.v for r in rows.orderBy("i").collect()]


def test_trim_at_either_end(spark):
    values = [None, "", "a", "é", "~", " "] + [f"{a}x é{b}" for a in ("", *WHITE_SPACE) for b in ("", "!", *WHITE_SPACE)]
    assert _each(spark, values, unicode_trim) == [v and v.strip(WHITE_SPACE) for v in values]


def test_collapse_spaces(spark):
    values = ["a b", "a  b", "a \t b", "\ta\n b ", " ", "  ", None]
    assert _each(spark, values, collapse_spaces) == ["a b", "a b", "a b", " a b ", " ", " ", None]


def test_fold_letters_that_become_several(spark):
    assert _each(spark, ["Ĳáñ", "á½", "éñ", "ﬁ€", "plain"], fold_accents) == ["IJan", "a1⁄2", "en", "ﬁ€", "plain"]


@pytest.mark.parametrize("typed, kind", [
    ("PP-14-03-001393-20/00", "estandar"), ("14-03-001393-20/00", "estandar"), (" 14-03-001393-20/00\n", "estandar"),
    ("PP 14-03-001393-20/00", "estandar"), ("PP-14-03-001393-20/0", "pp_malformada"), ("14-03-001393-20/000", "externa"),
    ("AM-14-03-001393-20/00", "amparo"), (None, "nulo"), (" ", "nulo"),
])
def test_case_ids(spark, typed, kind):
    assert _each(spark, [typed], classify_case_id) == [kind]


def test_split_parts_compiles(spark):
    """Cells are split without a step that runs interpreted, also at the edges and around empty parts."""
    values = [" / a", "a - - b", " a , ,b ,", "é\u00a0/\u00a0b\u2003", "a Y b y", ",", "a/b - c"]
    assert _each(spark, values, split_parts) == [
        ["a"], ["a", "- b"], ["a", "b"], ["é", "b"], ["a", "b y"], [], ["a/b", "c"]]
    plan = spark.createDataFrame([("a",)], "v string").select(split_parts(F.col("v")))
    assert "lambda" not in plan._jdf.queryExecution().analyzed().toString()


def test_split_parts(spark):
    values = ["captura", " captura ", "captura, Rebeldía", "a Y b", "a/b", "a / b", "", ",", None]
    assert _each(spark, values, split_parts) == [
        ["captura"], ["captura"], ["captura", "Rebeldía"], ["a", "b"], ["a/b"], ["a", "b"], [], [], None]


def test_usual_words_are_cleaned_like_others(spark):
    letters = "".join(map(chr, range(0xA1, 0x180)))
    values = ["robo", "Elevación A JUICIO", "DAÑO", "a  b", " a", "a\u00a0b", "robo.", "straße", "", " ", None, *letters]
    # a bracket at the end keeps text from being told as usual; it goes after cleaning
    assert _each(spark, values, clean_text) == _each(spark, [v and v + "]" for v in values], clean_text)
    assert _each(spark, values[:7], match_key) == ["robo", "elevacion a juicio", "dano", "a b", "a", "a b", "robo"]


def test_dates_of_any_shape(spark):
    values = ["2023-02-28", "2023-02-30", "2023-02-28T10:11:12", "2023-02-28 10:11:60", "0999-01-01", "2023-02-28 25:00:00",
              "2023-2-8", "", None]
    assert _each(spark, values, lambda c: parse_iso_timestamp(c).cast("string")) == [
        "2023-02-28 00:00:00", None, "2023-02-28 10:11:12", "2023-02-28 10:12:00", "0999-01-01 00:00:00", None, None, None, None]


def test_usual_offences_are_rewritten_by_compiled_steps(spark):
    """Only text that a rule or a longer cleaning changes may reach the steps inside ``transform``."""
    rows = spark.range(1).select(*[F.col("id").cast(f.dataType).alias(f.name) for f in SCHEMAS["case_intake"]])
    plan = clean_register(rows)._jdf.queryExecution().optimizedPlan().toString()
    assert "transform(" in plan and "get(transform(" not in plan.replace("ELSE get(transform(", "").replace("THEN get(transform(", "")
