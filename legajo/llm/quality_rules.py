"""Quality rules as a short-circuit cascade of column expressions.

Every document gets a few base figures; documents that pass the base rule run
through further rules one after the other, and the first rule that rejects a
document ends its evaluation. Which rule runs first changes only the cost, not
the verdict, so the order is measured: on a bounded sample each rule's time and
share of rejections are taken, and rules that reject most per second go first.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from legajo.functions.frames import pass_through
from legajo.llm.storage import Workspace

SPACES = r"[\x20\x09-\x0D]+"
NOT_SYMBOLS = r"[^#*$%&|<>]+"

#: rows on which rule times and rejections are measured
SAMPLE_ROWS = 2000

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


@dataclass(frozen=True)
class Rule:
    """``rejects`` is true for a document to drop; it may read ``text``,
    ``words`` and the base figures."""

    name: str
    rejects: Column


def default_rules() -> list[Rule]:
    text, words, n_words = F.col("text"), F.col("words"), F.col("n_words")
    letters = F.regexp_replace(text, r"[^\p{L}]+", "")
    capitals = F.regexp_replace(text, r"[^\p{Lu}]+", "")
    ends = F.size(F.filter(words, lambda w: w.rlike(r"[!?]{2,}$")))
    same_as_last = F.size(F.filter(words, lambda w, i: w == F.get(words, i - 1)))
    return [
        Rule("symbols", 10 * F.col("n_symbols") > n_words),
        Rule("word_length", (F.col("word_chars") > 20 * n_words) | (F.col("word_chars") < 2 * n_words)),
        Rule("repeated_lines", 2 * F.col("n_dup_lines") > F.size(F.split(text, "\n"))),
        Rule("capitals", 2 * F.length(capitals) > F.length(letters)),
        Rule("shouting", 5 * ends > n_words),
        Rule("stutter", 5 * same_as_last > n_words),
        Rule("few_letters", 2 * F.length(letters) < F.col("word_chars")),
    ]


def with_figures(docs: DataFrame) -> DataFrame:
    """``docs`` with ``words`` and the base figures; a null text has no words.

    ``n_repeat_words`` counts the words lying in a run of three words that
    occurs at least twice in the text. Runs are compared by 64-bit hashes: only
    texts in which two hashes agree are sorted to find the positions.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    words, runs, lines = F.col("words"), F.col("_runs"), F.col("_lines")
    docs = pass_through(docs, {"words": F.filter(F.split(text, SPACES), lambda w: w != "")})
    docs = pass_through(docs, {
        "n_words": F.size(words).cast("long"),
        "word_chars": F.length(F.array_join(words, "")).cast("long"),
        "n_symbols": F.length(F.regexp_replace(text, NOT_SYMBOLS, "")).cast("long"),
        "_lines": F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")),
        "_runs": F.transform(F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
                             lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2))),
    })
    repeated = F.size(F.array_distinct(runs)) < F.size(runs)
    return pass_through(docs, {
        "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
        "n_repeat_words": F.when(repeated, _words_in_repeated(runs)).otherwise(F.lit(0).cast("long")),
    }).drop("_lines", "_runs")


def _words_in_repeated(runs: Column) -> Column:
    placed = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def starts(found: Column) -> Column:
        """Positions of runs whose neighbour in hash order is equal."""
        twice = F.filter(found, lambda x, k: F.coalesce(F.get(found, k - 1)["h"] == x["h"], F.lit(False))
                         | F.coalesce(F.get(found, k + 1)["h"] == x["h"], F.lit(False)))
        return F.sort_array(F.transform(twice, lambda x: x["i"]))

    def covered(at: Column) -> Column:
        """Words covered by runs of three that start at these positions."""
        zero = F.struct(F.lit(-3).alias("last"), F.lit(0).cast("long").alias("n"))
        return F.aggregate(at, zero, lambda a, p: F.struct(
            p.alias("last"), (a["n"] + F.least(F.lit(3), p - a["last"])).alias("n")), lambda a: a["n"])

    # a one-element array binds the sorted runs once instead of once per use
    return F.transform(F.array(placed), lambda found: covered(starts(found)))[0]


def base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def ordered(sample: DataFrame, rules: list[Rule]) -> list[Rule]:
    """Rules by rejections per second on ``sample``, highest first.

    Each rule runs twice and the second run counts, so compiling is left out.
    The time of a pass that only reads the rows is taken off.
    """
    def run(rejects: Column) -> tuple[float, int]:
        began = time.perf_counter()
        found = sample.agg(F.count_if(rejects)).first()[0]
        return time.perf_counter() - began, found

    for r in rules:
        run(r.rejects)
    idle, _ = run(F.col("n_words") < 0)
    rates = {}
    for r in rules:
        seconds, rejected = run(r.rejects)
        rates[r.name] = rejected / max(seconds - idle, 1e-3)
    return sorted(rules, key=lambda r: (-rates[r.name], r.name))


def judge(docs: DataFrame, rules: list[Rule] | None = None, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``docs`` with the base figures, ``base_failed``, ``failed_rule`` and ``kept``.

    ``failed_rule`` is ``base``, the name of the first rule of the cascade that
    rejected the document, or null for a kept one. When several rules reject a
    document, which of them is named depends on the measured order; ``kept``
    does not. Null and empty texts have no words and fail the base rule.
    Columns of ``docs`` with the names added here are replaced. Needs ``text``;
    repeated rows are judged each on its own; an empty table stays empty.
    """
    rules = default_rules() if rules is None else rules
    figures = with_figures(docs)
    total = docs.count()
    if rules and total:
        share = min(1.0, sample_rows / total)
        sample = with_figures(docs.select("text").sample(share, seed=7)).filter(~base_failed()).repartition(1)
        rules = ordered(Workspace(docs.sparkSession, "rule-sample").write(sample, "figures"), rules)
    failed = F.when(F.col("base_failed"), F.lit("base"))
    for r in rules:
        failed = failed.when(r.rejects, F.lit(r.name))
    return (figures.withColumn("base_failed", base_failed())
            .withColumn("failed_rule", failed)
            .withColumn("kept", F.col("failed_rule").isNull())
            .drop("words"))
