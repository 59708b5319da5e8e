"""Licence names against a search of every place, and notices with changed words."""

import random
import re

import pytest

from legajo.llm.licenses import LICENCE_NAMES, LICENCE_NOTICES, Template, find_licences

PHRASES = {"mit license": 0, "apache license": 1, "general public license": 2}
# made-up text: parts of licence names among other words, with odd marks between them
PARTS = ["mit", "MIT License", "license", "apache", "Apache-License", "general", "public", "GNU General Public License.",
         "general public", "x", "é", "the", "2.0", "\n", "mit_license", "mitlicense", "Mit, license"]


def places(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
                       re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = [(i, k, len(p.split())) for p, k in PHRASES.items() for i in range(len(words))
             if words[i:i + len(p.split())] == p.split()]
    return len(words), sorted(found)


def test_names_equal_a_search_of_every_place(spark, texts):
    rng = random.Random(2)
    values = [" ".join(rng.choices(PARTS, k=rng.randrange(40))) for _ in range(500)]
    values += [None, "", "mit", "license", "mit license " * 4000, "x " * 50_000 + "apache license"]
    rows = find_licences(texts(values), LICENCE_NAMES).collect()
    assert len(rows) == len(values)
    for r in rows:
        assert (r.n_words, [(s.start, s.template, s.length) for s in r.spans]) == places(values[r.doc_id])
        assert all(s.covered == 1 for s in r.spans)


def test_changed_notices_are_found_once(spark, texts):
    notice = next(t for t in LICENCE_NOTICES if t.notice and t.label == "mit").text
    words = notice.split()
    # one word left out, two put in, one changed: made up for the test
    changed = words[:10] + words[11:30] + ["really", "and"] + words[30:50] + ["tool"] + words[51:]
    values = [f"before {notice} after", f"a b {' '.join(changed)}", " ".join(words[:20]), " ".join(sorted(words)),
              f"{notice} and again {notice}"]
    rows = {r.doc_id: r.spans for r in find_licences(texts(values), LICENCE_NOTICES).collect()}
    assert [(s.label, s.start, s.covered) for s in rows[0]] == [("mit", 1, 1.0)]
    assert [(s.label, s.start) for s in rows[1]] == [("mit", 2)] and 0.7 < rows[1][0].covered < 1
    assert rows[2] == rows[3] == []
    assert [s.label for s in rows[4]] == ["mit", "mit"]


def test_repeated_rows_and_empty_tables(spark, texts):
    one = texts(["the mit license"])
    assert [len(r.spans) for r in find_licences(one.union(one), LICENCE_NAMES).collect()] == [1, 1]
    assert find_licences(one.limit(0), LICENCE_NAMES).count() == 0
    with pytest.raises(ValueError):
        find_licences(one, [Template("x", "word")])
