"""Replica audit and temporal lists on made-up rows."""

from datetime import date

from legajo.llm import fixity, url_lists


def test_audit_finds_every_difference(spark):
    columns = "archive string, offset long, record_id long, digest string"
    rows = [(f"a{i % 2}", i * 70_000, i, f"d{i}") for i in range(400)] + [(None, 1, 1, "x"), ("a0", None, 2, "x")]
    other = [r for r in rows if r[2] != 17]
    other = [(a, o, i, "broken" if i in (40, 399) else d) for a, o, i, d in other] + [("a9", 0, 900, "new")]
    one, two = spark.createDataFrame(rows, columns), spark.createDataFrame(other, columns)
    assert sorted((r.record_id, r.status) for r in fixity.audit(one, two).collect()) == [
        (17, "missing"), (40, "changed"), (399, "changed"), (900, "extra")]
    assert fixity.audit(one, one.union(one.limit(0))).count() == 0
    assert fixity.audit(one.limit(0), one.limit(0)).count() == 0


def test_lists_as_of_the_fetch(spark):
    entries = spark.createDataFrame(
        [("bad.example", date(2021, 1, 10), "block"), ("bad.example", date(2021, 3, 1), "remove"),
         ("good.bad.example", date(2021, 2, 1), "allow"), (None, date(2021, 1, 1), "block")], "domain string, day date, action string")
    captures = [("http://bad.example/x", date(2021, 1, 9)), ("http://BAD.example", date(2021, 1, 10)),
                ("https://u@www.bad.example:80/", date(2021, 2, 28)), ("http://bad.example", date(2021, 3, 1)),
                ("http://good.bad.example/", date(2021, 2, 2)), ("http://good.bad.example/", date(2021, 1, 20)),
                ("nonsense", date(2021, 1, 20)), (None, None), ("http://notbad.example", date(2021, 1, 20))]
    rows = spark.createDataFrame([(i, u, d) for i, (u, d) in enumerate(captures)], "id long, url string, fetched date")
    found = {r.id: r.kept for r in url_lists.judge(rows, entries).collect()}
    assert [i for i in sorted(found) if not found[i]] == [1, 2, 5] and len(found) == len(captures)
