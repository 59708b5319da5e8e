"""Judges web captures by the list entries that were in force when they were fetched.

Lists change over time. Dated entries become validity intervals, and an as-of
join finds, for every capture and every domain above its host, the entry in
force on the day of the fetch. Captures are first reduced to distinct pairs of
a domain and a day, so a host with a third of all captures costs no more than
its days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def host_of(url):
    """Lower-case host of a web address, without user, port and trailing dot; null if it has none."""
    host = F.lower(F.regexp_extract(url, r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+?)\.?(?:[:/?#]|\s*$)", 1))
    return F.when(host != "", host)


def intervals(entries: DataFrame) -> DataFrame:
    """Rows (domain, action, valid_from, valid_to) from dated entries (domain, day, action).

    An entry holds until the domain's next one, whose day is outside the
    interval; the last one has no end. Of several on one day the last in
    alphabetical order of ``action`` holds. Entries that lack a value are left out.
    """
    daily = (entries.select(F.lower("domain").alias("domain"), F.to_date("day").alias("valid_from"), "action").dropna()
             .groupBy("domain", "valid_from").agg(F.max("action").alias("action")))
    order = Window.partitionBy("domain").orderBy("valid_from")
    return daily.withColumn("valid_to", F.lead("valid_from").over(order))


def judge(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """``captures`` with ``host``, ``matched_domain``, ``action``, ``listed_since`` and ``kept``.

    ``captures`` has ``url`` and ``fetched`` (a date or time). The entry of the
    longest matching domain decides: ``block`` drops the capture, ``allow``
    keeps it, and ``remove`` ends an earlier entry so that a shorter domain may
    decide. Captures without a host or a fetch time match nothing and are kept.
    Repeated rows are judged alike. Columns with the names added are replaced.
    """
    captures = captures.withColumns({"host": host_of(F.col("url")), "_day": F.to_date("fetched")})
    labels = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)),
                        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    seen = captures.select("host", "_day").dropna().distinct()
    asked = seen.select("host", "_day", F.explode(above).alias("domain"))
    known = intervals(entries)
    # as-of join: in a domain's order of days, the newest interval begun so far
    began = F.struct("action", "valid_from", "valid_to")
    timeline = (known.select("domain", F.col("valid_from").alias("_day"), began.alias("entry"))
                .unionByName(asked.select("domain", "_day").distinct(), allowMissingColumns=True))
    # an entry sorts before the questions of its own day
    order = Window.partitionBy("domain").orderBy("_day", F.col("entry").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    answers = (timeline.withColumn("found", F.last("entry", ignorenulls=True).over(order))
               .filter("entry is null and found is not null and found.action <> 'remove'")
               .filter("found.valid_to is null or _day < found.valid_to").select("domain", "_day", "found"))
    verdicts = (asked.join(answers, ["domain", "_day"])
                .groupBy("host", "_day").agg(F.max(F.struct(F.length("domain"), "domain", "found")).alias("best"))
                .select("host", "_day", F.col("best.domain").alias("matched_domain"),
                        F.col("best.found.action").alias("action"), F.col("best.found.valid_from").alias("listed_since")))
    captures = captures.drop("matched_domain", "action", "listed_since", "kept")
    return (captures.join(verdicts, ["host", "_day"], "left").drop("_day")
            .withColumn("kept", F.coalesce(F.col("action") != "block", F.lit(True))))
