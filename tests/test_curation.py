"""Proposals for the offence dictionary, their effect, the use of dictionary rows, and the export of chosen cases."""

import csv
import glob

import pytest

from helpers import same_rows
from legajo import jobs
from legajo.plans import builds
from legajo.session import output_path
from legajo.sources.tables import SCHEMAS


def dictionary(spark, rows):
    return spark.createDataFrame([(n, a, b, None, None, False, True) for n, a, b in rows], SCHEMAS["offence_dictionary"])


def test_export_has_the_linked_rows_of_the_chosen_cases(spark, odd):
    found = jobs.filtered_cases_export(spark, odd)
    chosen = jobs.facet_filter(spark, odd).select("row_id")
    linked = builds.linked_frame(builds.cases_frame(spark, odd), builds.resolutions_frame(spark, odd))
    assert same_rows(found, linked.join(chosen, "row_id").select(found.columns))
    files = glob.glob(output_path(spark, odd, "filtered_cases_csv") + "/*.csv")
    with open(files[0], encoding="utf-8", newline="") as f:
        assert next(csv.reader(f)) == linked.columns and len(linked.columns) == 46


def test_export_of_an_empty_choice_has_a_header(spark, odd):
    assert jobs.filtered_cases_export(spark, odd, years=[1999]).count() == 0
    files = glob.glob(output_path(spark, odd, "filtered_cases_csv") + "/*.csv")
    assert [open(f, encoding="utf-8").read().count("\n") for f in files] == [1]
