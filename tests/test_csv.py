"""CSV export reads back to exactly the rows written."""

import os
import tempfile

from helpers import same_rows
from legajo import jobs
from legajo.sources.csv_io import read_csv, write_csv


def test_csv_round_trip_odd_text(spark):
    # made-up rows for the test: quotes, commas, tabs, line breaks, empty and null
    rows = [(1, 'say "hi", ok', "", None), (2, "a\tb\nc\r\nd", None, "x"), (3, "  padded  ", "é ñ", ""),
            (4, "\\N", "\\", "\\\\N \\")]
    df = spark.createDataFrame(rows, "id long, a string, b string, c string")
    path = os.path.join(tempfile.mkdtemp(prefix="legajo-csv-"), "t")
    write_csv(df, path)
    assert same_rows(read_csv(spark, path, df.schema), df)


def test_csv_files_stay_small(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="legajo-csv-"), "t")
    df = spark.range(0, 10, 1, 1)
    write_csv(df, path, rows_per_file=4)
    back = read_csv(spark, path, df.schema)
    assert len(back.inputFiles()) == 3
    assert same_rows(back, df)


def test_cases_csv_export(spark, odd):
    got = jobs.cases_csv_export(spark, odd)
    want = jobs.cases_build(spark, odd).select(*got.columns)
    assert same_rows(got, want)
