"""Rulings from a workbook of an unknown name stop every job that counts them."""

import os
import shutil
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from legajo import jobs


@pytest.fixture(scope="module")
def renamed(small):
    folder = tempfile.mkdtemp(prefix="legajo-renamed-")
    for name in os.listdir(small):
        shutil.copyfile(os.path.join(small, name), os.path.join(folder, name))
    path = os.path.join(folder, "ruling_rows.parquet")
    rows = pq.read_table(path)
    names = rows.column("source_file").to_pylist()
    names[3] = "j0001/made_up_name.xlsx"
    pq.write_table(rows.set_column(rows.schema.get_field_index("source_file"), "source_file", pa.array(names)), path)
    return folder


@pytest.mark.parametrize("job", [jobs.case_metrics, jobs.ruling_metrics_stream, jobs.current_file_refresh])
def test_job_stops(spark, renamed, job):
    with pytest.raises(PySparkException, match="unknown ruling workbook"):
        job(spark, renamed).count()


def test_full_run_reports_the_stage(spark, renamed):
    stages = jobs.register_full_run(spark, renamed).orderBy("orden").collect()
    assert [(r.stage, r.ok) for r in stages] == [("cases", True), ("resolutions", False)]
    assert stages[-1].filas is None


def test_two_leading_offences_when_one_is_shown(spark, small):
    shown = jobs.top_offences(spark, small, top_n=1).collect()
    assert len(shown) == 1
    assert shown[0].pct_top2 == jobs.top_offences(spark, small, top_n=5).first().pct_top2
