"""Contract enforcement stops a write and leaves earlier output in place."""

import os
import tempfile

import pytest
from legajo.operators.linkage import LINK_COLUMNS
from legajo.plans.builds import full_run

from legajo.session import output_path


def test_output_path_of_an_address_ignores_the_working_folder(spark, monkeypatch, tmp_path):
    before = output_path(spark, "store://bucket/registers", "cases")
    monkeypatch.chdir(tmp_path)
    assert output_path(spark, "store://bucket/registers/", "cases") == before


def test_full_run(spark, small):
    stages = sorted(full_run(spark, small).collect(), key=lambda r: r.orden)
    assert [s.stage for s in stages] == ["cases", "resolutions", "linkage", "reconciliation"]
    assert all(s.ok and s.filas > 0 for s in stages)
