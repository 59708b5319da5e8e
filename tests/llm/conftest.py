import os

import pytest

# Python workers import the package by this path; they inherit it from the session
ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
os.environ["PYTHONPATH"] = os.pathsep.join([ROOT, os.environ.get("PYTHONPATH", "")])


@pytest.fixture(scope="session")
def texts(spark):
    """Makes a table of documents, with columns whose names the operators also use."""
    def make(values):
        rows = [(i, v, "en", 1.5, "x") for i, v in enumerate(values)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, score double, kept string")
    return make
