import os
from pathlib import Path

import pytest

#: Tables with ordinary rows, and with nulls, repeated rows and repeated keys.
FOLDERS = ("sf0.01", "odd")

# Python workers import the package too.
os.environ["PYTHONPATH"] = os.pathsep.join([str(Path(__file__).resolve().parents[2]), os.environ.get("PYTHONPATH", "")])


@pytest.fixture(params=FOLDERS)
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture
def texts(spark):
    """Makes a table of documents from texts; ids are their places."""
    def make(*given, first=0):
        rows = [(first + n, t) for n, t in enumerate(given)]
        return spark.createDataFrame(rows, "doc_id long, text string")
    return make
