"""Shared fixtures: one local Spark session and the folder of test tables.

The table folder (holding sf0.001, sf0.01 and sf0.1) comes from the
TEST_DATA_DIR environment variable; there is no default.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from parcela.session import build_session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="parcela-test-")
    session = build_session(
        "local[4]",
        "parcela-tests",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": checkpoints,
        },
    )
    session.sparkContext.setCheckpointDir(checkpoints)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def workdir() -> str:
    return tempfile.mkdtemp(prefix="parcela-run-")


def rows(df, cols=None):
    """Sorted plain tuples of a DataFrame's rows (NaN made comparable)."""
    import math

    def norm(v):
        if isinstance(v, float) and math.isnan(v):
            return "NaN"
        return v

    data = df.select(*cols).collect() if cols else df.collect()
    return sorted((tuple(norm(v) for v in r) for r in data), key=repr)
