"""Shared fixtures: one local Spark session and the folder of test tables.

TEST_DATA_DIR names the folder that holds the ``sf0.001``, ``sf0.01``,
``sf0.1`` and ``odd`` table sets; it has no default.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from crmforge.session import get_session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="crmforge-tests-")
    session = get_session("local[4]", shuffle_partitions=4,
                          **{"spark.checkpoint.dir": scratch, "spark.driver.memory": "4g",
                             "spark.ui.showConsoleProgress": "false"})
    yield session
    session.stop()


def _rows_of(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(r[c] for c in cols) for r in df.collect()),
                  key=lambda t: tuple((v is None, str(v)) for v in t))


@pytest.fixture(scope="session")
def rows_of():
    """The rows of a DataFrame as sorted tuples, for order-free comparison."""
    return _rows_of
