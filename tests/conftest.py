"""Shared fixtures: one local Spark session and the folders of the input tables.

TEST_DATA_DIR names the folder holding sf0.001, sf0.01 and sf0.1 (and the
small ``odd`` copy with nulls and repeated keys, when present).
"""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if REPO not in sys.path:
    sys.path.insert(0, REPO)
TESTS = os.path.dirname(os.path.abspath(__file__))
if TESTS not in sys.path:
    sys.path.insert(0, TESTS)

DATA = os.environ["TEST_DATA_DIR"]
SF0001 = os.path.join(DATA, "sf0.001")
SF001 = os.path.join(DATA, "sf0.01")


def _odd_dir() -> str | None:
    for cand in (os.path.join(DATA, "odd"), os.path.join(os.path.dirname(DATA.rstrip("/")), "odd")):
        if os.path.exists(os.path.join(cand, "captures.parquet")):
            return cand
    return None


ODD = _odd_dir()


@pytest.fixture(scope="session")
def spark():
    from pagemill import session as sess

    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    s = sess.build_session(
        "local[4]",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": os.path.join(scratch, "checkpoint"),
        },
    )
    s.sparkContext.setLogLevel("ERROR")
    sess.shared_dir(s)
    sess.ship_package(s, scratch)
    yield s
    s.stop()


@pytest.fixture(scope="session")
def scratch(spark):
    from pagemill import session as sess

    return sess.shared_dir(spark)


def table_dirs() -> list[str]:
    dirs = [SF001]
    if ODD:
        dirs.append(ODD)
    return dirs
