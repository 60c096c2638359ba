"""One small session for the training-data operators."""

from __future__ import annotations

import tempfile

import pytest


@pytest.fixture(scope="session")
def spark():
    from opsmart.llm.queries import prepare
    from opsmart.session import build_session

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session("llm-tests", master="local[4]", **{
        "spark.sql.shuffle.partitions": "4", "spark.checkpoint.dir": folder, "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    prepare(session)
    return session
