"""Shared fixtures: one local Spark session and the test tables folders."""

from __future__ import annotations

import os

import pytest

from compare import data_root
from lectern.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", 8, "lectern-tests")
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")
