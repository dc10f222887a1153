"""Shared fixtures: one local Spark session and the test-table folders.

TEST_DATA_DIR names the folder holding sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from carelens.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session("carelens-tests", cores=4, shuffle_partitions=8,
                            checkpoint=tempfile.mkdtemp(prefix="carelens-tests-"))
    yield session
    session.stop()


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(_data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(_data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(_data_root(), "odd")
