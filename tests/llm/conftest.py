"""A larger table folder for checks of learned models."""

from __future__ import annotations

import pytest

from tests.conftest import data_dir


@pytest.fixture(scope="session")
def large_dir() -> str:
    return data_dir("sf0.1")
