"""Rows made up for the tests of the training-data operators."""

from __future__ import annotations

import random

import pytest

from remitlake.llm.staging import ship_library


@pytest.fixture(scope="session", autouse=True)
def library(spark):
    ship_library(spark)


@pytest.fixture
def prose():
    """Makes ``n`` words from a seed; different seeds share few five-word runs."""
    def make(seed: int, n: int) -> list[str]:
        rng = random.Random(seed)
        return ["".join(rng.choice("aeioustrnl") for _ in range(rng.randint(2, 9))) for _ in range(n)]
    return make
