"""Fixture for the sample corpus."""

from __future__ import annotations

import pandas as pd
import pytest


@pytest.fixture(scope="session")
def corpus(sample) -> pd.DataFrame:
    """The sample documents, sorted by id."""
    return sample.frame("documents")
