"""Shared fixture for the corpus tables directory."""

import pytest


@pytest.fixture(scope="session")
def corpus_dir(sample_root):
    return str(sample_root / "sf0.01")
