"""Fixtures for the sample corpus."""

import pandas as pd
import pytest


@pytest.fixture(scope="session")
def corpus_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def corpus(corpus_dir) -> pd.DataFrame:
    """Return the sample documents left-joined with their labels."""
    documents, labels = (
        pd.read_parquet(f"{corpus_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    return documents.merge(labels, how="left")
