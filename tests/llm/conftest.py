"""Shared fixtures for the sample corpus."""

from pathlib import Path

import pandas as pd
import pytest


@pytest.fixture(scope="session")
def corpus_dir(sample_data: Path) -> str:
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="session")
def corpus(corpus_dir: str) -> pd.DataFrame:
    return pd.read_parquet(f"{corpus_dir}/documents.parquet").set_index("doc_id")
