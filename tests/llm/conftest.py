"""Fixtures for the corpus operator tests: the sample tables as lists of dicts."""

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_rows(sample):
    return lambda name: pq.read_table(f"{sample}/{name}.parquet").to_pylist()


@pytest.fixture(scope="session")
def documents(sample_rows):
    return sorted(sample_rows("documents"), key=lambda row: row["doc_id"])
