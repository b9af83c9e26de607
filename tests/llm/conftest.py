import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus_data():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def corpus_texts(corpus_data):
    """Return a mapping of document ID to text for the test corpus."""
    table = pq.read_table(Path(corpus_data) / "documents.parquet").to_pydict()
    return dict(zip(table["doc_id"], table["text"], strict=True))
