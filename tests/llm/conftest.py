import os

import pytest


@pytest.fixture(scope="session")
def corpus_dir():
    """Return a data folder large enough to include duplicates, contamination and held-out labels."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
