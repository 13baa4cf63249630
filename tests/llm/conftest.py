import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def large_sample_dir():
    """Return the path of a sample dataset with enough labels to fit a vocabulary."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")
