import os

import pytest


@pytest.fixture(scope="session")
def folder(data_dir) -> str:
    """The smallest folder of tables."""
    return os.path.join(data_dir, "sf0.001")
