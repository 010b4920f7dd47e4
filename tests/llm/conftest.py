import os

import pytest


@pytest.fixture(scope="session")
def large_dir(small_dir) -> str:
    return os.path.join(os.path.dirname(small_dir), "sf0.1")
