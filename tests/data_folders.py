"""Where the tests find their tables."""

import os


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]
