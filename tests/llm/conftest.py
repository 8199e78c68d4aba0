import os

import pytest


@pytest.fixture(scope="session")
def vocab_dir():
    return os.environ["TOKENIZER_DIR"]
