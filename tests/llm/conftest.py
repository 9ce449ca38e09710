import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir():
    path = os.environ.get("TOKENIZER_DIR")
    if not path:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizers")
    return path
