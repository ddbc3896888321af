"""The session and data folder of the other suites; tests here build small rows of their own."""
import os

import pytest

from tests.conftest import data_dir, spark


@pytest.fixture(scope="session")
def bpe_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
