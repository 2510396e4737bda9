import os
from pathlib import Path

import pytest
from hypothesis import settings
from tokenizers import Tokenizer

settings.register_profile("repeatable", deadline=None, derandomize=True, database=None)
settings.load_profile("repeatable")


@pytest.fixture(scope="session")
def tokenizer_file():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name a folder of tokenizers")
    return Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json"


@pytest.fixture(scope="session")
def library(tokenizer_file):
    return Tokenizer.from_file(str(tokenizer_file))


@pytest.fixture(scope="session")
def ids_of(library):
    return lambda text: library.encode(text or "", add_special_tokens=False).ids
