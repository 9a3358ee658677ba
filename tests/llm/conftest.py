import pytest
from tokenizers import Tokenizer

from tablewright.llm.pieces import read_tokenizer


@pytest.fixture(scope="session")
def encode():
    """Return a function that encodes text to token ids with the ``tokenizers`` library."""
    tokenizer = Tokenizer.from_str(read_tokenizer())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
