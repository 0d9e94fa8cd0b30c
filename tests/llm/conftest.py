import pytest

from tests.llm.support import Vocabulary
from winledger.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER


@pytest.fixture(scope="session")
def byte_bpe():
    return Vocabulary.named(BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def word_bpe():
    return Vocabulary.named(WORD_TOKENIZER)


@pytest.fixture(scope="session", params=["byte_bpe", "word_bpe"])
def any_bpe(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["small", "huge"])
def any_size(request):
    """Run a test with both broadcast joins (used for small tables) and salted joins (used for large tables)."""
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")
