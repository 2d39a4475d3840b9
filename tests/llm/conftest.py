import pytest
from tokenizers import Tokenizer

from marketbars.llm.tokenization import resolve_tokenizer_path
from marketbars.operators.joins import BROADCAST_THRESHOLD_CONF


@pytest.fixture(scope="session")
def encode():
    """Return a reference encoder that passes the whole text directly to the tokenizers library."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture
def no_broadcast(configure) -> None:
    """Disable broadcast joins to exercise the code paths for large lookup tables."""
    configure(BROADCAST_THRESHOLD_CONF, -1)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
