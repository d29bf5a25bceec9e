import pytest

from ledgerloom.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, read_table
from ledgerloom.llm.tokenizer import get_tokenizer_path


@pytest.fixture(scope="session")
def sample_texts(spark, sample_dir) -> dict[int, str]:
    return dict(
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )


@pytest.fixture(scope="session")
def byte_bpe() -> str:
    return get_tokenizer_path(BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def word_bpe() -> str:
    return get_tokenizer_path(WORD_TOKENIZER)
