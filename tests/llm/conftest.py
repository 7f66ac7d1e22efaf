import pytest

from tests.llm.corpora import stored


@pytest.fixture(scope="session")
def corpus(recordings) -> str:
    return str(recordings / "sf0.01")


@pytest.fixture(scope="session")
def corpus_texts(corpus) -> list[tuple]:
    return stored(corpus, "documents", "doc_id", "text")
