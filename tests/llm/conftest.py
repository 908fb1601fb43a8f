import pytest

from shelfweld.llm import steps
from tests.support import read_rows


@pytest.fixture(scope="session")
def sample_folder(sample_data):
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="session")
def sample_texts(sample_folder):
    return [
        (row["doc_id"], row["text"]) for row in read_rows(sample_folder, "documents")
    ]


@pytest.fixture
def everything_hot(monkeypatch):
    """Salt every key with more than two rows."""
    monkeypatch.setattr(steps, "HOT_ROWS", 2)
