import pytest

from tests.llm import corpus
from tests.support import read_rows
from twinsift.llm.piece_model import PieceModel


@pytest.fixture(scope="session")
def model():
    return PieceModel.load()


@pytest.fixture(scope="session")
def documents(generated_dir):
    """Return generated documents followed by edge cases."""
    edge_cases = [
        corpus.make_document(10**6 + i, text)
        for i, text in enumerate(corpus.EDGE_CASE_TEXTS)
    ]
    return (
        read_rows(generated_dir, "documents")[:300]
        + edge_cases
        + [corpus.make_document(-7, "a b c", None, None)]
    )


@pytest.fixture(scope="session")
def corpus_dir(documents, tmp_path_factory):
    return corpus.write_documents(documents, tmp_path_factory.mktemp("corpus"))
