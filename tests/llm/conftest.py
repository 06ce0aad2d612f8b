import pytest

from tests.llm.support import Corpus


@pytest.fixture(scope="session")
def corpus(data_root):
    return Corpus(data_root / "sf0.01")
