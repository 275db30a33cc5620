import pytest

from tests.llm.corpora import write_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_corpus(tmp_path_factory.mktemp("corpus"))


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_corpus(tmp_path_factory.mktemp("corpus"), empty=True)


@pytest.fixture(params=["data_dir", "odd_corpus"])
def corpus(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample tables and the synthetic edge-case corpus."""
    return request.getfixturevalue(request.param)
