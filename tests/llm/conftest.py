import pytest

from tests.llm.samples import make_empty_dataset, make_edge_case_dataset


@pytest.fixture(scope="session")
def odd_data(small_data, tmp_path_factory) -> str:
    return make_edge_case_dataset(small_data, tmp_path_factory.mktemp("odd-corpus"))


@pytest.fixture(scope="session")
def empty_data(small_data, tmp_path_factory) -> str:
    return make_empty_dataset(small_data, tmp_path_factory.mktemp("empty-corpus"))
