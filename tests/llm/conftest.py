import pytest

from tests.llm.support import EDGE_CASE_TEXTS, write_corpus
from tests.support import get_dataset_path


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    benchmark_items = [
        (7, "Alpha beta"),
        (10, "one two"),
        (9, EDGE_CASE_TEXTS[-2]),
        (11, None),
        (12, " ?! "),
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd-corpus"), EDGE_CASE_TEXTS, benchmark_items
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"), [], [])


@pytest.fixture(params=["sample", "odd", "empty"])
def corpus(request) -> str:
    if request.param == "sample":
        return get_dataset_path("sf0.001")
    return request.getfixturevalue(f"{request.param}_corpus")
