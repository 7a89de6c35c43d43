from __future__ import annotations

import pytest

from tests.llm.support import edge_case_rows, write_documents


@pytest.fixture(scope="session")
def awkward_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_documents(tmp_path_factory.mktemp("awkward-corpus"), edge_case_rows())


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_documents(tmp_path_factory.mktemp("empty-corpus"), [])


@pytest.fixture(params=["medium_dir", "awkward_corpus", "empty_corpus"])
def corpus(request: pytest.FixtureRequest) -> str:
    """Return a data directory, parametrized over typical, edge-case and empty corpora."""
    return request.getfixturevalue(request.param)
