"""Corpus and vocabulary fixtures for the LLM tests."""

from __future__ import annotations

import pytest

from lakesmelt.llm.queries import load_default_vocabulary
from lakesmelt.llm.vocabulary import Vocabulary
from tests import odd_lake
from tests.llm import odd_corpus


@pytest.fixture(scope="session")
def awkward_corpus(sample_lake: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    return odd_lake.write(
        odd_corpus.tables(), sample_lake, tmp_path_factory.mktemp("awkward_corpus")
    )


@pytest.fixture(scope="session")
def empty_corpus(sample_lake: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    return odd_lake.write(
        dict.fromkeys(odd_corpus.tables(), []),
        sample_lake,
        tmp_path_factory.mktemp("empty_corpus"),
    )


@pytest.fixture(params=["sample_lake", "awkward_corpus", "empty_corpus"])
def corpus(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return load_default_vocabulary()
