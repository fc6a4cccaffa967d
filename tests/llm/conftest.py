"""Shared fixtures for the corpus operator tests."""

import pytest

from tillworks.llm.queries import load_default_vocabulary

pytest.register_assert_rewrite("tests.llm.support")


@pytest.fixture(scope="session")
def vocabulary():
    return load_default_vocabulary()
