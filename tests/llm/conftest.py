import pytest

from yieldloom.llm.vocabulary import load_vocabulary


@pytest.fixture(scope="session")
def vocabulary(spark):
    return load_vocabulary(spark)
