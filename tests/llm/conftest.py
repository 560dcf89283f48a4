"""Fixtures for the corpus operators."""

import pytest

from tests.llm.corpus import DOCUMENTS_SCHEMA


@pytest.fixture(scope="session")
def frame(spark):
    """Return a DataFrame factory that defaults to the documents schema."""
    return lambda rows, schema=DOCUMENTS_SCHEMA: spark.createDataFrame(rows, schema)
