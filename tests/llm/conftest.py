"""Fixtures for the corpus operators."""

import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from tests.llm.corpora import EDGE_CASE_ROWS, EDGE_CASE_SCHEMA
from tests.support import read_rows
from veilframe.runtime import create_local_table

# Generate deterministic examples and disable timing checks, since Spark may put the machine under heavy load.
settings.register_profile(
    "steady",
    deadline=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("steady")


@pytest.fixture
def corpus(spark):
    """Return a factory that builds a documents DataFrame from an id-to-text dict or a list of texts."""

    def create_corpus(texts):
        rows = texts.items() if isinstance(texts, dict) else enumerate(texts)
        return create_local_table(spark, rows, "doc_id long, text string")

    return create_corpus


@pytest.fixture
def odd_docs(spark):
    return create_local_table(spark, EDGE_CASE_ROWS, EDGE_CASE_SCHEMA)


@pytest.fixture(scope="session")
def sample_texts(small):
    return {row["doc_id"]: row["text"] for row in read_rows(small, "documents")}


@pytest.fixture(scope="session")
def tokenizer_dir():
    return Path(os.environ["TOKENIZER_DIR"])
