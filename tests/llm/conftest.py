import os

import pytest

from tests.feeds import create_df
from tests.llm.corpora import SCHEMA, make_edge_case_rows, add_conflicting_columns


@pytest.fixture(scope="session")
def corpus(test_data):
    return os.path.join(test_data, "sf0.01")


@pytest.fixture
def odd_documents(spark):
    return add_conflicting_columns(create_df(spark, SCHEMA, make_edge_case_rows()))


@pytest.fixture
def no_documents(spark):
    return create_df(spark, SCHEMA, [])
