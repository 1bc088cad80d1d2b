import pytest

from notchwork.sources.folders import create_local_df
from tests.llm.corpus import SCHEMA, edge_case_rows, with_internal_column_names


@pytest.fixture(scope="session")
def odd(spark):
    return with_internal_column_names(
        create_local_df(spark, edge_case_rows(), SCHEMA).coalesce(3)
    )


@pytest.fixture(scope="session")
def nothing(spark):
    return create_local_df(spark, [], SCHEMA)
