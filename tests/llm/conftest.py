"""Fixtures for the corpus operators."""

import pytest
from pyspark.sql import DataFrame

from tests.llm.samples import EDGE_CASE_DOCUMENTS, documents, with_conflicting_columns


@pytest.fixture(scope="session")
def odd_docs(spark, tmp_path_factory) -> DataFrame:
    """Edge cases: nulls in every column, empty and very long texts, duplicate rows and IDs, conflicting column names."""
    path = str(tmp_path_factory.mktemp("odd") / "documents.parquet")
    with_conflicting_columns(documents(spark, EDGE_CASE_DOCUMENTS)).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(spark, tmp_path_factory) -> DataFrame:
    path = str(tmp_path_factory.mktemp("none") / "documents.parquet")
    documents(spark, []).write.parquet(path)
    return spark.read.parquet(path)
