from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tests.llm.corpora import EDGE_CASE_ROWS, make_documents


@pytest.fixture(scope="session")
def sample_texts(small_data) -> dict[int, str]:
    table = pq.read_table(f"{small_data}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def sample_labels(small_data) -> dict[int, int]:
    table = pq.read_table(f"{small_data}/labels.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["quality"].to_pylist()))


@pytest.fixture(scope="session")
def odd_docs(spark) -> DataFrame:
    return make_documents(spark, EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def no_docs(spark) -> DataFrame:
    return make_documents(spark, [])
