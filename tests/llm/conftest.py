import pyarrow.parquet as pq
import pytest

from tests.llm.samples import EDGE_CASE_TEXTS, create_documents_df


@pytest.fixture(scope="session")
def sample_texts(tables) -> dict[int, str]:
    table = pq.read_table(f"{tables}/documents.parquet")
    return {
        doc_id: text or ""
        for doc_id, text in zip(table["doc_id"].to_pylist(), table["text"].to_pylist())
    }


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple[int, str | None]]:
    """Edge-case (doc_id, text) rows, including one duplicate row."""
    rows = list(enumerate(EDGE_CASE_TEXTS, start=-2))
    return [*rows, rows[5]]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    """A DataFrame of the edge-case rows, plus one row with a null id."""
    return create_documents_df(spark, [*odd_rows, (None, "a row without an id")])


@pytest.fixture(scope="session")
def no_docs(spark):
    return create_documents_df(spark, [])
