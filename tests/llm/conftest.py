from collections.abc import Iterator

import duckdb
import pyarrow.parquet as pq
import pytest

from mapfolio.llm.corpus import SCHEMAS


@pytest.fixture(scope="session")
def corpus(data_dir) -> dict[str, list[dict]]:
    """Load the rows of each corpus table, keyed by table name."""
    return {
        name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        for name in SCHEMAS
    }


@pytest.fixture(scope="session")
def stored_documents(corpus) -> list[tuple]:
    return [(row["doc_id"], row["text"]) for row in corpus["documents"]]


@pytest.fixture(scope="session")
def corpus_duck(data_dir) -> Iterator[duckdb.DuckDBPyConnection]:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        yield connection
