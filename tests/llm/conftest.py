import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from cagebook.llm.pieces import default_model_path
from cagebook.llm.tables import TABLE_SCHEMAS


@pytest.fixture(scope="session")
def corpus(smallest_tables) -> dict[str, list[dict]]:
    """Return the rows of the smallest corpus tables, keyed by table name."""
    return {
        name: pq.read_table(smallest_tables / f"{name}.parquet").to_pylist()
        for name in TABLE_SCHEMAS
    }


@pytest.fixture(scope="session")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=default_model_path())
