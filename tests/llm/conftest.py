import os

import duckdb
import pytest
from tokenizers import Tokenizer

from burnshed.llm.queries import BYTE_BPE_FILE
from burnshed.llm.tables import SCHEMAS
from burnshed.llm.tokenizing import get_tokenizer_path


@pytest.fixture(scope="session")
def corpus_sql(data_dir):
    """Return a function that runs a DuckDB statement against the corpus tables."""
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        path = f"{data_dir}/{table_name}.parquet"
        file_pattern = f"{path}/*.parquet" if os.path.isdir(path) else path
        connection.execute(
            f"CREATE VIEW {table_name} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return lambda statement: connection.sql(statement).to_arrow_table().to_pandas()


@pytest.fixture(scope="session")
def plain_ids():
    """Return a reference encoder that tokenizes a whole text directly with the ``tokenizers`` library."""
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(BYTE_BPE_FILE)))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
