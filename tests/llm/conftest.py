import os

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from casegraph.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER


@pytest.fixture(scope="session")
def byte_tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], BYTE_TOKENIZER)
    )


@pytest.fixture(scope="session")
def word_tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)
    )


@pytest.fixture(scope="session")
def sample_texts(sample_tables):
    """Return the sample corpus as ``{doc_id: text}``."""
    return {
        row["doc_id"]: row["text"] or ""
        for row in pq.read_table(f"{sample_tables}/documents.parquet").to_pylist()
    }


@pytest.fixture
def cluster_like(spark):
    """Create a session with automatic broadcast joins and AQE partition coalescing disabled, to mimic large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    return session
