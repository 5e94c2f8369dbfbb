import base64
import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
import tiktoken
from pyspark.sql import functions as F

from almoner.llm.byte_bpe import RANKS_FILE
from almoner.llm.corpus import read_corpus
from almoner.llm.word_cache import SPLIT_PATTERN
from tests.llm.samples import CONFLICTING_COLUMN_NAMES, write_corpus


@pytest.fixture
def corpus(spark, tmp_path_factory):
    """Factory that writes the given tables to a temporary directory and returns its path."""
    return lambda **tables: write_corpus(tmp_path_factory.mktemp("corpus"), **tables)


@pytest.fixture
def documents(spark, corpus):
    """Factory that builds a documents DataFrame with extra columns that conflict with internal column names."""
    extra_columns = {name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    return lambda rows: read_corpus(spark, corpus(documents=rows)).withColumns(
        extra_columns
    )


@pytest.fixture(scope="session")
def sample_texts(small_sample) -> list[str]:
    return (
        pq.read_table(f"{small_sample}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )


@pytest.fixture(scope="session")
def library_bpe() -> tiktoken.Encoding:
    lines = (Path(os.environ["TOKENIZER_DIR"]) / RANKS_FILE).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
