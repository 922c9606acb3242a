"""Shared vocabulary, model and corpus directory fixtures for the corpus tests."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken

from placeloom.llm import bpe
from placeloom.llm.language_id import fit_language_model
from placeloom.llm.queries import (
    LANGUAGE_VOCABULARY,
    TOKEN_VOCABULARY,
    load_standard_tokenizer,
)
from placeloom.llm.vocabulary import read_pieces, vocabulary_path
from tests.helpers import frame
from tests.llm.corpora import EDGE_CASE_ROWS, ALPHABETS, prose


@pytest.fixture(scope="session")
def tokenizer():
    return load_standard_tokenizer()


@pytest.fixture(scope="session")
def library_encoding():
    """Load the same vocabulary into tiktoken, the reference implementation of its format."""
    pieces = read_pieces(vocabulary_path(TOKEN_VOCABULARY))
    ranks = {piece: rank for rank, piece in enumerate(pieces)}
    return tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="session")
def language_pieces():
    return read_pieces(vocabulary_path(LANGUAGE_VOCABULARY))


@pytest.fixture(scope="session")
def language_model(spark, language_pieces):
    rows = [
        (prose(seed, 80, language), language)
        for language in ALPHABETS
        for seed in range(10)
    ]
    return fit_language_model(
        frame(spark, rows, "text string, lang string"), language_pieces
    )


@pytest.fixture(scope="session")
def corpus_dir(sample_dir, tmp_path_factory) -> str:
    """Copy the sample corpus, adding edge-case texts (new ids) and short or empty benchmark items."""
    extra_rows = {
        "documents": [
            {"doc_id": 10**6 + i, "text": text}
            for i, (_, text) in enumerate(EDGE_CASE_ROWS)
        ],
        "benchmark": [
            {"item_id": 10**6 + i, "text": text}
            for i, text in enumerate(
                [None, "", "?!", prose(3, 60)[:25].rpartition(" ")[0]]
            )
        ],
        "labels": [
            {"doc_id": 10**6},
            {"doc_id": 10**6 + 1, "quality": 0},
            {"quality": 1},
        ],
    }
    output_dir = tmp_path_factory.mktemp("corpus")
    for name, rows in extra_rows.items():
        table = pq.read_table(Path(sample_dir) / f"{name}.parquet")
        extended = pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)])
        pq.write_table(extended, output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="session")
def corpus_rows(corpus_dir) -> list[tuple]:
    table = pq.read_table(f"{corpus_dir}/documents.parquet", columns=["doc_id", "text"])
    return [tuple(row.values()) for row in table.to_pylist()]
