"""Small test corpora. All texts, credentials and notices are synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tests.helpers import frame

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
ALPHABETS = {"aa": "aeilnrst", "bb": "ouäökzmp", "cc": "éèqxvyjw"}


def prose(seed: int, words: int, language: str = "aa") -> str:
    """Generate sentences of random words, with a few sentences per line."""
    rng, parts = random.Random(seed), []
    for i in range(words):
        word = "".join(rng.choices(ALPHABETS[language], k=rng.randint(2, 8)))
        starts_sentence = not parts or "." in parts[-1]
        suffix = (
            "." if i == words - 1 else rng.choices([" ", ". ", ".\n"], [30, 3, 1])[0]
        )
        parts.append((word.capitalize() if starts_sentence else word) + suffix)
    return "".join(parts)


LONG_TEXT = prose(1, 40_000)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "1234 ... ²³ 🙂"),
    (5, "İSTANBUL ẞ K é \x00 \x1c \x85   漢字。"),
    (6, LONG_TEXT),
    (7, "x" * 30_000),
    (8, "again " * 5_000),
    (9, prose(2, 60)),
    (9, prose(2, 60)),
    (10, prose(3, 60)),
    (10, prose(2, 60)),
    (None, prose(3, 60)),
    (None, prose(4, 60)),
    (None, None),
    (-(2**63), prose(5, 60)),
    (2**63 - 1, prose(5, 60)),
]


def make_documents(
    spark: SparkSession, rows: Iterable[Sequence], num_partitions: int = 3
) -> DataFrame:
    """Create a repartitioned DataFrame from ``(doc_id, text)`` rows."""
    return frame(spark, rows, DOCUMENTS_SCHEMA).repartition(num_partitions)


def make_numbered_documents(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return make_documents(spark, enumerate(texts))


def collect_ordered_by_id(df: DataFrame, column: str) -> list:
    """Collect the values of one column, ordered by ``doc_id``."""
    return [row[column] for row in sorted(df.collect(), key=lambda row: row.doc_id)]
