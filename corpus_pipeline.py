"""Preprocess raw documents into training tokens.

The stages filter by language, remove exact duplicates, near duplicates and documents contaminated
with benchmark items, and tokenize the rest. Each takes the session, the previous stage's output,
and the corpus directory. All but the last preserve their input schema.

Null and empty texts have no language, so the first stage drops them. If passed directly to a later
stage, they are treated as duplicates of each other, as uncontaminated, and as having no tokens.
Repeated rows count as duplicates, and empty input produces empty output. No stage truncates text,
so a single text and its tokens must fit in a task's memory.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py CORPUS OUTPUT
"""

import argparse
import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from placeloom.llm import bpe
from placeloom.llm.decontamination import find_contamination
from placeloom.llm.exact_dedup import drop_exact_duplicates
from placeloom.llm.frames import filter_by_operator, materialize_and_release
from placeloom.llm.language_id import identify_languages
from placeloom.llm.queries import (
    train_language_model,
    load_standard_tokenizer,
    load_stored_language_model,
)
from placeloom.llm.simhash import drop_near_duplicates
from placeloom.llm.tables import read_corpus_table
from placeloom.session import build_session
from placeloom.storage.scratch import cleanup_scratch

log = logging.getLogger(__name__)

# A language is accepted if it is at least as likely as all others combined, and its log-likelihood
# is at most 0.1 nats per byte below that of noise.
MIN_LANGUAGE_SCORE = 0.5
MIN_LANGUAGE_FIT = -0.1


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out texts that match no known language, such as gibberish or unsupported scripts.

    Uses the corpus directory's ``language_model`` if present, and otherwise trains a model on the
    ``lang`` column. If that column is missing or entirely null, languages cannot be identified:
    the stage logs a warning and drops only the texts that contain no letters.
    """
    model = load_stored_language_model(spark, sf_dir)
    if model is None and "lang" in docs.columns:
        model = train_language_model(docs)
    if model is None or not model.languages:
        log.warning(
            "%s has no language labels or model; every text with a letter stays", sf_dir
        )
        return docs.filter(col("text").rlike(r"\p{L}"))
    is_known = (col("lang_score") >= MIN_LANGUAGE_SCORE) & (
        col("lang_fit") >= MIN_LANGUAGE_FIT
    )
    return filter_by_operator(docs, partial(identify_languages, model=model), is_known)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest (the first on ties)."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each cluster linked by a SimHash Hamming distance of at most 3."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the corpus directory's benchmark by 5% or more."""
    detector = partial(
        find_contamination, items=read_corpus_table(spark, sf_dir, "benchmark")
    )
    return filter_by_operator(docs, detector, ~col("contaminated"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each text and record whether its token IDs decode to the original bytes."""
    encoded = bpe.encode(
        docs.select("doc_id", "text"), load_standard_tokenizer(), round_trip=True
    )
    return encoded.selectExpr(
        "doc_id",
        "token_ids",
        "bigint(size(token_ids)) AS n_tokens",
        "decoded = binary(coalesce(text, '')) AS round_trips",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a corpus directory, materializing each stage's output to Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_release(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument(
        "corpus", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the tokens")
    args = parser.parse_args()
    spark = build_session()
    try:
        run(spark, args.corpus).write.parquet(args.output)
    finally:
        cleanup_scratch(spark)


if __name__ == "__main__":
    main()
