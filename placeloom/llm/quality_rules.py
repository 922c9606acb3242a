"""Filter documents using fixed thresholds and gradient-boosted trees over text statistics.

The trees learn decision boundaries from labelled documents. Monotonic constraints keep the model
rule-like regardless of the labels: more symbols, capitals, exclamations or repetition never raise
a score, and more lowercase letters or terminated lines never lower it.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from placeloom.errors import SpecError
from placeloom.functions.columns import quoted
from placeloom.llm.boosting import (
    FALLING,
    FREE,
    RISING,
    BoostingParams,
    Forest,
    fit_forest,
)
from placeloom.llm.frames import bytes_or_empty, id_as_long, row_key
from placeloom.llm.text_statistics import Statistics, text_statistics
from placeloom.llm.workers import append_arrow_columns
from placeloom.sinks.tables import write_table

MAX_TRAINING_DOCUMENTS = 20_000

_STATISTICS_SCHEMA = ", ".join(f"{name} bigint" for name in Statistics._fields)
_SLICE_BYTES = 256 << 10


class Feature(NamedTuple):
    """A numeric document feature and its monotonic constraint."""

    measure: Callable[[Statistics], np.ndarray]
    trend: int


def _ratio_feature(
    numerator: str, denominator: str
) -> Callable[[Statistics], np.ndarray]:
    return lambda stats: getattr(stats, numerator) / np.maximum(
        getattr(stats, denominator), 1
    )


FEATURES = {
    "words": Feature(lambda stats: stats.n_words, FREE),
    "word_length": Feature(_ratio_feature("word_chars", "n_words"), FREE),
    "line_length": Feature(_ratio_feature("n_words", "n_lines"), FREE),
    "digits": Feature(_ratio_feature("n_digits", "word_chars"), FREE),
    "symbols": Feature(_ratio_feature("n_symbols", "n_words"), FALLING),
    "capitals": Feature(_ratio_feature("n_capitals", "word_chars"), FALLING),
    "exclamations": Feature(_ratio_feature("n_exclamations", "n_words"), FALLING),
    "repeated_lines": Feature(_ratio_feature("n_dup_lines", "n_lines"), FALLING),
    "repeated_words": Feature(_ratio_feature("n_repeat_words", "n_words"), FALLING),
    "doubled_words": Feature(_ratio_feature("n_doubled_words", "n_words"), FALLING),
    "small_letters": Feature(_ratio_feature("n_small_letters", "word_chars"), RISING),
    "ended_lines": Feature(_ratio_feature("n_ended_lines", "n_lines"), RISING),
}


@dataclass(frozen=True)
class QualityThresholds:
    """Hard limits that apply regardless of the model, plus the minimum model score."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_score: float = 0.5

    def fail(self, stats: Statistics) -> np.ndarray:
        """Return a boolean mask of the documents that are too short or too repetitive."""
        is_repetitive = (
            100 * stats.n_repeat_words > self.max_repeat_percent * stats.n_words
        )
        return (stats.n_words < self.min_words) | is_repetitive


def build_feature_matrix(stats: Statistics) -> np.ndarray:
    """Return a matrix with one row per document and one column per entry in ``FEATURES``."""
    return np.column_stack([feature.measure(stats) for feature in FEATURES.values()])


def fit_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    boosting: BoostingParams = BoostingParams(),
    trends: Mapping[str, int] | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> Forest:
    """Train boosted trees on up to ``max_documents`` documents labelled 1 (good) or 0 (bad).

    Documents are sampled by id hash, and only their statistics are collected to the driver.
    ``trends`` overrides the monotonic constraints of individual ``FEATURES``. Null ids, null labels
    and ids with conflicting labels are ignored, and duplicate rows count once. With no training
    data, every score is 0.5.
    """
    constraints = {name: feature.trend for name, feature in FEATURES.items()} | dict(
        trends or {}
    )
    if unknown := constraints.keys() - FEATURES.keys():
        raise SpecError(
            f"there is no feature {min(unknown)!r}; choose from {', '.join(FEATURES)}"
        )
    doc_id = id_as_long(id_column).alias("doc_id")
    label = col(quoted(label_column)).cast("int")
    mean_labels = (
        labels.filter(label.isin(0, 1)).groupBy(doc_id).agg(avg(label).alias("label"))
    )
    consistent_labels = mean_labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
    sampled_labels = consistent_labels.orderBy(xxhash64("doc_id")).limit(max_documents)
    sort_key = xxhash64(row_key(id_column, text_column)).alias("order")
    texts = docs.select(doc_id, sort_key, bytes_or_empty(text_column).alias("text"))
    labelled = texts.join(broadcast(sampled_labels), "doc_id")
    stats_df = append_arrow_columns(
        labelled, [col("text")], text_statistics, _STATISTICS_SCHEMA, _SLICE_BYTES
    )
    sample = (
        stats_df.drop("text").distinct().orderBy("order").limit(max_documents).toArrow()
    )

    features = build_feature_matrix(
        Statistics(*[sample[name].to_numpy() for name in Statistics._fields])
    )
    return fit_forest(
        features, sample["label"].to_numpy(), list(constraints.values()), boosting
    )


def save_quality_rules(spark: SparkSession, forest: Forest, path: str) -> None:
    """Save a trained model as a single-row table so it can be applied to unlabelled corpora."""
    row = {name: np.asarray(value).tolist() for name, value in vars(forest).items()}
    table = pa.Table.from_pylist([row | {"feature_names": list(FEATURES)}])
    write_table(spark.createDataFrame(table), path)


def load_quality_rules(spark: SparkSession, path: str) -> Forest:
    """Load a saved model, raising ``SpecError`` if its features do not match ``FEATURES``."""
    row = spark.read.parquet(path).first().asDict()
    if row.pop("feature_names", None) != list(FEATURES):
        raise SpecError(
            f"{path} holds no trees over the features {', '.join(FEATURES)}"
        )
    arrays = {
        name: np.array(value) for name, value in row.items() if isinstance(value, list)
    }
    return Forest(**row | arrays)


def apply_quality_rules(
    docs: DataFrame,
    forest: Forest,
    thresholds: QualityThresholds = QualityThresholds(),
    *,
    text_column: str = "text",
) -> DataFrame:
    """Append the fields of ``Statistics``, then ``rule_score``, ``base_failed`` and ``kept``.

    ``word_chars`` counts the code points in words, ``n_dup_lines`` the lines that duplicate an
    earlier line, and ``n_repeat_words`` the words covered by a repeated word trigram. A document is
    ``kept`` if it passes the hard limits and its score is at least ``min_score``.

    A null or empty text has no words, so it fails. Rows are scored independently on their full text.
    """

    def score_batch(texts: pa.Array) -> tuple:
        stats = text_statistics(texts)
        scores = forest.probabilities(build_feature_matrix(stats))
        failed = thresholds.fail(stats)
        return *stats, scores, failed, ~failed & (scores >= thresholds.min_score)

    schema = (
        f"{_STATISTICS_SCHEMA}, rule_score double, base_failed boolean, kept boolean"
    )
    return append_arrow_columns(
        docs, [bytes_or_empty(text_column)], score_batch, schema, _SLICE_BYTES
    )
