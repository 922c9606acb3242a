"""Score document quality with a linear-chain conditional random field (CRF) over lines.

Each non-blank line is labelled good or bad from its own features and those of the previous and
next lines. Forward-backward gives each line's probability of being good, and the document score is
the mean of these probabilities, weighted by line length.

Labels are document-level, so each training line inherits its document's label. As data
augmentation, copies of some bad lines are spliced into good documents before context features are
computed, so the CRF sees examples of bad lines surrounded by good ones.
"""

import operator
import string
from bisect import bisect_right
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, lit, xxhash64

from placeloom.functions.columns import quoted
from placeloom.llm.crf import LinearChainCRF, chain_positions, fit_crf
from placeloom.llm.frames import bytes_or_empty, id_as_long, row_key
from placeloom.llm.words import WHITE_SPACE
from placeloom.llm.workers import append_arrow_columns, to_list_array
from placeloom.storage.scratch import materialize

MAX_TRAINING_DOCUMENTS = 8_000
MAX_TRAINING_LINES = 100_000
SPLICE_RATE = 0.2
REGULARIZATION = 3.0
ITERATIONS = 80

# Each class yields one feature, based on the fraction of a line's bytes in that class.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    WHITE_SPACE.encode(),
    b".,;:'\"()-",
    b"!?",
    b"|<>{}[]\\/=_~^`",
    b"#$%&*+@",
)
_NUM_LINE_FEATURES = len(_BYTE_CLASSES) + 8
_MIN_FEATURE_SCALE = 0.05
_SLICE_BYTES = 512 << 10


@dataclass(frozen=True)
class QualityModel:
    """A CRF over line features, with the mean and scale used to standardise them."""

    centre: np.ndarray
    spread: np.ndarray
    field: LinearChainCRF


def _shape_features(line: bytes, frequency: int) -> tuple[float, ...]:
    words = line.split()
    return (
        len(line),
        len(line) / len(words),
        len(set(words)) / len(words),
        sum(map(operator.eq, words, words[1:])) / len(words),
        1 / len(words),
        1 / frequency,
        line.endswith((b".", b"?", b"!", b'"')),
        line[:1].islower(),
    )


def extract_line_features(
    texts: Sequence[bytes],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the features and length of each non-blank line, and the line count of each text."""
    lines, shape_rows, line_counts = [], [], []
    for text in texts:
        doc_lines = [line for line in map(bytes.strip, text.splitlines()) if line]
        frequencies = Counter(doc_lines)
        lines += doc_lines
        shape_rows += [_shape_features(line, frequencies[line]) for line in doc_lines]
        line_counts.append(len(doc_lines))
    shape_matrix = np.array(shape_rows, float).reshape(
        len(lines), _NUM_LINE_FEATURES - len(_BYTE_CLASSES)
    )
    lengths = shape_matrix[:, 0].astype(np.int64)
    shape_matrix[:, :2] = np.log1p(shape_matrix[:, :2])

    num_classes = len(_BYTE_CLASSES) + 1
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, class_bytes in enumerate(_BYTE_CLASSES, start=1):
        byte_to_class[list(class_bytes)] = class_id
    bin_ids = np.repeat(np.arange(len(lines)) * num_classes, lengths)
    bin_ids += byte_to_class[np.frombuffer(b"".join(lines), np.uint8)]
    class_counts = np.bincount(bin_ids, minlength=len(lines) * num_classes).reshape(
        -1, num_classes
    )
    class_features = np.sqrt(class_counts[:, 1:] / lengths[:, None])
    return (
        np.hstack([shape_matrix, class_features]),
        lengths,
        np.array(line_counts, np.int64),
    )


def _add_context_features(features: np.ndarray, line_counts: np.ndarray) -> np.ndarray:
    """Add a bias term and the features of the previous and next lines.

    At a document boundary, the line's own features replace those of the missing neighbour.
    """
    idx = np.arange(len(features))
    prev_idx = idx - (chain_positions(line_counts) > 0)
    next_idx = idx + (chain_positions(line_counts[::-1])[::-1] > 0)
    return np.hstack(
        [np.ones((len(idx), 1)), features, features[prev_idx], features[next_idx]]
    )


def _splice_negative_lines(
    labels: np.ndarray, line_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Insert copies of sampled bad lines after random good lines.

    Returns the resulting line indices in order, and the new line count of each text.
    """
    rng = np.random.default_rng(0)
    indices = np.arange(len(labels))
    positives = np.flatnonzero(labels)
    negatives = indices[
        (labels == 0) & (rng.random(len(labels)) < SPLICE_RATE * labels.any())
    ]
    positions = np.append(indices, rng.choice(positives, len(negatives)))
    doc_indices = np.repeat(np.arange(len(line_counts)), line_counts)[positions]
    return np.append(indices, negatives)[
        np.argsort(positions, kind="stable")
    ], np.bincount(doc_indices)


def _collect_training_sample(
    labelled_df: DataFrame, max_documents: int, max_lines: int
) -> pa.Table:
    """Collect the features and labels of whole documents in hash order, within both limits."""

    def featurize(texts: pa.Array) -> tuple:
        features, _, line_counts = extract_line_features(texts.to_pylist())
        return line_counts, to_list_array(
            features.ravel(), line_counts * _NUM_LINE_FEATURES
        )

    schema = "lines bigint, features array<double>"
    features_df = append_arrow_columns(
        labelled_df, [col("text")], featurize, schema, _SLICE_BYTES
    ).drop("text")
    eligible_df = features_df.filter(col("lines").between(1, max_lines))
    sample_df = materialize(eligible_df.dropDuplicates(["order"]))
    doc_sizes = sample_df.select("order", "lines").orderBy("order").take(max_documents)
    num_docs = bisect_right(
        list(accumulate(row["lines"] for row in doc_sizes)), max_lines
    )
    within_limits = (
        col("order") <= doc_sizes[num_docs - 1]["order"] if num_docs else lit(False)
    )
    return sample_df.filter(within_limits).toArrow().sort_by("order")


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_lines: int = MAX_TRAINING_LINES,
    penalty: float = REGULARIZATION,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> QualityModel:
    """Fit the CRF on a sample of the documents labelled 1 (good) or 0 (bad) in ``labels``.

    Whole documents are sampled by id hash, up to ``max_documents`` documents and ``max_lines``
    lines in total. Null ids, null labels and ids with conflicting labels are ignored, and duplicate
    rows count once. With no training data, every line scores 0.5.
    """
    doc_id = id_as_long(id_column).alias("doc_id")
    label = col(quoted(label_column)).cast("int")
    mean_labels = (
        labels.filter(label.isin(0, 1)).groupBy(doc_id).agg(avg(label).alias("label"))
    )
    consistent_labels = mean_labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
    sampled_labels = consistent_labels.orderBy(xxhash64("doc_id")).limit(max_documents)
    sort_key = xxhash64(row_key(id_column, text_column)).alias("order")
    texts = docs.select(doc_id, sort_key, bytes_or_empty(text_column).alias("text"))
    sample = _collect_training_sample(
        texts.join(broadcast(sampled_labels), "doc_id"), max_documents, max_lines
    )

    line_counts = sample["lines"].to_numpy()
    features = (
        pc.list_flatten(sample["features"]).to_numpy().reshape(-1, _NUM_LINE_FEATURES)
    )
    scaler_input = features if len(features) else np.zeros((1, _NUM_LINE_FEATURES))
    mean = scaler_input.mean(axis=0)
    scale = np.maximum(scaler_input.std(axis=0), _MIN_FEATURE_SCALE)
    line_labels = np.repeat(sample["label"].to_numpy().astype(np.int64), line_counts)
    line_indices, chain_lengths = _splice_negative_lines(line_labels, line_counts)
    inputs = _add_context_features(
        (features[line_indices] - mean) / scale, chain_lengths
    )
    crf = fit_crf(inputs, line_labels[line_indices], chain_lengths, penalty, ITERATIONS)
    return QualityModel(mean, scale, crf)


def score_quality(
    docs: DataFrame, model: QualityModel, *, text_column: str = "text"
) -> DataFrame:
    """Append ``quality_score``, in [0, 1], and ``line_scores``, with one score per non-blank line.

    A null, empty or blank text has no lines and scores 0.
    """

    def score_texts(texts: pa.Array) -> tuple:
        features, lengths, line_counts = extract_line_features(texts.to_pylist())
        inputs = _add_context_features(
            (features - model.centre) / model.spread, line_counts
        )
        line_scores = model.field.infer(inputs, line_counts).marginals
        doc_indices = np.repeat(np.arange(len(line_counts)), line_counts)
        doc_lengths = np.maximum(np.bincount(doc_indices, lengths, len(line_counts)), 1)
        return np.bincount(
            doc_indices, line_scores * lengths, len(line_counts)
        ) / doc_lengths, to_list_array(line_scores, line_counts)

    schema = "quality_score double, line_scores array<double>"
    return append_arrow_columns(
        docs, [bytes_or_empty(text_column)], score_texts, schema, _SLICE_BYTES
    )
