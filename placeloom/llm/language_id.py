"""Language identification with segmentation-marginalised unigram models.

All languages share one fixed vocabulary of byte pieces, and each has its own piece probabilities.
A text's likelihood is the sum over all its segmentations, computed with the forward algorithm.
The probabilities are fitted by expectation-maximisation over all labelled documents.

Texts are normalised to lowercase runs of letters, each prefixed with a space. No piece crosses a
word boundary, so a text's likelihood is the product of its word likelihoods, and each distinct
word's lattice is evaluated once, however often the word occurs. Word length is unlimited.

The posterior only compares known languages. To detect text in none of them, each text is also
scored under a *noise* model: uniformly sampled vocabulary pieces, or random single bytes.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from placeloom.errors import SpecError
from placeloom.functions.columns import quoted
from placeloom.llm.frames import bytes_or_empty
from placeloom.llm.lattice import Lattice, PieceTrie
from placeloom.llm.long_words import LongWord
from placeloom.llm.workers import append_arrow_columns, prepare_workers, slice_batch
from placeloom.session import shuffle_partitions
from placeloom.sinks.tables import write_table
from placeloom.storage.scratch import materialize

UNDETERMINED = "und"
ITERATIONS = 3
SMOOTHING = 0.01
# The model is broadcast and takes four bytes per (language, piece) pair.
MAX_MODEL_BYTES = 128 << 20

# Longer words are handled by ``LongWord``, which gives the same result.
_MAX_SHORT_WORD_BYTES = 512
# Approximate alphabet size for random bytes in the noise model.
_NOISE_KEYS = 32
_MODEL_SCHEMA = "language string, log_prior double, log_pieces array<float>"
_SLICE_BYTES = 13 << 20
_LATTICE_CELLS = 100_000
_CASE_FOLD_TABLE = bytes(
    code if code > 127 or chr(code).isalpha() else 32 for code in range(256)
).lower()
_LETTERS = regex.compile(r"\p{L}[\p{L}\p{M}]*")


@dataclass(frozen=True)
class LanguageModel:
    """Language log-priors, and the log-probability of each piece (row) in each language (column)."""

    languages: list[str]
    log_priors: np.ndarray
    log_pieces: np.ndarray
    trie: PieceTrie

    @cached_property
    def with_noise(self) -> np.ndarray:
        """``log_pieces`` with a column appended for the noise model."""
        noise = np.full(self.trie.size, 1 / self.trie.size, np.float32)
        single_byte_ids = Lattice(
            self.trie, [bytes([code]) for code in range(256)]
        ).piece
        noise[single_byte_ids] += 1 / _NOISE_KEYS
        return np.column_stack([self.log_pieces, np.log(noise)])


def _spelling(token: bytes) -> bytes:
    if token.isascii():
        return token and b" " + token
    runs = _LETTERS.findall(token.decode(errors="replace"))
    return "".join([f" {run}" for run in runs]).lower().encode()


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenise texts and return the distinct words, plus each token's word index and text index.

    A token with no letters becomes the empty word, which has probability 1 in every language.
    """
    case_folded = pa.array(
        [text.translate(_CASE_FOLD_TABLE) for text in texts.to_pylist()], pa.binary()
    )
    tokens = pc.ascii_split_whitespace(case_folded.view(pa.string()))
    encoded = tokens.flatten().view(pa.binary()).dictionary_encode()
    words = pa.array(map(_spelling, encoded.dictionary.to_pylist()), pa.binary())
    word_indices = encoded.indices.to_numpy().astype(np.intp)
    return words, word_indices, pc.list_parent_indices(tokens).to_numpy()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in pc.unique(batch["language"]):
            for chunk in slice_batch(
                batch.filter(pc.equal(batch["language"], language)), _SLICE_BYTES
            ):
                words, word_indices, _ = _words(chunk["text"])
                columns = [
                    words,
                    pa.repeat(language, len(words)),
                    np.bincount(word_indices),
                ]
                yield pa.record_batch(columns, ["word", "language", "count"])


def _is_long(words: pa.Array) -> pa.Array:
    return pc.greater(pc.binary_length(words), _MAX_SHORT_WORD_BYTES)


def _accumulate_counts(
    totals: np.ndarray, model: LanguageModel, word_counts: pa.RecordBatch
) -> None:
    """Add the expected piece counts per language for a batch of short words to ``totals``."""
    for chunk in slice_batch(word_counts, _LATTICE_CELLS):
        lattice = Lattice(model.trie, chunk["word"].to_pylist())
        flat_indices = (
            lattice.piece * len(model.languages)
            + chunk["language"].to_numpy()[lattice.word]
        )
        posteriors = lattice.edge_posteriors(
            model.log_pieces.reshape(-1, 1)[flat_indices]
        )[:, 0]
        np.add.at(
            totals, flat_indices, posteriors * chunk["count"].to_numpy()[lattice.word]
        )


def _accumulate_long_word_counts(
    totals: np.ndarray, model: LanguageModel, word: bytes, language: int, count: int
) -> None:
    segment_counts = Counter()
    for part, weight in LongWord(model.trie, word).expected_parts(
        model.log_pieces[:, [language]]
    ):
        if isinstance(part, bytes):
            segment_counts[part] += weight * count
        else:
            totals[part * len(model.languages) + language] += weight * count
    columns = [
        list(segment_counts),
        [language] * len(segment_counts),
        list(segment_counts.values()),
    ]
    _accumulate_counts(
        totals, model, pa.record_batch(columns, ["word", "language", "count"])
    )


def _expected_counts(word_counts: DataFrame, model: LanguageModel) -> np.ndarray:
    """Run the E-step: compute expected piece counts per language over all segmentations."""
    broadcast_model = word_counts.sparkSession.sparkContext.broadcast(model)

    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(broadcast_model.value.log_pieces.size)
        for batch in batches:
            _accumulate_counts(
                totals,
                broadcast_model.value,
                batch.filter(pc.invert(_is_long(batch["word"]))),
            )
            for row in batch.filter(_is_long(batch["word"])).to_pylist():
                _accumulate_long_word_counts(totals, broadcast_model.value, **row)
        yield pa.record_batch(
            {"cell": np.flatnonzero(totals), "uses": totals[totals != 0]}
        )

    partial_sums = word_counts.mapInArrow(count_pieces, "cell bigint, uses double")
    sums = partial_sums.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    broadcast_model.unpersist()
    counts = np.zeros(model.log_pieces.shape)
    counts.flat[sums["cell"].to_numpy()] = sums["uses"].to_numpy()
    return counts


def fit_language_model(
    docs: DataFrame,
    pieces: Sequence[bytes],
    *,
    iterations: int = ITERATIONS,
    smoothing: float = SMOOTHING,
    max_model_bytes: int = MAX_MODEL_BYTES,
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageModel:
    """Fit piece probabilities on all rows with a language label; unlabelled rows are ignored.

    The corpus is aggregated once into word counts per language, and each iteration runs one job
    over those counts. With no labelled rows, the model has no languages. If the languages do not
    fit in ``max_model_bytes`` (the default allows over 600 with 50,000 pieces), ``SpecError`` is
    raised; languages are never silently dropped.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    label = col(quoted(language_column)).cast("string").alias("name")
    labelled_df = docs.select(bytes_or_empty(text_column).alias("text"), label).where(
        "name IS NOT NULL"
    )
    max_languages = max_model_bytes // (np.float32().nbytes * len(pieces))
    doc_counts = dict(
        labelled_df.groupBy("name").count().orderBy("name").take(max_languages + 1)
    )
    if len(doc_counts) > max_languages:
        raise SpecError(
            f"{language_column} names over {max_languages} languages; raise max_model_bytes"
        )
    priors = np.array(list(doc_counts.values())) / max(sum(doc_counts.values()), 1)
    uniform = np.full((len(pieces), len(doc_counts)), -np.log(len(pieces)), np.float32)
    model = LanguageModel(list(doc_counts), np.log(priors), uniform, PieceTrie(pieces))
    if not doc_counts:
        return model

    language_index = (array_position(lit(model.languages), col("name")) - 1).cast("int")
    indexed_df = labelled_df.select("text", language_index.alias("language"))
    partial_counts = indexed_df.mapInArrow(
        _count_words, "word binary, language int, count bigint"
    )
    repartitioned_df = partial_counts.repartition(
        shuffle_partitions(spark), "word", "language"
    )
    word_counts = materialize(
        repartitioned_df.groupBy("word", "language").agg(F.sum("count").alias("count"))
    )
    for _ in range(iterations):
        counts = _expected_counts(word_counts, model) + smoothing
        model = replace(
            model, log_pieces=np.log(counts / counts.sum(axis=0)).astype(np.float32)
        )
    return model


def save_language_model(spark: SparkSession, model: LanguageModel, path: str) -> None:
    """Save a model as a table with one row per language, for reuse on unlabelled corpora."""
    columns = [
        model.languages,
        model.log_priors,
        list(np.ascontiguousarray(model.log_pieces.T)),
    ]
    schema = StructType.fromDDL(_MODEL_SCHEMA)
    write_table(
        spark.createDataFrame(pa.table(columns, to_arrow_schema(schema)), schema), path
    )


def load_language_model(
    spark: SparkSession, path: str, pieces: Sequence[bytes]
) -> LanguageModel:
    """Load a saved model. ``pieces`` must be the vocabulary it was fitted with."""
    table = spark.read.schema(_MODEL_SCHEMA).parquet(path).toArrow().sort_by("language")
    flat_log_pieces = pc.list_flatten(table["log_pieces"]).to_numpy()
    if len(flat_log_pieces) != len(table) * len(pieces):
        raise SpecError(f"the model in {path} was fitted over another vocabulary")
    log_pieces = np.ascontiguousarray(
        flat_log_pieces.reshape(len(table), len(pieces)).T
    )
    languages = table["language"].to_pylist()
    log_priors = table["log_prior"].to_numpy()
    return LanguageModel(languages, log_priors, log_pieces, PieceTrie(pieces))


def _word_scores(
    trie: PieceTrie, log_pieces: np.ndarray, words: pa.Array
) -> np.ndarray:
    """Return the log-probability of each word (row) under each model (column)."""
    is_long, scores = _is_long(words), []
    short_words = pa.record_batch({"word": pc.if_else(is_long, b"", words)})
    for chunk in slice_batch(short_words, _LATTICE_CELLS // log_pieces.shape[1] + 1):
        lattice = Lattice(trie, chunk["word"].to_pylist())
        scores.append(lattice.log_probabilities(log_pieces.take(lattice.piece, axis=0)))
    scores = np.concatenate(scores)
    for i in pc.indices_nonzero(is_long).to_pylist():
        scores[i] = LongWord(trie, words[i].as_py()).log_probabilities(log_pieces)
    return scores


def _predict_languages(model: LanguageModel, texts: pa.Array) -> tuple[Sequence, ...]:
    words, word_indices, text_indices = _words(texts)
    if not model.languages or not len(words):
        return [UNDETERMINED] * len(texts), np.zeros(len(texts)), np.zeros(len(texts))

    def sum_by_text(word_values: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, word_values.take(word_indices), len(texts))

    *language_scores, noise_scores = map(
        sum_by_text, _word_scores(model.trie, model.with_noise, words).T
    )
    log_joint = np.column_stack(language_scores) + model.log_priors
    posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(axis=1)
    byte_counts = sum_by_text(pc.binary_length(words).to_numpy())
    predictions = np.array(model.languages, object)[log_joint.argmax(axis=1)]
    fit = (np.max(language_scores, axis=0) - noise_scores) / np.maximum(byte_counts, 1)
    return (
        np.where(byte_counts, predictions, UNDETERMINED),
        np.where(byte_counts, posterior, 0.0),
        fit,
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, text_column: str = "text"
) -> DataFrame:
    """Append ``lang_pred``, the most likely language, and ``lang_score``, its posterior probability.

    ``lang_fit`` is the log-likelihood ratio of the best-fitting language to the noise model, in
    nats per byte. It is negative for gibberish and for scripts that no known language uses.

    Ties go to the language name that sorts first. A text that is null or has no letters gets
    ``und`` with a score and fit of 0, as does every text if the model has no languages.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return append_arrow_columns(
        docs,
        [bytes_or_empty(text_column)],
        lambda texts: _predict_languages(broadcast_model.value, texts),
        "lang_pred string, lang_score double, lang_fit double",
        # Use smaller slices for more languages: each distinct word is scored in all of them at once.
        slice_size=_SLICE_BYTES // (1 + len(model.languages) // 16),
    )
