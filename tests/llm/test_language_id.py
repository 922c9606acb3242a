"""Test the segmentation lattice against enumeration, and language prediction on unseen texts."""

import math
import random

import numpy as np
import pytest

from placeloom.errors import SpecError
from placeloom.llm.language_id import (
    fit_language_model,
    identify_languages,
    load_language_model,
    save_language_model,
)
from placeloom.llm.lattice import Lattice, PieceTrie
from placeloom.llm.long_words import LongWord
from tests.helpers import assert_rows, frame
from tests.llm.brute_force import forward_log_probs
from tests.llm.corpora import (
    ALPHABETS,
    collect_ordered_by_id,
    make_numbered_documents,
    prose,
)

PIECES = [b"a", b"b", b" ", b"ab", b"ba", b"aa", b" a", b"abab", b"bbb"]
WORDS = [b" abab", b"a", b"", b"bbbbaab", b" aaaaaa"]
LABELLED_SCHEMA = "text string, lang string"


def segmentations(word: bytes) -> list[list[int]]:
    prefixes = [
        (piece_id, piece)
        for piece_id, piece in enumerate(PIECES)
        if word.startswith(piece)
    ]
    paths = [
        [piece_id, *rest]
        for piece_id, piece in prefixes
        for rest in segmentations(word[len(piece) :])
    ]
    return paths if word else [[]]


def expected_piece_counts(words: list[bytes], probabilities: np.ndarray) -> np.ndarray:
    counts = np.zeros(len(PIECES))
    for paths in map(segmentations, words):
        weights = [probabilities[path].prod() for path in paths]
        for path, weight in zip(paths, weights):
            np.add.at(counts, path, weight / sum(weights))
    return counts


def test_forward_algorithm_sums_over_all_segmentations():
    probabilities = np.random.default_rng(0).dirichlet(np.ones(len(PIECES)), 2).T
    lattice = Lattice(PieceTrie(PIECES), WORDS)
    expected = [
        sum(probabilities[path].prod(axis=0) for path in segmentations(word))
        for word in WORDS
    ]
    weights = np.log(probabilities)[lattice.piece]
    assert np.exp(lattice.log_probabilities(weights)) == pytest.approx(
        np.array(expected)
    )
    counts = np.bincount(lattice.piece, lattice.edge_posteriors(weights)[:, 0])
    assert counts == pytest.approx(expected_piece_counts(WORDS, probabilities[:, 0]))


def test_fit_matches_reference_expectation_maximisation(spark):
    rows = [
        ("ABab, aab! 12", "x"),
        ("aab", "x"),
        ("bbb ba", "y"),
        ("aaaa", None),
        (None, "y"),
    ]
    model = fit_language_model(
        frame(spark, rows, LABELLED_SCHEMA), PIECES, iterations=2, smoothing=0.1
    )
    assert model.languages == ["x", "y"]
    for language_index, words in enumerate(
        [[b" abab", b" aab", b" aab"], [b" bbb", b" ba"]]
    ):
        probabilities = np.full(len(PIECES), 1 / len(PIECES))
        for _ in range(2):
            counts = expected_piece_counts(words, probabilities) + 0.1
            probabilities = counts / counts.sum()
        assert np.exp(model.log_pieces[:, language_index]) == pytest.approx(
            probabilities, rel=1e-5
        )


def test_predicts_language_of_unseen_texts_case_insensitively(spark, language_model):
    texts = [
        convert_case(prose(99, 6, language))
        for language in ALPHABETS
        for convert_case in (str, str.upper)
    ]
    result_df = identify_languages(
        make_numbered_documents(spark, texts), language_model
    )
    assert collect_ordered_by_id(result_df, "lang_pred") == [
        "aa",
        "aa",
        "bb",
        "bb",
        "cc",
        "cc",
    ]


def test_long_text_is_scored_in_full(spark, language_model):
    text = f"{prose(1, 10_000, 'aa')} {prose(2, 30_000, 'bb')}"
    result_df = identify_languages(
        make_numbered_documents(spark, [text]), language_model
    )
    assert_rows(result_df.drop("text", "lang_fit"), [(0, "bb", 1.0)])


def test_multi_megabyte_word_is_not_truncated(spark, language_model):
    result_df = identify_languages(
        make_numbered_documents(spark, ["tea" * 200_000 + "zök" * 900_000]),
        language_model,
    )
    assert collect_ordered_by_id(result_df.drop("text"), "lang_pred") == ["bb"]


def test_texts_without_letters_are_undetermined(spark, language_model):
    texts = [None, "", " \n", "12 + 3_4", "² € 🙂 ́", "漢", "7a"]
    predictions = identify_languages(
        make_numbered_documents(spark, texts), language_model
    ).collect()
    assert {row.doc_id for row in predictions if row.lang_pred == "und"} == set(
        range(5)
    )
    assert {row.doc_id for row in predictions if row.lang_score == 0} == set(range(5))


def test_breaks_ties_alphabetically(spark, language_pieces):
    training_df = frame(
        spark, [("same words", "z"), ("same words", "y")], LABELLED_SCHEMA
    )
    model = fit_language_model(training_df, language_pieces, iterations=1)
    [row] = identify_languages(
        make_numbered_documents(spark, ["words"]), model
    ).collect()
    assert row.lang_pred == "y" and math.isclose(row.lang_score, 0.5)


@pytest.mark.parametrize("rows", [[], [("unlabelled", None)]])
def test_model_fit_without_labels_predicts_undetermined(spark, language_pieces, rows):
    model = fit_language_model(frame(spark, rows, LABELLED_SCHEMA), language_pieces)
    result_df = identify_languages(make_numbered_documents(spark, ["word"]), model)
    assert_rows(result_df, [(0, "word", "und", 0.0, 0.0)])


def test_rejects_label_cardinality_exceeding_model_size_limit(spark):
    training_df = frame(spark, [("a", str(i)) for i in range(700)], LABELLED_SCHEMA)
    assert len(fit_language_model(training_df, PIECES, iterations=0).languages) == 700
    with pytest.raises(SpecError, match="over 699 languages"):
        fit_language_model(training_df, PIECES, max_model_bytes=699 * 4 * len(PIECES))


@pytest.mark.parametrize("length", [1, 256, 257, 258, 5000, 14_000])
def test_long_word_score_matches_reference_forward_pass(length):
    piece_log_probs = np.log(
        np.random.default_rng(0).dirichlet(np.ones(len(PIECES)), 2).T
    )
    for alphabet in (b"ab", b"b"):
        word = bytes(random.Random(length).choices(alphabet, k=length))
        expected = forward_log_probs(word, dict(zip(PIECES, piece_log_probs)))
        actual = LongWord(PieceTrie(PIECES), word).log_probabilities(piece_log_probs)
        assert actual == pytest.approx(expected, rel=1e-12)


def test_fit_on_long_word_matches_single_lattice(spark):
    text = "".join(random.Random(1).choices("ab", k=5000))
    training_df = frame(spark, [(text, "x")] * 2, LABELLED_SCHEMA)
    model = fit_language_model(training_df, PIECES, iterations=1, smoothing=0.1)
    lattice = Lattice(PieceTrie(PIECES), [f" {text}".encode()])
    posteriors = lattice.edge_posteriors(
        np.full((len(lattice.piece), 1), -math.log(len(PIECES)))
    )
    counts = 2 * np.bincount(lattice.piece, posteriors[:, 0]) + 0.1
    assert np.exp(model.log_pieces[:, 0]) == pytest.approx(
        counts / counts.sum(), rel=1e-5
    )


def test_model_save_and_load_round_trip(
    spark, language_model, language_pieces, tmp_path
):
    save_language_model(spark, language_model, str(tmp_path))
    loaded = load_language_model(spark, str(tmp_path), language_pieces)
    assert loaded.languages == language_model.languages
    assert np.array_equal(loaded.log_priors, language_model.log_priors)
    assert np.array_equal(loaded.log_pieces, language_model.log_pieces)
    with pytest.raises(SpecError, match="another vocabulary"):
        load_language_model(spark, str(tmp_path), PIECES)
