"""Tests for CRF inference against enumeration, and for the quality classifier on held-out texts."""

from itertools import product

import numpy as np
import pytest

from placeloom.llm.crf import LinearChainCRF, fit_crf
from placeloom.llm.quality import fit_quality_model, score_quality
from tests.helpers import frame
from tests.llm.corpora import collect_ordered_by_id, make_numbered_documents, prose

LABELS_SCHEMA = "doc_id bigint, quality int"


def junk(seed: int, words: int) -> str:
    """Generate low-quality text by corrupting prose in one of three ways."""
    corrupt_word = ["{0}### ", "{0} | ", "{0} {0} {0} "][seed % 3].format
    lines = prose(seed, words).splitlines()
    return "\n".join("".join(map(corrupt_word, line.split())) for line in lines)


@pytest.fixture(scope="module")
def training(spark):
    docs = make_numbered_documents(
        spark, [(prose if i % 4 else junk)(i, 120) for i in range(120)]
    )
    return docs, frame(spark, [(i, int(i % 4 > 0)) for i in range(120)], LABELS_SCHEMA)


@pytest.fixture(scope="module")
def model(training):
    return fit_quality_model(*training)


def test_forward_backward_matches_exhaustive_enumeration():
    rng = np.random.default_rng(0)
    lengths = np.array([1, 7, 0, 2, 5])
    crf = LinearChainCRF(rng.normal(size=3), rng.normal(size=(2, 2)))
    features = rng.normal(size=(lengths.sum(), 3))

    marginals = []
    transitions = np.zeros((2, 2))
    log_normaliser = 0.0
    for log_odds in np.split(features @ crf.weights, np.cumsum(lengths)[:-1]):
        paths = np.array(list(product([0, 1], repeat=len(log_odds))), int)
        weights = np.exp(
            paths @ log_odds + crf.transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        log_normaliser += np.log(weights.sum())
        marginals += list(weights @ paths / weights.sum())
        for path, weight in zip(paths, weights):
            np.add.at(transitions, (path[:-1], path[1:]), weight / weights.sum())

    inferred = crf.infer(features, lengths)
    assert inferred.marginals == pytest.approx(marginals)
    assert inferred.transitions == pytest.approx(transitions)
    assert inferred.log_normaliser == pytest.approx(log_normaliser)


def test_inference_is_numerically_stable_on_long_chain_with_extreme_features():
    features = np.random.default_rng(1).choice([-1e6, 1e6], size=(200_000, 1))
    crf = LinearChainCRF(np.ones(1), 5 * np.eye(2))
    marginals = crf.infer(features, np.array([len(features)])).marginals
    assert np.allclose(marginals, features[:, 0] > 0)


def test_fitted_crf_matches_empirical_feature_counts():
    rng = np.random.default_rng(2)
    lengths = np.full(40, 25)
    labels = np.repeat(rng.integers(2, size=200), 5)
    features = np.column_stack([np.ones(1000), labels + rng.normal(size=1000)])
    crf = fit_crf(features, labels, lengths, penalty=1e-6, iterations=200)
    marginals = crf.infer(features, lengths).marginals
    assert marginals @ features == pytest.approx(labels @ features, abs=0.05)
    assert (
        np.mean((marginals > 0.5) == labels)
        > np.mean((features[:, 1] > 0.5) == labels) + 0.05
    )


def test_classifies_held_out_texts(spark, model):
    texts = [
        make_text(seed, 90) for make_text in (prose, junk) for seed in range(1000, 1020)
    ]
    scores = collect_ordered_by_id(
        score_quality(make_numbered_documents(spark, texts), model), "quality_score"
    )
    assert min(scores[:20]) > 0.8 and max(scores[20:]) < 0.2


def test_score_is_weighted_by_line_length(spark, model):
    lines = [
        prose(1, 90).replace("\n", " "),
        junk(3, 20).replace("\n", " ").strip(),
    ] * 2
    [row] = score_quality(
        make_numbered_documents(spark, ["\n\n".join(lines)]), model
    ).collect()
    assert row.quality_score == pytest.approx(
        np.average(row.line_scores, 0, [*map(len, lines)])
    )


def test_detects_junk_after_long_clean_prefix(spark, model):
    good, bad = prose(5, 20_000), junk(6, 20_000)
    [row] = score_quality(
        make_numbered_documents(spark, [f"{good}\n{bad}"]), model
    ).collect()
    assert row.line_scores[0] > 0.9 and row.line_scores[-1] < 0.1
    assert row.quality_score == pytest.approx(len(good) / len(good + bad), abs=0.02)


def test_flags_single_junk_line_in_clean_text(spark, model):
    def make_line(make_text, seed: int) -> str:
        return make_text(seed, 25).replace("\n", " ")

    generators = [prose, prose, junk, prose, prose]
    texts = [
        "\n".join(map(make_line, generators, range(seed, seed + 5)))
        for seed in range(2000, 2300, 5)
    ]
    scores = np.array(
        collect_ordered_by_id(
            score_quality(make_numbered_documents(spark, texts), model), "line_scores"
        )
    )
    assert (
        np.mean(scores[:, 2] < 0.5) >= 0.9
        and np.mean(np.delete(scores, 2, 1) > 0.5) >= 0.9
    )


def test_null_and_blank_texts_score_zero(spark, model):
    scored_df = score_quality(
        make_numbered_documents(spark, [None, "", " \n\t\n"]), model
    )
    assert [(row.quality_score, row.line_scores) for row in scored_df.collect()] == [
        (0.0, [])
    ] * 3


def test_training_ignores_duplicates_nulls_and_conflicting_labels(
    spark, training, model
):
    docs, labels = training
    invalid_labels = frame(
        spark, [(None, 0), (1, None), (500, 0), (500, 1)], LABELS_SCHEMA
    )
    extra_docs = frame(
        spark, [(500, prose(9, 50)), (None, junk(9, 50))], "doc_id bigint, text string"
    )
    retrained = fit_quality_model(
        docs.union(docs).union(extra_docs), labels.union(labels).union(invalid_labels)
    )
    assert np.array_equal(retrained.field.weights, model.field.weights)


@pytest.mark.parametrize("bound", [{"max_documents": 0}, {"max_lines": 0}])
def test_empty_training_set_gives_neutral_score(spark, training, bound):
    untrained = fit_quality_model(*training, **bound)
    assert collect_ordered_by_id(
        score_quality(make_numbered_documents(spark, ["a\nb"]), untrained),
        "quality_score",
    ) == [0.5]
