"""Tests for text statistics, boosted-tree scoring, monotonic constraints and quality rules."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from placeloom.errors import SpecError
from placeloom.llm.boosting import FALLING, FREE, RISING, BoostingParams, fit_forest
from placeloom.llm.quality_rules import (
    FEATURES,
    QualityThresholds,
    apply_quality_rules,
    fit_quality_rules,
    load_quality_rules,
    save_quality_rules,
)
from placeloom.llm.text_statistics import text_statistics
from tests.helpers import frame
from tests.llm.brute_force import base_statistics
from tests.llm.corpora import (
    collect_ordered_by_id,
    make_documents,
    make_numbered_documents,
    prose,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def make_uppercase_text(seed: int) -> str:
    return prose(seed, 80).upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def training(spark):
    texts = [
        prose(seed, 80) if seed % 3 else make_uppercase_text(seed) for seed in range(90)
    ]
    return make_numbered_documents(spark, texts), frame(
        spark, [(n, min(n % 3, 1)) for n in range(90)], LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def noisy_rows():
    """Return features and noisy labels.

    The signal increases with feature 0, decreases with feature 1 and is non-monotonic in feature 2.
    """
    rng = np.random.default_rng(1)
    features = rng.normal(size=(1500, 3))
    signal = features[:, 0] - features[:, 1] + 1 - features[:, 2] ** 2
    return features, (signal + rng.normal(size=1500) > 0).astype(float)


@given(
    st.lists(
        st.text("ab \n\r\t\x0b\x1c\x85\xa0#é🙂", max_size=40), min_size=1, max_size=6
    )
)
def test_batch_statistics_match_per_text_statistics(texts):
    stats = text_statistics(
        pa.array([text.encode() for text in texts * 2], pa.binary())
    )
    base_counts = (stats.n_words, stats.word_chars, stats.n_symbols, stats.n_dup_lines)
    actual = zip(*base_counts, stats.n_repeat_words, QualityThresholds().fail(stats))
    assert list(actual) == list(map(base_statistics, texts * 2))


def test_vectorized_scoring_matches_tree_traversal(noisy_rows):
    features, labels = noisy_rows
    forest = fit_forest(features[:1000], labels[:1000], [RISING, FALLING, FREE])

    def get_leaf_value(row: np.ndarray, node: int) -> float:
        while forest.left[node] != node:
            is_above = row[forest.feature[node]] > forest.threshold[node]
            node = forest.right[node] if is_above else forest.left[node]
        return forest.value[node]

    margins = [
        forest.bias + sum(get_leaf_value(row, root) for root in forest.roots)
        for row in features[:50]
    ]
    expected = 1 / (1 + np.exp(-np.array(margins)))
    assert forest.probabilities(features[:50]) == pytest.approx(expected)
    assert (
        np.mean((forest.probabilities(features[1000:]) > 0.5) == labels[1000:]) > 0.78
    )


def test_monotonic_constraints_hold_despite_label_noise(noisy_rows):
    features, labels = noisy_rows

    def min_signed_step(constraints: list[int], column: int, direction: int) -> float:
        forest = fit_forest(
            features, labels, constraints, BoostingParams(trees=30, depth=5)
        )
        grid = np.repeat(features[:100], 60, axis=0)
        grid[:, column] = np.tile(np.linspace(-3, 3, 60), 100)
        return (direction * np.diff(forest.probabilities(grid).reshape(100, 60))).min()

    for column, direction in enumerate([RISING, FALLING]):
        assert min_signed_step([RISING, FALLING, FREE], column, direction) >= -1e-12
        assert min_signed_step([FREE] * 3, column, direction) < -0.01


def test_rejects_held_out_junk_and_thresholds_override_model(spark, training):
    texts = [
        prose(500, 50),
        prose(501, 5000),
        make_uppercase_text(502),
        prose(503, 49),
        f"{prose(5, 40)} " * 2,
    ]
    scored_df = apply_quality_rules(
        make_numbered_documents(spark, [*texts, None]), fit_quality_rules(*training)
    )
    assert collect_ordered_by_id(scored_df, "kept") == [
        True,
        True,
        False,
        False,
        False,
        False,
    ]
    assert collect_ordered_by_id(scored_df, "base_failed") == [
        False,
        False,
        False,
        True,
        True,
        True,
    ]


def test_training_ignores_duplicates_nulls_and_conflicting_labels(spark, training):
    docs, labels = training
    invalid_labels = frame(
        spark, [(None, 0), (1, None), (500, 0), (500, 1)], LABELS_SCHEMA
    )
    extra_docs = make_documents(
        spark, [(500, prose(9, 50)), (None, make_uppercase_text(9))]
    )
    retrained = fit_quality_rules(
        docs.union(docs).union(extra_docs), labels.union(labels).union(invalid_labels)
    )
    assert np.array_equal(retrained.value, fit_quality_rules(docs, labels).value)


def test_empty_training_set_falls_back_to_thresholds(spark, training):
    untrained = fit_quality_rules(*training, max_documents=0)
    [row] = apply_quality_rules(
        make_numbered_documents(spark, [make_uppercase_text(1)]), untrained
    ).collect()
    assert row.rule_score == 0.5 and row.kept


def test_rejects_unknown_feature(training):
    with pytest.raises(SpecError, match="vowels"):
        fit_quality_rules(*training, trends={"vowels": RISING})


def test_saved_model_reproduces_scores_and_rejects_changed_features(
    spark, training, tmp_path, monkeypatch
):
    forest = fit_quality_rules(*training)
    path = str(tmp_path / "rules")
    save_quality_rules(spark, forest, path)
    unlabelled_df = make_numbered_documents(
        spark, [prose(600, 70), make_uppercase_text(601), None]
    )
    scored_df = apply_quality_rules(unlabelled_df, load_quality_rules(spark, path))
    assert collect_ordered_by_id(scored_df, "rule_score") == collect_ordered_by_id(
        apply_quality_rules(unlabelled_df, forest), "rule_score"
    )
    monkeypatch.setitem(FEATURES, "newer", FEATURES["words"])
    with pytest.raises(SpecError, match="features"):
        load_quality_rules(spark, path)
