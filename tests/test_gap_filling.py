"""Tests that the imputation models beat their baselines on held-out data without label leakage."""

import math
import statistics

import pytest
from pyspark.sql.functions import col, when

from placeloom.analysis import gap_filling
from placeloom.operators.spatial import filter_valid_coordinates
from placeloom.queries import places
from placeloom.queries.settings import read_latest_exports
from tests.helpers import assert_rows, frame, collect_rows

MODELS = [
    (gap_filling.impute_population, "population", 10**9),
    (gap_filling.classify_settlement_type, "settlement_type", "leaked"),
    (gap_filling.predict_region, "admin_level_1", "leaked"),
]


def split(records_df, column, predictions_df, is_labelled=bool):
    """Return the training labels and the (actual, predicted) pairs for the held-out records."""
    labels = {
        row[:2]: row[2]
        for row in collect_rows(records_df.select("iso_code", "entity_id", column))
    }
    test_keys = {
        key
        for key, value in labels.items()
        if is_labelled(value) and key[1][-1] in "01"
    }
    missing_keys = {key for key, value in labels.items() if value in (None, "")}
    expected_roles = [(*key, "test") for key in test_keys] + [
        (*key, "missing") for key in missing_keys
    ]
    rows = collect_rows(predictions_df)
    assert sorted(row[:3] for row in rows) == sorted(expected_roles)
    assert len(test_keys) >= 100
    train_labels = [
        labels[key] for key in labels.keys() - test_keys if is_labelled(labels[key])
    ]
    return train_labels, [(labels[row[:2]], row[3]) for row in rows if row[2] == "test"]


def test_population_imputation_beats_geometric_mean_baseline(spark, data_dir):
    predictions_df = places.impute_population(spark, data_dir)
    records_df = read_latest_exports(spark, data_dir)
    train_labels, test_pairs = split(
        records_df, "population", predictions_df, lambda value: (value or 0) > 0
    )
    baseline = statistics.geometric_mean(train_labels)
    log_error = math.hypot(
        *[math.log(actual / predicted) for actual, predicted in test_pairs]
    )
    assert log_error <= 0.6 * math.hypot(
        *[math.log(actual / baseline) for actual, _ in test_pairs]
    )
    assert all(0 < row[3] < math.inf for row in collect_rows(predictions_df))


def test_settlement_type_classifier_beats_majority_class_baseline(spark, data_dir):
    predictions_df = places.classify_settlement_type(spark, data_dir)
    train_labels, test_pairs = split(
        read_latest_exports(spark, data_dir), "settlement_type", predictions_df
    )
    majority_class = statistics.mode(train_labels)
    gain = sum(
        (actual == predicted) - (actual == majority_class)
        for actual, predicted in test_pairs
    )
    assert gain >= 0.12 * len(test_pairs)
    assert {row[3] for row in collect_rows(predictions_df)} <= set(train_labels)


def test_region_prediction_meets_accuracy_threshold(spark, data_dir):
    predictions_df = places.predict_missing_region(spark, data_dir)
    _, test_pairs = split(
        filter_valid_coordinates(read_latest_exports(spark, data_dir)),
        "admin_level_1",
        predictions_df,
    )
    assert sum(actual == predicted for actual, predicted in test_pairs) >= 0.85 * len(
        test_pairs
    )


@pytest.mark.parametrize(("model", "column", "poison"), MODELS)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, sample_dir, model, column, poison
):
    records_df = read_latest_exports(spark, sample_dir)
    is_labelled = col(column) > type(poison)()
    is_held_out = col("entity_id").rlike("[01]$") & is_labelled
    poisoned_df = records_df.withColumn(
        column, when(is_held_out, poison).otherwise(col(column))
    )
    assert_rows(model(poisoned_df), collect_rows(model(records_df)))


@pytest.mark.parametrize(("model", "column", "value"), MODELS)
def test_predicts_null_without_training_data_and_label_of_single_example(
    spark, model, column, value
):
    place = {"iso_code": "XA", "latitude": 1.0, "longitude": 2.0}
    rows = [place | {"entity_id": "Q2"}, place | {"entity_id": "Q10", column: value}]
    expected_roles = [("XA", "Q2", "missing"), ("XA", "Q10", "test")]
    assert_rows(
        model(frame(spark, rows, "place_records")),
        [(*row, None) for row in expected_roles],
    )
    rows.append(place | {"entity_id": "Q3", column: value, "area_km2": math.nan})
    expected = float(value) if column == "population" else value
    assert_rows(
        model(frame(spark, rows, "place_records")),
        [(*row, expected) for row in expected_roles],
    )
