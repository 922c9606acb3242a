"""Ordering, record and profile operators on small rows."""

import random
import statistics
from collections import defaultdict
from datetime import date

import pytest
from pyspark.sql.functions import explode

from placeloom.errors import SpecError
from placeloom.operators import ordering, profile, records
from placeloom.sources.tables import read_table
from tests.helpers import (
    assert_rows,
    frame,
    get_physical_plan,
    collect_rows,
    session_settings,
)


@pytest.fixture
def many_slices(spark, as_if_large):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "11"}):
        yield


def make_skewed_rows():
    """Most rows in one group, most of those with one value, and groups of one and two rows."""
    draw = random.Random(5)
    values = [
        draw.choice([7, 7, 7, None, draw.randrange(-500, 500)]) for _ in range(900)
    ]
    rows = [(draw.choice("aaaaaabc"), value) for value in values]
    rows += [("d", draw.randrange(10**6)) for _ in range(400)]
    return [*rows, ("one", 1), ("two", 1), ("two", 4), ("nulls", None)]


def test_rows_are_numbered_across_slices(spark, many_slices):
    rows = [
        (key, value or 0, number)
        for number, (key, value) in enumerate(make_skewed_rows())
    ]
    table = frame(spark, rows, "key string, value int, id int")
    whole = [(*row, place) for place, row in enumerate(sorted(rows), start=1)]
    assert_rows(ordering.number_rows(table, ["key", "value", "id"]), whole)
    starts = {key: place for key, _, _, place in reversed(whole)}
    grouped = [(*row, place - starts[row[0]] + 1) for *row, place in whole]
    assert_rows(ordering.number_rows(table, ["value", "id"], within=["key"]), grouped)


@pytest.mark.parametrize(
    ("limit", "count"), [(None, 9), (0, 9), (2, 2), (5, 5), (50, 9)]
)
def test_first_rows_by_either_method(spark, monkeypatch, limit, count):
    monkeypatch.setattr(ordering, "MAX_TOP_K", 3)
    first = ordering.first_rows(spark.range(9, 0, -1), ["id"], limit)
    assert_rows(first, [(number, number) for number in range(1, count + 1)])


def test_negative_limit_is_refused(spark):
    with pytest.raises(SpecError):
        ordering.first_rows(spark.range(3), ["id"], -1)


def test_middle_values_are_exact(spark, many_slices):
    rows = make_skewed_rows()
    groups = defaultdict(list)
    for key, value in rows:
        if value is not None:
            groups[key].append(value)
    assert_rows(
        ordering.middle_values(
            frame(spark, rows, "key string, value int"), ["key"], "value"
        ),
        [
            (key, statistics.median_low(v), statistics.median_high(v))
            for key, v in groups.items()
        ],
    )


def test_columns_that_do_not_exist_are_skipped_in_the_order(spark):
    table = frame(spark, [], "extra int, export_date int, b int, a int")
    assert (
        records.order_columns(table, ["a", "gone", "b"]).columns == table.columns[::-1]
    )


def test_repeated_level_name_keeps_its_last_level(spark):
    units = frame(
        spark, [("a", None, "c")], ", ".join(f"admin_level_{n} string" for n in "123")
    )
    as_map = records.hierarchy_map({1: "Unit", 2: "District", 3: "Unit"})
    assert_rows(units.select(explode(as_map)), [("Unit", "c"), ("District", "")])


def test_latest_exports_are_a_scan_filter_or_else_a_join(
    spark, sample_dir, monkeypatch
):
    exports = read_table(spark, sample_dir, "place_records")
    current = records.get_latest_records(exports)
    assert "Exchange" not in get_physical_plan(
        current
    ) and "EqualTo(export_date" in get_physical_plan(current)
    assert {date(2025, 5, 1), date(2025, 6, 1)} == {
        row[-1] for row in collect_rows(current)
    }
    monkeypatch.setattr(records, "MAX_INLINED_VALUES", 2)
    assert_rows(records.get_latest_records(exports), collect_rows(current))


def test_coverage_of_an_exact_half_goes_up(spark):
    table = spark.range(2000).selectExpr(
        "IF(id < 289, 0, NULL) AS a", "IF(id = 0, ' ', '') AS b"
    )
    coverage = profile.column_coverage(table, ["a", "b"]).select(
        "column_name", "coverage_pct"
    )
    assert dict(collect_rows(coverage)) == {"a": 14.5, "b": 0.1}


def test_profiles_of_an_empty_table(spark):
    empty = frame(spark, [], "a string, b double")
    assert_rows(profile.column_coverage(empty, ["a"]), [("a", 0, 0, 0.0, True)])
    assert_rows(profile.missing_counts(empty, ["a", "b"]), [])
    assert_rows(profile.numeric_summary(empty), [])
    assert_rows(profile.numeric_summary(frame(spark, [("x",)], "a string")), [])
