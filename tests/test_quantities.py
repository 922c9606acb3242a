"""Ranks, dates and units of figures, on statements written by hand."""

from datetime import date

from placeloom.jobs.quantities import export_with_units
from placeloom.operators.quantities import population_series
from placeloom.plans import presets
from placeloom.plans.spec import Country, Spec
from tests.helpers import RUN_TIME, assert_rows, read_csv_rows, frame, make_graph

OLD, NEW = date(2020, 1, 1), date(2024, 1, 1)
UNITS = [
    ("ft", "foot", "length", 0.3048),
    ("ha", "hectare", "area", 1e4),
    ("rod", "rod", "length", None),
]


def make_quantity_statements(spark, *rows):
    numbered = [(number, *row) for number, row in enumerate(rows)]
    return frame(spark, numbered + numbered, "quantity_statements")


def test_the_latest_usable_figure_of_the_best_rank_is_converted(
    spark, tmp_path, caplog
):
    fields = (presets.ID, presets.POPULATION, presets.ELEVATION, presets.AREA)
    spec = Spec(Country("Q1", "cs"), fields)
    graph = make_graph(spark, dict.fromkeys("abc", {"P17": "Q1", "P1082": "999"}))
    stated = make_quantity_statements(
        spark,
        ("a", "P1082", "1", None, "normal", None),
        ("a", "P1082", "2", None, "normal", OLD),
        ("a", "P1082", "30", None, "normal", NEW),
        ("a", "P1082", "4.9", "ft", "normal", NEW),
        ("a", "P1082", "3", None, "deprecated", NEW),
        ("a", "P2044", "100", "ft", "preferred", OLD),
        ("a", "P2044", "5", "rod", "normal", NEW),
        ("a", "P2046", "250", "ha", "normal", None),
        ("a", "P2046", "3", None, "normal", None),
        ("b", "P1082", "many", None, "preferred", NEW),
        ("b", "P1082", "7", None, "normal", NEW),
        ("b", "P2044", "5", "ha", "normal", NEW),
        ("b", "P2044", "6", None, "normal", None),
        ("b", "P2046", "5", "unlisted", "normal", NEW),
        ("abroad", "P2046", "5", "unlisted", "normal", NEW),
    )
    units = frame(spark, UNITS, "measure_units")
    export = export_with_units(graph, spec, stated, units, str(tmp_path), RUN_TIME)
    assert [row[:-1] for row in read_csv_rows(export.path)] == [
        ["entity_id", "population", "population_as_of", "elevation_m", "area_km2"],
        ["a", "4", "2024-01-01", "30.48", "2.5"],
        ["b", "", "", "6.0", ""],
        ["c", "", "", "", ""],
    ]
    report = spark.read.parquet(str(tmp_path / "settlements.unconverted.parquet"))
    assert_rows(report.select("s", "unit_id"), [("b", "ha"), ("b", "unlisted")])
    assert "cannot be converted: 2" in caplog.text


def test_a_preferred_population_hides_only_its_own_date(spark):
    stated = make_quantity_statements(
        spark,
        ("a", "P1082", "-5", None, "normal", OLD),
        ("a", "P1082", "0", None, "normal", OLD),
        ("a", "P1082", "1", None, "normal", NEW),
        ("a", "P1082", "35", None, "preferred", NEW),
        ("a", "P1082", "9", None, "preferred", None),
        ("b", "P1082", "many", None, "preferred", NEW),
        ("b", "P1082", "12.9", None, "normal", NEW),
        ("b", "P1082", "3", None, "deprecated", OLD),
    )
    assert_rows(
        population_series(stated),
        [
            ("a", OLD, -5, None, None, None),
            ("a", NEW, 35, OLD, -5, 10.0),
            ("b", NEW, 12, None, None, None),
        ],
    )
