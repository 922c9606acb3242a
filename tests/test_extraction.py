"""Tests for the extraction rules, using synthetic entities that target each rule."""

from dataclasses import replace

import pytest

from placeloom.analysis.spec_design import filter_funnel
from placeloom.errors import SpecError
from placeloom.plans import presets
from placeloom.plans.extraction import extract
from placeloom.plans.hierarchy import list_regions, select_settlements
from placeloom.plans.spec import Country, Field, Filters, Level, Spec
from placeloom.sinks.csv import CsvFormat
from tests.helpers import RUN_TIME, assert_rows, make_graph, collect_rows

BASE_SPEC = Spec(Country("Q1", "cs"), (presets.ID,))
COUNTRY_FACT = {"P17": "Q1"}


def run(spark, entities, *fields, **spec_overrides):
    spec = replace(BASE_SPEC, fields=(presets.ID, *fields), **spec_overrides)
    records_df = extract(make_graph(spark, entities), spec, RUN_TIME).drop(
        "export_date"
    )
    assert records_df.dtypes == spark.createDataFrame([], spec.schema).dtypes
    return records_df


CLASSES = {
    "Q515": {"cs": "město", "en": "city"},
    "Q532": {"en": "village"},
    "Q10": {"P279": ["Q515", "Q11"], "cs": "podtřída"},
    "Q11": {"P279": ["Q10", "Q532"]},
    "Q12": {"P279": "Q19730508"},
    "direct": COUNTRY_FACT | {"P31": "Q515"},
    "two_roots": COUNTRY_FACT | {"P31": "Q10"},
    "dissolved": COUNTRY_FACT | {"P31": ["Q515", "Q19730508"]},
    "dissolved_by_subclass": COUNTRY_FACT | {"P31": ["Q532", "Q12"]},
    "no_class": COUNTRY_FACT,
    "abroad": {"P17": "Q2", "P31": "Q515", "P131": "Q1"},
}


def test_type_is_first_matching_root_and_only_direct_historical_instances_are_excluded(
    spark,
):
    expected = [
        ("direct", "město"),
        ("two_roots", "village"),
        ("dissolved_by_subclass", "village"),
    ]
    assert_rows(
        run(spark, CLASSES, presets.SETTLEMENT_TYPE, root_types=("Q532", "Q515")),
        expected,
    )


def test_include_types_restricts_root_types_and_historical_filter_can_be_disabled(
    spark,
):
    filters = Filters(include_types=("Q515",), exclude_historical=False)
    result_df = run(
        spark,
        CLASSES,
        presets.SETTLEMENT_TYPE,
        root_types=("Q532", "Q515"),
        filters=filters,
    )
    assert_rows(
        result_df, [(name, "město") for name in ("direct", "two_roots", "dissolved")]
    )


def test_include_types_disjoint_from_root_types_returns_no_rows(spark):
    filters = Filters(include_types=("Q3957",))
    assert_rows(run(spark, CLASSES, root_types=("Q515",), filters=filters), [])


def test_without_root_types_any_class_matches_and_is_used_as_type(spark):
    expected = {
        "direct": "město",
        "two_roots": "podtřída",
        "dissolved_by_subclass": "Q12",
    }
    assert_rows(
        run(spark, CLASSES, Field("kind", "P31")),
        [*expected.items(), ("no_class", None)],
    )


@pytest.mark.parametrize("roots", [(), ("Q515",)])
@pytest.mark.parametrize("exclude_historical", [True, False])
def test_audits_select_same_entities_as_extraction(spark, roots, exclude_historical):
    spec = replace(
        BASE_SPEC,
        root_types=roots,
        filters=Filters(exclude_historical=exclude_historical),
    )
    graph = make_graph(spark, CLASSES)
    extracted_ids = collect_rows(extract(graph, spec, RUN_TIME).select("entity_id"))
    assert_rows(select_settlements(graph.triples, spec), extracted_ids)
    assert filter_funnel(graph.triples, spec).tail(1)[0].entity_count == len(
        extracted_ids
    )


def test_admin_levels_resolve_independently_and_match_only_direct_instances(spark):
    entities = {
        "north": {"P31": "Q21", "cs": "Sever"},
        "south": {"P31": "Q21", "cs": "Jih"},
        "district": {"P31": "Q22", "P131": ["north", "ring"], "en": "District"},
        "ring": {"P131": "district"},
        "Q23": {"P279": "Q22"},
        "lookalike": {"P31": "Q23", "P131": "north"},
        "diocese": {"P31": "Q24"},
        "plain": COUNTRY_FACT | {"P131": "ring", "P708": "diocese"},
        "skips_a_level": COUNTRY_FACT | {"P131": ["lookalike", "diocese"]},
        "two_regions": COUNTRY_FACT | {"P131": ["district", "south"]},
        "own_unit": COUNTRY_FACT | {"P31": "Q22", "P131": "district", "cs": "Brod"},
        "nowhere": COUNTRY_FACT,
    }
    levels = (
        Level(1, ("Q21",)),
        Level(2, ("Q22",)),
        Level(3),
        Level(4, ("Q24",), link="P708"),
    )
    assert_rows(
        run(spark, entities, levels=levels),
        [
            ("plain", "Sever", "District", None, "diocese"),
            ("skips_a_level", "Sever", None, None, None),
            ("two_regions", "Jih", "District", None, None),
            ("own_unit", "Sever", "Brod", None, None),
            ("nowhere", None, None, None, None),
        ],
    )


def test_population_bounds_apply_to_each_value_before_truncation(spark):
    populations = {
        "both": ["900", "1100.9"],
        "over": "2000.5",
        "edge": "2000",
        "none": "many",
    }
    entities = {
        name: COUNTRY_FACT | {"P1082": values} for name, values in populations.items()
    }
    result_df = run(spark, entities, presets.POPULATION, filters=Filters(1000, 2000))
    assert_rows(result_df, [("both", 1100), ("edge", 2000)])


def test_overflowing_population_is_null_but_passes_minimum_filter(spark):
    entities = {
        "huge": COUNTRY_FACT | {"P1082": "1e30"},
        "zero": COUNTRY_FACT | {"P1082": "0"},
        "none": COUNTRY_FACT,
    }
    result_df = run(
        spark, entities, presets.POPULATION, filters=Filters(min_population=0)
    )
    assert_rows(result_df, [("huge", None), ("zero", 0)])


def test_bounding_box_is_inclusive_and_checks_both_coordinates_of_each_point(spark):
    points = {
        "edge": "Point(10 40)",
        "one_inside": ["Point(0 41)", "Point(19 42)", "Point(11 49)"],
        "crossed": ["Point(15 0)", "Point(0 45)"],
    }
    entities = {
        name: COUNTRY_FACT | {"P625": values} for name, values in points.items()
    } | {"none": COUNTRY_FACT}
    filters = Filters(bounding_box=(40, 10, 50, 20))
    result_df = run(spark, entities, presets.OPTIONAL_COORDINATES, filters=filters)
    assert_rows(result_df, [("edge", 40.0, 10.0), ("one_inside", 42.0, 19.0)])


def test_required_field_accepts_zero_but_rejects_invalid_values_and_null_text(spark):
    entities = {
        "zero": COUNTRY_FACT | {"P1082": ["0", "x"], "P281": ["", "1"]},
        "invalid": COUNTRY_FACT | {"P1082": "x", "P281": "1"},
        "marked": COUNTRY_FACT | {"P1082": "1", "P281": "N/A"},
    }
    fields = [
        replace(field, required=True)
        for field in (presets.POPULATION, presets.POSTAL_CODE)
    ]
    assert_rows(
        run(spark, entities, *fields, csv=CsvFormat(null_text="N/A")),
        [("zero", 0, "1")],
    )


def test_names_fall_back_to_country_language_then_english_then_id(spark):
    entities = {
        "all": COUNTRY_FACT | {"de": "Prag", "cs": "Praha", "en": "Prague"},
        "local": COUNTRY_FACT | {"cs": "Brno", "en": "Bruno"},
        "english": COUNTRY_FACT | {"cs": "", "en": "Pilsen"},
        "bare": COUNTRY_FACT | {"en-gb": "Elsewhere"},
    }
    fields = presets.local_name_field("cs"), Field(
        "x", "rdfs:label", "name `de`.1", language="de"
    )
    assert_rows(
        run(spark, entities, *fields),
        [
            ("all", "Praha", "Prag"),
            ("local", "Brno", "Brno"),
            ("english", "Pilsen", "Pilsen"),
            ("bare", "bare", "bare"),
        ],
    )


@pytest.mark.parametrize("level_no", [2, 4])
def test_list_regions_rejects_level_without_class(spark, level_no):
    with pytest.raises(SpecError, match=f"level {level_no}"):
        list_regions(make_graph(spark, {}), presets.POLAND, [level_no])
