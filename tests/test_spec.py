"""Tests for spec parsing and validation, which run before any data is read."""

import logging
from dataclasses import replace

import pytest

from placeloom.errors import SpecError
from placeloom.functions.values import Form
from placeloom.plans import presets
from placeloom.plans.spec import Country, Field, Filters, Level
from placeloom.plans.spec_file import load_spec, parse_spec
from placeloom.sinks.csv import CsvFormat

MINIMAL_CONFIG = {
    "country": {"qid": "Q1", "language": "cs"},
    "data_fields": [{"field_name": "id", "property": "SUBJECT"}],
    "output": {"file_path": "out.csv"},
}


def test_minimal_config_uses_defaults():
    spec = parse_spec(MINIMAL_CONFIG | {"query_settings": {"timeout": 300}})
    assert spec.filters == Filters(exclude_historical=True)
    assert spec.csv == CsvFormat(",", "utf-8-sig", True, "%Y-%m-%d", "")
    assert (spec.columns, spec.root_types, spec.batch_level) == (["id"], (), None)


def test_id_keys_accept_graph_name_prefix():
    def make_config(prefix):
        return MINIMAL_CONFIG | {
            "country": {f"{prefix}qid": "Q1", "language": "cs"},
            "settlement_types": [
                {"type": "city", f"{prefix}qid": "Q515", "label": "City"}
            ],
            "data_fields": [{"field_name": "id", f"{prefix}property": "SUBJECT"}],
            "administrative_hierarchy": [{"level": 1, f"{prefix}instance_of": "Q5"}],
        }

    assert parse_spec(make_config("kg_")) == parse_spec(make_config(""))


def test_level_accepts_one_or_many_classes_and_batching_is_opt_in():
    levels = [
        {"level": 2, "instance_of": "Q5"},
        {"level": 1, "instance_of": ["Q6", "Q7"]},
    ]
    config = MINIMAL_CONFIG | {"administrative_hierarchy": [*levels, {"level": 3}]}
    spec = parse_spec(config | {"query_settings": {"batch_by_admin_level": 1}})
    assert [level.classes for level in spec.levels] == [("Q5",), ("Q6", "Q7"), ()]
    assert spec.columns == ["id", "admin_level_2", "admin_level_1", "admin_level_3"]
    assert spec.batch_level is None


@pytest.mark.parametrize(
    ("change", "message"),
    [
        ({"country": None}, "country is not set"),
        ({"country": {"qid": "Czechia", "language": "cs"}}, "not an entity id"),
        ({"country": {"a_qid": "Q1", "kg_qid": "Q2", "language": "cs"}}, "two keys"),
        ({"output": {"file_path": "../escaped.csv"}}, "inside the output folder"),
        ({"output": {"file_path": "/absolute.csv"}}, "inside the output folder"),
        ({"output": {"file_path": "a.csv", "compression": "rar"}}, "compression"),
        ({"data_fields": []}, "at least one field"),
        ({"data_fields": ["id"]}, r"data_fields\[0\] must be a mapping"),
        ({"output": {}}, "file_path is not set"),
        ({"output": {"file_path": "a", "delimiter": "||"}}, "cannot separate"),
        ({"output": {"file_path": "a", "encoding": "runes"}}, "unknown encoding"),
        ({"filters": {"min_population": 0}}, "needs a population field"),
        ({"filters": {"min_population": True}}, "cannot be True"),
        ({"filters": {"bounding_box": [1, 2, 3, 4]}}, "needs a coordinates field"),
        ({"filters": {"bounding_box": [1, 2, 3]}}, "four numbers"),
        ({"filters": {"bounding_box": [1, 2, 3, "4"]}}, "four numbers"),
        ({"query_settings": {"strategy": "fast"}}, "unknown strategy"),
        (
            {"query_settings": {"strategy": "by_admin_level"}},
            "batch_by_admin_level is not set",
        ),
    ],
)
def test_rejects_invalid_config(change, message):
    with pytest.raises(SpecError, match=message):
        parse_spec(MINIMAL_CONFIG | change)


@pytest.mark.parametrize(
    ("change", "message"),
    [
        ({"batch_level": 4}, "not configured"),
        ({"batch_level": 1, "levels": (Level(1),)}, "has no class"),
        ({"fields": (presets.ID, presets.ID)}, "declared twice"),
        ({"fields": (presets.ID, Field("x", "P1", "Admin_Level_1"))}, "filled twice"),
        ({"root_types": ("Q5 ",)}, "not an entity id"),
        ({"country": Country("", "cs")}, "not an entity id"),
    ],
)
def test_rejects_inconsistent_spec(change, message):
    with pytest.raises(SpecError, match=message):
        replace(presets.CZECHIA, **change)


def test_unreadable_file_raises_spec_error(tmp_path):
    (tmp_path / "broken.yaml").write_text("country: [")
    for name in ("broken.yaml", "absent.yaml"):
        with pytest.raises(SpecError, match=name):
            load_spec(tmp_path / name)


def test_only_coordinate_fields_map_to_two_columns():
    with pytest.raises(SpecError, match="cannot fill"):
        Field("population", "P1082", ("low", "high"))


def test_form_precedence_is_coordinates_then_data_type_then_property():
    assert Field("a", "P625", ("lat", "lon"), data_type="integer").form is Form.POINT
    assert Field("a", "P625").form is Form.POINT
    assert Field("a", "P856", data_type="year").form is Form.YEAR
    assert Field("a", "P856", data_type="item").form is Form.URL


def test_column_pruning_keeps_id_and_filter_fields():
    spec, output_columns = presets.SLOVAKIA.narrowed(["website"])
    assert output_columns == ["entity_id", "website", "admin_level_1", "admin_level_2"]
    assert "latitude" in spec.columns and "population" not in spec.columns
    with pytest.raises(SpecError, match="webiste"):
        presets.SLOVAKIA.narrowed(["webiste"])


def test_presets_log_no_warnings(caplog):
    with caplog.at_level(logging.WARNING):
        for spec in presets.PRESETS.values():
            spec.warn_of_oddities()
    assert not caplog.records


def test_exact_key_takes_precedence_over_suffix_match():
    country = {
        "capital_qid": "Q2",
        "qid": "Q1",
        "neighbour_qid": "Q3",
        "language": "cs",
    }
    fields = [{"field_name": "id", "property": "SUBJECT", "a_qid": "Q4", "b_qid": "Q5"}]
    config = {
        "country": country,
        "data_fields": fields,
        "output": {"file_path": "./a.csv"},
    }
    assert parse_spec(config).country.id == "Q1"
