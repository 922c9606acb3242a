"""Test that graph exports propagate to the published files, archive, diff and register."""

import gzip
import json
from dataclasses import replace
from datetime import UTC, date, datetime

import pytest

from placeloom.analysis.history import diff_exports
from placeloom.errors import EmptyExportError, SpecError
from placeloom.jobs.archive import (
    ExportArchive,
    GraphHistory,
    backfill,
    extract_and_publish,
)
from placeloom.jobs.publish import FORMATS
from placeloom.jobs.register import SettlementRegister
from placeloom.plans import presets
from placeloom.plans.spec import Country, Field, Spec
from tests.helpers import assert_rows, frame, make_graph, list_part_files

POPULATION_FIELD = Field("people", "P1082", data_type="integer")
FIELDS = (POPULATION_FIELD, presets.OPTIONAL_COORDINATES, Field("zone", "P421"))
SPEC = Spec(Country("Q1", "cs", iso_code="XT"), FIELDS)
MAY, JUNE, JULY = (date(2025, month, 1) for month in (5, 6, 7))


def make_town_graph(spark, **populations):
    facts = {"P17": "Q1", "P625": "Point(15 50)", "P421": "Q9"}
    entities = {
        name: facts | {"P1082": n, "cs": "Žleb"} for name, n in populations.items()
    }
    return make_graph(spark, entities)


def test_successive_exports_update_diff_and_register(spark, tmp_path):
    archive = ExportArchive(spark, str(tmp_path / "archive"))
    out_dir = str(tmp_path / "out")
    extract_and_publish(
        make_town_graph(spark, a="1", b="2"), SPEC, ["csv"], out_dir, archive, MAY
    )
    extract_and_publish(
        make_town_graph(spark, wrong="9"), SPEC, ["csv"], out_dir, archive, JUNE
    )
    published = extract_and_publish(
        make_town_graph(spark, b="3"), SPEC, FORMATS, out_dir, archive, JUNE
    )
    with pytest.raises(EmptyExportError):
        extract_and_publish(
            make_town_graph(spark), SPEC, FORMATS, out_dir, archive, JUNE
        )

    for published_df in published.values():
        actual_df = published_df.select(
            "entity_id", "name_local", "population", "latitude"
        )
        assert_rows(actual_df, [("b", "Žleb", 3, 50.0)])
    [csv_gz_file] = list_part_files(
        tmp_path / "out" / "csv.gz" / "output_name=xt.csv.gz"
    )
    assert (
        gzip.decompress(csv_gz_file.read_bytes())
        .decode()
        .endswith(",XT,2025-06-01,Q9\n")
    )
    [json_file], [json_gz_file] = (
        list_part_files(tmp_path / "out" / name) for name in ("json", "json.gz")
    )
    assert json_file.read_bytes() == gzip.decompress(json_gz_file.read_bytes())
    [geojson_file] = list_part_files(tmp_path / "out" / "geojson")
    assert json.loads(geojson_file.read_text())["geometry"]["coordinates"] == [15, 50]

    diff_columns = ("entity_id", "change_kind", "changed_columns")
    diff_df = diff_exports(archive.read()).select(*diff_columns)
    assert_rows(diff_df, [("a", "removed", None), ("b", "changed", "population")])
    register = SettlementRegister(spark, str(tmp_path / "register"))
    assert register.merge(archive.read()) == [MAY, JUNE]
    assert_rows(
        register.read().select("entity_id", "is_active"), [("a", False), ("b", True)]
    )


@pytest.mark.parametrize(
    ("change", "fault"),
    [
        ({"country": Country("Q1", "cs")}, "iso_code"),
        ({"fields": (Field("population", "P1082"),)}, "meaning"),
    ],
)
def test_rejects_specs_incompatible_with_archive(spark, tmp_path, change, fault):
    archive = ExportArchive(spark, str(tmp_path))
    with pytest.raises(SpecError, match=fault):
        spec = replace(SPEC, **change)
        extract_and_publish(
            make_town_graph(spark), spec, ["csv"], str(tmp_path), archive, MAY
        )


def test_backfill_is_point_in_time_and_overwrites_only_requested_dates(
    spark, tmp_path, caplog
):
    def make_change(month, day, *values):
        return (
            100 * month + day,
            datetime(2025, month, day, tzinfo=UTC),
            None,
            *values,
        )

    changes = [
        make_change(5, 1, "add", "a", "P17", "Q1"),
        make_change(6, 1, "add", "a", "P1082", "7"),
    ]
    label_changes_df = frame(
        spark, [make_change(6, 30, "set", "a", "cs", "Brod")], "label_changes"
    )
    history = GraphHistory(
        make_town_graph(spark), frame(spark, changes, "graph_changes"), label_changes_df
    )
    archive = ExportArchive(spark, str(tmp_path))
    columns = ("export_date", "name_local", "population")

    assert backfill(history, SPEC, [JULY, MAY, JUNE, JULY], archive) == {
        MAY: 0,
        JUNE: 1,
        JULY: 1,
    }
    assert "2025-05-01" in caplog.text
    assert_rows(archive.read().select(*columns), [(JUNE, "a", None), (JULY, "Brod", 7)])
    history_without_changes = replace(history, changes=history.changes.limit(0))
    assert backfill(history_without_changes, SPEC, [JUNE], archive) == {JUNE: 0}
    assert_rows(archive.read().select(*columns), [(JULY, "Brod", 7)])
