"""Tests for the files written by export jobs, including failed and interrupted runs."""

import codecs
import logging
from dataclasses import replace

import pytest

from placeloom.errors import EmptyExportError, SpecError, StorageError
from placeloom.jobs import export as export_job
from placeloom.jobs.all_specs import export_all_specs
from placeloom.jobs.export import export_entities, write_report
from placeloom.jobs.regions import RegionalExport
from placeloom.plans import presets
from placeloom.plans.extraction import extract
from placeloom.plans.spec import Country, Field, Filters, Level, Spec
from placeloom.plans.spec_table import SpecTablePlan
from tests.crashes import crash_before_commit
from tests.helpers import (
    RUN_TIME,
    assert_rows,
    read_csv_rows,
    frame,
    make_graph,
    list_part_files,
)

SPEC = Spec(
    Country("Q1", "cs", "Testland", "XT"),
    (presets.ID, presets.local_name_field("cs"), presets.POPULATION),
    ("Q515",),
    (Level(1, ("Q21",)),),
    output_name="nested/towns.csv",
)
BY_REGION_SPEC = replace(SPEC, batch_level=1)
REGION = {"P17": "Q1", "P31": "Q21"}
TOWN = {"P17": "Q1", "P31": "Q515"}


@pytest.fixture(scope="module")
def graph(spark):
    return make_graph(
        spark,
        {
            "R1": REGION | {"cs": "Sever"},
            "R2": REGION | {"cs": "Pustina"},
            "R3": REGION | {"cs": "Jih"},
            "R4": {"P17": "Q2", "P31": "Q21", "cs": "Cizina"},
            "Q5": TOWN | {"P131": "R1", "P1082": "10", "cs": "Žleb"},
            "Q6": TOWN | {"P131": ["R1", "R3"], "P1082": "25", "cs": 'Brod, "Starý"'},
            "Q7": TOWN | {"P131": "R4", "cs": "alej"},
        },
    )


def test_export_is_sorted_by_name_and_reports_missing_values(graph, tmp_path):
    export = export_entities(graph, SPEC, str(tmp_path), RUN_TIME)
    [part_file] = list_part_files(tmp_path / "nested" / "towns.csv")
    assert part_file.read_bytes().startswith(codecs.BOM_UTF8 + b"entity_id,")
    assert read_csv_rows(export.path) == [
        ["entity_id", "name_cs", "population", "admin_level_1", "export_date"],
        ["Q6", 'Brod, "Starý"', "25", "Jih", "2025-07-01"],
        ["Q7", "alej", "", "Cizina", "2025-07-01"],
        ["Q5", "Žleb", "10", "Sever", "2025-07-01"],
    ]
    assert (export.row_count, export.missing) == (3, {"population": 1})

    write_report(export)
    report = (tmp_path / "nested" / "towns.report.txt").read_text()
    assert "population: 2 filled (66.7%), min 10.00, max 25.00, mean 17.50" in report
    header = ["Testland", "2025-07-01T00:00", export.path, "rows: 3", "columns: 5"]
    assert all(
        text in report for text in [*header, f"bytes: {part_file.stat().st_size}"]
    )


def test_large_export_preserves_sort_order_across_part_files(
    graph, tmp_path, monkeypatch
):
    monkeypatch.setattr(export_job, "BYTES_PER_FILE", 100)
    export = export_entities(graph, SPEC, str(tmp_path), RUN_TIME, limit=0)
    assert len(list_part_files(export.path)) > 1
    assert [row[0] for row in read_csv_rows(export.path) if row[0] != "entity_id"] == [
        "Q6",
        "Q7",
        "Q5",
    ]


def test_export_overwrites_previous_output_unless_rejected_as_empty(graph, tmp_path):
    export_entities(graph, SPEC, str(tmp_path), RUN_TIME)
    export = export_entities(
        graph, SPEC, str(tmp_path), RUN_TIME, fields=["population"], limit=1
    )
    no_match_spec = replace(SPEC, filters=Filters(min_population=99))
    with pytest.raises(EmptyExportError):
        export_entities(graph, no_match_spec, str(tmp_path), RUN_TIME)
    assert read_csv_rows(export.path)[1:] == [["Q6", "25", "Jih", "2025-07-01"]]

    export_entities(
        graph, no_match_spec, str(tmp_path), RUN_TIME, limit=5, refuse_empty=False
    )
    assert read_csv_rows(export.path) == [[*SPEC.columns, "export_date"]]


def test_export_does_not_overwrite_unrelated_files(graph, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(StorageError, match="notes.txt"):
        spec = replace(SPEC, output_name=tmp_path.name)
        export_entities(graph, spec, str(tmp_path.parent), RUN_TIME)
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_export_warns_about_malformed_class_and_empty_column(graph, tmp_path, caplog):
    spec = replace(SPEC, levels=(*SPEC.levels, Level(2, ("Q todo",))))
    with caplog.at_level(logging.WARNING):
        export_entities(graph, spec, str(tmp_path), RUN_TIME)
    assert (
        "'Q todo'" in caplog.text and "empty in every row: admin_level_2" in caplog.text
    )


def test_regional_strategy_deduplicates_entities_and_counts_per_region(graph, tmp_path):
    export = export_entities(graph, BY_REGION_SPEC, str(tmp_path), RUN_TIME)
    assert_rows(export.records.select("entity_id"), [("Q5",), ("Q6",)])
    assert_rows(export.region_counts, [("R1", 2, "Sever"), ("R3", 1, "Jih")])


def test_regional_jobs_require_batch_level_and_at_least_one_region(
    spark, graph, tmp_path
):
    with pytest.raises(SpecError, match="batch level"):
        RegionalExport(spark, SPEC, str(tmp_path))
    spec = replace(BY_REGION_SPEC, levels=(Level(1, ("Q99",)),))
    with pytest.raises(EmptyExportError, match="no region"):
        export_entities(graph, spec, str(tmp_path), RUN_TIME)
    assert not list(tmp_path.iterdir())


def test_regional_export_rejects_reserved_column_name(spark, tmp_path):
    spec = replace(BY_REGION_SPEC, fields=(presets.ID, Field("Region_Id", "P605")))
    with pytest.raises(SpecError, match="region_id"):
        RegionalExport(spark, spec, str(tmp_path))


def test_interrupted_regional_export_resumes_without_rewriting_finished_regions(
    spark, graph, tmp_path
):
    interrupted = RegionalExport(spark, BY_REGION_SPEC, str(tmp_path))
    with crash_before_commit("regions-3-3"):
        interrupted.run(graph, waves=3)
    assert_rows(
        interrupted.finished_regions(), [("R1", "Sever", 2), ("R2", "Pustina", 0)]
    )
    assert_rows(
        interrupted.read().select("region_id", "entity_id"),
        [("R1", "Q5"), ("R1", "Q6")],
    )
    mtimes_before = {
        path: path.stat().st_mtime_ns for path in list_part_files(tmp_path)
    }

    resumed = RegionalExport(spark, BY_REGION_SPEC, str(tmp_path))
    assert resumed.run(graph) == 0
    assert resumed.run(graph) == 0
    members_df = resumed.read().select("region_id", "entity_id")
    assert_rows(members_df, [("R1", "Q5"), ("R1", "Q6"), ("R3", "Q6")])
    assert mtimes_before == {path: path.stat().st_mtime_ns for path in mtimes_before}
    assert len(list(tmp_path.rglob("_region=R1"))) == 1


def test_spec_without_rows_is_logged_and_does_not_block_other_specs(
    spark, graph, tmp_path, caplog
):
    common = {"lang": "cs", "root_types": ["Q515"], "data_fields": []}
    rows = [
        {"spec_name": name, "country_id": name, **common} for name in ("Q1", "Q404")
    ]
    with caplog.at_level(logging.WARNING):
        exports = export_all_specs(
            graph, frame(spark, rows, "extract_specs"), str(tmp_path)
        )
    assert_rows(exports.row_counts, [("Q1", 3), ("Q404", 0)])
    assert "without rows: 1" in caplog.text and "row_counts.parquet" in caplog.text
    csv_rows = read_csv_rows(tmp_path / "exports" / "spec_name=Q1")
    assert [row[0] for row in csv_rows] == ["entity_id", "Q6", "Q7", "Q5"]


def test_stored_spec_exports_every_declared_admin_level(spark, graph, tmp_path):
    levels = [{"level_no": 4, "property": "P131", "classes": ["Q21"]}]
    row = {
        "spec_name": "deep",
        "country_id": "Q1",
        "lang": "cs",
        "root_types": ["Q515"],
    }
    specs_df = frame(
        spark, [row | {"admin_levels": levels, "data_fields": []}], "extract_specs"
    )
    export_all_specs(graph, specs_df, str(tmp_path))
    csv_rows = read_csv_rows(tmp_path / "exports")
    assert [row[-1] for row in csv_rows] == ["admin_level_4", "Jih", "Cizina", "Sever"]


def test_regional_export_rejects_directory_of_another_spec(spark, graph, tmp_path):
    RegionalExport(spark, BY_REGION_SPEC, str(tmp_path)).run(graph, stop_after=0)
    RegionalExport(
        spark, replace(BY_REGION_SPEC, output_name="renamed.csv"), str(tmp_path)
    )
    with pytest.raises(StorageError, match="another spec"):
        RegionalExport(
            spark, replace(BY_REGION_SPEC, country=Country("Q2", "cs")), str(tmp_path)
        )


def test_required_coordinates_select_same_entities_for_wkt_lat_lon_and_stored_spec(
    spark,
):
    points = {"none": ["garbage"], "some": ["0,0", "Point(1 9)", "Point(10 5e0)"]}
    graph = make_graph(
        spark, {name: {"P17": "Q1", "P625": values} for name, values in points.items()}
    )

    def extract_coordinates(*columns):
        spec = Spec(
            SPEC.country,
            (presets.ID, Field("position", "P625", columns, required=True)),
        )
        return extract(graph, spec, RUN_TIME).drop("export_date")

    assert_rows(extract_coordinates("pos"), [("some", "Point(10 5e0)")])
    assert_rows(extract_coordinates("north", "east"), [("some", 5.0, 10.0)])
    fields = [{"field_name": "position", "property": "P625", "required": True}]
    row = {
        "spec_name": "stored",
        "country_id": "Q1",
        "lang": "cs",
        "data_fields": fields,
    }
    cells_df = SpecTablePlan(
        frame(spark, [row], "extract_specs"), graph.triples
    ).cells()
    assert_rows(
        cells_df.select("entity_id", "latitude", "longitude"), [("some", 5.0, 10.0)]
    )


@pytest.mark.parametrize(
    ("collation", "order"),
    [
        (None, "Cheb Cvikov Hora Ivan hora Čáslav"),
        ("cs", "Cvikov Čáslav hora Hora Cheb Ivan"),
    ],
)
def test_export_sorts_names_by_configured_collation(
    spark, tmp_path, monkeypatch, collation, order
):
    monkeypatch.setattr(export_job, "BYTES_PER_FILE", 150)
    graph = make_graph(
        spark, {name[::-1]: {"P17": "Q1", "cs": name} for name in order.split()}
    )
    spec = Spec(
        Country("Q1", "cs"), (presets.local_name_field("cs"),), collation=collation
    )
    for limit in (None, 2):
        export = export_entities(graph, spec, str(tmp_path), RUN_TIME, limit=limit)
        names = [row[0] for row in read_csv_rows(export.path) if row[0] != "name_cs"]
        assert names == order.split()[:limit]
    with pytest.raises(SpecError, match="no collation"):
        export_entities(
            graph, replace(spec, collation="klingon"), str(tmp_path), RUN_TIME
        )
