"""Tests for file sinks, verified with non-Spark readers. Edge-case strings are synthetic."""

import codecs
import gzip
import json
import math
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, lit, raise_error

from placeloom.errors import EmptyExportError, EncodingError, SpecError, StorageError
from placeloom.jobs.publish import publish_formats
from placeloom.queries import publishing
from placeloom.sinks.csv import CsvFormat, read_csv, write_csv
from placeloom.sinks.json import write_geojson, write_json
from placeloom.sinks.tables import BACKUP_DIR, withdraw, write_table
from placeloom.storage.files import move
from tests.helpers import RUN_TIME, assert_rows, read_csv_rows, frame, list_part_files
from tests.odd_rows import TEXTS


@pytest.mark.parametrize("separator", [",", ";", "\t"])
def test_csv_round_trips_edge_case_strings(spark, tmp_path, separator):
    texts = [
        text for text in [*TEXTS, "\\", '\\"', '""', "\t", "x\r", "\ufeffx"] if text
    ]
    rows = [(first, second) for first in texts for second in texts]
    csv_format = CsvFormat(separator)
    path = str(tmp_path / "absent" / "folders")
    write_csv(frame(spark, rows, "a string, b string").repartition(2), path, csv_format)
    header = codecs.BOM_UTF8 + f"a{separator}b\n".encode()
    assert [file.read_bytes().startswith(header) for file in list_part_files(path)] == [
        True,
        True,
    ]
    parsed_rows = [
        tuple(row)
        for row in read_csv_rows(path, separator=separator)
        if row != ["a", "b"]
    ]
    assert sorted(parsed_rows) == sorted(rows)
    assert_rows(read_csv(spark, path, "a string, b string", csv_format), rows)


@pytest.mark.parametrize(
    "encoding", ["utf-8", "utf-8-sig", "windows-1250", "utf-16-le"]
)
def test_csv_applies_format_options(spark, tmp_path, encoding):
    rows = [("Plzeň", "", math.nan, None, date(2025, 3, 9))]
    df = frame(spark, rows, "a string, b string, c double, d bigint, e date").coalesce(
        1
    )
    write_csv(df, str(tmp_path), CsvFormat("|", encoding, False, "%d.%m.%Y", "?"))
    [part_file] = list_part_files(tmp_path)
    assert part_file.read_bytes() == "Plzeň|?|?|?|09.03.2025\n".encode(
        encoding.removesuffix("-sig")
    )


def test_csv_rejects_empty_input_and_header_that_would_quote_bom(spark, tmp_path):
    with pytest.raises(EmptyExportError):
        write_csv(frame(spark, [], "a string"), str(tmp_path / "out"))
    with pytest.raises(SpecError, match="byte order mark"):
        write_csv(frame(spark, [("x",)], "`a,b` string"), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_csv_counts_and_rejects_unencodable_values(spark, tmp_path):
    path = str(tmp_path / "out")
    csv_format = CsvFormat(encoding="windows-1250")
    write_csv(frame(spark, [("Plzeň?", 1)], "name string, n int"), path, csv_format)
    unencodable_df = frame(
        spark, [("Дорна", 1), ("Brno", 2), ("\U0001f3d8", 3)], "name string, n int"
    )
    with pytest.raises(EncodingError, match="'name': 2"):
        write_csv(unencodable_df, path, csv_format)
    with pytest.raises(EncodingError, match="имя"):
        write_csv(unencodable_df.toDF("имя", "n"), path, csv_format)
    assert_rows(
        read_csv(spark, path, "name string, n int", csv_format), [("Plzeň?", 1)]
    )
    assert spark.conf.get("spark.sql.legacy.javaCharsets") == "false"


def test_compressed_csv_round_trips(spark, tmp_path):
    rows = [(text, 1) for text in TEXTS if text]
    csv_format = CsvFormat(compression="gzip")
    write_csv(
        frame(spark, rows, "a string, b int").coalesce(1), str(tmp_path), csv_format
    )
    [part_file] = list_part_files(tmp_path)
    assert gzip.decompress(part_file.read_bytes()).startswith(
        codecs.BOM_UTF8 + b"a,b\n"
    )
    assert_rows(read_csv(spark, str(tmp_path), "a string, b int", csv_format), rows)


@pytest.mark.parametrize(
    "layout", [{}, {"partition_by": ["part"], "keep_others": True}], ids=str
)
def test_failed_write_preserves_previous_output(spark, tmp_path, layout):
    path = str(tmp_path / "out")

    def write(value):
        df = spark.range(1).select(value.alias("value"), col("id").alias("part"))
        write_csv(df.coalesce(1), path, refuse_empty=False, **layout)

    write(lit("first"))
    with pytest.raises(Exception, match="made-up failure"):
        write(raise_error("made-up failure").cast("string"))
    assert [row[0] for row in read_csv_rows(path)] == ["value", "first"]
    assert [entry.name for entry in tmp_path.iterdir()] == ["out"]
    write(lit("second"))
    assert [row[0] for row in read_csv_rows(path)] == ["value", "second"]


@pytest.mark.parametrize("keep_others", [False, True])
def test_failed_rename_restores_previous_output(
    spark, tmp_path, monkeypatch, keep_others
):
    path = str(tmp_path / "out")

    def write(value):
        df = spark.range(1).select(lit(value).alias("value"), col("id").alias("part"))
        return write_table(df, path, ["part"], keep_others=keep_others)

    def fail_staging_move(session, source, target):
        if ".staging-" in source:
            raise StorageError("made-up failure")
        move(session, source, target)

    write("first")
    monkeypatch.setattr("placeloom.sinks.tables.move", fail_staging_move)
    with pytest.raises(StorageError, match="made-up failure"):
        write("second")
    assert_rows(spark.read.parquet(path), [("first", 0)])
    assert not list(tmp_path.glob(".staging-*"))


def test_overwrite_backs_up_previous_output(spark, tmp_path):
    first_df = write_table(spark.range(1), str(tmp_path / "out"))
    assert_rows(
        write_table(first_df.selectExpr("id + 1 AS id"), str(tmp_path / "out")), [(1,)]
    )
    [backup_path] = (tmp_path / BACKUP_DIR).glob("*/out")
    assert_rows(spark.read.parquet(str(backup_path)), [(0,)])


def test_partition_overwrite_backs_up_replaced_partitions_and_preserves_others(
    spark, tmp_path
):
    schema = "value int, country string, region string"

    def write(*rows):
        df = frame(spark, list(rows), schema)
        return write_table(
            df, str(tmp_path / "out"), ["country", "region"], keep_others=True
        )

    unchanged_rows = [(1, "xa", "north"), (2, "xb", "a/b: 50%")]
    old_rows = [(3, "xa", "a/b: 50%"), (4, None, None)]
    new_rows = [(5, "xa", "a/b: 50%"), (6, None, None), (7, "xc", "south")]
    write(*unchanged_rows, *old_rows)
    assert_rows(write(*new_rows), unchanged_rows + new_rows)
    assert_rows(write(), unchanged_rows + new_rows)
    [backup_path] = (tmp_path / BACKUP_DIR).glob("*/out")
    assert_rows(spark.read.schema(schema).parquet(str(backup_path)), old_rows)
    assert sorted(entry.name for entry in tmp_path.iterdir()) == [BACKUP_DIR, "out"]


def test_withdraw_moves_partition_to_backup(spark, tmp_path):
    path = tmp_path / "out"
    write_table(spark.range(2).selectExpr("id", "id AS part"), str(path), ["part"])
    withdraw(spark, str(path), ["part=1", "part=9"])
    assert [file.parent.name for file in path.rglob("part-*")] == ["part=0"]
    [backup_path] = (tmp_path / BACKUP_DIR).glob("*/out")
    assert_rows(spark.read.parquet(str(backup_path)), [(1, 1)])


def test_overwrites_only_unmodified_library_output(spark, tmp_path):
    df = spark.range(1)
    managed_path = str(tmp_path / "own")
    external_path = str(tmp_path / "foreign")
    (tmp_path / "own" / "_temporary").mkdir(parents=True)
    for _ in range(2):
        assert_rows(write_table(df, managed_path), [(0,)])
    (tmp_path / "own" / "notes.txt").write_text("keep me")
    spark.range(7, 8).write.parquet(external_path)
    for path in (managed_path, external_path, f"{managed_path}/notes.txt"):
        with pytest.raises(StorageError, match="not an earlier output"):
            write_table(df, path)
    assert_rows(spark.read.parquet(external_path), [(7,)])


def test_json_is_compressed_keeps_nulls_and_overwrites_previous_export(spark, tmp_path):
    for name in ("earlier", "Plzeň \U0001f3d8"):
        df = frame(spark, [(name, "", math.inf)], "a string, b string, c double")
        write_json(df, str(tmp_path))
    text = b"".join(
        gzip.decompress(path.read_bytes()) for path in list_part_files(tmp_path)
    ).decode()
    assert text == '{"a":"Plzeň \U0001f3d8","b":null,"c":null}\n'


def records_of(spark, *rows):
    defaults = {"entity_id": "Q1", "name_local": "x", "export_date": date(2025, 6, 1)}
    return frame(spark, [defaults | row for row in rows], "place_records")


def test_geojson_has_longitude_first_and_null_geometry_for_invalid_coordinates(
    spark, tmp_path
):
    records_df = records_of(
        spark,
        {"iso_code": "XA", "latitude": 50.5, "longitude": 15.25, "population": 0},
        {"iso_code": "XB", "latitude": 95.0, "longitude": 15.0},
    )
    write_geojson(records_df, str(tmp_path))
    valid_feature, out_of_range_feature = (
        json.loads(path.read_text()) for path in list_part_files(tmp_path)
    )
    assert valid_feature == {
        "type": "Feature",
        "id": "Q1",
        "geometry": {"type": "Point", "coordinates": [15.25, 50.5]},
        "properties": dict(
            iso_code="XA", name_local="x", settlement_type=None, population=0
        ),
    }
    assert out_of_range_feature["geometry"] is None


def test_publishing_one_country_overwrites_only_its_partitions(spark, tmp_path):
    publish_formats(
        records_of(spark, {"iso_code": "XA"}, {"iso_code": "XB"}), str(tmp_path)
    )
    republished = publish_formats(
        records_of(spark, {"iso_code": "XA", "name_local": "y"}), str(tmp_path)
    )
    assert list(republished) == ["csv"]
    assert sorted(path.name for path in tmp_path.iterdir()) == [BACKUP_DIR, "csv"]
    assert len(list((tmp_path / BACKUP_DIR).glob("*/csv/output_name=*"))) == 1
    expected = [("xa.csv", "y"), ("xb.csv", "x")]
    assert_rows(republished["csv"].select("output_name", "name_local"), expected)
    with pytest.raises(SpecError, match="xlsx"):
        publish_formats(records_of(spark), str(tmp_path), ["csv", "xlsx"])


def test_manifest_matches_files_on_disk(spark, data_dir, duck):
    manifest_df = publishing.export_manifest(spark, data_dir)
    row_counts = duck.sql(
        "SELECT iso_code, export_date, count(*) FROM place_records GROUP BY ALL"
    )
    assert_rows(
        manifest_df.select(
            "iso_code", "export_date", "row_count", "written_at", "column_count"
        ),
        [(*row, RUN_TIME, 17) for row in row_counts.fetchall()],
    )
    for entry in manifest_df.collect():
        output_dir = Path(urlparse(entry.output_path).path)
        assert entry.file_count == len(list_part_files(output_dir))
        assert entry.byte_count == sum(
            path.stat().st_size for path in list_part_files(output_dir)
        )
        assert entry.row_count == len(read_csv_rows(output_dir)) - entry.file_count
