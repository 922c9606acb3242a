"""Test that parsing of legacy export files matches Python's built-in CSV reader."""

import csv
import io
import math
import random
import re
from itertools import dropwhile

import pytest

from placeloom.jobs.load import load_exports
from placeloom.queries import loading
from placeloom.sources import csv_lines
from placeloom.sources.export_files import (
    KNOWN_COLUMNS,
    split_files,
    split_folder,
    validate_files,
)
from placeloom.sources.tables import read_table, table_path
from tests.helpers import assert_rows, frame, collect_rows, session_settings
from tests.odd_rows import NUMBERS, TEXTS


def make_edge_case_files():
    """Generate CSV files with edge-case layouts and deliberately corrupted cells."""
    rng = random.Random(3)
    texts = [
        None,
        "",
        "\ufeff",
        "# a comment",
        "entity_id,name_local",
        '\n\nentity_id\n""\n#1',
    ]
    files = [(",", "", text) for text in texts]
    for _ in range(150):
        separator = rng.choice(",;")
        line_end = rng.choice(["\n", "\r\n"])
        header = rng.choices(
            [*KNOWN_COLUMNS[:7], "entity_id", "Entity_Id"], k=rng.randint(1, 5)
        )
        cells = [*TEXTS, *NUMBERS, *["Q1", "Q2", "\ufffd"] * 5]
        widths = [
            len(header) + rng.choice([0, 0, 0, 1, -1]) for _ in range(rng.randrange(8))
        ]
        text = rng.choice(["", "\ufeff"]) + rng.choice(
            ["", f'# 5" disk{line_end}#{line_end}']
        )
        for record in [header, *[rng.choices(cells, k=width) for width in widths]]:
            line = io.StringIO()
            quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
            csv.writer(line, delimiter=separator, quoting=quoting).writerow(record)
            text += line.getvalue().removesuffix("\r\n") + line_end * rng.choice(
                [1, 1, 2]
            )
        declared_separator = rng.choice([",", "|"]) if separator == "," else separator
        files.append((declared_separator, rng.choice(["", "N/A", "0"]), text))
    return [(-1 - number, "odd.csv", *file) for number, file in enumerate(files)]


@pytest.fixture(scope="module")
def files(spark, sample_dir):
    return (
        collect_rows(read_table(spark, sample_dir, "export_files"))
        + make_edge_case_files()
    )


@pytest.fixture(scope="module")
def files_dir(spark, files, tmp_path_factory):
    directory = str(tmp_path_factory.mktemp("files"))
    frame(spark, files, "export_files").write.parquet(
        table_path(directory, "export_files")
    )
    return directory


def read(separator, null_value, text):
    """Parse CSV text into a header and a (cells, values by column) pair for each record.

    The values are None for ragged records, whose cell count differs from the header's.
    """
    lines = io.StringIO((text or "").removeprefix("\ufeff"), "")
    content = dropwhile(
        lambda line: line.startswith("#") or not line.strip("\r\n"), lines
    )
    table = [
        row
        for row in csv.reader(content, delimiter=";" if separator == ";" else ",")
        if row
    ]
    header, records = (table[0], table[1:]) if table else ([], [])

    def to_dict(cells):
        by_column = {name: cells[header.index(name)] for name in header}
        return {
            name: cell
            for name, cell in by_column.items()
            if cell not in ("", null_value)
        }

    return header, [
        (row, to_dict(row) if len(row) == len(header) else None) for row in records
    ]


def number(text):
    is_decimal = re.fullmatch(
        r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text or "", re.ASCII
    )
    return float(text) if is_decimal and math.isfinite(float(text)) else None


def integer(text):
    value = number(text)
    return int(value) if value is not None and -(2**63) <= value < 2**63 else None


def test_loading(spark, files, files_dir):
    result = loading.load_export_files(spark, files_dir)
    parsers = {"latitude": number, "longitude": number, "population": integer}
    expected = [
        (file_id, record_no)
        + tuple(
            parsers.get(name, lambda text: text)(row.get(name))
            for name in result.columns[2:]
        )
        for file_id, _, *read_args in files
        for record_no, (_, row) in enumerate(read(*read_args)[1], start=1)
        if row is not None
    ]
    assert_rows(result, expected)


def test_validation(spark, files, files_dir):
    expected = []
    for file_id, _, *read_args in files:
        header, records = read(*read_args)
        parsed_rows = [row for _, row in records if row is not None]
        ids = [row["entity_id"] for row in parsed_rows if "entity_id" in row]
        numeric_columns = {"latitude", "longitude", "population"}
        expected.append(
            (
                file_id,
                {"entity_id", "name_local"} <= set(header) <= set(KNOWN_COLUMNS)
                and len(set(header)) == len(header),
                len(records),
                len(records) - len(parsed_rows),
                sum(
                    not re.fullmatch("Q[0-9]+", row.get("entity_id", ""))
                    for row in parsed_rows
                ),
                len(ids) - len(set(ids)),
                sum("name_local" not in row for row in parsed_rows),
                sum(
                    any(number(row[n]) is None for n in numeric_columns & row.keys())
                    for row in parsed_rows
                ),
                sum(
                    row is not None and "\ufffd" in "".join(cells)
                    for cells, row in records
                ),
            )
        )
    assert_rows(loading.validate_export_files(spark, files_dir), expected)


def test_corrupt_files_do_not_affect_other_files(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    # Synthetic corruption: a ragged record, an invalid UTF-8 byte and an unclosed quote.
    (input_dir / "a.csv").write_bytes(
        b"entity_id,name_local,founded_year\nQ1\nQ2,Pl\xe8,1295.0\n"
    )
    (input_dir / "b.csv").write_text('entity_id,name_local,population\n"Q3,x\n')
    parsed_df = split_folder(spark, str(input_dir))
    records_df = load_exports(parsed_df, str(tmp_path / "out"))
    assert_rows(
        records_df.select("record_no", "name_local", "founded_year"),
        [(2, "Pl\ufffd", 1295)],
    )
    files_df = spark.read.parquet(str(tmp_path / "out" / "files.parquet"))
    assert records_df.join(files_df, "file_id").first().file_name == "a.csv"
    ragged_df = spark.read.parquet(str(tmp_path / "out" / "ragged_records.parquet"))
    assert_rows(ragged_df.select("record_no", "record_text"), [(1, "Q1"), (1, '"Q3,x')])
    assert_rows(validate_files(parsed_df).select("bad_encoding_count"), [(0,), (1,)])


@pytest.mark.parametrize("separator", [",", ";"])
def test_split_reads_match_whole_file_reads(spark, tmp_path, separator):
    cases = [
        (sep.replace("|", ","), text) for _, _, sep, _, text in make_edge_case_files()
    ]
    texts = [text or "" for sep, text in cases if sep == separator]
    # Synthetic input with stray quotes and quoted cells that span lines and input splits.
    multiline_csv = '# a,"b\nentity_id,name_local\nQ1,5" disk\nQ2,"'
    multiline_csv += '\n#,""\r\n\n' * 40 + '"x"\n"\n","\n"\n'
    texts = [*texts[:40], multiline_csv.replace(",", separator)]
    (tmp_path / "sub folder").mkdir()
    rows = [
        (0, f"sub folder/{n}+.csv", separator, "", text) for n, text in enumerate(texts)
    ]
    for _, name, _, _, text in rows:
        (tmp_path / name).write_bytes(text.encode())
    expected = collect_rows(
        split_files(frame(spark, rows, "export_files")).drop("file_id")
    )
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "97",
        "spark.sql.files.openCostInBytes": "0",
        "spark.sql.files.maxPartitionNum": "5",
    }
    with session_settings(spark, small_split_conf):
        assert_rows(
            split_folder(spark, str(tmp_path), separator).drop("file_id"), expected
        )


def test_large_file_is_parsed_across_multiple_partitions(spark, as_if_large):
    text = "entity_id,name_local\n" + "".join(
        f'Q{n},"a\nb"\n' for n in range(1, 20_001)
    )
    records_df = split_files(
        frame(spark, [(1, "big.csv", ",", "", text)], "export_files")
    )
    actual_df = records_df.selectExpr(
        "spark_partition_id()", "record_no", "entity_id", "name_local"
    )
    rows = [row for row in collect_rows(actual_df) if row[1]]
    assert len({row[0] for row in rows}) == 3
    assert sorted(row[1:] for row in rows) == [
        (n, f"Q{n}", "a\nb") for n in range(1, 20_001)
    ]


@pytest.mark.parametrize("ending", ["", '"\n'], ids=["never", "too_late"])
def test_each_line_after_unclosed_quote_is_marked_ragged(
    spark, tmp_path, monkeypatch, ending
):
    monkeypatch.setattr(csv_lines, "MAX_RECORD_BYTES", 500 if ending else 1 << 20)
    # Synthetic corruption: the third name's opening quote is not closed within MAX_RECORD_BYTES.
    tail = ['Q3,"open', *[f"Q{number},x" for number in range(4, 200)]]
    lines = ["entity_id,name_local", "Q1,a", 'Q2,"b\nc"', *tail, ending]
    (tmp_path / "torn.csv").write_text("\n".join(lines))
    (tmp_path / "whole.csv").write_text('entity_id,name_local\nQ9,"d\ne"\n')
    parsed_df = split_folder(spark, str(tmp_path)).filter("record_no IS NOT NULL")
    assert_rows(
        parsed_df.filter("NOT is_ragged").select("name_local"),
        [("a",), ("b\nc",), ("d\ne",)],
    )
    assert_rows(
        parsed_df.filter("is_ragged").select("record_text"), zip(tail + ending.split())
    )
