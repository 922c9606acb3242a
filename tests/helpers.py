"""Helpers for building test inputs and comparing results."""

import contextlib
import csv
import io
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from placeloom.sources.tables import SCHEMAS, Graph

RUN_TIME = datetime(2025, 7, 1, tzinfo=UTC)


def frame(
    spark: SparkSession, rows: Iterable[Sequence | Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame. ``schema`` is DDL or a table name; dict rows may omit null columns."""
    struct = StructType.fromDDL(SCHEMAS.get(schema, schema))
    records = [
        r if isinstance(r, Mapping) else dict(zip(struct.names, r, strict=True))
        for r in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


Entities = Mapping[str, Mapping[str, str | list[str]]]


def build_statements(entities: Entities) -> tuple[list[tuple], list[tuple]]:
    """Split entity values into triples (keyed by property id) and labels (keyed by language)."""
    triples, labels = [], []
    for entity, statements in entities.items():
        for key, values in statements.items():
            for value in [values] if isinstance(values, str) else values:
                (triples if key.startswith("P") else labels).append(
                    (entity, key, value)
                )
    return triples, labels


def make_graph(spark: SparkSession, entities: Entities) -> Graph:
    """Create a graph from the triples and labels returned by ``build_statements``."""
    triples, labels = build_statements(entities)
    return Graph(
        frame(spark, triples, "triples"), frame(spark, labels, "entity_labels")
    )


def make_edits(
    spark: SparkSession, edits: Iterable[tuple[int, str, str, str, str]]
) -> DataFrame:
    """Create graph changes from ``(minute, kind, s, p, o)`` tuples, using the minute as the id."""
    rows = [
        (minute, *[datetime(2025, 6, 1, *divmod(minute, 60), tzinfo=UTC)] * 2, *rest)
        for minute, *rest in edits
    ]
    return frame(spark, rows, "graph_changes")


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as plain tuples with timezone-aware timestamps."""
    return list(
        zip(*[column.to_pylist() for column in df.toArrow().columns], strict=True)
    )


def _row_sort_key(row: Sequence) -> tuple:
    def format_value(value: object) -> str:
        if isinstance(value, datetime):
            return str(value.timestamp())
        return f"{value + 0.0:.6g}" if isinstance(value, float) else repr(value)

    return tuple(map(format_value, row))


def _values_equal(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that ``df`` has exactly the expected rows, in any order, within float tolerance."""
    actual_rows = sorted(collect_rows(df), key=_row_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_row_sort_key)
    for got, want in zip(actual_rows, expected_rows, strict=False):
        assert len(got) == len(want) and all(
            map(_values_equal, got, want)
        ), f"{got} is not {want}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def get_physical_plan(df: DataFrame, mode: str = "formatted") -> str:
    """Return the physical plan. After ``collect``, this is the final adaptive execution plan."""
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def list_part_files(output_dir: str | Path) -> list[Path]:
    """Return the sorted part files under a directory, excluding hidden subdirectories."""
    paths = sorted(Path(output_dir).rglob("part-*"))
    return [path for path in paths if "/." not in f"/{path.relative_to(output_dir)}"]


def read_csv_rows(
    output_dir: str | Path, encoding: str = "utf-8-sig", separator: str = ","
) -> list[list]:
    """Read all rows of a CSV output, including headers, with Python's ``csv`` module."""
    buffers = (
        io.StringIO(path.read_bytes().decode(encoding), "")
        for path in list_part_files(output_dir)
    )
    return [
        row for buffer in buffers for row in csv.reader(buffer, delimiter=separator)
    ]


@contextlib.contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark SQL settings and restore them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
