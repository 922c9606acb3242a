"""Read legacy CSV exports whose header, separator and null marker vary by file.

Spark's CSV source applies one layout to all files and cannot number records, so the text is
parsed with two regular expressions instead. A file may start with a byte order mark and ``#``
comment lines. Quoting follows RFC 4180, and empty lines are skipped.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_position,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    expr,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    substr,
    transform,
    when,
    xxhash64,
)

from placeloom.functions.columns import any_of
from placeloom.functions.values import matches, to_integer, to_number
from placeloom.operators.joins import skew_join
from placeloom.operators.records import EXPORT_DATE
from placeloom.sources.csv_lines import read_records
from placeloom.sources.tables import RECORD_COLUMNS
from placeloom.storage.sizing import save_measured
from placeloom.vocabulary import ENTITY_ID_PATTERN

# A file's records are repartitioned across tasks in chunks of this size.
RECORDS_PER_CHUNK = 1000

_PREAMBLE_PATTERN = r"\A\x{FEFF}?+(?:#[^\n]*+\n?+|\r?+\n)*+"
_QUOTED_CELL_PATTERN = r'"(?:[^"]++|"")*+"'

# Parsers for the non-string columns.
_COLUMN_PARSERS = {
    "latitude": to_number,
    "longitude": to_number,
    "population": to_integer,
    "elevation_m": to_number,
    "area_km2": to_number,
    "founded_year": lambda cell: to_integer(cell).try_cast("int"),
}
KNOWN_COLUMNS = (*RECORD_COLUMNS, EXPORT_DATE)
_MANDATORY_COLUMNS = ("entity_id", "name_local")
_VALIDATED_NUMERIC_COLUMNS = ("latitude", "longitude", "population")


def _switch_on_separator(build_expr: Callable[[str], Column]) -> Column:
    """Branch on the separator so patterns stay literals, compiled once instead of once per file."""
    return when(col("cell_separator") == ";", build_expr(";")).otherwise(
        build_expr(",")
    )


def _split_records(text: Column) -> Column:
    """Split CSV text into records. A quote escapes newlines only if it starts a cell."""
    content = regexp_replace(text, _PREAMBLE_PATTERN, "")

    def extract_records(separator: str) -> Column:
        record_pattern = (
            rf'(?:[^"\r\n]++|(?<![^{separator}\n]){_QUOTED_CELL_PATTERN}|"|\r(?!\n))++'
        )
        return regexp_extract_all(content, lit(record_pattern), 0)

    return _switch_on_separator(extract_records)


def _unquote(cell: Column) -> Column:
    unquoted = replace(substr(cell, lit(2), length(cell) - 2), lit('""'), lit('"'))
    return when(matches(cell, _QUOTED_CELL_PATTERN), unquoted).otherwise(cell)


def _split_cells(record: Column) -> Column:
    def extract_cells(separator: str) -> Column:
        cell_pattern = rf"((?:{_QUOTED_CELL_PATTERN})?+[^{separator}]*+){separator}"
        raw_cells = regexp_extract_all(
            concat(record, lit(separator)), lit(cell_pattern), 1
        )
        plain_cells = split(record, separator)
        return when(record.contains('"'), transform(raw_cells, _unquote)).otherwise(
            plain_cells
        )

    return _switch_on_separator(extract_cells)


def _is_valid_header(header: Column) -> Column:
    has_mandatory_columns = (
        size(array_except(lit(list(_MANDATORY_COLUMNS)), header)) == 0
    )
    # array_intersect deduplicates, so the sizes match only if all columns are known and unique.
    all_known_and_unique = size(
        array_intersect(header, lit(list(KNOWN_COLUMNS)))
    ) == size(header)
    return coalesce(has_mandatory_columns & all_known_and_unique, lit(False))


def _with_header_layout(files: DataFrame, header_text: Column) -> DataFrame:
    """Add each file's header validity, column count and the index of each known column."""
    header = col("_header")
    column_indexes = array(
        *[array_position(header, name).cast("int") - 1 for name in KNOWN_COLUMNS]
    )
    layout = {
        "header_ok": _is_valid_header(header),
        "_width": size(header),
        "_places": column_indexes,
    }
    header_df = files.withColumn("_header", _split_cells(header_text))
    return header_df.withColumns(layout).drop("_header")


def split_files(files: DataFrame) -> DataFrame:
    """Return one row per record with the string value of each known column, or null if missing.

    ``record_no`` is 1-based. Each file also has a header row with a null ``record_no``, so empty
    files still appear in the result. ``is_ragged`` flags records with the wrong number of cells.
    Records are repartitioned before cell parsing, so large files are processed in parallel.
    """
    record_arrays_df = files.withColumn("_records", _split_records(col("csv_text")))
    records = _with_header_layout(record_arrays_df, get("_records", 0)).select(
        "*", posexplode_outer("_records").alias("place", "record_text")
    )
    repartitioned_df = records.repartition(
        "file_id", expr(f"place DIV {RECORDS_PER_CHUNK}")
    )
    return _with_cells(repartitioned_df.withColumn("is_torn", lit(False)))


def split_folder(
    spark: SparkSession, folder: str, separator: str = ",", null_text: str = ""
) -> DataFrame:
    """Recursively read UTF-8 files of any size from ``folder`` into the ``split_files`` schema.

    ``file_name`` is the path relative to ``folder``, and ``file_id`` is its hash. Each line after
    an unterminated quote counts as a ragged record.
    """
    separator = ";" if separator == ";" else ","
    format_columns = {"cell_separator": lit(separator), "null_text": lit(null_text)}
    records = read_records(spark, folder, separator).withColumns(format_columns)
    headers = _with_header_layout(
        records.filter("coalesce(place, 0) = 0"), col("record_text")
    )
    layouts = save_measured(
        headers.drop("place", "is_torn", "record_text", *format_columns)
    )
    keyed_df = records.withColumn("file_id", xxhash64("file_name"))
    return _with_cells(skew_join(keyed_df, layouts, "file_name"))


def _with_cells(records: DataFrame) -> DataFrame:
    return records.withColumn("_cells", _split_cells(col("record_text"))).selectExpr(
        "file_id",
        "file_name",
        "header_ok",
        "CAST(nullif(place, 0) AS BIGINT) AS record_no",
        "record_text",
        "place > 0 AND (is_torn OR size(_cells) != _width) AS is_ragged",
        *[
            f"nullif(nullif(get(_cells, _places[{index}]), ''), null_text) AS {name}"
            for index, name in enumerate(KNOWN_COLUMNS)
        ],
    )


def to_typed_records(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast the well-formed ``split_files`` records to typed columns; invalid numbers become null."""
    typed_columns = [
        (
            _COLUMN_PARSERS[name](col(name)).alias(name)
            if name in _COLUMN_PARSERS
            else name
        )
        for name in columns
    ]
    well_formed_df = records.filter("record_no IS NOT NULL AND NOT is_ragged")
    return well_formed_df.select("file_id", "record_no", *typed_columns)


def validate_files(records: DataFrame) -> DataFrame:
    """Return header validity and error counts by type for each file in ``split_files`` output."""
    is_well_formed = isnotnull("record_no") & ~col("is_ragged")
    error_conditions = {
        "bad_id_count": isnull("entity_id")
        | ~matches(col("entity_id"), ENTITY_ID_PATTERN),
        "missing_name_count": isnull("name_local"),
        "bad_number_count": any_of(
            isnotnull(name) & to_number(col(name)).isNull()
            for name in _VALIDATED_NUMERIC_COLUMNS
        ),
        "bad_encoding_count": col("record_text").contains("\N{REPLACEMENT CHARACTER}"),
    }
    bad_id_count, *other_counts = [
        count_if(is_well_formed & condition).alias(name)
        for name, condition in error_conditions.items()
    ]
    entity_ids = when(is_well_formed, col("entity_id"))
    return records.groupBy("file_id", "file_name", "header_ok").agg(
        count("record_no").alias("record_count"),
        count_if("is_ragged").alias("ragged_count"),
        bad_id_count,
        (count(entity_ids) - count_distinct(entity_ids)).alias("repeated_id_count"),
        *other_counts,
    )
