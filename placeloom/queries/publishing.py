"""Queries that write typed records to files and profile exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode

from placeloom.functions.text import name_sort_keys
from placeloom.functions.values import text_or_placeholder, to_number
from placeloom.jobs.publish import (
    compute_output_totals,
    publish_formats,
    publish_with_manifest,
)
from placeloom.operators import profile, records
from placeloom.operators.ordering import first_rows, number_rows
from placeloom.queries import sql_parts as sql
from placeloom.queries.settings import RECORD_SPEC, RUN_TIME, read_latest_exports
from placeloom.sinks import csv, json
from placeloom.sources.tables import (
    EXPORT_KEY,
    FIELD_COLUMNS,
    PLACE_KEY,
    RECORD_COLUMNS,
    read_table,
)
from placeloom.storage.scratch import new_scratch_path

_NAME_ORDER = ("name_local", "entity_id", "iso_code")
_NULL_PLACEHOLDER = "N/A"


def _read_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "place_records")


def _fill_null_sql(column: str) -> str:
    return (
        f"coalesce({sql.present(column)}::VARCHAR, '{_NULL_PLACEHOLDER}') AS {column}"
    )


def write_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the latest records through semicolon-delimited CSV with a null placeholder."""
    path = new_scratch_path(spark, "csv")
    records_df = records.order_columns(
        read_latest_exports(spark, data_dir), RECORD_COLUMNS
    )
    csv.write_csv(
        records_df, path, csv.CsvFormat(separator=";", null_text=_NULL_PLACEHOLDER)
    )
    string_schema = ", ".join(f"{name} string" for name in records_df.columns)
    csv_df = csv.read_csv(spark, path, string_schema, csv.CsvFormat(separator=";"))
    double_columns = [
        name for name, data_type in records_df.dtypes if data_type == "double"
    ]
    return csv_df.withColumns({name: to_number(col(name)) for name in double_columns})


_CELLS_SQL = ", ".join(
    (
        f"{sql.present(name)} AS {name}"
        if name in sql.DOUBLE_COLUMNS
        else _fill_null_sql(name)
    )
    for name in RECORD_COLUMNS
)
WRITE_CSV_SQL = f"""
    SELECT {_CELLS_SQL}, export_date::VARCHAR AS export_date, {_fill_null_sql("iso_code")}
    FROM {sql.LATEST_RECORDS}
"""


def write_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest records as compressed JSON Lines and read them back."""
    path = new_scratch_path(spark, "json")
    records_df = read_latest_exports(spark, data_dir)
    json.write_json(records_df, path)
    string_date_df = records_df.withColumn(
        records.EXPORT_DATE, col(records.EXPORT_DATE).cast("string")
    )
    return spark.read.schema(string_date_df.schema).json(path)


WRITE_JSON_SQL = f"""
    SELECT {", ".join(f"{sql.present(name)} AS {name}" for name in (*RECORD_COLUMNS, "iso_code"))},
           export_date::VARCHAR AS export_date
    FROM {sql.LATEST_RECORDS}
"""


def write_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each country as CSV, JSON and Parquet, and compute totals for each output."""
    output_dir = new_scratch_path(spark, "published")
    formats = ["csv", "json", "parquet"]
    return compute_output_totals(
        publish_formats(read_latest_exports(spark, data_dir), output_dir, formats)
    )


WRITE_FORMATS_SQL = f"""
    SELECT iso_code, file_format, lower(iso_code) || '.' || file_format AS output_name,
           count(*) AS row_count, TRY_CAST(sum(population) AS BIGINT) AS population_sum,
           sum(length(name_local))::BIGINT AS name_chars
    FROM {sql.LATEST_RECORDS}, unnest(['csv', 'json', 'parquet']) formats(file_format)
    GROUP BY iso_code, file_format
"""


def export_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every export as CSV and return a manifest of the output files."""
    output_dir = new_scratch_path(spark, "exports")
    return publish_with_manifest(_read_exports(spark, data_dir), output_dir, RUN_TIME)


def export_geojson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest records as GeoJSON features for maps and read them back."""
    path = new_scratch_path(spark, "geojson")
    json.write_geojson(read_latest_exports(spark, data_dir), path)
    return json.read_geojson(spark, path)


EXPORT_GEOJSON_SQL = f"""
    SELECT nullif(iso_code, '') AS iso_code, entity_id,
           IF(g.latitude IS NULL, NULL, 'Point') AS geometry_type,
           g.longitude AS x, g.latitude AS y, nullif(r.name_local, '') AS name_local,
           nullif(r.settlement_type, '') AS settlement_type, r.population
    FROM {sql.LATEST_RECORDS} r LEFT JOIN {sql.GEOLOCATED_RECORDS} g USING (iso_code, entity_id)
"""


def sort_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign global row numbers to the latest records by name, e.g. for a gazetteer index."""
    return number_rows(
        read_latest_exports(spark, data_dir).select(*PLACE_KEY, "name_local"),
        _NAME_ORDER,
    )


SORT_BY_LABEL_SQL = f"""
    SELECT iso_code, entity_id, name_local,
           row_number() OVER (ORDER BY name_local, entity_id, iso_code) AS row_no
    FROM {sql.LATEST_RECORDS}
"""


def sort_in_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the latest records by name using Czech collation, where "ch" sorts after "h"."""
    names_df = read_latest_exports(spark, data_dir).select(*PLACE_KEY, "name_local")
    return number_rows(
        names_df, [*name_sort_keys("name_local", "cs"), "entity_id", "iso_code"]
    )


SORT_IN_LANGUAGE_SQL = f"""
    SELECT iso_code, entity_id, name_local, row_number() OVER (
               ORDER BY name_local COLLATE cs, encode(name_local), entity_id, iso_code) AS row_no
    FROM {sql.LATEST_RECORDS}
"""


def limit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 50 of the latest records by name, without a global sort."""
    names_df = read_latest_exports(spark, data_dir).select(*PLACE_KEY, "name_local")
    return first_rows(names_df, _NAME_ORDER, 50)


LIMIT_ROWS_SQL = f"{SORT_BY_LABEL_SQL} QUALIFY row_no <= 50"


def hierarchy_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each record's map of level names to unit names into one row per entry."""
    units_by_level = records.hierarchy_map({1: "Region", 2: "District", 3: "Circuit"})
    entries = explode(units_by_level).alias("level_name", "unit_label")
    return read_latest_exports(spark, data_dir).select(*PLACE_KEY, entries)


HIERARCHY_MAP_SQL = f"""
    SELECT iso_code, entity_id, level_name,
           coalesce([admin_level_1, admin_level_2, admin_level_3][level_no], '') AS unit_label
    FROM {sql.LATEST_RECORDS},
         (VALUES (1, 'Region'), (2, 'District'), (3, 'Circuit')) levels(level_no, level_name)
"""


def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values of each field in every export."""
    return profile.missing_counts(
        _read_exports(spark, data_dir), FIELD_COLUMNS, EXPORT_KEY
    )


_NON_NULL_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT iso_code, export_date, '{name}' AS column_name,
               count({sql.present(name)}) AS filled_count, count(*) AS total_records
        FROM place_records GROUP BY iso_code, export_date""" for name in RECORD_COLUMNS
)
MISSING_COUNTS_SQL = f"""
    SELECT iso_code, export_date, column_name, total_records - filled_count AS missing_count,
           total_records
    FROM ({_NON_NULL_COUNTS_SQL}) WHERE missing_count > 0 AND column_name NOT LIKE 'admin%'
"""


def column_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fill rate of each column in every export."""
    return profile.column_coverage(
        _read_exports(spark, data_dir), RECORD_COLUMNS, EXPORT_KEY
    )


COLUMN_COVERAGE_SQL = f"""
    SELECT *, floor(1000 * filled_count / total_records + 0.5) / 10 AS coverage_pct,
           filled_count = 0 AS is_empty
    FROM ({_NON_NULL_COUNTS_SQL})
"""


def empty_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns of each export that contain only missing values."""
    return profile.empty_columns(
        _read_exports(spark, data_dir), RECORD_COLUMNS, EXPORT_KEY
    )


EMPTY_COLUMNS_SQL = f"""
    SELECT iso_code, export_date, column_name FROM ({_NON_NULL_COUNTS_SQL}) WHERE filled_count = 0
"""


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum, maximum and mean of each numeric column in every export."""
    return profile.numeric_summary(_read_exports(spark, data_dir), EXPORT_KEY)


NUMERIC_SUMMARY_SQL = " UNION ALL ".join(
    f"""SELECT iso_code, export_date, '{name}' AS column_name, count(*) AS value_count,
               min({name})::DOUBLE AS min_value, max({name})::DOUBLE AS max_value,
               avg({name}) AS mean_value
        FROM place_records WHERE isfinite({name}::DOUBLE) GROUP BY iso_code, export_date"""
    for name in (*sql.DOUBLE_COLUMNS, *sql.INTEGER_COLUMNS)
)


def require_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exported records that have an id, a name, a type and both coordinates."""
    required_columns = RECORD_SPEC.required_columns
    valid_df = records.require_fields(
        _read_exports(spark, data_dir), required_columns, _NULL_PLACEHOLDER
    )
    return valid_df.select(*EXPORT_KEY, *required_columns)


REQUIRE_FIELDS_SQL = """
    SELECT iso_code, export_date, entity_id, name_local, settlement_type, latitude, longitude
    FROM place_records
    WHERE entity_id NOT IN ('', 'N/A') AND name_local NOT IN ('', 'N/A')
        AND settlement_type NOT IN ('', 'N/A') AND isfinite(latitude) AND isfinite(longitude)
"""


def order_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reorder columns for export: the spec's fields and levels, the export date, then the rest."""
    return records.order_columns(_read_exports(spark, data_dir), RECORD_SPEC.columns)


ORDER_COLUMNS_SQL = """
    SELECT * EXCLUDE (name_en, iso_code), name_en, iso_code FROM place_records
"""


def fill_null_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast optional fields to strings, replacing missing values with a placeholder."""
    exports_df = _read_exports(spark, data_dir)
    filled_columns = [
        text_or_placeholder(
            col(name), exports_df.schema[name].dataType, _NULL_PLACEHOLDER
        ).alias(name)
        for name in ("name_en", "population", "website")
    ]
    return exports_df.select(*EXPORT_KEY, "entity_id", *filled_columns)


FILL_NULL_VALUE_SQL = f"""
    SELECT iso_code, export_date, entity_id,
           {_fill_null_sql("name_en")}, {_fill_null_sql("population")}, {_fill_null_sql("website")}
    FROM place_records
"""


def stamp_export_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the run date to the latest records in a locale-specific format."""
    names_df = read_latest_exports(spark, data_dir).select(*PLACE_KEY, "name_local")
    return records.stamp_export_date(names_df, RUN_TIME, "%d.%m.%Y")


STAMP_EXPORT_DATE_SQL = f"""
    SELECT iso_code, entity_id, name_local, '01.07.2025' AS export_date FROM {sql.LATEST_RECORDS}
"""
