"""Publish typed records per country and compute statistics on the output files."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, expr, lit, lower, regexp_replace

from placeloom.errors import SpecError
from placeloom.functions.columns import exact_sum
from placeloom.operators.records import EXPORT_DATE
from placeloom.session import run_concurrently
from placeloom.sinks.csv import CsvFormat, read_csv, write_csv
from placeloom.sinks.json import to_geojson_features, read_geojson, write_json
from placeloom.sinks.tables import rebalance_for_write, overwrite_output, write_table
from placeloom.sources.tables import RECORD_COLUMNS, table_path
from placeloom.storage.files import join_path, decode_file_uri
from placeloom.storage.scratch import materialize

FORMATS = ("csv", "csv.gz", "json", "json.gz", "parquet", "geojson")
OUTPUT_NAME = "output_name"


def _publish_format(records: DataFrame, output_dir: str, file_format: str) -> DataFrame:
    spark = records.sparkSession
    path = join_path(output_dir, file_format)
    output_df = records.withColumn(
        OUTPUT_NAME, concat(lower("iso_code"), lit(f".{file_format}"))
    )
    write_options = {"partition_by": [OUTPUT_NAME], "keep_others": True}
    base_format = file_format.removesuffix(".gz")
    compression = "none" if base_format == file_format else "gzip"
    if base_format == "csv":
        write_csv(
            output_df,
            path,
            CsvFormat(compression=compression),
            refuse_empty=False,
            **write_options,
        )
        return read_csv(spark, path, output_df.schema)
    if base_format == "geojson":
        write_json(
            to_geojson_features(output_df, OUTPUT_NAME),
            path,
            compression="none",
            **write_options,
        )
        features_df = read_geojson(spark, path, OUTPUT_NAME).drop("geometry_type")
        return features_df.withColumnsRenamed({"x": "longitude", "y": "latitude"})
    if base_format == "json":
        write_json(output_df, path, compression=compression, **write_options)
    else:
        overwrite_output(output_df, path, base_format, **write_options)
    return spark.read.schema(output_df.schema).format(base_format).load(path)


def validate_formats(formats: Sequence[str]) -> list[str]:
    """Return the deduplicated formats; raise ``SpecError`` if none is given or any is unsupported."""
    if not formats or not set(formats) <= set(FORMATS):
        raise SpecError(
            f"formats must be among {', '.join(FORMATS)}, got {list(formats)}"
        )
    return list(dict.fromkeys(formats))


def publish_formats(
    records: DataFrame, output_dir: str, formats: Sequence[str] = ("csv",)
) -> dict[str, DataFrame]:
    """Write each country in each format and return all published data, keyed by format.

    For example, country ``XA`` is written to ``csv/output_name=xa.csv``. Its existing outputs are
    overwritten; countries with no rows in ``records`` are preserved. GeoJSON includes only the id,
    country, name, type, population and coordinates.
    """
    formats = validate_formats(formats)
    rebalanced_df = rebalance_for_write(records, ["iso_code"])
    source_df = materialize(rebalanced_df) if len(formats) > 1 else rebalanced_df
    write_tasks = [
        partial(_publish_format, source_df, output_dir, file_format)
        for file_format in formats
    ]
    return dict(
        zip(formats, run_concurrently(records.sparkSession, *write_tasks), strict=True)
    )


def compute_output_totals(published: Mapping[str, DataFrame]) -> DataFrame:
    """Compute control totals per published output, to reconcile each country across formats."""
    format_dfs = [
        df.withColumn("file_format", lit(name)) for name, df in published.items()
    ]
    return (
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            format_dfs,
        )
        .groupBy(expr("coalesce(iso_code, '') AS iso_code"), "file_format", OUTPUT_NAME)
        .agg(
            count("*").alias("row_count"),
            exact_sum(col("population")).alias("population_sum"),
            expr("sum(coalesce(length(name_local), 0)) AS name_chars"),
        )
    )


def _compute_export_stats(
    spark: SparkSession, path: str, columns: Sequence[str]
) -> DataFrame:
    """Compute row, column, file and byte counts for each export.

    Headers are read as data rows, with one extra column, so that the column count comes from the
    files rather than the expected schema.
    """
    csv_columns = [*columns, "spare"]
    schema = (
        ", ".join(f"{name} string" for name in [*csv_columns, "iso_code"])
        + ", day date"
    )
    raw_df = read_csv(spark, path, schema, CsvFormat(header=False))
    is_header = f"{EXPORT_DATE} = '{EXPORT_DATE}'"
    column_count_expr = " + ".join(f"int({name} IS NOT NULL)" for name in csv_columns)
    file_stats_df = raw_df.groupBy(
        "iso_code", "day", "_metadata.file_path", "_metadata.file_size"
    ).agg(
        expr(f"count_if(NOT {is_header}) AS row_count"),
        expr(f"max(IF({is_header}, {column_count_expr}, NULL)) AS column_count"),
    )
    partition_uri = regexp_replace(F.min("file_path"), "/[^/]*$", "")
    return file_stats_df.groupBy("iso_code", "day").agg(
        F.sum("row_count").alias("row_count"),
        F.max("column_count").alias("column_count"),
        count("*").alias("file_count"),
        F.sum("file_size").alias("byte_count"),
        decode_file_uri(partition_uri).alias("output_path"),
    )


def publish_with_manifest(
    records: DataFrame, output_dir: str, run_time: datetime
) -> DataFrame:
    """Write each export to its own CSV partition, then build a ``manifest`` table from the files."""
    path = join_path(output_dir, "exports")
    columns = [*RECORD_COLUMNS, EXPORT_DATE]
    partition_columns = ["iso_code", "day"]
    df = rebalance_for_write(
        records.selectExpr(*columns, "iso_code", f"{EXPORT_DATE} AS day"),
        partition_columns,
    )
    write_csv(df, path, partition_by=partition_columns, refuse_empty=False)
    stats_df = _compute_export_stats(records.sparkSession, path, columns)
    manifest_df = stats_df.select(
        expr("coalesce(iso_code, '') AS iso_code"),
        col("day").alias(EXPORT_DATE),
        lit(run_time).alias("written_at"),
        *stats_df.columns[len(partition_columns) :],
    )
    return write_table(manifest_df, table_path(output_dir, "manifest"))
