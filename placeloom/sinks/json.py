"""JSON Lines and newline-delimited GeoJSON output, in UTF-8 with non-ASCII text unescaped."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, struct, when

from placeloom.functions.geo import is_valid_coordinate
from placeloom.operators.records import missing_to_null, present
from placeloom.sinks.tables import rebalance_for_write, overwrite_output

FEATURE_PROPERTIES = ("iso_code", "name_local", "settlement_type", "population")
_FEATURE_SCHEMA = """
    id string,
    geometry struct<type: string, coordinates: array<double>>,
    properties struct<
        iso_code: string, name_local: string, settlement_type: string, population: bigint>"""


def write_json(
    frame: DataFrame,
    path: str,
    *,
    compression: str = "gzip",
    partition_by: Sequence[str] = (),
    keep_others: bool = False,
) -> None:
    """Overwrite ``path`` with one JSON object per row, writing missing values as explicit nulls."""
    options = {"compression": compression, "ignoreNullFields": False}
    overwrite_output(
        missing_to_null(frame), path, "json", partition_by, keep_others, **options
    )


def to_geojson_features(records: DataFrame, partition_column: str) -> DataFrame:
    """Convert each record to an RFC 7946 feature, retaining the partition column.

    Records without valid coordinates keep their properties and get a null geometry.
    """
    point = struct(
        lit("Point").alias("type"), array("longitude", "latitude").alias("coordinates")
    )
    properties = struct(
        *[present(records, name).alias(name) for name in FEATURE_PROPERTIES]
    )
    return records.select(
        lit("Feature").alias("type"),
        col("entity_id").alias("id"),
        when(is_valid_coordinate(col("latitude"), col("longitude")), point).alias(
            "geometry"
        ),
        properties.alias("properties"),
        partition_column,
    )


def write_geojson(records: DataFrame, path: str) -> None:
    """Write records as newline-delimited GeoJSON features, partitioned by country."""
    features = rebalance_for_write(
        to_geojson_features(records, "iso_code"), ["iso_code"]
    )
    overwrite_output(features, path, "json", ["iso_code"], ignoreNullFields=False)


def read_geojson(spark: SparkSession, path: str, *partition_columns: str) -> DataFrame:
    """Read and flatten features written by ``write_geojson``; ``x`` is the longitude."""
    schema = ", ".join(
        [_FEATURE_SCHEMA, *[f"{name} string" for name in partition_columns]]
    )
    features = spark.read.schema(schema).json(path)
    return features.selectExpr(
        "properties.iso_code",
        "id AS entity_id",
        "geometry.type AS geometry_type",
        "get(geometry.coordinates, 0) AS x",
        "get(geometry.coordinates, 1) AS y",
        *[f"properties.{name}" for name in FEATURE_PROPERTIES[1:]],
        *partition_columns,
    )
