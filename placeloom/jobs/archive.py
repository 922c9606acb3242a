"""Extract records from the graph, publish them and store them in the export archive.

The archive is a data directory containing the ``place_records`` table, which is read by the jobs
that publish, compare, register and search exports.
"""

import logging
import re
from collections.abc import Sequence
from datetime import date
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, lit, url_encode
from pyspark.sql.types import StructType

from placeloom import vocabulary as v
from placeloom.errors import EmptyExportError, SpecError
from placeloom.functions.columns import quoted
from placeloom.jobs.publish import validate_formats, publish_formats
from placeloom.operators.records import EXPORT_DATE, stamp_export_date
from placeloom.plans.extraction import ENTITY, NAME, country_records
from placeloom.plans.spec import Field, Spec
from placeloom.plans.timeline import GraphHistory, build_daily_snapshots
from placeloom.sinks.tables import (
    check_replaceable,
    rebalance_for_write,
    read_with_schema_of,
    overwrite_output,
    withdraw,
)
from placeloom.sources.tables import SCHEMAS, Graph, read_table_or_empty, table_path
from placeloom.storage.scratch import materialize
from placeloom.storage.sizing import Measured, save_measured

log = logging.getLogger(__name__)

_TABLE, _FOLDER = "place_records", "export"
# The archive columns populated by each source property.
_ARCHIVE_COLUMNS_BY_PROPERTY = {
    v.SUBJECT: ["entity_id"],
    v.INSTANCE_OF: ["settlement_type"],
    v.POPULATION: ["population"],
    v.ELEVATION: ["elevation_m"],
    v.AREA: ["area_km2"],
    v.POSTAL_CODE: ["postal_code"],
    v.WEBSITE: ["website"],
    v.INCEPTION: ["founded_year"],
    v.NUTS_CODE: ["nuts_code"],
}


class ExportArchive:
    """The exports of all countries, with one partition per export that is overwritten on rerun."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._path = table_path(folder, _TABLE)
        check_replaceable(spark, self._path)

    def read(self) -> DataFrame:
        """Return the archived records."""
        return read_table_or_empty(self._spark, self._folder, _TABLE)

    def add(self, records: DataFrame, shuffle: bool = True) -> DataFrame:
        """Write and read back complete exports, overwriting any with the same country and date.

        If ``shuffle`` is false, each input partition writes one file per export that it contains.
        """
        partition_col = concat_ws("_", url_encode("iso_code"), EXPORT_DATE).alias(
            _FOLDER
        )
        archive_df = records.select(
            *StructType.fromDDL(SCHEMAS[_TABLE]).names, partition_col
        )
        output_df = (
            rebalance_for_write(archive_df, [_FOLDER]) if shuffle else archive_df
        )
        partition_dirs = overwrite_output(
            output_df, self._path, "parquet", [_FOLDER], keep_others=True
        )
        export_keys = [
            unquote(name.removeprefix(f"{_FOLDER}=")) for name in partition_dirs
        ]
        return (
            read_with_schema_of(archive_df, self._path)
            .filter(F.col(_FOLDER).isin(export_keys))
            .drop(_FOLDER)
        )

    def withdraw(self, iso_code: str, export_date: date) -> None:
        """Delete an export from the archive if it exists."""
        withdraw(
            self._spark, self._path, [f"{_FOLDER}={iso_code}_{export_date:%Y-%m-%d}"]
        )


def _archive_column_mapping(field: Field, spec: Spec) -> list[tuple[str, str]]:
    """Return an (archive column, spec column) pair for each archive column the field populates."""
    if field.is_pair:
        return list(zip(("latitude", "longitude"), field.columns, strict=True))
    archive_columns = _ARCHIVE_COLUMNS_BY_PROPERTY.get(field.source, [])
    if field.source == v.LABEL:
        language_by_column = {
            "name_local": spec.country.language,
            "name_en": v.FALLBACK_LANGUAGE,
        }
        language = field.language or spec.country.language
        archive_columns = [
            name for name, tag in language_by_column.items() if tag == language
        ]
    return [(name, field.columns[0]) for name in archive_columns]


def _archive_projection(spec: Spec) -> list[Column]:
    """Build the projection from a spec's records to the archive schema plus its extra columns.

    The records must have an ``export_date``. Fields are matched by property and type, not by name.
    Archive columns missing from the spec are null, except for the id and the local name, which
    every record has.
    """
    if not re.fullmatch(r"[A-Za-z0-9-]+", spec.country.iso_code):
        raise SpecError(
            f"{spec.country.iso_code!r} is no iso_code to name the country's files by"
        )
    schema = StructType.fromDDL(SCHEMAS[_TABLE])
    column_mapping = {
        level.column: level.column
        for level in spec.levels
        if level.column in schema.names
    }
    for field in reversed(spec.fields):
        for name, spec_column in _archive_column_mapping(field, spec):
            if schema[name].dataType.simpleString() == field.sql_type:
                column_mapping[name] = spec_column
    extra_columns = [
        name for name in spec.columns if name not in column_mapping.values()
    ]
    if conflicts := [name for name in extra_columns if name.lower() in schema.names]:
        raise SpecError(
            f"the archive gives {conflicts[0]!r} another meaning; rename the spec's"
        )

    exprs = {"entity_id": F.col(ENTITY), "name_local": F.col(NAME)}
    exprs |= {
        name: F.col(quoted(spec_column)) for name, spec_column in column_mapping.items()
    }
    exprs |= {"iso_code": lit(spec.country.iso_code), EXPORT_DATE: F.col(EXPORT_DATE)}
    archive_columns = [
        exprs.get(col.name, lit(None)).cast(col.dataType).alias(col.name)
        for col in schema
    ]
    return [*archive_columns, *[F.col(quoted(name)) for name in extra_columns]]


def place_records(graph: Graph, spec: Spec, export_date: date) -> Measured:
    """Extract a spec as one export, with the archive columns followed by the spec's extra columns."""
    projection = _archive_projection(spec)
    records, _ = country_records(graph, spec)
    return save_measured(
        stamp_export_date(records, export_date).select(*projection), materialize
    )


def extract_and_publish(
    graph: Graph,
    spec: Spec,
    formats: Sequence[str],
    output_dir: str,
    archive: ExportArchive,
    run_time: date,
) -> dict[str, DataFrame]:
    """Publish a spec's records with ``publish_formats`` and add the export to the archive.

    If there are no records, raise ``EmptyExportError`` without changing any output.
    """
    formats = validate_formats(formats)
    records = place_records(graph, spec, run_time)
    if not records.rows:
        raise EmptyExportError(f"no entity of {spec.country.id} meets the spec")
    published = publish_formats(records.frame, output_dir, formats)
    archive.add(records.frame)
    return published


def backfill(
    history: GraphHistory, spec: Spec, days: Sequence[date], archive: ExportArchive
) -> dict[date, int]:
    """Archive a point-in-time export for each day and return the row count per day.

    Each snapshot includes the edits made before that day's midnight UTC cutoff, regardless of
    arrival time. All days are computed in one pass over the graph and may be given in any order.
    A day with no rows is logged and its existing export is deleted, without affecting other days.
    """
    projection = _archive_projection(spec)
    exports = archive.add(
        build_daily_snapshots(history, spec, days).select(*projection), shuffle=False
    )
    counts = dict.fromkeys(sorted(days), 0) | dict(
        exports.groupBy(EXPORT_DATE).count().collect()
    )
    for day in [day for day, row_count in counts.items() if not row_count]:
        log.warning("no entity of %s meets the spec on %s", spec.country.id, day)
        archive.withdraw(spec.country.iso_code, day)
    return counts
