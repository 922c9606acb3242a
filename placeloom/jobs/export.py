"""Export the entities of one spec from the graph to CSV."""

import logging
import posixpath
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeloom.errors import EmptyExportError, SpecError
from placeloom.functions.columns import quoted
from placeloom.functions.text import check_collation
from placeloom.operators.graph import facts
from placeloom.operators.labels import with_label
from placeloom.operators.ordering import first_rows
from placeloom.operators.profile import column_report
from placeloom.operators.records import EXPORT_DATE, stamp_export_date
from placeloom.operators.sieve import filter_by_keys
from placeloom.plans.extraction import ENTITY, NAME_ORDER, country_records, export_order
from placeloom.plans.inheritance import Inheritance
from placeloom.plans.spec import Spec
from placeloom.session import run_concurrently
from placeloom.sinks.csv import write_csv
from placeloom.sinks.tables import check_replaceable, write_table
from placeloom.sources.tables import Graph
from placeloom.storage.files import join_path, get_size_bytes, write_text
from placeloom.storage.scratch import materialize
from placeloom.storage.sizing import Measured, save_measured
from placeloom.vocabulary import LOCATED_IN

log = logging.getLogger(__name__)

# Approximate bytes of records per CSV file; smaller exports are written as a single file.
BYTES_PER_FILE = 64 * 1024**2


@dataclass(frozen=True)
class Export:
    """The result of a completed CSV export.

    ``records`` holds the typed exported rows, plus ``row_no`` if a limit was applied.
    ``missing`` maps each column that contains nulls to its null count. ``region_counts`` is set
    when the spec has a batch level.
    """

    spec: Spec
    run_time: date
    path: str
    columns: list[str]
    records: DataFrame
    row_count: int
    missing: dict[str, int]
    region_counts: DataFrame | None = None


def companion_path(export_path: str, suffix: str) -> str:
    """Return the path of a sidecar output, e.g. ``towns.<suffix>`` for ``towns.csv``."""
    return f"{posixpath.splitext(export_path)[0]}.{suffix}"


def _save_records(
    records: DataFrame, spec: Spec, run_time: date, refuse_empty: bool = True
) -> Measured:
    """Materialize the records, collecting per-column non-null counts in the same pass."""
    output_columns = [name for name in spec.columns if name in records.columns]
    count_exprs = {
        f"filled {name}": f"count({quoted(name)})" for name in output_columns
    }
    dated_df = stamp_export_date(records, run_time, spec.csv.date_format)
    saved = save_measured(dated_df, materialize, **count_exprs)
    if refuse_empty and not saved.rows:
        raise EmptyExportError(f"no entity of {spec.country.id} meets the spec")
    return saved


def _write_saved_records(
    saved: Measured, spec: Spec, path: str, run_time: date
) -> Export:
    output_columns = [name for name in spec.columns if name in saved.frame.columns]
    columns = [*output_columns, EXPORT_DATE]
    records = saved.frame
    num_files = saved.size // BYTES_PER_FILE + 1
    sort_keys = export_order(spec)
    partitioned_df = (
        records.repartitionByRange(num_files, *sort_keys)
        if num_files > 1
        else records.coalesce(1)
    )
    sorted_df = partitioned_df.sortWithinPartitions(*sort_keys).select(
        *map(quoted, columns)
    )
    write_csv(sorted_df, path, spec.csv, refuse_empty=False)

    null_counts = {
        name: saved.rows - saved.metrics[f"filled {name}"] for name in output_columns
    }
    missing = {name: count for name, count in null_counts.items() if count}
    log.info("exported %d records to %s", saved.rows, path)
    if missing:
        log.warning("missing values per column of %s: %s", spec.output_name, missing)
    if empty_columns := [
        name for name, count in missing.items() if count == saved.rows
    ]:
        log.warning("columns empty in every row: %s", ", ".join(empty_columns))
    return Export(
        spec,
        run_time,
        path,
        columns,
        saved.frame.drop(*NAME_ORDER),
        saved.rows,
        missing,
    )


def write_export(
    records: DataFrame, spec: Spec, output_dir: str, run_time: date
) -> Export:
    """Write the output of ``plans.extraction.build_records`` as the spec's export, sorted by name."""
    path = join_path(output_dir, spec.output_name)
    selected_df = records.select(*NAME_ORDER, *map(quoted, spec.columns))
    return _write_saved_records(
        _save_records(selected_df, spec, run_time), spec, path, run_time
    )


def _write_region_counts(
    graph: Graph, inheritance: Inheritance, records: Measured, export_path: str
) -> DataFrame:
    exported_ids = records.reduced(
        lambda df: df.selectExpr(f"{ENTITY} AS entity_id")
    ).exact()
    links = filter_by_keys(facts(graph.triples, LOCATED_IN), "s", exported_ids)
    members_df = inheritance.region_contents(links).join(
        exported_ids.frame, "entity_id", "left_semi"
    )
    counts = save_measured(
        members_df.groupBy("region_id").agg(F.count("*").alias("row_count"))
    )
    path = companion_path(export_path, "regions.parquet")
    language = inheritance.spec.country.language
    log.info("%d regions have rows; see %s", counts.rows, path)
    labeled_df = with_label(counts, graph.labels, "region_id", "region_label", language)
    return write_table(labeled_df, path)


def export_entities(
    graph: Graph,
    spec: Spec,
    output_dir: str,
    run_time: date,
    *,
    fields: Sequence[str] | None = None,
    limit: int | None = None,
    refuse_empty: bool = True,
) -> Export:
    """Write the spec's entities to ``output_dir/<spec.output_name>``, sorted by name.

    ``fields`` selects a subset of columns. ``limit`` keeps the first N entities by name; ``None``
    and 0 mean no limit. Any existing export is overwritten. If the result is empty, the job raises
    ``EmptyExportError`` and writes nothing, or writes only a header if ``refuse_empty`` is false.
    """
    if limit is not None and limit < 0:
        raise SpecError(f"the limit must not be negative, got {limit}")
    spec, output_columns = spec.narrowed(fields) if fields else (spec, spec.columns)
    spec.warn_of_oddities()
    spark = graph.triples.sparkSession
    path = join_path(output_dir, spec.output_name)
    check_collation(spark, spec.collation)
    check_replaceable(spark, path)

    records, inheritance = country_records(graph, spec)
    if spec.batch_level is not None and inheritance.regions().isEmpty():
        raise EmptyExportError(
            f"{spec.country.id} has no region of level {spec.batch_level}"
        )
    records = records.select(*NAME_ORDER, *map(quoted, output_columns))
    if limit:
        records = first_rows(records, export_order(spec), limit)
    saved = _save_records(records, spec, run_time, refuse_empty)
    if spec.batch_level is None:
        return _write_saved_records(saved, spec, path, run_time)
    export, region_counts = run_concurrently(
        spark,
        lambda: _write_saved_records(saved, spec, path, run_time),
        lambda: _write_region_counts(graph, inheritance, saved, path),
    )
    return replace(export, region_counts=region_counts)


def _format_report(export: Export, profile_df: DataFrame) -> str:
    country = export.spec.country
    lines = [
        f"country: {' '.join(filter(None, (country.name, country.iso_code, country.id)))}",
        f"run time: {export.run_time.isoformat()}",
        f"output: {export.path}",
        f"rows: {export.row_count}",
        f"columns: {len(export.columns)}",
        f"bytes: {get_size_bytes(profile_df.sparkSession, export.path)}",
        "",
    ]
    stats_by_column = {
        row.column_name: row for row in profile_df.take(len(export.columns))
    }
    for name in export.columns:
        row = stats_by_column[name]
        line = f"{name}: {row.filled_rows} filled ({row.coverage_pct:.1f}%)"
        if row.mean_value is not None:
            line += f", min {row.min_value:.2f}, max {row.max_value:.2f}, mean {row.mean_value:.2f}"
        lines.append(line)
    return "\n".join(lines) + "\n"


def write_report(export: Export) -> DataFrame:
    """Write a column profile next to the export, as Parquet and as text, and return the table.

    The table has one row per column with its coverage and, if numeric, its min, max and mean.
    """
    profile_df = column_report(export.records, export.columns).selectExpr(
        "column_name",
        "total_records AS total_rows",
        "filled_count AS filled_rows",
        "coverage_pct",
        "min_value",
        "max_value",
        "mean_value",
    )
    report_df = write_table(profile_df, companion_path(export.path, "report.parquet"))
    write_text(
        report_df.sparkSession,
        companion_path(export.path, "report.txt"),
        _format_report(export, report_df),
    )
    return report_df
