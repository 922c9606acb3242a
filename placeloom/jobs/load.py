"""Load dumps, saved query responses and past exports into tables, quarantining malformed input."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, pmod, when, xxhash64

from placeloom.jobs.export import Export, export_entities
from placeloom.operators.joins import filter_by_values, skew_join
from placeloom.plans.spec import Spec
from placeloom.session import by_default, run_concurrently
from placeloom.sinks.tables import check_replaceable, read_with_schema_of, write_table
from placeloom.sources import ntriples
from placeloom.sources.export_files import KNOWN_COLUMNS, to_typed_records
from placeloom.sources.graph_store import (
    malformed_lines,
    statements_to_graph,
    write_facts,
    write_labels,
)
from placeloom.sources.ntriples import DEFAULT_NAMESPACES, Namespaces
from placeloom.sources.responses import PART_BYTES, open_response_files
from placeloom.sources.tables import Graph, table_path
from placeloom.storage.files import join_path, list_names
from placeloom.storage.scratch import materialize
from placeloom.storage.sizing import Measured, save_measured

log = logging.getLogger(__name__)

# Maximum partition count of the responses table. Beyond this, runs are hashed into shared partitions.
MAX_RUN_FOLDERS = 64
_RUN_GROUP = "run_group"


def load_dump_lines(
    lines: DataFrame, store_dir: str, namespaces: Namespaces = DEFAULT_NAMESPACES
) -> Graph:
    """Overwrite the graph in ``store_dir`` with deduplicated facts and labels from N-Triples lines.

    Malformed lines are quarantined in the ``malformed_lines`` table with their source file name.
    """
    parsed = save_measured(
        ntriples.parse_loadable_lines(lines, namespaces),
        materialize,
        malformed=f"count_if(row_kind = '{ntriples.MALFORMED}')",
    )
    graph = statements_to_graph(parsed.frame)
    quarantine_path = table_path(store_dir, "malformed_lines")
    triples, labels, _ = run_concurrently(
        lines.sparkSession,
        lambda: write_facts(graph.triples, store_dir),
        lambda: write_labels(graph.labels, store_dir),
        lambda: write_table(malformed_lines(parsed.frame), quarantine_path),
    )
    if parsed.metrics["malformed"]:
        log.warning(
            "set aside %d malformed lines in %s",
            parsed.metrics["malformed"],
            quarantine_path,
        )
    return Graph(triples, labels)


def load_dump(
    spark: SparkSession,
    dump_dir: str,
    store_dir: str,
    namespaces: Namespaces = DEFAULT_NAMESPACES,
) -> Graph:
    """Load a directory of N-Triples files into a graph store."""
    return load_dump_lines(ntriples.read_dump(spark, dump_dir), store_dir, namespaces)


def export_from_lines(
    lines: DataFrame,
    spec: Spec,
    output_dir: str,
    run_time: date,
    namespaces: Namespaces = DEFAULT_NAMESPACES,
) -> Export:
    """Load N-Triples lines into ``output_dir/graph`` and export the spec's entities from it."""
    graph = load_dump_lines(lines, join_path(output_dir, "graph"), namespaces)
    return export_entities(graph, spec, output_dir, run_time)


def export_from_dump(
    spark: SparkSession,
    dump_dir: str,
    spec: Spec,
    output_dir: str,
    run_time: date,
    namespaces: Namespaces = DEFAULT_NAMESPACES,
) -> Export:
    """Load a directory of dump files and write the spec's CSV export in one job."""
    lines = ntriples.read_dump(spark, dump_dir)
    return export_from_lines(lines, spec, output_dir, run_time, namespaces)


def _replace_runs(responses: DataFrame, runs: Measured, path: str) -> DataFrame:
    """Overwrite all rows of the given runs, rewriting only the affected partitions."""
    check_replaceable(responses.sparkSession, path)
    partition_dirs = [
        name for name in list_names(responses.sparkSession, path) if "=" in name
    ]
    is_grouped = any(name.startswith(f"{_RUN_GROUP}=") for name in partition_dirs)
    if not is_grouped and len(partition_dirs) + runs.rows <= MAX_RUN_FOLDERS:
        return write_table(responses, path, ["run_id"], keep_others=True)

    run_group = pmod(xxhash64("run_id"), MAX_RUN_FOLDERS)
    output_df = responses.withColumn(_RUN_GROUP, run_group)
    if partition_dirs:
        existing_df = read_with_schema_of(output_df, path)
        if is_grouped:
            existing_df = filter_by_values(
                existing_df, _RUN_GROUP, runs.frame.select(run_group)
            )
        other_runs_df = skew_join(existing_df, runs, "run_id", "left_anti")
        output_df = output_df.unionByName(
            other_runs_df.withColumn(_RUN_GROUP, run_group)
        )
    return write_table(output_df, path, [_RUN_GROUP], keep_others=is_grouped).drop(
        _RUN_GROUP
    )


def load_responses(
    spark: SparkSession,
    input_dir: str,
    store_dir: str,
    run_id: int = 1,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Load saved responses into the ``query_responses`` table and return the full table.

    Reloading a run overwrites its rows; other runs are preserved. See ``read_response_files``
    for the input directory layout.
    """
    # By default, Spark launches one task per listed directory and one per 32 small files.
    listing_parallelism = 8 * spark.sparkContext.defaultParallelism
    small_file_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            listing_parallelism
        ),
        "spark.sql.files.openCostInBytes": "64k",
    }
    with by_default(spark, small_file_conf):
        responses, runs = open_response_files(spark, input_dir, run_id, part_bytes)
        path = table_path(store_dir, "query_responses")
        return _replace_runs(responses, save_measured(runs), path)


def load_exports(
    split_df: DataFrame, output_dir: str, columns: Sequence[str] = KNOWN_COLUMNS
) -> DataFrame:
    """Write the output of ``split_files`` or ``split_folder`` to the typed ``records`` table.

    Records with the wrong field count are quarantined unchanged in the ``ragged_records`` table.
    The ``files`` table maps each ``file_id`` to its file name.
    """
    text_if_ragged = when(col("is_ragged"), col("record_text"))
    metadata_columns = [
        "file_id",
        "file_name",
        "record_no",
        "is_ragged",
        text_if_ragged.alias("record_text"),
    ]
    staged_df = materialize(split_df.select(*metadata_columns, *columns))
    ragged_df = staged_df.filter("is_ragged").select(
        "file_id", "file_name", "record_no", "record_text"
    )
    files_df = staged_df.filter("record_no IS NULL").select("file_id", "file_name")
    records, *_ = run_concurrently(
        split_df.sparkSession,
        lambda: write_table(
            to_typed_records(staged_df, columns), table_path(output_dir, "records")
        ),
        lambda: write_table(ragged_df, table_path(output_dir, "ragged_records")),
        lambda: write_table(files_df, table_path(output_dir, "files")),
    )
    return records
