"""Export every spec of a spec table in one job."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from placeloom.plans.spec_table import SpecTablePlan
from placeloom.session import run_concurrently
from placeloom.sinks.csv import write_csv
from placeloom.sinks.tables import write_table
from placeloom.sources.tables import Graph, table_path
from placeloom.storage.files import join_path
from placeloom.storage.scratch import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SpecExports:
    """The records of all specs, and each spec's ``row_count``, which may be 0."""

    records: DataFrame
    row_counts: DataFrame


def export_all_specs(graph: Graph, specs: DataFrame, output_dir: str) -> SpecExports:
    """Write each spec's entities to ``output_dir/exports/spec_name=NAME``, ordered by name.

    A spec that matches no rows does not fail the job. The number of empty specs is logged, and each
    appears in the ``row_counts`` table with a count of 0.
    """
    records = materialize(SpecTablePlan(specs, *graph).entities())
    sorted_records = records.orderBy("spec_name", "name_local", "entity_id")
    counts = (
        specs.select("spec_name")
        .join(records.groupBy("spec_name").count(), "spec_name", "left")
        .selectExpr("spec_name", "coalesce(count, 0) AS row_count")
    )
    exports_path = join_path(output_dir, "exports")
    counts_path = table_path(output_dir, "row_counts")
    _, row_counts = run_concurrently(
        specs.sparkSession,
        lambda: write_csv(
            sorted_records, exports_path, partition_by=["spec_name"], refuse_empty=False
        ),
        lambda: write_table(counts, counts_path),
    )
    if empty_spec_count := row_counts.filter("row_count = 0").count():
        log.warning("specs without rows: %d; see %s", empty_spec_count, counts_path)
    return SpecExports(records, row_counts)
