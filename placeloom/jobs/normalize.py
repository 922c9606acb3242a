"""Normalize saved query responses into one CSV export per run."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from placeloom.operators.joins import skew_join
from placeloom.operators.records import stamp_export_date
from placeloom.plans import normalization
from placeloom.plans.extraction import ENTITY
from placeloom.plans.normalization import BINDING_ORDER
from placeloom.plans.spec import Spec
from placeloom.session import run_concurrently, shuffle_partitions
from placeloom.sinks.csv import write_csv
from placeloom.sinks.tables import (
    check_replaceable,
    append_to_table,
    read_with_schema_of,
    withdraw,
    write_table,
)
from placeloom.sources.tables import table_path
from placeloom.storage.files import join_path, exists
from placeloom.storage.scratch import materialize
from placeloom.storage.sizing import Measured, save_measured

log = logging.getLogger(__name__)

RUNS_PER_PARTITION = 64

_RANGE = "run_range"
_RANGE_OF = f"run_id DIV {RUNS_PER_PARTITION}"


@dataclass(frozen=True)
class NormalizationResult:
    """The newly exported records, plus the quarantined rows and stage counts of all runs."""

    records: DataFrame
    rejected_bindings: DataFrame
    unusable_responses: DataFrame
    stage_counts: DataFrame


def _distinct_runs(candidates: DataFrame) -> Measured:
    return save_measured(
        candidates.select("run_id").distinct(), ranges=f"collect_set({_RANGE_OF})"
    )


def _replace_runs(df: DataFrame, runs: Measured, path: str) -> DataFrame:
    """Replace all rows of the given runs with ``df`` and return the full table.

    A new run only appends files. A run already in the table triggers a rewrite of its partition.
    """
    spark = df.sparkSession
    incoming_df = df.withColumn(_RANGE, expr(_RANGE_OF))
    check_replaceable(spark, path)
    stale_ranges = set()
    if exists(spark, path):
        existing_df = read_with_schema_of(incoming_df, path).filter(
            col(_RANGE).isin(*runs.metrics["ranges"])
        )
        stale_df = skew_join(existing_df, runs, "run_id", "left_semi")
        stale_ranges = {
            row[_RANGE] for row in stale_df.select(_RANGE).distinct().collect()
        }
    if stale_ranges:
        other_runs_df = skew_join(existing_df, runs, "run_id", "left_anti")
        merged_df = incoming_df.unionByName(other_runs_df).filter(
            col(_RANGE).isin(stale_ranges)
        )
        staged = save_measured(merged_df, materialize, ranges=f"collect_set({_RANGE})")
        write_table(staged.frame, path, [_RANGE], keep_others=True)
        empty_ranges = stale_ranges.difference(staged.metrics["ranges"])
        withdraw(spark, path, [f"{_RANGE}={range_id}" for range_id in empty_ranges])
    append_to_table(incoming_df.filter(~col(_RANGE).isin(stale_ranges)), path, [_RANGE])
    return read_with_schema_of(incoming_df, path).drop(_RANGE)


def quarantine_bindings(
    candidates: DataFrame, output_dir: str, runs: Measured | None = None
) -> DataFrame:
    """Write bindings that are missing a required column to the ``rejected_bindings`` table."""
    path = table_path(output_dir, "rejected_bindings")
    rejected_df = normalization.rejected_bindings(candidates)
    return _replace_runs(rejected_df, runs or _distinct_runs(candidates), path)


def _export_runs(
    candidates: DataFrame, spec: Spec, path: str, run_time: date
) -> DataFrame:
    deduplicated_df = normalization.select_first_valid_records(candidates, spec).drop(
        ENTITY
    )
    records = materialize(
        stamp_export_date(deduplicated_df, run_time, spec.csv.date_format)
    )
    # Range partitioning keeps a small run in one file and splits a large one, in response order.
    sort_keys = ("run_id", *BINDING_ORDER)
    partitioned_df = records.repartitionByRange(
        shuffle_partitions(records.sparkSession), *sort_keys
    )
    sorted_df = partitioned_df.sortWithinPartitions(*sort_keys).drop(*BINDING_ORDER)
    write_csv(
        sorted_df,
        path,
        spec.csv,
        partition_by=["run_id"],
        keep_others=True,
        refuse_empty=False,
    )
    return records.drop(*BINDING_ORDER)


def normalize_responses(
    responses: DataFrame, spec: Spec, output_dir: str, run_time: date
) -> NormalizationResult:
    """Export each run's first valid record per entity to ``output_dir/exports/run_id=N``.

    Bad input does not fail the job: unusable response bodies and invalid bindings are quarantined
    in separate tables, and the ``stage_counts`` table accounts for every fetched row. All four
    outputs are overwritten for each run in ``responses``, even if it now yields no rows. Other
    runs are preserved.
    """
    spark = responses.sparkSession
    exports_path = join_path(output_dir, "exports")
    candidates = materialize(
        normalization.build_candidates(responses, spec).drop("binding")
    )
    unusable_df = normalization.unusable_responses(candidates)
    counts_df = normalization.stage_counts(candidates)
    counts_path = table_path(output_dir, "stage_counts")

    def write_reports() -> list[DataFrame]:
        runs = _distinct_runs(candidates)
        return run_concurrently(
            spark,
            lambda: quarantine_bindings(candidates, output_dir, runs),
            lambda: _replace_runs(
                unusable_df, runs, table_path(output_dir, "unusable_responses")
            ),
            lambda: _replace_runs(counts_df, runs, counts_path),
        )

    records, reports = run_concurrently(
        spark,
        lambda: _export_runs(candidates, spec, exports_path, run_time),
        write_reports,
    )
    result = NormalizationResult(records, *reports)
    empty_runs = (
        result.stage_counts.filter("exported_rows = 0")
        .select("run_id")
        .toLocalIterator()
    )
    withdraw(spark, exports_path, (f"run_id={run.run_id}" for run in empty_runs))
    log.info(
        "rows fetched, skipped, repeated and exported are reported in %s", counts_path
    )
    return result
