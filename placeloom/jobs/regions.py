"""Export a country in batches of regions, so that an interrupted run can resume."""

import logging
import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from placeloom.errors import EmptyExportError, SpecError, StorageError
from placeloom.functions.columns import quoted
from placeloom.operators.joins import skew_join
from placeloom.operators.labels import with_label
from placeloom.operators.ordering import ROW_NO, number_rows
from placeloom.plans.extraction import ENTITY, about, build_records
from placeloom.plans.inheritance import inherited_schema, resolve_inheritance
from placeloom.plans.spec import Spec
from placeloom.session import run_concurrently
from placeloom.sinks.tables import rebalance_for_write
from placeloom.sources.tables import Graph
from placeloom.storage.commits import CommitLog, read_parquet
from placeloom.storage.files import join_path
from placeloom.storage.sizing import measure, save_measured

log = logging.getLogger(__name__)

_REGION_SCHEMA = "region_id string, region_label string"


class RegionalExport:
    """A resumable export, partitioned by region and committed in batches (``waves``).

    The first run stores a plan: the numbered regions, their member entities and the values
    inherited through the hierarchies. Each batch then extracts the next regions and writes them
    with a manifest that includes empty regions. Batches commit atomically: an interrupted batch is
    rerun and committed ones are skipped. An output directory that holds the plan of a different
    spec raises ``StorageError``.
    """

    def __init__(self, spark: SparkSession, spec: Spec, output_dir: str):
        if spec.batch_level is None:
            raise SpecError("an export by region needs a spec with a batch level")
        spec.reserve_columns(["region_id", "region_label"])
        self._spark, self._spec = spark, spec
        self._plan = CommitLog(spark, join_path(output_dir, "plan"))
        self._waves = CommitLog(spark, join_path(output_dir, "waves"))
        self._plan_tag = f"spec-{spec.fingerprint}"
        if self._plan.commits() and not self._plan.has(self._plan_tag):
            raise StorageError(f"{output_dir} holds the export of another spec")

    def finished_regions(self) -> DataFrame:
        """Return the manifest of completed regions, each with its ``row_count``."""
        return self._part(self._waves, "regions", f"{_REGION_SCHEMA}, row_count bigint")

    def read(self) -> DataFrame:
        """Return one row per completed region and member; an entity in two regions appears twice."""
        return self._part(
            self._waves, "members", f"{_REGION_SCHEMA}, {self._spec.schema}"
        )

    def run(
        self, graph: Graph, *, waves: int = 4, stop_after: int | None = None
    ) -> int:
        """Export the pending regions in up to ``waves`` batches and return how many regions remain.

        ``stop_after`` ends the run after that many batches, for example to fit a time window. All
        runs for the same output directory must use the same graph.
        """
        if waves < 1:
            raise SpecError(f"there must be at least one wave, got {waves}")
        self._plan.commit(self._plan_tag, partial(self._write_plan, graph))
        regions = self._part(
            self._plan, "regions", f"{_REGION_SCHEMA}, {ROW_NO} bigint"
        )
        total, completed = run_concurrently(
            self._spark, regions.count, self.finished_regions().count
        )
        batch_size = max(math.ceil((total - completed) / waves), 1)
        for start in range(completed + 1, total + 1, batch_size)[:stop_after]:
            completed = min(start + batch_size - 1, total)
            batch_df = regions.filter(col(ROW_NO).between(start, completed)).drop(
                ROW_NO
            )
            self._waves.commit(
                f"regions-{start}-{completed}",
                partial(self._write_wave, graph, batch_df),
            )
            log.info("finished %d of %d regions", completed, total)
        return total - completed

    def _part(self, commit_log: CommitLog, table_name: str, schema: str) -> DataFrame:
        paths = [join_path(commit.path, table_name) for commit in commit_log.commits()]
        return read_parquet(self._spark, paths, schema)

    def _write_plan(self, graph: Graph, commit_dir: str) -> None:
        inheritance = resolve_inheritance(graph, self._spec)
        regions = save_measured(inheritance.regions())
        if not regions.rows:
            raise EmptyExportError(f"{self._spec.country.id} has no region to export")

        def write_regions() -> None:
            numbered_regions = regions.reduced(
                lambda df: number_rows(df, ["region_id"])
            )
            language = self._spec.country.language
            labeled_df = with_label(
                numbered_regions, graph.labels, "region_id", "region_label", language
            )
            labeled_df.write.parquet(join_path(commit_dir, "regions"))

        membership_df = inheritance.region_contents(graph.triples).toDF(
            ENTITY, "region_id"
        )
        run_concurrently(
            self._spark,
            write_regions,
            lambda: membership_df.write.parquet(join_path(commit_dir, "contents")),
            lambda: inheritance.values().write.parquet(
                join_path(commit_dir, "inherited")
            ),
        )

    def _write_wave(self, graph: Graph, regions: DataFrame, commit_dir: str) -> None:
        membership_df = self._part(
            self._plan, "contents", f"{ENTITY} string, region_id string"
        )
        batch_entities_df = skew_join(membership_df, regions, "region_id")
        inherited = self._part(self._plan, "inherited", inherited_schema(self._spec))
        records = build_records(
            about(graph, measure(batch_entities_df.select(ENTITY))),
            self._spec,
            inherited,
        )
        members_df = skew_join(batch_entities_df, records, ENTITY).selectExpr(
            "region_id",
            "region_label",
            *map(quoted, self._spec.columns),
            "region_id AS _region",
        )
        members_path = join_path(commit_dir, "members")
        rebalance_for_write(members_df, ["_region"]).write.partitionBy(
            "_region"
        ).parquet(members_path)

        written_df = read_parquet(self._spark, [members_path], _REGION_SCHEMA)
        counts_df = written_df.groupBy("region_id").agg(count("*").alias("row_count"))
        manifest_df = regions.join(counts_df, "region_id", "left").fillna(
            0, ["row_count"]
        )
        manifest_df.write.parquet(join_path(commit_dir, "regions"))
