"""Normalize query responses as they arrive, keeping the latest valid record for each entity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc
from pyspark.sql.streaming import StreamingQuery

from placeloom.functions.columns import quoted
from placeloom.operators.changes import filter_newer_than_stored
from placeloom.operators.ordering import keep_first
from placeloom.plans import normalization
from placeloom.plans.extraction import ENTITY
from placeloom.plans.spec import Spec
from placeloom.session import run_concurrently
from placeloom.sources.tables import BODY_PART, stored_schema
from placeloom.storage.commits import CommitLog, KeyedTable
from placeloom.storage.files import join_path
from placeloom.storage.scratch import materialize
from placeloom.streaming.runner import start_foreach_batch

_RECENCY_COLUMNS = ("fetched_at", "response_id")
_REJECTED_SCHEMA = "response_id bigint, binding_no int, run_id bigint, entity_id string, failed_columns string"


class LatestRecords:
    """The latest record per entity across all runs. Late responses never overwrite newer data."""

    def __init__(self, spark: SparkSession, spec: Spec, folder: str):
        self._spark = spark
        self._spec = spec
        self._folder = folder
        schema = (
            f"{ENTITY} string, {spec.schema}, response_id bigint, fetched_at timestamp"
        )
        self._records = KeyedTable(
            spark, join_path(folder, "records"), [ENTITY], schema
        )
        self._rejected = CommitLog(spark, join_path(folder, "rejected_bindings"))
        self._unusable = CommitLog(spark, join_path(folder, "unusable_responses"))

    def follow(
        self, responses: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start normalizing ``responses``, resuming from the checkpoint if there is one."""
        return start_foreach_batch(responses, self._folder, self.apply, interval)

    def apply(self, batch: DataFrame, tag: str) -> None:
        """Upsert the valid records from a batch of responses and quarantine the invalid rows."""
        candidates = materialize(
            normalization.build_candidates(batch, self._spec).drop("binding")
        )
        run_concurrently(
            self._spark,
            lambda: self._upsert(normalization.filter_valid_bindings(candidates), tag),
            lambda: self._rejected.append(
                normalization.rejected_bindings(candidates), tag
            ),
            lambda: self._unusable.append(
                normalization.unusable_responses(candidates), tag
            ),
        )

    def _upsert(self, valid_df: DataFrame, tag: str) -> None:
        latest_df = keep_first(
            valid_df, [ENTITY], [*map(desc, _RECENCY_COLUMNS), "binding_no"]
        )
        columns = [
            ENTITY,
            *map(quoted, self._spec.columns),
            "response_id",
            "fetched_at",
        ]
        incoming_df = materialize(latest_df.select(*columns))
        updates_df = filter_newer_than_stored(
            incoming_df, self._records.read(), [ENTITY], _RECENCY_COLUMNS
        )
        self._records.merge(updates_df, tag)

    def read(self) -> DataFrame:
        """Return the current records, each with the ID and fetch time of its source response."""
        return self._records.read().drop(ENTITY)

    def rejected_bindings(self) -> DataFrame:
        """Return the bindings rejected for missing a required column."""
        return self._rejected.read(_REJECTED_SCHEMA).distinct()

    def unusable_responses(self) -> DataFrame:
        """Return the responses quarantined for having an unusable body."""
        quarantined_df = self._unusable.read(stored_schema("query_responses"))
        return quarantined_df.dropDuplicates(["run_id", "response_id", BODY_PART])
