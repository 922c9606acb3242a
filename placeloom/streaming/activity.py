"""Count edits per country and hour to identify stale exports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, floor, lit, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from placeloom.functions.dates import utc_hour
from placeloom.operators.changes import filter_fact_edits
from placeloom.operators.graph import facts
from placeloom.operators.joins import skew_join
from placeloom.session import run_concurrently
from placeloom.storage.commits import KeyedTable, read_parquet
from placeloom.storage.files import join_path, list_names
from placeloom.storage.scratch import materialize
from placeloom.storage.sizing import save_measured
from placeloom.storage.sorted_files import LookupKeys
from placeloom.storage.sorted_table import SortedTable
from placeloom.streaming.runner import INITIAL_TAG, start_foreach_batch
from placeloom.vocabulary import COUNTRY

UNKNOWN_COUNTRY = "unknown"
_GROUP_KEYS = ["country_id", "hour_start"]
_COUNT_CONDITIONS = {
    "add_count": "change_kind = 'add'",
    "remove_count": "change_kind = 'remove'",
    "late_count": "received_at > changed_at + INTERVAL 1 HOUR",
}
_SCHEMA = "country_id string, hour_start timestamp, " + ", ".join(
    f"{n} bigint" for n in _COUNT_CONDITIONS
)
_SECONDS_PER_DAY = 86_400


def _sum_counts(df: DataFrame) -> DataFrame:
    return df.groupBy(*_GROUP_KEYS).agg(
        *[F.sum(name).alias(name) for name in _COUNT_CONDITIONS]
    )


class EditActivity:
    """Persisted counts of additions, removals and edits that arrived over an hour late.

    Each edit is counted once per country of its subject in ``triples``, in the UTC hour of its
    event time. Duplicates can arrive at any time but share the original's event time. Seen IDs are
    therefore partitioned by event date, a batch reads only the partitions for its dates, and the
    stream itself is stateless. Countries are stored once in a lookup table keyed by subject.
    """

    def __init__(self, triples: DataFrame, folder: str):
        self._triples, self._folder = triples, folder
        spark = triples.sparkSession
        country_schema = "s string, o string"
        self._counts = KeyedTable(
            spark, join_path(folder, "counts"), _GROUP_KEYS, _SCHEMA
        )
        self._countries = SortedTable(
            spark, join_path(folder, "countries"), country_schema, ["s", "o"]
        )

    def follow(self, changes: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start counting the ``changes`` stream, resuming from the checkpoint if there is one."""
        return start_foreach_batch(changes, self._folder, self.apply, interval)

    def apply(self, batch: DataFrame, tag: str) -> None:
        """Add a batch of edits to the counts, skipping edits already seen in other batches."""
        day = floor(unix_seconds("changed_at") / _SECONDS_PER_DAY)
        deduplicated = (
            filter_fact_edits(batch).drop("p", "o").dropDuplicates(["change_id"])
        )
        edits = save_measured(
            deduplicated.withColumn("day", day), materialize, days="collect_set(day)"
        )
        seen_path = join_path(self._folder, "seen")
        batch_partitions = {f"day={epoch_day}" for epoch_day in edits.metrics["days"]}
        existing_partitions = batch_partitions.intersection(
            list_names(batch.sparkSession, seen_path)
        )
        paths = [join_path(seen_path, name) for name in sorted(existing_partitions)]
        seen_ids = read_parquet(
            batch.sparkSession, paths, "change_id bigint, batch string"
        )
        # IDs recorded by an earlier attempt of this same batch do not count as seen.
        new_edits = edits.frame.join(
            seen_ids.filter(col("batch") != tag), "change_id", "left_anti"
        )
        new_ids = new_edits.select("change_id", lit(tag).alias("batch"), "day").hint(
            "rebalance", "day"
        )
        run_concurrently(
            batch.sparkSession,
            lambda: new_ids.write.parquet(seen_path, "append", ["day"]),
            lambda: self._count(new_edits, tag),
        )

    def _count(self, edits: DataFrame, tag: str) -> None:
        entity_counts = save_measured(
            edits.groupBy("s", utc_hour(col("changed_at")).alias("hour_start")).agg(
                *[
                    expr(f"count_if({condition}) AS {name}")
                    for name, condition in _COUNT_CONDITIONS.items()
                ]
            )
        )
        self._countries.replace(facts(self._triples, COUNTRY), INITIAL_TAG)
        countries = self._countries.lookup(LookupKeys(entity_counts.frame.select("s")))
        with_country = skew_join(
            entity_counts.frame, countries, "s", "left"
        ).withColumn("country_id", coalesce("o", lit(UNKNOWN_COUNTRY)))
        batch_counts = save_measured(_sum_counts(with_country))
        existing_counts = skew_join(
            self._counts.read(), batch_counts, _GROUP_KEYS, "left_semi"
        )
        self._counts.merge(
            _sum_counts(existing_counts.unionByName(batch_counts.frame)), tag
        )

    def read(self) -> DataFrame:
        """Return the current counts."""
        return self._counts.read()
