"""Store the full version history of a spec's records and read point-in-time snapshots from it."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from placeloom.plans.extraction import ENTITY
from placeloom.plans.spec import Spec
from placeloom.plans.timeline import (
    VERSION_COLUMNS,
    GraphHistory,
    build_record_versions,
)
from placeloom.sinks.tables import check_replaceable, write_table
from placeloom.sources.tables import table_path

MOMENT_COLUMN = "moment"

_TABLE = "record_versions"


class Timeline:
    """The output of ``plans.timeline.build_record_versions``, stored as a table in a directory."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self._spark = spark
        self._path = table_path(base_dir, _TABLE)

    def build(self, history: GraphHistory, spec: Spec) -> None:
        """Write the version history of a spec's records, overwriting any existing history."""
        spec.reserve_columns([MOMENT_COLUMN])
        check_replaceable(self._spark, self._path)
        write_table(build_record_versions(history, spec), self._path)

    def read(self) -> DataFrame:
        """Return all record versions with their version numbers and validity intervals."""
        return self._spark.read.parquet(self._path).drop(ENTITY)

    def at(self, timestamps: Sequence[datetime]) -> DataFrame:
        """Return the records as of each ``moment``, inclusive. Naive datetimes are read as UTC."""
        as_of_times = sorted(
            {ts if ts.tzinfo else ts.replace(tzinfo=UTC) for ts in timestamps}
        )
        as_of_col = explode(lit(as_of_times).cast("array<timestamp>"))
        exploded = self.read().select(as_of_col.alias(MOMENT_COLUMN), "*")
        has_started = f"coalesce(valid_from <= {MOMENT_COLUMN}, true)"
        snapshots = exploded.filter(
            f"{has_started} AND coalesce({MOMENT_COLUMN} < valid_to, true)"
        )
        return snapshots.drop(*VERSION_COLUMNS)
