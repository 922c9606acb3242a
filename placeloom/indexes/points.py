"""A spatial index of coordinates, sorted along a space-filling curve for bounding box queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from placeloom.functions.columns import with_columns_evaluated_once
from placeloom.functions.curve import curve_position, curve_ranges
from placeloom.functions.values import to_point, within_box
from placeloom.operators.changes import latest_fact_edits
from placeloom.operators.graph import facts
from placeloom.plans.spec import Filters
from placeloom.storage.commits import DELETED_COLUMN
from placeloom.storage.files import join_path
from placeloom.storage.sorted_table import SortedTable
from placeloom.vocabulary import COORDINATES

_SCHEMA = (
    "cell bigint, entity_id string, raw_value string, latitude double, longitude double"
)


def _points_with_cells(triples: DataFrame) -> DataFrame:
    """Parse the valid coordinates from facts or fact edits and add each point's curve cell."""
    parsed = with_columns_evaluated_once(
        facts(triples, COORDINATES), {"point": to_point(col("o"))}
    )
    points = parsed.filter("point IS NOT NULL").withColumn(
        "cell", curve_position(col("point"))
    )
    return points.selectExpr("*", "s AS entity_id", "o AS raw_value", "point.*")


class PointIndex:
    """An index of distinct valid points. A query reads only the files and pages in its curve ranges."""

    def __init__(self, spark: SparkSession, folder: str):
        key_columns = ("cell", "entity_id", "raw_value")
        self._table = SortedTable(
            spark, join_path(folder, "points"), _SCHEMA, key_columns
        )

    def store(self, triples: DataFrame) -> None:
        """Overwrite the index with the coordinates in the given facts."""
        self._table.replace(_points_with_cells(triples))

    def apply_changes(self, changes: DataFrame) -> None:
        """Apply all edits made since ``store`` was called. This operation is idempotent."""
        edits = _points_with_cells(latest_fact_edits(facts(changes, COORDINATES)))
        self._table.existing().merge(edits.withColumn(DELETED_COLUMN, ~col("holds")))

    def within(self, bbox: Sequence[float]) -> DataFrame:
        """Return ``entity_id``, ``raw_value``, ``latitude`` and ``longitude`` of points in ``bbox``.

        The bounds are (south, west, north, east). They are inclusive and never wrap around the
        antimeridian.
        """
        bbox = Filters(bounding_box=tuple(bbox)).bounding_box
        candidates = self._table.existing().between(curve_ranges(bbox))
        return candidates.filter(
            within_box(struct("latitude", "longitude"), bbox)
        ).drop("cell")
