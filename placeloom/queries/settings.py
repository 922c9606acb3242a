"""Constants and readers shared by the built-in queries."""

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from placeloom.operators.records import get_latest_records
from placeloom.plans import presets
from placeloom.plans.timeline import GraphHistory
from placeloom.sources.tables import read_graph, read_table

# Fixed so that query results do not depend on the current date.
RUN_TIME = datetime(2025, 7, 1, tzinfo=UTC)
# Realistic user input: arbitrary case, missing accents, prefixes and non-Latin scripts.
SEARCH_TERMS = ("dorna", "HŮRVÉ", "ud dor", "velm", "Дорна")

# Spec for the saved responses and exports, which store the local-language name in ``name_local``.
RECORD_SPEC = replace(
    presets.CZECHIA,
    fields=(
        presets.ID,
        presets.local_name_field("local"),
        *presets.COMMON_FIELDS,
        presets.FOUNDED_YEAR,
        presets.NUTS_CODE,
    ),
)


def read_latest_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest export for each country."""
    return get_latest_records(read_table(spark, data_dir, "place_records"))


def read_history(spark: SparkSession, data_dir: str) -> GraphHistory:
    """Read the graph together with its fact and label change logs."""
    edit_dfs = [
        read_table(spark, data_dir, name) for name in ("graph_changes", "label_changes")
    ]
    return GraphHistory(read_graph(spark, data_dir), *edit_dfs)
