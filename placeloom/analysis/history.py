"""Track changes to a country's records between consecutive exports.

Both queries shuffle the records once, by country and entity. Each window partition has at most
one row per export date, so a large country is distributed across all tasks without skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    isnotnull,
    lag,
    lead,
    max_by,
    struct,
    when,
)

from placeloom.functions.columns import names_where
from placeloom.operators.joins import skew_join
from placeloom.operators.records import EXPORT_DATE, present
from placeloom.sources.tables import EXPORT_KEY, PLACE_KEY, RECORD_COLUMNS
from placeloom.storage.sizing import save_measured


def with_neighbouring_dates(records: DataFrame) -> DataFrame:
    """Add the ``previous_date`` and ``next_date`` on which the record's country was exported."""
    country_window = Window.partitionBy("iso_code").orderBy(EXPORT_DATE)
    export_dates = (
        records.select(*EXPORT_KEY)
        .distinct()
        .withColumn("previous_date", lag(EXPORT_DATE).over(country_window))
        .withColumn("next_date", lead(EXPORT_DATE).over(country_window))
    )
    return skew_join(records, save_measured(export_dates), EXPORT_KEY)


def _with_previous_state(records: DataFrame) -> DataFrame:
    """Add ``state_before`` (state in the previous export) and ``stays`` (present in the next)."""
    entity_window = Window.partitionBy(*PLACE_KEY).orderBy(EXPORT_DATE)
    in_previous_export = lag(EXPORT_DATE).over(entity_window) == col("previous_date")
    return with_neighbouring_dates(records).withColumns(
        {
            "state_before": when(in_previous_export, lag("state").over(entity_window)),
            "stays": lead(EXPORT_DATE).over(entity_window).eqNullSafe(col("next_date")),
        }
    )


def diff_exports(
    records: DataFrame, columns: Sequence[str] = RECORD_COLUMNS
) -> DataFrame:
    """Return entities ``added``, ``removed`` or ``changed`` in each export after a country's first.

    All representations of a missing value compare equal; other values are compared exactly.
    """
    state = struct(*[present(records, name).alias(name) for name in columns])
    change_flags = {
        name: expr(f"NOT state.{name} <=> state_before.{name}") for name in columns
    }
    compared = _with_previous_state(
        records.select(*PLACE_KEY, EXPORT_DATE, state.alias("state"))
    ).select(
        *PLACE_KEY,
        col(EXPORT_DATE).alias("this_date"),
        col("previous_date").alias("last_date"),
        "next_date",
        "stays",
        when(isnotnull("state_before"), names_where(change_flags)).alias("changed"),
    )
    # A row can emit two events: an addition or change in this export, and a removal in the next.
    change_kind = (
        "CASE WHEN changed IS NULL THEN 'added' WHEN changed != '' THEN 'changed' END"
    )
    events = compared.selectExpr(
        *PLACE_KEY,
        f"""stack(2,
                this_date, last_date, {change_kind}, changed,
                next_date, this_date, IF(stays, NULL, 'removed'), NULL
            ) AS (export_date, previous_date, change_kind, changed_columns)""",
    )
    return events.filter(
        "change_kind IS NOT NULL AND previous_date IS NOT NULL"
    ).select(
        *EXPORT_KEY, "entity_id", "previous_date", "change_kind", "changed_columns"
    )


def record_history(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build SCD Type 2 history: a row per entity and run of exports with unchanged ``columns``.

    An entity's absence from an export also ends its period. ``valid_to`` is the date of the
    country's first export after the period, or null if there is none yet.
    """
    df = _with_previous_state(
        records.select(*PLACE_KEY, EXPORT_DATE, struct(*columns).alias("state"))
    )
    entity_window = Window.partitionBy(*PLACE_KEY).orderBy(EXPORT_DATE)
    version = count_if(expr("NOT state <=> state_before")).over(entity_window)
    versions = df.withColumn("version", version).groupBy(*PLACE_KEY, "version", "state")
    periods = versions.agg(
        F.min(EXPORT_DATE).alias("valid_from"),
        max_by("next_date", EXPORT_DATE).alias("valid_to"),
    )
    return periods.select(*PLACE_KEY, "valid_from", "valid_to", "state.*")
