"""Maintain a table of all settlements ever exported by upserting each new export."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct
from pyspark.sql.types import StructType

from placeloom.operators.joins import skew_join
from placeloom.operators.records import EXPORT_DATE, present
from placeloom.sources.tables import EXPORT_KEY, PLACE_KEY, RECORD_COLUMNS, SCHEMAS
from placeloom.storage.commits import KeyedTable
from placeloom.storage.sizing import Measured, save_measured

_VALUE_COLUMNS = [name for name in RECORD_COLUMNS if name not in PLACE_KEY]
_TRACKING_SCHEMA = (
    "first_seen date, last_seen date, last_changed date, is_active boolean"
)


def _pack_values(df: DataFrame, alias: str, *extra_columns: str) -> DataFrame:
    """Pack the value columns into two structs: raw, and normalized so missing values compare equal."""
    normalized = struct(*[present(df, name).alias(name) for name in _VALUE_COLUMNS])
    return df.select(
        *PLACE_KEY,
        struct(*_VALUE_COLUMNS).alias(alias),
        normalized.alias(f"{alias}_compared"),
        *extra_columns,
    )


def merge_export(existing_df: DataFrame, export_df: DataFrame) -> DataFrame:
    """Return the register rows that one export inserts, updates or deactivates.

    ``existing_df`` must contain only the register rows for the countries covered by the export.
    """
    old_df = _pack_values(
        existing_df, "old", "first_seen", "last_seen", "last_changed", "is_active"
    )
    joined_df = old_df.join(
        _pack_values(export_df, "new", EXPORT_DATE), list(PLACE_KEY), "full"
    )
    is_unchanged = "new IS NULL OR new_compared <=> old_compared"
    return (
        joined_df.filter("new IS NOT NULL OR is_active")
        .withColumn("latest", coalesce("new", "old"))
        .selectExpr(
            *PLACE_KEY,
            "latest.*",
            f"coalesce(first_seen, {EXPORT_DATE}) AS first_seen",
            f"coalesce({EXPORT_DATE}, last_seen) AS last_seen",
            f"IF({is_unchanged}, last_changed, {EXPORT_DATE}) AS last_changed",
            "new IS NOT NULL AS is_active",
        )
    )


class SettlementRegister:
    """A table of each settlement's latest values, seen and changed dates, and active flag."""

    def __init__(self, spark: SparkSession, path: str):
        record_schema = StructType.fromDDL(SCHEMAS["place_records"])
        base_schema = StructType(
            [record_schema[name] for name in (*PLACE_KEY, *_VALUE_COLUMNS)]
        )
        self._table = KeyedTable(
            spark, path, PLACE_KEY, f"{base_schema.toDDL()}, {_TRACKING_SCHEMA}"
        )

    def read(self) -> DataFrame:
        """Return the register as of the last committed merge."""
        return self._table.read()

    def merge(self, records: DataFrame) -> list[date]:
        """Upsert, in date order, the exports newer than their country's last merged export.

        Each date is a separate commit, so an interrupted job keeps the last committed state and
        resumes from it. Previously merged exports are skipped. Returns the dates merged.
        """
        pending = self._pending(records)
        export_dates = sorted(
            row[0] for row in pending.frame.select(EXPORT_DATE).distinct().collect()
        )
        for export_date in export_dates:
            date_filter = col(EXPORT_DATE) == export_date
            countries = pending.reduced(
                lambda df, condition=date_filter: df.filter(condition).select(
                    "iso_code"
                )
            )
            existing_df = skew_join(self.read(), countries, "iso_code", "left_semi")
            export_df = skew_join(
                records.filter(date_filter), countries, "iso_code", "left_semi"
            )
            self._table.merge(
                merge_export(existing_df, export_df),
                f"{export_date}-{len(self._table.tags())}",
            )
        return export_dates

    def _pending(self, records: DataFrame) -> Measured:
        watermarks_df = (
            self.read()
            .groupBy("iso_code")
            .agg(F.max("last_seen").alias("merged_until"))
        )
        exports_df = (
            records.select(*EXPORT_KEY)
            .distinct()
            .join(watermarks_df, "iso_code", "left")
        )
        return save_measured(
            exports_df.filter(f"merged_until IS NULL OR {EXPORT_DATE} > merged_until")
        )
