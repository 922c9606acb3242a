"""Operators on typed export records, which have one row per place."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, map_from_arrays
from pyspark.sql.types import StringType

from placeloom.functions.columns import any_of, names_where, quoted
from placeloom.functions.values import null_if_missing
from placeloom.operators.joins import MAX_INLINED_VALUES, skew_join

EXPORT_DATE = "export_date"


def level_column(level_no: int) -> str:
    """Return the name of the column that holds the administrative unit at the given level."""
    return f"admin_level_{level_no}"


def present(frame: DataFrame, name: str) -> Column:
    """Return the named column with missing values replaced by null."""
    return null_if_missing(col(quoted(name)), frame.schema[name].dataType)


def missing_to_null(frame: DataFrame) -> DataFrame:
    """Replace empty strings, NaN and infinities with null in every column."""
    return frame.select(*[present(frame, name).alias(name) for name in frame.columns])


def _is_missing(frame: DataFrame, name: str, null_text: str) -> Column:
    is_null = present(frame, name).isNull()
    if null_text and isinstance(frame.schema[name].dataType, StringType):
        return is_null | (col(quoted(name)) == null_text)
    return is_null


def missing_required_columns(
    frame: DataFrame, required: Sequence[str], null_text: str = ""
) -> Column:
    """Return the comma-separated names of required columns that are missing or ``null_text``."""
    return names_where({name: _is_missing(frame, name, null_text) for name in required})


def require_fields(
    frame: DataFrame, required: Sequence[str], null_text: str = ""
) -> DataFrame:
    """Drop rows in which a required value is missing or equals ``null_text``."""
    return frame.filter(
        ~any_of(_is_missing(frame, name, null_text) for name in required)
    )


def order_columns(frame: DataFrame, leading_cols: Sequence[str]) -> DataFrame:
    """Reorder the columns: any ``leading_cols`` that exist, then the export date, then the rest."""
    ordered_cols = dict.fromkeys([*leading_cols, EXPORT_DATE, *frame.columns])
    return frame.select(
        *[quoted(name) for name in ordered_cols if name in frame.columns]
    )


def stamp_export_date(
    frame: DataFrame, run_time: date, layout: str = "%Y-%m-%d"
) -> DataFrame:
    """Set ``export_date`` in every row to ``run_time``, using the ``strftime`` format ``layout``."""
    return frame.withColumn(EXPORT_DATE, lit(run_time.strftime(layout)))


def hierarchy_map(level_names: Mapping[int, str]) -> Column:
    """Build a map column from level name to unit name, with an empty string for missing units.

    If a level name is duplicated, its last level is used.
    """
    levels_by_name = {name: level_no for level_no, name in level_names.items()}
    unit_names = [
        coalesce(level_column(level_no), lit(""))
        for level_no in levels_by_name.values()
    ]
    return map_from_arrays(lit(list(levels_by_name)), array(*unit_names)).cast(
        "map<string, string>"
    )


def get_latest_records(records: DataFrame) -> DataFrame:
    """Return each country's rows for its latest export date, without shuffling the records.

    The latest dates become a predicate that is pushed down to the scan. A semi join is used instead
    only if there are more than ``MAX_INLINED_VALUES`` codes, more than the world has countries.
    """
    latest_dates = records.groupBy("iso_code").agg(
        F.max(EXPORT_DATE).alias(EXPORT_DATE)
    )
    latest_exports = latest_dates.take(MAX_INLINED_VALUES + 1)
    if len(latest_exports) > MAX_INLINED_VALUES:
        latest_df = skew_join(
            records, latest_dates, [EXPORT_DATE, "iso_code"], "left_semi"
        )
        return latest_df.select(*records.columns)
    codes_by_date = defaultdict(list)
    for iso_code, export_date in sorted(latest_exports):
        codes_by_date[export_date].append(iso_code)
    return records.filter(
        any_of(
            (col(EXPORT_DATE) == export_date) & col("iso_code").isin(codes)
            for export_date, codes in codes_by_date.items()
        )
    )
