"""Profile table completeness. Each profile covers all its columns in a single aggregation."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count, inline, lit, struct
from pyspark.sql.types import NumericType

from placeloom.operators.records import present

# Round half up to 0.1%, using integer arithmetic to avoid floating-point error on exact halves.
_COVERAGE_PCT = (
    "coalesce((2000 * filled_count + total_records) DIV nullif(2 * total_records, 0), 0) / 10D"
    " AS coverage_pct"
)
_STATISTICS = {"min_value": F.min, "max_value": F.max, "mean_value": avg}


def _is_numeric(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, NumericType)


def _profile_columns(
    df: DataFrame,
    columns: Sequence[str],
    group_by: Sequence[str],
    extra_aggs: Callable[[str], list[Column]] = lambda name: [],
) -> DataFrame:
    profiles = [
        struct(
            lit(name).alias("column_name"),
            count(present(df, name)).alias("filled_count"),
            *extra_aggs(name),
        )
        for name in columns
    ]
    wide_df = df.groupBy(*group_by).agg(
        array(*profiles).alias("profiles"), count("*").alias("total_records")
    )
    return wide_df.select(*group_by, inline("profiles"), "total_records").selectExpr(
        "*", _COVERAGE_PCT
    )


def column_coverage(
    df: DataFrame, columns: Sequence[str], group_by: Sequence[str] = ()
) -> DataFrame:
    """Return each column's count and percentage of non-missing values, and whether it is empty."""
    return _profile_columns(df, columns, group_by).selectExpr(
        "*", "filled_count = 0 AS is_empty"
    )


def empty_columns(
    df: DataFrame, columns: Sequence[str], group_by: Sequence[str] = ()
) -> DataFrame:
    """Return the columns with no values, which usually indicate a mistyped id in the spec."""
    return (
        column_coverage(df, columns, group_by)
        .filter("is_empty")
        .select(*group_by, "column_name")
    )


def missing_counts(
    df: DataFrame, columns: Sequence[str], group_by: Sequence[str] = ()
) -> DataFrame:
    """Count the missing values in each column that has any."""
    return (
        _profile_columns(df, columns, group_by)
        .filter("filled_count < total_records")
        .selectExpr(
            *group_by,
            "column_name",
            "total_records - filled_count AS missing_count",
            "total_records",
        )
    )


def column_report(
    df: DataFrame, columns: Sequence[str], group_by: Sequence[str] = ()
) -> DataFrame:
    """Return each column's coverage, plus the minimum, maximum and mean of numeric columns."""

    def build_stat_aggs(name: str) -> list[Column]:
        if not _is_numeric(df, name):
            return [
                lit(None).cast("double").alias(stat_name) for stat_name in _STATISTICS
            ]
        value = present(df, name).cast("double")
        return [
            agg_fn(value).alias(stat_name) for stat_name, agg_fn in _STATISTICS.items()
        ]

    return _profile_columns(df, columns, group_by, build_stat_aggs)


def numeric_summary(df: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Return the count, minimum, maximum and mean of each non-empty numeric column."""
    numeric_cols = [
        name for name in df.columns if name not in group_by and _is_numeric(df, name)
    ]
    # With no numeric columns, profiling a string column gives an empty result with the same schema.
    report = column_report(df, numeric_cols or df.columns[:1], group_by)
    return report.filter("min_value IS NOT NULL").selectExpr(
        *group_by, "column_name", "filled_count AS value_count", *_STATISTICS
    )
