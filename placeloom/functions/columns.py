"""Small helpers for composing column expressions."""

import operator
from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, concat_ws, inline, lit, struct, transform, when


def quoted(name: str) -> str:
    """Backtick-quote a column name for ``F.col`` and SQL, so it may contain dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. An empty input evaluates to true."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. An empty input evaluates to false."""
    return reduce(operator.or_, conditions, lit(False))


def names_where(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions, or an empty string if none are."""
    return concat_ws(
        ",", *[when(condition, name) for name, condition in conditions.items()]
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate an expensive ``value`` once, however many times ``func`` references it."""
    return transform(array(value), lambda x: func(x))[0]


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add columns that are computed once per row, even if downstream filters reference them.

    Spark inlines a projected expression into every downstream filter, but not a generator's output.
    """
    row = struct(*[value.alias(name) for name, value in columns.items()])
    return df.select("*", inline(array(row)))


def exact_sum(column: Column) -> Column:
    """Sum a 64-bit integer column, returning null only on overflow of the final total or no values."""
    return F.sum(column.cast("decimal(20, 0)")).try_cast("bigint")
