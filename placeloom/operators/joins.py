"""Joins that keep partitions balanced when join keys are skewed."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from placeloom.functions.columns import quoted
from placeloom.storage.sizing import KeySkew, Measured

MAX_INLINED_VALUES = 256

_SALT = "_part"


def _forget_partitioning(frame: DataFrame, key: str) -> DataFrame:
    """Wrap ``key`` in a no-op expression so Spark cannot reuse an existing partitioning on it."""
    return frame.withColumn(key, expr(f"element_at(array({quoted(key)}), 1)"))


def skew_join(
    rows: DataFrame,
    table: DataFrame | Measured,
    on: str | Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join on keys that may be skewed, such as a country, a class or a large region.

    A table measured as small is broadcast. Otherwise adaptive query execution splits the skewed
    partitions, but only if both sides come directly from a shuffle and nothing downstream relies
    on the join's partitioning. An aggregation on the same key before or after the join would
    silently disable this, so the input and output partitioning is hidden from the optimizer.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if isinstance(table, Measured):
        if table.is_small:
            return rows.join(broadcast(table.frame), keys, how)
        table = table.frame
    key = keys[-1]
    joined = _forget_partitioning(rows, key).join(
        _forget_partitioning(table, key), keys, how
    )
    return _forget_partitioning(joined, key)


def _salt_hot_keys(
    rows: DataFrame, table: DataFrame, key: str, load: KeySkew
) -> tuple[DataFrame, DataFrame]:
    """Assign a salt to each of ``rows`` and replicate ``table`` rows across all salts of their key."""
    key_col = col(quoted(key))
    salt_counts = {k: n for k, n in load.parts.items() if k is not None}
    num_salts = when(key_col.isNull(), load.parts.get(None, 1))
    if salt_counts:
        hot_keys = lit(list(salt_counts)).cast(ArrayType(rows.schema[key].dataType))
        salt_count_map = map_from_arrays(hot_keys, lit(list(salt_counts.values())))
        num_salts = num_salts.when(key_col.isin(*salt_counts), salt_count_map[key_col])
    num_salts = num_salts.otherwise(1)
    hashable_cols = [quoted(name) for name, dtype in rows.dtypes if "map<" not in dtype]
    return (
        rows.withColumn(_SALT, pmod(xxhash64(*hashable_cols), num_salts).cast("int")),
        table.withColumn(_SALT, explode(sequence(lit(0), num_salts - 1))),
    )


def balanced_join(
    rows: DataFrame, table: DataFrame, key: str, load: KeySkew, how: str
) -> DataFrame:
    """Join with a bounded number of ``rows`` per task, using their key skew statistics in ``load``.

    Without hot keys, the result stays partitioned by ``key`` and can be grouped without a shuffle.
    ``how`` must be ``inner`` or ``left``; Spark would push a semi join below the repartition.
    """
    keys = [key]
    if load.parts:
        (rows, table), keys = _salt_hot_keys(rows, table, key, load), [key, _SALT]
    # Repartition both sides; a table already partitioned by the key would dictate the task count.
    rows, table = (side.repartition(load.tasks, *keys) for side in (rows, table))
    return rows.join(table, keys, how).drop(_SALT)


def prefilter(
    rows: DataFrame, column: str, wanted: Measured, load: KeySkew | None = None
) -> DataFrame:
    """Keep the rows whose ``column`` is in ``wanted``, filtering as close to the scan as possible.

    Small value sets are broadcast. For larger ones, Spark's runtime filter prunes a large table
    before the join shuffles it. If ``load`` is given, ``balanced_join`` is used and the values
    must be distinct.
    """
    values = wanted.reduced(lambda frame: frame.toDF(column))
    if load:
        filtered = balanced_join(rows, values.frame, column, load, "inner")
    else:
        filtered = skew_join(rows, values, column, "left_semi")
    return filtered.select(*map(quoted, rows.columns))


class ValueLists:
    """Named single-column DataFrames of filter values, with short lists collected in one query.

    A short list becomes an ``IN`` filter, which prunes partitions and row groups at the scan;
    a longer one is applied as a semi join.
    """

    def __init__(self, **lists: DataFrame):
        self._lists = {name: frame.toDF(name).dropna() for name, frame in lists.items()}
        tagged = [
            frame.withColumn("_list", lit(name)) for name, frame in self._lists.items()
        ]
        unioned = reduce(
            lambda acc, rows: acc.unionByName(rows, allowMissingColumns=True), tagged
        )
        row_number = F.row_number().over(Window.partitionBy("_list").orderBy(*lists))
        numbered = unioned.distinct().withColumn("_place", row_number)
        self._first = numbered.filter(col("_place") <= MAX_INLINED_VALUES + 1).collect()

    def short_list(self, name: str) -> list | None:
        """Return the sorted values of the named list, or ``None`` if there are too many to inline."""
        values = sorted(row[name] for row in self._first if row["_list"] == name)
        return values if len(values) <= MAX_INLINED_VALUES else None

    def keep(self, rows: DataFrame, column: str, name: str) -> DataFrame:
        """Keep the rows whose ``column`` is in the named list."""
        if (values := self.short_list(name)) is not None:
            return rows.filter(col(column).isin(values))
        wanted = self._lists[name].toDF(column).distinct()
        return skew_join(rows, wanted, column, "left_semi").select(*rows.columns)


def filter_by_values(rows: DataFrame, column: str, wanted: DataFrame) -> DataFrame:
    """Keep the rows whose ``column`` is in the single-column DataFrame ``wanted``."""
    return ValueLists(wanted=wanted).keep(rows, column, "wanted")
