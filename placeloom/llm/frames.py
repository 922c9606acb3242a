"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bool_or,
    broadcast,
    call_function,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    get,
    length,
    lit,
    sequence,
    size,
    transform,
    xxhash64,
    zeroifnull,
)

from placeloom.functions.columns import quoted, evaluate_once
from placeloom.session import switched_on
from placeloom.storage.scratch import materialize
from placeloom.storage.sizing import save_measured

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty(column: str) -> Column:
    """Return a text column with nulls replaced by the empty string."""
    return coalesce(col(quoted(column)), lit(""))


def bytes_or_empty(column: str) -> Column:
    """Return a text column as UTF-8 binary, with nulls replaced by empty bytes."""
    return text_or_empty(column).cast("binary")


def id_as_long(column: str) -> Column:
    """Cast an id column to a 64-bit integer."""
    return col(quoted(column)).cast("bigint")


def row_key(id_column: str, text_column: str) -> Column:
    """Build a short non-null key from the id and text hash, to distinguish duplicate or null ids."""
    return concat_ws(":", id_as_long(id_column), xxhash64(col(quoted(text_column))))


def prefix_sums(values: Column) -> Column:
    """Compute an array's prefix sums with a Hillis-Steele scan, avoiding quadratic cost."""

    def scan_step(totals: Column, level: Column) -> Column:
        stride = call_function("shiftleft", lit(1), level)
        return transform(
            totals, lambda total, i: total + zeroifnull(get(totals, i - stride))
        )

    def scan(array: Column) -> Column:
        levels = sequence(lit(0), length(F.bin(size(array))) - 1)
        return aggregate(levels, array, scan_step)

    return evaluate_once(values.cast("array<bigint>"), scan)


def unique_column_name(frame: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``frame``."""
    existing_names = {column.lower() for column in frame.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def with_struct_fields(
    frame: DataFrame, struct: Column, field_names: Sequence[str]
) -> DataFrame:
    """Append the given struct fields as columns, replacing existing columns with the same names.

    The struct is evaluated once per row, even if downstream filters reference its fields.
    """
    temp_column = unique_column_name(frame, "_fields")
    extended_df = frame.select("*", explode(F.array(struct)).alias(temp_column)).drop(
        *field_names
    )
    return extended_df.select(
        "*", *[f"{temp_column}.{name}" for name in field_names]
    ).drop(temp_column)


def filter_by_operator(
    docs: DataFrame,
    operator: Callable[[DataFrame], DataFrame],
    condition: Column,
    text_column: str = "text",
) -> DataFrame:
    """Filter documents by a ``condition`` on the columns that ``operator`` appends.

    The operator receives the text in a column named ``text``. All input columns are returned
    unchanged, even if their names collide with the operator's output columns.
    """
    packed_df = docs.select(
        F.struct("*").alias("row"), col(quoted(text_column)).alias("text")
    )
    return operator(packed_df).filter(condition).select("row.*")


def filter_by_decisions(
    docs: DataFrame, decisions: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Return the documents whose ``row_key`` is marked ``kept`` in the per-row ``decisions``.

    Rows with the same id and text are deduplicated. If the keys with rows to remove are small
    enough to broadcast, documents are filtered map-side and only duplicate rows are shuffled.
    Otherwise texts are shuffled once: duplicates are combined before the shuffle, and the join
    reuses its partitioning.
    """
    join_key = unique_column_name(docs, "_row_key")
    keyed_df = docs.withColumn(join_key, row_key(id_column, text_column))
    by_key = decisions.groupBy(col("row_key").alias(join_key))
    key_stats_df = by_key.agg(bool_or("kept").alias("kept"), count("*").alias("rows"))
    affected_keys_df = key_stats_df.filter("NOT kept OR rows > 1").drop("rows")
    affected_keys = save_measured(
        affected_keys_df, materialize, repeated="count_if(kept)"
    )
    if not affected_keys.is_small:
        dropped_keys_df = affected_keys.frame.filter("NOT kept").select(join_key)
        return (
            keyed_df.dropDuplicates([join_key])
            .join(dropped_keys_df, join_key, "left_anti")
            .drop(join_key)
        )

    result_df = keyed_df.join(
        broadcast(affected_keys.frame.select(join_key)), join_key, "left_anti"
    )
    if affected_keys.metrics["repeated"]:
        duplicate_keys_df = broadcast(
            affected_keys.frame.filter("kept").select(join_key)
        )
        result_df = result_df.union(
            keyed_df.join(duplicate_keys_df, join_key, "left_semi").dropDuplicates(
                [join_key]
            )
        )
    return result_df.drop(join_key)


def materialize_and_release(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage and let Spark delete its shuffle files immediately."""
    with switched_on(frame.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(frame)
