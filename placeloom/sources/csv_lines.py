"""Split CSV files of any size into records, reading each file in parallel.

A quoted cell may contain newlines, so whether a line starts a record depends on all preceding
lines. Each line is therefore evaluated for both starting states: outside and inside quotes. A line
either preserves the state, toggles it, or ends in the same state regardless. Running aggregates
over the file's input splits then resolve the actual quote state after every line.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    coalesce,
    col,
    collect_list,
    expr,
    last,
    lit,
    make_valid_utf8,
    max_by,
    monotonically_increasing_id,
    regexp_replace,
    struct,
    when,
    zeroifnull,
)

from placeloom.functions.values import matches
from placeloom.operators.joins import skew_join
from placeloom.storage.files import list_input_files, relative_file_path
from placeloom.storage.scratch import materialize
from placeloom.storage.sizing import save_measured

# A quote that would make a record exceed this size is treated as unterminated.
MAX_RECORD_BYTES = 256 << 20

_SPLIT_KEY = ["file_name", "split"]
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'


def _running_aggregate(
    lines: DataFrame,
    name: str,
    aggregate: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Replace column ``name`` with its running aggregate over each file's lines.

    ``combine`` merges the result within a split with that of the preceding splits, which may be null.
    """
    split_aggregate = aggregate(name).over(
        Window.partitionBy(*_SPLIT_KEY).orderBy("line")
    )
    partial_df = materialize(lines.withColumn(name, split_aggregate))
    split_totals = partial_df.groupBy(*_SPLIT_KEY).agg(max_by(name, "line").alias(name))
    file_window = Window.partitionBy("file_name").orderBy("split")
    prefix_aggregate = aggregate(name).over(
        file_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    joined_df = skew_join(
        partial_df,
        save_measured(
            split_totals.select(*_SPLIT_KEY, prefix_aggregate.alias("_before"))
        ),
        _SPLIT_KEY,
    )
    return joined_df.withColumn(name, combine(col(name), col("_before"))).drop(
        "_before"
    )


_running_sum = partial(
    _running_aggregate,
    aggregate=F.sum,
    combine=lambda current, prefix: current + zeroifnull(prefix),
)
_forward_fill = partial(
    _running_aggregate, aggregate=partial(last, ignorenulls=True), combine=coalesce
)


def _skip_preamble(lines: DataFrame) -> DataFrame:
    """Drop the leading empty and comment lines of each file."""
    position = struct("split", "line")
    content_lines = lines.filter(~matches(col("text"), r"(?s)#.*+|\r?+"))
    start_positions = save_measured(
        content_lines.groupBy("file_name").agg(F.min(position).alias("start"))
    )
    return (
        skew_join(lines, start_positions, "file_name")
        .filter(position >= col("start"))
        .drop("start")
    )


def _with_quote_state(lines: DataFrame, separator: str) -> DataFrame:
    """Add ``is_open``: whether the line ends inside a quoted cell."""
    cell_tail_pattern = f"[^{separator}]*+{separator}"
    open_quote_pattern = f'(?:(?:"{_QUOTED_CONTENT_PATTERN}"|(?!")){cell_tail_pattern})*+"{_QUOTED_CONTENT_PATTERN}'
    open_from_outside = matches(col("text"), open_quote_pattern)
    open_from_inside = matches(
        col("text"),
        f'{_QUOTED_CONTENT_PATTERN}(?:"{cell_tail_pattern}{open_quote_pattern})?+',
    )
    toggles_state = open_from_outside & ~open_from_inside
    counted_df = _running_sum(
        lines.withColumn("flips", toggles_state.cast("int")), "flips"
    )
    # The running toggle count is added here and again below. Modulo 2, this leaves only the toggles
    # since the last line whose end state is independent of its start state.
    known_state = when(
        open_from_outside == open_from_inside,
        open_from_outside.cast("int") + col("flips"),
    )
    filled_df = _forward_fill(counted_df.withColumn("certain", known_state), "certain")
    return filled_df.withColumn(
        "is_open", (zeroifnull("certain") + col("flips")) % 2 == 1
    )


def _with_record_positions(lines: DataFrame) -> DataFrame:
    """Add each line's record index as ``place`` and drop empty lines between records."""
    record_lines = lines.filter(col("is_open") | ~col("text").isin("", "\r"))
    counted_df = _running_sum(
        record_lines.selectExpr("*", "int(NOT is_open) AS place"), "place"
    )
    return counted_df.withColumn("place", expr("place - int(NOT is_open)"))


def _assign_lines_to_records(lines: DataFrame) -> DataFrame:
    """Assign record indexes. Lines in an unterminated quote become separate ``is_torn`` records."""
    indexed_df = _with_record_positions(lines)
    record_stats = indexed_df.groupBy("file_name", "place").agg(
        expr("bool_and(is_open) AS never_closes"),
        expr("sum(IF(is_open, octet_length(text) + 1, 0)) AS bytes"),
    )
    unterminated_df = record_stats.filter(
        col("never_closes") | (col("bytes") > MAX_RECORD_BYTES)
    )
    unterminated_keys = save_measured(
        unterminated_df.selectExpr("file_name", "place", "true AS is_torn")
    )
    if not unterminated_keys.rows:
        return indexed_df.withColumn("is_torn", lit(False))
    flagged_df = skew_join(
        indexed_df, unterminated_keys, ["file_name", "place"], "left"
    ).fillna({"is_torn": False})
    terminated_df = flagged_df.withColumn("is_open", expr("is_open AND NOT is_torn"))
    return _with_record_positions(terminated_df.drop("place"))


def read_records(spark: SparkSession, folder: str, separator: str) -> DataFrame:
    """Recursively read UTF-8 CSV files into ``file_name``, ``place`` and ``record_text`` rows.

    ``place`` is the record index, with the header at 0. A byte order mark, comments before the
    header and empty lines are skipped. A file with no records yields one row of nulls. Starting at
    an unterminated quote, each line becomes a separate record flagged ``is_torn``, so that no task
    has to hold the rest of the file in memory.
    """
    raw_df = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True)
    lines = raw_df.select(
        relative_file_path(spark, folder).alias("file_name"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("line"),
        make_valid_utf8("value").alias("text"),
    )
    indexed_df = _assign_lines_to_records(
        _with_quote_state(_skip_preamble(materialize(lines)), separator)
    )
    sorted_lines = array_sort(collect_list(struct("split", "line", "text")))["text"]
    records = indexed_df.groupBy("file_name", "place", "is_torn").agg(
        regexp_replace(array_join(sorted_lines, "\n"), r"\r\z", "").alias("record_text")
    )
    materialized_df = materialize(records)
    empty_files = list_input_files(raw_df, folder).join(
        materialized_df.filter("place = 0"), "file_name", "left_anti"
    )
    return materialized_df.unionByName(empty_files, allowMissingColumns=True)
