"""Parquet files sorted by a key, so that lookups read little more than the matching rows.

Data skipping happens at three levels. A manifest of each file's min and max key prunes files
without opening them. Within a file, Parquet's Bloom filter on the key prunes row groups, and its
page index prunes all but the one or two small pages that can contain a key.
"""

import json
import math
import re
from bisect import bisect_left
from collections.abc import Sequence
from functools import cached_property, reduce
from itertools import batched
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, isnotnull, lit, when

from placeloom.functions.columns import quoted
from placeloom.operators.joins import prefilter
from placeloom.operators.ordering import ROW_NO, number_rows
from placeloom.operators.sieve import BloomFilter
from placeloom.storage.commits import read_parquet
from placeloom.storage.files import join_path, list_names, read_text, write_text
from placeloom.storage.sizing import (
    Measured,
    fits_one_task,
    estimate_key_skew,
    save_measured,
    estimate_task_count,
)

PAGE_ROWS = 128
ROW_GROUP_BYTES = 8 << 20
FILE_ROWS = 4_000_000
# An IN list is pushed down to Parquet as an OR chain, which must stay short. A scan uses several.
KEYS_PER_LIST = 256
KEYS_PER_SCAN = 4096
# Key sets within both limits are collected and pushed down as filters. Larger sets are joined.
MAX_LISTED_KEYS = 250_000
MAX_LISTED_BYTES = 16 << 20
# Planning and filtering for one IN-list key cost about as much as scanning this many rows.
ROWS_PER_LISTED_KEY = 1024
# Up to this many files, scanning them all is cheaper than pruning them by the join keys.
SMALL_FILE_COUNT = 32

Key = str | int
_MANIFEST_NAME = "_FILES"
_IN_FILTER_THRESHOLD_SETTING = "spark.sql.parquet.pushdown.inFilterThreshold"


class LookupKeys:
    """Distinct non-null values of a single-column DataFrame, materialized for reuse in lookups.

    With more than ``max_listed`` keys, lookups use a join instead of an IN filter.
    """

    def __init__(self, values: DataFrame, max_listed: float = math.inf):
        self._max_listed = max_listed
        self.measured = save_measured(values.toDF("key").dropna().distinct())
        self.frame, self.count = self.measured.frame, self.measured.rows

    @cached_property
    def listed(self) -> list[Key] | None:
        """The sorted keys, or None if they are too many or too large to collect to the driver."""
        too_many = self.count > min(self._max_listed, MAX_LISTED_KEYS)
        if too_many or self.measured.size > MAX_LISTED_BYTES:
            return None
        return sorted(row.key for row in self.frame.collect()) if self.count else []


class SortedFile(NamedTuple):
    """A file's path, key range and row count."""

    path: str
    first: Key
    last: Key
    rows: int

    def meets(self, ranges: Sequence[tuple[Key, Key]]) -> bool:
        """Return whether the file overlaps any of the sorted, disjoint, inclusive key ranges."""
        index = bisect_left(ranges, self.first, key=itemgetter(1))
        return index < len(ranges) and ranges[index][0] <= self.last


def key_range_metrics(key: str) -> dict[str, str]:
    """Return the min and max key metrics required to write measured rows as a single file."""
    return {"first": f"min({quoted(key)})", "last": f"max({quoted(key)})"}


def _spans(files: DataFrame, key: str) -> DataFrame:
    """Return the name, min key, max key and row count of each sorted file.

    Keys are selected by row index, because Spark sorts all rows to compute the min of a string.
    """
    keys = files.selectExpr(
        "_metadata.file_name", "_metadata.row_index", f"{quoted(key)} AS key"
    )
    row_index = when(isnotnull("key"), col("row_index"))
    bounds = keys.groupBy("file_name").agg(
        F.min(row_index).alias("start"),
        F.max(row_index).alias("end"),
        count("*").alias("rows"),
    )
    is_boundary = "row_index IN (zeroifnull(start), zeroifnull(end))"
    boundary_rows = (
        keys.join(broadcast(bounds), "file_name")
        .filter(is_boundary)
        .repartition("file_name")
    )
    return boundary_rows.groupBy("file_name").agg(
        F.min("key"), F.max("key"), F.max("rows")
    )


def write_sorted(
    rows: DataFrame | Measured, order: Sequence[str], folder: str, at_most: int
) -> None:
    """Write rows sorted and deduplicated by the ``order`` columns, the first of which is the key.

    The remaining columns spread a skewed key across tasks and files. ``Measured`` input must have
    ``key_range_metrics`` and already be unique on ``order``; if small, it skips the shuffle.
    ``at_most`` is an upper bound on the row count and determines the number of sort tasks.
    """
    key, columns = order[0], list(map(quoted, order))
    options = {
        "maxRecordsPerFile": FILE_ROWS,
        "parquet.block.size": ROW_GROUP_BYTES,
        "parquet.page.row.count.limit": PAGE_ROWS,
        # Reading any page of a column requires reading its entire dictionary.
        "parquet.dictionary.page.size": 16 << 10,
        f"parquet.enable.dictionary#{key}": False,
        f"parquet.bloom.filter.enabled#{key}": True,
        "parquet.bloom.filter.adaptive.enabled": True,
    }
    df = rows.frame if isinstance(rows, Measured) else rows
    is_single_file = (
        isinstance(rows, Measured) and rows.is_small and rows.rows <= FILE_ROWS
    )
    if is_single_file:
        sorted_df = df.coalesce(1).sortWithinPartitions(*columns)
    else:
        # Range-partition first so that deduplication and sorting share a single shuffle.
        partition_args = (
            []
            if fits_one_task(at_most)
            else [estimate_task_count(df.sparkSession, at_most)]
        )
        partitioned_df = df.repartitionByRange(*partition_args, *columns)
        sorted_df = partitioned_df.dropDuplicates(list(order)).orderBy(*columns)
    sorted_df.write.options(**options).parquet(folder)

    spark = df.sparkSession
    if is_single_file:
        names = [name for name in list_names(spark, folder) if name.startswith("part-")]
        file_stats = [
            (name, rows.metrics["first"], rows.metrics["last"], rows.rows)
            for name in names
        ]
    else:
        file_stats = _spans(spark.read.schema(df.schema).parquet(folder), key).collect()
    write_text(
        spark,
        join_path(folder, _MANIFEST_NAME),
        json.dumps([stats for stats in file_stats if stats[-1]]),
    )


def sorted_files(spark: SparkSession, folder: str) -> list[SortedFile]:
    """Return the files listed in the manifest that ``write_sorted`` wrote to ``folder``."""
    file_stats = json.loads(read_text(spark, join_path(folder, _MANIFEST_NAME)))
    return [SortedFile(join_path(folder, name), *stats) for name, *stats in file_stats]


def _sql_literal(value: Key) -> str:
    if isinstance(value, int):
        return f"{value}L"
    return (
        f"'{value}'"
        if re.fullmatch(r"\w*", value)
        else f"string(X'{value.encode().hex()}')"
    )


class SortedFileReader:
    """Key lookups and range scans over a set of files sorted by the same key."""

    def __init__(
        self, spark: SparkSession, files: Sequence[SortedFile], schema: str, key: str
    ):
        self._spark = spark
        self._files = files
        self._schema = schema
        self._key = key
        self.rows = sum(file.rows for file in files)

    def _read(self, files: Sequence[SortedFile]) -> DataFrame:
        return read_parquet(self._spark, [file.path for file in files], self._schema)

    def read(self) -> DataFrame:
        """Return all rows."""
        return self._read(self._files)

    def is_selective(self, keys: LookupKeys) -> bool:
        """Return whether there are fewer keys than pages, so that a lookup can skip pages."""
        return keys.count * PAGE_ROWS < self.rows

    def between(self, ranges: Sequence[tuple[Key, Key]]) -> DataFrame:
        """Return the rows whose key is in any of a few sorted, disjoint, inclusive ranges."""
        key = quoted(self._key)
        predicates = [
            f"{key} BETWEEN {_sql_literal(low)} AND {_sql_literal(high)}"
            for low, high in ranges
        ]
        df = self._read([file for file in self._files if file.meets(ranges)])
        return df.filter(" OR ".join(predicates) or "false")

    def lookup(self, keys: LookupKeys) -> DataFrame:
        """Return the rows matching ``keys``, which may be arbitrarily many."""
        if not self.is_selective(keys) or keys.listed is None:
            return self._join(keys)
        if self._spark.conf.get(_IN_FILTER_THRESHOLD_SETTING, None) is None:
            self._spark.conf.set(_IN_FILTER_THRESHOLD_SETTING, KEYS_PER_LIST)
        scans = list(map(self._scan, batched(keys.listed, KEYS_PER_SCAN))) or [
            self._read([])
        ]
        return reduce(lambda acc, df: acc.union(df), scans)

    def _scan(self, keys: Sequence[Key]) -> DataFrame:
        point_ranges = [(key, key) for key in keys]
        df = self._read([file for file in self._files if file.meets(point_ranges)])
        in_lists = map(", ".join, batched(map(_sql_literal, keys), KEYS_PER_LIST))
        return df.filter(
            " OR ".join(f"{quoted(self._key)} IN ({in_list})" for in_list in in_lists)
        )

    def _join(self, keys: LookupKeys) -> DataFrame:
        files = (
            self._files
            if len(self._files) <= SMALL_FILE_COUNT
            else self._files_holding(keys)
        )
        if not files:
            return self._read([])
        # Spark builds a runtime filter from keys it cannot broadcast only if they are filtered.
        in_range = col("key").between(
            min(file.first for file in files), max(file.last for file in files)
        )
        join_keys = keys.measured.reduced(lambda keys_df: keys_df.filter(in_range))
        df = self._read(files)
        if join_keys.is_small or fits_one_task(sum(file.rows for file in files)):
            return prefilter(df, self._key, join_keys)
        cast_key = col("key").cast(df.schema[self._key].dataType)
        bloom_filter = BloomFilter(
            join_keys.reduced(lambda keys_df: keys_df.select(cast_key))
        )
        candidates, _ = bloom_filter.split(df, [self._key])
        return prefilter(
            candidates,
            self._key,
            join_keys,
            estimate_key_skew(candidates.select(quoted(self._key))),
        )

    def _files_holding(self, keys: LookupKeys) -> list[SortedFile]:
        """Return the files whose range contains a key, by ranking file bounds among the keys."""
        bounds = sorted(
            {
                bound
                for file in self._files
                for bound in ((file.first, -1), (file.last, 1))
            }
        )
        keys_df = keys.frame.withColumn("side", lit(0))
        keys_and_bounds = keys_df.union(
            self._spark.createDataFrame(bounds, keys_df.schema)
        )
        bound_ranks = (
            number_rows(keys_and_bounds, ["key", "side"])
            .filter("side != 0")
            .select(ROW_NO)
            .collect()
        )
        keys_before = {
            bounds[i]: row[ROW_NO] - i for i, row in enumerate(sorted(bound_ranks))
        }
        return [
            file
            for file in self._files
            if keys_before[file.last, 1] > keys_before[file.first, -1]
        ]
