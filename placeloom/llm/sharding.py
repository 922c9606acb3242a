"""Uniformly shuffle rows into exactly sized shards using a hypergeometric communication matrix.

Based on Gustedt, "Efficient sampling of random permutations" (2008):

1. Each partition permutes its own rows.
2. The number of rows each partition sends to each shard is sampled from the distribution induced
   by a uniform permutation of all rows. The matrix's row and column sums are exact.
3. Each partition splits its permuted rows into blocks of those sizes, and the blocks are shuffled.
4. Each shard permutes the rows it receives.

All steps, including sampling, use built-in Spark functions, and rows are shuffled only once.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_sort,
    ceil,
    col,
    collect_list,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    sqrt,
    struct,
    when,
    xxhash64,
    zip_with,
)

from placeloom.errors import SpecError
from placeloom.functions.columns import evaluate_once
from placeloom.llm.frames import prefix_sums, unique_column_name, with_struct_fields
from placeloom.operators.joins import skew_join
from placeloom.sinks.tables import overwrite_output
from placeloom.storage.scratch import materialize
from placeloom.storage.sizing import save_measured

# Target rows per task when permuting a shard, so that no single task sorts an entire large shard.
ROWS_PER_TASK = 100_000

# monotonically_increasing_id() stores the partition ID in this bit and above.
_PARTITION_BIT = 33
_LEVELS_PER_SHUFFLE = 6


def _array_sum(counts: Column) -> Column:
    return aggregate(counts, lit(0).cast("bigint"), lambda acc, count: acc + count)


def sample_hypergeometric(
    successes: Column, failures: Column, draws: Column, key: Column
) -> Column:
    """Sample the number of successes in ``draws`` draws without replacement, seeded by ``key``.

    Uses weighted reservoir sampling: each candidate count, in order, replaces the current sample
    with probability equal to its share of the cumulative mass. This needs only ratios of adjacent
    probabilities, so it works for any population size. Tail counts whose probability is negligible
    at double precision are skipped.
    """
    population = greatest(successes + failures, lit(1)).cast("double")
    mean = draws * (successes / population)
    max_deviation = (
        10 * sqrt(mean * (failures / population) * (1 - draws / population)) + 30
    )
    lower_bound = greatest(lit(0), draws - failures, floor(mean - max_deviation))
    upper_bound = least(draws, successes, ceil(mean + max_deviation))

    def update_sample(state: Column, count: Column) -> Column:
        new_weight = state["share"] * (successes - count + 1) * (draws - count + 1)
        prior_weight = count.cast("double") * (failures - draws + count)
        accept_prob = when(state["share"].isNull(), 1.0).otherwise(
            new_weight / (new_weight + prior_weight)
        )
        uniform = shiftrightunsigned(xxhash64(key, count), 11) / float(1 << 53)
        sample = when(uniform < accept_prob, count).otherwise(state["choice"])
        return struct(sample.alias("choice"), accept_prob.alias("share"))

    initial_state = lit(None).cast("struct<choice: bigint, share: double>")
    return aggregate(sequence(lower_bound, upper_bound), initial_state, update_sample)[
        "choice"
    ]


def _sample_multivariate_hypergeometric(
    capacities: Column, draws: Column, key: Column
) -> Column:
    """Sample how many of ``draws`` rows go to each shard, given the remaining ``capacities``."""

    def sample_shard_count(state: Column, capacity: Column) -> Column:
        remaining_capacity = state["places"] - capacity
        sampled_count = sample_hypergeometric(
            capacity, remaining_capacity, state["draws"], state["key"]
        )
        return evaluate_once(
            sampled_count,
            lambda count: struct(
                remaining_capacity.alias("places"),
                (state["draws"] - count).alias("draws"),
                xxhash64(state["key"]).alias("key"),
                array_append(state["taken"], count).alias("taken"),
            ),
        )

    initial_state = struct(_array_sum(capacities), draws, key, array())
    state_schema = (
        "struct<places: bigint, draws: bigint, key: bigint, taken: array<bigint>>"
    )
    return aggregate(capacities, initial_state.cast(state_schema), sample_shard_count)[
        "taken"
    ]


def communication_matrix(
    sizes_df: DataFrame, num_partitions: int, num_shards: int, seed: int
) -> DataFrame:
    """Return ``(partition, counts)``: the number of rows each partition sends to each shard.

    ``sizes_df`` has the columns ``(partition, rows)``. The partitions are bisected recursively; at
    each split, one half samples its share of every shard's capacity and the other gets the
    remainder. Nodes are periodically repartitioned across the cluster as the tree grows.
    """
    senders = array_sort(collect_list(struct("partition", "rows"))).alias("senders")
    root_df = sizes_df.agg(senders, F.sum("rows").alias("rows")).filter("rows > 0")
    shard_sizes_sql = f"transform(sequence({num_shards - 1}, 0), behind -> (rows + behind) DIV {num_shards})"
    nodes_df = root_df.selectExpr("senders", f"{shard_sizes_sql} AS counts")

    midpoint = ceil(size("senders") / 2).cast("int")
    left = F.slice("senders", 1, midpoint)
    right = F.slice("senders", midpoint + 1, midpoint)
    key = xxhash64(lit(seed), col("senders")[0]["partition"], size("senders"))

    def build_child_nodes(left_counts: Column) -> Column:
        right_counts = zip_with(
            "counts", left_counts, lambda capacity, count: capacity - count
        )
        halves = [(left, left_counts), (right, right_counts)]
        children = array(
            *[
                struct(half.alias("senders"), counts.alias("counts"))
                for half, counts in halves
            ]
        )
        return F.filter(children, lambda child: size(child["senders"]) > 0)

    split_expr = inline(
        evaluate_once(
            _sample_multivariate_hypergeometric(
                col("counts"), _array_sum(left["rows"]), key
            ),
            build_child_nodes,
        )
    )
    for level in range(1, max(num_partitions - 1, 0).bit_length() + 1):
        nodes_df = nodes_df.select(split_expr)
        if level % _LEVELS_PER_SHUFFLE == 0:
            nodes_df = nodes_df.repartition(
                min(1 << level, num_partitions), col("senders")[0]
            )
    return nodes_df.select(col("senders")[0]["partition"].alias("partition"), "counts")


def _find_shard(rank: Column, end_offsets: Column, num_shards: int) -> Column:
    """Binary search for a row's shard: the number of ``end_offsets`` at or below ``rank``."""
    steps = lit([1 << bit for bit in reversed(range(num_shards.bit_length()))])
    return aggregate(
        steps,
        lit(0),
        lambda index, step: when(
            get(end_offsets, index + step - 1) <= rank, index + step
        ).otherwise(index),
    )


def shuffle_into_shards(
    df: DataFrame, num_shards: int, *, seed: int = 0, task_rows: int = ROWS_PER_TASK
) -> DataFrame:
    """Append a zero-based ``shard`` and ``slot``, the row's gapless zero-based index in its shard.

    Every permutation is equally likely. Shard sizes differ by at most one, with the larger shards
    first; if there are fewer rows than shards, the trailing shards are empty. Assignment ignores
    column values, so nulls, ties and duplicates are shuffled like any other rows and there are no
    hot keys. The result is deterministic for the same seed, rows, partitioning and row order.
    """
    if num_shards < 1 or task_rows < 1:
        raise SpecError("there must be at least one shard, and one row per task")
    indexed_df = df.select(
        struct("*").alias("row"), monotonically_increasing_id().alias("at")
    )
    permuted_df = indexed_df.sortWithinPartitions(
        xxhash64(lit(seed), lit("send"), "at")
    )
    # Materialize: the matrix is valid only for these exact partitions, even after a task retry.
    materialized_df = materialize(
        permuted_df.select("row", monotonically_increasing_id().alias("at"))
    )
    source_df = materialized_df.withColumn(
        "partition", shiftright("at", _PARTITION_BIT)
    )

    counts_df = source_df.groupBy("partition").agg(F.count("*").alias("rows"))
    partition_sizes = save_measured(counts_df, total="coalesce(sum(rows), 0)")
    matrix_df = communication_matrix(
        partition_sizes.frame, partition_sizes.rows, num_shards, seed
    )
    boundaries = save_measured(
        matrix_df.select("partition", prefix_sums(col("counts")).alias("ends"))
    )

    # Order each shard by a random bucket ("lane"), then randomly within the bucket. Row numbers
    # are computed independently for each bucket.
    num_buckets = (
        max(
            partition_sizes.metrics["total"] // (num_shards * task_rows),
            partition_sizes.rows // num_shards,
        )
        + 1
    )
    rank = col("at").bitwiseAND((1 << _PARTITION_BIT) - 1)
    assigned_df = skew_join(source_df, boundaries, "partition").select(
        "row",
        "at",
        _find_shard(rank, col("ends"), num_shards).alias("shard"),
        pmod(xxhash64(lit(seed), lit("lane"), "at"), num_buckets).alias("lane"),
    )
    bucket_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy("lane")
    ) - col("count")
    bucket_sizes_df = assigned_df.groupBy("shard", "lane").count()
    offsets = save_measured(
        bucket_sizes_df.select("shard", "lane", bucket_offset.alias("offset"))
    )
    sort_key = xxhash64(lit(seed), lit("receive"), "at")
    row_number = F.row_number().over(
        Window.partitionBy("shard", "lane").orderBy(sort_key, "at")
    )
    address = struct("shard", (col("offset") + row_number - 1).alias("slot"))

    address_col = unique_column_name(df, "_address")
    sharded_df = skew_join(assigned_df, offsets, ["shard", "lane"]).select(
        "row", address.alias("address")
    )
    flattened_df = sharded_df.select("row.*", col("address").alias(address_col))
    return with_struct_fields(flattened_df, col(address_col), ["shard", "slot"]).drop(
        address_col
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of ``shuffle_into_shards`` as Parquet, partitioned by shard.

    Each file contains complete runs of consecutive slots in order, so readers need not sort it.
    """
    overwrite_output(
        sharded_df.sortWithinPartitions("shard", "slot"), path, "parquet", ["shard"]
    )
