"""Tests for exact shard sizes and the sampling distributions that make the shuffle uniform."""

import math
from collections import Counter
from functools import partial

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql.functions import col, lit

from placeloom.errors import SpecError
from placeloom.llm.sharding import (
    communication_matrix,
    sample_hypergeometric,
    shuffle_into_shards,
    write_shards,
)
from tests.helpers import (
    assert_rows,
    frame,
    list_part_files,
    get_physical_plan,
    collect_rows,
)


def sample_draws(
    spark, num_successes: int, num_failures: int, sample_size: int, num_trials: int
) -> np.ndarray:
    params = [
        lit(value).cast("bigint")
        for value in (num_successes, num_failures, sample_size)
    ]
    samples_df = spark.range(num_trials).select(
        sample_hypergeometric(*params, col("id"))
    )
    return np.array(collect_rows(samples_df))[:, 0]


def test_samples_follow_hypergeometric_distribution(spark):
    histogram = Counter(sample_draws(spark, 7, 5, 8, 20_000))
    assert set(histogram) == set(range(3, 8))
    for count, observed in histogram.items():
        expected = (
            20_000 * math.comb(7, count) * math.comb(5, 8 - count) / math.comb(12, 8)
        )
        assert abs(observed - expected) < 4 * math.sqrt(expected)


def test_sampling_handles_very_large_population(spark):
    samples = sample_draws(spark, 10**12, 3 * 10**12, 1_600, 1_000)
    assert samples.mean() == pytest.approx(400, abs=2.5)
    assert samples.var() == pytest.approx(300, rel=0.2)


@pytest.mark.parametrize(
    ("marked", "unmarked", "taken", "count"),
    [(0, 0, 0, 0), (0, 9, 4, 0), (9, 0, 4, 4), (5, 4, 9, 5), (10**13, 1, 100, 100)],
)
def test_sampling_handles_degenerate_distributions(
    spark, marked, unmarked, taken, count
):
    assert set(sample_draws(spark, marked, unmarked, taken, 20)) == {count}


def test_communication_matrix_has_exact_row_and_column_sums(spark):
    sizes = {3 * i: (i * 37) % 101 + 1 for i in range(70)} | {1: 5_000}
    sizes_df = frame(spark, sizes.items(), "partition bigint, rows bigint")
    matrix = dict(collect_rows(communication_matrix(sizes_df, len(sizes), 6, seed=1)))
    assert {partition: sum(counts) for partition, counts in matrix.items()} == sizes
    assert np.min(list(matrix.values())) >= 0
    total = sum(sizes.values())
    assert np.sum(list(matrix.values()), 0).tolist() == [
        len(range(s, total, 6)) for s in range(6)
    ]


@pytest.mark.parametrize(("rows", "shards"), [(1_003, 40), (7, 40), (50, 1), (64, 8)])
def test_shard_sizes_are_exact_and_slots_are_contiguous(spark, rows, shards):
    assignments = collect_rows(
        shuffle_into_shards(spark.range(0, rows, 1, 5), shards, task_rows=6)
    )
    assert sorted(row[0] for row in assignments) == list(range(rows))
    assert sorted(row[1:] for row in assignments) == sorted(
        divmod(n, shards)[::-1] for n in range(rows)
    )


def test_shard_and_slot_are_independent_of_input_order(spark, as_if_large):
    result = shuffle_into_shards(spark.range(0, 20_000, 1, 10), 10, task_rows=500)
    ids, shard, slot = np.array(sorted(collect_rows(result))).T
    assert "Python" not in get_physical_plan(
        result
    ) and "Arrow" not in get_physical_plan(result)
    source_partition = ids // 2_000
    for left, right in [
        (source_partition, shard),
        (source_partition, slot // 200),
        (shard, np.roll(shard, 1)),
    ]:
        contingency_table = np.bincount(10 * left + right, minlength=100)
        # Chi-square with 81 degrees of freedom. Round-robin assignment would fail the lower bound.
        assert 45 < ((contingency_table - 200) ** 2 / 200).sum() < 130


def test_shuffle_order_is_determined_by_seed(spark):
    def collect_assignments(seed: int) -> list[tuple]:
        return sorted(
            collect_rows(shuffle_into_shards(spark.range(0, 200, 1, 3), 4, seed=seed))
        )

    assert collect_assignments(1) == collect_assignments(1) != collect_assignments(2)


def test_output_is_partitioned_by_shard_and_sorted_by_slot(spark, tmp_path):
    write_shards(
        shuffle_into_shards(spark.range(90), 3, task_rows=8), str(tmp_path / "out")
    )
    for shard in range(3):
        files = list_part_files(tmp_path / "out" / f"shard={shard}")
        slots = [pq.ParquetFile(file).read()["slot"].to_pylist() for file in files]
        assert slots == list(map(sorted, slots)) and sorted(sum(slots, [])) == list(
            range(30)
        )


def test_rejects_zero_shards(spark):
    with pytest.raises(SpecError):
        shuffle_into_shards(spark.range(3), 0)


def spark_hash(*values: bytes) -> int:
    state = 42
    for value in values:
        state = xxhash.xxh64_intdigest(value, state)
    return state - (state >> 63 << 64)


def test_shuffle_matches_in_memory_reference_implementation(spark):
    sizes, num_shards, seed = [0, 57, 3, 140], 7, 5

    def random_key(salt: bytes, partition: int, position: int) -> int:
        row_id_bytes = ((partition << 33) + position).to_bytes(8, "little")
        return spark_hash(seed.to_bytes(4, "little"), salt, row_id_bytes)

    sizes_df = frame(spark, enumerate(sizes), "partition bigint, rows bigint").filter(
        "rows > 0"
    )
    matrix = communication_matrix(sizes_df, 3, num_shards, seed)
    rows_by_shard = [[] for _ in range(num_shards)]
    for partition, counts in matrix.collect():
        permuted = sorted(
            range(sizes[partition]), key=partial(random_key, b"send", partition)
        )
        target_shards = [
            shard for shard, count in enumerate(counts) for _ in range(count)
        ]
        for position, (row, shard) in enumerate(
            zip(permuted, target_shards, strict=True)
        ):
            rows_by_shard[shard].append(
                (random_key(b"receive", partition, position), 1000 * partition + row)
            )
    expected = [
        (row, shard, slot)
        for shard, rows in enumerate(rows_by_shard)
        for slot, (_, row) in enumerate(sorted(rows))
    ]
    input_df = spark.range(4000, numPartitions=4).filter(
        f"id % 1000 < array{tuple(sizes)}[id DIV 1000]"
    )
    assert_rows(shuffle_into_shards(input_df, num_shards, seed=seed), expected)
