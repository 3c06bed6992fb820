"""Tests that operators that split skewed keys exactly match their naive equivalents."""

import math
from random import Random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.building import at
from tests.comparison import assert_rows_equal, collect_rows
from waferline.operators import intervals, neighbours, quantiles
from waferline.operators.components import connected_components
from waferline.operators.joins import join_aggregates
from waferline.operators.neighbours import nearest_neighbours
from waferline.operators.products import tiled_join
from waferline.operators.repeats import repeat_rows
from waferline.operators.running import with_running_columns
from waferline.schemas import BIGINT, DOUBLE, TEXT, TIME, struct
from waferline.sources.tables import create_small_df

SPANS = struct(key=TEXT, start_time=TIME, end_time=TIME)


def test_interval_join_matches_each_pair_once_across_bucket_wraparound(spark):
    cycle_sec = intervals.BIN_SEC * intervals.NUM_TIME_BUCKETS
    offsets = [
        None,
        -1e-6,
        0,
        599.999999,
        600,
        601,
        cycle_sec - 1,
        cycle_sec,
        cycle_sec + 600,
        40 * cycle_sec,
        -700 * cycle_sec,
    ]
    points = [(key, at(offset)) for key in ("a", "b", None) for offset in offsets]
    spans = [
        (key, at(a), at(b)) for key in ("a", None) for a in offsets for b in offsets
    ]
    joined_df = intervals.join_intervals(
        create_small_df(spark, points, struct(key=TEXT, reading_time=TIME)),
        create_small_df(spark, spans, SPANS),
        ["key"],
    )
    expected = [
        (key, time, start, end)
        for key, time in points
        for span_key, start, end in spans
        if key and key == span_key and time and start and end and start <= time <= end
    ]
    assert_rows_equal(joined_df, expected)


def test_bucket_count_is_capped_for_very_long_interval(spark):
    long_interval_df = create_small_df(spark, [("a", at(0), at(2e11))], SPANS)
    assert (
        intervals.bucket_intervals(long_interval_df).count()
        == intervals.NUM_TIME_BUCKETS
    )


def test_merge_intervals_handles_nested_intervals_and_small_gaps(spark):
    spans = [
        ("a", at(start), at(end))
        for start, end in [(0, 100), (5, 6), (110, 120), (131, 140)]
    ]
    merged_df = intervals.merge_intervals(
        create_small_df(spark, spans, SPANS), ["key"], gap_sec=10
    )
    assert_rows_equal(merged_df, [("a", at(0), at(120)), ("a", at(131), at(140))])


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("block_size", [1, 17, None])
def test_running_columns_match_native_window_functions(
    spark, settings, keys, block_size
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = Random(0)
    values = [None] * 8 + [1, -2, 5]
    data = [
        (rng.choice("aaab"), position, rng.choice(values)) for position in range(300)
    ]
    df = create_small_df(spark, data, struct(key=TEXT, position=BIGINT, value=BIGINT))
    value_col = F.col("value")
    block_col = F.floor(F.col("position") / block_size) if block_size else None
    actual_df = with_running_columns(
        df,
        keys,
        ["position"],
        block_col,
        totals={"total": value_col},
        latest={"latest": value_col},
        previous={"previous": value_col},
    )
    window = Window.partitionBy(*keys).orderBy("position")
    expected_df = df.select(
        "*",
        F.zeroifnull(F.sum(value_col).over(window)),
        F.last(value_col, ignorenulls=True).over(window),
        F.lag(value_col).over(window),
    )
    assert_rows_equal(actual_df, collect_rows(expected_df))


@pytest.fixture(scope="module")
def distributions(spark):
    rng = np.random.default_rng(0)
    groups = {
        "smooth": rng.normal(50, 1, 60_000),
        "two values": np.repeat([1.0, 2.0], 10_000),
        "ties at the middle": np.append(np.zeros(9_000), rng.standard_cauchy(9_001)),
        "tiny": np.array([3.0, 1.0, 2.0, 10.0]),
        None: rng.exponential(1, 5_000),
    }
    data = [
        (key, value)
        for key, values in groups.items()
        for value in [*values.tolist(), None]
    ]
    return groups, create_small_df(spark, data, struct(key=TEXT, value=DOUBLE))


@pytest.mark.parametrize("group_limit", [3, 1000, quantiles.GROUP_LIMIT])
def test_quantiles_are_exact_regardless_of_group_limit(distributions, group_limit):
    groups, df = distributions
    probabilities = {"median": 0.5, "p95": 0.95, "lowest": 0.0}
    quantile_specs = {
        name: ("value", probability) for name, probability in probabilities.items()
    }
    actual_df = quantiles.aggregate_with_quantiles(
        df, ["key"], quantile_specs, F.max("value"), group_limit=group_limit
    )
    expected = [
        (key, *np.quantile(values, [1.0, *probabilities.values()]).tolist())
        for key, values in groups.items()
    ]
    assert_rows_equal(actual_df, expected)


def test_join_aggregates_allows_adaptive_skew_join(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    skewed_df = spark.range(90_000, numPartitions=8).withColumn(
        "key", F.expr("if(id % 3 = 0, 0, id)")
    )
    joined_df = join_aggregates(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert len(collect_rows(joined_df)) == 90_000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_connected_components_handles_long_chains_and_hubs(spark):
    chain = Random(0).sample(range(200), 200)
    hub_edges = [(999, leaf) for leaf in range(500, 600)]
    edges = [*zip(chain, chain[1:]), *hub_edges, (700, 700), (1, None)]
    components_df = connected_components(
        create_small_df(spark, edges * 2, struct(a=BIGINT, b=BIGINT))
    )
    expected = [(node, 0) for node in range(1, 200)] + [
        (n, 500) for n in [*range(501, 600), 999]
    ]
    assert_rows_equal(components_df, expected)


@pytest.mark.parametrize("count", [1, 4, 900])
def test_nearest_neighbours_match_brute_force_search(spark, settings, count):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = np.random.default_rng(0)
    scales = rng.choice([0.0, 0.0, 1e-4, 1.0, 1.0, 1e6], (count, 1))
    points = (50 + scales * rng.normal(size=(count, 3))).tolist()
    schema = struct(key=BIGINT, x=DOUBLE, y=DOUBLE, z=DOUBLE)
    points_df = create_small_df(
        spark, [(key, *point) for key, point in enumerate(points)], schema
    )
    actual = collect_rows(
        nearest_neighbours(points_df, "key", "xyz", F.col("key") % 3 == 0, 5)
    )

    assert len(
        {(key, neighbour) for key, _, neighbour, _ in actual if neighbour != key}
    ) == len(actual)
    for key, _, neighbour, distance in actual:
        assert distance == pytest.approx(math.dist(points[key], points[neighbour]))
    expected = [
        (key, rank, distance)
        for key in range(0, count, 3)
        for rank, distance in enumerate(
            sorted(math.dist(points[key], p) for p in points)[1:6], 1
        )
    ]
    assert_rows_equal(
        [(key, rank, distance) for key, rank, _, distance in actual], expected
    )


def test_outlier_neighbour_search_scales_subquadratically(spark, monkeypatch):
    """With 10x the data points and query points, brute force would compare 10x the pairs per point."""
    pair_counts = []
    original_prune = neighbours._prune
    monkeypatch.setattr(
        neighbours,
        "_prune",
        lambda *args: pair_counts.append(args[0].count()) or original_prune(*args),
    )

    def measure_pairs_per_point(num_points: int) -> float:
        is_outlier = F.col("id") % 50 == 0
        scale = F.when(is_outlier, 30).otherwise(1)
        coordinate_cols = {
            axis: scale * F.randn(100 * seed) for seed, axis in enumerate("xyz")
        }
        pair_counts.clear()
        nearest_neighbours(
            spark.range(num_points).withColumns(coordinate_cols),
            "id",
            "xyz",
            is_outlier,
            5,
        )
        return sum(pair_counts) / num_points

    assert measure_pairs_per_point(400_000) < 2 * measure_pairs_per_point(40_000)


def max_partition_fraction(df) -> float:
    partition_sizes = [
        size for _, size in collect_rows(df.groupBy(F.spark_partition_id()).count())
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_tiled_join_distributes_high_fanout_key_across_partitions(spark):
    left_df = spark.range(1500).selectExpr("if(id < 1200, 0, id) AS key", "id % 2 AS a")
    right_df = spark.range(1400).selectExpr(
        "if(id < 1100, 0, nullif(id, 1399)) AS key", "id % 3 AS b"
    )
    joined_df = tiled_join(left_df, right_df, "key")
    expected_df = left_df.join(right_df, "key").groupBy("key", "a", "b").count()
    assert_rows_equal(
        joined_df.groupBy(*joined_df.columns).count(), collect_rows(expected_df)
    )
    assert max_partition_fraction(joined_df) < 0.35


def test_repeat_rows_distributes_large_expansion_across_partitions(spark):
    counts_df = create_small_df(
        spark, [(None,), (0,), (1,), (10,), (11,), (1000,)], struct(times=BIGINT)
    )
    repeated_df = repeat_rows(counts_df, F.col("times"), "index", run_rows=10)
    assert_rows_equal(
        repeated_df,
        [(times, index) for times in (1, 10, 11, 1000) for index in range(times)],
    )
    assert max_partition_fraction(repeated_df) < 0.2
