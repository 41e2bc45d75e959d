"""Row numbers, rolling windows and leaderboards match reference results across partitions."""

from __future__ import annotations

import random
import statistics
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from curbside.operators import joins
from curbside.operators.leaderboards import count_blocks, running_top_zones
from curbside.operators.ordering import number_rows, sort_in_blocks
from curbside.operators.rolling import rolling_stats
from tests.comparison import assert_same_rows, to_sorted_rows

pytestmark = pytest.mark.usefixtures("many_partitions")

FEW_EXAMPLES = settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)


@FEW_EXAMPLES
@given(
    st.lists(
        st.tuples(st.sampled_from(["a", "b", "", None]), st.integers(0, 3)), max_size=80
    )
)
def test_number_rows_matches_row_number_window(spark, rows):
    df = spark.createDataFrame(rows, "key string, value int")
    expected = df.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY key ORDER BY value DESC) AS row_no",
        "count(*) OVER (PARTITION BY key) AS group_rows",
    )
    assert_same_rows(number_rows(df, [F.desc("value")], ["key"]), expected)


def test_skewed_key_is_distributed_across_partitions(spark):
    skewed_df = spark.range(0, 40_000, 1, 32).selectExpr(
        "'hot' AS key", "0.1D AS value"
    )
    numbered = number_rows(skewed_df, ["value"], ["key"])
    stats_df = rolling_stats(numbered, ["key"], ["value"], size=10)
    for df in (numbered, stats_df):
        partition_ids = df.select(F.spark_partition_id().alias("task"), "*").toArrow()[
            "task"
        ]
        assert max(Counter(partition_ids.to_pylist()).values()) < 10_000
    summary = stats_df.agg(
        F.count_distinct("row_no"), F.max("row_no"), F.max("value_std")
    )
    assert to_sorted_rows(summary) == [(40_000, 40_000, 0.0)]


def test_number_rows_works_without_broadcast(spark, monkeypatch, configure):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 1)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    numbered = number_rows(spark.range(1, 500), ["id"]).select("id", "row_no")
    assert to_sorted_rows(numbered) == [(n, n) for n in range(1, 500)]


@pytest.mark.parametrize("size", [1, 2, 7, 100])
def test_rolling_stats_stay_accurate_after_outlier_leaves_window(spark, size):
    rng = random.Random(size)
    values = [
        1e12 if n % 450 == 5 else rng.choice([0.1, 0.1, 0.1, 2.7, -3.0])
        for n in range(900)
    ]
    numbered = number_rows(
        spark.createDataFrame(list(enumerate(values)), ["n", "x"]), ["n"]
    )
    windows = [values[max(0, end - size) : end] for end in range(1, len(values) + 1)]
    expected = [
        (
            n,
            statistics.fmean(window),
            statistics.stdev(window) if window[1:] else 0.0,
            len(window),
        )
        for n, window in enumerate(windows)
    ]
    stats_df = rolling_stats(numbered, [], ["x"], size).select(
        "n", "x_mean", "x_std", "x_count"
    )
    assert_same_rows(stats_df, expected)
    assert [row[2] == 0 for row in to_sorted_rows(stats_df)] == [
        row[2] == 0 for row in expected
    ]


def test_sort_in_blocks_excludes_incomplete_block(spark):
    numbered = number_rows(spark.range(250), ["id"])
    blocks = sort_in_blocks(numbered, [F.desc("id")], 100)
    expected = [(n, n // 100 + 1, 100 - n % 100) for n in range(200)]
    assert to_sorted_rows(blocks.select("id", "block_no", "block_position")) == expected


@pytest.mark.parametrize("blocks_per_era", [1, 4, 1000])
def test_running_top_zones_tracks_rising_and_inactive_zones(spark, blocks_per_era):
    rng = random.Random(5)
    trips = [
        (n, rng.choice([None, n // 40, n // 90, 30 + n % 9]), n // 175)
        for n in range(604)
    ]
    expected = []
    for n_trips in range(10, len(trips) + 1, 10):
        for role, column_index in (("pickup", 1), ("dropoff", 2)):
            leaders = Counter(
                trip[column_index] for trip in trips[:n_trips]
            ).most_common(3)
            expected += [
                (n_trips, role, rank + 1, *leader)
                for rank, leader in enumerate(leaders)
            ]
    df = spark.createDataFrame(trips, "n int, pulocationid bigint, dolocationid bigint")
    result = running_top_zones(
        count_blocks(number_rows(df, ["n"]), 10), 10, 3, blocks_per_era
    )
    assert_same_rows(result.drop("zone_label"), expected)
