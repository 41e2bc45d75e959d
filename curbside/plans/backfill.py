"""Batch backfills that recompute the streaming consumers' output from historical data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.operators import rolling
from curbside.operators.enrich import add_borough, add_location_group
from curbside.operators.leaderboards import (
    TRIPS_PER_BLOCK,
    TOP_K,
    count_blocks,
    running_top_zones,
)
from curbside.operators.ordering import number_rows, sort_in_blocks
from curbside.sources.tables import load_table, load_yellow
from curbside.streaming.messages import decode_trips
from curbside.streaming.ordered import BLOCK_ORDER, BLOCK_ROWS, LEADERBOARD_COLUMNS
from curbside.workspace import materialize


def _load_parsed_messages(
    spark: SparkSession, data_dir: str, fields: list[str]
) -> DataFrame:
    """Load and decode the stored trip messages, dropping malformed ones.

    Callers should materialize the columns they need before numbering, which reads its input twice.
    """
    return decode_trips(load_table(spark, data_dir, "trip_messages"), fields).filter(
        "is_readable"
    )


def rolling_stats_backfill(
    spark: SparkSession, data_dir: str, size: int = rolling.WINDOW_ROWS
) -> DataFrame:
    """Recompute the rolling borough statistics for every historical yellow trip."""
    measures = list(rolling.ROLLING_MEASURES)
    trips = load_yellow(spark, data_dir).filter(F.col("pickup_ts").isNotNull())
    trips = add_borough(trips, load_table(spark, data_dir, "zone_lookup"))
    filled = trips.select("borough", "pickup_ts", *measures).na.fill(0.0, measures)
    numbered = number_rows(filled, ["pickup_ts", *measures], ["borough"])
    return rolling.rolling_stats(numbered, ["borough"], measures, size).select(
        "borough",
        F.col("row_no").alias("trip_no"),
        "pickup_ts",
        *rolling.statistic_columns(),
    )


def running_top_locations(
    spark: SparkSession, data_dir: str, size: int = TRIPS_PER_BLOCK, k: int = TOP_K
) -> DataFrame:
    """Replay the yellow trips and return the cumulative top ``k`` zones every ``size`` trips."""
    columns = ["pickup_ts", "pulocationid", "dolocationid"]
    trips = (
        load_yellow(spark, data_dir)
        .filter(F.col("pickup_ts").isNotNull())
        .select(*columns)
    )
    numbered = number_rows(trips, [F.asc_nulls_last(column) for column in columns])
    return running_top_zones(count_blocks(numbered, size), size, k).drop("locationid")


def block_sort_backfill(
    spark: SparkSession, data_dir: str, size: int = BLOCK_ROWS
) -> DataFrame:
    """Sort the stored trip messages in blocks per topic, matching the streaming consumer."""
    messages = materialize(
        _load_parsed_messages(spark, data_dir, []).select(
            "message_id", "topic", "event_time"
        )
    )
    numbered = number_rows(messages, ["message_id"], ["topic"])
    return sort_in_blocks(numbered, BLOCK_ORDER, size, ["topic"]).select(
        "message_id",
        "topic",
        F.col("row_no").alias("arrival_no"),
        "block_no",
        "block_position",
        "event_time",
    )


def location_stats_backfill(
    spark: SparkSession, data_dir: str, size: int = rolling.WINDOW_ROWS
) -> DataFrame:
    """Recompute rolling statistics per location group from stored messages, ignoring nulls."""
    group_keys = ["location_group"]
    measures = list(rolling.ROLLING_MEASURES)
    messages = _load_parsed_messages(spark, data_dir, ["pulocationid", *measures])
    messages = add_location_group(messages, load_table(spark, data_dir, "zone_lookup"))
    readings = materialize(
        messages.select("message_id", *group_keys, *measures)
    ).unpivot(["message_id", *group_keys], measures, "measure", "value")
    numbered = rolling.number_readings(readings, group_keys, ["message_id"])
    return rolling.rolling_stats_of_readings(
        numbered, group_keys, ["message_id"], measures, size
    )


def top_locations_backfill(
    spark: SparkSession, data_dir: str, size: int = TRIPS_PER_BLOCK, k: int = TOP_K
) -> DataFrame:
    """Replay stored messages and return the cumulative top ``k`` zones every ``size`` messages."""
    zone_columns = ["pulocationid", "dolocationid"]
    messages = materialize(
        _load_parsed_messages(spark, data_dir, zone_columns).select(
            "message_id", *zone_columns
        )
    )
    top_zones = running_top_zones(
        count_blocks(number_rows(messages, ["message_id"]), size), size, k
    )
    zone_lookup = load_table(spark, data_dir, "zone_lookup")
    return add_borough(top_zones, zone_lookup, "locationid").select(
        *LEADERBOARD_COLUMNS
    )
