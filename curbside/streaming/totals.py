"""Streaming consumers that maintain running aggregates. Partial aggregation avoids hot keys."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from curbside.functions.times import to_micros
from curbside.functions.values import sum_or_zero
from curbside.operators.enrich import add_borough
from curbside.operators.leaderboards import rank_zones, zone_visits
from curbside.operators.market import DAILY_KEYS, count_daily_trips
from curbside.services import YELLOW
from curbside.sources.parquet_tables import read_table, save_table
from curbside.streaming.messages import VECTOR_COLUMNS, decode, extract_trip_vectors
from curbside.streaming.runtime import MicroBatchState, start_foreach_batch

TOP_ZONES_SCHEMA = (
    "zone_role string, place int, zone_label string, borough string, trip_count bigint"
)
DAILY_SCHEMA = (
    "pickup_date date, service_type string, hvfhs_license_num string, trips bigint"
)

_WINDOW_KEY = "start_micros"


def start_publishing(
    agg_df: DataFrame,
    output: str,
    transform: Callable[[DataFrame], DataFrame] | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Overwrite the ``current`` table with the complete aggregate after each micro-batch."""

    def write_batch(totals: DataFrame, batch_id: int) -> None:
        save_table(transform(totals) if transform else totals, f"{output}/current")

    return start_foreach_batch(agg_df, write_batch, output, every, mode="complete")


def read_published(
    spark: SparkSession, output: str, schema: StructType | str
) -> DataFrame:
    """Read the latest table published by a consumer."""
    return read_table(spark, f"{output}/current", schema).drop(_WINDOW_KEY)


def start_top_zones(
    messages: DataFrame,
    zone_lookup: DataFrame,
    output: str,
    k: int = 10,
    every: str | None = None,
) -> StreamingQuery:
    """Count all pickups and dropoffs per zone, and publish the top ``k`` zones for each."""
    trips = decode(messages, {"pulocationid": "bigint", "dolocationid": "bigint"})
    counts = (
        zone_visits(trips.filter("is_readable"), "message_id")
        .groupBy("zone_role", "locationid")
        .agg(F.count("*").alias("trip_count"), F.min("message_id").alias("first_seen"))
    )

    def build_leaderboards(totals: DataFrame) -> DataFrame:
        top_zones = add_borough(
            rank_zones(totals, ["zone_role"], k), zone_lookup, "locationid"
        )
        return top_zones.select(
            "zone_role", "place", "zone_label", "borough", "trip_count"
        )

    return start_publishing(counts, output, build_leaderboards, every)


def sliding_means(
    messages: DataFrame, length: str = "1 hour", slide: str = "15 minutes"
) -> DataFrame:
    """Count and average trip vectors per sliding arrival-time window, never dropping late data."""
    return (
        extract_trip_vectors(messages)
        .groupBy(F.window("arrived_at", length, slide))
        .agg(
            F.count("*").alias("vector_count"),
            *(F.avg(name).alias(f"avg_{name}") for name in VECTOR_COLUMNS),
        )
        .selectExpr(
            "window.start AS window_start",
            "window.end AS window_end",
            "* EXCEPT (window)",
        )
    )


def start_window_upsert(
    windows: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Upsert into the ``current`` table, overwriting only the window partitions that changed."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        writer = batch_df.withColumn(
            _WINDOW_KEY, to_micros(F.col("window_start"))
        ).write
        writer = writer.partitionBy(_WINDOW_KEY).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(f"{output}/current", mode="overwrite")

    return start_foreach_batch(windows, write_batch, output, every, mode="update")


def borough_totals(messages: DataFrame, zone_lookup: DataFrame) -> DataFrame:
    """Aggregate yellow trip messages into trip count, revenue and pickup time range per borough."""
    pickup_col = YELLOW.pickup_column
    fields = {
        pickup_col: "timestamp_ntz",
        "pulocationid": "bigint",
        "total_amount": "double",
    }
    return (
        add_borough(decode(messages, fields).filter("is_readable"), zone_lookup)
        .groupBy("borough")
        .agg(
            F.count("*").alias("trip_count"),
            sum_or_zero("total_amount").alias("total_amount_sum"),
            F.min(pickup_col).alias("first_pickup"),
            F.max(pickup_col).alias("last_pickup"),
        )
    )


def start_daily_upsert(
    trips: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Upsert daily trip counts per service and licence, never dropping late data.

    Each micro-batch is merged into the state from before that batch: new keys are inserted
    and existing keys are updated. Replaying a batch is idempotent.
    """
    state = MicroBatchState(trips.sparkSession, output, DAILY_SCHEMA)

    def upsert(batch_df: DataFrame, batch_id: int) -> None:
        counts = state.before(batch_id).unionByName(count_daily_trips(batch_df))
        merged_df = counts.groupBy(*DAILY_KEYS).agg(F.sum("trips").alias("trips"))
        save_table(state.save(merged_df, batch_id), f"{output}/current")

    projected_df = trips.select("service", "pickup_ts", "hvfhs_license_num")
    return start_foreach_batch(projected_df, upsert, output, every)
