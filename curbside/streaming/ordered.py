"""Consumers with count-based windows: reordering, rolling statistics and running leaderboards.

Their keys have low cardinality (a topic or a few boroughs), so keyed state would limit the stream
to a few tasks. Instead, each batch is unioned with the small state from the previous batch and
processed by the same distributed operators as a backfill.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from curbside.operators import leaderboards
from curbside.operators.enrich import add_borough, add_location_group
from curbside.operators.ordering import in_full_block, number_rows, sort_in_blocks
from curbside.operators.rolling import (
    ROLLING_MEASURES,
    WINDOW_ROWS,
    number_readings,
    rolling_stats,
    rolling_stats_of_readings,
    statistic_columns,
)
from curbside.operators.schema import to_ddl, union_all
from curbside.sources import storage
from curbside.sources.csv_tables import WRITE_OPTIONS, read_csv
from curbside.sources.parquet_tables import read_table
from curbside.streaming.messages import decode_trips
from curbside.streaming.runtime import (
    MicroBatchState,
    batch_writer,
    start_ordered_batches,
)

log = logging.getLogger(__name__)

BLOCK_ROWS = 100
BLOCK_ORDER = ("event_time", "message_id")

BOROUGH_STATS_COLUMNS = {
    "message_id": "bigint",
    "topic": "string",
    "event_time": "timestamp_ntz",
    "borough": "string",
    **statistic_columns(),
}
LOCATION_STATS_COLUMNS = {
    "message_id": "bigint",
    "location_group": "string",
    **statistic_columns(),
}
LEADERBOARD_COLUMNS = {
    "trips_seen": "bigint",
    "zone_role": "string",
    "place": "int",
    "zone_label": "string",
    "borough": "string",
    "trip_count": "bigint",
}

_RECORD_SCHEMA = "message_id bigint, event_time timestamp_ntz, payload string"
_ARRIVAL_ORDER = ("is_new", "message_id")


def _quarantine_unreadable(batch: DataFrame, batch_id: int, output: str) -> DataFrame:
    """Record unreadable messages in the ``unreadable`` table and return the readable ones."""
    unreadable = batch.filter("NOT is_readable").select("message_id", "topic")
    if count := unreadable.count():
        log.warning("batch %d: skipped %d unreadable messages", batch_id, count)
        batch_writer(unreadable, batch_id).parquet(f"{output}/unreadable")
    return batch.filter("is_readable").drop("is_readable")


def _union_with_state(prev_state: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Union state rows with new rows, adding ``is_new`` so that state rows sort first."""
    parts = ((prev_state, False), (new_rows, True))
    return union_all(df.withColumn("is_new", F.lit(is_new)) for df, is_new in parts)


def start_reordering(
    messages: DataFrame, output: str, size: int = BLOCK_ROWS, every: str | None = None
) -> StreamingQuery:
    """Emit messages in blocks of ``size``, each sorted by event time, and buffer the remainder."""
    # The state holds the buffered records, plus one counter row with the number of emitted blocks.
    state = MicroBatchState(
        messages.sparkSession, output, f"{_RECORD_SCHEMA}, released bigint"
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        prev_state = state.before(batch_id)
        block_offset = prev_state.agg(F.max("released")).first()[0] or 0
        records = _union_with_state(
            prev_state.filter("released IS NULL"),
            _quarantine_unreadable(batch, batch_id, output),
        )
        numbered = number_rows(records, _ARRIVAL_ORDER)
        blocks = sort_in_blocks(numbered, BLOCK_ORDER, size).select(
            (F.col("block_no") + block_offset).alias("block_no"),
            "block_position",
            "message_id",
            "event_time",
            "payload",
        )
        blocks.write.parquet(f"{output}/blocks/batch_id={batch_id}", mode="overwrite")
        full_block_count = F.floor(F.zeroifnull(F.max("group_rows")) / size)
        counter = numbered.agg((full_block_count + block_offset).alias("released"))
        remainder = numbered.filter(~in_full_block(size)).select(*prev_state.columns)
        state.save(union_all([remainder, counter]), batch_id)

    decoded = decode_trips(messages, ()).drop("msg_key", "arrived_at")
    return start_ordered_batches(decoded, process_batch, output, every)


def read_released_blocks(spark: SparkSession, output: str) -> DataFrame:
    """Read the records emitted by :func:`start_reordering`."""
    schema = f"block_no bigint, block_position int, {_RECORD_SCHEMA}"
    return read_table(spark, f"{output}/blocks", schema).drop("batch_id")


def start_borough_stats(
    messages: DataFrame,
    zone_lookup: DataFrame,
    output: str,
    size: int = WINDOW_ROWS,
    every: str | None = None,
) -> StreamingQuery:
    """Compute rolling statistics over each borough's last ``size`` trips, with nulls as zero."""
    schema = f"borough string, message_id bigint, {to_ddl(dict.fromkeys(ROLLING_MEASURES, 'double'))}"
    state = MicroBatchState(messages.sparkSession, output, schema)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        prev_state = state.before(batch_id)
        new_rows = _quarantine_unreadable(batch, batch_id, output).na.fill(
            0.0, list(ROLLING_MEASURES)
        )
        numbered = number_rows(
            _union_with_state(prev_state, new_rows), _ARRIVAL_ORDER, ["borough"]
        )
        stats = rolling_stats(numbered, ["borough"], ROLLING_MEASURES, size).filter(
            "is_new"
        )
        _append_stats(stats.select(*BOROUGH_STATS_COLUMNS), "borough", batch_id, output)
        state.save(
            _get_lookback_rows(numbered, size).select(*prev_state.columns), batch_id
        )

    trips = add_borough(
        decode_trips(messages, ["pulocationid", *ROLLING_MEASURES]), zone_lookup
    )
    columns = [
        "message_id",
        "topic",
        "is_readable",
        "event_time",
        "borough",
        *ROLLING_MEASURES,
    ]
    return start_ordered_batches(trips.select(*columns), process_batch, output, every)


def start_location_stats(
    messages: DataFrame,
    zone_lookup: DataFrame,
    output: str,
    size: int = WINDOW_ROWS,
    every: str | None = None,
) -> StreamingQuery:
    """Compute statistics over the last ``size`` non-null values per borough or unmapped zone."""
    group_col = "location_group"
    schema = f"{group_col} string, message_id bigint, measure string, value double"
    state = MicroBatchState(messages.sparkSession, output, schema)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        prev_state = state.before(batch_id)
        readings = _quarantine_unreadable(batch, batch_id, output).unpivot(
            [group_col, "message_id"], list(ROLLING_MEASURES), "measure", "value"
        )
        numbered = number_readings(
            _union_with_state(prev_state, readings), [group_col], _ARRIVAL_ORDER
        )
        stats = rolling_stats_of_readings(
            numbered, [group_col], _ARRIVAL_ORDER, ROLLING_MEASURES, size
        )
        _append_stats(
            stats.filter("is_new").select(*LOCATION_STATS_COLUMNS),
            group_col,
            batch_id,
            output,
        )
        non_null = numbered.filter("is_present")
        state.save(
            _get_lookback_rows(non_null, size).select(*prev_state.columns), batch_id
        )

    decoded = decode_trips(messages, ["pulocationid", *ROLLING_MEASURES])
    trips = add_location_group(decoded, zone_lookup)
    columns = ["message_id", "topic", "is_readable", group_col, *ROLLING_MEASURES]
    return start_ordered_batches(trips.select(*columns), process_batch, output, every)


def _get_lookback_rows(numbered: DataFrame, size: int) -> DataFrame:
    """Return the rows that later windows need, with ids reassigned to preserve processing order."""
    last_rows = numbered.filter(F.col("row_no") > F.col("group_rows") - size + 1)
    return last_rows.withColumn("message_id", F.col("row_no"))


def _append_stats(
    stats: DataFrame, partition_col: str, batch_id: int, output: str
) -> None:
    batch_writer(stats, batch_id, [partition_col]).options(**WRITE_OPTIONS).csv(
        f"{output}/stats"
    )


def read_stats(
    spark: SparkSession, output: str, columns: Mapping[str, str]
) -> DataFrame:
    """Read the CSV output of a statistics consumer."""
    path = f"{output}/stats"
    reader = read_csv if storage.exists(spark, path) else read_table
    # String columns are never null, but empty strings are read back from CSV as null.
    return reader(spark, path, to_ddl(columns)).select(*columns).na.fill("")


def start_leaderboards(
    messages: DataFrame,
    zone_lookup: DataFrame,
    output: str,
    size: int = leaderboards.TRIPS_PER_BLOCK,
    every: str | None = None,
) -> StreamingQuery:
    """At exactly every ``size``-th message, emit the busiest pickup and dropoff zones so far."""
    trip_cols = {"message_id": "long", "pulocationid": "long", "dolocationid": "long"}
    total_cols = {
        "zone_role": "string",
        "locationid": "long",
        "trips": "long",
        "first_seen": "long",
    }
    # The state holds the trips of the incomplete block, plus each zone's totals before that block.
    state = MicroBatchState(
        messages.sparkSession, output, to_ddl(trip_cols | total_cols)
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        prev_state = state.before(batch_id)
        buffered = prev_state.filter("zone_role IS NULL").select(*trip_cols)
        prev_totals = prev_state.filter("zone_role IS NOT NULL").select(*total_cols)
        new_rows = _quarantine_unreadable(batch, batch_id, output).select(*trip_cols)
        numbered = number_rows(_union_with_state(buffered, new_rows), _ARRIVAL_ORDER)
        blocks = leaderboards.count_blocks(numbered, size, prev_totals)
        top_zones = leaderboards.running_top_zones(blocks, size)
        enriched = add_borough(top_zones, zone_lookup, "locationid").select(
            *LEADERBOARD_COLUMNS
        )
        batch_writer(enriched, batch_id).parquet(f"{output}/leaderboards")
        remainder = numbered.filter(~in_full_block(size)).select(*trip_cols)
        state.save(union_all([remainder, leaderboards.zone_totals(blocks)]), batch_id)

    decoded = decode_trips(messages, ["pulocationid", "dolocationid"])
    return start_ordered_batches(
        decoded.select("topic", "is_readable", *trip_cols), process_batch, output, every
    )


def read_leaderboards(spark: SparkSession, output: str) -> DataFrame:
    """Read the rows emitted by :func:`start_leaderboards`."""
    return read_table(
        spark, f"{output}/leaderboards", to_ddl(LEADERBOARD_COLUMNS)
    ).drop("batch_id")
