"""Producer and streaming consumers for trip messages.

A consumer's ``source`` is a data directory containing the message tables, or ``kafka://host:port``.
It processes all available messages and returns its result. A rerun with the same ``output_dir``
processes only new messages. Setting ``every`` to a trigger interval, such as ``"30 seconds"``,
keeps the query running.

A backlog is processed in bounded micro-batches, oldest first. ``per_batch`` sets the maximum number
of Kafka records or files per batch. Order-sensitive consumers do not need this limit, and fail if
it causes messages to be read out of order.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from curbside.functions.times import in_years
from curbside.operators.leaderboards import TRIPS_PER_BLOCK
from curbside.operators.market import MARKET_SERVICES
from curbside.operators.schema import canonicalize, cast_raw_timestamps, union_all
from curbside.services import YELLOW, get_services
from curbside.sources.parquet_tables import read_table
from curbside.sources.tables import load_raw, load_table, table_path
from curbside.streaming import clusters, curation, kmeans, messages, ordered, totals
from curbside.streaming.runtime import start_parquet_append, stream_table
from curbside.streaming.topics import KAFKA_PREFIX, FolderLog, open_log, start_relay
from curbside.workspace import resolve_output_dir

TRIP_MESSAGES = "trip_messages"
METER_MESSAGES = "meter_messages"

# The Kafka topics that make up each feed.
FEED_TOPICS = {
    TRIP_MESSAGES: ("yellow-taxi", "fhvhv-taxi"),
    METER_MESSAGES: ("yellow_stream", "fhvhv_stream"),
}
PUBLISHED_TOPIC = "taxi-stream"
PUBLISHED_YEAR = 2021

_RELAY_CHECK_SECONDS = 5


@dataclass(frozen=True)
class _ConsumerRun:
    """A single run of a streaming consumer over a message feed."""

    spark: SparkSession
    source: str
    name: str
    output: str
    per_batch: int | None
    every: str | None

    def consume(
        self,
        start: Callable[..., StreamingQuery],
        in_order: bool,
        topics: Sequence[str] = (),
    ) -> None:
        """Run ``start(messages, output=, every=)`` until it terminates, using a relay for Kafka."""
        relay, per_batch = None, self.per_batch
        log = FolderLog(table_path(self.source, self.name))
        if self.source.startswith(KAFKA_PREFIX):
            kafka_topics = topics or FEED_TOPICS[self.name]
            records = open_log(self.source).records(self.spark, kafka_topics, per_batch)
            (relay, log), per_batch = (
                start_relay(records, f"{self.output}/relay", self.every),
                None,
            )
        try:
            if relay and not self.every:
                relay.awaitTermination()
            stream = log.subscribe(
                self.spark, topics, per_batch, whole_backlog=in_order
            )
            _await_termination(
                start(stream, output=self.output, every=self.every), relay
            )
        finally:
            if relay:
                relay.stop()

    def append(self, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Append the transformed messages to the ``rows`` table and return its contents."""
        self.consume(
            lambda df, **kwargs: start_parquet_append(transform(df), **kwargs),
            in_order=False,
        )
        return read_table(
            self.spark,
            f"{self.output}/rows",
            _infer_output_schema(self.spark, transform),
        )


def _await_termination(query: StreamingQuery, relay: StreamingQuery | None) -> None:
    while not query.awaitTermination(_RELAY_CHECK_SECONDS):
        if relay and relay.exception():
            query.stop()
            raise relay.exception()


def _infer_output_schema(
    spark: SparkSession, transform: Callable[[DataFrame], DataFrame]
) -> StructType:
    return transform(spark.createDataFrame([], messages.MESSAGE_SCHEMA)).schema


def publish_trip_messages(
    spark: SparkSession,
    data_dir: str,
    sink: str | None = None,
    year: int = PUBLISHED_YEAR,
    topic: str = PUBLISHED_TOPIC,
) -> DataFrame:
    """Publish a year of yellow trips as JSON messages keyed by pickup zone, and read them back.

    ``sink`` is a directory or ``kafka://host:port``. A rerun against the same directory publishes
    only late-arriving trips.
    """
    pickup_col = YELLOW.pickup_column
    dropoff_col = YELLOW.dropoff_column
    raw = cast_raw_timestamps(load_raw(spark, data_dir, YELLOW, [year]), YELLOW).drop(
        "source_file"
    )
    trips = raw.filter(in_years(F.col(pickup_col), [year]))
    records = messages.encode_trips(trips, topic, pickup_col)
    series = f"{YELLOW.name}_{year}"
    published = open_log(resolve_output_dir(spark, sink)).publish(
        records, topic, series, pickup_col
    )
    timestamp_renames = {pickup_col: "pickup_ts", dropoff_col: "dropoff_ts"}
    fields = dict.fromkeys(timestamp_renames, "timestamp_ntz")
    fields |= {"dolocationid": "bigint", "total_amount": "double"}
    decoded = messages.decode(published, fields).select(
        "topic", "msg_key", "payload", *fields
    )
    return decoded.withColumnsRenamed(timestamp_renames)


def replay_borough_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = PUBLISHED_YEAR,
    per_batch: int | None = None,
) -> DataFrame:
    """Publish a year of trips, consume the messages as a stream, and aggregate them by borough."""
    output = resolve_output_dir(spark, output_dir)
    publish_trip_messages(spark, data_dir, f"{output}/messages", year)
    stream = FolderLog(f"{output}/messages").subscribe(
        spark, [PUBLISHED_TOPIC], per_batch
    )
    lookup = load_table(spark, data_dir, "zone_lookup")
    borough_totals = totals.borough_totals(stream, lookup)
    totals.start_publishing(borough_totals, output).awaitTermination()
    return totals.read_published(spark, output, borough_totals.schema)


def stream_decode_messages(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Decode the trip stream into typed rows with an event time, marking unreadable messages."""
    consumer = _ConsumerRun(
        spark,
        source,
        TRIP_MESSAGES,
        resolve_output_dir(spark, output_dir),
        per_batch,
        every,
    )
    columns = [
        "message_id",
        "topic",
        "is_readable",
        "event_time",
        *messages.TRIP_FIELDS,
    ]
    return consumer.append(
        lambda stream: messages.decode_trips(stream).select(*columns)
    )


def stream_curate_messages(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Validate the trip stream with the batch ingest rules and return each message's status.

    Valid trips are written to ``trips``, which batch jobs can read, and the rest to ``quarantine``.
    """
    consumer = _ConsumerRun(
        spark,
        source,
        TRIP_MESSAGES,
        resolve_output_dir(spark, output_dir),
        per_batch,
        every,
    )
    consumer.consume(curation.start_curating, in_order=False)
    return curation.read_message_statuses(spark, consumer.output)


def stream_trip_vectors(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Convert meter messages to the five-dimensional feature vectors used for clustering."""
    consumer = _ConsumerRun(
        spark,
        source,
        METER_MESSAGES,
        resolve_output_dir(spark, output_dir),
        per_batch,
        every,
    )
    columns = [
        "message_id",
        "topic",
        F.array(*messages.VECTOR_COLUMNS).alias("features"),
    ]
    return consumer.append(
        lambda stream: messages.extract_trip_vectors(stream).select(*columns)
    )


def stream_reorder(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    topic: str = "yellow-taxi",
    per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Consume a topic and emit its messages in blocks of 100, each sorted by pickup time."""
    consumer = _ConsumerRun(
        spark,
        source,
        TRIP_MESSAGES,
        resolve_output_dir(spark, output_dir),
        per_batch,
        every,
    )
    consumer.consume(ordered.start_reordering, in_order=True, topics=[topic])
    blocks = ordered.read_released_blocks(spark, consumer.output)
    return blocks.select("message_id", "block_no", "block_position", "event_time")


def stream_borough_stats(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    zone_lookup: str | None = None,
    per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """For each incoming trip, compute rolling statistics over its borough's last 100 trips."""
    consumer = _ConsumerRun(
        spark,
        source,
        TRIP_MESSAGES,
        resolve_output_dir(spark, output_dir),
        per_batch,
        every,
    )
    lookup = load_table(spark, source, "zone_lookup", zone_lookup)
    consumer.consume(
        partial(ordered.start_borough_stats, zone_lookup=lookup), in_order=True
    )
    return ordered.read_stats(spark, consumer.output, ordered.BOROUGH_STATS_COLUMNS)


def stream_location_stats(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    zone_lookup: str | None = None,
    per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Compute rolling statistics per borough or unmapped zone, ignoring nulls."""
    consumer = _ConsumerRun(
        spark,
        source,
        TRIP_MESSAGES,
        resolve_output_dir(spark, output_dir),
        per_batch,
        every,
    )
    lookup = load_table(spark, source, "zone_lookup", zone_lookup)
    consumer.consume(
        partial(ordered.start_location_stats, zone_lookup=lookup), in_order=True
    )
    return ordered.read_stats(spark, consumer.output, ordered.LOCATION_STATS_COLUMNS)


def stream_top_locations(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    zone_lookup: str | None = None,
    per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain cumulative trip counts per pickup and dropoff zone and return the top 10 of each."""
    consumer = _ConsumerRun(
        spark,
        source,
        TRIP_MESSAGES,
        resolve_output_dir(spark, output_dir),
        per_batch,
        every,
    )
    lookup = load_table(spark, source, "zone_lookup", zone_lookup)
    consumer.consume(
        partial(totals.start_top_zones, zone_lookup=lookup), in_order=False
    )
    return totals.read_published(spark, consumer.output, totals.TOP_ZONES_SCHEMA)


def stream_running_top_locations(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    zone_lookup: str | None = None,
    size: int = TRIPS_PER_BLOCK,
    per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Emit the top 10 pickup and dropoff zones by cumulative trip count every ``size`` messages."""
    consumer = _ConsumerRun(
        spark,
        source,
        TRIP_MESSAGES,
        resolve_output_dir(spark, output_dir),
        per_batch,
        every,
    )
    lookup = load_table(spark, source, "zone_lookup", zone_lookup)
    consumer.consume(
        partial(ordered.start_leaderboards, zone_lookup=lookup, size=size),
        in_order=True,
    )
    return ordered.read_leaderboards(spark, consumer.output)


def stream_sliding_window(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Compute the count and mean of trip vectors over a 1-hour window sliding every 15 minutes."""

    def start_query(stream: DataFrame, **kwargs) -> StreamingQuery:
        return totals.start_window_upsert(totals.sliding_means(stream), **kwargs)

    consumer = _ConsumerRun(
        spark,
        source,
        METER_MESSAGES,
        resolve_output_dir(spark, output_dir),
        per_batch,
        every,
    )
    consumer.consume(start_query, in_order=False)
    return totals.read_published(
        spark, consumer.output, _infer_output_schema(spark, totals.sliding_means)
    )


def stream_kmeans(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = kmeans.NUM_CLUSTERS,
    source: str | None = None,
    per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Train k-means on the meter stream and evaluate it on the stored meter messages."""
    output = resolve_output_dir(spark, output_dir)
    consumer = _ConsumerRun(
        spark, source or data_dir, METER_MESSAGES, output, per_batch, every
    )
    consumer.consume(partial(kmeans.start_kmeans, k=k), in_order=True)
    vectors = messages.extract_trip_vectors(load_table(spark, data_dir, METER_MESSAGES))
    return kmeans.evaluate(kmeans.finalize_centres(spark, output, k), vectors)


def stream_leader_clusters(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Run leader clustering per zone, updating centroids, adding clusters and evicting idle ones."""
    consumer = _ConsumerRun(
        spark,
        source,
        METER_MESSAGES,
        resolve_output_dir(spark, output_dir),
        per_batch,
        every,
    )
    consumer.consume(clusters.start_leader_clusters, in_order=True)
    return clusters.read_latest_clusters(spark, consumer.output)


def stream_decay_clusters(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track decaying micro-clusters per zone, counting core and outlier clusters after each trip."""
    consumer = _ConsumerRun(
        spark,
        source,
        METER_MESSAGES,
        resolve_output_dir(spark, output_dir),
        per_batch,
        every,
    )
    consumer.consume(clusters.start_decay_clusters, in_order=True)
    return clusters.read_cluster_counts(spark, consumer.output)


def stream_daily_trips_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert daily trip counts per service and licence as new files arrive in the trip tables."""
    output = resolve_output_dir(spark, output_dir)
    trips = union_all(
        canonicalize(stream_table(spark, table_path(data_dir, s.table), per_batch), s)
        for s in get_services(MARKET_SERVICES)
    )
    totals.start_daily_upsert(trips, output, every).awaitTermination()
    return totals.read_published(spark, output, totals.DAILY_SCHEMA)
