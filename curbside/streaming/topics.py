"""Message logs backed by a folder of Parquet files or by Kafka."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from curbside.functions.times import from_micros
from curbside.operators.ordering import number_rows
from curbside.operators.schema import union_all
from curbside.sources import storage
from curbside.sources.parquet_tables import read_table
from curbside.streaming.messages import MESSAGE_SCHEMA, decode, assign_message_metadata
from curbside.streaming.runtime import (
    MicroBatchState,
    start_foreach_batch,
    stream_table,
)
from curbside.workspace import materialize

log = logging.getLogger(__name__)

KAFKA_PREFIX = "kafka://"
RECORDS_PER_BATCH = 50_000_000

_CONTENT_COLUMNS = ("topic", "msg_key", "payload")


@dataclass(frozen=True)
class FolderLog:
    """A message log stored as Parquet files, with one subfolder per published batch."""

    path: str

    def publish(
        self, records: DataFrame, topic: str, series: str, pickup_col: str
    ) -> DataFrame:
        """Publish the new records of a series and return all of its published messages.

        Earlier batches are already visible to consumers and are never modified. A new batch gets
        higher ids than any in its topic. Raises if published records are missing or have changed.
        """
        spark = records.sparkSession
        folder = f"{self.path}/{topic}"
        batch_paths = storage.find(spark, folder, f"{{{series},{series}_late_*}}")
        published = [
            read_table(spark, batch_path, MESSAGE_SCHEMA) for batch_path in batch_paths
        ]
        if published:
            existing = union_all(published).select(*_CONTENT_COLUMNS)
            incoming = records.select(*_CONTENT_COLUMNS)
            if not existing.exceptAll(incoming).isEmpty():
                raise ValueError(
                    f"{series} lacks or has changed trips that {folder} has published"
                )
            records = decode(
                materialize(incoming.exceptAll(existing)), {pickup_col: "timestamp_ntz"}
            )
            if records.isEmpty():
                log.info("%s is published already in %s", series, folder)
                return union_all(published)
        batch_name = f"{series}_late_{len(published)}" if published else series
        new_batch = self.deliver(
            assign_message_metadata(records, pickup_col, self._next_id(spark, folder)),
            topic,
            batch_name,
        )
        return union_all([*published, new_batch])

    def deliver(self, messages: DataFrame, topic: str, batch_name: str) -> DataFrame:
        """Atomically publish a batch unless it already exists, and read it back."""
        spark = messages.sparkSession
        folder = f"{self.path}/{topic}/{batch_name}"
        if not storage.exists(spark, folder):
            staging_path = f"{self.path}/{topic}/_{batch_name}"
            messages.write.parquet(staging_path, mode="overwrite")
            storage.rename(spark, staging_path, folder)
        return read_table(spark, folder, MESSAGE_SCHEMA)

    @staticmethod
    def _next_id(spark: SparkSession, folder: str) -> int:
        if not storage.exists(spark, folder):
            return 0
        reader = spark.read.schema(MESSAGE_SCHEMA).option("recursiveFileLookup", True)
        return (
            reader.parquet(storage.escape_glob(folder))
            .agg(F.max("message_id") + 1)
            .first()[0]
            or 0
        )

    def subscribe(
        self,
        spark: SparkSession,
        topics: Sequence[str] = (),
        files_per_batch: int | None = None,
        whole_backlog: bool = False,
    ) -> DataFrame:
        """Stream some or all topics from the start, at most ``files_per_batch`` files at a time."""
        messages = stream_table(
            spark, self.path, files_per_batch, MESSAGE_SCHEMA, whole_backlog
        )
        return messages.filter(F.col("topic").isin(*topics)) if topics else messages


@dataclass(frozen=True)
class KafkaLog:
    """A message log backed by Kafka. The session requires the ``spark-sql-kafka`` package."""

    servers: str

    def publish(
        self, records: DataFrame, topic: str, series: str, pickup_col: str
    ) -> DataFrame:
        """Publish all records of a series with at-least-once delivery, and read the topic back."""
        keyed = assign_message_metadata(records, pickup_col).selectExpr(
            "topic", "msg_key AS key", "payload AS value"
        )
        keyed.write.format("kafka").option(
            "kafka.bootstrap.servers", self.servers
        ).save()
        log.info("sent %s to %s", series, topic)
        reader = records.sparkSession.read.format("kafka").options(
            **self._options([topic])
        )
        return from_kafka_records(reader.load())

    def records(
        self,
        spark: SparkSession,
        topics: Sequence[str],
        records_per_batch: int | None = None,
    ) -> DataFrame:
        """Stream records for a relay from the earliest offset, ``records_per_batch`` at a time."""
        reader = spark.readStream.format("kafka").options(**self._options(topics))
        return reader.option(
            "maxOffsetsPerTrigger", records_per_batch or RECORDS_PER_BATCH
        ).load()

    def _options(self, topics: Sequence[str]) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": ",".join(topics),
            "startingOffsets": "earliest",
        }


def open_log(address: str) -> FolderLog | KafkaLog:
    """Return a ``KafkaLog`` for a ``kafka://host:port`` address, otherwise a ``FolderLog``."""
    if address.startswith(KAFKA_PREFIX):
        return KafkaLog(address.removeprefix(KAFKA_PREFIX))
    return FolderLog(address)


def from_kafka_records(records: DataFrame, first_id: int = 0) -> DataFrame:
    """Convert a batch of Kafka records to messages, with ``arrived_at`` in UTC.

    Kafka has no ordering across partitions, so ids are assigned from ``first_id`` by timestamp,
    topic, partition and offset. This preserves offset order as long as timestamps do not decrease.
    """
    return number_rows(records, ["timestamp", "topic", "partition", "offset"]).select(
        (F.col("row_no") - 1 + first_id).alias("message_id"),
        "topic",
        F.col("key").cast("string").alias("msg_key"),
        from_micros(F.unix_micros("timestamp")).alias("arrived_at"),
        F.col("value").cast("string").alias("payload"),
    )


def start_relay(
    records: DataFrame, output: str, every: str | None = None
) -> tuple[StreamingQuery, FolderLog]:
    """Relay Kafka records to a folder log for consumers, exactly once and with consecutive ids."""
    spark = records.sparkSession
    relay_log = FolderLog(f"{output}/messages")
    counter = MicroBatchState(spark, output, "next_id bigint")
    storage.touch(spark, f"{relay_log.path}/_OPEN")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        first_id = counter.before(batch_id).agg(F.max("next_id")).first()[0] or 0
        published = relay_log.deliver(
            from_kafka_records(batch, first_id), "relayed", str(batch_id)
        )
        counter.save(
            published.agg((F.count("*") + first_id).alias("next_id")), batch_id
        )

    return start_foreach_batch(records, process_batch, output, every), relay_log
