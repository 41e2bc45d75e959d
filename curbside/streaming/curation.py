"""Validate the trip stream against the batch ingestion rules and quarantine invalid messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from curbside.functions.values import lookup_value
from curbside.operators.quality import is_clean
from curbside.operators.schema import (
    CORE_COLUMNS,
    TRIP_COLUMNS,
    add_year,
    to_ddl,
    raw_column_mapping,
)
from curbside.services import FHVHV, YELLOW
from curbside.sources.parquet_tables import BY_SERVICE_AND_YEAR, read_table
from curbside.streaming.landing import reject_batch_table
from curbside.streaming.messages import decode
from curbside.streaming.runtime import batch_writer, start_foreach_batch
from curbside.workspace import materialize

TOPIC_SERVICES = {"yellow-taxi": YELLOW, "fhvhv-taxi": FHVHV}
KEPT = "kept"
DROPPED = "dropped"
UNREADABLE = "unreadable"
UNKNOWN_TOPIC = "unknown_topic"


def validate_messages(messages: DataFrame) -> DataFrame:
    """Decode each message into the trip schema and add ``service`` and validation ``status``."""
    topic = F.col("topic")
    topic_mappings = {
        name: raw_column_mapping(service) for name, service in TOPIC_SERVICES.items()
    }
    field_types = {
        raw: TRIP_COLUMNS[column]
        for mapping in topic_mappings.values()
        for column, raw in mapping.items()
    }

    def build_trip_column(column: str) -> Column:
        source_columns = [
            F.when(topic == name, F.col(mapping[column]))
            for name, mapping in topic_mappings.items()
            if column in mapping
        ]
        return F.coalesce(*source_columns, F.lit(None).cast(TRIP_COLUMNS[column]))

    passenger_count_topics = [
        name for name, mapping in topic_mappings.items() if "passenger_count" in mapping
    ]
    metadata_columns = {
        "service": lookup_value(
            topic, {t: service.name for t, service in TOPIC_SERVICES.items()}
        ),
        "has_passenger_count": topic.isin(passenger_count_topics),
    }
    status = (
        F.when(F.col("service").isNull(), UNKNOWN_TOPIC)
        .when(~F.col("is_readable"), UNREADABLE)
        .when(is_clean(), KEPT)
        .otherwise(DROPPED)
    )
    columns = {
        column: build_trip_column(column) for column in TRIP_COLUMNS
    } | metadata_columns
    trips = decode(messages, field_types).withColumns(columns)
    return trips.select(*messages.columns, *columns, status.alias("status"))


def start_curating(
    messages: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Stream valid trips to ``trips`` and all other messages, unchanged, to ``quarantine``."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        is_valid = F.col("status") == KEPT
        columns = ["message_id", "service", *TRIP_COLUMNS, "has_passenger_count"]
        trips = batch_df.filter(is_valid).select(*columns)
        batch_writer(add_year(trips), batch_id, BY_SERVICE_AND_YEAR).parquet(
            f"{output}/trips"
        )
        quarantined = batch_df.filter(~is_valid).select(
            *messages.columns, "service", "status"
        )
        batch_writer(quarantined, batch_id).parquet(f"{output}/quarantine")

    reject_batch_table(messages.sparkSession, f"{output}/trips")
    return start_foreach_batch(
        validate_messages(messages), process_batch, output, every
    )


def read_message_statuses(spark: SparkSession, output: str) -> DataFrame:
    """Read the status of each message written by :func:`start_curating`, with its trip if valid."""
    base_schema = "message_id bigint, service string"
    quarantined = read_table(
        spark, f"{output}/quarantine", f"{base_schema}, status string"
    )
    trips = read_table(
        spark, f"{output}/trips", f"{base_schema}, year int, {to_ddl(CORE_COLUMNS)}"
    )
    all_messages = quarantined.unionByName(
        trips.withColumn("status", F.lit(KEPT)), allowMissingColumns=True
    )
    return all_messages.select("message_id", "service", "status", "year", *CORE_COLUMNS)
