"""Encoding and decoding of trip messages. Decoding supports batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.functions.times import parse_timestamp, seconds_between
from curbside.functions.values import column_named, non_finite_to_null, to_exact_integer
from curbside.operators.enrich import UNKNOWN
from curbside.operators.rolling import ROLLING_MEASURES
from curbside.operators.schema import coerce, with_columns_evaluated_once, to_ddl

# ``message_id`` is unique and increases in arrival order.
MESSAGE_SCHEMA = "message_id bigint, topic string, msg_key string, arrived_at timestamp_ntz, payload string"

# Candidate event-time fields, in priority order.
EVENT_TIME_FIELDS = ("pickup_datetime", "tpep_pickup_datetime", "request_datetime")
TRIP_FIELDS = {
    "pulocationid": "bigint",
    "dolocationid": "bigint",
    **dict.fromkeys(ROLLING_MEASURES, "double"),
}
VECTOR_COLUMNS = (
    "trip_distance",
    "fare_amount",
    "passenger_count",
    "minutes",
    "tip_amount",
)
VECTOR_SCHEMA = to_ddl(dict.fromkeys(VECTOR_COLUMNS, "double"))

_END_MARKER = "_end_of_payload"
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_INFINITY = "INF|Infinity"


def decode(messages: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Add ``is_readable`` and the declared payload fields, setting invalid values to null.

    A ``double`` must be a finite JSON number, an integer a whole number, and a ``timestamp_ntz`` an
    ISO string. Spark's parser ignores trailing content after the first object, so the payload is
    parsed as the first element of an array and is readable only if the end marker directly follows
    it. The marker holds the payload's own hash, so a payload cannot forge it.
    """
    string_types = ("timestamp_ntz", "string")
    json_types = {
        name: "string" if t in string_types else "double" for name, t in fields.items()
    }
    record_ddl = to_ddl({**json_types, _END_MARKER: "bigint"})
    payload = F.col("payload")
    suffix = F.concat(
        F.lit(f',{{"{_END_MARKER}":'), F.xxhash64(payload).cast("string"), F.lit("}]")
    )
    json_array = F.concat(F.lit("["), payload, suffix)
    parsed = F.from_json(
        json_array, f"array<struct<{record_ddl}>>", {"allowSingleQuotes": "false"}
    )
    # The parser option that allows an unquoted NaN also allows unquoted infinities.
    without_strings = F.regexp_replace(payload, _JSON_STRING_PATTERN, "")
    has_infinity = payload.contains("I") & without_strings.rlike(_INFINITY)
    parsed = F.when(~has_infinity, parsed)
    record = F.get("_parsed", 0)
    has_end_marker = F.get("_parsed", 1)[_END_MARKER] == F.xxhash64(payload)
    is_readable = (
        record.isNotNull() & has_end_marker & (F.size("_parsed") == 2)
    ).eqNullSafe(True)

    def cast_field(name: str) -> Column:
        value = F.when(is_readable, record[name])
        data_type = fields[name]
        if json_types[name] == "string":
            return value if data_type == "string" else parse_timestamp(value, "T")
        return (
            non_finite_to_null(value)
            if data_type == "double"
            else to_exact_integer(value, data_type)
        )

    return (
        with_columns_evaluated_once(messages, {"_parsed": parsed})
        .withColumns(
            {"is_readable": is_readable, **{name: cast_field(name) for name in fields}}
        )
        .drop("_parsed")
    )


def decode_trips(
    messages: DataFrame, fields: Sequence[str] = tuple(TRIP_FIELDS)
) -> DataFrame:
    """Decode the given trip fields and add ``event_time``, falling back to the arrival time."""
    types = dict.fromkeys(EVENT_TIME_FIELDS, "timestamp_ntz") | {
        f: TRIP_FIELDS[f] for f in fields
    }
    event_time = F.when(
        F.col("is_readable"), F.coalesce(*EVENT_TIME_FIELDS, "arrived_at")
    )
    return (
        decode(messages, types)
        .withColumn("event_time", event_time)
        .drop(*EVENT_TIME_FIELDS)
    )


def extract_trip_vectors(messages: DataFrame) -> DataFrame:
    """Extract the five numeric features and ``zone_key`` from each complete meter message."""
    time_fields = dict.fromkeys(
        ["pickup_datetime", "dropoff_datetime"], "timestamp_ntz"
    )
    numeric_fields = {name: "double" for name in VECTOR_COLUMNS if name != "minutes"}
    minutes = seconds_between(*map(F.col, time_fields)) / 60
    return (
        with_columns_evaluated_once(
            decode(messages, time_fields | numeric_fields), {"minutes": minutes}
        )
        .withColumn("zone_key", F.coalesce("msg_key", F.lit(UNKNOWN)))
        .na.fill(0.0, ["tip_amount"])
        .na.drop(subset=list(VECTOR_COLUMNS))
        .select("message_id", "topic", "zone_key", "arrived_at", *VECTOR_COLUMNS)
    )


def encode_trips(trips: DataFrame, topic: str, pickup_col: str) -> DataFrame:
    """Encode each trip as a record with ``pickup_col``, topic, pickup zone key and JSON payload."""
    types = dict(trips.dtypes)
    fields = [
        (
            non_finite_to_null(column_named(name)).alias(name)
            if t in ("float", "double")
            else column_named(name)
        )
        for name, t in types.items()
    ]
    options = {
        "ignoreNullFields": "false",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    }
    zone = F.lit(None)
    if "pulocationid" in types:
        zone = coerce(F.col("pulocationid"), types["pulocationid"], "bigint")
    return trips.select(
        pickup_col,
        F.lit(topic).alias("topic"),
        F.coalesce(zone.cast("string"), F.lit(UNKNOWN)).alias("msg_key"),
        F.to_json(F.struct(*fields), options).alias("payload"),
    )


def assign_message_metadata(
    records: DataFrame, pickup_col: str, first_id: int = 0
) -> DataFrame:
    """Assign each record a message id and arrival time, in pickup order within each partition."""
    return records.sortWithinPartitions(pickup_col).select(
        (F.monotonically_increasing_id() + first_id).alias("message_id"),
        "topic",
        "msg_key",
        F.localtimestamp().alias("arrived_at"),
        "payload",
    )
