"""Map each service's raw columns to the canonical trip schema."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.functions.times import parse_timestamp, seconds_between
from curbside.functions.values import (
    column_named,
    nan_to_null,
    parse_number,
    to_exact_integer,
)
from curbside.services import Service

CORE_COLUMNS = {
    "pickup_ts": "timestamp_ntz",
    "dropoff_ts": "timestamp_ntz",
    "pulocationid": "bigint",
    "dolocationid": "bigint",
    "trip_distance": "double",
    "fare_amount": "double",
    "tip_amount": "double",
    "passenger_count": "double",
}
TRIP_COLUMNS = {
    **CORE_COLUMNS,
    "vendorid": "bigint",
    "ratecodeid": "int",
    "payment_type": "int",
    "store_and_fwd_flag": "string",
    "tolls_amount": "double",
    "improvement_surcharge": "double",
    "congestion_surcharge": "double",
    "airport_fee": "double",
    "total_amount": "double",
    "hvfhs_license_num": "string",
    "dispatching_base_num": "string",
    "request_datetime": "timestamp_ntz",
    "sr_flag": "string",
    "source_file": "string",
}

PLAIN_PICKUP = "pickup_datetime"
PLAIN_DROPOFF = "dropoff_datetime"

# Regex patterns for each role, matched against lower-cased column names in priority order.
ROLE_PATTERNS = {
    "time": ["^(?=.*pickup)(?=.*datetime)"],
    "zone": ["^(?=.*location)(?=.*(pu|pickup))"],
    "distance": ["^trip_distance$"],
    "fare": ["^fare_amount$", "^fareamount$"],
}

_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")


def to_ddl(types: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in types.items())


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add or replace expensive columns so that each is evaluated once per row.

    Spark inlines a column's expression into every filter on it, unless it comes from a generator.
    """
    values = F.struct(*(value.alias(name) for name, value in columns.items()))
    other_columns = [column_named(name) for name in df.columns if name not in columns]
    return df.select(*other_columns, F.inline(F.array(values)))


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lower-case every column name."""
    return df.toDF(*(name.lower() for name in df.columns))


def coerce(value: Column, source_type: str, target_type: str) -> Column:
    """Cast a value to a trip column type; NaN and values that cannot be cast become null."""
    if target_type == "timestamp_ntz" and source_type == "string":
        return parse_timestamp(value)
    if target_type not in ("double", *_INTEGER_TYPES) or source_type in _INTEGER_TYPES:
        return value if source_type == target_type else value.try_cast(target_type)
    number = parse_number(value) if source_type == "string" else value.cast("double")
    return (
        nan_to_null(number)
        if target_type == "double"
        else to_exact_integer(number, target_type)
    )


def conform_to_schema(
    df: DataFrame,
    types: Mapping[str, str],
    defaults: Mapping[str, object] | None = None,
) -> DataFrame:
    """Select the columns in ``types``, followed by the remaining columns of ``df``.

    Existing columns are coerced to the given type. Missing columns are added with their value
    from ``defaults``, or null.
    """
    source_types, defaults = dict(df.dtypes), defaults or {}

    def conform_column(name: str, data_type: str) -> Column:
        if name in source_types:
            return coerce(column_named(name), source_types[name], data_type).alias(name)
        return F.lit(defaults.get(name)).cast(data_type).alias(name)

    other_columns = [column_named(name) for name in source_types if name not in types]
    return df.select(
        *(conform_column(name, data_type) for name, data_type in types.items()),
        *other_columns,
    )


def raw_column_names(service: Service) -> dict[str, str]:
    """Map canonical names to raw names for the columns whose names vary by service."""
    return {
        "pickup_ts": service.pickup_column,
        "dropoff_ts": service.dropoff_column,
        "fare_amount": service.fare_column,
    }


def raw_column_mapping(service: Service) -> dict[str, str]:
    """Map each trip column that a service records to its name in the raw table."""
    core = [name for name in CORE_COLUMNS if name not in service.unrecorded]
    return {
        name: raw_column_names(service).get(name, name)
        for name in (*core, *service.details)
    }


def match_columns(names: Sequence[str], service: Service) -> dict[str, str]:
    """Map canonical trip columns to the matching column names in a service's table.

    Matching is case-insensitive and uses the first of any duplicate names. Timestamp columns fall
    back to the unprefixed names used in older files.
    """
    original_names = {name.lower(): name for name in reversed(names)}
    fallbacks = {"pickup_ts": PLAIN_PICKUP, "dropoff_ts": PLAIN_DROPOFF}
    preferred = {name: name for name in TRIP_COLUMNS} | raw_column_names(service)
    return {
        name: original_names[raw_name]
        for candidates in (fallbacks, preferred)
        for name, raw_name in candidates.items()
        if raw_name in original_names
    }


def canonicalize(
    raw: DataFrame, service: Service, defaults: Mapping[str, object] | None = None
) -> DataFrame:
    """Convert a service's raw rows to the canonical trip schema, preserving extra columns.

    Adds ``service`` and ``has_passenger_count``, which distinguishes a missing passenger count
    from one that the source never records.
    """
    trips = lowercase_columns(raw)
    input_columns = set(trips.columns)
    sources = match_columns(trips.columns, service)
    renames = {source: name for name, source in sources.items() if source != name}
    trips = trips.drop(*renames.values()).withColumnsRenamed(renames)
    metadata_columns = {"service": F.lit(service.name)}
    if "has_passenger_count" not in input_columns:
        metadata_columns["has_passenger_count"] = F.lit(
            "passenger_count" in input_columns
        )
    return conform_to_schema(trips, TRIP_COLUMNS, defaults).withColumns(
        metadata_columns
    )


def cast_raw_timestamps(raw: DataFrame, service: Service) -> DataFrame:
    """Lower-case column names and cast the service's pickup and dropoff columns to timestamps."""
    trips = lowercase_columns(raw)
    sources = match_columns(trips.columns, service)
    ts_columns = {
        "pickup_ts": service.pickup_column,
        "dropoff_ts": service.dropoff_column,
    }
    trips = trips.withColumnsRenamed(
        {sources[n]: raw_name for n, raw_name in ts_columns.items() if n in sources}
    )
    typed = conform_to_schema(
        trips, dict.fromkeys(ts_columns.values(), "timestamp_ntz")
    )
    return typed.select(
        *map(column_named, dict.fromkeys([*trips.columns, *ts_columns.values()]))
    )


def to_raw_schema(trips: DataFrame, service: Service) -> DataFrame:
    """Restore a service's raw column names and drop the measures it does not record."""
    renames = {
        n: raw
        for n, raw in raw_column_names(service).items()
        if n != raw and n in trips.columns
    }
    # Any column that collides with a raw name came from another service's files and is null here.
    return trips.drop(*service.unrecorded, *renames.values()).withColumnsRenamed(
        renames
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def add_year(trips: DataFrame) -> DataFrame:
    """Add the pickup ``year``."""
    return trips.withColumn("year", F.year("pickup_ts"))


def add_date(trips: DataFrame) -> DataFrame:
    """Add ``pickup_date``."""
    return trips.withColumn("pickup_date", F.col("pickup_ts").cast("date"))


def add_time_parts(trips: DataFrame) -> DataFrame:
    """Add the pickup's year, month, hour and date, and the duration in seconds."""
    return add_date(add_year(trips)).withColumns(
        {
            "month": F.month("pickup_ts"),
            "pickup_hour": F.hour("pickup_ts"),
            "duration_seconds": seconds_between(
                F.col("pickup_ts"), F.col("dropoff_ts")
            ),
        }
    )


def detect_roles(names: Sequence[str]) -> dict[str, str | None]:
    """Identify the pickup time, pickup zone, distance and fare columns by name."""
    return {
        role: next(
            (n for p in patterns for n in names if re.search(p, n.lower())), None
        )
        for role, patterns in ROLE_PATTERNS.items()
    }


def find_role_column(names: Column, role: str) -> Column:
    """Find the name matching ``role`` in an array column, using the :func:`detect_roles` rules."""

    def find_first_match(pattern: str) -> Column:
        return F.get(F.filter(names, lambda name: F.lower(name).rlike(pattern)), 0)

    return F.coalesce(*(find_first_match(pattern) for pattern in ROLE_PATTERNS[role]))


def select_role_columns(raw: DataFrame) -> DataFrame:
    """Detect the time, zone, distance and fare columns and select them under canonical names."""
    targets = {
        "time": "pickup_ts",
        "zone": "pulocationid",
        "distance": "trip_distance",
        "fare": "fare_amount",
    }
    roles = detect_roles(raw.columns)
    if not (roles["time"] and roles["zone"]):
        raise ValueError(
            f"no pickup time or no pickup zone among the columns {raw.columns}"
        )
    columns = [
        column_named(name).alias(targets[role]) for role, name in roles.items() if name
    ]
    return conform_to_schema(
        raw.select(*columns), {name: TRIP_COLUMNS[name] for name in targets.values()}
    )
