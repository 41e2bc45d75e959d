"""Read monthly trip files with schema drift in column names, order and types.

Spark's native Parquet reader requires one physical type per column, and it either fails on a
corrupt file or reads it partially. Instead, each task opens every file with that file's schema and
conforms it to the trip schema column by column. Extra columns are passed through.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from curbside.functions.file_names import (
    file_name,
    contains_loaded_year,
    contains_year,
    extract_service,
)
from curbside.functions.times import parse_timestamp
from curbside.functions.values import DECIMAL_NUMBER, column_named, lookup_value
from curbside.operators.enrich import POI_FLAGS, WEATHER_COLUMNS
from curbside.operators.joins import broadcast_if_small
from curbside.operators.schema import (
    PLAIN_PICKUP,
    TRIP_COLUMNS,
    with_columns_evaluated_once,
    match_columns,
    raw_column_names,
    raw_column_mapping,
    union_all,
)
from curbside.services import ALL_SERVICES, SERVICES, get_services
from curbside.sources.audit import (
    BATCH_ROWS,
    SLICE_BYTES,
    VALID,
    inspect_files,
    infer_spark_type,
    read_slice,
    slice_files,
)
from curbside.sources.files import iter_open_files
from curbside.workspace import materialize

INGESTED = "ingested"
OUT_OF_RANGE = "out_of_range"
UNREADABLE = "unreadable"
MISSING_COLUMN = "missing_column"

_ARROW_TYPES = {
    "timestamp_ntz": pa.timestamp("us"),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
}

# Columns added by ingestion and enrichment. Source columns cannot use these reserved names.
ADDED_COLUMNS = (
    *("file_path", "service", "year", "has_passenger_count", "batch_id"),
    *("pickup_date", "is_holiday", "holiday_name", *WEATHER_COLUMNS, *POI_FLAGS),
)


@dataclass(frozen=True)
class SourceColumn:
    """Mapping from a service's lowercase source column name to its stored name and type."""

    service: str
    name: str
    stored_as: str
    data_type: str


def select_trip_files(
    files: DataFrame,
    services: Sequence[str] = ALL_SERVICES,
    years: Iterable[int] | None = None,
) -> DataFrame:
    """Select files named ``<service>_tripdata_*.parquet`` and add a ``service`` column."""
    name = file_name(F.col("file_path"))
    service_names = [service.name for service in get_services(services)]
    trip_files = files.withColumn("service", extract_service(name)).where(
        F.col("service").isin(service_names)
    )
    return trip_files if years is None else trip_files.where(contains_year(name, years))


def validate_trip_files(trip_files: DataFrame, strict: bool) -> DataFrame:
    """Report each file's ``status`` and ``rows_read``. Only fully readable files are ingested.

    ``strict`` requires a loaded year in the file name and the service-specific pickup and dropoff
    columns. Otherwise, any year and any recognized pickup column are accepted. ``columns`` lists
    the lowercase ``name`` and the ``type`` of each source column in the file.
    """
    name = file_name(F.col("file_path"))
    service = F.col("service")
    column_names = F.transform("column_names", lambda raw_name: F.lower(raw_name))
    pickup_column = lookup_value(
        service, {s.name: s.pickup_column for s in SERVICES.values()}
    )
    dropoff_column = lookup_value(
        service, {s.name: s.dropoff_column for s in SERVICES.values()}
    )
    has_service_pickup = F.array_contains(column_names, pickup_column)
    if strict:
        in_range = contains_loaded_year(name, service)
        has_required_columns = has_service_pickup & F.array_contains(
            column_names, dropoff_column
        )
    else:
        in_range = F.lit(True)
        has_required_columns = has_service_pickup | F.array_contains(
            column_names, PLAIN_PICKUP
        )
    status = F.when(F.col("status") != VALID, UNREADABLE).when(
        has_required_columns, INGESTED
    )
    source_columns = F.arrays_zip("name", "type").alias("columns")
    inspected_files = (
        inspect_files(trip_files.where(in_range), deep=True)
        .withColumn("service", extract_service(name))
        .withColumn("status", status.otherwise(MISSING_COLUMN))
        .withColumns({"name": column_names, "type": F.col("column_types")})
        .select("file_path", "service", "status", "row_count", source_columns)
    )
    out_of_range_files = trip_files.where(~in_range).select(
        "file_path", "service", F.lit(OUT_OF_RANGE).alias("status")
    )
    rows_read = F.when(F.col("status") == INGESTED, F.col("row_count")).otherwise(0)
    report = union_all([inspected_files, out_of_range_files]).withColumn(
        "rows_read", rows_read
    )
    return materialize(report.drop("row_count"))


def skipped_files(report: DataFrame) -> DataFrame:
    """Filter a :func:`validate_trip_files` report to the files that are not ingested."""
    return report.where(F.col("status") != INGESTED)


def resolve_source_columns(
    report: DataFrame, stored_types: Mapping[str, str] | None = None
) -> list[SourceColumn]:
    """Resolve stored column names and types for files accepted by :func:`validate_trip_files`.

    A service's known columns map to the trip schema. Extra columns stay numeric or timestamp if all
    of the service's files agree, and fall back to string otherwise. If a name is taken by another
    column, or has a different type here or in ``stored_types``, it gets a type suffix (e.g.
    ``year__bigint``) so that all files in a table have compatible schemas.
    """
    observed_columns = (
        report.where(F.col("status") == INGESTED)
        .select("service", F.inline("columns"))
        .groupBy("name", "service")
        .agg(F.collect_set("type"))
        .collect()
    )
    source_names = {name for name, _, _ in observed_columns}
    reserved_columns = {
        **(stored_types or {}),
        **dict.fromkeys([*TRIP_COLUMNS, *ADDED_COLUMNS]),
    }
    columns = []
    for name, service, types in sorted(observed_columns):
        data_type = _common_type(set(types), reserved_columns.get(name))
        stored_as = _match_trip_column(name, data_type, service)
        if stored_as:
            data_type = TRIP_COLUMNS[stored_as]
        else:
            stored_as = name
            while reserved_columns.get(
                stored_as, data_type
            ) != data_type or stored_as in source_names - {name}:
                stored_as += f"__{data_type}"
            reserved_columns[stored_as] = data_type
        columns.append(SourceColumn(service, name, stored_as, data_type))
    return columns


def source_column_name(stored_as: str) -> str:
    """Strip any type suffixes that :func:`resolve_source_columns` added to a column name."""
    return re.sub(f"(__({'|'.join(_ARROW_TYPES)}))+$", "", stored_as)


def _common_type(types: set[str], stored_type: str | None) -> str:
    if stored_type == "double" and types <= {"bigint"} or types == {"bigint", "double"}:
        return "double"
    return types.pop() if len(types) == 1 else "string"


def _match_trip_column(name: str, data_type: str, service: str) -> str | None:
    """Return the trip schema column that a source column maps to, if any."""
    spec = SERVICES[service]
    raw_to_trip = {raw: column for column, raw in raw_column_mapping(spec).items()}
    matches_other_service = (
        name not in raw_column_names(spec) and TRIP_COLUMNS.get(name) == data_type
    )
    return raw_to_trip.get(name, name if matches_other_service else None)


def read_trip_files(
    trip_files: DataFrame,
    report: DataFrame,
    columns: Iterable[str] = TRIP_COLUMNS,
    delivered: Sequence[SourceColumn] = (),
    zero_fill: bool = False,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Read the trip and ``delivered`` columns of files accepted by :func:`validate_trip_files`.

    ``zero_fill`` replaces missing values with zero in columns that are numeric in the source file.
    """
    extra_columns = [
        column for column in delivered if column.stored_as not in TRIP_COLUMNS
    ]
    types = {name: TRIP_COLUMNS[name] for name in columns}
    timestamp_columns = [name for name in types if types[name] == "timestamp_ntz"]
    types |= {column.stored_as: column.data_type for column in extra_columns}
    # Timestamps stored as strings go into temporary columns for Spark to parse.
    text_columns = {name: f"{name} as delivered text" for name in timestamp_columns}
    schema = pa.schema(
        {
            "file_path": pa.string(),
            "service": pa.string(),
            "has_passenger_count": pa.bool_(),
        }
        | {name: _ARROW_TYPES[data_type] for name, data_type in types.items()}
        | dict.fromkeys(text_columns.values(), pa.string())
    )
    read_file = partial(
        _read_file,
        schema=schema,
        others=extra_columns,
        texts=text_columns,
        zero_fill=zero_fill,
    )

    skipped_paths = broadcast_if_small(skipped_files(report).select("file_path"))
    file_slices = slice_files(
        trip_files.join(skipped_paths, "file_path", "left_anti"), slice_bytes
    )
    raw_trips = file_slices.mapInArrow(
        partial(_read_batches, read_file=read_file),
        from_arrow_schema(schema, prefer_timestamp_ntz=True),
    )
    trips = with_columns_evaluated_once(
        raw_trips,
        {
            n: F.coalesce(n, parse_timestamp(F.col(text_columns[n])))
            for n in timestamp_columns
        },
    )
    return trips.select(
        "file_path", "service", *map(column_named, types), "has_passenger_count"
    )


def _read_batches(
    batches: Iterable[pa.RecordBatch], read_file: partial
) -> Iterator[pa.RecordBatch]:
    """Read a task's files, combining small record batches into full-size ones."""
    buffer, buffered_rows = [], 0
    for file_slice, source in iter_open_files(batches):
        for batch in read_file(file_slice, pq.ParquetFile(source)):
            buffer.append(batch)
            buffered_rows += batch.num_rows
            if buffered_rows >= BATCH_ROWS:
                yield pa.concat_batches(buffer)
                buffer, buffered_rows = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _read_file(
    unit: dict,
    parquet: pq.ParquetFile,
    schema: pa.Schema,
    others: Sequence[SourceColumn],
    texts: Mapping[str, str],
    zero_fill: bool,
) -> Iterator[pa.RecordBatch]:
    raw_names = parquet.schema_arrow.names
    trip_to_raw = match_columns(raw_names, SERVICES[unit["service"]])
    stored_names = {c.name: c.stored_as for c in others if c.service == unit["service"]}
    projection = [
        (name, raw_name)
        for name, raw_name in trip_to_raw.items()
        if name in schema.names
    ]
    projection += [
        (stored_names[n.lower()], n)
        for n in sorted(raw_names)
        if n.lower() in stored_names
    ]
    constants = {
        "file_path": unit["file_path"],
        "service": unit["service"],
        "has_passenger_count": "passenger_count" in trip_to_raw,
        "source_file": unit["file_path"].rpartition("/")[2],
    }
    for batch in read_slice(
        parquet, unit, list({raw_name for _, raw_name in projection})
    ):
        arrays = {}
        for name, raw_name in projection:
            values = _normalize_array(
                batch.column(batch.schema.names.index(raw_name)), zero_fill
            )
            target = (
                texts.get(name, name)
                if infer_spark_type(values.type) != "timestamp_ntz"
                else name
            )
            # Leave a trip column null if its source type, such as a list, cannot be cast.
            with suppress(pa.ArrowNotImplementedError):
                values = _cast_array(values, schema.field(target).type)
                arrays[target] = (
                    pc.coalesce(arrays[target], values) if target in arrays else values
                )
        for name, value in constants.items():
            arrays.setdefault(name, pa.repeat(value, batch.num_rows))
        nulls = {
            data_type: pa.nulls(batch.num_rows, data_type)
            for data_type in set(schema.types)
        }
        yield pa.record_batch(
            [arrays.get(f.name, nulls[f.type]) for f in schema], schema=schema
        )


def _normalize_array(values: pa.Array, zero_fill: bool) -> pa.Array:
    """Decode dictionary arrays, replace NaN with null and optionally zero-fill numeric nulls."""
    if pa.types.is_dictionary(values.type):
        values = values.dictionary_decode()
    if infer_spark_type(values.type) == "double":
        values = values.cast(pa.float64(), safe=False)
        values = pc.if_else(pc.is_nan(values), None, values)
    is_numeric = infer_spark_type(values.type) in ("bigint", "double")
    return values.fill_null(0) if zero_fill and is_numeric else values


def _cast_array(values: pa.Array, target_type: pa.DataType) -> pa.Array:
    if pa.types.is_timestamp(target_type):
        local_times = (
            pc.local_timestamp(values) if getattr(values.type, "tz", None) else values
        )
        return local_times.cast(target_type, safe=False)
    return (
        _cast_to_string(values)
        if pa.types.is_string(target_type)
        else _cast_to_numeric(values, target_type)
    )


def _cast_to_string(values: pa.Array) -> pa.Array:
    """Cast values to strings, serializing nested values and non-UTF-8 bytes as JSON."""
    try:
        return values.cast(pa.string())
    except (pa.ArrowNotImplementedError, pa.ArrowInvalid):
        json_values = [json.dumps(value, default=str) for value in values.to_pylist()]
        return pc.if_else(values.is_valid(), pa.array(json_values, pa.string()), None)


def _cast_to_numeric(values: pa.Array, target_type: pa.DataType) -> pa.Array:
    """Cast to a numeric type; malformed strings, NaN and lossy integer casts become null."""
    if not (pa.types.is_integer(values.type) or pa.types.is_floating(values.type)):
        text = pc.ascii_trim_whitespace(values.cast(pa.string(), safe=False))
        values = pc.if_else(
            pc.match_substring_regex(text, f"^{DECIMAL_NUMBER}$"), text, None
        )
    if values.type == target_type and pa.types.is_integer(target_type):
        return values
    doubles = values.cast(pa.float64(), safe=False)
    converted = doubles.cast(target_type, safe=False)
    is_lossless = pc.equal(converted.cast(pa.float64(), safe=False), doubles)
    return pc.if_else(is_lossless, converted, None)
