"""Readers for raw text files: trip exports and ragged point-of-interest (POI) CSVs."""

from __future__ import annotations

import gzip
import io
import math
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.functions.file_names import file_name
from curbside.functions.geometry import parse_point
from curbside.functions.times import parse_timestamp
from curbside.functions.values import parse_number
from curbside.operators.schema import with_columns_evaluated_once
from curbside.sources.audit import SLICE_BYTES, slice_files
from curbside.sources.files import iter_open_files, spread

TRIP_EXPORT_NAME_PATTERN = r"(?s)\Ataxi_.*\.csv(\.gz)?\z"
TRIP_EXPORT_HEADER = "tpep_pickup_datetime,fare_amount"
TRIP_EXPORT_SCHEMA = "tpep_pickup_datetime string, fare_amount string"
POI_LIST_NAME_PATTERN = r"(?s)\Apoi_(.+)\.csv\z"

BLOCK_BYTES = 1024 * 1024


def read_text_lines(files: DataFrame, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """Read each non-empty data ``line`` and its ``header`` from plain or gzipped UTF-8 files.

    Large uncompressed files are split across tasks; each reads the lines that start in its slice.
    """
    file_slices = slice_files(files, slice_bytes)
    return file_slices.mapInArrow(
        _read_lines, "file_path string, header string, line string"
    )


def read_text_headers(files: DataFrame) -> DataFrame:
    """Read only the ``header`` of each file."""
    return spread(files).mapInArrow(_read_headers, "file_path string, header string")


def _open_text(file: dict, source: pa.NativeFile) -> tuple[str, io.BufferedIOBase]:
    """Return the file's first non-empty line and a stream positioned after it."""
    is_gzipped = file["file_path"].endswith(".gz")
    stream = gzip.GzipFile(fileobj=source) if is_gzipped else io.BufferedReader(source)
    lines = (line.decode("utf-8-sig", "replace") for line in iter(stream.readline, b""))
    return (
        next(
            filter(None, (x.removesuffix("\n").removesuffix("\r") for x in lines)), ""
        ),
        stream,
    )


def _iter_line_blocks(file_slice: dict, stream: io.BufferedIOBase) -> Iterator[bytes]:
    """Yield blocks of complete lines that start in the slice. Slice 0 reads a gzip file in full."""
    if isinstance(stream, gzip.GzipFile):
        start = 0
        end = math.inf if file_slice["slice"] == 0 else 0
    else:
        start, end = (
            file_slice["size_bytes"] * (file_slice["slice"] + n) // file_slice["slices"]
            for n in (0, 1)
        )
    if start > stream.tell():
        stream.seek(start - 1)
        stream.readline()
    while stream.tell() < end and (
        block := stream.read(min(BLOCK_BYTES, end - stream.tell()))
    ):
        yield block if block.endswith(b"\n") else block + stream.readline()


def _read_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for file_slice, source in iter_open_files(batches):
        header, stream = _open_text(file_slice, source)
        for block in _iter_line_blocks(file_slice, stream):
            text = (
                block.decode(errors="replace").replace("\r\n", "\n").removesuffix("\r")
            )
            lines = pc.split_pattern(text, "\n").values
            lines = lines.filter(pc.not_equal(lines, ""))
            constants = [
                pa.repeat(value, len(lines))
                for value in (file_slice["file_path"], header)
            ]
            yield pa.record_batch([*constants, lines], ["file_path", "header", "line"])


def _read_headers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        headers = [
            _open_text(file, source)[0] for file, source in iter_open_files([batch])
        ]
        yield batch.select(["file_path"]).append_column(
            "header", pa.array(headers, pa.string())
        )


def _filter_by_file_name(files: DataFrame, pattern: str) -> DataFrame:
    return files.filter(file_name(F.col("file_path")).rlike(pattern))


def read_trip_exports(files: DataFrame) -> DataFrame:
    """Read the ``taxi_*.csv[.gz]`` files in a file set into typed rows."""
    has_expected_header = F.lower(F.translate("header", '" ', "")) == TRIP_EXPORT_HEADER
    header_error = F.raise_error(
        F.concat("file_path", F.lit(" has an unexpected header"))
    )
    line = F.when(has_expected_header, F.col("line")).otherwise(header_error)
    fields = F.from_csv(line, TRIP_EXPORT_SCHEMA, {"escape": '"'})
    lines = read_text_lines(
        _filter_by_file_name(files, TRIP_EXPORT_NAME_PATTERN)
    ).withColumn("fields", fields)
    return _cast_export_fields(lines.select("file_path", "fields.*"))


def _cast_export_fields(df: DataFrame) -> DataFrame:
    """Parse each string field separately so a malformed value does not affect the others."""
    return df.select(
        "file_path",
        parse_timestamp(F.col("tpep_pickup_datetime"), " ").alias("pickup_ts"),
        parse_number(F.col("fare_amount")).alias("fare_amount"),
    )


def split_fields(line: Column, separator: str = ";") -> Column:
    """Split a line into an array of fields, ignoring quoted separators. Empty fields are null."""
    quoted_pattern = '"((?:[^"]++|"")*+)"'
    escaped_sep = "\\" + separator
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(separator)),
        F.lit(f"((?:{quoted_pattern})?[^{escaped_sep}]*+){escaped_sep}"),
    )

    def unquote(field: Column) -> Column:
        unquoted = F.replace(
            F.regexp_replace(field, rf"\A{quoted_pattern}", "$1"),
            F.lit('""'),
            F.lit('"'),
        )
        return F.when(field.startswith('"'), unquoted).otherwise(field)

    return F.transform(
        F.transform(raw_fields, unquote), lambda field: F.when(field != "", field)
    )


def read_ragged_csv(files: DataFrame, separator: str = ";") -> DataFrame:
    """Read each line's ``fields`` along with the column ``names`` from its file's header.

    Blank lines and lines with more fields than the header are skipped; shorter lines are kept.
    """
    lines = read_text_lines(files).filter(F.col("line").rlike(r"\S"))
    names, fields = (
        split_fields(F.col(column), separator) for column in ("header", "line")
    )
    return (
        with_columns_evaluated_once(lines, {"names": names, "fields": fields})
        .filter(F.size("fields") <= F.size("names"))
        .select("file_path", "names", "fields")
    )


def _has_column(name: str) -> Column:
    return F.array_position("names", name) > 0


def _get_field(name: str) -> Column:
    return F.get("fields", F.array_position("names", name).cast("int") - 1)


def _has_coordinates() -> Column:
    return _has_column("the_geom") | (
        _has_column("Longitude") & _has_column("Latitude")
    )


def read_site_lists(files: DataFrame) -> DataFrame:
    """Read sites from the ``poi_<category>.csv`` files that have coordinate columns."""
    geom_point = F.array(*parse_point(_get_field("the_geom")))
    lon_lat_point = F.array(
        parse_number(_get_field("Longitude")), parse_number(_get_field("Latitude"))
    )
    point = F.when(_has_column("the_geom"), geom_point).otherwise(lon_lat_point)
    return (
        read_ragged_csv(_filter_by_file_name(files, POI_LIST_NAME_PATTERN))
        .filter(_has_coordinates())
        .select(
            "file_path",
            F.regexp_extract(
                file_name(F.col("file_path")), POI_LIST_NAME_PATTERN, 1
            ).alias("category"),
            _get_field("NAME").alias("site_name"),
            point[0].alias("longitude"),
            point[1].alias("latitude"),
        )
    )


def lists_without_coordinates(files: DataFrame) -> DataFrame:
    """Return the POI files that lack coordinate columns, with the skip reason in ``status``."""
    return (
        read_text_headers(_filter_by_file_name(files, POI_LIST_NAME_PATTERN))
        .withColumn("names", split_fields(F.col("header")))
        .filter(~_has_coordinates())
        .select("file_path", F.lit("no coordinate columns").alias("status"))
    )
