"""Read and write CSV with headers, preserving microseconds, quotes and whitespace on round trip."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from curbside.functions.values import any_of, column_named
from curbside.sources import storage
from curbside.workspace import run_concurrently

_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
WRITE_OPTIONS = {**_DIALECT, "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


def write_csv(
    df: DataFrame,
    path: str,
    by: Sequence[str] = (),
    gzip: bool = False,
    single_file: bool = False,
) -> None:
    """Overwrite a CSV dataset, partitioned by the ``by`` columns.

    ``single_file`` writes each partition in one task, so use it only when partitions are small enough.
    """
    if single_file:
        df = df.repartition(*by) if by else df.repartition(1)
    writer = df.write.options(**WRITE_OPTIONS, compression="gzip" if gzip else "none")
    writer.option("partitionOverwriteMode", "static").partitionBy(*by).csv(
        path, mode="overwrite"
    )


def write_report(
    df: DataFrame, path: str, sort_columns: Sequence[str], by: Sequence[str] = ()
) -> None:
    """Overwrite a human-readable report with one sorted CSV file per ``by`` partition."""
    repartitioned_df = df.repartition(*by) if by else df.repartition(1)
    write_csv(repartitioned_df.sortWithinPartitions(*by, *sort_columns), path, by)


def write_reports(
    spark: SparkSession,
    reports: Mapping[str, tuple[DataFrame, Sequence[str]]],
    output_dir: str,
    by: Sequence[str] = (),
) -> None:
    """Write reports concurrently. ``reports`` maps each name to a DataFrame and its sort columns."""

    def write(name: str) -> None:
        df, sort_columns = reports[name]
        write_report(df, f"{output_dir}/{name}", sort_columns, by)

    run_concurrently(spark, write, reports)


def has_line_breaks(df: DataFrame) -> bool:
    """Return whether any value contains a line break. Only string columns, if any, are scanned."""
    string_columns = [
        column_named(name) for name, data_type in df.dtypes if data_type == "string"
    ]
    return not df.filter(
        any_of(column.contains(char) for column in string_columns for char in "\r\n")
    ).isEmpty()


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Read plain or gzipped CSV with a header, inferring the schema if none is given.

    Large uncompressed files are splittable across tasks only when ``multi_line`` is False.
    """
    reader = spark.read.options(
        **_DIALECT, multiLine=multi_line, inferSchema=schema is None
    )
    return reader.csv(storage.escape_glob(path), schema=schema)
