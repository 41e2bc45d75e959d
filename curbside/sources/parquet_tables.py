"""Readers and idempotent writers for Parquet tables."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curbside.sources import storage

log = logging.getLogger(__name__)

BY_SERVICE_AND_YEAR = ("service", "year")
ROW_GROUP_ROWS = 2_000_000


def read_table(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a table, merging the schemas of its files unless ``schema`` is given.

    With an explicit schema, a missing table is returned as an empty DataFrame.
    """
    if schema is None:
        return spark.read.parquet(storage.escape_glob(path), mergeSchema=True)
    if not storage.exists(spark, path):
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).parquet(storage.escape_glob(path))


def read_folders(
    spark: SparkSession,
    path: str,
    folders: Sequence[str] = ("",),
    schema: StructType | str | None = None,
    **options: object,
) -> DataFrame:
    """Read a table or selected top-level ``folders``, with no listing or footer reads elsewhere."""
    reader = spark.read.options(mergeSchema=True, **options)
    if any(folders):
        reader = reader.option("basePath", path)
    paths = [storage.escape_glob(f"{path}/{folder}".rstrip("/")) for folder in folders]
    return (reader.schema(schema) if schema else reader).parquet(*paths)


def get_stored_types(
    spark: SparkSession, path: str, services: Iterable[str]
) -> dict[str, str]:
    """Return the column names and types stored in the given services' partitions."""
    folders = [f"service={name}" for name in services]
    folders = [
        folder for folder in folders if storage.find(spark, path, f"{folder}/year=*", 1)
    ]
    return dict(read_folders(spark, path, folders).dtypes) if folders else {}


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite an unpartitioned table and read it back."""
    df.write.parquet(path, mode="overwrite")
    return read_table(df.sparkSession, path, df.schema)


def overwrite_partitions(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    row_group_rows: int = ROW_GROUP_ROWS,
    **scope,
) -> DataFrame:
    """Overwrite the partitions selected by ``scope`` with ``df`` and read them back.

    ``scope`` maps partition columns to the values to overwrite, such as ``service=["green"]``;
    an omitted column matches all values. Rows outside the scope are not written and files outside
    it are not modified. New files are staged and swapped in when the job commits, so ``df`` may
    be derived from the target table.

    A partition with no new rows is truncated. However, if the last partition column is omitted
    from ``scope`` (e.g. year), a parent partition (e.g. a service) with no new rows at all is
    treated as missing input and preserved.

    Rows are not shuffled before writing: input files are monthly, so each task writes few years.
    """
    spark = df.sparkSession
    scope = {column: list(values) for column, values in scope.items()}
    files_before = _sample_file_per_partition(spark, path, partition_by, scope)
    options = {
        "partitionOverwriteMode": "dynamic",
        "parquet.block.row.count.limit": row_group_rows,
    }
    _filter_to_scope(df, scope).write.options(**options).partitionBy(
        *partition_by
    ).parquet(path, mode="overwrite")

    # A file left over from before the write marks a stale partition that received no new rows.
    files_after = (
        _sample_file_per_partition(spark, path, partition_by, scope)
        if files_before
        else set()
    )
    updated_parents = {file.rsplit("/", 2)[0] for file in files_after - files_before}
    for file in sorted(files_after & files_before):
        partition_dir = file.rpartition("/")[0]
        if (
            partition_by[-1] in scope
            or partition_dir.rpartition("/")[0] in updated_parents
        ):
            df.drop(*partition_by).limit(0).write.parquet(
                partition_dir, mode="overwrite"
            )
        else:
            log.warning("%s is kept, as there are no rows to replace it", partition_dir)
    return _filter_to_scope(read_table(spark, path, df.schema), scope)


def _filter_to_scope(df: DataFrame, scope: dict[str, list]) -> DataFrame:
    for column, values in scope.items():
        df = df.filter(F.col(column).isin(values))
    return df


def _sample_file_per_partition(
    spark: SparkSession, path: str, partition_by: Sequence[str], scope: dict[str, list]
) -> set[str]:
    def build_glob(column: str) -> str:
        values = ",".join(map(str, scope[column])) if column in scope else "*"
        return f"{column}={{{values}}}"

    partition_dirs = storage.find(spark, path, "/".join(map(build_glob, partition_by)))
    return {
        file
        for folder in partition_dirs
        for file in storage.find(spark, folder, "[!._]*", limit=1)
    }


def read_years(
    spark: SparkSession,
    path: str,
    years: Iterable[int],
    columns: Sequence[str],
    schema: StructType | None = None,
) -> DataFrame:
    """Read ``year`` and ``columns`` from a year-partitioned table, pruning all other years."""
    df = read_table(spark, path, schema)
    return _filter_to_scope(df, {"year": list(years)}).select("year", *columns)
