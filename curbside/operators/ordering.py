"""Ranking and row numbering that scale to heavily skewed keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbside.operators.joins import broadcast_if_small
from curbside.workspace import materialize

SortOrder = Sequence[Column | str]


def top_k_per_group(
    df: DataFrame, order_by: SortOrder, k: int, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their 1-based rank in ``place``.

    Each task keeps only its local top ``k`` per group before the shuffle.
    """
    candidates = df if group_cols else df.orderBy(*order_by).limit(k)
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return candidates.withColumn("place", rank).filter(F.col("place") <= k)


def number_rows(
    df: DataFrame, order_by: SortOrder, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add a consecutive, 1-based ``row_no`` within each group and the group size ``group_rows``.

    A window function would sort each group in a single task, so rows are range-partitioned to
    spread large groups over many partitions. Ties are broken by input partition ID, which is
    stable across task retries. Each partition is numbered locally, then offset by the group's row
    count in the preceding partitions. The partitioned data is checkpointed because the counts and
    the rows must come from the same partitioning.
    """
    partitioned_df = materialize(
        df.withColumn("_tie", F.spark_partition_id())
        .repartitionByRange(*group_cols, *order_by, "_tie")
        .drop("_tie")
        .sortWithinPartitions(*group_cols, *order_by)
        .withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_index": F.monotonically_increasing_id(),
            }
        )
    )
    group_window = Window.partitionBy(*group_cols)
    preceding_rows = F.sum("_rows").over(group_window.orderBy("_slice")) - F.col(
        "_rows"
    )
    join_key = F.struct(*group_cols, "_slice").alias("_run")
    offsets = materialize(
        partitioned_df.groupBy(*group_cols, "_slice")
        .agg(F.count("*").alias("_rows"), F.min("_index").alias("_first"))
        .select(
            join_key,
            (preceding_rows - F.col("_first") + 1).alias("_shift"),
            F.sum("_rows").over(group_window).alias("group_rows"),
        )
    )
    return (
        partitioned_df.select("*", join_key)
        .join(broadcast_if_small(offsets), "_run")
        .select(
            *df.columns,
            (F.col("_index") + F.col("_shift")).alias("row_no"),
            "group_rows",
        )
    )


def running_sums(
    df: DataFrame,
    columns: Sequence[str],
    group_col: str,
    chunk_id: Column,
    order_by: SortOrder,
) -> DataFrame:
    """Replace ``columns`` with their running sums per group.

    The columns must not contain nulls. See :func:`_running_aggregate`.
    """
    return _running_aggregate(
        df,
        columns,
        group_col,
        chunk_id,
        order_by,
        F.sum,
        lambda a, b: a + F.zeroifnull(b),
    )


def running_maxima(
    df: DataFrame,
    columns: Sequence[str],
    group_col: str,
    chunk_id: Column,
    order_by: SortOrder,
) -> DataFrame:
    """Replace ``columns`` with their running maxima per group. See :func:`_running_aggregate`."""
    return _running_aggregate(
        df, columns, group_col, chunk_id, order_by, F.max, F.greatest
    )


def _running_aggregate(
    df: DataFrame,
    columns: Sequence[str],
    group_col: str,
    chunk_id: Column,
    order_by: SortOrder,
    agg_func: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Compute a running aggregate in chunks, so that no task holds an entire group.

    Each chunk's running values are combined with the aggregate of all preceding chunks.
    ``chunk_id`` must be a number that is non-decreasing when rows are sorted by ``order_by``.
    """
    chunked_df = df.withColumn("_chunk", chunk_id)
    chunk_keys = [group_col, "_chunk"]
    preceding_window = (
        Window.partitionBy(group_col)
        .orderBy("_chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggs = F.struct(
        *(agg_func(name).over(preceding_window).alias(name) for name in columns)
    )
    prefix_df = (
        chunked_df.groupBy(*chunk_keys)
        .agg(*(agg_func(name).alias(name) for name in columns))
        .select(*chunk_keys, prefix_aggs.alias("_carry"))
    )
    chunk_window = Window.partitionBy(*chunk_keys).orderBy(*order_by)
    running_aggs = {
        name: combine(agg_func(name).over(chunk_window), F.col("_carry")[name])
        for name in columns
    }
    return (
        chunked_df.join(prefix_df, chunk_keys)
        .withColumns(running_aggs)
        .select(*df.columns)
    )


def sort_in_blocks(
    numbered_df: DataFrame,
    order_by: SortOrder,
    size: int,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Split each group into blocks of ``size`` rows by ``row_no`` and sort within each full block.

    Adds ``block_no`` and ``block_position``, and returns rows in that order across partitions.
    Rows in an incomplete final block are excluded.
    """
    block_window = Window.partitionBy(*group_cols, "block_no").orderBy(*order_by)
    return (
        numbered_df.filter(in_full_block(size))
        .withColumn("block_no", block_number("row_no", size))
        .repartitionByRange(*group_cols, "block_no")
        .withColumn("block_position", F.row_number().over(block_window))
    )


def block_number(index_col: str, size: int) -> Column:
    """Return the 1-based block number for the 1-based index in ``index_col``."""
    return F.expr(f"(`{index_col}` - 1) div {size:d} + 1")


def in_full_block(size: int) -> Column:
    """Return whether a numbered row is in one of its group's full blocks of ``size`` rows."""
    return F.col("row_no") <= F.col("group_rows") - F.col("group_rows") % size
