"""Rolling statistics over large ordered datasets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbside.operators.ordering import SortOrder, block_number, number_rows

ROLLING_MEASURES = ("trip_distance", "passenger_count", "total_amount")
STATISTICS = {"mean": "double", "std": "double", "count": "int"}
WINDOW_ROWS = 100

# Chunk size, in windows. Limits how much of a group one task holds; does not affect results.
WINDOWS_PER_CHUNK = 32


def statistic_columns(measures: Sequence[str] = ROLLING_MEASURES) -> dict[str, str]:
    """Return the names and types of the columns that the rolling operators add."""
    return {
        f"{m}_{name}": data_type
        for m in measures
        for name, data_type in STATISTICS.items()
    }


def rolling_stats(
    numbered: DataFrame,
    by: Sequence[str],
    measures: Sequence[str],
    size: int = WINDOW_ROWS,
) -> DataFrame:
    """Add each measure's rolling mean, sample standard deviation and count per group.

    The window covers the last ``size`` rows. Expects the output of :func:`number_rows`. Groups
    are split into small, overlapping chunks, so no task has to hold an entire group.

    A sliding frame would re-aggregate ``size`` rows for every row. Instead, rows are divided into
    blocks of ``size``, so each window is a suffix (tail) of one block plus a prefix (head) of the
    next. Both are cumulative aggregates. Nothing is subtracted from them, so an extreme outlier
    causes no floating-point error after it leaves the window.
    """
    chunk_size = size * WINDOWS_PER_CHUNK
    chunk = block_number("row_no", chunk_size)
    last_chunk = F.when(
        F.col("row_no") + size - 1 > chunk * chunk_size, chunk + 1
    ).otherwise(chunk)
    block_window = Window.partitionBy("_chunk", *by, "_block").rowsBetween(
        Window.unboundedPreceding, 0
    )
    chunk_window = Window.partitionBy("_chunk", *by).orderBy("_block", "row_no")

    def build_cumulative_aggs(part: str, order: Column) -> dict[str, Column]:
        return {
            f"_{part}_{name}_{measure}": aggregate(measure).over(
                block_window.orderBy(order)
            )
            for measure in measures
            for name, aggregate in (("sum", F.sum), ("variance", F.var_pop))
        }

    tail_aggs = build_cumulative_aggs("tail", F.desc("row_no"))
    head_aggs = build_cumulative_aggs("head", F.asc("row_no"))
    return (
        numbered.withColumn("_chunk", F.explode(F.sequence(chunk, last_chunk)))
        .withColumn("_block", block_number("row_no", size))
        .repartition("_chunk", *by)
        .withColumns(tail_aggs)
        .withColumns(head_aggs)
        .withColumns(
            {name: F.lag(name, size - 1, 0.0).over(chunk_window) for name in tail_aggs}
        )
        .withColumns(
            {
                f"_oldest_{m}": F.lag(m, size - 1, 0.0).over(chunk_window)
                for m in measures
            }
        )
        .filter(F.col("_chunk") == chunk)
        .select(
            *numbered.columns,
            *(c for m in measures for c in _merge_partial_stats(m, size)),
        )
    )


def _merge_partial_stats(measure: str, size: int) -> list[Column]:
    """Merge a window's head and tail statistics (Chan, Golub and LeVeque, 1979)."""
    row_count = F.least("row_no", F.lit(size))
    head_count = (F.col("row_no") - 1) % size + 1
    tail_count = row_count - head_count

    def compute_moments(
        part: str, part_count: Column, value_column: str
    ) -> tuple[Column, Column]:
        variance = F.col(f"_{part}_variance_{measure}")
        mean = F.col(f"_{part}_sum_{measure}") / F.greatest(part_count, F.lit(1))
        # If all values are equal, use that value as the mean to avoid rounding error in the sum.
        return (
            F.when(variance == 0, F.col(value_column)).otherwise(mean),
            variance * part_count,
        )

    head_mean, head_m2 = compute_moments("head", head_count, measure)
    tail_mean, tail_m2 = compute_moments("tail", tail_count, f"_oldest_{measure}")
    weighted_delta = (tail_mean - head_mean) * (tail_count / row_count)
    m2 = head_m2 + tail_m2 + weighted_delta * (tail_mean - head_mean) * head_count
    return [
        (head_mean + weighted_delta).alias(f"{measure}_mean"),
        F.sqrt(m2 / F.greatest(row_count - 1, F.lit(1))).alias(f"{measure}_std"),
        row_count.cast("int").alias(f"{measure}_count"),
    ]


def number_readings(
    readings: DataFrame, by: Sequence[str], order: SortOrder
) -> DataFrame:
    """Number long-format rows (``measure``, ``value``), using a separate sequence for nulls."""
    flagged = readings.withColumn("is_present", F.col("value").isNotNull())
    return number_rows(flagged, order, [*by, "measure", "is_present"])


def rolling_stats_of_readings(
    numbered: DataFrame,
    by: Sequence[str],
    row_key: Sequence[str],
    measures: Sequence[str],
    size: int = WINDOW_ROWS,
) -> DataFrame:
    """Compute rolling statistics over non-null values and pivot to one row per ``row_key``.

    Expects the output of :func:`number_readings`. A null value gets null statistics.
    """
    stats = rolling_stats(numbered, [*by, "measure", "is_present"], ["value"], size)

    def pivot_stat(measure: str, statistic: str) -> Column:
        is_match = F.col("is_present") & (F.col("measure") == measure)
        return F.max(F.when(is_match, F.col(f"value_{statistic}"))).alias(
            f"{measure}_{statistic}"
        )

    return stats.groupBy(*row_key, *by).agg(
        *(pivot_stat(m, s) for m in measures for s in STATISTICS)
    )
