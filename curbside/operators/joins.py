"""Lookup joins that broadcast the lookup table only when it is small enough."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.functions.values import column_named

# Broadcast threshold in rows. For narrow tables this is at most a few tens of megabytes.
BROADCAST_ROWS = 500_000


def broadcast_if_small(df: DataFrame, rows: int | None = None) -> DataFrame:
    """Add a broadcast hint if ``df`` is small enough, counting its rows unless ``rows`` is given.

    Larger tables are returned unchanged for a shuffle join, where adaptive query execution handles
    skewed keys. Materialize an expensive DataFrame first to avoid recomputing it for the count.
    """
    if rows is None:
        is_small = df.offset(BROADCAST_ROWS).isEmpty()
    else:
        is_small = rows <= BROADCAST_ROWS
    return F.broadcast(df) if is_small else df


def join_lookup(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left join a lookup table that is unique on ``key``, replacing columns of the same name."""
    lookup_cols = [name for name in lookup.columns if name != key]
    base_df = df.drop(*lookup_cols)
    # Each distinct key takes at least one byte, so the size in bytes is an upper bound on the row
    # count. This avoids a count job for small files.
    size_bytes = lookup._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    max_rows = size_bytes if size_bytes <= BROADCAST_ROWS else None
    joined = base_df.join(broadcast_if_small(lookup, max_rows), key, "left")
    return joined.select(*map(column_named, base_df.columns + lookup_cols))
