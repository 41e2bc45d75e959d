"""Top pickup and dropoff zones, overall and at regular intervals over the trip history."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbside.functions.values import sum_or_zero
from curbside.operators.enrich import UNKNOWN
from curbside.operators.ordering import block_number, in_full_block, top_k_per_group
from curbside.workspace import materialize

ZONE_KEYS = ("zone_role", "locationid")
TRIPS_PER_BLOCK = 1000
TOP_K = 10

# An epoch is the unit of work. Its size limits a task's rows per zone and does not affect results.
BLOCKS_PER_EPOCH = 1024


def zone_visits(trips: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode each trip into a pickup and a dropoff row, with ``zone_role`` and ``locationid``."""
    zone_by_role = F.create_map(
        F.lit("pickup"), "pulocationid", F.lit("dropoff"), "dolocationid"
    )
    return trips.select(
        *keep_cols, F.explode(zone_by_role).alias("zone_role", "locationid")
    )


def rank_zones(counts: DataFrame, group_cols: Sequence[str], k: int) -> DataFrame:
    """Return the top ``k`` zones per group with ``zone_label``, breaking ties by ``first_seen``."""
    label = F.coalesce(F.col("locationid").cast("string"), F.lit(UNKNOWN))
    top_zones = top_k_per_group(
        counts, [F.desc("trip_count"), "first_seen"], k, group_cols
    )
    return top_zones.withColumn("zone_label", label)


def count_blocks(
    numbered_df: DataFrame,
    size: int = TRIPS_PER_BLOCK,
    prior_totals: DataFrame | None = None,
) -> DataFrame:
    """Compute each zone's ``trips`` and ``first_seen`` row per full ``block`` of ``size`` trips.

    Expects the output of :func:`number_rows`. Any ``prior_totals`` from :func:`zone_totals` become
    block 0, and new ``first_seen`` values are offset to sort after theirs.
    """
    blocks = (
        zone_visits(numbered_df, "row_no", "group_rows")
        .filter(in_full_block(size))
        .groupBy(*ZONE_KEYS, block_number("row_no", size).alias("block"))
        .agg(F.count("*").alias("trips"), F.min("row_no").alias("first_seen"))
    )
    if prior_totals is not None:
        offset = prior_totals.agg(F.zeroifnull(F.max("first_seen"))).first()[0]
        blocks = blocks.withColumn("first_seen", F.col("first_seen") + offset)
        blocks = blocks.unionByName(prior_totals.withColumn("block", F.lit(0)))
    return materialize(blocks)


def zone_totals(blocks: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate blocks into each zone's total ``trips`` and earliest ``first_seen``."""
    return blocks.groupBy(*ZONE_KEYS, *group_cols).agg(
        F.sum("trips").alias("trips"), F.min("first_seen").alias("first_seen")
    )


def running_top_zones(
    blocks: DataFrame,
    size: int = TRIPS_PER_BLOCK,
    k: int = TOP_K,
    epoch_size: int = BLOCKS_PER_EPOCH,
) -> DataFrame:
    """Return the cumulative top ``k`` pickup and dropoff zones after each block.

    Expects the output of :func:`count_blocks`. Running totals are computed in two stages: across
    epochs of ``epoch_size`` blocks (the ``era`` column), then within each epoch. This avoids
    processing a zone's entire history in one task.
    """
    block = F.col("block")
    prior_pickups = F.when(
        (block == 0) & (F.col("zone_role") == "pickup"), F.col("trips")
    )
    last_block, prior_trips = blocks.agg(
        F.zeroifnull(F.max(block)), sum_or_zero(prior_pickups)
    ).first()
    epoch_totals = zone_totals(
        blocks.withColumn("era", F.ceil(block / epoch_size)), "era"
    )
    epoch_end = F.col("era") * epoch_size
    epoch_blocks = F.sequence(
        epoch_end - epoch_size + 1, F.least(epoch_end, F.lit(last_block))
    )
    epoch_window = Window.partitionBy(*ZONE_KEYS, "era").orderBy("block")
    join_key = F.struct(*ZONE_KEYS, "block").alias("key")
    running_totals = (
        _find_top_k_candidates(epoch_totals, k, math.ceil(last_block / epoch_size))
        .withColumn("block", F.explode(epoch_blocks))
        .select("*", join_key)
        .join(blocks.select(join_key, "trips"), "key", "left")
        .withColumn(
            "trip_count",
            F.col("opening") + F.sum(F.zeroifnull("trips")).over(epoch_window),
        )
        .filter(F.col("trip_count") > 0)
        .withColumn("trips_seen", block * size + prior_trips)
    )
    return rank_zones(running_totals, ["trips_seen", "zone_role"], k).select(
        "trips_seen", "zone_role", "place", "locationid", "zone_label", "trip_count"
    )


def _find_top_k_candidates(
    epoch_totals: DataFrame, k: int, last_epoch: int
) -> DataFrame:
    """Find the zones that can reach the top ``k`` in each epoch, with their ``opening`` count.

    Counts never decrease, so a zone whose closing count is below the ``k``-th highest opening
    count cannot enter the top ``k`` during that epoch and is pruned.
    """
    zone_window = Window.partitionBy(*ZONE_KEYS).orderBy("era")
    rank_window = (
        Window.partitionBy("zone_role", "era")
        .orderBy(F.desc("opening"))
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    epoch_trips = F.when(F.col("each_era") == F.col("era"), F.col("trips")).otherwise(0)
    return (
        epoch_totals.withColumns(
            {
                "closing": F.sum("trips").over(zone_window),
                "first_seen": F.min("first_seen").over(zone_window),
                "idle_until": F.lead("era", 1, last_epoch + 1).over(zone_window) - 1,
            }
        )
        .withColumn("each_era", F.explode(F.sequence("era", "idle_until")))
        .withColumns(
            {"opening": F.col("closing") - epoch_trips, "era": F.col("each_era")}
        )
        .withColumn("bar", F.nth_value("opening", k).over(rank_window))
        .filter((F.col("era") > 0) & (F.col("closing") >= F.zeroifnull("bar")))
        .select(*ZONE_KEYS, "era", "opening", "first_seen")
    )
