"""Online k-means over the meter stream, training on each vector only once.

Plain mini-batch k-means (Sculley, 2010) cannot move a heavily weighted centre to a cluster that
appears late in the stream. Each update therefore also samples new seeds from its batch, weighted
by squared distance (Bahmani et al., 2012). Spark assigns the batch to the centres and seeds and
aggregates each cluster, and these few weighted points are then greedily merged back down to ``k``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from curbside.functions.values import sum_or_zero
from curbside.operators.schema import union_all
from curbside.streaming.messages import (
    VECTOR_COLUMNS,
    VECTOR_SCHEMA,
    extract_trip_vectors,
)
from curbside.streaming.runtime import (
    MicroBatchState,
    batch_writer,
    start_ordered_batches,
)
from curbside.workspace import materialize

NUM_CLUSTERS = 5
MIN_UPDATE_SIZE = 200
# A micro-batch with enough vectors is split into at least this many model updates.
UPDATES_PER_BATCH = 3
SEEDING_PASSES = 2

Position = tuple[float, ...]

_CENTRE_SCHEMA = pa.schema(
    {
        "cluster_id": pa.int32(),
        **dict.fromkeys(VECTOR_COLUMNS, pa.float64()),
        "weight": pa.int64(),
    }
)

# The state holds the centres, plus any vectors buffered until there are enough for an update.
_STATE_SCHEMA = f"cluster_id int, weight bigint, message_id bigint, {VECTOR_SCHEMA}"


class Centre(NamedTuple):
    """A cluster centre: the mean of ``weight`` vectors."""

    position: Position
    weight: int

    def merge(self, other: Centre) -> Centre:
        """Return the weighted mean of the two centres, with their combined weight."""
        weight = self.weight + other.weight
        coords = zip(self.position, other.position)
        return Centre(
            tuple(a + (b - a) * (other.weight / weight) for a, b in coords), weight
        )

    def merge_cost(self, other: Centre) -> float:
        """Return the square root of the increase in squared error from merging (Ward, 1963)."""
        weight_factor = self.weight * other.weight / (self.weight + other.weight)
        return math.sqrt(weight_factor) * math.dist(self.position, other.position)


def _nearest_position(positions: Sequence[Position]) -> Column:
    """Return the nearest position's squared distance and index as ``struct<error, index>``."""

    def candidate_sql(index: int, position: Position) -> str:
        error = " + ".join(
            f"pow({n} - ({v!r}D), 2)" for n, v in zip(VECTOR_COLUMNS, position)
        )
        return f"struct({error} AS error, {index} AS index)"

    candidates = ", ".join(
        candidate_sql(index, position) for index, position in enumerate(positions)
    )
    return F.expr(f"array_min(array({candidates}))")


def _sample_seeds(
    vectors: DataFrame, positions: list[Position], num_seeds: int
) -> list[Position]:
    """Sample seeds deterministically, weighted by squared distance to the nearest position."""
    weight = _nearest_position(positions)["error"] if positions else F.lit(1.0)
    uniform = (
        F.shiftrightunsigned(F.xxhash64("message_id", F.lit(len(positions))), 12) + 0.5
    ) / 2**52
    scored = vectors.withColumn("ticket", weight / -F.log(uniform))
    sampled = scored.orderBy(F.desc("ticket"), "message_id").limit(num_seeds)
    return [tuple(row) for row in sampled.select(*VECTOR_COLUMNS).collect()]


def _group_by_nearest(
    vectors: DataFrame, positions: Sequence[Position]
) -> dict[int, Centre]:
    """Assign vectors to their nearest position and return each cluster's centre by index."""
    # Clamp each mean to [min, max], since floating-point error in a long sum can push it outside.
    means = [
        F.greatest(F.least(F.avg(name), F.max(name)), F.min(name))
        for name in VECTOR_COLUMNS
    ]
    clusters = vectors.groupBy(_nearest_position(positions)["index"]).agg(
        F.count("*"), *means
    )
    return {
        index: Centre(tuple(mean), count)
        for index, count, *mean in sorted(clusters.collect())
    }


def _merge_to_k_centres(centres: Sequence[Centre], k: int) -> list[Centre]:
    """Repeatedly merge the lowest-cost pair of centres until at most ``k`` remain."""
    merged = list(centres)
    while len(merged) > k:
        pairs = combinations(range(len(merged)), 2)
        target, source = min(
            pairs, key=lambda pair: merged[pair[0]].merge_cost(merged[pair[1]])
        )
        merged[target] = merged[target].merge(merged[source])
        del merged[source]
    return merged


def learn(
    centres: Sequence[Centre], vectors: DataFrame, k: int = NUM_CLUSTERS
) -> list[Centre]:
    """Run one mini-batch update on ``vectors`` and return the updated centres."""
    updated = list(centres)
    positions = [centre.position for centre in centres]
    for _ in range(SEEDING_PASSES):
        seeds = _sample_seeds(vectors, positions, k)
        if not seeds:
            return updated
        positions += seeds
    for index, batch_centre in _group_by_nearest(vectors, positions).items():
        if index < len(centres):
            updated[index] = centres[index].merge(batch_centre)
        else:
            updated.append(batch_centre)
    return _merge_to_k_centres(updated, k)


def _centres_to_df(spark: SparkSession, centres: Sequence[Centre]) -> DataFrame:
    rows = [
        (index, *centre.position, centre.weight) for index, centre in enumerate(centres)
    ]
    records = [dict(zip(_CENTRE_SCHEMA.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, _CENTRE_SCHEMA)
    ).coalesce(1)


def _unpack_state(state: DataFrame) -> tuple[list[Centre], DataFrame]:
    """Split a saved state into its centres and its buffered vectors."""
    rows = (
        state.filter("cluster_id IS NOT NULL").select(*_CENTRE_SCHEMA.names).collect()
    )
    centres = [Centre(tuple(position), weight) for _, *position, weight in sorted(rows)]
    return centres, state.filter("cluster_id IS NULL").select(
        "message_id", *VECTOR_COLUMNS
    )


def start_kmeans(
    messages: DataFrame,
    output: str,
    k: int = NUM_CLUSTERS,
    min_update: int = MIN_UPDATE_SIZE,
    every: str | None = None,
) -> StreamingQuery:
    """Update the model and append it to ``centres`` whenever ``min_update`` vectors accumulate."""
    spark = messages.sparkSession
    state = MicroBatchState(spark, output, _STATE_SCHEMA)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        centres, buffered = _unpack_state(state.before(batch_id))
        vectors = buffered.unionByName(batch)
        if vectors.count() >= min_update:
            centres = learn(centres, vectors, k)
            vectors = vectors.limit(0)
            batch_writer(_centres_to_df(spark, centres), batch_id).parquet(
                f"{output}/centres"
            )
        state.save(union_all([_centres_to_df(spark, centres), vectors]), batch_id)

    def count_updates(row_count: int) -> int:
        return min(UPDATES_PER_BATCH, row_count // min_update)

    vectors = extract_trip_vectors(messages).select("message_id", *VECTOR_COLUMNS)
    return start_ordered_batches(vectors, process_batch, output, every, count_updates)


def finalize_centres(
    spark: SparkSession, output: str, k: int = NUM_CLUSTERS
) -> list[Centre]:
    """Run a final update on any buffered vectors, publish it, and return the centres.

    The update is not saved to state, so a resumed stream trains on those vectors exactly once,
    together with the next ones. If fewer than ``k`` distinct vectors were seen, the result is
    padded with zero-weight copies of the first centre.
    """
    state = MicroBatchState(spark, output, _STATE_SCHEMA)
    saved_centres, buffered = _unpack_state(state.latest())
    centres = learn(saved_centres, buffered, k)
    if centres != saved_centres:
        writer = batch_writer(_centres_to_df(spark, centres), state.last_batch() + 1)
        writer.parquet(f"{output}/centres")
    while 0 < len(centres) < k:
        centres.append(Centre(centres[0].position, weight=0))
    return centres


def evaluate(centres: Sequence[Centre], vectors: DataFrame) -> DataFrame:
    """Return each centre with its cluster size and sum of squared errors."""
    origin = (0.0,) * len(VECTOR_COLUMNS)
    nearest = _nearest_position([centre.position for centre in centres] or [origin])
    cluster_stats = materialize(
        vectors.select(F.inline(F.array(nearest)))
        .groupBy(F.col("index").alias("cluster_id"))
        .agg(F.count("*").alias("vector_count"), F.sum("error").alias("squared_error"))
    )
    return (
        _centres_to_df(vectors.sparkSession, centres)
        .drop("weight")
        .join(cluster_stats, "cluster_id", "left")
        .na.fill(0, ["vector_count", "squared_error"])
        .withColumn(
            "total_vectors", cluster_stats.agg(sum_or_zero("vector_count")).scalar()
        )
    )
