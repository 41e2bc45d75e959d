"""Online trip clustering per zone: leader clusters with idle timeouts and decaying micro-clusters.

A vector's cluster assignment depends on earlier vectors in its zone, so vectors are processed
sequentially within a zone while zones run in parallel. Spark sorts the saved clusters and new
vectors, and each task streams through them, keeping only clusters in memory. For decaying
clusters, each zone is further partitioned into independent bands of vectors.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import compress, groupby, islice, product, repeat
from operator import attrgetter, itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.streaming import StreamingQuery

from curbside.functions.times import from_micros, to_micros
from curbside.operators.joins import join_lookup, broadcast_if_small
from curbside.operators.ordering import running_maxima, running_sums
from curbside.operators.schema import union_all
from curbside.sources.parquet_tables import read_table, save_table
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

MICROS_PER_SECOND = 1_000_000
BATCH_ROWS = 10_000

# Chunk sizes for computing each zone's running clock (by message ID) and counts (by time).
_CHUNK_IDS = 1 << 20
_CHUNK_MICROS = 60 * MICROS_PER_SECOND

# Micro-clusters are looked up in a grid index. The search radius is padded for floating-point
# error, and cells are sized so that a search spans at most two cells per axis.
_GRID_AXES = ("trip_distance", "fare_amount", "minutes")
# The other two features have few distinct, round values, leaving gaps where a zone can be split.
_BAND_AXES = ("passenger_count", "tip_amount")
_SEARCH_RADIUS_FACTOR = 1.001
_CELL_SIZE_FACTOR = 2.01
_get_grid_coordinates = itemgetter(*map(VECTOR_COLUMNS.index, _GRID_AXES))

# A row is either a cluster (first message ID, last update time, weight and centroid) or a vector
# with its cluster's weight and the deltas to its zone's cluster and core counts. A core demotion
# is encoded as a vector row with a null message ID.
_ROW_SCHEMA = pa.schema(
    {
        "zone_key": pa.string(),
        "is_vector": pa.bool_(),
        "message_id": pa.int64(),
        "time": pa.int64(),
        "weight": pa.float64(),
        "cores": pa.int64(),
        "clusters": pa.int64(),
        **dict.fromkeys(VECTOR_COLUMNS, pa.float64()),
    }
)

Point = tuple[float, ...]
# Fields: (message_id, time, weight, cores, clusters).
Event = tuple[int | None, int, float | None, int, int]


@dataclass(eq=False, slots=True)
class _Cluster:
    opened_by: int
    time: int
    weight: float
    centre: Point

    def absorb(self, point: Point, weight: float, clock: int) -> None:
        # The incremental weighted mean avoids rounding drift when a value equals the coordinate.
        self.centre = tuple(
            [c + (x - c) / (weight + 1) for c, x in zip(self.centre, point)]
        )
        self.weight, self.time = weight + 1, clock


def _find_nearest_cluster(
    centroids: dict[_Cluster, Point], point: Point, radius: float
) -> _Cluster | None:
    """Return the cluster with the nearest centroid within ``radius``; ties go to the oldest."""
    distances = list(map(math.dist, centroids.values(), repeat(point)))
    min_distance = min(distances, default=math.inf)
    if min_distance > radius:
        return None
    return min(
        compress(centroids, map(min_distance.__eq__, distances)),
        key=attrgetter("opened_by"),
    )


class _LeaderZoneState:
    """Leader clustering state for one zone. Centroids are member means; idle clusters are evicted.

    Centroids and update times are mirrored in preallocated arrays for vectorized search.
    """

    def __init__(self, radius: float, idle_seconds: float) -> None:
        self.radius = radius
        self.idle = idle_seconds * MICROS_PER_SECOND
        self.clusters: list[_Cluster] = []
        self.centres = np.empty((1, len(VECTOR_COLUMNS)))
        self.times = np.empty(1, np.int64)
        self.all_seen_since = -math.inf

    def restore(self, cluster: _Cluster) -> None:
        if len(self.clusters) == len(self.times):
            self.centres, self.times = np.tile(self.centres, (2, 1)), np.tile(
                self.times, 2
            )
        self.clusters.append(cluster)
        self._note(len(self.clusters) - 1)

    def learn(self, message_id: int, point: Point, clock: int) -> list[Event]:
        deltas = self.centres[: len(self.clusters)] - point
        in_radius = (
            np.einsum("ij,ij->i", deltas, deltas)
            <= (self.radius * _SEARCH_RADIUS_FACTOR) ** 2
        )
        index_by_cluster = {
            self.clusters[index]: index for index in in_radius.nonzero()[0].tolist()
        }
        cluster = _find_nearest_cluster(
            {c: c.centre for c in index_by_cluster}, point, self.radius
        )
        if cluster is None:
            self.restore(_Cluster(message_id, clock, 1.0, point))
        else:
            cluster.absorb(point, cluster.weight, clock)
            self._note(index_by_cluster[cluster])
        if clock - self.all_seen_since > self.idle:
            self._drop_idle(clock)
        return []

    def finish(self) -> tuple[list[Event], Iterable[_Cluster]]:
        """Return an empty event list and the active clusters."""
        return [], self.clusters

    def _note(self, index: int) -> None:
        self.centres[index], self.times[index] = (
            self.clusters[index].centre,
            self.clusters[index].time,
        )

    def _drop_idle(self, clock: int) -> None:
        active_indices = np.flatnonzero(
            clock - self.times[: len(self.clusters)] <= self.idle
        )
        self.clusters = [self.clusters[index] for index in active_indices.tolist()]
        self.centres, self.times = (
            self.centres[active_indices],
            self.times[active_indices],
        )
        self.all_seen_since = int(self.times.min())


class _DecayZoneState:
    """Micro-cluster state for one zone, with weights that decay over time.

    Clusters are never evicted, so updates must avoid full scans: decay is applied lazily, and
    centroids are looked up in a grid index. Counts are not tracked here. Core promotions and
    demotions are emitted as events, which Spark sums across the zone.
    """

    def __init__(self, radius: float, core_weight: float, decay: float) -> None:
        self.radius = radius
        self.core_weight = core_weight
        self.decay = decay
        self.grid: dict[tuple, dict[_Cluster, Point]] = defaultdict(dict)
        self.changed: dict[_Cluster, None] = {}
        self.restored_cores: list[Event] = []

    def restore(self, cluster: _Cluster) -> None:
        self.grid[self._cell(cluster.centre)][cluster] = cluster.centre
        if cluster.weight >= self.core_weight:
            self.restored_cores.append((None, cluster.time, None, 1, 0))

    def learn(self, message_id: int, point: Point, clock: int) -> list[Event]:
        """Assign a vector to a cluster and return its event, preceded by any pending demotion."""
        search_radius = self.radius * _SEARCH_RADIUS_FACTOR
        candidates = {}
        for cell in product(
            *map(
                set,
                zip(
                    self._cell(point, -search_radius), self._cell(point, search_radius)
                ),
            )
        ):
            candidates.update(self.grid.get(cell, ()))
        cluster = _find_nearest_cluster(candidates, point, self.radius)
        events = []
        was_core = False
        is_new = cluster is None
        if is_new:
            cluster = _Cluster(message_id, clock, 1.0, point)
        else:
            weight = self._weight(cluster, clock)
            was_core = weight >= self.core_weight
            events = [] if was_core else self._fall(cluster)
            del self.grid[self._cell(cluster.centre)][cluster]
            cluster.absorb(point, weight, clock)
        self.grid[self._cell(cluster.centre)][cluster] = cluster.centre
        self.changed[cluster] = None
        core_delta = (cluster.weight >= self.core_weight) - was_core
        return [*events, (message_id, clock, cluster.weight, core_delta, int(is_new))]

    def finish(self) -> tuple[list[Event], Iterable[_Cluster]]:
        """Return restored cores' promotions, current cores' demotions and the changed clusters."""
        demotions = [
            event
            for cell in self.grid.values()
            for c in cell
            for event in self._fall(c)
        ]
        return self.restored_cores + demotions, self.changed

    def _cell(self, point: Point, offset: float = 0.0) -> tuple:
        distance, fare, minutes = _get_grid_coordinates(point)
        cell_size = self.radius * _CELL_SIZE_FACTOR
        return (
            (distance + offset) // cell_size,
            (fare + offset) // cell_size,
            (minutes + offset) // cell_size,
        )

    def _weight(self, cluster: _Cluster, clock: int) -> float:
        return cluster.weight * math.exp(
            -self.decay * ((clock - cluster.time) / MICROS_PER_SECOND)
        )

    def _fall(self, cluster: _Cluster) -> list[Event]:
        """Return a core's demotion event, assuming it receives no more vectors.

        The event time is the first microsecond at which its weight is below ``core_weight``.
        """
        if cluster.weight < self.core_weight or not self.decay:
            return []
        time = cluster.time + int(
            math.log(cluster.weight / self.core_weight) / self.decay * MICROS_PER_SECOND
        )
        while self._weight(cluster, time) >= self.core_weight:
            time += 1
        while self._weight(cluster, time - 1) < self.core_weight:
            time -= 1
        return [(None, time, None, -1, 0)]


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield each row as ``(zone_key, band, is_vector, message_id, time, weight, point)``."""
    metadata_columns = ("zone_key", "band", "is_vector", "message_id", "time", "weight")
    for batch in batches:
        names = metadata_columns + VECTOR_COLUMNS
        values = {
            name: batch[name].to_numpy(zero_copy_only=False).tolist() for name in names
        }
        points = zip(*(values[name] for name in VECTOR_COLUMNS))
        yield from zip(*(values[name] for name in metadata_columns), points)


def _process_bands(
    batches: Iterable[pa.RecordBatch], new_zone: Callable
) -> Iterator[tuple]:
    """Restore each band's state, process its vectors in order, and yield events and clusters."""
    null_point = (None,) * len(VECTOR_COLUMNS)
    for (zone_key, _), rows in groupby(_iter_rows(batches), key=itemgetter(0, 1)):
        state, clock = new_zone(), -math.inf
        for _, _, is_vector, message_id, time, weight, point in rows:
            clock = max(clock, time)
            if not is_vector:
                state.restore(_Cluster(message_id, time, weight, point))
                continue
            for event in state.learn(message_id, point, clock):
                yield zone_key, True, *event, *null_point
        events, clusters = state.finish()
        yield from ((zone_key, True, *event, *null_point) for event in events)
        for c in clusters:
            yield zone_key, False, c.opened_by, c.time, c.weight, None, None, *c.centre


def _run_task(
    batches: Iterable[pa.RecordBatch], new_zone: Callable
) -> Iterator[pa.RecordBatch]:
    rows = _process_bands(batches, new_zone)
    while chunk := list(islice(rows, BATCH_ROWS)):
        yield pa.record_batch(list(map(list, zip(*chunk))), schema=_ROW_SCHEMA)


def _update_clusters(df: DataFrame, new_zone: Callable) -> DataFrame:
    """Apply vectors to the clusters in their zone and band; return events and updated clusters."""
    return materialize(
        df.repartition("zone_key", "band")
        .sortWithinPartitions("zone_key", "band", "is_vector", "message_id")
        .mapInArrow(
            partial(_run_task, new_zone=new_zone), from_arrow_schema(_ROW_SCHEMA)
        )
    )


def _to_vector_rows(messages: DataFrame) -> DataFrame:
    return extract_trip_vectors(messages).select(
        "zone_key",
        F.lit(True).alias("is_vector"),
        "message_id",
        F.zeroifnull(to_micros(F.col("arrived_at"))).alias("time"),
        *VECTOR_COLUMNS,
    )


def start_leader_clusters(
    messages: DataFrame,
    output: str,
    radius: float = 10.0,
    idle_seconds: float = 3600.0,
    every: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that runs leader clustering on each zone's trips.

    Each trip is assigned to the nearest centroid within ``radius`` or creates a new cluster, after
    which idle clusters are evicted.
    """
    state = MicroBatchState(
        messages.sparkSession, output, from_arrow_schema(_ROW_SCHEMA)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        df = union_all([state.before(batch_id), batch_df]).withColumn("band", F.lit(0))
        active_clusters = _update_clusters(
            df, partial(_LeaderZoneState, radius, idle_seconds)
        )
        snapshot = active_clusters.select(
            F.col("message_id").alias("opened_by"),
            "zone_key",
            F.col("weight").cast("bigint").alias("member_count"),
            from_micros(F.col("time")).alias("last_seen"),
            *VECTOR_COLUMNS,
        )
        save_table(snapshot, f"{output}/current")
        state.save(active_clusters, batch_id)

    return start_ordered_batches(
        _to_vector_rows(messages), process_batch, output, every
    )


def read_latest_clusters(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest cluster snapshot written by :func:`start_leader_clusters`."""
    schema = "opened_by bigint, zone_key string, member_count bigint, last_seen timestamp_ntz"
    return read_table(spark, f"{output}/current", f"{schema}, {VECTOR_SCHEMA}")


def _flag_candidate_clusters(
    clusters: DataFrame,
    vectors: DataFrame,
    radius: float,
    core_weight: float,
    decay: float,
) -> DataFrame:
    """Add ``faded`` (the decayed weight) and ``in_play`` (whether the batch needs the cluster).

    A centroid moves only when assigned a vector, so an outlier with no nearby vectors remains an
    outlier and only needs to be counted. Cores are also flagged, as is the most recently updated
    cluster, which sets the zone's clock.
    """

    def get_cell_index(axis: str, offset: float = 0.0) -> Column:
        return F.floor((F.col(axis) + offset) / (radius * _CELL_SIZE_FACTOR))

    search_cells = vectors.select("zone_key", *_GRID_AXES)
    for axis in _GRID_AXES:
        bounds = F.array(
            get_cell_index(axis, -radius * _SEARCH_RADIUS_FACTOR),
            get_cell_index(axis, radius * _SEARCH_RADIUS_FACTOR),
        )
        search_cells = search_cells.withColumn(
            axis, F.explode(F.array_distinct(bounds))
        )
    search_cells = search_cells.distinct().select(
        "zone_key", F.array(*_GRID_AXES).alias("cell")
    )
    zone_clocks = clusters.groupBy("zone_key").agg(F.max("time").alias("clock"))
    idle_seconds = (F.col("clock") - F.col("time")) / MICROS_PER_SECOND
    is_core_candidate = F.col("faded") >= core_weight * (1 - 1e-9)
    return (
        join_lookup(clusters, zone_clocks, "zone_key")
        .withColumn("cell", F.array(*map(get_cell_index, _GRID_AXES)))
        .join(
            search_cells.withColumn("is_near", F.lit(True)),
            ["zone_key", "cell"],
            "left",
        )
        .withColumn("faded", F.col("weight") * F.exp(-decay * idle_seconds))
        .withColumn(
            "in_play",
            F.col("is_near").isNotNull() | is_core_candidate | (idle_seconds == 0),
        )
    )


def split_into_bands(df: DataFrame, radius: float) -> DataFrame:
    """Add a ``band`` key that partitions each zone so that no cluster can span two bands.

    A centroid stays within the range of its members, so rows separated by a gap wider than the
    radius on any axis (e.g. between integer passenger counts) can be clustered independently.
    """
    search_radius = radius * _SEARCH_RADIUS_FACTOR
    axis_window = Window.partitionBy("zone_key", "axis").orderBy("cell")
    cells = materialize(
        df.unpivot("zone_key", list(_BAND_AXES), "axis", "value")
        .groupBy(
            "zone_key", "axis", F.floor(F.col("value") / search_radius).alias("cell")
        )
        .agg(F.min("value").alias("low"), F.max("value").alias("high"))
        .withColumn(
            "after_gap", F.col("low") - F.lag("high").over(axis_window) > search_radius
        )
        .select(
            "zone_key",
            "axis",
            "cell",
            F.count_if("after_gap").over(axis_window).alias("gaps"),
        )
    )
    cell_count = cells.count()
    for axis in _BAND_AXES:
        axis_cells = cells.where(F.col("axis") == axis).drop("axis")
        axis_cells = axis_cells.withColumnRenamed("gaps", f"{axis}_gaps")
        df = df.withColumn("cell", F.floor(F.col(axis) / search_radius))
        df = df.join(broadcast_if_small(axis_cells, cell_count), ["zone_key", "cell"])
    gap_columns = [f"{axis}_gaps" for axis in _BAND_AXES]
    return df.withColumn("band", F.xxhash64(*gap_columns)).drop("cell", *gap_columns)


def _apply_zone_clock(df: DataFrame) -> DataFrame:
    """Set each vector's time to its zone's running maximum; cluster IDs precede vector IDs."""
    chunk = F.expr(f"message_id div {_CHUNK_IDS}")
    with_clock = running_maxima(
        df.withColumn("clock", F.col("time")),
        ["clock"],
        "zone_key",
        chunk,
        ["message_id"],
    )
    time = F.when(F.col("is_vector"), F.col("clock")).otherwise(F.col("time"))
    return with_clock.withColumn("time", time).drop("clock")


def _load_cluster_state(spark: SparkSession, output: str, batch_id: int) -> DataFrame:
    """Load the latest version of each cluster written before ``batch_id``."""
    schema = from_arrow_schema(_ROW_SCHEMA).add("batch_id", "integer")
    versions = read_table(spark, f"{output}/clusters", schema).where(
        F.col("batch_id") < batch_id
    )
    value_columns = [
        name for name in _ROW_SCHEMA.names if name not in ("zone_key", "message_id")
    ]
    latest_values = [F.max_by(name, "batch_id").alias(name) for name in value_columns]
    return versions.groupBy("zone_key", "message_id").agg(*latest_values)


def _compute_running_counts(events: DataFrame) -> DataFrame:
    """Compute the zone's core and outlier counts at each vector as running sums of events."""
    chunk = F.expr(f"time div {_CHUNK_MICROS}")
    order_by = ["time", F.asc_nulls_first("message_id")]
    events = events.select(
        "zone_key", "message_id", "time", "weight", "cores", "clusters"
    )
    running_totals = running_sums(
        events, ["cores", "clusters"], "zone_key", chunk, order_by
    )
    return running_totals.where(F.col("message_id").isNotNull()).select(
        "message_id",
        "zone_key",
        F.col("weight").alias("cluster_weight"),
        "cores",
        (F.col("clusters") - F.col("cores")).alias("outliers"),
    )


def start_decay_clusters(
    messages: DataFrame,
    output: str,
    radius: float = 0.5,
    core_weight: float = 5.0,
    decay: float = 0.001,
    min_weight: float = 0.0,
    every: str | None = None,
) -> StreamingQuery:
    """Count a zone's core and outlier micro-clusters after each trip (based on Cao et al., 2006).

    Weights decay by ``exp(-decay * seconds)``, and a core has a weight of at least ``core_weight``.
    All clusters are retained by default; a positive ``min_weight`` below 1 prunes decayed clusters
    between batches. Each batch appends only its changed clusters to the ``clusters`` table.
    """
    new_zone = partial(_DecayZoneState, radius, core_weight, decay)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        df = batch_df.withColumn("weight", F.lit(1.0))
        initial_counts = []
        # The first batch has no saved clusters to load or filter.
        if batch_id > 0:
            saved_clusters = _load_cluster_state(
                batch_df.sparkSession, output, batch_id
            )
            flagged_clusters = _flag_candidate_clusters(
                saved_clusters, batch_df, radius, core_weight, decay
            )
            retained_clusters = flagged_clusters.where(F.col("faded") >= min_weight)
            df = union_all(
                [
                    materialize(
                        retained_clusters.where("in_play").select(*_ROW_SCHEMA.names)
                    ),
                    batch_df,
                ]
            )
            aggregations = [F.count("*").alias("clusters"), F.min("time").alias("time")]
            initial_counts = [
                materialize(retained_clusters.groupBy("zone_key").agg(*aggregations))
            ]
        df = _update_clusters(_apply_zone_clock(split_into_bands(df, radius)), new_zone)
        counts = _compute_running_counts(
            union_all([df.where("is_vector"), *initial_counts])
        )
        batch_writer(counts, batch_id).parquet(f"{output}/counts")
        batch_writer(df.where("NOT is_vector"), batch_id).parquet(f"{output}/clusters")

    return start_ordered_batches(
        _to_vector_rows(messages), process_batch, output, every
    )


def read_cluster_counts(spark: SparkSession, output: str) -> DataFrame:
    """Read the core and outlier counts written by :func:`start_decay_clusters`."""
    schema = "message_id bigint, zone_key string, cluster_weight double, cores bigint, outliers bigint"
    return read_table(spark, f"{output}/counts", schema).drop("batch_id")
