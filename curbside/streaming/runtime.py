"""Helpers for starting streaming consumers and managing micro-batch state and output.

Each consumer stores its checkpoint, state and results in one output folder. When restarted on the
same folder, it resumes from its checkpoint.
"""

from __future__ import annotations

import math
import threading
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from curbside.sources import storage
from curbside.sources.parquet_tables import read_table, save_table
from curbside.workspace import materialize

# Spark's file source would otherwise ignore files that are a week older than the newest one.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}

# Process a backlog in chunks of about this size, so that a failure retries only one chunk.
BYTES_PER_BATCH = 16 * 1024**3
ROWS_PER_STEP = 100_000_000

# PySpark starts its callback server for the first consumer, and that setup is not thread-safe.
_callback_lock = threading.Lock()


def stream_table(
    spark: SparkSession,
    path: str,
    files_per_batch: int | None = None,
    schema: str | None = None,
    whole_backlog: bool = False,
) -> DataFrame:
    """Read a Parquet file or a growing folder as a stream, starting from the earliest file.

    With an explicit ``schema``, files are discovered recursively. Each batch is limited to
    ``files_per_batch`` files if given, else to ``BYTES_PER_BATCH`` unless ``whole_backlog`` is set.
    """
    if not storage.exists(spark, path):
        raise FileNotFoundError(f"no such file or folder: {path}")
    reader = spark.readStream.schema(schema or read_table(spark, path).schema)
    reader = reader.options(
        **UNLIMITED_FILE_AGE_OPTIONS, recursiveFileLookup=schema is not None
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    elif not whole_backlog:
        reader = reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)
    if storage.is_folder(spark, path):
        return reader.parquet(storage.escape_glob(path))
    # The file source accepts a single file only as a glob pattern.
    folder, _, name = storage.escape_glob(storage.qualify_path(spark, path)).rpartition(
        "/"
    )
    return reader.parquet(f"{folder}/{{{name}}}")


def start(
    writer: DataStreamWriter, output: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that triggers at the interval ``every``, or uses ``availableNow`` if unset."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{output}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output: str,
    every: str | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Run ``process_batch`` on each micro-batch. A failed batch is replayed with the same id."""
    with _callback_lock:
        writer = stream.writeStream.outputMode(mode).foreachBatch(process_batch)
    return start(writer, output, every)


def start_ordered_batches(
    stream: DataFrame,
    process_step: Callable[[DataFrame, int], None],
    output: str,
    every: str | None = None,
    least_steps: Callable[[int], int] = lambda row_count: 1,
) -> StreamingQuery:
    """Run ``process_step`` on checkpointed chunks of a stream, in ascending ``message_id`` order.

    Files may not be in that order, so each micro-batch is split by id range into at least
    ``least_steps(row_count)`` steps of up to about ``ROWS_PER_STEP`` rows. Steps are numbered
    across batches, and only an incomplete step is retried. It is an error for a message to arrive
    in a later batch than one with a higher id.
    """
    spark = stream.sparkSession

    def get_completed_steps(batch_id: int) -> list[tuple[int, int]]:
        """Return the step id and ``message_id`` high-water mark of a batch's completed steps."""
        markers = storage.find(spark, f"{output}/steps/{batch_id}", "step_*")
        return sorted(tuple(map(int, marker.split("_")[-2:])) for marker in markers)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        last_step_id, max_processed_id = max(
            get_completed_steps(batch_id - 1), default=(batch_id - 1, -(2**63) - 1)
        )
        batch = materialize(batch)
        message_id = F.col("message_id")
        row_count, min_id, max_id = batch.agg(
            F.count("*"), F.min(message_id), F.max(message_id)
        ).first()
        if row_count and min_id <= max_processed_id:
            raise ValueError(
                f"message {min_id} comes after message {max_processed_id}; files that were not written in "
                "the order of their messages must be taken without a limit per batch"
            )
        num_steps = max(math.ceil(row_count / ROWS_PER_STEP), least_steps(row_count), 1)
        for index in range(len(get_completed_steps(batch_id)), num_steps):
            first_id = last_id = max_processed_id
            if row_count:
                first_id = min_id + (max_id - min_id + 1) * index // num_steps
                last_id = min_id + (max_id - min_id + 1) * (index + 1) // num_steps - 1
            step_id = last_step_id + 1 + index
            process_step(
                (
                    batch.filter(message_id.between(first_id, last_id))
                    if num_steps > 1
                    else batch
                ),
                step_id,
            )
            storage.touch(spark, f"{output}/steps/{batch_id}/step_{step_id}_{last_id}")

    return start_foreach_batch(stream, process_batch, output, every)


def start_parquet_append(
    stream: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Append a stream to the Parquet table ``rows``, exactly once."""
    writer = stream.writeStream.format("parquet").option("path", f"{output}/rows")
    return start(writer, output, every)


def batch_writer(
    df: DataFrame, batch_id: int, partition_cols: Sequence[str] = ()
) -> DataFrameWriter:
    """Return an idempotent writer that adds a batch, or overwrites its partitions on a retry."""
    writer = df.withColumn("batch_id", F.lit(batch_id)).write.partitionBy(
        *partition_cols, "batch_id"
    )
    return writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")


class MicroBatchState:
    """Table-backed state passed from one micro-batch to the next.

    Spark's keyed state sends all rows for a key to one task, unsorted. A state table can instead be
    unioned with a batch, then partitioned and sorted like any other rows. Versions alternate
    between two slots, so a retried batch can still read the state it started from.
    """

    def __init__(
        self, spark: SparkSession, output: str, schema: StructType | str
    ) -> None:
        self._spark = spark
        self._folder = f"{output}/state"
        self._schema = schema

    def before(self, batch_id: float) -> DataFrame:
        """Return the latest state saved before ``batch_id``, or an empty DataFrame if none."""
        return read_table(self._spark, self._slot_before(batch_id), self._schema)

    def latest(self) -> DataFrame:
        """Return the most recently saved state."""
        return self.before(math.inf)

    def save(self, state: DataFrame, batch_id: int) -> DataFrame:
        """Save the state after a batch and return it as read back from storage."""
        slot = "b" if self._slot_before(batch_id).endswith("/a") else "a"
        saved = save_table(state, f"{self._folder}/{slot}")
        storage.touch(self._spark, f"{self._folder}/{slot}/_BATCH_{batch_id}")
        return saved

    def last_batch(self) -> int:
        """Return the id of the last batch that saved state, or -1 if there is none."""
        return max(self._slots(), default=-1)

    def _slots(self) -> dict[int, str]:
        markers = storage.find(self._spark, self._folder, "*/_BATCH_*")
        return {
            int(batch_id): slot
            for slot, batch_id in (m.rsplit("/_BATCH_", 1) for m in markers)
        }

    def _slot_before(self, batch_id: float) -> str:
        slots = {
            saved_id: slot
            for saved_id, slot in self._slots().items()
            if saved_id < batch_id
        }
        return slots[max(slots)] if slots else f"{self._folder}/none"
