"""Utilities for shared scratch storage and running independent Spark actions concurrently."""

from __future__ import annotations

import atexit
import logging
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from curbside.sources import storage

log = logging.getLogger(__name__)

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 16
JOB_ERRORS = (PySparkException, Py4JJavaError, ValueError)

ExceptionTypes = tuple[type[Exception], ...]
Item = TypeVar("Item")
Result = TypeVar("Result")

_setup_lock = threading.Lock()
_scratch_paths: ContextVar[list[str] | None] = ContextVar("scratch_paths", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    A local session without the setting gets a temporary folder for the life of the process.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    # Include the URI scheme so tasks that open files directly don't treat it as a local path.
    configured_dir = configured_dir and storage.qualify_path(spark, configured_dir)
    with _setup_lock:
        current_dir = sc.getCheckpointDir() or ""
        if configured_dir and not current_dir.startswith(configured_dir + "/"):
            sc.setCheckpointDir(configured_dir)
        elif not current_dir:
            sc.setCheckpointDir(_get_local_temp_dir(sc.master))
    return configured_dir or sc.getCheckpointDir()


def _get_local_temp_dir(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="curbside-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def resolve_output_dir(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the shared directory."""
    return (
        output_dir or f"{get_shared_dir(spark).rstrip('/')}/job-{uuid.uuid4().hex}"
    ).rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a reliable checkpoint, which survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a Parquet table in the shared directory.

    A checkpoint inherits its plan's size estimate, which compounds across iterative joins. A
    table has an accurate size, so Spark can decide whether to broadcast it automatically.
    """
    return _materialize_to_parquet(df, _scratch_paths.get())


def _materialize_to_parquet(
    df: DataFrame, scratch_paths: list[str] | None
) -> DataFrame:
    spark = df.sparkSession
    path = resolve_output_dir(spark)
    df.write.parquet(path)
    if scratch_paths is not None:
        scratch_paths.append(path)
    return spark.read.schema(df.schema).parquet(storage.escape_glob(path))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete only the tables that :func:`store` created within this context.

    Yields a function for storing results that must outlive the context.
    """
    outer_paths = _scratch_paths.get()
    inner_paths = []
    token = _scratch_paths.set(inner_paths)
    try:
        yield lambda result: _materialize_to_parquet(result, outer_paths)
    finally:
        _scratch_paths.reset(token)
        for path in inner_paths:
            storage.remove(spark, path)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``action`` on the items concurrently so that small Spark jobs share the cluster."""
    return [future.result() for future in run_as_futures(spark, action, items)]


def run_as_futures(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = MAX_CONCURRENT_ACTIONS,
) -> list[Future[Result]]:
    """Run ``action`` on each item in a thread pool and return completed futures in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        return [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]


def run_skipping_failures(
    spark: SparkSession,
    action: Callable[[str], Result],
    names: Iterable[str],
    skip_on: ExceptionTypes = JOB_ERRORS,
    report_to: str | None = None,
    together: bool = True,
) -> dict[str, Result]:
    """Run ``action`` for each name, concurrently or sequentially, and return results by name.

    Names that raise a ``skip_on`` exception are skipped, logged and written with their errors
    to the ``report_to`` table. If every name fails, the first error is raised instead.
    """
    errors = {}

    def try_action(name: str) -> dict[str, Result]:
        try:
            return {name: action(name)}
        except skip_on as error:
            log.error("%s is left out: %s", name, _summarize_error(error))
            errors[name] = error
            return {}

    outcomes = (
        run_concurrently(spark, try_action, names)
        if together
        else list(map(try_action, names))
    )
    if errors and not any(outcomes):
        raise next(iter(errors.values()))
    if report_to and (errors or storage.exists(spark, report_to)):
        rows = [(name, _summarize_error(error)) for name, error in errors.items()]
        failures_df = spark.createDataFrame(rows, "name string, error string").coalesce(
            1
        )
        failures_df.write.parquet(report_to, mode="overwrite")
    return {name: result for outcome in outcomes for name, result in outcome.items()}


def _summarize_error(error: Exception) -> str:
    return str(error).partition("\n\tat ")[0]
