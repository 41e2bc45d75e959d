"""Scoped temporary views for Spark SQL queries."""

from __future__ import annotations

import threading

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


class NamedTables:
    """Context manager that drops and uncaches its temporary views on exit.

    View names are session-scoped, so any shadowed view is restored on exit, and a lock serializes
    ``with`` blocks across threads.
    """

    _turn = threading.RLock()

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._hidden: dict[str, DataFrame | None] = {}

    def __enter__(self) -> NamedTables:
        self._turn.acquire()
        return self

    def __exit__(self, *exc_info: object) -> None:
        try:
            for name in list(self._hidden):
                self.drop(name)
        finally:
            self._turn.release()

    def register(self, name: str, df: DataFrame, in_memory: bool = False) -> None:
        """Register a DataFrame as a temporary view; ``in_memory`` caches it on first use."""
        try:
            df.createTempView(name)
            self._hidden[name] = None
        except AnalysisException as error:
            if error.getCondition() != "TEMP_TABLE_OR_VIEW_ALREADY_EXISTS":
                raise
            self._hidden.setdefault(name, self._spark.table(name))
            df.createOrReplaceTempView(name)
        if in_memory:
            self._spark.catalog.cacheTable(name)

    def query(self, sql: str, **parameters: object) -> DataFrame:
        """Run SQL with ``:name`` parameters. The result stays valid after the views are dropped."""
        return self._spark.sql(sql, args=parameters or None)

    def drop(self, name: str) -> None:
        """Drop a view registered by this instance and restore any view it shadowed."""
        shadowed_view = self._hidden.pop(name)
        self._spark.catalog.dropTempView(name)
        if shadowed_view is not None:
            shadowed_view.createTempView(name)
