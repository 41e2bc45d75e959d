"""Column expressions that extract metadata from source file names."""

from __future__ import annotations

from collections.abc import Iterable
from os.path import commonprefix

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbside.functions.values import any_of
from curbside.services import SERVICES


def file_name(path: Column) -> Column:
    """Return the base name of a path (the part after the last slash)."""
    return F.substring_index(path, "/", -1)


def extract_service(name: Column) -> Column:
    """Extract the service from ``<service>_tripdata_*.parquet``; null for any other file name."""
    pattern = rf"(?s)\A({'|'.join(SERVICES)})_tripdata_.*\.parquet\z"
    return F.nullif(F.regexp_extract(name, pattern, 1), F.lit(""))


def extract_year(name: Column) -> Column:
    """Extract the first four consecutive digits as the year; null if there is no match."""
    return F.regexp_extract(name, r"\d{4}", 0).try_cast("int")


def contains_year(name: Column, years: Iterable[int]) -> Column:
    """Check whether the file name contains any of the given years."""
    year_strings = [str(year) for year in years]
    # Factor out the common prefix so the regex fails fast at most positions in the name.
    prefix = commonprefix(year_strings)
    suffixes = "|".join(
        year_string.removeprefix(prefix) for year_string in year_strings
    )
    return name.rlike(f"{prefix}(?:{suffixes})") if year_strings else F.lit(False)


def contains_loaded_year(name: Column, service: Column) -> Column:
    """Check whether the file name contains a year that is configured to load for its service."""
    return any_of(
        (service == spec.name) & contains_year(name, spec.years)
        for spec in SERVICES.values()
    )
