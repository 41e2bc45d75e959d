"""Row-by-row reference implementations of the jobs that cannot be expressed in SQL."""

from __future__ import annotations

import csv
import gzip
import io
import math
import re
from collections import defaultdict
from collections.abc import Iterator
from datetime import datetime
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

Files = dict[str, bytes]

PREFIXES = {"yellow": "tpep_", "green": "lpep_", "fhv": "", "fhvhv": ""}
FIRST_YEARS = {"yellow": 2012, "green": 2016, "fhv": 2016, "fhvhv": 2019}


def _try_or_none(action):
    try:
        return action()
    except (pa.ArrowException, OSError, ValueError, TypeError):
        return None


def number(value: object) -> float | None:
    result = _try_or_none(lambda: float(value))
    return result if result is not None and math.isfinite(result) else None


def time(value: object) -> datetime | None:
    if not isinstance(value, str):
        return value
    is_complete = re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d+)?", value)
    return _try_or_none(lambda: datetime.fromisoformat(value)) if is_complete else None


def zone(value: object) -> int | None:
    value = number(value)
    return int(value) if value is not None and value.is_integer() else None


def read_footer(content: bytes) -> pq.FileMetaData | None:
    return _try_or_none(lambda: pq.read_metadata(io.BytesIO(content)))


def read_table(content: bytes) -> pa.Table | None:
    table = _try_or_none(lambda: pq.ParquetFile(io.BytesIO(content)).read())
    return (
        None
        if table is None
        else table.rename_columns([n.lower() for n in table.column_names])
    )


def audit_files(files: Files) -> Iterator[tuple]:
    for path, content in files.items():
        if path.endswith(".parquet"):
            footer, error_status = read_footer(content), (
                "corrupt" if content else "empty"
            )
            statuses = [
                error_status if x is None else "valid"
                for x in (footer, read_table(content))
            ]
            counts = (footer.num_rows, footer.num_columns) if footer else (None, None)
            yield path, len(content), *statuses, *counts


def trip_files(files: Files) -> Iterator[tuple[str, str, pa.Table | None]]:
    for path, content in files.items():
        match = re.fullmatch(r"([a-z]+)_tripdata_.*\.parquet", path.split("/")[-1])
        if match and match[1] in PREFIXES:
            yield path, match[1], read_table(content)


def trips(service: str, table: pa.Table | None) -> Iterator[tuple]:
    pickup_col, dropoff_col = (
        f"{PREFIXES[service]}{end}_datetime" for end in ("pickup", "dropoff")
    )
    fare_col = "base_passenger_fare" if service == "fhvhv" else "fare_amount"
    if table is None or not {pickup_col, "pickup_datetime"} & set(table.column_names):
        return
    for row in table.to_pylist():
        yield (
            time(row.get(pickup_col, row.get("pickup_datetime"))),
            time(row.get(dropoff_col, row.get("dropoff_datetime"))),
            *(zone(row.get(name)) for name in ("pulocationid", "dolocationid")),
            *(
                number(row.get(n))
                for n in ("trip_distance", fare_col, "tip_amount", "passenger_count")
            ),
        )


def _valid_pickup_years(service: str, table: pa.Table) -> Iterator[int]:
    for pickup, dropoff, origin, destination, miles, fare, tip, passengers in trips(
        service, table
    ):
        if (
            pickup
            and dropoff
            and 0 < (dropoff - pickup).total_seconds() <= 86400
            and FIRST_YEARS[service] < pickup.year < 2025
            and (origin is None or origin != destination)
            and miles != 0
            and min(fare or 0, tip or 0) >= 0
            and (passengers or 0) <= 6
            and (passengers is not None or "passenger_count" not in table.column_names)
        ):
            yield pickup.year


def ingest(files: Files) -> Iterator[tuple[str, str, str, int, list[int]]]:
    """Yield (path, service, status, rows read, pickup years of valid rows) for each trip file."""
    for path, service, table in trip_files(files):
        required_cols = {
            f"{PREFIXES[service]}{end}_datetime" for end in ("pickup", "dropoff")
        }
        if not any(
            str(y) in path.split("/")[-1] for y in range(FIRST_YEARS[service], 2026)
        ):
            yield path, service, "out_of_range", 0, []
        elif table is None:
            yield path, service, "unreadable", 0, []
        elif not required_cols <= set(table.column_names):
            yield path, service, "missing_column", 0, []
        else:
            yield path, service, "ingested", table.num_rows, list(
                _valid_pickup_years(service, table)
            )


def curated_totals(files: Files) -> list[tuple]:
    sources = defaultdict(list)
    for path, service, _, _, years in ingest(files):
        for year in years:
            sources[service, year].append(path)
    return [(*key, len(paths), len(set(paths))) for key, paths in sources.items()]


def parse_trip_exports(files: Files) -> Iterator[tuple]:
    for path, content in files.items():
        if re.fullmatch(r"taxi_.*\.csv(\.gz)?", path.split("/")[-1]):
            text = (
                gzip.decompress(content) if path.endswith(".gz") else content
            ).decode()
            for fields in filter(None, csv.reader(text.splitlines()[1:])):
                yield path, time(fields[0]), number([*fields, None][1])


def parse_site_lists(files: Files) -> Iterator[tuple]:
    for path, content in files.items():
        match = re.fullmatch(r"poi_(.+)\.csv", path.split("/")[-1])
        if not (match and content):
            continue
        lines = [
            line for line in content.decode("utf-8-sig").splitlines() if line.strip()
        ]
        header, *records = csv.reader(lines, delimiter=";")
        for row in (
            dict(zip(header, fields))
            for fields in records
            if len(fields) <= len(header)
        ):
            if "the_geom" in header:
                pattern = r"POINT\s*\(\s*(-?\d+\.\d+)\s+(-?\d+\.\d+)\s*\)"
                point = [*re.findall(pattern, row.get("the_geom", "")), (None, None)][0]
            elif {"Longitude", "Latitude"} <= set(header):
                point = row.get("Longitude"), row.get("Latitude")
            else:
                break
            yield path, match[1], row.get("NAME") or None, *map(number, point)


def _group_vectors_by_zone(vectors: list[tuple]) -> Iterator[tuple[str, list[tuple]]]:
    """Group vectors by zone as (message ID, running max arrival time, point), in arrival order."""
    zones = defaultdict(list)
    for message_id, _, key, arrived_at, *point in sorted(vectors):
        current_ts = max(arrived_at, zones[key][-1][1]) if zones[key] else arrived_at
        zones[key].append((message_id, current_ts, np.array(point)))
    return iter(zones.items())


def _find_nearest_cluster(
    clusters: list[dict], point: np.ndarray, radius: float
) -> dict | None:
    distances = [np.linalg.norm(cluster["centre"] - point) for cluster in clusters]
    return (
        clusters[np.argmin(distances)]
        if distances and min(distances) <= radius
        else None
    )


def leader_clusters(vectors: list[tuple]) -> Iterator[tuple]:
    for key, history in _group_vectors_by_zone(vectors):
        clusters = []
        for message_id, current_ts, point in history:
            cluster = _find_nearest_cluster(clusters, point, 10)
            if cluster is None:
                clusters.append(cluster := {"id": message_id, "members": []})
            cluster["members"].append(point)
            cluster.update(centre=np.mean(cluster["members"], axis=0), seen=current_ts)
            clusters = [
                c for c in clusters if (current_ts - c["seen"]).total_seconds() <= 3600
            ]
        for c in clusters:
            yield c["id"], key, len(c["members"]), c["seen"], *c["centre"].tolist()


def _exact_mean(centroid: np.ndarray, weight: float, point: np.ndarray) -> np.ndarray:
    """Compute the new centroid with fractions so rounding error can't push it across the radius."""
    w = Fraction(weight)
    coord_pairs = zip(map(Fraction, centroid), map(Fraction, point))
    return np.array([float((c * w + x) / (w + 1)) for c, x in coord_pairs])


def decay_clusters(vectors: list[tuple]) -> Iterator[tuple]:
    for key, history in _group_vectors_by_zone(vectors):
        clusters, previous_ts = [], history[0][1]
        for message_id, current_ts, point in history:
            for cluster in clusters:
                cluster["weight"] *= math.exp(
                    -0.001 * (current_ts - previous_ts).total_seconds()
                )
            previous_ts = current_ts
            cluster = _find_nearest_cluster(clusters, point, 0.5)
            if cluster is None:
                clusters.append(cluster := {"centre": point, "weight": 0.0})
            weight = cluster["weight"]
            cluster.update(
                centre=_exact_mean(cluster["centre"], weight, point), weight=weight + 1
            )
            core_count = sum(c["weight"] >= 5 for c in clusters)
            yield message_id, key, weight + 1, core_count, len(clusters) - core_count
