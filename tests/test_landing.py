"""Tests that landing jobs match a file-by-file reference, for archived and on-disk files."""

from __future__ import annotations

import io
import re
from collections import Counter, defaultdict
from datetime import datetime
from zoneinfo import ZoneInfo

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyarrow.fs import LocalFileSystem, SubTreeFileSystem
from pyspark.sql import functions as F

from curbside.operators.schema import detect_roles
from curbside.plans import landing, quality, zones
from curbside.sources.audit import _inspect_file, inspect_files
from curbside.sources.files import list_files
from curbside.sources.tables import load_yellow, scan_sound_files
from curbside.sources.trip_files import (
    read_trip_files,
    select_trip_files,
    validate_trip_files,
)
from tests import brute_force, odd_data
from tests.comparison import assert_same_rows, to_sorted_rows
from tests.odd_files import FILES, VALID_PARQUET, parquet, write_tree


def _make_landing_tables(files: dict[str, bytes]) -> dict[str, pa.Table]:
    return {
        "landing_files": pa.table(
            {"file_path": list(files), "file_bytes": files.values()}
        )
    }


@pytest.fixture(scope="module", params=["sample", "odd, packed", "odd, on disk"])
def delivery(request, tmp_path_factory):
    """Return a landing directory and a mapping of its file paths to their contents."""
    folder = tmp_path_factory.mktemp("landing")
    if request.param == "odd, packed":
        return odd_data.write_tables(folder, _make_landing_tables(FILES)), FILES
    if request.param == "odd, on disk":
        return write_tree(folder / "in [1]", FILES), FILES
    sample_dir = request.getfixturevalue("sample_dir")
    archive = pq.read_table(f"{sample_dir}/landing_files.parquet").to_pydict()
    return sample_dir, dict(zip(archive["file_path"], archive["file_bytes"]))


def test_audit_matches_reference(spark, delivery):
    folder, files = delivery
    assert_same_rows(landing.audit_files(spark, folder), brute_force.audit_files(files))


def test_footer_only_audit_matches_reference(spark, delivery):
    folder, files = delivery
    expected = [(*row[:3], None, *row[4:]) for row in brute_force.audit_files(files)]
    assert_same_rows(landing.audit_files(spark, folder, deep=False), expected)


def test_detects_column_roles(spark, delivery):
    folder, files = delivery
    expected = []
    for path, _, status, *_ in brute_force.audit_files(files):
        if status == "valid":
            roles = detect_roles(
                brute_force.read_footer(files[path]).schema.to_arrow_schema().names
            )
            expected.append(
                (path, *roles.values(), bool(roles["time"] and roles["zone"]))
            )
    assert_same_rows(landing.detect_column_roles(spark, folder), expected)


def test_detect_roles_uses_first_match_but_prefers_current_fare_name():
    columns = [
        "FareAmount",
        "DOLocationID",
        "DateTime_Pickup",
        "Location_PU",
        "FARE_AMOUNT",
    ]
    assert detect_roles(
        [*columns, "pickup_datetime", "PULocationID", "trip_distance_km"]
    ) == {
        "time": "DateTime_Pickup",
        "zone": "Location_PU",
        "distance": None,
        "fare": "FARE_AMOUNT",
    }


def test_storage_per_year(spark, delivery):
    folder, files = delivery
    sizes = defaultdict(list)
    for path, size, status, *_ in brute_force.audit_files(files):
        if status == "valid" and (year := re.search(r"\d{4}", path.split("/")[-1])):
            sizes[int(year[0])].append(size)
    expected = [
        (year, len(s), sum(s), sum(s) / 1073741824) for year, s in sizes.items()
    ]
    assert to_sorted_rows(landing.storage_per_year(spark, folder)) == sorted(expected)


def test_scan_handles_schema_drift(spark, delivery, caplog):
    folder, files = delivery
    expected = [
        (path, service, *trip)
        for path, service, table in brute_force.trip_files(files)
        for trip in brute_force.trips(service, table)
    ]
    assert_same_rows(landing.scan_drifting_files(spark, folder), expected)
    assert "unreadable" in caplog.text and "missing_column" in caplog.text

    expected_green = [row for row in expected if "green_tripdata_2021" in row[0]]
    assert_same_rows(
        landing.scan_drifting_files(spark, folder, ["green"], [2021]), expected_green
    )


def test_ingest_is_idempotent(spark, delivery, tmp_path):
    folder, files = delivery
    expected = [(*row[:4], len(row[4])) for row in brute_force.ingest(files)]
    for _ in range(2):
        assert_same_rows(
            landing.ingest_landing_files(spark, folder, str(tmp_path)), expected
        )
    counts = (
        spark.read.parquet(str(tmp_path / "trips")).groupBy("service", "year").count()
    )
    assert_same_rows(counts, [row[:3] for row in brute_force.curated_totals(files)])


def test_ingest_preserves_existing_trips_when_service_has_no_usable_files(
    spark, tmp_path
):
    name = "yellow_tripdata_2021-03.parquet"
    output = str(tmp_path / "out")
    landing.ingest_landing_files(
        spark, write_tree(tmp_path / "a", {name: VALID_PARQUET}), output
    )
    report = landing.ingest_landing_files(
        spark, write_tree(tmp_path / "b", {name: b""}), output
    )
    assert to_sorted_rows(report) == [(name, "yellow", "unreadable", 0, 0)]
    assert spark.read.parquet(f"{output}/trips").count() == 450


def test_lenient_ingest_allows_profiling_raw_trips(spark, tmp_path):
    warehouse = str(tmp_path / "out")
    landing.ingest_landing_files(
        spark, write_tree(tmp_path / "in", FILES), warehouse, strict=False
    )
    files = brute_force.trip_files(FILES)
    trips = [
        trip
        for _, service, table in files
        for trip in brute_force.trips(service, table)
    ]
    flags = quality.flag_trip_issues(spark, warehouse).select(
        "pickup_ts", "missing_pickup"
    )
    assert_same_rows(flags, [(trip[0], trip[0] is None) for trip in trips])
    profile = quality.quality_profile(spark, warehouse, services=["green"])
    assert to_sorted_rows(profile.select("year", "trip_count")) == [
        (2019, 1),
        (2021, 4),
    ]


def test_reads_trip_csv_exports(spark, delivery):
    folder, files = delivery
    assert_same_rows(
        landing.read_trip_csv(spark, folder), brute_force.parse_trip_exports(files)
    )


def test_reads_poi_lists(spark, delivery, caplog):
    folder, files = delivery
    assert_same_rows(
        landing.read_poi_lists(spark, folder), brute_force.parse_site_lists(files)
    )
    assert any(
        r.levelname == "ERROR" and "no coordinate" in r.message for r in caplog.records
    )


def test_listed_sites_are_assigned_to_zones(spark, tmp_path):
    tables = {
        "zone_shapes": odd_data.tables()["zone_shapes"],
        **_make_landing_tables(FILES),
    }
    counts = zones.listed_sites_per_zone(spark, odd_data.write_tables(tmp_path, tables))
    assert to_sorted_rows(counts) == [
        (1, "high_school", 1),
        (1, "museum", 1),
        (2, "museum", 1),
    ]


def test_skipped_files_report_is_not_truncated(spark, tmp_path, caplog):
    empty_files = {f"{n}/fhv_tripdata_2021-01.parquet": b"" for n in range(25)}
    folder = odd_data.write_tables(tmp_path, _make_landing_tables(empty_files))
    assert landing.scan_drifting_files(spark, folder, output_dir=folder).count() == 0
    assert spark.read.parquet(f"{folder}/skipped_files").count() == 25
    assert "25 files in all" in caplog.text


def test_scan_raises_but_ingest_succeeds_without_parquet_files(spark, tmp_path):
    folder = write_tree(tmp_path, {"a/notes.txt": b"none"})
    with pytest.raises(FileNotFoundError, match="no Parquet file"):
        landing.scan_drifting_files(spark, folder)
    assert landing.ingest_landing_files(spark, folder).count() == 0


def test_large_file_is_split_across_partitions_but_validated_as_a_whole(
    spark, tmp_path
):
    names = ["yellow_tripdata_2021-03.parquet", "bad/yellow_tripdata_2021-07.parquet"]
    folder = write_tree(tmp_path, {name: FILES[name] for name in names})
    files = select_trip_files(list_files(spark, folder))
    statuses = inspect_files(files, deep=True, slice_bytes=2000).select(
        "file_path", "status"
    )
    assert_same_rows(statuses, zip(names, ["valid", "corrupt"]))

    trips = read_trip_files(
        files, validate_trip_files(files, strict=True), slice_bytes=2000
    )
    rows = to_sorted_rows(trips.select("fare_amount", F.spark_partition_id()))
    assert sorted(fare for fare, _ in rows) == list(range(450))
    assert max(Counter(partition_id for _, partition_id in rows).values()) < 450


def test_tz_aware_and_nanosecond_timestamps_preserve_wall_clock_time(spark, tmp_path):
    noon = datetime(2021, 7, 1, 12, 0, 0, 5)
    content = parquet(
        pickup_datetime=[noon.replace(tzinfo=ZoneInfo("Asia/Tokyo"))],
        dropoff_datetime=pa.array([noon], "timestamp[ns]"),
    )
    folder = write_tree(tmp_path, {"fhv_tripdata_2021-07.parquet": content})
    trips = landing.scan_drifting_files(spark, folder).select("pickup_ts", "dropoff_ts")
    assert to_sorted_rows(trips) == [(noon, noon)]


def test_s3_files_are_listed_and_read_through_bucket_filesystem(
    spark, tmp_path, monkeypatch
):
    write_tree(
        tmp_path, {"bucket/in/a b/yellow_tripdata_2021-03.parquet": VALID_PARQUET}
    )
    fake_s3 = SubTreeFileSystem(str(tmp_path), LocalFileSystem())
    connections = {"s3://bucket/": (fake_s3, "bucket")}
    monkeypatch.setattr("curbside.sources.files._connections", connections)
    audit = inspect_files(list_files(spark, "s3a://bucket/in/"), deep=True)
    expected = [("a b/yellow_tripdata_2021-03.parquet", "valid", 450)]
    assert to_sorted_rows(audit.select("file_path", "status", "row_count")) == expected


@pytest.mark.parametrize("is_packed", [False, True])
def test_rejects_csv_export_with_mismatched_header(spark, tmp_path, is_packed):
    files = {"taxi_1.csv": b"tpep_pickup_datetime,trip_distance,fare_amount\n,2.5,11\n"}
    if is_packed:
        odd_data.write_tables(tmp_path, _make_landing_tables(files))
    else:
        write_tree(tmp_path, files)
    with pytest.raises(Exception, match="taxi_1.csv"):
        landing.read_trip_csv(spark, str(tmp_path)).collect()


class FlakyFile(io.BytesIO):
    """A valid Parquet file whose first `failures` reads raise a simulated I/O error."""

    def __init__(self, failures: int) -> None:
        super().__init__(VALID_PARQUET)
        self.failures = failures

    def read(self, size: int = -1) -> bytes:
        self.failures -= 1
        if self.failures >= 0:
            raise OSError("service unavailable")
        return super().read(size)


def test_storage_errors_do_not_mark_file_as_corrupt():
    file_slice = {"file_path": "a.parquet", "slice": 0, "slices": 1}
    assert _inspect_file(file_slice, FlakyFile(1), deep=True)["is_sound"]
    with pytest.raises(OSError, match="unavailable"):
        _inspect_file(file_slice, FlakyFile(99), deep=True)


def test_reads_column_added_in_later_files(spark, tmp_path):
    months = {
        "1": parquet(fare_amount=[1.0]),
        "2": parquet(fare_amount=[2.0], Airport_fee=[1.25]),
    }
    folder = write_tree(
        tmp_path, {f"yellow_trips.parquet/{m}.parquet": months[m] for m in months}
    )
    fees = load_yellow(spark, folder).select("fare_amount", "airport_fee")
    assert_same_rows(fees, [(1.0, None), (2.0, 1.25)])


def test_table_scan_skips_bad_files_entirely(spark, tmp_path, caplog):
    bad_files = {
        f"year=2020/{p[4:]}": content
        for p, content in FILES.items()
        if p.startswith("bad/")
    }
    hidden_files = {"_temporary/part.parquet": VALID_PARQUET, "_SUCCESS": b""}
    table_path = write_tree(
        tmp_path / "t",
        {"year=2021/part [0].parquet": VALID_PARQUET, **bad_files, **hidden_files},
    )
    assert to_sorted_rows(
        scan_sound_files(spark, table_path).groupBy("year").count()
    ) == [(2021, 450)]
    assert caplog.text.count("skipped") == 4
    with pytest.raises(FileNotFoundError, match="no readable"):
        scan_sound_files(spark, write_tree(tmp_path / "u", bad_files))
