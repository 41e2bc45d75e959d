"""Tests that curation loses no columns, files or stored trips. All input files are synthetic."""

from __future__ import annotations

import os
import re
from datetime import datetime
from math import nan
from pathlib import Path

import pyarrow as pa
from pyspark.sql import functions as F

from curbside.plans import enrichment, explore, ingest, landing, periods
from curbside.sources.audit import get_file_statuses
from curbside.sources.csv_tables import has_line_breaks, read_csv, write_csv
from curbside.sources.files import list_files
from curbside.sources.parquet_tables import read_table
from curbside.sources.text_files import read_text_lines
from tests import odd_data
from tests.comparison import assert_same_rows, to_sorted_rows
from tests.odd_files import VALID_PARQUET, START, parquet, times, write_tree

MARCH = "yellow_tripdata_2021-03.parquet"
APRIL = "yellow_tripdata_2021-04.parquet"
LOOKUP_TABLES = ("daily_weather", "holiday_dates", "poi_sites", "zone_shapes")


def write_files_with_lookups(folder: Path, files: dict[str, bytes]) -> str:
    write_tree(folder, files)
    return odd_data.write_tables(
        folder, {name: odd_data.tables()[name] for name in LOOKUP_TABLES}
    )


def test_all_source_columns_are_stored_and_counted(spark, tmp_path):
    edge_case_columns = {
        "Year": [1999, None],
        "a.b `c`": [[1], None],
        "mixed": [1.5, nan],
    }
    files = {
        f"a/{MARCH}": parquet(
            **times("tpep_", 2), MTA_tax=[0.5, nan], **edge_case_columns
        ),
        f"b/{MARCH}": parquet(
            **times("tpep_", 1), mta_tax=[2], mixed=["x"], VendorID=["1.5"]
        ),
        f"c/{MARCH}": parquet(
            **times("tpep_", 1), fare_amount=[-1.0], only_dropped=[1]
        ),
        "fhvhv_tripdata_2021-03.parquet": parquet(
            **times("", 1),
            base_passenger_fare=[7.0],
            fare_amount=[9.0],
            mta_tax=[START],
        ),
    }
    output = str(tmp_path / "out")
    coverage = landing.curated_column_coverage(
        spark, write_tree(tmp_path / "in", files), output
    )
    yellow = {"tpep_pickup_datetime": (3, None), "tpep_dropoff_datetime": (3, None)}
    yellow |= {
        "mta_tax": (2, 2.5),
        "year": (1, 1999),
        "a.b `c`": (1, None),
        "mixed": (2, None),
    }
    yellow |= {"vendorid": (0, None)}
    fhvhv = {
        "pickup_datetime": (1, None),
        "dropoff_datetime": (1, None),
        "mta_tax": (1, None),
    }
    fhvhv |= {"base_passenger_fare": (1, 7.0), "fare_amount": (1, 9.0)}
    expected = [("yellow", 2021, name, 3, *stats) for name, stats in yellow.items()]
    expected += [("fhvhv", 2021, name, 1, *stats) for name, stats in fhvhv.items()]
    assert_same_rows(coverage, expected)
    stored = read_table(spark, f"{output}/trips").filter("mixed IS NOT NULL")
    assert to_sorted_rows(stored.select("mixed", "year", "year__bigint")) == [
        ("1.5", 2021, 1999),
        ("x", 2021, None),
    ]


def test_streaming_ingest_preserves_values_when_column_type_changes(spark, tmp_path):
    for name, value in ((MARCH, 0.5), (APRIL, "half")):
        folder = write_tree(
            tmp_path / "in", {name: parquet(**times("tpep_", 1), mta_tax=[value])}
        )
        landing.stream_ingest_new_files(spark, folder, str(tmp_path / "out"))
    stored = read_table(spark, str(tmp_path / "out" / "trips")).select(
        "mta_tax", "mta_tax__string"
    )
    assert to_sorted_rows(stored) == [(0.5, None), (None, "half")]


def test_monthly_append_is_idempotent_and_leaves_existing_files_unchanged(
    spark, tmp_path
):
    folder = write_tree(tmp_path / "in", {MARCH: VALID_PARQUET})
    output = tmp_path / "out"
    landing.ingest_landing_files(spark, folder, str(output))
    mtimes = {
        file: file.stat().st_mtime_ns for file in (output / "trips").rglob("part-*")
    }
    duplicates = {
        name: pa.concat_arrays([column] * 2)
        for name, column in times("tpep_", 2).items()
    }
    late = parquet(**times("tpep_", 3, datetime(2020, 5, 1)))
    april = {
        f"a/{APRIL}": parquet(**duplicates, mta_tax=[0.5] * 4),
        f"b/{APRIL}": late,
        APRIL: b"",
    }
    write_tree(tmp_path / "in", {MARCH: b"no longer readable", **april})

    for attempt in range(3):
        report = landing.add_month_to_curated(spark, folder, str(output), "2021-04")
        assert to_sorted_rows(report.select("rows_kept", "status")) == [
            *[(0, "unreadable"), (3, "ingested"), (4, "ingested")]
        ]
        by_year = read_table(spark, f"{output}/trips").groupBy("year")
        counts = by_year.agg(F.count("*"), F.count("mta_tax"))
        assert to_sorted_rows(counts) == [(2020, 3, 0), (2021, 454, 4)]
        if attempt == 0:
            # Simulate a job interrupted between two partition commits.
            next(
                (output / "trips" / "service=yellow" / "year=2020").glob("part-*")
            ).unlink()
    assert landing.add_month_to_curated(spark, folder, str(output), "2021-05").isEmpty()
    assert mtimes == {file: file.stat().st_mtime_ns for file in mtimes}


def test_source_file_is_nullable_and_empty_input_preserves_trips(
    spark, empty_dir, tmp_path
):
    files = {
        f"yellow_trips.parquet/{name}": VALID_PARQUET
        for name in (MARCH, "part-0.parquet")
    }
    data_dir = write_tree(tmp_path / "in", files)
    output = str(tmp_path / "out")
    assert ingest.ingest_yellow_lenient(spark, data_dir).count() == 900
    ingest.ingest_trips_strict(spark, data_dir, output, ["yellow"])
    ingest.ingest_trips_strict(spark, empty_dir, output)
    enrichment.curate_and_enrich(spark, empty_dir, output)
    counts = read_table(spark, f"{output}/trips").groupBy("source_file").count()
    assert to_sorted_rows(counts) == [(MARCH, 450), (None, 450)]


def test_monthly_files_are_enriched_and_reported_end_to_end(spark, tmp_path):
    numeric_cols = {
        "PULocationID": [1.0, nan],
        "DOLocationID": [1.5, 2.0],
        "tip_amount": [None, 2.0],
    }
    files = {
        MARCH: parquet(
            **times("tpep_", 2),
            **numeric_cols,
            fare_amount=["9.5", "n/a"],
            Note=["a", None],
        ),
        f"old/{APRIL}": parquet(
            Pickup_DateTime=[datetime(2018, 5, 1)], FareAmount=[nan]
        ),
        "yellow_tripdata_2015-01.parquet": VALID_PARQUET,
        f"bad/{MARCH}": b"",
    }
    folder = write_tree(tmp_path / "in", files)
    output = str(tmp_path / "out")
    data_dir = write_files_with_lookups(tmp_path / "data", {})
    trips = enrichment.load_and_enrich_yellow_files(spark, data_dir, output, folder)
    columns = [
        "year",
        "pulocationid",
        "dolocationid",
        "fare_amount",
        "tip_amount",
        "extra_columns",
    ]
    assert to_sorted_rows(trips.select(columns)) == [
        (2018, None, None, None, None, ["fareamount", "pickup_datetime"]),
        (2021, 0, 2, None, 2.0, []),
        (2021, 1, None, 9.5, 0.0, ["note"]),
    ]
    assert trips.filter("is_museum_p").count() == 1
    assert to_sorted_rows(read_table(spark, f"{output}/skipped_files")) == [
        (f"bad/{MARCH}", "unreadable")
    ]

    report = periods.period_comparison_report(
        spark, data_dir, trips=f"{output}/yellow_enriched"
    )
    assert to_sorted_rows(report.select("trip_count", "tip_sum")) == [
        (1, 0.0),
        (2, 2.0),
    ]
    assert to_sorted_rows(
        periods.trips_by_hour(spark, output).select("trip_count")
    ) == [(1,), (2,)]


def test_enrichment_writes_nothing_without_usable_yellow_files(spark, tmp_path, caplog):
    folder = write_files_with_lookups(tmp_path / "in", {MARCH: b""})
    output = tmp_path / "out"
    assert (
        enrichment.load_and_enrich_yellow_files(spark, folder, str(output)).collect()
        == []
    )
    assert (
        "no usable" in caplog.text
        and "unreadable" in caplog.text
        and not output.exists()
    )


def test_enrichment_prunes_other_years_and_reports_all_skipped_files(
    spark, tmp_path, capsys
):
    parts = {f"year=2021/{n}.parquet": b"junk" for n in range(25)}
    parts |= {
        "year=2021/sound.parquet": VALID_PARQUET,
        "year=2020/corrupt.parquet": b"junk",
    }
    data_dir = write_files_with_lookups(
        tmp_path, {f"yellow_trips.parquet/{p}": parts[p] for p in parts}
    )
    job = enrichment.enrich_services_holiday_weather
    output = str(tmp_path / "out")
    assert job(spark, data_dir, output, ["yellow"], [2021]).count() == 450
    skipped = read_table(spark, f"{output}/skipped_files").select("file_path")
    assert_same_rows(skipped, [(path,) for path in list(parts)[:25]])

    enrichment._load_trips_from_valid_files(
        spark, data_dir, output, {"yellow": [2021]}, False
    )["yellow"].explain("formatted")
    assert re.search(r"PartitionFilters: .*year#\d+ = 2021", capsys.readouterr().out)


def test_file_is_revalidated_only_when_size_or_mtime_changes(spark, tmp_path):
    folder = tmp_path / "in"
    cache_path = str(tmp_path / "ledger")

    def write_and_validate(deep: bool, **files: tuple[bytes, int]) -> dict[str, str]:
        write_tree(folder, {name: content for name, (content, _) in files.items()})
        for name, (_, mtime) in files.items():
            os.utime(folder / name, (mtime, mtime))
        rows = to_sorted_rows(
            get_file_statuses(list_files(spark, str(folder)), deep, cache_path)
        )
        assert len(rows) == len(list(folder.iterdir()))
        return dict(rows)

    valid_files = dict.fromkeys("abc", (VALID_PARQUET, 1))
    zeros = bytes(len(VALID_PARQUET))
    assert write_and_validate(True, **valid_files) == dict.fromkeys("abc", "valid")
    assert write_and_validate(False, d=(VALID_PARQUET, 1)) == dict.fromkeys(
        "abcd", "valid"
    )
    # Corrupt all four files: "a" keeps its size and mtime, and "d" has only had a footer check.
    statuses = write_and_validate(
        True, a=(zeros, 1), b=(zeros, 2), c=(zeros[1:], 1), d=(zeros, 1)
    )
    assert (
        statuses
        == {"a": "valid", **dict.fromkeys("bcd", "corrupt")}
        == write_and_validate(True)
    )
    assert read_table(spark, cache_path).count() == 7


def test_large_text_file_is_split_across_partitions_without_losing_lines(
    spark, tmp_path
):
    lines = ["é" * (n % 7 + 1) + str(n) for n in range(300)]
    folder = write_tree(
        tmp_path, {"a.csv": "\r\n".join(["", "header", *lines]).encode()}
    )
    lines_df = read_text_lines(list_files(spark, folder), slice_bytes=9)
    rows = to_sorted_rows(lines_df.select("line", "header", F.spark_partition_id()))
    assert [row[:2] for row in rows] == [(line, "header") for line in sorted(lines)]
    assert len({row[2] for row in rows}) > 1


def test_csv_without_embedded_newlines_is_split_across_partitions(
    spark, tmp_path, configure
):
    source_df = spark.range(5000).withColumn("note", F.lit('a, "b"'))
    write_csv(source_df, str(tmp_path / "copy"), single_file=True)
    configure({"spark.sql.files.maxPartitionBytes": "10000"})
    csv_df = read_csv(
        spark, str(tmp_path / "copy"), source_df.schema, has_line_breaks(source_df)
    )
    assert csv_df.select(F.spark_partition_id()).distinct().count() > 5
    assert_same_rows(csv_df, source_df)


def test_adhoc_sql_result_is_not_materialized(spark, odd_dir):
    assert explore.adhoc_sql(spark, odd_dir, "SELECT * FROM trips").inputFiles()
