"""Tests for job output files and rerun behavior."""

from __future__ import annotations

import csv
import logging
import re
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from curbside.plans import (
    days,
    demand,
    enrichment,
    enrichment_sql,
    explore,
    formats,
    formats_sql,
    ingest,
    market,
    network,
    periods,
    quality,
)
from curbside.sources.csv_tables import read_csv, write_csv
from curbside.sources.parquet_tables import overwrite_partitions
from curbside.sources.tables import load_table
from curbside.sources.views import NamedTables
from tests import odd_data
from tests.comparison import assert_same_rows, to_sorted_rows, run_sql
from tests.odd_files import corrupt_last_row_group, write_tree


def list_data_files(directory: Path) -> set[str]:
    return {str(path.relative_to(directory)) for path in directory.rglob("part-*")}


def read_report_rows(report_dir: Path) -> list[dict]:
    """Read the rows of a report, which must be a single CSV file."""
    (file,) = report_dir.glob("*.csv")
    with file.open(newline="") as csv_file:
        return list(csv.DictReader(csv_file))


def write_tables_with_overrides(directory: Path, **overrides) -> str:
    return odd_data.write_tables(directory, odd_data.tables() | overrides)


@pytest.mark.parametrize(
    "job",
    [
        ingest.ingest_trips_strict,
        ingest.ingest_yellow_lenient,
        ingest.store_raw_trips,
        formats.export_period_csv,
        enrichment.enrich_services_holiday_weather,
        enrichment.enrich_poi_flags,
        enrichment.curate_and_enrich,
        market.daily_service_trips,
    ],
)
def test_rerun_is_idempotent_and_preserves_unrelated_files(
    spark, odd_dir, tmp_path, job
):
    (tmp_path / "notes.txt").write_text("kept")
    first_result = job(spark, odd_dir, str(tmp_path)).toArrow()
    assert_same_rows(job(spark, odd_dir, str(tmp_path)), first_result)
    assert (tmp_path / "notes.txt").read_text() == "kept"


def test_overwrite_partitions_limits_row_group_size(spark, tmp_path):
    df = spark.range(0, 2500, 1, 1).withColumn("year", F.lit(2020))
    overwrite_partitions(df, str(tmp_path), ["year"], row_group_rows=1000)
    (file,) = list_data_files(tmp_path)
    assert pq.read_metadata(tmp_path / file).num_row_groups == 3


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    df = spark.range(0, 8, 1, 4).withColumn(
        "year", (F.col("id") % 2 + 2020).cast("int")
    )
    before = overwrite_partitions(df, str(tmp_path), ["year"]).toArrow()
    failing_df = df.withColumn(
        "id", F.when(F.col("id") == 7, F.raise_error("stop")).otherwise(0)
    )
    with pytest.raises(Exception, match="stop"):
        overwrite_partitions(failing_df, str(tmp_path), ["year"])
    assert_same_rows(spark.read.parquet(str(tmp_path)), before)


def test_scoped_overwrite_clears_empty_partitions_and_preserves_others(spark, tmp_path):
    partition_cols = ["service", "year"]
    path = str(tmp_path)
    rows = [(1, "fhv", 2020), (2, "fhv", 2021), (3, "fhv", 2022), (4, "fhvhv", 2021)]
    schema = "id int, service string, year int"
    df = overwrite_partitions(spark.createDataFrame(rows, schema), path, partition_cols)
    others = {
        file
        for file in list_data_files(tmp_path)
        if "fhvhv" in file or "year=2020" in file
    }

    corrected_df = df.where("year <> 2021 OR service = 'fhvhv'").withColumn(
        "id", -F.col("id")
    )
    overwrite_partitions(
        corrected_df, path, partition_cols, service=["fhv"], year=[2021, 2022]
    )
    assert to_sorted_rows(spark.read.parquet(path)) == [
        (-3, "fhv", 2022),
        rows[0],
        rows[3],
    ]
    assert others < list_data_files(tmp_path)


def test_correction_rewrites_only_target_partition(spark, odd_dir, tmp_path):
    stored = to_sorted_rows(ingest.store_raw_trips(spark, odd_dir, str(tmp_path)))
    before = list_data_files(tmp_path)
    corrected = to_sorted_rows(
        ingest.rewrite_year_partition(spark, odd_dir, str(tmp_path), "fhv", 2024)
    )
    ((service, year, trip_count, invalid_count),) = set(stored) - set(corrected)
    assert set(corrected) - set(stored) == {
        (service, year, trip_count - invalid_count, 0)
    }
    assert before - list_data_files(tmp_path) == {
        f for f in before if "service=fhv/year=2024" in f
    }


def test_strict_ingest_keeps_all_columns_and_reports_each_file(
    spark, odd_dir, tmp_path
):
    green = odd_data.tables()["green_trips"]
    data_dir = write_tables_with_overrides(
        tmp_path, green_trips=green.append_column("Ehail", green["vendorid"])
    )
    n_valid = ingest.ingest_trips_strict(
        spark, data_dir, str(tmp_path / "out"), ["green"]
    ).count()
    stored = spark.read.parquet(
        str(tmp_path / "out" / "trips" / "service=green" / "year=2024")
    )
    assert {"ehail", "source_file", "total_amount", "store_and_fwd_flag"} <= set(
        stored.columns
    )

    report = read_report_rows(tmp_path / "out" / "cleaning_report")
    audit = {
        row[1]: row[2:]
        for row in to_sorted_rows(quality.cleaning_audit(spark, odd_dir))
    }
    assert sum(int(row["rows_kept"]) for row in report) == n_valid
    for row in report:
        assert tuple(map(int, list(row.values())[2:])) == audit[row["source_file"]]


def test_downstream_jobs_read_curated_table(spark, odd_dir, tmp_path, capsys):
    tables = odd_data.tables()
    lookups = {
        name: table for name, table in tables.items() if not name.endswith("_trips")
    }
    warehouse = odd_data.write_tables(tmp_path, lookups)
    curated_df = ingest.ingest_trips_strict(spark, odd_dir, warehouse)
    assert_same_rows(
        ingest.unify_trips(spark, warehouse).select(curated_df.columns), curated_df
    )
    assert (
        len(
            to_sorted_rows(
                demand.demand_split(spark, warehouse).select("service").distinct()
            )
        )
        == 4
    )
    count_df = explore.adhoc_sql(spark, warehouse, "SELECT count(*) FROM trips")
    assert to_sorted_rows(count_df) == [(curated_df.count(),)]

    days.top_holidays(spark, warehouse).explain("formatted")
    assert re.search(
        r"PartitionFilters: .*IN \(2018,2020,2022\)", capsys.readouterr().out
    )

    expected = run_sql(enrichment_sql.CURATE_AND_ENRICH, odd_dir)
    for _ in range(2):
        assert_same_rows(
            enrichment.curate_and_enrich(spark, warehouse, warehouse), expected
        )


def test_jobs_run_in_place_on_single_service_table(spark, odd_dir, tmp_path):
    lookups = {
        name: odd_data.tables()[name] for name in ("daily_weather", "holiday_dates")
    }
    data_dir = odd_data.write_tables(tmp_path, lookups)
    query = "SELECT count(*) FROM trips"
    ingest.store_raw_trips(spark, odd_dir, data_dir, ["green"])
    before = to_sorted_rows(explore.adhoc_sql(spark, data_dir, query))
    n_enriched = enrichment.enrich_services_holiday_weather(
        spark, data_dir, data_dir
    ).count()
    assert (
        to_sorted_rows(explore.adhoc_sql(spark, data_dir, query))
        == before
        > [(n_enriched,)]
    )

    n_valid = ingest.ingest_trips_strict(spark, data_dir, data_dir).count()
    assert (
        sum(
            int(row["rows_kept"])
            for row in read_report_rows(tmp_path / "cleaning_report")
        )
        == n_valid
    )
    assert to_sorted_rows(
        market.monthly_market_share(spark, data_dir).agg(F.sum("total"))
    ) == [(n_valid,)]


@pytest.mark.parametrize(
    "job", [formats.export_period_csv, ingest.scan_year_partitions]
)
def test_raw_jobs_accept_legacy_column_names_and_string_timestamps(
    spark, odd_dir, tmp_path, job
):
    yellow = odd_data.tables()["yellow_trips"]
    ts_col = yellow["tpep_pickup_datetime"].cast("string").fill_null("junk")
    legacy = yellow.drop_columns("tpep_pickup_datetime").append_column(
        "Pickup_DateTime", ts_col
    )
    assert_same_rows(
        job(spark, write_tables_with_overrides(tmp_path, yellow_trips=legacy)),
        job(spark, odd_dir),
    )


def test_lookup_tables_load_from_csv(spark, odd_dir, tmp_path):
    tables = dict(odd_data.tables())
    for name in ("daily_weather", "holiday_dates"):
        lookup = tables.pop(name).to_pandas().rename(columns=str.upper)
        lookup.to_csv(tmp_path / f"{name}.csv", index=False)
    trips = enrichment.enrich_yellow_holiday_weather(
        spark, odd_data.write_tables(tmp_path, tables)
    )
    assert_same_rows(
        trips, run_sql(enrichment_sql.ENRICH_YELLOW_HOLIDAY_WEATHER, odd_dir)
    )


def test_lenient_ingest_without_usable_input_writes_nothing(
    spark, empty_dir, tmp_path, caplog
):
    assert ingest.ingest_yellow_lenient(spark, empty_dir, str(tmp_path)).count() == 0
    assert "no usable" in caplog.text and not list(tmp_path.iterdir())


def test_enriching_one_year_preserves_other_partitions(spark, odd_dir, tmp_path):
    job = enrichment.enrich_yellow_holiday_weather
    assert job(
        spark, odd_dir, str(tmp_path), [1999]
    ).count() == 0 and not list_data_files(tmp_path)
    total = job(spark, odd_dir, str(tmp_path), [2020, 2021]).count()
    before = list_data_files(tmp_path)
    job(spark, odd_dir, str(tmp_path), [2021])
    assert before & list_data_files(tmp_path) == {
        file for file in before if "year=2020" in file
    }
    assert spark.read.parquet(str(tmp_path / "yellow_enriched")).count() == total


@pytest.mark.parametrize(
    ("service", "year"), [("purple", 2020), ("fhvhv", 2018), ("green", 2026)]
)
def test_enrichment_rejects_unavailable_service_or_year(spark, odd_dir, service, year):
    with pytest.raises(ValueError, match=service):
        enrichment.enrich_services_holiday_weather(
            spark, odd_dir, None, [service], [year]
        )


@pytest.mark.parametrize(
    "job", [enrichment.enrich_services_holiday_weather, enrichment.enrich_poi_flags]
)
def test_enrichment_skips_and_reports_bad_input_files(
    spark, odd_dir, tmp_path, caplog, job
):
    tables = {
        name: table
        for name, table in odd_data.tables().items()
        if name != "yellow_trips"
    }
    valid = Path(odd_dir, "yellow_trips.parquet").read_bytes()
    # Simulate empty, truncated and corrupt files alongside a valid one.
    parts = {"0": b"", "1": valid[:99], "2": corrupt_last_row_group(valid), "3": valid}
    write_tree(
        tmp_path,
        {f"yellow_trips.parquet/{n}.parquet": part for n, part in parts.items()},
    )
    result = job(spark, odd_data.write_tables(tmp_path, tables))
    assert_same_rows(
        result, run_sql(getattr(enrichment_sql, job.__name__.upper()), odd_dir)
    )
    assert "0.parquet: empty" in caplog.text and "2.parquet: corrupt" in caplog.text


def test_table_check_reports_schema_and_rows(spark, odd_dir, caplog):
    with caplog.at_level(logging.INFO, "curbside"):
        enrichment.enriched_table_check(spark, odd_dir)
    assert "is_holiday:boolean" in caplog.text and caplog.text.count("Row(") == 5


def test_quality_profile_skips_corrupt_and_empty_services(spark, tmp_path, caplog):
    data_dir = write_tables_with_overrides(
        tmp_path, fhv_trips=odd_data.tables()["fhv_trips"][:0]
    )
    (tmp_path / "green_trips.parquet").write_bytes(b"made-up junk, not Parquet")
    profile = quality.quality_profile(spark, data_dir, str(tmp_path / "out"))
    assert to_sorted_rows(profile.select("service").distinct()) == [
        ("fhvhv",),
        ("yellow",),
    ]
    assert "green is left out" in caplog.text and "fhv has no trips" in caplog.text

    years = [
        row["year"]
        for row in read_report_rows(tmp_path / "out" / "summary" / "service=yellow")
    ]
    worst_issues = read_report_rows(
        tmp_path / "out" / "worst_issues" / "service=yellow"
    )
    assert years == sorted(years) and len(worst_issues) == 5 * len(years)


def test_yearly_report_resolves_aliases_and_skips_service_without_zone(
    spark, tmp_path, caplog
):
    tables = odd_data.tables()
    legacy_names = {"fare_amount": "FareAmount", "pulocationid": "Pickup.Location"}
    data_dir = write_tables_with_overrides(
        tmp_path,
        green_trips=tables["yellow_trips"].rename_columns(legacy_names),
        fhv_trips=tables["fhv_trips"].drop_columns("pulocationid"),
    )
    report = explore.service_yearly_report(spark, data_dir, str(tmp_path / "out"))
    green, yellow = (
        report.where(F.col("service") == name) for name in ("green", "yellow")
    )
    assert_same_rows(green.drop("service"), yellow.drop("service"))
    assert "fhv is left out" in caplog.text
    for name in ("yearly", "monthly", "top_pickup_zones"):
        assert read_report_rows(tmp_path / "out" / name / "service=fhvhv")


def test_similarity_reports_a_service_without_data(spark, tmp_path, caplog):
    data_dir = write_tables_with_overrides(
        tmp_path, fhv_trips=odd_data.tables()["fhv_trips"][:0]
    )
    pairs = to_sorted_rows(
        explore.service_similarity(spark, data_dir, str(tmp_path / "out"))
    )
    assert (
        pairs[0] == ("fhv", "fhvhv", 0, None, None)
        and "fhv has no trips" in caplog.text
    )
    matrix = {
        row["service"]: row
        for row in read_report_rows(tmp_path / "out" / "correlation_matrix")
    }
    assert float(matrix["yellow"]["green"]) == pytest.approx(pairs[-1][3])
    assert float(matrix["green"]["green"]) == pytest.approx(1)
    assert len(read_report_rows(tmp_path / "out" / "zone_overlaps")) == 6


def test_period_report_matches_standalone_jobs(spark, tmp_path):
    """The report matches the standalone jobs for trips that lenient ingestion leaves unchanged."""
    cleaned = ingest.ingest_yellow_lenient(
        spark, write_tables_with_overrides(tmp_path / "raw")
    ).drop("year")
    trips = cleaned.withColumn("source_file", F.lit("yellow_tripdata_2020")).toArrow()
    data_dir = write_tables_with_overrides(tmp_path / "in", yellow_trips=trips)
    periods.period_comparison_report(spark, data_dir, str(tmp_path))
    jobs_by_output = {
        "hourly": [
            periods.trips_by_hour,
            periods.congestion_by_hour,
            periods.hourly_temp_fare,
        ],
        "densities": [periods.tip_density, periods.congestion_density],
        "rate_codes": [periods.fare_by_rate_code],
        "monthly_revenue": [periods.revenue_composition],
        "daily": [periods.daily_holiday_volume, periods.daily_rain_volume],
        "poi_shares": [periods.poi_trip_share],
    }
    for name, jobs in jobs_by_output.items():
        written_df = spark.read.csv(str(tmp_path / name), header=True)
        for df in (job(spark, data_dir) for job in jobs):
            assert_same_rows(
                written_df.select([F.col(c).cast(t) for c, t in df.dtypes]), df
            )


def test_market_job_writes_sorted_counts_and_summaries(spark, odd_dir, tmp_path):
    market.daily_market_share(spark, odd_dir, str(tmp_path))
    dates = spark.read.parquet(str(tmp_path / "daily_service_trips")).toArrow()[
        "pickup_date"
    ]
    assert dates.equals(dates.take(pc.sort_indices(dates)))
    jobs = {
        "monthly_shares": market.monthly_market_share,
        "yearly_totals": market.yearly_operator_trips,
    }
    for name, job in jobs.items():
        expected = job(spark, odd_dir)
        assert_same_rows(
            read_csv(spark, str(tmp_path / name), expected.schema), expected
        )


def test_network_job_writes_zones_table(spark, odd_dir, tmp_path):
    edges = network.zone_network(spark, odd_dir, str(tmp_path))
    zones = spark.read.parquet(str(tmp_path / "zones"))
    assert zones.columns[1:] == [
        "zone_name",
        "borough",
        "centroid_lon",
        "centroid_lat",
        "degree",
    ]
    assert to_sorted_rows(zones.agg(F.count("*"), F.sum("degree"))) == [
        (6, 2 * edges.count())
    ]


def test_holiday_report_writes_query_results_and_drops_temp_views(
    spark, odd_dir, tmp_path
):
    query = "SELECT year, period, is_holiday, count(*) FROM trips_2020 GROUP BY ALL"
    report = days.holiday_sql_report(spark, odd_dir, str(tmp_path), also_ask=[query])
    result = read_csv(spark, str(tmp_path / "answer_1"))
    assert to_sorted_rows(result) == to_sorted_rows(report.where("year = 2020"))
    assert spark.catalog.listTables() == []
    top = read_csv(spark, str(tmp_path / "top_holidays")).withColumnRenamed(
        "trips", "trip_count"
    )
    expected = days.top_holidays(spark, odd_dir)
    assert_same_rows(top.select(expected.columns), expected)
    daily = read_csv(spark, str(tmp_path / "daily_weather"))
    assert_same_rows(daily, days.daily_weather_demand(spark, odd_dir))


def test_temp_views_are_cached_queried_and_dropped(spark):
    with NamedTables(spark) as views:
        views.register("numbers", spark.range(5), in_memory=True)
        result = views.query("SELECT sum(id) FROM numbers WHERE id > :least", least=2)
        assert spark.catalog.isCached("numbers")
    assert not spark.catalog.tableExists("numbers") and to_sorted_rows(result) == [(7,)]


def test_adhoc_sql_restores_shadowed_temp_views(spark, odd_dir):
    query = "SELECT count(*) FROM zone_lookup"
    with NamedTables(spark) as views:
        views.register("zone_lookup", spark.range(2))
        for _ in range(2):
            assert to_sorted_rows(explore.adhoc_sql(spark, odd_dir, query)) == [(6,)]
        assert to_sorted_rows(views.query(query)) == [(2,)]


@pytest.mark.parametrize("gzip", [False, True])
def test_csv_round_trip_preserves_rows(spark, odd_dir, tmp_path, gzip):
    trips = load_table(spark, odd_dir, "yellow_trips").replace("", None)
    write_csv(trips, str(tmp_path / "copy"), gzip=gzip)
    reloaded = read_csv(spark, str(tmp_path / "copy"), trips.schema)
    assert reloaded.exceptAll(trips).count() == trips.exceptAll(reloaded).count() == 0
    assert all(file.endswith(".gz") == gzip for file in list_data_files(tmp_path))


def test_export_as_one_file_per_period(spark, odd_dir, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "10000"})
    custom_periods = {"early": (2017, 2018), "late": (2024, 2024)}
    formats.export_period_csv(spark, odd_dir, str(tmp_path))
    formats.export_period_csv(
        spark, odd_dir, str(tmp_path), custom_periods, single_file=True
    )
    assert len(list_data_files(tmp_path)) == 2
    assert {
        row["year"] for row in read_report_rows(tmp_path / "export" / "period=late")
    } == {"2024"}


def test_fare_csv_is_written_only_when_missing_or_incomplete(spark, odd_dir, tmp_path):
    write_tree(
        tmp_path, {"fares_2020/part-half-written.csv": b"a,b\n2020-01-01 05:00:00,1"}
    )
    stats = formats.hourly_fare_stats(spark, odd_dir, str(tmp_path))
    stats_by_format = [
        stats.where(F.col("source_format") == f) for f in ("csv", "parquet")
    ]
    assert_same_rows(*(df.drop("source_format") for df in stats_by_format))
    before = list_data_files(tmp_path)
    formats.hourly_fare_stats(spark, odd_dir, str(tmp_path))
    assert list_data_files(tmp_path) == before


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir", "empty_dir"])
def test_format_conversion_is_lossless(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    report = formats.convert_formats(spark, data_dir).toArrow()
    assert_same_rows(
        report.select(range(5)), run_sql(formats_sql.FORMAT_CHECK_FIGURES, data_dir)
    )
    assert all(
        metric > 0 for row in to_sorted_rows(report.select([5, 6, 7])) for metric in row
    )
