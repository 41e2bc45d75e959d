"""Tests that physical plans scale to large inputs: pushdown, pruning, joins and shuffles."""

from __future__ import annotations

import re

import pytest

from curbside.operators import enrich, joins
from curbside.operators.quality import clean_trips
from curbside.operators.schema import add_date
from curbside.plans import backfill, explore, ingest, market, periods, quality, zones
from curbside.sources.tables import load_table, load_trips
from curbside.streaming import messages
from tests.comparison import assert_same_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_year_filter_is_pushed_down_and_unused_columns_are_pruned(
    spark, odd_dir, plan_of
):
    plan = plan_of(periods.trips_by_hour(spark, odd_dir))
    assert "ReadSchema: struct<tpep_pickup_datetime:timestamp_ntz>" in plan
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(tpep_pickup_datetime,2016", plan
    )


def test_year_partitions_are_pruned(spark, odd_dir, plan_of):
    plan = plan_of(
        ingest.scan_year_partitions(spark, odd_dir, None, [2020, 1980], ["tip_amount"])
    )
    assert re.search(r"PartitionFilters: \[year#\d+ IN \(2020,1980\)", plan)
    assert "ReadSchema: struct<tip_amount:double>" in plan


def test_cleaning_and_enriching_never_shuffle_trips(spark, odd_dir, plan_of, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    trips = add_date(clean_trips(load_trips(spark, odd_dir)))
    trips = enrich.add_holidays(trips, load_table(spark, odd_dir, "holiday_dates"))
    trips = enrich.add_weather(trips, load_table(spark, odd_dir, "daily_weather"))
    plan = plan_of(enrich.add_poi_flags(trips, zones.zone_poi_lookup(spark, odd_dir)))
    assert "BroadcastHashJoin" in plan and not re.search(r"\bExchange", plan)


def test_poi_spatial_join_avoids_shuffle_and_nested_loop(spark, odd_dir, plan_of):
    plan = plan_of(zones.poi_in_zones(spark, odd_dir))
    assert "BroadcastHashJoin" in plan and not re.search(r"\bExchange|NestedLoop", plan)


def test_large_lookup_falls_back_to_shuffle_join(
    spark, odd_dir, plan_of, configure, monkeypatch
):
    expected = zones.poi_in_zones(spark, odd_dir).toArrow()
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 3)
    result = zones.poi_in_zones(spark, odd_dir)
    assert "Broadcast" not in plan_of(result) + plan_of(
        periods.daily_rain_volume(spark, odd_dir)
    )
    assert_same_rows(result, expected)


def test_json_payload_is_parsed_once(spark, odd_dir, plan_of):
    vectors = messages.extract_trip_vectors(
        load_table(spark, odd_dir, "meter_messages")
    )
    assert plan_of(vectors).count("from_json(") == 1


def test_windows_are_partitioned_by_chunk_not_whole_borough(spark, odd_dir, plan_of):
    plan = plan_of(backfill.rolling_stats_backfill(spark, odd_dir))
    assert set(re.findall(r"windowspecdefinition\((\w+)", plan)) == {"_chunk"}


@pytest.mark.parametrize(
    "job",
    [
        quality.issue_rates,
        quality.cleaning_audit,
        explore.describe_trip_measures,
        explore.borough_trip_counts,
        explore.earliest_trips,
        market.clean_market_share,
        periods.tip_density,
        periods.poi_trip_share,
    ],
)
def test_reports_scan_trips_once_without_python_udfs_or_cross_joins(
    spark, odd_dir, plan_of, job
):
    plan = plan_of(job(spark, odd_dir))
    assert plan.count("yellow_trips.parquet") == 1
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plan)
