"""Tests for the data quality, geometry, holiday calendar and statistics operators."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from datetime import date, datetime, timedelta
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from curbside.functions import geometry
from curbside.functions.statistics import correlation_p_value, least_squares, pearson
from curbside.functions.times import from_micros, in_years, seconds_between, to_micros
from curbside.operators import quality, spatial
from curbside.operators.holidays import HolidayRule, build_calendar
from curbside.operators.periods import label_periods
from curbside.operators.schema import canonicalize, to_ddl
from curbside.plans import explore, explore_sql, zones
from curbside.services import FHV, YELLOW
from tests.comparison import assert_same_rows, to_sorted_rows, run_sql

NOON = datetime(2020, 6, 1, 12)
VALID_TRIP = {
    "tpep_pickup_datetime": NOON,
    "tpep_dropoff_datetime": NOON + timedelta(minutes=5),
    "PULocationID": 1.0,
    "DOLocationID": 2.0,
    "trip_distance": 1.0,
    "fare_amount": 5.0,
    "tip_amount": 0.0,
    "passenger_count": 1.0,
}


def make_trip_times(seconds: float, start: datetime = NOON) -> dict:
    end = start + timedelta(seconds=seconds)
    return {"tpep_pickup_datetime": start, "tpep_dropoff_datetime": end}


def yellow_trips(spark, overrides: list[dict]):
    rows = [
        {"case": index, **VALID_TRIP, **override}
        for index, override in enumerate(overrides)
    ]
    types = {
        name: "timestamp_ntz" if "datetime" in name else "double" for name in VALID_TRIP
    }
    return canonicalize(
        spark.createDataFrame(rows, f"case int, {to_ddl(types)}"), YELLOW
    )


RULE_CASES = [
    ({}, set()),
    (make_trip_times(-1), {"dropoff_before_pickup", "zero_trip_duration"}),
    (make_trip_times(0), {"same_pickup_dropoff", "zero_trip_duration"}),
    (make_trip_times(0.5), set()),
    (make_trip_times(86400), set()),
    (make_trip_times(86400, datetime(2021, 11, 6, 12)), set()),
    (make_trip_times(86400.000001), {"long_trip_duration"}),
    (make_trip_times(60, datetime(2011, 12, 31)), {"invalid_year"}),
    (make_trip_times(60, datetime(2026, 1, 1)), {"invalid_year"}),
    ({"tpep_pickup_datetime": None}, {"invalid_year", "missing_pickup"}),
    ({"tpep_dropoff_datetime": None}, {"missing_dropoff"}),
    ({"trip_distance": -0.0}, {"zero_distance"}),
    ({"trip_distance": -1.0, "fare_amount": None, "tip_amount": math.nan}, set()),
    ({"fare_amount": -0.01, "tip_amount": -0.01}, {"negative_fare", "negative_tip"}),
    ({"passenger_count": math.nan}, {"missing_passenger_count"}),
    ({"passenger_count": 0.0}, set()),
    ({"passenger_count": 6.0}, set()),
    ({"passenger_count": 7.0}, {"extreme_passenger_count"}),
    ({"DOLocationID": 1.0}, {"pickup_eq_dropoff_location"}),
    ({"PULocationID": 1.5, "DOLocationID": 1.5}, set()),
    ({"PULocationID": None, "DOLocationID": None}, set()),
]


def test_quality_rules_at_boundary_values(spark):
    trips = yellow_trips(spark, [override for override, _ in RULE_CASES])
    flagged_rows = (
        quality.flag_issues(trips).orderBy("case").select(*quality.ISSUES).collect()
    )
    actual_issues = [
        {issue for issue in quality.ISSUES if row[issue]} for row in flagged_rows
    ]
    assert actual_issues == [issues for _, issues in RULE_CASES]
    valid_cases = [(case,) for case, (_, issues) in enumerate(RULE_CASES) if not issues]
    assert to_sorted_rows(quality.clean_trips(trips).select("case")) == valid_cases


def test_clean_trips_drops_boundary_years_unless_inclusive(spark):
    trips = yellow_trips(
        spark,
        [make_trip_times(60, datetime(y, 6, 1)) for y in (2012, 2013, 2024, 2025)],
    )
    assert to_sorted_rows(quality.clean_trips(trips).select("case")) == [(1,), (2,)]
    assert quality.clean_trips(trips, inclusive_years=True).count() == 4


def test_missing_passenger_count_column_flags_but_keeps_trip(spark):
    rows = [("2020-06-01 12:00:00", "2020-06-01T12:05:00")]
    trips = canonicalize(
        spark.createDataFrame(rows, ["Pickup_DateTime", "dropOff_datetime"]), FHV
    )
    assert quality.flag_issues(trips).first().missing_passenger_count
    assert quality.clean_trips(trips).count() == 1


def test_timestamp_ntz_arithmetic_ignores_daylight_saving(spark):
    start = datetime(2021, 3, 14, 1, 59, 59, 999999)
    end = datetime(2021, 3, 14, 2, 30)
    df = spark.createDataFrame([(start, end)], "a timestamp_ntz, b timestamp_ntz")
    a, b = F.col("a"), F.col("b")
    exprs = seconds_between(a, b), from_micros(to_micros(a)), in_years(b, [2020, 2022])
    assert to_sorted_rows(df.select(*exprs)) == [(1800.000001, start, False)]


def test_years_outside_periods_are_dropped_or_labelled(spark):
    trips = yellow_trips(
        spark, [make_trip_times(60, datetime(y, 1, 1)) for y in (2019, 2020)]
    )
    periods = {"Lockdown": (2020, 2020)}
    assert to_sorted_rows(label_periods(trips, periods).select("period")) == [
        ("Lockdown",)
    ]
    labelled_df = label_periods(trips, periods, other="Other").select("case", "period")
    assert to_sorted_rows(labelled_df) == [(0, "Other"), (1, "Lockdown")]


def test_mercator_projection_round_trip(spark):
    x, y = geometry.to_mercator(F.lit(-74.0), F.lit(40.7))
    ring = geometry.parse_rings(F.lit("((-74 40.7, 10 -80))"))[0]
    vertex = geometry.project_ring(geometry.project_ring(ring), inverse=True)[1]
    row = (
        spark.range(1)
        .select(x, y, *geometry.from_mercator(x, y), vertex.x, vertex.y)
        .first()
    )
    assert row[:2] == pytest.approx((-8237642.319, 4968191.930), abs=1e-3)
    assert row[2:] == pytest.approx((-74.0, 40.7, 10.0, -80.0), abs=1e-12)


def make_shapes(spark, texts: list[str]):
    rows = [(index, index, "name", "borough", wkt) for index, wkt in enumerate(texts)]
    columns = ["objectid", "locationid", "zone_name", "borough", "shape_wkt"]
    return spark.createDataFrame(rows, columns)


def test_area_and_centroid_of_square_with_hole(spark):
    wkts = [
        "POLYGON ((0 0, 4 0, 4 4, 0 4, 0 0), (1 1, 2 1, 2 2, 1 2, 1 1))",
        " MULTIPOLYGON(( (0 0,0 4e0,4 4,+4 0,0 0) ,\n(1 1,2. 1,2 2,1  2,1 1) ) )",
    ]
    y_km = [
        6378.137 * math.asinh(math.tan(math.radians(latitude))) for latitude in range(5)
    ]
    expected_area = 6378.137 * math.radians(1) * (4 * y_km[4] - (y_km[2] - y_km[1]))
    metrics_df = spatial.compute_zone_metrics(make_shapes(spark, wkts)).drop(
        "zone_name", "borough"
    )
    assert_same_rows(
        metrics_df, [(zone, 1, expected_area, 61 / 30, 61 / 30) for zone in (0, 1)]
    )
    corrected_area = (
        spatial.compute_zone_metrics(make_shapes(spark, wkts), true_area=True)
        .first()
        .area_km2
    )
    assert corrected_area == pytest.approx(
        expected_area * math.cos(math.radians(61 / 30)) ** 2
    )


def test_invalid_or_non_polygon_wkt_yields_no_polygons(spark):
    wkts = [
        "",
        "POINT (1 2)",
        "POLYGON ((0 0, 1 x, 0 0))",
        "POLYGON ((0 0, 1 1",
        "POLYGON (0 0)",
    ]
    shapes = make_shapes(spark, [*wkts, "MULTILINESTRING ((0 0, 1 1, 0 0))"])
    metrics_df = spatial.compute_zone_metrics(shapes).select(
        "polygon_count", "area_km2", "centroid_lon"
    )
    assert spatial.zone_vertices(shapes).count() == 0
    assert to_sorted_rows(metrics_df) == [(0, 0.0, None)] * 6


def test_point_in_polygon_excludes_boundaries_holes_and_concavities(spark, odd_dir):
    assert to_sorted_rows(zones.zone_poi_lookup(spark, odd_dir)) == [
        (1, False, True, False, True),
        (2, False, False, True, False),
        (3, False, False, True, False),
        (4, False, True, False, False),
        (5, True, False, True, False),
    ]


@pytest.mark.parametrize("band_metres", [30.0, 1e7])
def test_spatial_join_handles_many_vertices_at_any_band_height(spark, band_metres):
    angles = np.linspace(0, 2 * math.pi, 20_000)[[*range(19_999), 0]]
    circle = ", ".join(
        f"{0.01 * math.cos(a):.9f} {0.01 * math.sin(a):.9f}" for a in angles
    )
    coords = np.random.default_rng(1).uniform(-1500, 1500, (60, 2))
    points = spark.createDataFrame(coords.tolist(), "x double, y double")
    shapes = make_shapes(spark, [f"POLYGON (({circle}))"])
    joined_df = spatial.join_points_to_zones(points, shapes, band_metres)
    assert_same_rows(
        joined_df, [(x, y, 0) for x, y in coords.tolist() if math.hypot(x, y) < 1113.19]
    )


def test_add_site_coordinates_requires_coordinate_columns(spark):
    with pytest.raises(ValueError, match="the_geom"):
        spatial.add_site_coordinates(
            spark.createDataFrame([("museum", 1.0)], ["category", "Longitude"])
        )


def test_observed_holidays_handle_year_boundaries_and_date_collisions(spark):
    rules = [
        HolidayRule("New", 1, 1),
        HolidayRule("Leap", 2, 29),
        HolidayRule("Eve", 12, 31),
    ]
    assert to_sorted_rows(build_calendar(spark, [2021], rules[:2])) == [
        (date(2021, 1, 1), "New", False),
        (date(2021, 12, 31), "New (observed)", True),
    ]
    last_row = to_sorted_rows(build_calendar(spark, [2021], rules))[-1]
    assert last_row == (date(2021, 12, 31), "Eve; New (observed)", False)


def exact_p_value(r: float, n: int) -> float:
    """Return the two-sided p-value of correlation r for an even sample size n.

    For even n the Student's t tail is a polynomial, so rational arithmetic evaluates it exactly.
    """
    r = abs(Fraction(r))
    terms = (
        Fraction(math.comb(2 * k, k), 4**k) * (1 - r * r) ** k
        for k in range(n // 2 - 1)
    )
    return float(1 - r * sum(terms))


def test_correlation_p_value_preserves_relative_precision(spark):
    r_values = [0.0, 1e-9, 0.05, -0.15, 0.16, 0.3, -0.7, 0.71, 0.95, -1.0]
    cases = [(r, n, exact_p_value(r, n)) for r in r_values for n in (4, 12, 100, 366)]
    cases += [(r, 3, math.acos(abs(r)) * 2 / math.pi) for r in r_values]
    df = spark.createDataFrame(
        [*cases, (0.5, 2, None), (None, 9, None)], ["r", "n", "expected"]
    )
    for row in df.withColumn(
        "p", correlation_p_value(F.col("r"), F.col("n"))
    ).collect():
        assert row.p == (
            row.expected and pytest.approx(row.expected, rel=1e-10, abs=0)
        ), row


def test_correlation_and_regression_are_null_for_constant_predictor(spark):
    df = spark.range(0, 99, 1, 7).select(
        F.lit(0.1).alias("flat"), F.col("id").alias("rising")
    )
    constant = F.col("flat")
    increasing = F.col("rising")
    agg_exprs = (
        pearson(constant, increasing),
        *least_squares(constant, increasing),
        *least_squares(increasing, constant),
    )
    assert_same_rows(df.agg(*agg_exprs), [(None, None, None, 0.0, 0.1)])


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir", "empty_dir"])
def test_trip_stats_are_exact_and_quartile_ranks_within_one_percent(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    profile = to_sorted_rows(explore.describe_trip_measures(spark, data_dir))
    groups = to_sorted_rows(run_sql(explore_sql.TRIP_MEASURE_VALUES, data_dir))
    assert [row[:3] for row in profile] == [row[:3] for row in groups]
    for (_, _, _, count, mean, stddev, *quantiles), (*_, values) in zip(
        profile, groups
    ):
        if not values:
            assert (count, mean, stddev, *quantiles) == (0, *[None] * 7)
            continue
        assert (count, quantiles[0], quantiles[-1]) == (
            len(values),
            values[0],
            values[-1],
        )
        assert mean == pytest.approx(np.mean(values)) and quantiles == sorted(quantiles)
        assert stddev == (pytest.approx(np.std(values, ddof=1)) if count > 1 else None)
        for q, quartile in zip((0.25, 0.5, 0.75), quantiles[1:]):
            assert bisect_left(values, quartile) <= (q + 0.01) * count
            assert bisect_right(values, quartile) >= (q - 0.01) * count
