"""Exploratory analysis of each service and of the similarity between services."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.operators import explore
from curbside.operators.enrich import add_borough
from curbside.operators.ordering import top_k_per_group
from curbside.operators.schema import (
    add_time_parts,
    canonicalize,
    select_role_columns,
    union_all,
)
from curbside.services import ALL_SERVICES, SERVICES, Service
from curbside.sources.csv_tables import write_reports
from curbside.sources.tables import for_each_service, load_raw, load_table, load_trips
from curbside.sources.views import NamedTables
from curbside.workspace import (
    run_skipping_failures,
    materialize,
    resolve_output_dir,
    run_concurrently,
)

log = logging.getLogger(__name__)

DIMENSION_TABLES = ("daily_weather", "holiday_dates", "zone_lookup")

WET_HOLIDAYS_QUESTION = """
WITH pickups AS (
    SELECT service, CAST(pickup_ts AS DATE) AS pickup_date, pulocationid, count(*) AS trips
    FROM trips GROUP BY ALL
)
SELECT service, coalesce(borough, 'Unknown') AS borough, sum(trips) AS trip_count,
       sum(if(holiday_date IS NOT NULL, trips, 0)) AS holiday_trips,
       sum(if(precip_mm > 0 AND NOT isnan(precip_mm), trips, 0)) AS wet_day_trips
FROM pickups
LEFT JOIN zone_lookup ON locationid = pulocationid
LEFT JOIN holiday_dates ON holiday_date = pickup_date
LEFT JOIN daily_weather USING (pickup_date)
GROUP BY ALL
"""


def service_yearly_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    services: Sequence[str] = ALL_SERVICES,
) -> DataFrame:
    """Report trip count, mean distance and mean fare per service and year.

    Columns are detected by name, and services without a time or zone column are reported in
    ``left_out``. Writes ``yearly``, ``monthly`` and ``top_pickup_zones`` as CSV for each service.
    """

    def load_service(service: Service) -> DataFrame:
        service_trips = select_role_columns(load_raw(spark, data_dir, service))
        return service_trips.withColumn("service", F.lit(service.name))

    output = resolve_output_dir(spark, output_dir)
    trips = union_all(for_each_service(spark, services, load_service, output).values())
    totals = materialize(explore.monthly_totals(trips))
    yearly = explore.yearly_means(totals)
    reports = {
        "yearly": (yearly, ["year"]),
        "monthly": (explore.monthly_trips(totals), ["month_start"]),
        "top_pickup_zones": (explore.busiest_zones(trips), ["place"]),
    }
    write_reports(spark, reports, output, by=["service"])
    return yearly


def service_similarity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare services pairwise by yearly trip counts and top pickup zones.

    Writes ``correlation_matrix`` and ``zone_overlaps`` as CSV, and failed services to ``left_out``.
    """
    output = resolve_output_dir(spark, output_dir)
    trips_by_service = for_each_service(
        spark,
        ALL_SERVICES,
        lambda service: load_trips(spark, data_dir, [service.name]),
        output,
    )
    trips = union_all(trips_by_service.values())
    grouped = trips.groupBy("service", F.year("pickup_ts").alias("year"))
    counts = grouped.agg(F.count("*").alias("trip_count")).na.drop()
    yearly, top_zones = run_concurrently(
        spark, materialize, [counts, explore.busiest_zones(trips)]
    )
    for service in sorted(
        set(trips_by_service) - set(yearly.agg(F.collect_set("service")).first()[0])
    ):
        log.warning("service %s has no trips to compare", service)

    pairs = explore.compare_services(yearly, top_zones, ALL_SERVICES)
    pair_keys = ["service_a", "service_b"]
    reports = {
        "correlation_matrix": (
            explore.correlation_matrix(yearly, ALL_SERVICES),
            ["service"],
        ),
        "zone_overlaps": (pairs.select(*pair_keys, "jaccard"), pair_keys),
    }
    write_reports(spark, reports, output)
    return pairs


def trips_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each service's trips per calendar month."""
    return explore.monthly_trips(explore.monthly_totals(load_trips(spark, data_dir)))


def top_pickup_zones(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return each service's top ``k`` pickup zones by trip count."""
    return explore.busiest_zones(load_trips(spark, data_dir), k)


def earliest_trips(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return each service's ``k`` earliest trips."""
    columns = ["pickup_ts", "dropoff_ts", "pulocationid", "dolocationid"]
    sort_order = [F.asc_nulls_last(column) for column in columns]
    trips = load_trips(spark, data_dir).select("service", *columns)
    # Rank each service separately so tasks keep a heap of k trips instead of doing a full sort.
    earliest_per_service = (
        top_k_per_group(trips.filter(F.col("service") == name), sort_order, k)
        for name in ALL_SERVICES
    )
    return union_all(earliest_per_service).select("service", "place", *columns)


def borough_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by service, pickup borough and dropoff borough."""
    lookup = load_table(spark, data_dir, "zone_lookup")
    routes = (
        load_trips(spark, data_dir)
        .groupBy("service", "pulocationid", "dolocationid")
        .count()
    )
    routes = add_borough(routes, lookup, "pulocationid", "pickup_borough")
    return (
        add_borough(routes, lookup, "dolocationid", "dropoff_borough")
        .groupBy("service", "pickup_borough", "dropoff_borough")
        .agg(F.sum("count").alias("trip_count"))
    )


def describe_trip_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile fare, distance and duration per service and year, with approximate quartiles."""
    trips = add_time_parts(
        load_trips(spark, data_dir).filter(F.col("pickup_ts").isNotNull())
    )
    measures = ["fare_amount", "trip_distance", "duration_seconds"]
    return explore.describe(trips, measures, ["service", "year"])


def adhoc_sql(
    spark: SparkSession,
    data_dir: str,
    sql: str = WET_HOLIDAYS_QUESTION,
    in_memory: Sequence[str] = (),
) -> DataFrame:
    """Run a SQL query against the raw trip tables, their union ``trips`` and the dimension tables.

    Missing tables are reported and skipped, and all temp views are dropped afterwards. The result
    is lazy unless ``in_memory`` names tables to cache, in which case it is materialized while they
    are still cached. To run multiple queries, keep a :class:`NamedTables` context open.
    """
    services_by_table = {service.table: service for service in SERVICES.values()}

    def load_source(name: str) -> DataFrame:
        if name in services_by_table:
            return load_raw(spark, data_dir, services_by_table[name])
        return load_table(spark, data_dir, name)

    tables = run_skipping_failures(
        spark,
        load_source,
        [*services_by_table, *DIMENSION_TABLES],
        (AnalysisException,),
    )
    if services_by_table.keys() <= tables.keys():
        tables["trips"] = union_all(
            canonicalize(tables[name], service)
            for name, service in services_by_table.items()
        )
    with NamedTables(spark) as views:
        for name, df in tables.items():
            views.register(name, df, in_memory=name in in_memory)
        result = views.query(sql)
        return materialize(result) if in_memory else result
