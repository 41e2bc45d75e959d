"""Data quality profiles of the raw trips and summaries of the cleaning results."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from curbside.operators import explore, quality
from curbside.operators.schema import union_all
from curbside.services import ALL_SERVICES, Service
from curbside.sources.csv_tables import write_report, write_reports
from curbside.sources.tables import for_each_service, load_trips, load_yellow
from curbside.workspace import materialize, resolve_output_dir

log = logging.getLogger(__name__)


def flag_trip_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the data quality issues in each raw trip."""
    flagged = quality.flag_issues(load_trips(spark, data_dir))
    return flagged.select(
        "service", "source_file", "pickup_ts", "dropoff_ts", *quality.ISSUES
    )


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that cleaning would keep and drop per source file."""
    return quality.count_cleaning_results(
        load_trips(spark, data_dir), ["service", "source_file"]
    )


def clean_yearly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each service's valid trips per year, with their mean distance and fare."""
    totals = explore.monthly_totals(quality.clean_trips(load_trips(spark, data_dir)))
    return explore.yearly_means(totals).drop("service_rows")


def quality_profile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    services: Sequence[str] = ALL_SERVICES,
) -> DataFrame:
    """Count each data quality issue per service and year.

    For each service, writes a ``summary`` and the yearly rates of its top five issues
    (``worst_issues``). Services without trips are logged and failed services are listed in
    ``left_out``; neither stops the remaining services from being processed.
    """

    def profile_service(service: Service) -> DataFrame:
        counts = materialize(
            quality.count_issues(load_trips(spark, data_dir, [service.name]))
        )
        if counts.isEmpty():
            log.warning("service %s has no trips to profile", service.name)
        return counts

    output = resolve_output_dir(spark, output_dir)
    counts = union_all(
        for_each_service(spark, services, profile_service, output).values()
    )
    rates = quality.compute_issue_rates(counts)
    top_issue_rates = rates.join(quality.worst_issues(rates), ["service", "issue"])
    reports = {
        "summary": (counts, ["year"]),
        "worst_issues": (top_issue_rates, ["place", "year"]),
    }
    write_reports(spark, reports, output, by=["service"])
    return counts


def quality_profile_yellow_all_years(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count yellow trip issues per year, including out-of-range years to expose bad timestamps."""
    counts = quality.count_issues(load_yellow(spark, data_dir), valid_years_only=False)
    counts = materialize(counts.drop("service"))
    write_report(
        counts, f"{resolve_output_dir(spark, output_dir)}/summary_all_years", ["year"]
    )
    return counts


def issue_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly rate of each data quality issue per service, in long format."""
    return quality.compute_issue_rates(
        quality.count_issues(load_trips(spark, data_dir))
    )


def top_issues(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return each service's top ``k`` data quality issues by mean yearly rate."""
    return quality.worst_issues(issue_rates(spark, data_dir), k)
