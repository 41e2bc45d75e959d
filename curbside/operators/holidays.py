"""A holiday calendar generated from rules."""

from __future__ import annotations

from calendar import MONDAY, SATURDAY, SUNDAY, THURSDAY, TUESDAY
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class HolidayRule:
    """A holiday on a fixed date or, if set, on the first ``weekday`` on or after that date."""

    name: str
    month: int
    day: int
    weekday: int | None = None
    first_year: int = 1

    def date_in(self, year: Column) -> Column:
        """Return the holiday's date in ``year``, or null if it does not occur that year."""
        date_str = F.format_string(f"%04d-{self.month:02d}-{self.day:02d}", year)
        date = F.when(year >= self.first_year, date_str.try_cast("date"))
        if self.weekday is None:
            return date
        return F.date_add(date, F.pmod(int(self.weekday) - F.weekday(date), F.lit(7)))


# New York State public holidays. Floating holidays are defined by their earliest possible date,
# e.g. the third Monday is the first Monday on or after the 15th.
NEW_YORK_HOLIDAYS = (
    HolidayRule("New Year's Day", 1, 1),
    HolidayRule("Martin Luther King Jr. Day", 1, 15, MONDAY),
    HolidayRule("Lincoln's Birthday", 2, 12),
    HolidayRule("Washington's Birthday", 2, 15, MONDAY),
    HolidayRule("Memorial Day", 5, 25, MONDAY),
    HolidayRule("Juneteenth", 6, 19, first_year=2021),
    HolidayRule("Independence Day", 7, 4),
    HolidayRule("Labor Day", 9, 1, MONDAY),
    HolidayRule("Columbus Day", 10, 8, MONDAY),
    HolidayRule("Election Day", 11, 2, TUESDAY),
    HolidayRule("Veterans Day", 11, 11),
    HolidayRule("Thanksgiving Day", 11, 22, THURSDAY),
    HolidayRule("Christmas Day", 12, 25),
)


def build_calendar(
    spark: SparkSession,
    years: Sequence[int],
    rules: Sequence[HolidayRule] = NEW_YORK_HOLIDAYS,
) -> DataFrame:
    """Build a calendar with one row per holiday date in ``years``.

    The columns are ``holiday_date``, ``holiday_name`` and ``is_observed``. A fixed-date holiday is
    also observed on the preceding Friday if it falls on a Saturday, or the following Monday if it
    falls on a Sunday. Observed dates can cross a year boundary, so the rules are evaluated for one
    extra year on each side.
    """
    holidays = [
        F.struct(
            rule.date_in(F.col("id")).alias("date"),
            F.lit(rule.name).alias("name"),
            F.lit(rule.weekday is None).alias("is_fixed"),
        )
        for rule in rules
    ]
    weekday = F.when(F.col("is_fixed"), F.weekday("date"))
    observed_offset = F.when(weekday == int(SATURDAY), -1).when(
        weekday == int(SUNDAY), 1
    )
    is_observed = F.col("shift") != 0
    name = F.when(is_observed, F.concat("name", F.lit(" (observed)"))).otherwise(
        F.col("name")
    )
    return (
        spark.range(min(years) - 1, max(years) + 2, numPartitions=1)
        .select(F.inline(F.array(*holidays)))
        .withColumn(
            "shift", F.explode(F.array_compact(F.array(F.lit(0), observed_offset)))
        )
        .groupBy(F.date_add("date", "shift").alias("holiday_date"))
        .agg(
            F.array_join(F.sort_array(F.collect_set(name)), "; ").alias("holiday_name"),
            F.bool_and(is_observed).alias("is_observed"),
        )
        .filter(F.year("holiday_date").isin(list(years)))
    )
