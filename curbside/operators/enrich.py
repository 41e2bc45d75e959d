"""Enrich trips or trip aggregates with holidays, weather, boroughs and points of interest.

Each lookup has one row per join key and is left-joined, so the row count is preserved.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.operators.joins import join_lookup
from curbside.operators.schema import conform_to_schema
from curbside.operators.spatial import POI_CATEGORIES

UNKNOWN = "Unknown"

TEMPERATURE_AND_RAIN = ("avg_temp_c", "precip_mm")
WEATHER_COLUMNS = (*TEMPERATURE_AND_RAIN, "wind_speed_km_h")

# Fill values for missing weather, for consumers that cannot handle nulls.
WEATHER_FILL_VALUES = {"avg_temp_c": -9999.0, "precip_mm": 0.0}

ZONE_COLUMN_BY_SUFFIX = {"p": "pulocationid", "d": "dolocationid"}
POI_FLAGS = tuple(
    f"is_{category}_{suffix}"
    for suffix in ZONE_COLUMN_BY_SUFFIX
    for category in POI_CATEGORIES
)


def add_holidays(df: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add ``is_holiday`` and ``holiday_name`` by joining on ``pickup_date``."""
    holiday_lookup = holidays.select(
        F.col("holiday_date").alias("pickup_date"), "holiday_name"
    )
    joined = join_lookup(df, holiday_lookup, "pickup_date")
    return joined.withColumn("is_holiday", F.col("holiday_name").isNotNull())


def add_weather(
    df: DataFrame,
    weather: DataFrame,
    columns: Sequence[str] = WEATHER_COLUMNS,
    fill_values: Mapping[str, float] | None = None,
) -> DataFrame:
    """Join weather on ``pickup_date``; missing values stay null unless set in ``fill_values``."""
    weather_lookup = conform_to_schema(
        weather.select("pickup_date", *columns), dict.fromkeys(columns, "double")
    )
    joined = join_lookup(df, weather_lookup, "pickup_date")
    return joined.na.fill(dict(fill_values)) if fill_values else joined


def add_poi_flags(df: DataFrame, poi_lookup: DataFrame) -> DataFrame:
    """Add ``is_<category>_p`` and ``_d``: whether the pickup or dropoff zone has such a POI."""
    flag_cols = [f"is_{category}" for category in POI_CATEGORIES]
    for suffix, zone_col in ZONE_COLUMN_BY_SUFFIX.items():
        flags = poi_lookup.select("locationid", *flag_cols).toDF(
            zone_col, *(f"{f}_{suffix}" for f in flag_cols)
        )
        df = join_lookup(df, flags, zone_col)
    return df.na.fill(False, list(POI_FLAGS))


def add_borough(
    df: DataFrame,
    zone_lookup: DataFrame,
    zone_col: str = "pulocationid",
    name: str = "borough",
    fallback: Column | str = UNKNOWN,
) -> DataFrame:
    """Add the borough for ``zone_col`` as column ``name``, using ``fallback`` if it is missing."""
    boroughs = zone_lookup.select(
        F.col("locationid").alias(zone_col), F.col("borough").alias(name)
    )
    return join_lookup(df, boroughs, zone_col).withColumn(
        name, F.coalesce(name, F.lit(fallback))
    )


def add_location_group(df: DataFrame, zone_lookup: DataFrame) -> DataFrame:
    """Add ``location_group``: the pickup borough, or else the zone id as a string, or 'None'."""
    zone_id = F.coalesce(F.col("pulocationid").cast("string"), F.lit("None"))
    return add_borough(df, zone_lookup, name="location_group", fallback=zone_id)
