"""Definitions of the four trip services and their raw schema differences."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

LAST_YEAR = 2025


@dataclass(frozen=True)
class Service:
    """A service's timestamp and fare columns, and the first years to load and profile.

    ``unrecorded`` lists the core measures missing from its raw table. ``details`` lists its
    additional, non-core columns.
    """

    name: str
    pickup_column: str
    dropoff_column: str
    first_year: int
    first_profiled_year: int
    details: tuple[str, ...]
    fare_column: str = "fare_amount"
    unrecorded: tuple[str, ...] = ()

    @property
    def table(self) -> str:
        """The name of the service's raw table."""
        return f"{self.name}_trips"

    @property
    def years(self) -> range:
        """The range of years to load for the service."""
        return range(self.first_year, LAST_YEAR + 1)


_METER_MEASURE_COLUMNS = ("trip_distance", "tip_amount", "passenger_count")
_METER_DETAIL_COLUMNS = (
    *("vendorid", "ratecodeid", "payment_type", "store_and_fwd_flag"),
    *("tolls_amount", "improvement_surcharge", "congestion_surcharge", "total_amount"),
)

YELLOW = Service(
    name="yellow",
    pickup_column="tpep_pickup_datetime",
    dropoff_column="tpep_dropoff_datetime",
    first_year=2012,
    first_profiled_year=2012,
    details=(*_METER_DETAIL_COLUMNS, "airport_fee"),
)
GREEN = Service(
    name="green",
    pickup_column="lpep_pickup_datetime",
    dropoff_column="lpep_dropoff_datetime",
    first_year=2016,
    first_profiled_year=2014,
    details=_METER_DETAIL_COLUMNS,
)
FHV = Service(
    name="fhv",
    pickup_column="pickup_datetime",
    dropoff_column="dropoff_datetime",
    first_year=2016,
    first_profiled_year=2015,
    details=("dispatching_base_num", "sr_flag"),
    unrecorded=(*_METER_MEASURE_COLUMNS, "fare_amount"),
)
FHVHV = Service(
    name="fhvhv",
    pickup_column="pickup_datetime",
    dropoff_column="dropoff_datetime",
    first_year=2019,
    first_profiled_year=2019,
    details=("hvfhs_license_num", "dispatching_base_num", "request_datetime"),
    fare_column="base_passenger_fare",
    unrecorded=_METER_MEASURE_COLUMNS,
)

SERVICES = {service.name: service for service in (YELLOW, GREEN, FHV, FHVHV)}
ALL_SERVICES = tuple(SERVICES)


def get_services(names: Iterable[str]) -> list[Service]:
    """Return the named services, deduplicated. Raise ValueError on unknown names or empty input."""
    names = list(dict.fromkeys(names))
    unknown = [name for name in names if name not in SERVICES]
    if unknown or not names:
        raise ValueError(f"unknown service {unknown}; choose from {list(SERVICES)}")
    return [SERVICES[name] for name in names]
