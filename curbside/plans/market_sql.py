"""DuckDB SQL equivalents of the plans in :mod:`curbside.plans.market`."""

from curbside.plans.common_sql import VALIDATED_TRIPS, statement

_OPERATORS = ("yellow", "green", "juno", "uber", "via", "lyft")

_MARKET = f"""{VALIDATED_TRIPS},
market AS (
    SELECT *, CASE WHEN service <> 'fhvhv' THEN service
                   WHEN hvfhs_license_num = 'HV0002' THEN 'juno'
                   WHEN hvfhs_license_num = 'HV0003' THEN 'uber'
                   WHEN hvfhs_license_num = 'HV0004' THEN 'via'
                   WHEN hvfhs_license_num = 'HV0005' THEN 'lyft' END AS operator_name
    FROM judged WHERE service <> 'fhv' AND pickup_ts IS NOT NULL)"""

_COUNTS = ", ".join(
    f"count(*) FILTER (operator_name = '{o}') AS {o}" for o in _OPERATORS
)
_SHARES = ", ".join(
    f"avg((operator_name = '{o}')::INT) AS {o}_share" for o in _OPERATORS
)
_APP_SHARE = "avg((operator_name NOT IN ('yellow', 'green'))::INT) AS fhvhv_total_share"

DAILY_SERVICE_TRIPS = statement(
    _MARKET,
    """SELECT pickup_date, service AS service_type,
              coalesce(hvfhs_license_num, '') AS hvfhs_license_num, count(*) AS trips
       FROM market GROUP BY ALL""",
)

DAILY_MARKET_SHARE = statement(
    _MARKET,
    f"""SELECT pickup_date, {_COUNTS},
               count(operator_name) FILTER (service = 'fhvhv') AS fhvhv_total,
               count(operator_name) AS total, {_SHARES}, {_APP_SHARE}
        FROM market GROUP BY pickup_date""",
)

MONTHLY_MARKET_SHARE = statement(
    _MARKET,
    f"""SELECT make_date(year, month, 1) AS month_start, count(operator_name) AS total, {_SHARES}
        FROM market GROUP BY ALL""",
)

YEARLY_OPERATOR_TRIPS = statement(
    _MARKET,
    f"""SELECT * FROM (SELECT year, {_COUNTS} FROM market GROUP BY year)
        UNPIVOT (trips FOR operator_name IN ({", ".join(_OPERATORS)}))""",
)

APP_SHARE_LOCKDOWN = statement(
    _MARKET,
    f"""SELECT pickup_date, {_APP_SHARE},
               pickup_date BETWEEN DATE '2020-03-15' AND DATE '2021-06-15' AS in_lockdown
        FROM market WHERE year >= 2017 GROUP BY pickup_date""",
)

CLEAN_MARKET_SHARE = statement(
    _MARKET,
    """counts AS (
        SELECT year, operator_name, count(*) AS raw_trips, count(*) FILTER (is_kept) AS clean_trips
        FROM market WHERE operator_name IS NOT NULL GROUP BY ALL)""",
    """SELECT *, raw_trips / sum(raw_trips) OVER (PARTITION BY year) AS raw_share,
              clean_trips / nullif(sum(clean_trips) OVER (PARTITION BY year), 0) AS clean_share
       FROM counts""",
)
