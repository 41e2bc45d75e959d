"""Landing files with schema drift and corruption. All files and defects are synthetic."""

from __future__ import annotations

import gzip
import io
from datetime import datetime, timedelta
from decimal import Decimal
from math import nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

START = datetime(2021, 3, 14, 2, 30)


def parquet(row_group_size: int = 100, **columns) -> bytes:
    """Serialize the given columns to Parquet bytes."""
    sink = io.BytesIO()
    pq.write_table(pa.table(columns), sink, row_group_size=row_group_size)
    return sink.getvalue()


def times(prefix: str, count: int, start: datetime = START) -> dict[str, pa.Array]:
    """Build pickup and dropoff timestamp columns for valid ten-minute trips."""
    return {
        f"{prefix}{event}_datetime": pa.array(
            [start + timedelta(minutes=minute + offset) for minute in range(count)],
            "timestamp[us]",
        )
        for event, offset in (("pickup", 0), ("dropoff", 10))
    }


def corrupt_last_row_group(content: bytes) -> bytes:
    """Corrupt the last Parquet row group, leaving the footer and earlier row groups intact."""
    metadata = pq.read_metadata(io.BytesIO(content))
    offset = metadata.row_group(metadata.num_row_groups - 1).column(0).data_page_offset
    return content[:offset] + b"\xff" * 16 + content[offset + 16 :]


def write_tree(root_dir: Path, files: dict[str, bytes]) -> str:
    """Write each file to its relative path under `root_dir` and return the root path."""
    for path, content in files.items():
        (root_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (root_dir / path).write_bytes(content)
    return str(root_dir)


VALID_PARQUET = parquet(
    **times("tpep_", 450), fare_amount=[float(n) for n in range(450)]
)
CSV_EXPORT = (
    'tpep_pickup_datetime,fare_amount\r\n2021-03-14 02:30:00,"7.5"\n\n"2021-03-14 02:30:00.25",-1\n'
    '2021-02-30 10:00:00,3\nNaT,"1,234.50"\n,\n2021-03-14,NaN\n2021-03-14T02:30:00,1d\n'
    "2021-03-14 02:30:00\n2021-03-14 02:30:00,4,extra\ntpep_pickup_datetime,fare_amount\n"
).encode()

FILES = {
    "yellow_tripdata_2021-03.parquet": VALID_PARQUET,
    "drop 2009/[a] 100%20/yellow_tripdata_2021-03.parquet": VALID_PARQUET,
    "_late/.kept/yellow_tripdata_2021-03.parquet": VALID_PARQUET,
    "_late/taxi_2021-03.csv": CSV_EXPORT + b"  \n,5\r",
    "2021/yellow_tripdata_2009-03.parquet": VALID_PARQUET,
    "2021/yellow_tripdata_2009-04.parquet": b"",
    "2021/yellow_tripdata_.parquet": VALID_PARQUET,
    "2021/Yellow_tripdata_2021-03.parquet": VALID_PARQUET,
    "2021/old_yellow_tripdata_2021-03.parquet": VALID_PARQUET,
    "2021/yellow_tripdata_2021-03.PARQUET": VALID_PARQUET,
    "2021/yellow_tripdata_2021-03.parquet.tmp": VALID_PARQUET,
    "bad/yellow_tripdata_2021-04.parquet": b"",
    "bad/yellow_tripdata_2021-05.parquet": VALID_PARQUET[:-20],
    "bad/yellow_tripdata_2021-06.parquet": b"<html>not found</html>",
    "bad/yellow_tripdata_2021-07.parquet": corrupt_last_row_group(VALID_PARQUET),
    "drift/yellow_tripdata_2021-08.parquet": parquet(**times("tpep_", 0)),
    "drift/yellow_tripdata_2021-09.parquet": parquet(
        Trip_Start=[START], PU_Location=[1]
    ),
    "drift/yellow_tripdata_2021-10.parquet": parquet(
        FareAmount=[3.0], Pickup_DateTime=[START], Pickup_Location=[1], Fare_Amount=[4]
    ),
    "drift/green_tripdata_2021-03.parquet": parquet(
        LPEP_DROPOFF_DATETIME=["2021-03-14 02:30:00.5"] * 4
        + ["2020-01-01 00:10:00", "unknown"],
        lpep_pickup_datetime=["2021-03-14 02:30:00"] * 4 + ["2019-12-31 23:55:00", ""],
        pickup_datetime=[datetime(1999, 1, 1)] * 6,
        PULocationID=pa.array(
            ["12.0", "12.5", "n/a", "7", "12", None]
        ).dictionary_encode(),
        DOLocationID=[12.0, 12.5, nan, 8.0, 3.0, None],
        passenger_count=pa.array([1, 1, None, 6, 0, 1], "int8"),
        fare_amount=["9.5", "NaN", "", "-1", "1e1", "n/a"],
        trip_distance=["+1", " 2. ", ".5", "1,5", "inf", "-0"],
        tip_amount=[Decimal("1.25")] * 6,
    ),
    "drift/fhv_tripdata_2021-03.parquet": parquet(
        **times("", 2), SR_Flag=[1, None], x=[[1], []]
    ),
    "drift/fhv_tripdata_2021-04.parquet": parquet(
        pickup_datetime=[START],
        tip_amount=[None],
        fare_amount=[[1.5]],
        trip_distance=[b"\xff"],
    ),
    "drift/fhvhv_tripdata_2021-03.parquet": parquet(
        **times("", 3),
        base_passenger_fare=[-1.0, nan, 5.0],
        fare_amount=[1.0, -1.0, -1.0],
    ),
    "text/taxi_2021-03.csv": CSV_EXPORT,
    "text/a+b 5%/deeper/taxi_2021-03.csv.gz": gzip.compress(CSV_EXPORT),
    "text/taxi_2021-04.csv": b"",
    "text/Taxi_2021-05.csv": CSV_EXPORT,
    "text/poi_museum.csv": (
        '\ufeffNAME;the_geom;Longitude;Latitude\r\n"A ""B""; C";POINT (-73.97 40.73);1;2\r\n\r\n'
        ' Café ;"POINT(-74 40)"\r\nshort\r\n;;;\r\nlong;POINT (1.0 2.0);;;\r\n"";x\r\n5" nail\r\n'
        f'"{"long; " * 3000}";POINT (-73.985 40.715)'
    ).encode(),
    "text/poi_high_school.csv": b"Latitude;NAME;Longitude\n40.73;Hill;-73.97\nn/a;Dale;-74\n40.1\n",
    "text/poi_college.csv": b"NAME;Latitude\nNowhere;40.7\n",
    "text/poi_art_gallery.csv": b"",
}
