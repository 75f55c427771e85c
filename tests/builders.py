"""Builders for small test inputs. All stations, names and documents are synthetic."""

import json
from collections.abc import Callable, Iterable
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

from dockstats import schemas

SLOT_DURATION = timedelta(minutes=10)
METRES_PER_DEGREE = 111_194.9266

INPUT_SCHEMAS = {
    "status_feed": schemas.LANDED_DOCUMENTS,
    "info_feed": schemas.LANDED_DOCUMENTS,
    "raw_status": schemas.RAW_STATUS,
    "raw_info": schemas.RAW_INFO,
    "refresh_requests": schemas.REFRESH_REQUESTS,
    "status_files": schemas.ARCHIVED_FILES,
    "legacy_status": schemas.build_schema(
        **{
            name: schemas.DOUBLE if name == "last_reported" else data_type
            for name, data_type in schemas.get_column_types(schemas.RAW_STATUS).items()
            if name != "is_charging_station"
        },
        num_bikes_disabled=schemas.LONG,
    ),
}

_capture_ids = count(1_000_000)


def at(time: str | datetime) -> datetime:
    return datetime.fromisoformat(time) if isinstance(time, str) else time


def status_entry(station_id="1", bikes=3, docks=7, vehicles=(), **overrides) -> dict:
    return {
        "station_id": None if station_id is None else str(station_id),
        "num_bikes_available": bikes,
        "num_docks_available": docks,
        "num_docks_disabled": 0,
        "last_reported": 1680436800,
        "is_charging_station": False,
        "status": "IN_SERVICE",
        "is_installed": True,
        "is_renting": True,
        "is_returning": True,
        "vehicle_types_available": [
            {"vehicle_type_id": type_id, "count": n} for type_id, n in vehicles
        ],
    } | overrides


def info_entry(station_id="1", **overrides) -> dict:
    return {
        "station_id": None if station_id is None else str(station_id),
        "name": "Alder St / Birch Ave",
        "physical_configuration": "REGULAR",
        "lat": 45.0,
        "lon": -75.0,
        "address": "1 Alder St",
        "capacity": 10,
        "is_charging_station": False,
        "is_virtual_station": False,
    } | overrides


def payload(*entries) -> str:
    return json.dumps({"ttl": 10, "data": {"stations": list(entries)}})


def _capture_metadata(captured_at: datetime) -> dict:
    return {
        "feed_id": 1,
        "capture_id": next(_capture_ids),
        "entry_no": 0,
        "captured_at": captured_at,
        "arrived_at": captured_at + timedelta(seconds=5),
    }


def document_row(time, *entries, **overrides) -> dict:
    return (
        _capture_metadata(at(time))
        | {"key_override": None, "payload": payload(*entries)}
        | overrides
    )


def status_row(station_id, slot, bikes=3, docks=7, **overrides) -> dict:
    slot = at(slot)
    derived_fields = {
        "iconic_count": bikes,
        "boost_count": 0,
        "efit_count": 0,
        "date": f"{slot:%Y-%m-%d}",
        "hour": f"{slot:%H}",
        "minute": f"{slot:%M}",
        "snapshot_key": f"{slot:%Y%m%d_%H-%M}",
    }
    metadata = _capture_metadata(slot + timedelta(minutes=1))
    return (
        status_entry(station_id, bikes, docks) | derived_fields | metadata | overrides
    )


def series(station_id, start, bike_counts, capacity=10, **overrides) -> list[dict]:
    """Build a station's status rows for consecutive slots; a bike count of None skips its slot."""
    return [
        status_row(
            station_id,
            at(start) + n * SLOT_DURATION,
            bikes,
            capacity - bikes,
            **overrides,
        )
        for n, bikes in enumerate(bike_counts)
        if bikes is not None
    ]


def info_row(station_id, day="2023-04-02", **overrides) -> dict:
    captured_at = at(day) + timedelta(minutes=1)
    derived_fields = {
        "date": f"{captured_at:%Y-%m-%d}",
        "snapshot_key": f"{captured_at:%Y%m%d}",
    }
    return (
        info_entry(station_id)
        | derived_fields
        | _capture_metadata(captured_at)
        | overrides
    )


def latitude_north_by(metres: float) -> float:
    """Return the latitude `metres` north of the default position."""
    return 45.0 + metres / METRES_PER_DEGREE


def make_arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema.toNullable()))


def make_dataframe(rows: list[dict], schema: StructType) -> DataFrame:
    return SparkSession.active().createDataFrame(
        make_arrow_table(rows, schema), schema.toNullable()
    )


def raw_status(*rows: dict) -> DataFrame:
    return make_dataframe(list(rows), schemas.RAW_STATUS)


def raw_info(*rows: dict) -> DataFrame:
    return make_dataframe(list(rows), schemas.RAW_INFO)


def landed(*documents: dict) -> DataFrame:
    return make_dataframe(list(documents), schemas.LANDED_DOCUMENTS)


def write_data_dir(folder: Path, **tables: list[dict]) -> str:
    """Write the input tables to `folder` and return its path; unspecified tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def values(df: DataFrame, *columns: str) -> list:
    """Collect columns or SQL expressions as sorted tuples (scalars for one column), nulls last."""
    rows = [tuple(row) for row in df.selectExpr(*columns).collect()]
    rows.sort(key=lambda row: [(value is None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def evaluate_column_function(
    function: Callable[[Column], Column], data_type: DataType, inputs: Iterable
) -> list:
    """Apply a column function to each input value and return the results."""
    df = make_dataframe(
        [{"value": value} for value in inputs], schemas.build_schema(value=data_type)
    )
    return [row[0] for row in df.select(function(df["value"])).collect()]


def list_parquet_files(folder: str | Path) -> set[Path]:
    return set(Path(folder).rglob("*.parquet"))
