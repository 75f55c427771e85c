"""Station details from information snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from dockstats.functions import geo, text
from dockstats.operators.ranking import get_latest_per_group
from dockstats.operators.status import filter_valid_station_ids


def typed_info(raw_info: DataFrame) -> DataFrame:
    """Cast the station id and date, and split the station name into its two street names."""
    return raw_info.withColumns(
        {
            "station_id": text.to_integer(col("station_id")),
            "date": text.to_date(col("date")),
            **text.split_street_names(col("name")),
        }
    )


def current_stations(raw_info: DataFrame) -> DataFrame:
    """Return the latest record for each station."""
    return get_latest_per_group(
        filter_valid_station_ids(typed_info(raw_info)), ["station_id"]
    )


def get_daily_stations(raw_info: DataFrame) -> DataFrame:
    """Return the latest record for each station on each day it was listed."""
    return get_latest_per_group(
        filter_valid_station_ids(typed_info(raw_info)), ["station_id", "date"]
    )


def get_geolocated_stations(raw_info: DataFrame) -> DataFrame:
    """Return the stations whose latest record has valid coordinates."""
    return current_stations(raw_info).filter(
        geo.is_valid_position(col("lat"), col("lon"))
    )
