"""Find ids that probably refer to the same physical station, by proximity and fuzzy name matching.

Candidate pairs are blocked on both location and name, which avoids an all-pairs comparison even at
a depot where thousands of ids share a position. Name blocking uses the pigeonhole principle: if a
name is split into `max_edits + 1` segments, at least one appears unchanged in any matching name,
shifted by at most `max_edits` characters.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    length,
    levenshtein,
    lit,
    sequence,
    struct,
    substr,
    when,
)

from dockstats.functions import geo, text
from dockstats.operators.proximity import (
    cube,
    find_patches_within,
    choose_search_radii,
    aggregate_sites,
)
from dockstats.operators.skew import salted_join
from dockstats.operators.stations import get_geolocated_stations
from dockstats.sources import inputs
from dockstats.sources.scratch import materialize


def find_duplicates(
    stations: DataFrame, max_distance_m: float = 100.0, max_edits: int = 3
) -> DataFrame:
    """Find pairs of geolocated stations within `max_distance_m` with similar normalized names."""
    named_stations = materialize(
        stations.select(
            "station_id", "lat", "lon", text.normalize_name(col("name")).alias("name")
        ).filter(col("name") != "")
    )
    label = struct("lat", "lon", "name")
    matches = _find_similar_labels(named_stations, max_distance_m, max_edits)
    for side in ("a", "b"):
        ids = named_stations.select(
            label.alias(side), col("station_id").alias(f"station_{side}")
        )
        matches = salted_join(matches, ids, [side])
    return matches.filter("station_a < station_b").select(
        "station_a", "station_b", "distance_m", "name_edits"
    )


def _find_similar_labels(
    stations: DataFrame, max_distance_m: float, max_edits: int
) -> DataFrame:
    """Return matching pairs `a`, `b` of deduplicated (position, name) labels, in both orders."""
    sites = aggregate_sites(stations)
    candidate_cubes = (
        find_patches_within(sites, sites, choose_search_radii(sites, max_distance_m))
        .filter("here.site_id != site_id OR stations > 1")
        .select("here.lat", "here.lon", "cube")
        .distinct()
    )
    labels = stations.select("lat", "lon", "name").distinct()
    label = struct("lat", "lon", "name")
    name_length = length("name")
    blocking_keys = ["cube", "length", "piece_no", "piece"]
    num_segments = max_edits + 1

    segment_index = (
        labels.withColumns({"length": name_length, "shift": lit(0)})
        .withColumn("piece_no", explode(lit(list(range(num_segments)))))
        .withColumns(
            {"cube": cube(max_distance_m), "piece": _name_segment(num_segments)}
        )
        .select(*blocking_keys, label.alias("b"))
    )
    # At least one unchanged segment has no more edits on each side than segments on that side.
    max_edits_before = col("piece_no")
    max_edits_after = max_edits - col("piece_no")
    probes = (
        labels.join(candidate_cubes, ["lat", "lon"])
        .withColumn("piece_no", explode(lit(list(range(num_segments)))))
        .withColumn("shift", explode(sequence(-max_edits_before, max_edits_before)))
        .withColumn(
            "longer_after", explode(sequence(-max_edits_after, max_edits_after))
        )
        .withColumn("length", name_length - col("shift") - col("longer_after"))
        .withColumn("piece", _name_segment(num_segments))
        .select(*blocking_keys, label.alias("a"))
    )
    distance_m = geo.distance_m(col("a"), col("b"))
    edit_distance = levenshtein("a.name", "b.name", max_edits)
    return (
        salted_join(probes, segment_index, blocking_keys)
        .select(
            "a", "b", distance_m.alias("distance_m"), edit_distance.alias("name_edits")
        )
        .filter((col("distance_m") <= max_distance_m) & (col("name_edits") >= 0))
        .distinct()
    )


def _name_segment(num_segments: int) -> Column:
    """Extract segment `piece_no` of `name`, with bounds based on `length` and offset by `shift`."""
    start, end = (
        floor((col("piece_no") + i) * col("length") / num_segments) for i in (0, 1)
    )
    shifted_start = start + col("shift")
    return when(shifted_start >= 0, substr("name", shifted_start + 1, end - start))


def duplicate_station_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of likely duplicate ids, which would split a single station's history."""
    return find_duplicates(get_geolocated_stations(inputs.raw_info(spark, data_dir)))
