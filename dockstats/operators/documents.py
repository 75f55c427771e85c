"""Parse, validate and flatten landed JSON documents into raw rows.

Each payload is parsed once, into a variant. Unlike a typed JSON read, a variant distinguishes a
missing key from an explicit null and the number 7 from the string "7", as schema validation
requires.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_size,
    coalesce,
    col,
    concat,
    exists,
    explode,
    expr,
    forall,
    lit,
    map_keys,
    posexplode_outer,
    schema_of_variant,
    to_variant_object,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from dockstats import schemas
from dockstats.functions import clock, stock
from dockstats.operators.ranking import get_latest_per_group
from dockstats.operators.skew import spread
from dockstats.session import JSON_SETTINGS, apply_default_settings


@dataclass(frozen=True)
class Feed:
    """The schema of one document type and the rules for converting its entries to raw rows."""

    kind: str
    entry: StructType
    optional_keys: frozenset[str]
    raw_schema: StructType
    stamp: Callable[[Column], dict[str, Column]]
    default_key: Callable[..., Column]
    derived_columns: Callable[[], dict[str, Column]]


_VEHICLE_SCHEMA = schemas.build_schema(
    vehicle_type_id=schemas.STRING, count=schemas.LONG
)

STATUS = Feed(
    kind="status",
    entry=schemas.build_schema(
        {"vehicle_types_available"},
        station_id=schemas.STRING,
        **schemas.STATION_STATE_FIELDS,
        vehicle_types_available=ArrayType(_VEHICLE_SCHEMA),
    ),
    optional_keys=frozenset({"last_reported"}),
    raw_schema=schemas.RAW_STATUS,
    stamp=lambda captured_at: clock.format_slot_columns(
        clock.nearest_slot(captured_at)
    ),
    default_key=clock.slot_key,
    derived_columns=lambda: stock.vehicle_counts(col("vehicle_types_available")),
)

INFO = Feed(
    kind="info",
    entry=schemas.build_schema(
        station_id=schemas.STRING, **schemas.STATION_DETAIL_FIELDS
    ),
    optional_keys=frozenset(),
    raw_schema=schemas.RAW_INFO,
    stamp=lambda captured_at: {"date": captured_at.cast("date").cast("string")},
    default_key=clock.day_key,
    derived_columns=dict,
)

# Regex of the `schema_of_variant` type names accepted for each declared type.
_ACCEPTED_TYPES = {
    schemas.STRING: "STRING",
    schemas.BOOLEAN: "BOOLEAN",
    schemas.LONG: "BIGINT",
    schemas.DOUBLE: r"BIGINT|DECIMAL\(\d+,\d+\)|DOUBLE",
}

# The parser ignores trailing content after the first JSON value. To detect it, the payload is
# parsed as the first element of an array, and is well-formed only if this sentinel is the second.
_END_SENTINEL = "dockstats: end of payload"
_STATIONS_PATH = "$[0].data.stations"


def parsed(documents: DataFrame) -> DataFrame:
    """Parse the payload into the `parsed` variant column that `extract_stations` reads.

    Duplicate keys in an object are legal JSON, and the last value is used. Spark only accepts them
    with a session config that `build_session` sets. It is applied here as a default for other
    sessions, without overriding a value set by the caller.
    """
    apply_default_settings(documents.sparkSession, JSON_SETTINGS)
    wrapped = concat(lit("["), "payload", lit(f',"{_END_SENTINEL}"]'))
    return _with_column_evaluated_once(
        spread(documents), "parsed", try_parse_json(wrapped)
    )


def extract_stations(entry_type: str) -> Column:
    """Extract `data.stations`, or null if it is not an array. Uncastable entries become null."""
    return try_variant_get("parsed", _STATIONS_PATH, f"array<{entry_type}>")


def validate_documents(documents: DataFrame, feed: Feed) -> DataFrame:
    """Validate each document against the feed's schema and record the result in `verdict`.

    The verdict is the first that applies of 'unreadable_name' (no network or capture time),
    'not_json', 'no_stations', 'missing_key', 'wrong_type' and 'ok'. `entries` is the length of the
    station list. Accepted documents get typed `stations` and a null `payload`; rejected documents
    keep their payload for quarantine.
    """
    stations = col("listed")
    schema = ArrayType(feed.entry)
    required_keys = [
        name for name in feed.entry.names if name not in feed.optional_keys
    ]

    def has_missing_key(entry: Column) -> Column:
        return ~array_size(
            array_except(lit(required_keys), map_keys(entry))
        ).eqNullSafe(0)

    # One schema is inferred for the whole array, so a single value of another type changes it.
    inferred_schema = schema_of_variant(to_variant_object(stations))
    matches_schema = _has_required_fields(
        stations, schema, feed.optional_keys
    ) & inferred_schema.rlike(f"^{_build_schema_pattern(schema)}$")
    verdict = (
        when(expr("feed_id IS NULL OR captured_at IS NULL"), "unreadable_name")
        .when(
            ~try_variant_get("parsed", "$[1]", "string").eqNullSafe(_END_SENTINEL),
            "not_json",
        )
        .when(stations.isNull(), "no_stations")
        .when(matches_schema, "ok")
        .when(
            exists(extract_stations("map<string,variant>"), has_missing_key),
            "missing_key",
        )
        .otherwise("wrong_type")
    )
    with_stations = parsed(documents).withColumn(
        "listed", extract_stations(_to_variant_schema(feed.entry))
    )
    return _with_column_evaluated_once(with_stations, "verdict", verdict).select(
        "capture_id",
        "feed_id",
        "captured_at",
        "arrived_at",
        "key_override",
        "verdict",
        array_size(stations).alias("entries"),
        when(is_accepted(), extract_stations(feed.entry.simpleString())).alias(
            "stations"
        ),
        when(~is_accepted(), col("payload")).alias("payload"),
    )


def is_accepted() -> Column:
    """Return whether a document passed validation."""
    return col("verdict") == "ok"


def deduplicate_captures(documents: DataFrame) -> DataFrame:
    """Drop redelivered documents, which are exact duplicates of the original."""
    return get_latest_per_group(documents, ["capture_id"], ["arrived_at"])


def with_snapshot_key(documents: DataFrame, feed: Feed) -> DataFrame:
    """Add the feed's time columns and the `snapshot_key`, using `key_override` when it is set."""
    time_columns = feed.stamp(col("captured_at"))
    key = coalesce(
        "key_override", feed.default_key(**{name: col(name) for name in time_columns})
    )
    return documents.withColumns(time_columns).withColumn("snapshot_key", key)


def get_latest_documents(documents: DataFrame, *group_cols: str) -> DataFrame:
    """Return the most recently captured document that passed validation in each group."""
    return get_latest_per_group(
        documents.filter(is_accepted()), group_cols, ["captured_at", "capture_id"]
    )


def entries(documents: DataFrame) -> DataFrame:
    """Explode `stations` into rows indexed by `entry_no`, with a placeholder row if it is empty."""
    metadata_cols = [name for name in documents.columns if name != "stations"]
    exploded = documents.select(
        *metadata_cols, posexplode_outer("stations").alias("entry_no", "entry")
    )
    return exploded.select(*metadata_cols, "entry_no", "entry.*")


def flatten_documents(documents: DataFrame, feed: Feed) -> DataFrame:
    """Flatten accepted documents from `with_snapshot_key` into raw rows, including placeholders."""
    return (
        entries(documents)
        .withColumns(feed.derived_columns())
        .select(feed.raw_schema.names)
    )


def get_latest_snapshots(documents: DataFrame, feed: Feed) -> DataFrame:
    """Return the raw rows of the latest accepted document per network and snapshot key."""
    return flatten_documents(
        get_latest_documents(
            with_snapshot_key(documents, feed), "feed_id", "snapshot_key"
        ),
        feed,
    )


def _with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column through a generator so downstream filters do not recompute it."""
    return df.withColumn(name, explode(array(value)))


def _to_variant_schema(schema: DataType) -> str:
    """Return the schema as DDL with variant leaves: SQL null if absent, variant null if JSON null."""
    if isinstance(schema, ArrayType):
        return f"array<{_to_variant_schema(schema.elementType)}>"
    if isinstance(schema, StructType):
        return f"struct<{','.join(f'{field.name}:{_to_variant_schema(field.dataType)}' for field in schema)}>"
    return "variant"


def _has_required_fields(
    value: Column, schema: DataType, optional_keys: frozenset[str]
) -> Column:
    """Check that an untyped value has every array, object and key that the schema requires."""
    if isinstance(schema, ArrayType):
        return forall(
            value,
            lambda element: _has_required_fields(
                element, schema.elementType, optional_keys
            ),
        )
    if isinstance(schema, StructType):
        required_fields = (field for field in schema if field.name not in optional_keys)
        return reduce(
            and_,
            (
                _has_required_fields(value[field.name], field.dataType, optional_keys)
                for field in required_fields
            ),
        )
    return value.isNotNull()


def _build_schema_pattern(schema: DataType) -> str:
    """Build a regex for the `schema_of_variant` output of values that are null or match `schema`."""
    if isinstance(schema, ArrayType):
        return f"(VOID|ARRAY<{_build_schema_pattern(schema.elementType)}>)"
    if isinstance(schema, StructType):
        field_patterns = (
            f"{name}: {_build_schema_pattern(schema[name].dataType)}"
            for name in sorted(schema.names)
        )
        return f"(VOID|OBJECT<{', '.join(field_patterns)}>)"
    return f"(VOID|{_ACCEPTED_TYPES[schema]})"
