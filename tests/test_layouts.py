"""Fuzz test schema validation against a Python reference, using mutated synthetic documents."""

import json
from collections import Counter
from random import Random

import pytest
from pyspark.sql.types import ArrayType, DataType, StructType

from dockstats import schemas
from dockstats.operators import documents
from dockstats.operators.documents import INFO, STATUS, Feed
from tests.builders import document_row, info_entry, landed, status_entry, values

FUZZ_VALUES = [
    None,
    None,
    "7",
    "",
    7,
    -(2**63),
    2**63,
    7.0,
    7.25,
    1e300,
    True,
    [],
    [7],
    {},
]
PYTHON_TYPES = {
    schemas.STRING: [str],
    schemas.BOOLEAN: [bool],
    schemas.DOUBLE: [int, float],
}


def matches_schema(value, data_type: DataType, feed: Feed) -> bool:
    if isinstance(data_type, ArrayType):
        return isinstance(value, list) and all(
            matches_schema(item, data_type.elementType, feed) for item in value
        )
    if isinstance(data_type, StructType):
        return has_required_keys(value, data_type, feed) and all(
            matches_schema(value.get(field.name), field.dataType, feed)
            for field in data_type
        )
    if data_type == schemas.LONG:
        return value is None or type(value) is int and -(2**63) <= value < 2**63
    return value is None or type(value) in PYTHON_TYPES[data_type]


def has_required_keys(value, schema: StructType, feed: Feed) -> bool:
    return (
        isinstance(value, dict)
        and set(schema.names) - feed.optional_keys <= value.keys()
    )


def reference_verdict(body: dict, feed: Feed) -> str:
    data = body.get("data")
    stations = data.get("stations") if isinstance(data, dict) else None
    if not isinstance(stations, list):
        return "no_stations"
    if not all(has_required_keys(entry, feed.entry, feed) for entry in stations):
        return "missing_key"
    return (
        "ok" if matches_schema(stations, ArrayType(feed.entry), feed) else "wrong_type"
    )


def mutate_value(value, rng: Random):
    if isinstance(value, list):
        return [replace_or_mutate(item, rng) for item in value]
    if not isinstance(value, dict):
        return value
    shuffled_keys = rng.sample(list(value), len(value))
    return {
        key.upper() if rng.random() < 0.01 else key: replace_or_mutate(value[key], rng)
        for key in shuffled_keys
    }


def replace_or_mutate(value, rng: Random):
    return rng.choice(FUZZ_VALUES) if rng.random() < 0.02 else mutate_value(value, rng)


@pytest.mark.parametrize("feed", [STATUS, INFO], ids=lambda feed: feed.kind)
def test_verdicts_match_reference_implementation(feed):
    rng = Random(3)
    entry = (
        status_entry(vehicles=[("EFIT", 1), ("BOOST", 2)])
        if feed is STATUS
        else info_entry()
    )
    bodies = [
        mutate_value({"data": {"stations": [entry] * rng.randrange(4)}}, rng)
        for _ in range(4000)
    ]
    document_rows = [
        document_row("2023-04-02 08:01", payload=json.dumps(body)) for body in bodies
    ]
    actual = values(
        documents.validate_documents(landed(*document_rows), feed),
        "capture_id",
        "verdict",
    )
    expected = [reference_verdict(body, feed) for body in bodies]
    assert [verdict for _, verdict in actual] == expected
    assert len(Counter(expected)) == 4 and min(Counter(expected).values()) > 100
