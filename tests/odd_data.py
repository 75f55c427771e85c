"""Generate a small dataset with a high rate of every kind of data quality issue.

All data is synthetic, and the malformed payloads are intentionally corrupt.
"""

import json
from datetime import timedelta
from pathlib import Path
from random import Random

from tests.builders import (
    SLOT_DURATION,
    at,
    document_row,
    info_entry,
    info_row,
    latitude_north_by,
    payload,
    status_entry,
    status_row,
    write_data_dir,
)

# Start times of seven-hour windows that cover the spring DST change, a month end and midnights.
START_TIMES = [
    "2023-03-11 22:00",
    "2023-03-26 21:00",
    "2023-03-28 00:00",
    "2023-03-29 00:00",
    "2023-03-30 00:00",
    "2023-03-31 21:00",
    "2023-04-02 21:00",
    "2023-04-07 21:00",
]
EDGE_CASE_IDS = [
    " 1001 ",
    "01002",
    "+7",
    "-5",
    "2147483647",
    "2147483648",
    "",
    "hub-7",
    "7.0",
    None,
]
NAMES = [
    *("Elm St / Oak Ave", "ELM ST/OAK AVE", "Élm St / Oak Av"),
    *(" a / A / b", "b / ", "", " ", None),
]
POSITIONS = [
    *[(45.0, -75.0)] * 4,
    *[
        (latitude_north_by(metres), -75.0)
        for metres in (40, -40, 300, -300, 700, 1100, 1500, 4000)
    ],
    (10.0, 179.9995),
    (10.0, -179.9995),
    (10.0, 180.0),
    (90.0, 0.0),
    (89.9999, 120.0),
    (-45.0, 105.0),
    (0.0, 0.0),
    (91.0, 10.0),
    (float("nan"), 5.0),
    (None, 5.0),
]


def write_edge_case_data(data_dir: Path, seed: int = 1) -> str:
    random = Random(seed)
    status = _status_rows(random)
    float_timestamps = [1680436800.9, -1.5, float("nan"), float("inf"), 2.0**63, None]
    legacy = [
        row | {"last_reported": random.choice(float_timestamps)} for row in status[:60]
    ]
    return write_data_dir(
        data_dir,
        raw_status=_add_duplicates(random, status),
        legacy_status=legacy,
        raw_info=_add_duplicates(random, _info_rows(random)),
        status_feed=_add_duplicates(
            random, _documents(random, _status_entry, SLOT_DURATION)
        ),
        info_feed=_add_duplicates(
            random, _documents(random, _info_entry, timedelta(hours=18))
        ),
        refresh_requests=_refresh_request_rows(),
    )


def _maybe_edge_case(random: Random, default, *edge_cases, chance: float = 0.08):
    return random.choice(edge_cases) if random.random() < chance else default


def _add_duplicates(random: Random, rows: list[dict]) -> list[dict]:
    rows = rows + random.sample(rows, len(rows) // 10)
    random.shuffle(rows)
    return rows


def _add_arrival_delay(random: Random, row: dict) -> dict:
    delay_minutes = _maybe_edge_case(
        random, 0, 25, 59, 60, 600, 1440, 1441, 4000, chance=0.15
    )
    return row | {"arrived_at": row["captured_at"] + timedelta(minutes=delay_minutes)}


def _status_rows(random: Random) -> list[dict]:
    rows = []
    for station in [1000, 1000, *range(1000, 1016)]:
        for start in random.sample(START_TIMES, len(START_TIMES) - 1):
            bikes = random.randrange(9)
            report_offset = 0
            is_renting = True
            gap_slots = 0
            for slot in (at(start) + n * SLOT_DURATION for n in range(43)):
                bikes = min(
                    8, max(0, bikes + random.choice([-6, -2, -1, 0, 0, 0, 0, 1, 2, 5]))
                )
                report_offset += random.random() < 0.2
                is_renting ^= random.random() < (0.03 if is_renting else 0.3)
                gap_slots = max(
                    gap_slots - 1, _maybe_edge_case(random, 0, 1, 5, 6, 14, chance=0.03)
                )
                if gap_slots or slot.hour == 4 and slot.minute < 20:
                    continue
                row = status_row(
                    _maybe_edge_case(random, station, *EDGE_CASE_IDS, chance=0.03),
                    slot,
                    _maybe_edge_case(random, bikes, None, -1, 0, 90, chance=0.04),
                    _maybe_edge_case(random, 8 - bikes, None, -1, 0, chance=0.04),
                    num_docks_disabled=_maybe_edge_case(random, 0, None, -1, 4),
                    boost_count=_maybe_edge_case(random, bikes // 3, None),
                    efit_count=_maybe_edge_case(random, 0, None, 2),
                    last_reported=_maybe_edge_case(
                        random, 1678000000 + report_offset, None, -1, 10**12
                    ),
                    is_charging_station=_maybe_edge_case(random, False, True, None),
                    is_renting=_maybe_edge_case(random, is_renting, None),
                    is_installed=_maybe_edge_case(random, True, None, False),
                    feed_id=_maybe_edge_case(random, station % 3, 3, chance=0.02),
                    entry_no=random.randrange(3),
                )
                key = row["snapshot_key"]
                edge_case_keys = f"{key}_retry", "20230403_x", "20230231", "by hand", ""
                key = _maybe_edge_case(random, key, *edge_case_keys)
                rows.append(_add_arrival_delay(random, row | {"snapshot_key": key}))
    return rows


def _random_station_details(random: Random) -> dict:
    lat, lon = random.choice(POSITIONS[: random.choice([12, len(POSITIONS)])])
    return {
        "name": random.choice(NAMES),
        "physical_configuration": random.choice(["REGULAR", "regular", None]),
        "lat": lat,
        "lon": lon,
        "capacity": _maybe_edge_case(
            random, random.randrange(7, 12), 0, -1, None, chance=0.2
        ),
        "is_charging_station": _maybe_edge_case(random, False, True, None, chance=0.3),
        "is_virtual_station": _maybe_edge_case(random, False, True, None, chance=0.3),
    }


def _info_rows(random: Random) -> list[dict]:
    rows = []
    for station in [1000, *range(1000, 1014), *range(1020, 1045)]:
        details = _random_station_details(random)
        days = [start[:10] for start in START_TIMES] + ["2023-04-03", "2023-04-11"]
        for day in random.sample(days, 7):
            details = _maybe_edge_case(
                random, details, _random_station_details(random), chance=0.2
            )
            station_id = _maybe_edge_case(random, station, *EDGE_CASE_IDS)
            row = info_row(station_id, day, **details, feed_id=station % 3)
            key = _maybe_edge_case(
                random, row["snapshot_key"], "20230403_backfill", "by hand"
            )
            rows.append(_add_arrival_delay(random, row | {"snapshot_key": key}))
    return rows


def _status_entry(random: Random) -> dict:
    candidate_type_ids = ["ICONIC", "BOOST", "EFIT", "efit", "CARGO", None]
    type_ids = random.choices(candidate_type_ids, k=random.randrange(5))
    vehicles = [
        (type_id, _maybe_edge_case(random, random.randrange(4), None))
        for type_id in type_ids
    ]
    station_id = _maybe_edge_case(
        random, random.randrange(1000, 1004), *EDGE_CASE_IDS, chance=0.2
    )
    return status_entry(
        station_id, _maybe_edge_case(random, 2, None, -1, 0), vehicles=vehicles
    )


def _info_entry(random: Random) -> dict:
    station_id = _maybe_edge_case(
        random, random.randrange(998, 1004), *EDGE_CASE_IDS, chance=0.2
    )
    return info_entry(
        station_id,
        **_random_station_details(random) | {"lat": random.choice([45, 45.25, 1e-7])},
    )


def _documents(random: Random, make_entry, interval: timedelta) -> list[dict]:
    documents = []
    for _ in range(150):
        entries = [make_entry(random) for _ in range(random.randrange(4))]
        entry = make_entry(random)
        key = random.choice(list(entry))
        malformed_entries = [
            {name: value for name, value in entry.items() if name != key},
            entry
            | {key: random.choice([None, "7", 1.5, True, [], {}, [7], [{"count": 1}]])},
            entry | {"kiosk": random.choice([None, {"status": 1}]), "Status": 1},
            random.choice([None, 7, {}]),
        ]
        body = payload(
            *entries,
            *_maybe_edge_case(
                random, [], *([item] for item in malformed_entries), chance=0.3
            ),
        )
        malformed_payloads = [
            None,
            " ",
            body[:-2],
            body + "x",
            "<html>",
            "[]",
            '{"data": {"stations": {}}}',
        ]
        body = _maybe_edge_case(
            random,
            body,
            json.dumps(json.loads(body), indent=1),
            *malformed_payloads,
            chance=0.2,
        )
        captured_at = at("2023-04-02 23:01") + random.randrange(10) * interval
        captured_at += timedelta(seconds=random.choice([0, 0, 239.999999, 240, -60]))
        key_override = _maybe_edge_case(
            random, None, "20230403_00-00", "20230403", "a/b=c", ""
        )
        row = document_row(
            captured_at,
            payload=body,
            key_override=key_override,
            feed_id=random.randrange(4),
        )
        documents.append(_add_arrival_delay(random, row))
    return documents


def _refresh_request_rows() -> list[dict]:
    requests = [
        ("2023-03-12 01:01", None),
        ("2023-03-13 01:01", ""),
        ("2023-04-03 01:01", None),
        ("2023-04-03 02:00", "2023-04-03"),
        ("2023-04-03 02:00", "2023-04-03"),
        ("2023-04-20 09:00", "2023-03-28"),
        ("2023-04-20 09:00", "2023-01-01"),
        *(
            ("2023-04-21 09:00", target_date)
            for target_date in (
                "2023-02-30",
                "2023-4-2",
                " 2023-04-02",
                "2023-04-02\n",
                "yesterday",
                " ",
            )
        ),
    ]
    return [
        {
            "request_id": request_id,
            "requested_at": at(requested_at),
            "target_date": target_date,
        }
        for request_id, (requested_at, target_date) in enumerate(requests)
    ]
