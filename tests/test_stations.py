from random import Random

from dockstats.operators.documents import INFO
from dockstats.plans.pipeline.ingest import get_quarantine_table
from dockstats.plans.stations.dimension import (
    upsert_from_documents,
    initialise_dimension,
)
from dockstats.plans.stations.history import STATION_HISTORY, merge_history
from dockstats.sources.tables import Warehouse
from tests.builders import document_row, info_entry, info_row, landed, raw_info, values
from tests.compare import assert_same_rows


def test_upsert_keeps_unlisted_stations_and_applies_only_newer_entries(warehouse):
    initialise_dimension(raw_info(*map(info_row, (1, 2, 3, 4))), warehouse)
    batch_df = landed(
        document_row(
            "2023-04-03 00:01",
            info_entry(1, capacity=None),
            info_entry(2),
            info_entry(5),
        ),
        document_row("2023-04-02 00:01", info_entry(3, capacity=99)),
        document_row("2023-04-04 00:01", info_entry(4, capacity="many")),
    )
    assert values(
        upsert_from_documents(batch_df, warehouse), "station_id", "capacity", "action"
    ) == [
        (1, None, "updated"),
        (2, 10, "unchanged"),
        (3, 10, "unchanged"),
        (4, 10, "unchanged"),
        (5, 10, "inserted"),
    ]
    rerun_df = upsert_from_documents(batch_df, warehouse)
    assert values(rerun_df, "capacity", "action") == [(10, "unchanged")] * 4 + [
        (None, "unchanged")
    ]
    assert values(get_quarantine_table(warehouse, INFO).read(), "verdict") == [
        "wrong_type"
    ]


def test_late_arriving_capture_splits_existing_version(warehouse):
    merge_history(
        raw_info(*(info_row(1, f"2023-04-0{day}") for day in (1, 2, 5, 6))), warehouse
    )
    merge_history(raw_info(info_row(1, "2023-04-04", capacity=20)), warehouse)
    day_exprs = "day(valid_from)", "day(valid_to)", "day(last_seen)"
    assert values(
        warehouse.table(STATION_HISTORY).read(), "version_no", "capacity", *day_exprs
    ) == [
        (1, 10, 1, 4, 2),
        (2, 20, 4, 5, 4),
        (3, 10, 5, None, 6),
    ]


def test_out_of_order_incremental_merges_match_full_build(spark, warehouse):
    rng = Random(3)
    rows = [
        info_row(
            n % 6, f"2023-04-0{rng.randrange(1, 9)}", capacity=rng.choice([9, 9, None])
        )
        for n in range(60)
    ]
    rng.shuffle(rows)
    for batch in (rows[:30], rows[25:58], rows[58:]):
        merge_history(raw_info(*batch), warehouse)
    full_build = Warehouse.scratch(spark)
    merge_history(raw_info(*rows), full_build)
    assert_same_rows(
        warehouse.table(STATION_HISTORY).read(),
        full_build.table(STATION_HISTORY).read(),
    )
