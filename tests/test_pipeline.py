"""Tests for table state after batch job reruns, failures and restarts."""

from datetime import date, timedelta

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import expr, lit

from dockstats import schemas
from dockstats.operators.stations import typed_info
from dockstats.plans.pipeline import archive, backfill, repair, requests, staging
from dockstats.plans.pipeline.availability import (
    AVAILABILITY,
    ROLLUPS,
    build_availability,
    build_rollups,
    compute_rollups,
)
from dockstats.plans.pipeline.refresh import CORE_TABLES, build_from_staged, refresh
from dockstats.plans.pipeline.staging import MISFILED_STATUS, STAGED_INFO, STAGED_STATUS
from dockstats.sources.scratch import materialize
from dockstats.sources.tables import Table, scratch_namespace
from tests.builders import (
    at,
    list_parquet_files,
    make_dataframe,
    info_row,
    raw_info,
    raw_status,
    status_row,
    values,
)
from tests.compare import assert_same_rows

DAYS = FIRST, SECOND, THIRD = [date(2023, 4, n) for n in (1, 2, 3)]


def make_three_day_status(bikes=3):
    """Return one status row per day, plus a day-one row with a day-two snapshot key."""
    rows = [status_row(1, f"{day} 08:00", bikes) for day in DAYS]
    misfiled_row = status_row(
        2, f"{FIRST} 09:00", snapshot_key="20230402_by_hand", capture_id=5
    )
    return raw_status(*rows, misfiled_row)


def make_info_with_daily_renames():
    return raw_info(*(info_row(1, str(day), name=f"Day {day.day}") for day in DAYS))


def inject_task_failure(df):
    return materialize(df).withColumn(
        "num_bikes_available",
        expr("IF(capture_id > 0, raise_error('disk on fire'), 0)"),
    )


def test_staging_overwrites_only_target_day_and_quarantines_misfiled_rows_once(
    warehouse,
):
    staging.load_status(make_three_day_status(), warehouse)
    for _ in range(2):
        staging.load_status(make_three_day_status(bikes=9), warehouse, SECOND)
    staged_df = warehouse.table(STAGED_STATUS).read()
    assert values(staged_df, "date", "num_bikes_available") == [
        (FIRST, 3),
        (SECOND, 9),
        (THIRD, 3),
    ]
    assert values(warehouse.table(MISFILED_STATUS).read(), "capture_id") == [5]


def test_missing_snapshots_raise_without_modifying_tables(warehouse):
    refresh(make_three_day_status(), make_info_with_daily_renames(), warehouse, THIRD)
    files = list_parquet_files(warehouse.root)
    failing_jobs = [
        lambda: staging.load_status(
            make_three_day_status(), warehouse, [THIRD, THIRD + timedelta(days=1)]
        ),
        lambda: staging.load_info(raw_info(), warehouse, THIRD),
        lambda: refresh(make_three_day_status(), raw_info(), warehouse, THIRD),
        lambda: refresh(raw_status(), make_info_with_daily_renames(), warehouse, THIRD),
    ]
    for job in failing_jobs:
        with pytest.raises(staging.MissingSnapshotsError):
            job()
    assert list_parquet_files(warehouse.root) == files


def test_refresh_defaults_to_yesterday_and_past_date_reverts_dimension(warehouse):
    assert (
        refresh(
            make_three_day_status(),
            make_info_with_daily_renames(),
            warehouse,
            now=at("2023-04-04 01:01"),
        )
        == THIRD
    )
    refresh(make_three_day_status(), make_info_with_daily_renames(), warehouse, FIRST)
    assert [warehouse.table(spec).read().count() for spec in CORE_TABLES] == [2, 1, 2]
    assert values(warehouse.table(STAGED_INFO).read(), "name") == ["Day 1"]
    assert values(warehouse.table(AVAILABILITY).read(), "name") == ["Day 1", "Day 3"]


def test_availability_builds_from_staged_catalog_tables(spark, tmp_path):
    status_writer = staging.cast_status(make_three_day_status()).write.partitionBy(
        "date"
    )
    dimension_writer = typed_info(raw_info(info_row(1, name="Quay"))).write
    with scratch_namespace(spark) as namespace:
        status_writer.saveAsTable(
            namespace.name_of(STAGED_STATUS), "orc", path=str(tmp_path / "facts")
        )
        dimension_writer.saveAsTable(
            namespace.name_of(STAGED_INFO), path=str(tmp_path / "stations")
        )
        # Corrupt the first day's partition so that any attempt to read it fails.
        for path in tmp_path.glob(f"facts/date={FIRST}/*.orc"):
            path.write_text("unreadable")
        for day in (SECOND, THIRD, THIRD):
            build_from_staged(namespace, day)
        actual = values(spark.table(namespace.name_of(AVAILABILITY)), "date", "name")
    assert actual == [(SECOND, "Quay"), (THIRD, "Quay")]


def test_partial_rebuild_preserves_other_dates_and_clears_emptied_partition(warehouse):
    build_availability(
        make_three_day_status(), make_info_with_daily_renames(), warehouse
    )
    corrected_df = make_three_day_status(bikes=9).filter(f"date != '{FIRST}'")
    build_availability(
        corrected_df, make_info_with_daily_renames(), warehouse, [FIRST, SECOND]
    )
    stored_df = warehouse.table(AVAILABILITY).read()
    assert values(stored_df, "name", "avg_bikes_available") == [
        ("Day 2", 9.0),
        ("Day 3", 3.0),
    ]


def test_failed_build_preserves_existing_rows(warehouse):
    build_availability(
        make_three_day_status(), make_info_with_daily_renames(), warehouse
    )
    files = list_parquet_files(warehouse.root)
    with pytest.raises(SparkRuntimeException, match="disk on fire"):
        build_availability(
            inject_task_failure(make_three_day_status()),
            make_info_with_daily_renames(),
            warehouse,
            DAYS,
        )
    assert list_parquet_files(warehouse.root) == files


def test_incremental_rollup_matches_full_build(warehouse):
    # The added day's week starts in March, so the rebuild must retain March's earlier days.
    days = [
        "2023-03-20",
        "2023-03-31",
        "2023-04-01",
        "2023-04-02",
        "2023-04-30",
        "2023-05-01",
    ]
    status_df = raw_status(
        *(status_row(1, f"{day} 08:00", bikes) for bikes, day in enumerate(days))
    )
    build_rollups(status_df.filter(f"date != '{SECOND}'"), warehouse)
    build_rollups(status_df, warehouse, SECOND)
    assert_same_rows(warehouse.table(ROLLUPS).read(), compute_rollups(status_df))


def test_replay_uses_data_as_of_request_time_and_reports_all_outcomes(warehouse):
    late_row = status_row(
        1, f"{FIRST} 08:10", bikes=9, arrived_at=at("2023-04-02 12:00")
    )
    request_params = [
        ("2023-04-02 01:01", None),
        ("2023-04-02 09:00", "04/01/2023"),
        ("2023-04-02 09:00", "2023-02-14"),
        ("2023-04-02 12:00", str(FIRST)),
    ]
    request_rows = [
        {"request_id": n, "requested_at": at(time), "target_date": target}
        for n, (time, target) in enumerate(request_params)
    ]
    status_df = raw_status(status_row(1, f"{FIRST} 08:00"), late_row)
    for request_count, expected_mean in ((3, 3.0), (4, 6.0)):
        requests_df = make_dataframe(
            request_rows[:request_count], schemas.REFRESH_REQUESTS
        )
        requests.replay_requests(requests_df, status_df, raw_info(), warehouse)
        assert values(warehouse.table(AVAILABILITY).read(), "avg_bikes_available") == [
            expected_mean
        ]
    outcomes = values(
        warehouse.table(requests.REQUEST_OUTCOMES).read(), "request_id", "outcome"
    )
    assert outcomes == list(enumerate(["superseded", "refused", "no_data", "built"]))


@pytest.mark.parametrize("steps_recorded", [0, 1, 2, 3])
def test_backfill_resumes_after_interrupt_before_checkpoint(
    warehouse, monkeypatch, steps_recorded
):
    original_append = Table.append
    allowed_checkpoints = iter(range(steps_recorded))

    def append_or_interrupt(table, df):
        if (
            table.spec == backfill.BACKFILL_PROGRESS
            and next(allowed_checkpoints, None) is None
        ):
            raise KeyboardInterrupt
        original_append(table, df)

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(Table, "append", append_or_interrupt)
        backfill.backfill(
            make_three_day_status(),
            make_info_with_daily_renames(),
            warehouse,
            days_per_step=2,
        )
    steps = [(STAGED_STATUS, FIRST), (AVAILABILITY, FIRST), (STAGED_STATUS, THIRD)]
    completed_step_files = [
        list_parquet_files(f"{warehouse.path(spec.name)}/date={day}")
        for spec, day in steps[:steps_recorded]
    ]

    assert backfill.backfill(
        make_three_day_status(),
        make_info_with_daily_renames(),
        warehouse,
        days_per_step=2,
    )
    assert all(
        files and files < list_parquet_files(warehouse.root)
        for files in completed_step_files
    )
    totals_df = backfill.audit_days(warehouse)
    assert values(totals_df, *totals_df.columns) == [
        (FIRST, 1, 1, 3, 1, 1),
        (SECOND, 1, 0, 3, 1, 1),
        (THIRD, 1, 0, 3, 1, 1),
    ]


def test_backfill_respects_date_range_and_stop_request_and_restarts_under_new_name(
    warehouse,
):
    def run_backfill(bikes, **options):
        raw_dfs = make_three_day_status(bikes), raw_info()
        completed = backfill.backfill(*raw_dfs, warehouse, SECOND, SECOND, **options)
        return completed, values(
            warehouse.table(AVAILABILITY).read(), "avg_bikes_available"
        )

    assert run_backfill(3, should_stop=lambda step, days: True) == (False, [])
    assert run_backfill(9) == (True, [3.0])
    assert run_backfill(9, name="again") == (True, [9.0])


def test_repair_rewrites_only_partitions_with_late_data_and_recovers_from_failure(
    warehouse,
):
    status_df = raw_status(
        status_row(1, f"{FIRST} 08:00", arrived_at=at("2023-04-02 01:01:00")),
        status_row(None, f"{SECOND} 08:00", bikes=2),
        status_row(
            None, f"{SECOND} 08:10", bikes=4, arrived_at=at("2023-04-03 01:01:01")
        ),
    )
    repair.store_nightly_hours(status_df, warehouse)
    files = list_parquet_files(warehouse.root)
    with pytest.raises(SparkRuntimeException, match="disk on fire"):
        repair.reprocess_late_dates(inject_task_failure(status_df), warehouse)
    assert list_parquet_files(warehouse.root) == files

    restated_df = repair.reprocess_late_dates(status_df, warehouse)
    assert values(restated_df, *restated_df.columns) == [
        (None, at(f"{SECOND} 08:00"), 1, 2.0, 2, 3.0)
    ]
    assert {
        path.parent.name for path in files & list_parquet_files(warehouse.root)
    } == {f"date={FIRST}"}


def test_compaction_drops_only_exact_duplicates_and_is_idempotent_in_place(warehouse):
    row = status_row(1, f"{FIRST} 08:00", status=None)
    totals_df = archive.compact(raw_status(row, row, row | {"entry_no": 1}), warehouse)
    assert values(totals_df, *totals_df.columns) == [(FIRST, 1, 3, 2, 1, 6)]
    table = warehouse.table(archive.COMPACTED_STATUS)
    compacted_rows = values(table.read(), *schemas.RAW_STATUS.names)
    archive.compact(table.read(), warehouse)
    assert values(table.read(), *schemas.RAW_STATUS.names) == compacted_rows
    assert len(table.read().inputFiles()) == 1


@pytest.mark.parametrize(
    "damage",
    [lambda df: df.limit(1), lambda df: df.withColumn("status", lit("PLANNED"))],
    ids=["lost rows", "changed values"],
)
def test_compaction_does_not_publish_on_control_total_mismatch(
    warehouse, monkeypatch, damage
):
    original_append = Table.append
    monkeypatch.setattr(
        Table, "append", lambda table, df: original_append(table, damage(df))
    )
    with pytest.raises(archive.ControlTotalsError):
        archive.compact(make_three_day_status(), warehouse)
    assert warehouse.table(archive.COMPACTED_STATUS).read().count() == 0
