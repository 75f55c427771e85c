import pytest

from dockstats.operators.documents import STATUS
from dockstats.plans.pipeline import retention
from dockstats.plans.pipeline.ingest import (
    bootstrap_snapshot_store,
    read_stored_snapshots,
)
from dockstats.sources.tables import Table
from tests.builders import at, list_parquet_files, raw_status, status_row, values

CUTOFF = at("2023-04-02 12:00")
AS_OF = at("2023-05-02 12:00")


def test_expire_deletes_whole_snapshots_and_is_safe_to_retry(warehouse, monkeypatch):
    after_cutoff = at("2023-04-02 12:00:01")
    status_df = raw_status(
        status_row(1, "2023-03-31 08:00"),
        status_row(2, "2023-04-01 08:00", arrived_at=CUTOFF),
        status_row(3, "2023-04-01 08:10"),
        status_row(4, "2023-04-01 08:10", arrived_at=after_cutoff),
        status_row(5, "2023-04-03 08:00"),
    )
    bootstrap_snapshot_store(status_df, STATUS, warehouse)
    files_before = list_parquet_files(warehouse.path("raw_status"))

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(Table, "replace_partitions", raise_interrupt)
        retention.expire(warehouse, STATUS, AS_OF)
    assert list_parquet_files(warehouse.path("raw_status")) == files_before

    retention.expire(warehouse, STATUS, AS_OF)
    assert values(read_stored_snapshots(warehouse, STATUS), "station_id") == [
        "3",
        "4",
        "5",
    ]
    files_after = list_parquet_files(warehouse.root)
    assert [path.parent.name for path in files_before & files_after] == [
        "snapshot_folder=k20230403_08"
    ]
    audit_df = retention.audit_retention(warehouse, STATUS)
    assert values(audit_df, "string(date)", *audit_df.columns[3:]) == [
        ("2023-03-31", 1, 0, 1, 0, "gone"),
        ("2023-04-01", 1, 2, 1, 1, "partial"),
        ("2023-04-03", 0, 1, 0, 1, "intact"),
    ]
    retention.expire(warehouse, STATUS, AS_OF)
    assert list_parquet_files(warehouse.root) == files_after
