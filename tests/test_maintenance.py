"""Tests that soft deletes, purges and history updates are idempotent and safe to retry after an interruption."""

from datetime import datetime, timedelta
from pathlib import Path

import pytest

from stowledger.inventory import maintenance
from stowledger.inventory.store import FolderInventory, read_inventory
from tests.support.compare import collect_sorted_rows
from tests.support.tables import FIRST_RUN, LAST_RUN, NOW, inventory_row

CUTOFF = datetime(2024, 1, 1)
LATER = NOW + timedelta(days=1)


@pytest.fixture
def inventory_of(spark, data_with, tmp_path):
    def create_inventory(*rows):
        return FolderInventory.create(
            read_inventory(spark, data_with(fileset_inventory=rows)),
            str(tmp_path / "live"),
        )

    return create_inventory


def test_soft_delete_marks_missing_filesets_idempotently(spark, inventory_of):
    inventory = inventory_of(
        inventory_row(1), inventory_row(2), inventory_row(3, deleted_at=LAST_RUN)
    )
    for run_time in (NOW, LATER):
        maintenance.soft_delete(
            inventory, spark.sql("SELECT 1L AS fileset_id"), run_time
        )
        assert [row[-1] for row in collect_sorted_rows(inventory.read())] == [
            None,
            NOW,
            LAST_RUN,
        ]


def test_soft_delete_rejects_empty_catalog(catalog_with, inventory_of):
    inventory = inventory_of(inventory_row(1))
    with pytest.raises(maintenance.EmptyCatalogError):
        maintenance.soft_delete(inventory, catalog_with().filesets, NOW)
    assert inventory.count(active_only=True) == 1


def test_purge_retry_after_failure_between_writes_does_not_lose_or_duplicate_rows(
    spark, inventory_of, tmp_path
):
    just_before_cutoff = CUTOFF - timedelta.resolution
    expired_rows = [
        inventory_row(1, deleted_at=datetime(2022, 5, 1)),
        inventory_row(2, deleted_at=just_before_cutoff),
    ]
    retained_rows = [inventory_row(3, deleted_at=CUTOFF), inventory_row(4)]
    inventory = inventory_of(*expired_rows, *retained_rows)
    archive = maintenance.open_archive_table(spark, str(tmp_path / "archive"))

    def simulate_interruption():
        raise InterruptedError

    with pytest.raises(InterruptedError):
        maintenance.purge(
            inventory, archive, CUTOFF, before_commit=simulate_interruption
        )
    assert (inventory.count(), archive.read().count()) == (4, 2)

    for _ in range(2):
        maintenance.purge(inventory, archive, CUTOFF)
        assert collect_sorted_rows(inventory.read()) == retained_rows
        assert collect_sorted_rows(archive.read()) == [
            (*expired_rows[0], 2022),
            (*expired_rows[1], 2023),
        ]
    year_partitions = sorted(
        partition_dir.name
        for partition_dir in Path(archive.path).glob("data/*/archive_year=*")
    )
    assert year_partitions == ["archive_year=2022", "archive_year=2023"]


def test_history_adds_one_version_per_change(spark, inventory_of, tmp_path):
    history = maintenance.open_history_table(spark, str(tmp_path / "history"))
    history.replace(
        maintenance.build_initial_history(
            inventory_of(inventory_row(1, owner_id=None)).read()
        )
    )
    for total_bytes, run_time in [
        (99, LAST_RUN),
        (100, NOW),
        (100, LATER),
        (99, LATER),
    ]:
        select_list = f"1L AS fileset_id, CAST(NULL AS BIGINT) AS owner_id, 10L AS group_id, {total_bytes}L AS total_bytes"
        maintenance.record_history(
            history, spark.sql(f"SELECT {select_list}"), run_time
        )
    assert collect_sorted_rows(history.read()) == [
        (1, 1, None, 10, 99, FIRST_RUN, NOW),
        (1, 2, None, 10, 100, NOW, LATER),
        (1, 3, None, 10, 99, LATER, None),
    ]
