"""Tests that inventory updates avoid shuffling the stored list columns, which make up nearly all of its size."""

from datetime import timedelta

import pytest

from stowledger.inventory import maintenance
from stowledger.inventory.store import FolderInventory, read_inventory
from stowledger.inventory.upsert import upsert
from stowledger.operators import joins
from stowledger.schemas import SNAPSHOT_SCHEMA
from tests.support.compare import collect_sorted_rows
from tests.support.tables import NOW, inventory_row
from tests.support.work import generate_incompressible_text, measure_shuffle_bytes

ROWS, LIST_BYTES = 200, 5000


@pytest.fixture
def inventory(spark, data_with, tmp_path, configured, monkeypatch):
    monkeypatch.setattr(joins, "MIN_BYTES_TO_NARROW", 0)
    configured({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rows = [
        inventory_row(n, source_files=generate_incompressible_text(n, LIST_BYTES))
        for n in range(ROWS)
    ]
    return FolderInventory.create(
        read_inventory(spark, data_with(fileset_inventory=rows)), str(tmp_path / "live")
    )


def test_upsert_does_not_shuffle_stored_lists(spark, inventory, data_with):
    data_dir = data_with(
        fileset_inventory=[inventory_row(n) for n in range(20, ROWS + 20)]
    )
    snapshot_df = read_inventory(spark, data_dir).select(*SNAPSHOT_SCHEMA.names)
    expected = collect_sorted_rows(upsert(inventory.read(), snapshot_df, NOW))
    assert (
        0
        < measure_shuffle_bytes(spark, lambda: inventory.upsert(snapshot_df, NOW))
        < ROWS * LIST_BYTES / 10
    )
    assert collect_sorted_rows(inventory.read()) == expected


def test_soft_delete_and_purge_do_not_shuffle_retained_lists(
    spark, inventory, tmp_path
):
    archive = maintenance.open_archive_table(spark, str(tmp_path / "archive"))

    def soft_delete_and_purge() -> None:
        maintenance.soft_delete(inventory, spark.range(3, ROWS).toDF("fileset_id"), NOW)
        maintenance.purge(inventory, archive, NOW + timedelta(days=1))

    assert (
        0 < measure_shuffle_bytes(spark, soft_delete_and_purge) < ROWS * LIST_BYTES / 10
    )
    assert [row[0] for row in collect_sorted_rows(archive.read())] == [0, 1, 2]
    retained_df = inventory.read().select("fileset_id", "source_files", "deleted_at")
    assert collect_sorted_rows(retained_df) == [
        (n, generate_incompressible_text(n, LIST_BYTES), None) for n in range(3, ROWS)
    ]
