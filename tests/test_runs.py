"""Tests for the outputs, summaries and side effects of runs on a folder inventory."""

import json
from itertools import count

import pytest
from stowledger.inventory.store import FolderInventory, read_inventory
from stowledger.sources.catalog import Catalog
from tests.support.compare import collect_sorted_rows
from tests.support.tables import SMALL_INVENTORY


@pytest.fixture
def catalog(spark, small_data):
    return Catalog.from_folder(spark, small_data)


@pytest.fixture
def inventory(spark, small_data, tmp_path):
    return FolderInventory.create(
        read_inventory(spark, small_data), str(tmp_path / "fileset_inventory")
    )


@pytest.fixture
def output(tmp_path):
    run_counter = count()
    return lambda: str(tmp_path / f"run-{next(run_counter)}")


def get_non_null_values(summary) -> list:
    return [value for value in vars(summary).values() if value is not None]


def test_existing_inventory_is_read_from_data_dir_and_cannot_be_recreated(
    spark, inventory, tmp_path
):
    assert collect_sorted_rows(read_inventory(spark, str(tmp_path))) == SMALL_INVENTORY
    with pytest.raises(FileExistsError):
        FolderInventory.create(inventory.read(), inventory.table.path)
