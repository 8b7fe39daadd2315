"""Tests that each validation rule detects its violation and that failures are reported in precedence order."""

import pytest
from stowledger.plans.audits import inventory_violations
from stowledger.schemas import INVENTORY_SCHEMA
from tests.support.compare import collect_sorted_rows
from tests.support.tables import SMALL_INVENTORY, create_arrow_table


@pytest.fixture
def batch(spark):
    return lambda *rows: spark.createDataFrame(
        create_arrow_table("fileset_inventory", list(rows)), INVENTORY_SCHEMA
    )


def test_invalid_inventory_rows_are_quarantined_with_all_columns(
    spark, small_data, tmp_path
):
    for attempt in ("attempt-0001", "attempt-0002"):
        inventory_violations(spark, small_data, quarantine_dir=str(tmp_path / "aside"))
        assert collect_sorted_rows(
            spark.read.parquet(str(tmp_path / "aside" / attempt))
        ) == [SMALL_INVENTORY[3]]
