"""Tests that the referential integrity audit quarantines rows with dangling foreign keys."""

from stowledger.plans.audits import catalog_integrity
from stowledger.schemas import FOREIGN_KEYS
from tests.support.compare import collect_sorted_rows


def test_orphaned_rows_are_quarantined_once_in_per_table_directories(
    spark, small_data, tmp_path
):
    catalog_integrity(spark, small_data, quarantine_dir=str(tmp_path))
    assert {
        table: collect_sorted_rows(
            spark.read.parquet(str(tmp_path / "attempt-0001" / table))
        )
        for table in FOREIGN_KEYS
    } == {
        "fileset": [(3, 99, 98, 97, ["owner_id", "group_id", "creation_id"])],
        "filesetentry": [
            (1, 19, "d/dangling", ["originalfile"]),
            (9, 15, "orphan", ["fileset"]),
        ],
        "image": [],
        "datasetimagelink": [(39, 24, ["parent"])],
        "projectdatasetlink": [(48, 33, ["parent"]), (49, 33, ["parent"])],
    }
