"""Default policy values and the inventory working-copy helper shared by the plans."""

from datetime import datetime

from pyspark.sql import SparkSession

from stowledger.inventory.store import FolderInventory, read_inventory
from stowledger.sources.scratch import new_scratch_path

# Plans take the time as an argument instead of reading the system clock, so results are reproducible.
RUN_TIME = datetime(2025, 1, 1)
PURGE_CUTOFF = datetime(2024, 1, 1)

OWNER_QUOTAS = (10**10, 10**11, 10**12)
GROUP_QUOTAS = (10**10, 10**11, 10**12, 10**13)
SESSION_GAP_MINUTES = 30


def create_working_copy(spark: SparkSession, data_dir: str) -> FolderInventory:
    """Copy the inventory in `data_dir` to a scratch location where a plan can safely modify it."""
    return FolderInventory.create(
        read_inventory(spark, data_dir), new_scratch_path(spark, "inventory")
    )
