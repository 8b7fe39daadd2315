"""Tests for migration units, archive volume packing and storage node placement."""

from collections import Counter, defaultdict

import pytest

from stowledger.analytics.placement import placement_quality, storage_node_placement
from stowledger.plans import relocation
from stowledger.plans.index import load_reference_sql
from stowledger.sources.catalog import Catalog
from stowledger.sources.scratch import checkpoint
from tests.support.compare import collect_sorted_rows, run_sql

CAPACITY = 25_000_000_000


def test_migration_units_connect_through_files_orphan_images_and_projects(
    spark, data_with, tmp_path
):
    # Filesets 1 and 2 share a file. Image 3 links the datasets of 2 and 3, and a project links those of 3 and 4.
    data_dir = data_with(
        fileset=[(i, None, None, None) for i in range(1, 6)],
        filesetentry=[(1, 1, None), (2, 1, None), (4, 99, None), (5, 99, None)],
        originalfile=[(1, "flat.cal", 10)],
        image=[(1, 2), (2, 3), (3, None), (4, 4)],
        datasetimagelink=[(1, 1), (2, 2), (1, 3), (2, 3), (5, 4)],
        dataset=[(1, None), (2, None), (5, None), (6, "empty")],
        projectdatasetlink=[(5, 2), (5, 5)],
        project=[(5, None)],
    )
    units_df = relocation.migration_units(
        spark, data_dir, assignment_dir=str(tmp_path / "units")
    )
    assert collect_sorted_rows(units_df) == [
        (1, 4, 1, 4, 3, 1, 10),
        (5, 1, 0, 0, 0, 0, 0),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/units/attempt-0001")
    ) == [(1, 1), (2, 1), (3, 1), (4, 1), (5, 5)]


@pytest.mark.parametrize("tables", ["sf0.01", "messy"])
def test_archive_plan_packs_active_filesets_within_volume_count_bound(
    spark, sample_data, messy_data, tables
):
    data_dir = messy_data if tables == "messy" else sample_data(tables)
    plan = collect_sorted_rows(relocation.archive_volume_plan(spark, data_dir))
    assert [row[:4] for row in plan] == collect_sorted_rows(
        run_sql(load_reference_sql("filesets_to_archive"), data_dir)
    )
    volume_bytes_by_group = defaultdict(Counter)
    for _, group, size, oversize, volume in plan:
        assert oversize is (volume is None)
        if not oversize:
            volume_bytes_by_group[group][volume] += size
    for volume_bytes in volume_bytes_by_group.values():
        assert (
            sorted(volume_bytes) == list(range(1, len(volume_bytes) + 1))
            and max(volume_bytes.values()) <= CAPACITY
        )
        assert len(volume_bytes) <= 2 * -(-volume_bytes.total() // CAPACITY) - 1


@pytest.mark.parametrize("tables", ["sf0.01", "messy"])
def test_placement_is_balanced_with_fewer_splits_than_hash_partitioning(
    spark, sample_data, messy_data, tables
):
    data_dir = messy_data if tables == "messy" else sample_data(tables)
    catalog = Catalog.from_folder(spark, data_dir)
    placement_df = checkpoint(storage_node_placement(catalog, nodes=4))
    sizes = collect_sorted_rows(
        run_sql(load_reference_sql("sized_filesets"), data_dir).select(
            ["fileset_id", "total_bytes"]
        )
    )
    assert [row[:2] for row in collect_sorted_rows(placement_df)] == sizes

    quality = placement_quality(catalog, placement_df).toArrow().to_pandas()
    mean_node_bytes = sum(size for _, size in sizes) / 4
    max_fileset_bytes = max(size for _, size in sizes)
    assert (
        set(quality.node) <= set(range(4))
        and (abs(quality.total_bytes - mean_node_bytes) <= max_fileset_bytes).all()
    )
    if tables == "sf0.01":
        assert quality.total_bytes.max() <= 1.02 * mean_node_bytes

    node_by_fileset = {
        fileset: node for fileset, _, node in collect_sorted_rows(placement_df)
    }
    nodes_by_dataset = defaultdict(set)
    for fileset, dataset, _ in collect_sorted_rows(
        run_sql(load_reference_sql("fileset_datasets"), data_dir)
    ):
        nodes_by_dataset[dataset] |= (
            {node_by_fileset[fileset]} if fileset in node_by_fileset else set()
        )
    assert quality.split_datasets.sum() == sum(
        len(nodes) for nodes in nodes_by_dataset.values() if len(nodes) > 1
    )

    hash_placement_df = placement_df.selectExpr(
        "fileset_id", "total_bytes", "pmod(hash(fileset_id), 4) AS node"
    )
    baseline_quality = (
        placement_quality(catalog, hash_placement_df).toArrow().to_pandas()
    )
    split_columns = ["split_datasets", "split_files"]
    assert (
        quality[split_columns].to_numpy().sum()
        < baseline_quality[split_columns].to_numpy().sum() / 2
    )


def test_placement_reassigns_large_filesets_that_would_overload_a_node(catalog_with):
    sizes = [45, 45, 55, 55]
    catalog = catalog_with(
        fileset=[(i, None, None, None) for i in range(len(sizes))],
        filesetentry=[(i, i, None) for i in range(len(sizes))],
        originalfile=[(i, None, size) for i, size in enumerate(sizes)],
    )
    assert collect_sorted_rows(
        storage_node_placement(catalog, nodes=2).groupBy("node").sum("total_bytes")
    ) == [(0, 100), (1, 100)]
