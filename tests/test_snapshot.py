"""Tests for the fileset snapshot and report against hand-computed expected values."""

import json
import random

import pyarrow.parquet as pq
import pytest
from stowledger.inventory.lists import parse_source_files, parse_locations
from stowledger.inventory.snapshot import fileset_snapshot, build_partial_snapshot
from stowledger.plans import extraction
from stowledger.schemas import CATALOG_SCHEMAS
from stowledger.sources.catalog import Catalog
from stowledger.sources.parquet import SourceError, table_path
from tests.support.compare import collect_sorted_rows
from tests.support.tables import SMALL_CATALOG, SMALL_SNAPSHOT, create_arrow_table


def test_small_catalog_snapshot_matches_expected(spark, small_data):
    assert (
        collect_sorted_rows(extraction.fileset_snapshot(spark, small_data))
        == SMALL_SNAPSHOT
    )


def test_snapshot_ignores_row_order_partitioning_and_duplicate_links(spark, configured):
    configured(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    tables = {}
    for table, rows in SMALL_CATALOG.items():
        rows = rows if "id" in CATALOG_SCHEMAS[table].names else rows * 3
        shuffled = create_arrow_table(table, random.Random(0).sample(rows, len(rows)))
        tables[table] = spark.createDataFrame(
            shuffled, CATALOG_SCHEMAS[table]
        ).repartition(3)
    assert (
        collect_sorted_rows(fileset_snapshot(Catalog.from_tables(tables)))
        == SMALL_SNAPSHOT
    )


def test_partial_snapshot_contains_only_selected_filesets(spark, small_data):
    catalog = Catalog.from_folder(spark, small_data)
    assert (
        collect_sorted_rows(
            build_partial_snapshot(catalog, catalog.filesets.filter("fileset_id > 2"))
        )
        == SMALL_SNAPSHOT[2:]
    )


def test_json_lists_parse_to_typed_arrays(spark, small_data):
    parsed_df = extraction.fileset_snapshot(spark, small_data).select(
        "fileset_id", parse_source_files(), parse_locations()
    )
    assert collect_sorted_rows(parsed_df) == [
        (row[0], json.loads(row[-2]), json.loads(row[-1])) for row in SMALL_SNAPSHOT
    ]
    malformed_df = spark.sql(
        """SELECT '[{"dataset_id": 7, "project_id": "seven"}]' AS locations"""
    )
    assert tuple(malformed_df.select(parse_locations()).first()[0][0]) == (
        None,
        None,
        7,
        None,
    )


def test_catalog_reads_partitioned_table(spark, small_data, tmp_path):
    filesets_df = Catalog.from_folder(spark, small_data).table("fileset")
    filesets_df.write.partitionBy("owner_id").parquet(
        table_path(str(tmp_path), "fileset")
    )
    assert (
        collect_sorted_rows(Catalog.from_folder(spark, str(tmp_path)).filesets)
        == SMALL_CATALOG["fileset"]
    )


def test_missing_table_raises(spark, tmp_path):
    with pytest.raises(SourceError, match="no table at .*fileset.parquet"):
        extraction.fileset_snapshot(spark, str(tmp_path))


def test_missing_column_raises(spark, data_with):
    data_dir = data_with(**SMALL_CATALOG)
    pq.write_table(
        create_arrow_table("originalfile", []).drop_columns("size"),
        table_path(data_dir, "originalfile"),
    )
    with pytest.raises(SourceError, match="originalfile.parquet lacks size"):
        extraction.fileset_snapshot(spark, data_dir)


def test_summary_counts_shared_file_once_per_fileset(spark, small_data):
    assert collect_sorted_rows(extraction.storage_summary(spark, small_data)) == [
        (4, 5_000_350_000, "5,000,350,000", "5.000")
    ]


def test_report_lines(spark, small_data):
    lines = collect_sorted_rows(extraction.fileset_report(spark, small_data))
    assert [row[1:3] for row in lines] == [
        (
            1,
            "Fileset 1: ana / lab-a / 0.2 MB / 2 source file(s) / 3 image(s) / 1 uncontained",
        ),
        (
            2,
            "Fileset 2: bo / lab-a / 0.0 MB / 1 source file(s) / 1 image(s) / 0 uncontained",
        ),
        (
            3,
            "Fileset 3: None / None / 0.0 MB / 0 source file(s) / 0 image(s) / 0 uncontained",
        ),
        (
            4,
            "Fileset 4: ana / lab-a / 5000.1 MB / 2 source file(s) / 1 image(s) / 0 uncontained",
        ),
    ]
    assert [row[3] for row in lines] == [
        "  source_files: " + json.dumps(json.loads(row[-2]), ensure_ascii=False)
        for row in SMALL_SNAPSHOT
    ]
    location_without_project = '{"dataset_id": 33, "project_id": null, "dataset_name": "ds-lost", "project_name": null}'
    assert lines[3][4] == f"  locations: [{location_without_project}]"
