"""Tests for versioned tables with atomic commits."""

import json
import random
from pathlib import Path

import pytest

from stowledger.plans.usage import owner_statements
from stowledger.sources import versioned
from stowledger.sources.filesystem import OwnedFolder
from stowledger.sources.versioned import (
    ConcurrentWriteError,
    ExpiredVersionError,
    StreamBatch,
    VersionedTable,
)
from tests.support.compare import create_df, collect_sorted_rows
from tests.support.tables import inventory_row

SCHEMA = "id BIGINT, value BIGINT"


@pytest.fixture
def table(spark, tmp_path):
    return lambda **options: VersionedTable(
        spark, str(tmp_path / "table"), SCHEMA, **options
    )


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(spark, values, SCHEMA)


def test_new_table_is_empty(table):
    assert table().read().columns == ["id", "value"] and table().read().isEmpty()


def test_reader_has_snapshot_isolation_during_replace(table, rows):
    table().replace(rows((1, 1)))
    before_df = table().read()
    table().replace(lambda df: df.selectExpr("id", "value + 1 AS value"))
    assert (collect_sorted_rows(before_df), collect_sorted_rows(table().read())) == (
        [(1, 1)],
        [(1, 2)],
    )
    assert collect_sorted_rows(table().read(table().version(1))) == [(1, 1)]


def test_write_with_failed_task_commits_no_rows(spark, table, rows):
    table().replace(rows((1, 1)))
    with pytest.raises(Exception, match="lost halfway"):
        table().add(
            spark.range(100).selectExpr(
                "id", "IF(id < 99, id, raise_error('lost halfway')) AS value"
            )
        )
    table().add(rows((2, 2)))
    assert collect_sorted_rows(table().read()) == [(1, 1), (2, 2)]


def test_second_concurrent_commit_raises(table, rows):
    with pytest.raises(ConcurrentWriteError):
        table().replace(
            rows((1, 1)), before_commit=lambda: table().replace(rows((2, 2)))
        )
    assert collect_sorted_rows(table().read()) == [(2, 2)]


def test_keyed_writes_upsert_and_delete_across_compactions(table, rows):
    keyed_table = table(key=["id"], removed_if="value = 0", merge_every=3)
    rng, expected = random.Random(0), {}
    for _ in range(10):
        changes = {
            key: rng.choice([0, 1, 2, None])
            for key in rng.sample([None, 1, 2, 3, 4], 3)
        }
        keyed_table.add(rows(*changes.items()))
        expected |= changes
        actual = collect_sorted_rows(keyed_table.read())
        assert len(actual) == len(dict(actual)) and dict(actual) == {
            k: v for k, v in expected.items() if v != 0
        }


def test_appends_are_compacted_without_rewriting_base_folder(table, rows):
    log_table = table(merge_every=2)
    log_table.replace(rows((0, 0)))
    (base_folder,) = log_table.version().folders
    for i in range(1, 9):
        log_table.add(rows((i, 0)))
        assert (
            log_table.version().folders[0] == base_folder
            and len(log_table.version().folders) == 1 + i.bit_count()
        )
    assert collect_sorted_rows(log_table.read()) == [(i, 0) for i in range(9)]


def test_unused_folders_exclude_retained_versions(table, rows):
    for value in range(3):
        table().replace(rows((1, value)))
    (oldest_folder,) = table().version(1).folders
    assert table().unused_folders(versions_kept=2) == [
        f"{table().path}/data/{oldest_folder}"
    ]
    assert [
        len(table().unused_folders(versions_kept)) for versions_kept in (0, 1, 9)
    ] == [2, 2, 0]


def test_expire_deletes_only_expired_data_and_is_idempotent(table, rows, monkeypatch):
    def raise_interrupted(folder):
        raise InterruptedError

    for value in range(2):
        table().replace(rows((1, value)))
        table().add(rows((2, value)))
    table().add(rows((3, 1)))
    unowned_dir = Path(table().path, "data", "notes")
    unowned_dir.mkdir()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(OwnedFolder, "remove", raise_interrupted)
        table().expire(versions_kept=2)

    for _ in range(2):
        assert table().expire(versions_kept=2) == [str(unowned_dir)]
        assert {folder.name for folder in unowned_dir.parent.iterdir()} == {
            "notes",
            *table().version().folders,
        }
        rows_by_version = {
            version.number: collect_sorted_rows(table().read(version))
            for version in table().versions()
        }
        assert rows_by_version == {4: [(1, 1), (2, 1)], 5: [(1, 1), (2, 1), (3, 1)]}
    with pytest.raises(ExpiredVersionError):
        table().version(3)


def test_expire_reports_but_does_not_delete_folders_from_another_process(
    table, rows, monkeypatch
):
    table().replace(rows((1, 1)))
    monkeypatch.delitem(versioned._owned_committed_folders, table().path)
    table().replace(rows((1, 2)))
    (unowned_dir,) = table().expire(versions_kept=1)
    assert Path(unowned_dir).is_dir() and [
        version.number for version in table().versions()
    ] == [2]


def test_replayed_batch_is_skipped_even_after_other_writes(table, rows):
    table().add(rows((1, 1)), StreamBatch("one", 0))
    table().replace(lambda df: df)
    table().add(rows((1, 1)), StreamBatch("one", 0))
    table().add(rows((2, 2)), StreamBatch("another", 0))
    assert collect_sorted_rows(table().read()) == [(1, 1), (2, 2)]


def test_statements_are_jsonl_partitioned_by_group_and_overwritten_on_rerun(
    spark, data_with, tmp_path
):
    output_dir = tmp_path / "statements"
    first_input = data_with(
        fileset_inventory=[inventory_row(1), inventory_row(2, group_id=None)]
    )
    assert (
        owner_statements(spark, first_input, statements_dir=str(output_dir)).count()
        == 2
    )
    (part_file,) = Path(output_dir).glob("data/*/group_id=10/part-*.json")
    assert json.loads(part_file.read_text())["total_bytes"] == 99

    second_input = data_with(fileset_inventory=[inventory_row(3, group_id=11)])
    assert collect_sorted_rows(
        owner_statements(spark, second_input, statements_dir=str(output_dir))
    ) == [(11, 1, "old", 1, 99, 3, 0, 0)]
    assert [
        part_file.parent.name
        for part_file in Path(output_dir).glob("data/*/*/part-*.json")
    ] == ["group_id=11"]
