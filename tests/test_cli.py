"""End-to-end CLI tests covering arguments, output files and exit codes."""

import json
import re
import shutil
from pathlib import Path

import pytest

from stowledger.cli import main
from stowledger.inventory.maintenance import open_archive_table, open_history_table
from stowledger.inventory.store import FolderInventory
from stowledger.plans.index import get_all_plans
from tests.support.compare import collect_sorted_rows
from tests.support.tables import INVALID_CATALOG, SMALL_INVENTORY, UPSERTED_INVENTORY


@pytest.fixture
def command(spark, monkeypatch):
    monkeypatch.delenv("DRY_RUN", raising=False)
    return lambda command_line: main(command_line.split(), spark)


def test_folder_inventory_lifecycle(
    spark, command, small_data, tmp_path, monkeypatch, capsys
):
    inventory = FolderInventory(spark, f"{tmp_path}/inventory")
    common_args = (
        f"--catalog {small_data} --inventory {tmp_path}/inventory --run-time 2025-01-01"
    )
    assert (
        command(
            f"adopt --export {small_data}/fileset_inventory.parquet --inventory {tmp_path}/inventory"
        )
        == 0
    )

    assert command(f"run {common_args} --output {tmp_path}/dry") == 0
    assert json.loads(capsys.readouterr().out)["mode"] == "dry_run"
    assert collect_sorted_rows(inventory.read()) == SMALL_INVENTORY

    assert command(f"history {common_args} --history {tmp_path}/history") == 0
    assert open_history_table(spark, f"{tmp_path}/history").read().count() == 9

    monkeypatch.setenv("DRY_RUN", "No")
    assert command(f"run {common_args} --output {tmp_path}/written") == 0
    assert command(f"incremental {common_args}") == 0
    assert collect_sorted_rows(inventory.read()) == UPSERTED_INVENTORY

    assert command(f"soft-delete {common_args}") == 0
    assert (
        command(
            f"purge --inventory {tmp_path}/inventory --archive {tmp_path}/archive --cutoff 2026-01-01"
        )
        == 0
    )
    assert (
        inventory.count(),
        open_archive_table(spark, f"{tmp_path}/archive").read().count(),
    ) == (4, 2)

    capsys.readouterr()
    assert command(f"unused --table {tmp_path}/inventory --keep 1") == 0
    assert len(capsys.readouterr().out.split()) == 3


def test_inventory_export_allows_dry_run_but_rejects_writes(
    command, small_data, tmp_path, capsys
):
    command_prefix = f"run --catalog {small_data} --inventory {small_data}/fileset_inventory.parquet --output {tmp_path}"
    assert command(f"{command_prefix}/dry") == 0
    assert json.loads(capsys.readouterr().out)["existing_filesets"] == 5
    assert command(f"{command_prefix}/written --dry-run false") == 1
    assert "cannot be written" in capsys.readouterr().err


def test_failures_report_reason_and_exit_nonzero(command, data_with, tmp_path, capsys):
    common_args = (
        f"--inventory {tmp_path}/inventory --dry-run false --output {tmp_path}"
    )
    assert (
        command(f"run --catalog {data_with(**INVALID_CATALOG)} {common_args}/invalid")
        == 1
    )
    assert json.loads(capsys.readouterr().out)["failed_rule"] == "negative_size"
    assert command(f"run --catalog {tmp_path}/nowhere {common_args}/missing") == 1
    assert "error: no table at" in capsys.readouterr().err
    assert not Path(tmp_path, "inventory").exists()


def test_spark_error_is_reported_on_one_line(command, small_data, tmp_path, capsys):
    assert command(f"plan image_rollup --data {small_data} --output {tmp_path}") == 1
    (line,) = capsys.readouterr().err.splitlines()
    assert line.startswith("error: [PATH_ALREADY_EXISTS]")


def test_stream_processes_available_files(command, small_data, tmp_path):
    Path(tmp_path, "inbox/fileset").mkdir(parents=True)
    shutil.copy(f"{small_data}/fileset.parquet", tmp_path / "inbox/fileset")
    dir_args = f"--inbox {tmp_path}/inbox --home {tmp_path}/home"
    assert (
        command(f"sort-catalog --catalog {small_data} --output {tmp_path}/sorted") == 0
    )
    assert (
        command(f"stream import-sessions --catalog {tmp_path}/sorted {dir_args}") == 0
    )
    assert list(Path(tmp_path, "home/sessions/_commits").glob("*.json"))


def test_every_plan_is_documented():
    documented_plans = re.findall(
        r"^\| `(\w+)` \|",
        Path(__file__).parents[1].joinpath("docs/plans.md").read_text(),
        re.M,
    )
    assert documented_plans == list(get_all_plans())


def test_plans_are_listed_and_written(command, small_data, tmp_path, capsys):
    assert command("list") == 0
    assert "storage_summary" in capsys.readouterr().out
    assert (
        command(
            f"plan storage_summary --data {small_data} --output {tmp_path}/summary --format json"
        )
        == 0
    )
    (part_file,) = Path(tmp_path, "summary").glob("part-*")
    assert json.loads(part_file.read_text())["total_gb"] == "5.000"
