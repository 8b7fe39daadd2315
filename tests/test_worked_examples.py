"""One hand-calculated example per report, covering its hardest edge case: ties, null groups, timestamp boundaries."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from itertools import combinations

import pytest

from stowledger.plans.index import get_all_plans
from tests.support.compare import collect_sorted_rows
from tests.support.tables import LAST_RUN, NOW, inventory_row, write_tables

TICK = timedelta.resolution


def make_import_tables(*rows: tuple) -> dict[str, list[tuple]]:
    """Build tables for single-file filesets from (id, owner, group, import time, bytes) tuples."""
    return {
        "fileset": [
            (fileset_id, owner, group, fileset_id)
            for fileset_id, owner, group, _, _ in rows
        ],
        "audit_event": [
            (fileset_id, imported_at) for fileset_id, _, _, imported_at, _ in rows
        ],
        "filesetentry": [(fileset_id, fileset_id, None) for fileset_id, *_ in rows],
        "originalfile": [(fileset_id, "x.tif", size) for fileset_id, *_, size in rows],
    }


def make_bare_fileset_tables(*fileset_ids: int) -> dict[str, list[tuple]]:
    """Build a table of filesets with no owner, group or import time."""
    return {"fileset": [(fileset_id, None, None, None) for fileset_id in fileset_ids]}


def make_image_tables(
    *images: tuple, nested: dict[int, list[int]] | None = None
) -> dict[str, list[tuple]]:
    """Build image and container tables from (fileset ID, *dataset IDs) tuples.

    Datasets 7 and 8 always exist. `nested` maps dataset IDs to their parent projects, which are also created.
    """
    links = [
        (project, dataset)
        for dataset, projects in (nested or {}).items()
        for project in projects
    ]
    return {
        "image": [(image_id, fileset) for image_id, (fileset, *_) in enumerate(images)],
        "datasetimagelink": [
            (dataset, image_id)
            for image_id, (_, *datasets) in enumerate(images)
            for dataset in datasets
        ],
        "dataset": [(7, "d7"), (8, "d8")],
        "projectdatasetlink": links,
        "project": [(project, f"p{project}") for project in dict(links)],
    }


def files(*rows: tuple, held: list[tuple] = ()) -> dict[str, list[tuple]]:
    """Build file tables from (name, size) tuples, assigning file IDs from 1.

    `held` lists the fileset entries as (fileset ID, file ID) or (fileset ID, file ID, client path).
    """
    return {
        "originalfile": [(file_id, *row) for file_id, row in enumerate(rows, start=1)],
        "filesetentry": [(*entry, None)[:3] for entry in held],
    }


def make_inventory_tables(*rows: tuple) -> dict[str, list[tuple]]:
    return {"fileset_inventory": list(rows)}


def make_bare_inventory_row(fileset_id: int, dataset_id: str, **overrides) -> tuple:
    counts = {
        "source_file_count": 0,
        "image_count": 1,
        "uncontained_image_count": 0,
        "total_bytes": 0,
    }
    json_fields = {
        "source_files": " [ ] ",
        "locations": f'[{{"dataset_name": "d7", "dataset_id": {dataset_id}}}]',
    }
    return inventory_row(
        fileset_id,
        **dict.fromkeys(["owner_id", "username", "group_id"])
        | counts
        | json_fields
        | overrides,
    )


SIX_PROJECTS = make_import_tables(
    (1, 1, 1, None, 100), (2, 1, 1, None, -7), (3, 1, 1, None, 9)
) | make_image_tables((1, 7, 8), (2, 8), (2, 8), nested={7: [2, 3, 4, 5, 6], 8: [1, 2]})

# Maps each plan name to (input tables, expected rows in sorted order).
EXAMPLES = {
    "upsert_preview": (
        make_bare_fileset_tables(1, 2, 3, 4)
        | make_image_tables((1, 7), (2, 7), (3, 7))
        | make_inventory_tables(
            make_bare_inventory_row(1, "7"),
            make_bare_inventory_row(2, '"7"'),
            make_bare_inventory_row(3, "7", total_bytes=None, deleted_at=LAST_RUN),
            inventory_row(9),
        ),
        [
            (1, "unchanged", "", 0),
            (2, "update", "locations", 0),
            (3, "revive", "total_bytes", 0),
        ]
        + [(4, "insert", None, 0), (9, "retain", None, 0)],
    ),
    "inventory_counts": (
        make_bare_fileset_tables(1, 2, 3)
        | make_inventory_tables(
            *map(inventory_row, [1, 8]),
            *(inventory_row(n, deleted_at=NOW) for n in (2, 9, 10)),
        ),
        [(5, 1, 1, 1, 1, 2, 4)],
    ),
    "inventory_backfill": (
        make_import_tables(
            (1, 1, 1, datetime(2022, 1, 1) - TICK, 5),
            (2, 1, 1, datetime(2022, 1, 1), 6),
            (3, 1, 1, None, 7),
        ),
        [
            (n, 1, 0, 4 + n, datetime(year, 1, 1), NOW, None)
            for n, year in [(1, 2022), (2, 2023), (3, 2025)]
        ],
    ),
    "inventory_files": (
        make_inventory_tables(
            inventory_row(
                1,
                source_files=r'[{"client_path":"\t","x":1},{"name":"n"},{"name":"n"}]',
                deleted_at=NOW,
            ),
            inventory_row(2, source_files='{"name": "alone"}'),
            inventory_row(3, source_files='[{"name": "a"}, 1]'),
        ),
        [(1, 1, None, "\t", False), (1, 2, "n", None, False), (1, 3, "n", None, False)],
    ),
    "manifest_changes": (
        make_bare_fileset_tables(1)
        | files(("a", 1), ("a", 1), ("b", 1), held=[(1, 1), (1, 2), (1, 3, "P")])
        | make_inventory_tables(
            inventory_row(
                1, source_files='[{"name": "b", "client_path": "p"}, {"name": "a"}]'
            )
        ),
        [
            (1, "a", None, 1, 2, "added"),
            (1, "b", "P", 0, 1, "added"),
            (1, "b", "p", 1, 0, "removed"),
        ],
    ),
    "location_changes": (
        make_bare_fileset_tables(1)
        | make_image_tables((1, 7, 8), nested={8: [5]})
        | make_inventory_tables(
            inventory_row(
                1,
                locations='[{"dataset_id":7,"dataset_name":"d7"},{"dataset_id":7},{"dataset_id":8}]',
            )
        ),
        [(1, None, 7, "renamed"), (1, None, 8, "removed"), (1, 5, 8, "added")],
    ),
    "group_storage_bridge": (
        make_import_tables((1, 1, None, None, 150), (2, 1, 10, None, 7))
        | make_inventory_tables(
            inventory_row(1, total_bytes=100),
            inventory_row(2, deleted_at=NOW),
            inventory_row(3, total_bytes=-5),
        ),
        [(None, 0, 0, 0, 100, 0, 50, 150), (10, 95, 7, -5, 0, 100, 0, 7)],
    ),
    "orphan_files": (
        make_bare_fileset_tables(1)
        | files(
            *[("f", None)] * 4,
            held=[(1, 1), (9, 1), (9, 2), (None, 2), (None, 3), (None, 3)],
        ),
        [
            (2, "f", None, 2, "missing_fileset"),
            (3, "f", None, 2, "null_fileset"),
            (4, "f", None, 0, "no_entry"),
        ],
    ),
    "unfiled_filesets": (
        make_bare_fileset_tables(1, 2, 3, 4, 5, 6)
        | make_image_tables(
            (2,), (3, 99), (3,), (4, 7), (4,), (5, 7), (6, 7, 8), nested={8: [1]}
        ),
        [
            (1, None, None, "no_images", 0, 0, 0),
            (2, None, None, "all_uncontained", 1, 1, 0),
            (3, None, None, "lost_dataset", 2, 1, 0),
            (4, None, None, "partly_uncontained", 2, 1, 0),
            (5, None, None, "no_project", 1, 0, 0),
        ],
    ),
    "empty_containers": (
        {
            "image": [(1, None)],
            "dataset": [(n, "d") for n in (1, 2, 3)],
            "datasetimagelink": [(2, None), (2, 99), (3, 1)],
            "project": [(n, "p") for n in (1, 2, 3, 4)],
            "projectdatasetlink": [(2, None), (2, 99), (3, 2), (3, 99), (4, 1), (4, 3)],
        },
        [
            ("dataset", 1, "d", "no_links"),
            ("dataset", 2, "d", "broken_links"),
            ("project", 1, "p", "no_links"),
        ]
        + [
            ("project", 2, "p", "broken_links"),
            ("project", 3, "p", "only_empty_datasets"),
        ],
    ),
    "cross_group_datasets": (
        make_import_tables(
            (1, 1, 20, None, 0), (2, None, 10, None, 0), (3, 2, None, None, 0)
        )
        | make_image_tables((1, 7, 7, 8), (2, 7), (3, 7, 8), (3, 7)),
        [(7, "d7", 2, 1, 2, 10, 1)],
    ),
    "cold_filesets": (
        make_import_tables(
            (1, 1, 1, datetime(2020, 1, 1), 5),
            (2, 1, 1, datetime(2023, 1, 1) - TICK, 5),
            (3, 1, 1, datetime(2023, 1, 1), 5),
            (4, 1, 1, None, 5),
        )
        | make_image_tables((1, 7), (2, 7, 8), (3, 8), (4, 7)),
        [(1, 1, datetime(2020, 1, 1), datetime(2023, 1, 1) - TICK, 5)],
    ),
    "usage_by_group_and_owner": (
        make_import_tables((1, None, None, None, 5), (2, 7, None, None, 6)),
        [
            ("group", None, None, None, None, 2, 2, 0, 0, 11),
            ("owner", None, None, None, None, 1, 1, 0, 0, 5),
            ("owner", None, 7, None, None, 1, 1, 0, 0, 6),
            ("total", None, None, None, None, 2, 2, 0, 0, 11),
        ],
    ),
    "largest_filesets_per_group": (
        make_import_tables(
            *((n, 1, None, None, 10) for n in range(11, 0, -1)), (20, 1, 5, None, 0)
        ),
        [
            *((None, n, n, 1, None, 10, 1 / 11) for n in range(1, 11)),
            (5, 1, 20, 1, None, 0, None),
        ],
    ),
    "shared_file_overcount": (
        {
            "fileset": [
                (1, 1, 10, None),
                (2, 1, 10, None),
                (3, 1, None, None),
                (4, 1, 11, None),
            ]
        }
        | files(
            ("a", 100), ("b", -1), held=[(1, 1), (1, 1), (2, 1), (9, 1), (2, 2), (3, 2)]
        ),
        [
            (None, 1, -1, 1, -1, 0, 0),
            (10, 3, 199, 2, 99, 100, 100),
            (11, 0, 0, 0, 0, 0, 0),
        ],
    ),
    # Project 1 is allocated 16 + 4 of fileset 1's 100 bytes, and -3 - 1 of fileset 2's -7 bytes.
    "project_storage": (
        SIX_PROJECTS,
        [(None, None, 1, 9, 9), (1, "p1", 2, 93, 16), (2, "p2", 2, 93, 13)]
        + [(n, f"p{n}", 1, 100, 16) for n in (3, 4, 5, 6)],
    ),
    "project_overlap": (
        SIX_PROJECTS,
        [
            (1, 2, 2, 93, 1.0),
            *((a, b, 1, 100, 0.5) for a in (1, 2) for b in (3, 4, 5, 6)),
        ]
        + [(a, b, 1, 100, 1.0) for a, b in combinations((3, 4, 5, 6), 2)],
    ),
    "dataset_reclaimable_bytes": (
        make_bare_fileset_tables(1, 2, 3)
        | make_image_tables((1, 7, 99), (2, 7), (2,), (3, 7))
        | files(
            ("a", 100),
            ("b", 10),
            ("c", -1),
            held=[(1, 1), (3, 1), (9, 1), (1, 2), (2, 2), (3, 3)],
        ),
        [(7, 3, 2, 110, 100), (8, 0, 0, 0, 0)],
    ),
    "monthly_storage_growth": (
        make_import_tables(
            (1, 1, None, datetime(2023, 2, 1) - TICK, 5),
            (2, 1, 1, datetime(2024, 1, 1), 7),
        ),
        [
            (None, date(2023, 1, 1), 1, 5, 5, None),
            *((None, date(2023, m, 1), 0, 0, 5, None) for m in range(2, 13)),
        ]
        + [(None, date(2024, 1, 1), 0, 0, 5, 5), (1, date(2024, 1, 1), 1, 7, 7, None)],
    ),
    "import_spikes": (
        make_import_tables(
            *(
                (day, 1, None, datetime(2024, 1, day), size)
                for day, size in [(1, 10), (29, 50), (30, 251)]
            )
        ),
        [
            (None, date(2024, 1, 1), 1, 10, 0, 0, False),
            (None, date(2024, 1, 29), 1, 50, 10, 1, False),
            (None, date(2024, 1, 30), 1, 251, 50, 1, True),
        ],
    ),
    "quota_crossings": (
        make_import_tables(
            *(
                (n, 1, 1, NOW, size)
                for n, size in [(4, 10**12), (3, -5), (2, 1), (1, 10**10 - 1)]
            )
        ),
        [
            (1, 10**10, 2, NOW, 2, 10**10),
            *(
                (1, threshold, 4, NOW, 4, 1_009_999_999_995)
                for threshold in (10**11, 10**12)
            ),
        ],
    ),
    "group_monthly_byte_days": (
        make_inventory_tables(
            inventory_row(
                1,
                total_bytes=10,
                first_seen_at=datetime(2024, 11, 30),
                deleted_at=datetime(2024, 12, 2),
            ),
            inventory_row(
                2, total_bytes=7, first_seen_at=datetime(2024, 12, 29) + TICK
            ),
            inventory_row(3, total_bytes=-4, first_seen_at=datetime(2024, 12, 31)),
        ),
        [(10, date(2024, 11, 1), 1, 10, 10), (10, date(2024, 12, 1), 4, 24, 10)],
    ),
    "fileset_survival": (
        make_inventory_tables(
            inventory_row(
                1,
                first_seen_at=datetime(2024, 12, 30, 23),
                deleted_at=datetime(2024, 12, 31, 1),
            ),
            inventory_row(2, first_seen_at=datetime(2024, 12, 31)),
            inventory_row(
                3, first_seen_at=datetime(2024, 12, 1), deleted_at=datetime(2024, 12, 4)
            ),
            inventory_row(
                4,
                first_seen_at=datetime(2024, 12, 1),
                deleted_at=datetime(2024, 12, 1) - TICK,
            ),
        ),
        [(2024, 1, 3, 1, pytest.approx(2 / 3)), (2024, 3, 1, 1, 0.0)],
    ),
    "file_format_usage": (
        make_bare_fileset_tables(1, 2)
        | files(
            *[("a.NII.GZ", 10), ("b.gz", 20), ("c.gz", -1), ("d.", None), ("e.gz", 99)],
            held=[(1, 1), (2, 1), (1, 2), (1, 3), (1, 4), (9, 5)],
        ),
        [("", 1, 1, 1, 0, None), ("gz", 3, 1, 2, 30, 10)],
    ),
    "file_size_histogram": (
        files(*(("f", size) for size in (None, -1, 0, 2**62 - 1, 2**62))),
        [(-2, 1, 0, 1, 0), (-1, 1, 0, 2, 0), (0, 1, 0, 3, 0)]
        + [(62, 1, 2**62 - 1, 4, 2**62 - 1), (63, 1, 2**62, 5, 2**63 - 1)],
    ),
    "file_sequence_gaps": (
        make_bare_fileset_tables(1)
        | files(
            *(
                (name, 1)
                for name in "t001.tif t1.tif t05.tif t6.tif T3.tif t0000000009.tif 7. 9.".split()
            ),
            held=[(1, n) for n in range(1, 9)],
        ),
        [(1, "", "", 8, 8, 1), (1, "t", "tif", 2, 4, 3)],
    ),
    "audit_file_sample": (
        files(("a", 1), ("b", 1), ("c", 0), ("d", 1998)),
        [(2, "b", 1, 1, 1), (4, "d", 1998, 2, 999)],
    ),
    "client_directory_usage": (
        make_bare_fileset_tables(1, 2)
        | files(
            ("x", 5),
            ("y", 1),
            held=[(1, 1, r"a\\b/x"), (2, 1, "/a/../x"), (1, 2, "y"), (9, 1, "a/x")],
        ),
        [("a", 1, 2, 10, 2), ("a/..", 2, 1, 5, 1), ("a/b", 2, 1, 5, 1)],
    ),
    "fileset_import_roots": (
        make_bare_fileset_tables(1, 2)
        | files(
            *[("f", 1)] * 3,
            held=[
                (1, 1, "a/b1/x"),
                (1, 2, r"a\b2/y"),
                (1, 3, "a//b1/"),
                (2, 1, "x"),
                (2, 2, "a/"),
            ],
        ),
        [(1, "a", 1, 3, 2), (2, "", 0, 2, 2)],
    ),
    "duplicate_files": (
        files(
            ("A", 5),
            ("a", 5),
            ("a", 5),
            ("a", 5),
            ("z", 0),
            ("z", 0),
            (None, 5),
            (None, 5),
        ),
        [("a", 5, 3, 2, 10)],
    ),
    "duplicate_imports": (
        make_bare_fileset_tables(1, 2, 3)
        | files(*[("a", 5)] * 5, held=[(1, 1), (1, 2), (2, 3), (2, 3), (3, 4), (3, 5)]),
        [(3, 1, 2, 10, False)],
    ),
    # The log2 sizes are 0, 1, 2, 3, 4 and 20, with median 2 and median absolute deviation (MAD) 1.
    "unusual_filesets": (
        make_import_tables(
            *((exponent, 1, 1, None, 2**exponent) for exponent in (0, 1, 2, 3, 4, 20))
        ),
        [(20, "tif", 2**20, 4, pytest.approx(0.6745 * 18))],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    def run_plan(name: str, data_dir: str) -> list[tuple]:
        return collect_sorted_rows(get_all_plans()[name](spark, data_dir))

    plan_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    data_dirs = {
        name: write_tables(tmp_path_factory.mktemp(name), **EXAMPLES[name][0])
        for name in plan_names
    }
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(run_plan, name, data_dir)
            for name, data_dir in data_dirs.items()
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_plan_returns_expected_rows(results, name):
    assert results[name].result() == EXAMPLES[name][1]
