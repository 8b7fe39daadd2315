"""Generate random tables with frequent edge cases: nulls, duplicates, ties, dangling foreign keys and unusual strings.

All data, including the malformed JSON, is synthetic.
"""

import json
import random
from datetime import datetime, timedelta

from tests.support.tables import inventory_row

_WORDS = [
    "a",
    "A",
    "a b",
    "a ",
    "b1",
    "b2",
    "..",
    "é",
    "é",
    "細胞",
    "😀",
    "Ａ",
    'q"',
    "x\ty",
    "x\n",
    "tmp",
]
_EDGE_CASE_STRINGS = ["", None, '","name":"', '{"name":', "it's", "\\", "%s", "None"]
_FILE_NAMES = [
    "settings.xml",
    "README",
    "a.",
    ".hidden",
    "a.NII.GZ",
    "x.TIF",
    "É.É",
    "1.",
    "n\n7.t\n",
    "f1234567890.tif",
]
_SIZES = [
    None,
    0,
    1,
    2,
    1023,
    1024,
    2048,
    2048,
    250_000,
    350_000,
    10**6,
    9 * 10**9,
    10**10,
    3 * 10**10,
    10**12,
]
_EDGE_CASE_JSON_ARRAYS = [
    None,
    "",
    "null",
    "0",
    "{}",
    '"[]"',
    "[",
    "[] []",
    '[{"name": "a"}, 1]',
    "[null]",
    "[[]]",
    " [ ] ",
]
# Midnights, year boundaries and daylight saving time transitions.
_TIMESTAMPS = [
    datetime(2021, 3, 28, 2, 30),
    datetime(2021, 11, 7, 1, 15),
    datetime(2021, 12, 31, 23, 59, 59, 999999),
    datetime(2022, 1, 1),
    datetime(2022, 3, 13, 1, 45),
    datetime(2022, 10, 30, 2, 30),
    datetime(2023, 1, 1),
    datetime(2024, 1, 1),
    datetime(2024, 2, 29, 12),
    datetime(2025, 1, 1),
]
_TIME_DELTAS = [
    timedelta(0),
    timedelta(minutes=30),
    timedelta(minutes=30, microseconds=1),
    timedelta(days=14),
]


def generate_messy_tables(
    seed: int, negative_totals: bool = False
) -> dict[str, list[tuple]]:
    """Generate rows for all twelve tables. Their snapshot passes validation unless `negative_totals` is set."""
    rng = random.Random(seed)

    def generate_ids(count: int) -> list[int]:
        return rng.sample(
            [*range(-5, 2 * count), 2**14, 2**31, 2**53 + 1, 2**63 - 1, -(2**63)], count
        )

    def generate_fk(parent_ids: list[int]) -> int | None:
        return rng.choices(
            [rng.choice(parent_ids), parent_ids[0], None, 10**6 + rng.randrange(3)],
            [80, 10, 5, 5],
        )[0]

    def generate_string() -> str | None:
        return rng.choice(_WORDS + _EDGE_CASE_STRINGS)

    def generate_timestamp() -> datetime | None:
        return (
            rng.choice(_TIMESTAMPS) + rng.randrange(4) * rng.choice(_TIME_DELTAS)
            if rng.random() < 0.9
            else None
        )

    def generate_path(base_dir: str) -> str | None:
        subdirs = "".join(
            rng.choice(_WORDS[:6]) + rng.choice(["/", "\\", "//"])
            for _ in range(rng.randrange(3))
        )
        return rng.choices(
            [base_dir + subdirs + rng.choice(_WORDS), base_dir, generate_string()],
            [8, 1, 1],
        )[0]

    def generate_file_metadata() -> tuple[str | None, int | None]:
        frame_name = f"{rng.choice(['t', 'T', 't0x'])}{rng.choice([0, 1, 2, 5, 32767, 32768, 40000, 999999999]):03}.tif"
        size = rng.choice(_SIZES + [-1, -250_001] * negative_totals)
        return rng.choice(
            [frame_name, frame_name, rng.choice(_FILE_NAMES), generate_string()]
        ), rng.choice([size, rng.randrange(900, 1100)])

    fileset_ids = generate_ids(120)
    image_ids = generate_ids(260)
    dataset_ids = generate_ids(70)
    project_ids = generate_ids(25)
    owner_ids = generate_ids(6)
    group_ids = generate_ids(5)
    event_ids = generate_ids(100)
    unused_file_ids = generate_ids(1500)
    files_by_id: dict[int, tuple] = {}
    file_ids_per_fileset: list[list[int]] = []
    entries = []
    for fileset_id in [*fileset_ids[:110], None, 10**6]:
        file_ids_to_copy = (
            rng.choice(file_ids_per_fileset)
            if file_ids_per_fileset and rng.random() < 0.5
            else []
        )
        file_metadata = [
            files_by_id[file_id]
            for file_id in file_ids_to_copy[rng.choice([0, 0, 1]) : 8]
        ]
        file_metadata += [
            generate_file_metadata()
            for _ in range(rng.choice([0, 0, 1] if file_ids_to_copy else [1, 1, 2, 6]))
        ]
        new_file_ids = [unused_file_ids.pop() for _ in file_metadata]
        files_by_id |= zip(new_file_ids, file_metadata)
        file_ids_per_fileset.append(
            new_file_ids + rng.sample(sorted(files_by_id), rng.random() < 0.3)
        )
        base_dir = (
            rng.choice(["", "/", "\\\\"])
            + "/".join(rng.choices(_WORDS, k=rng.randrange(3)))
            + "/"
        )
        entries += [
            (fileset_id, file_id, generate_path(base_dir))
            for file_id in file_ids_per_fileset[-1]
            for _ in range(rng.choice([1, 1, 3]))
        ]
    files_by_id |= {
        unused_file_ids.pop(): rng.choice([generate_file_metadata(), ("lost.tif", -1)])
        for _ in range(12)
    }
    entries += [
        (generate_fk(fileset_ids), generate_fk(sorted(files_by_id)), generate_path(""))
        for _ in range(25)
    ]

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = rows + rng.choices(rows, k=len(rows) // 8)
        return rng.sample(rows, len(rows))

    tables = {
        "fileset": [
            (
                fileset_id,
                generate_fk(owner_ids),
                generate_fk(group_ids),
                generate_fk(event_ids),
            )
            for fileset_id in fileset_ids
        ],
        "filesetentry": add_duplicates(entries),
        "originalfile": [
            (file_id, *metadata) for file_id, metadata in files_by_id.items()
        ],
        "image": [(image_id, generate_fk(fileset_ids)) for image_id in image_ids],
        "datasetimagelink": add_duplicates(
            [(generate_fk(dataset_ids), generate_fk(image_ids)) for _ in range(150)]
        ),
        "dataset": [(dataset_id, generate_string()) for dataset_id in dataset_ids],
        "projectdatasetlink": add_duplicates(
            [(generate_fk(project_ids), generate_fk(dataset_ids)) for _ in range(50)]
        ),
        "project": [(project_id, generate_string()) for project_id in project_ids],
        "experimenter": [
            (owner_id, generate_string(), generate_string(), generate_string())
            for owner_id in owner_ids
        ],
        "experimentergroup": [(group_id, generate_string()) for group_id in group_ids],
        "audit_event": [(event_id, generate_timestamp()) for event_id in event_ids],
    }

    def generate_messy_json(elements: list[dict]) -> str | None:
        sampled_elements = [
            element
            for element in elements + elements[:1] * (rng.random() < 0.1)
            if rng.random() < 0.9
        ]
        return (
            json.dumps(sampled_elements, ensure_ascii=rng.random() < 0.5)
            if rng.random() < 0.85
            else rng.choice(_EDGE_CASE_JSON_ARRAYS)
        )

    def generate_inventory_row(
        fileset_id: int, owner_id: int | None, group_id: int | None
    ) -> tuple:
        fileset_entries = [entry[1:] for entry in entries if entry[0] == fileset_id]
        paths_by_file_id = {
            file_id: [
                path
                for entry_file_id, path in fileset_entries
                if entry_file_id == file_id
            ]
            for file_id, _ in fileset_entries
        }
        source_file_ids = sorted(
            file_id for file_id in paths_by_file_id if file_id in files_by_id
        )
        manifest = [
            {
                "client_path": min(
                    (p for p in paths_by_file_id[file_id] if p is not None),
                    default=None,
                ),
                "name": files_by_id[file_id][0],
            }
            for file_id in source_file_ids
        ]
        fileset_image_ids = {
            image_id
            for image_id, image_fileset_id in tables["image"]
            if image_fileset_id == fileset_id
        }
        locations = [
            {
                "dataset_id": dataset_id,
                "project_id": None,
                "dataset_name": rng.choice([name, name, generate_string()]),
            }
            for dataset_id, name in sorted(tables["dataset"], key=lambda row: row[0])
            if any(
                (dataset_id, image_id) in tables["datasetimagelink"]
                for image_id in fileset_image_ids
            )
        ] + [
            {
                "dataset_id": generate_fk(dataset_ids),
                "project_id": generate_fk(project_ids),
            }
        ] * (
            rng.random() < 0.3
        )
        return inventory_row(
            fileset_id,
            owner_id=rng.choice([owner_id, owner_id, generate_fk(owner_ids)]),
            group_id=rng.choice([group_id, group_id, generate_fk(group_ids)]),
            username=generate_string(),
            imported_at=generate_timestamp(),
            source_file_count=rng.choices([len(source_file_ids), -1, None], [18, 1, 1])[
                0
            ],
            image_count=rng.choices([len(fileset_image_ids), -1, None], [18, 1, 1])[0],
            uncontained_image_count=rng.choice([0, 0, 0, 1, -1, None]),
            total_bytes=rng.choice(
                [
                    sum(files_by_id[file_id][1] or 0 for file_id in source_file_ids),
                    rng.choice([-7, *_SIZES]),
                ]
            ),
            source_files=generate_messy_json(manifest),
            locations=generate_messy_json(locations),
            first_seen_at=generate_timestamp(),
            last_seen_at=rng.choice([None, *_TIMESTAMPS[-3:]]),
            deleted_at=rng.choice([None, generate_timestamp()]),
        )

    existing_filesets = [row[:3] for row in rng.sample(tables["fileset"], 80)]
    removed_filesets = [
        (1000 + i, generate_fk(owner_ids), generate_fk(group_ids)) for i in range(20)
    ]
    return tables | {
        "fileset_inventory": [
            generate_inventory_row(*row) for row in existing_filesets + removed_filesets
        ]
    }
