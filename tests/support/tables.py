"""Helpers for writing test tables, and a catalog small enough to verify by hand. All people and files are fictional."""

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from stowledger.schemas import CATALOG_SCHEMAS, INVENTORY_SCHEMA, INVENTORY_TABLE
from stowledger.sources.parquet import table_path

SCHEMAS = {**CATALOG_SCHEMAS, INVENTORY_TABLE: INVENTORY_SCHEMA}

FIRST_RUN = datetime(2024, 2, 1, 2)
LAST_RUN = datetime(2024, 3, 31, 2, 30)
NOW = datetime(2025, 1, 1)


def create_arrow_table(table_name: str, rows: list[tuple]) -> pa.Table:
    schema = to_arrow_schema(SCHEMAS[table_name])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write all twelve tables as Parquet and return the directory path. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table_name in SCHEMAS | tables:
        pq.write_table(
            create_arrow_table(table_name, tables.get(table_name, [])),
            table_path(str(data_dir), table_name),
        )
    return str(data_dir)


def inventory_row(fileset_id: int, **values) -> tuple:
    """Build an inventory row that is valid and active by default, with column overrides from `values`."""
    defaults = {
        "fileset_id": fileset_id,
        "owner_id": 1,
        "username": "old",
        "group_id": 10,
        "source_file_count": 1,
        "image_count": 2,
        "uncontained_image_count": 1,
        "total_bytes": 99,
        "source_files": '[{"name": "old.tif", "client_path": null}]',
        "locations": "[]",
        "first_seen_at": FIRST_RUN,
        "last_seen_at": LAST_RUN,
    }
    assert set(values) <= set(INVENTORY_SCHEMA.names)
    return tuple((defaults | values).get(column) for column in INVENTORY_SCHEMA.names)


SMALL_CATALOG = {
    "fileset": [(1, 1, 10, 100), (2, 2, 10, 101), (3, 99, 98, 97), (4, 1, 10, 101)],
    "filesetentry": [
        (1, 12, "d/a.tif"),
        (1, 11, "z/b.tif"),
        (1, 11, "d/b.tif"),
        (1, None, "d/none"),
        (1, 19, "d/dangling"),
        (2, 13, None),
        (4, 11, "e/b.tif"),
        (4, 14, "e/big.nd2"),
        (9, 15, "orphan"),
    ],
    "originalfile": [
        (11, "b.tif", 100_000),
        (12, "a.tif", 150_000),
        (13, 'µ "x".czi', None),
        (14, "big.nd2", 5_000_000_000),
        (15, "unused.tif", 7),
    ],
    "image": [(21, 1), (22, 1), (23, 1), (24, 2), (25, 4), (26, None)],
    "datasetimagelink": [
        (31, 21),
        (32, 21),
        (32, 22),
        (39, 24),
        (33, 25),
        (31, 26),
        (31, None),
    ],
    "dataset": [(31, "ds-free"), (32, "ds-two"), (33, "ds-lost")],
    "projectdatasetlink": [(42, 32), (41, 32), (48, 33), (49, 33)],
    "project": [(41, "p-one"), (42, "p-two")],
    "experimenter": [(1, "ana", "Ana", "Müller"), (2, "bo", "Bo", None)],
    "experimentergroup": [(10, "lab-a")],
    "audit_event": [
        (100, datetime(2024, 1, 1, 10)),
        (101, datetime(2024, 1, 2, 11, 30, 0, 123456)),
    ],
}

_LATER = datetime(2024, 1, 2, 11, 30, 0, 123456)
SMALL_SNAPSHOT = [
    (
        *(
            1,
            1,
            "ana",
            "Ana",
            "Müller",
            10,
            "lab-a",
            datetime(2024, 1, 1, 10),
            2,
            3,
            1,
            250_000,
        ),
        '[{"name":"b.tif","client_path":"d/b.tif"},{"name":"a.tif","client_path":"d/a.tif"}]',
        '[{"project_id":41,"project_name":"p-one","dataset_id":32,"dataset_name":"ds-two"},'
        '{"project_id":42,"project_name":"p-two","dataset_id":32,"dataset_name":"ds-two"},'
        '{"project_id":null,"project_name":null,"dataset_id":31,"dataset_name":"ds-free"}]',
    ),
    (
        2,
        2,
        "bo",
        "Bo",
        None,
        10,
        "lab-a",
        _LATER,
        1,
        1,
        0,
        0,
        r'[{"name":"µ \"x\".czi","client_path":null}]',
        "[]",
    ),
    (3, 99, None, None, None, 98, None, None, 0, 0, 0, 0, "[]", "[]"),
    (
        *(4, 1, "ana", "Ana", "Müller", 10, "lab-a", _LATER, 2, 1, 0, 5_000_100_000),
        '[{"name":"b.tif","client_path":"e/b.tif"},{"name":"big.nd2","client_path":"e/big.nd2"}]',
        '[{"project_id":null,"project_name":null,"dataset_id":33,"dataset_name":"ds-lost"}]',
    ),
]

# An upsert updates filesets 1 and 3, reactivates 2 and inserts 4; 7 and 8 are no longer in the catalog.
SMALL_INVENTORY = [
    inventory_row(1),
    inventory_row(2, last_seen_at=FIRST_RUN, deleted_at=LAST_RUN),
    inventory_row(3, first_seen_at=None),
    inventory_row(7, total_bytes=-5, locations="{} "),
    inventory_row(8, last_seen_at=FIRST_RUN, deleted_at=LAST_RUN),
]
UPSERTED_INVENTORY = [
    *(
        (*row, first_seen, NOW, None)
        for row, first_seen in zip(SMALL_SNAPSHOT, [FIRST_RUN, FIRST_RUN, None, NOW])
    ),
    *SMALL_INVENTORY[3:],
]

# The same catalog, except that fileset 2 has a negative total size and fails validation.
INVALID_CATALOG = SMALL_CATALOG | {
    "originalfile": [
        (13, "x.czi", -1) if row[0] == 13 else row
        for row in SMALL_CATALOG["originalfile"]
    ]
}
