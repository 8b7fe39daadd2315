"""Declared schemas of the catalog tables, the snapshot and the inventory."""

from pyspark.sql.types import (
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LONG = LongType()
TEXT = StringType()
TIME = TimestampNTZType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Every `id` is unique and non-null. Any other value may be null or an orphaned foreign key,
# and the three tables without an id may contain duplicate rows.
CATALOG_SCHEMAS = {
    "fileset": build_schema(id=LONG, owner_id=LONG, group_id=LONG, creation_id=LONG),
    "filesetentry": build_schema(fileset=LONG, originalfile=LONG, clientpath=TEXT),
    "originalfile": build_schema(id=LONG, name=TEXT, size=LONG),
    "image": build_schema(id=LONG, fileset=LONG),
    "datasetimagelink": build_schema(parent=LONG, child=LONG),
    "dataset": build_schema(id=LONG, name=TEXT),
    "projectdatasetlink": build_schema(parent=LONG, child=LONG),
    "project": build_schema(id=LONG, name=TEXT),
    "experimenter": build_schema(id=LONG, omename=TEXT, firstname=TEXT, lastname=TEXT),
    "experimentergroup": build_schema(id=LONG, name=TEXT),
    "audit_event": build_schema(id=LONG, time=TIME),
}

# Maps each table to its foreign key columns and the tables they reference.
FOREIGN_KEYS = {
    "fileset": {
        "owner_id": "experimenter",
        "group_id": "experimentergroup",
        "creation_id": "audit_event",
    },
    "filesetentry": {"fileset": "fileset", "originalfile": "originalfile"},
    "image": {"fileset": "fileset"},
    "datasetimagelink": {"parent": "dataset", "child": "image"},
    "projectdatasetlink": {"parent": "project", "child": "dataset"},
}

SNAPSHOT_SCHEMA = build_schema(
    fileset_id=LONG,
    owner_id=LONG,
    username=TEXT,
    firstname=TEXT,
    lastname=TEXT,
    group_id=LONG,
    group_name=TEXT,
    imported_at=TIME,
    source_file_count=LONG,
    image_count=LONG,
    uncontained_image_count=LONG,
    total_bytes=LONG,
    source_files=TEXT,
    locations=TEXT,
)
LIFECYCLE_SCHEMA = build_schema(first_seen_at=TIME, last_seen_at=TIME, deleted_at=TIME)
INVENTORY_SCHEMA = StructType(SNAPSHOT_SCHEMA.fields + LIFECYCLE_SCHEMA.fields)
INVENTORY_TABLE = "fileset_inventory"

# The two snapshot columns that hold JSON arrays, and the fields of their elements.
FILE_FIELDS = ("name", "client_path")
LOCATION_SCHEMA = build_schema(
    project_id=LONG, project_name=TEXT, dataset_id=LONG, dataset_name=TEXT
)
LOCATION_FIELDS = tuple(LOCATION_SCHEMA.names)
LIST_COLUMNS = {"source_files": FILE_FIELDS, "locations": LOCATION_FIELDS}
