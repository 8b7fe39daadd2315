"""Parse the two JSON array columns of a snapshot or inventory row into typed arrays.

Each parser returns null if the value is not a well-formed JSON array of objects, e.g. after a manual edit.
"""

from pyspark.sql import Column
from pyspark.sql.types import ArrayType

from stowledger.functions.json_lists import parse_json_objects
from stowledger.schemas import FILE_FIELDS, LOCATION_FIELDS, LOCATION_SCHEMA


def parse_source_files() -> Column:
    """Parse `source_files` into an array of (name, client_path)."""
    return parse_json_objects("source_files", FILE_FIELDS)


def parse_locations() -> Column:
    """Parse `locations` into an array of (project_id, project_name, dataset_id, dataset_name). Malformed ids are null."""
    return parse_json_objects("locations", LOCATION_FIELDS).try_cast(
        ArrayType(LOCATION_SCHEMA)
    )
