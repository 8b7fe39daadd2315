"""Reports on the client-side directories that files were imported from."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode

from stowledger.functions.columns import aliased_exprs
from stowledger.functions.paths import (
    ancestors,
    common_ancestor,
    depth,
    directory,
    literal_directory,
)
from stowledger.inventory.rollups import (
    get_fileset_files_with_paths,
    filter_existing_filesets,
)
from stowledger.sources.catalog import Catalog


def client_directory_usage(catalog: Catalog) -> DataFrame:
    """Compute recursive file, byte and fileset totals for client directories at every depth."""
    return (
        filter_existing_filesets(_aggregate_fileset_directories(catalog), catalog)
        .withColumn("directory", explode(ancestors("directory")))
        .groupBy("directory")
        .agg(
            *aliased_exprs(
                files="sum(files)",
                total_bytes="sum(total_bytes)",
                filesets="count(DISTINCT fileset_id)",
            )
        )
        .select(
            "directory",
            depth("directory").alias("depth"),
            "files",
            "total_bytes",
            "filesets",
        )
    )


def fileset_import_roots(catalog: Catalog) -> DataFrame:
    """Return the deepest common directory of each fileset's files, with path and directory counts."""
    # The common ancestor of the lexicographic min and max is common to all directories. The trailing
    # slash keeps 'a/b' adjacent to 'a/b/c'; without it, 'a/b c' would sort between them.
    directory_bounds = (
        _aggregate_fileset_directories(catalog)
        .groupBy("fileset_id")
        .agg(
            *aliased_exprs(
                first="btrim(min(directory || '/'), '/')",
                last="btrim(max(directory || '/'), '/')",
                paths="sum(files)",
                directories="count(DISTINCT directory)",
            )
        )
    )
    return (
        directory_bounds.join(catalog.filesets, "fileset_id", "left_semi")
        .withColumn("import_root", common_ancestor("first", "last"))
        .select(
            "fileset_id",
            "import_root",
            depth("import_root").alias("root_depth"),
            "paths",
            "directories",
        )
    )


def _aggregate_fileset_directories(catalog: Catalog) -> DataFrame:
    """Aggregate file counts and bytes by fileset id and raw directory path.

    Paths are normalized after aggregation to avoid repeating the work for every file.
    """
    return (
        get_fileset_files_with_paths(catalog)
        .filter("client_path IS NOT NULL")
        .groupBy("fileset_id", literal_directory("client_path").alias("directory"))
        .agg(
            *aliased_exprs(files="count(*)", total_bytes="coalesce(sum(size_bytes), 0)")
        )
        .withColumn("directory", directory("directory"))
    )
