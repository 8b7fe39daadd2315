"""Detection of duplicate files, duplicate imports and partial re-imports, matched on file name and size."""

from fractions import Fraction

from pyspark.sql import DataFrame

from stowledger.functions.columns import aliased_exprs
from stowledger.functions.fingerprints import multiset_fingerprint, row_digest
from stowledger.inventory.rollups import (
    get_fileset_file_pairs,
    get_fileset_files,
    filter_existing_filesets,
)
from stowledger.operators.containment import find_best_earlier_sets
from stowledger.operators.joins import lookup
from stowledger.sources.catalog import Catalog
from stowledger.sources.scratch import checkpoint

_COMPARABLE_FILE_FILTER = "name IS NOT NULL AND size_bytes > 0"


def duplicate_files(catalog: Catalog) -> DataFrame:
    """Return each duplicated (name, size) pair with the file id to keep and the bytes used by redundant copies."""
    return (
        catalog.files.filter(_COMPARABLE_FILE_FILTER)
        .groupBy("name", "size_bytes")
        .agg(*aliased_exprs(copies="count(*)", keep_id="min(originalfile_id)"))
        .filter("copies > 1")
        .selectExpr("*", "size_bytes * (copies - 1) AS redundant_bytes")
    )


def duplicate_imports(catalog: Catalog) -> DataFrame:
    """Return filesets with the same multiset of (name, size) pairs as an earlier fileset, `original_id`.

    Filesets containing a file with a null name or size cannot be compared and are excluded.
    """
    fingerprints = checkpoint(
        get_fileset_files(catalog)
        .withColumn("digest", row_digest("name", "size_bytes"))
        .groupBy("fileset_id")
        .agg(
            multiset_fingerprint("digest").alias("content"),
            *aliased_exprs(
                files="count(*)", total_bytes="sum(size_bytes)", known="count(digest)"
            ),
        )
        .filter("known = files")
        .join(catalog.filesets.select("fileset_id", "owner_id"), "fileset_id")
    )
    originals = (
        fingerprints.groupBy("content")
        .agg(
            *aliased_exprs(
                copies="count(*)",
                original_id="min(fileset_id)",
                original_owner="min_by(owner_id, fileset_id)",
            )
        )
        .filter("copies > 1")
    )
    return (
        lookup(fingerprints, originals, "content")
        .filter("fileset_id > original_id")
        .selectExpr(
            "fileset_id",
            "original_id",
            "files",
            "total_bytes",
            "(owner_id = original_owner) IS TRUE AS same_owner",
        )
    )


def partial_reimports(catalog: Catalog, min_containment: Fraction) -> DataFrame:
    """Return filesets that share at least `min_containment` of their signatures with a single earlier fileset.

    A signature is a distinct (name, size) pair with a positive size. Filesets with fewer than two are skipped.
    """
    signatures = (
        filter_existing_filesets(get_fileset_file_pairs(catalog), catalog)
        .join(catalog.files.filter(_COMPARABLE_FILE_FILTER), "originalfile_id")
        .selectExpr(
            "fileset_id AS set_id",
            "concat(size_bytes, ':', name) AS item",
            "size_bytes AS weight",
        )
        .distinct()
    )
    matches = find_best_earlier_sets(signatures, min_containment, min_items=2)
    return matches.toDF(
        "fileset_id", "match_id", "signatures", "shared_signatures", "shared_bytes"
    )
