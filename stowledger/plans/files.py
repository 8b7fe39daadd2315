"""File-level reports: formats, sizes, source directories and duplicates."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from stowledger.analytics import directories, duplicates, files, sketches
from stowledger.sources.catalog import Catalog
from stowledger.sources.scratch import new_output_path, write_and_read_back


def file_format_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return imported storage and median file size per file format."""
    return files.file_format_usage(Catalog.from_folder(spark, data_dir))


def file_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return file counts and bytes per size bucket, to show the load that small files put on storage."""
    return files.file_size_histogram(Catalog.from_folder(spark, data_dir))


def file_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect incomplete imports from missing frame numbers in their numbered file sequences."""
    return files.file_sequence_gaps(Catalog.from_folder(spark, data_dir))


def audit_file_sample(
    spark: SparkSession, data_dir: str, *, marks: int = 1000
) -> DataFrame:
    """Return a deterministic, size-weighted sample of files for auditing the catalog against the disks."""
    return files.audit_file_sample(Catalog.from_folder(spark, data_dir), marks)


def client_directory_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate imported files and bytes under every client-side directory."""
    return directories.client_directory_usage(Catalog.from_folder(spark, data_dir))


def fileset_import_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the directory each fileset was imported from, for tracing the source files."""
    return directories.fileset_import_roots(Catalog.from_folder(spark, data_dir))


def duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return likely duplicate files and the bytes used by the redundant copies."""
    return duplicates.duplicate_files(Catalog.from_folder(spark, data_dir))


def duplicate_imports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return filesets that fully duplicate an earlier import."""
    return duplicates.duplicate_imports(Catalog.from_folder(spark, data_dir))


def partial_reimports(
    spark: SparkSession, data_dir: str, *, share: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Return filesets whose files mostly exist in a single earlier fileset, e.g. after a resumed import."""
    return duplicates.partial_reimports(Catalog.from_folder(spark, data_dir), share)


def approx_distinct_files(
    spark: SparkSession, data_dir: str, *, sketch_dir: str | None = None
) -> DataFrame:
    """Write a mergeable sketch per group and year, then estimate distinct files at three aggregation levels."""
    yearly_sketches = sketches.distinct_file_sketches(
        Catalog.from_folder(spark, data_dir)
    )
    return sketches.distinct_file_estimates(
        write_and_read_back(
            yearly_sketches, new_output_path(spark, sketch_dir, "sketches")
        )
    )


def approx_file_size_quantiles(
    spark: SparkSession, data_dir: str, *, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate file size percentiles per format across all stored files."""
    return sketches.file_size_quantiles(
        Catalog.from_folder(spark, data_dir), percentiles
    )


def frequent_client_directories(
    spark: SparkSession, data_dir: str, *, one_in: int = 1000
) -> DataFrame:
    """Return the client directories with the most entries (heavy hitters), with approximate counts."""
    return sketches.frequent_client_directories(
        Catalog.from_folder(spark, data_dir), one_in
    )
