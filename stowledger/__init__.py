"""Storage accounting for scientific image catalogs, on Apache Spark."""

__version__ = "0.1.0"
