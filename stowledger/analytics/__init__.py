"""Catalog and inventory reports. Each transforms DataFrames and leaves persisting the result to the caller."""
