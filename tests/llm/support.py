"""Helpers for small test corpora. All texts, addresses, numbers and keys in these tests are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support.compare import create_df, collect_sorted_rows

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def generate_text(seed: int, num_words: int) -> str:
    """Generate random words. Texts from different seeds share no substring long enough to count as a match."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("bcdfghjkmnpqrvwxzé", k=rng.randint(3, 8)))
        for _ in range(num_words)
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame of (doc_id, text) rows with the given number of partitions."""
    return create_df(spark, rows, "doc_id BIGINT, text STRING").repartition(partitions)


def read_stored_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table in `data_dir` as sorted rows."""
    return collect_sorted_rows(
        pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    )


def write_corpus(
    data_dir: Path, docs: list[tuple], benchmark: list[tuple], labels: list[tuple]
) -> str:
    """Write docs (doc_id, text, lang, source), benchmark (item_id, text) and labels (doc_id, toxic) to `data_dir`."""
    long_type, string_type = pa.int64(), pa.string()
    tables = {
        "documents": (
            [(*row, len(row[1] or "")) for row in docs],
            zip(
                DOCUMENT_COLUMNS,
                [long_type, string_type, string_type, string_type, long_type],
            ),
        ),
        "benchmark": (benchmark, [("item_id", long_type), ("text", string_type)]),
        "labels": (labels, [("doc_id", long_type), ("toxic", pa.int32())]),
    }
    for name, (rows, fields) in tables.items():
        schema = pa.schema(fields)
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)
