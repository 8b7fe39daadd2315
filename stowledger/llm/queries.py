"""Predefined `(spark, data_dir)` jobs that wrap the operators, each returning one narrow row per document.

The data directory contains the tables `documents` (doc_id, text, lang, source), `benchmark` (item_id, text)
and `labels` (doc_id, toxic). Where an operator returns texts or lists, its job returns their SHA-256 digests
instead, so that runs are cheap to compare.
"""

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, regexp_replace, sha2, trim

from stowledger.llm import toxicity
from stowledger.llm.decontamination import contamination
from stowledger.llm.exact_dedup import exact_duplicates
from stowledger.llm.language_id import identify_languages, train_language_classifier
from stowledger.llm.lexicon import Lexicon
from stowledger.llm.licenses import scan_licenses
from stowledger.llm.mixing import mixture_schedule
from stowledger.llm.personal_data import FORMATS, find_personal_data
from stowledger.llm.simhash import near_duplicates
from stowledger.llm.substring_dedup import remove_repeated_windows
from stowledger.llm.suffix_dedup import remove_repeated_bytes
from stowledger.sources.parquet import table_path

_TOTAL_REMOVED_SQL = (
    "aggregate(removed, 0L, (total, span) -> total + span.end - span.start)"
)


def read(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(table_path(data_dir, table))


def load_reference_sql(name: str) -> str:
    """Load `sql/<name>.sql`, the DuckDB reference query used to verify a job's output in tests."""
    return (
        resources.files(__package__)
        .joinpath("sql", f"{name}.sql")
        .read_text(encoding="utf-8")
    )


def train_toxicity_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """Train a toxicity lexicon on the `labels` table, holding out one fifth of the labels."""
    train_labels_df = read(spark, data_dir, "labels").filter(~_is_toxicity_holdout())
    return toxicity.train_lexicon(read(spark, data_dir), train_labels_df)


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and flag 5% or more as contaminated."""
    return contamination(
        read(spark, data_dir), read(spark, data_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "CAST(size(item_ids) AS BIGINT) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS ARRAY<STRING>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def toxicity_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon trained on the labels, and flag the holdout documents."""
    return toxicity.toxicity_scores(
        read(spark, data_dir), train_toxicity_lexicon(spark, data_dir)
    ).select(
        "doc_id",
        _is_toxicity_holdout().alias("held_out"),
        "score",
        (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        "n_hits",
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 3-word shingles and the smallest ID in its connected component.

    Documents are linked when their fingerprints are within a Hamming distance of 2.
    """
    return near_duplicates(read(spark, data_dir)).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
        "kept",
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample as many words as the corpus contains, roughly balanced across sources. Returns one row per draw."""
    return mixture_schedule(read(spark, data_dir))


def personal_data_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for PII: email and IP addresses, card and phone numbers, and identifiers found by context."""

    def serialize_spans_sql(spans_col: str) -> str:
        return f"array_join(transform({spans_col}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    return (
        find_personal_data(read(spark, data_dir))
        .withColumn("base", expr("filter(spans, span -> span.by_format)"))
        .selectExpr(
            "doc_id",
            *(
                f"CAST(size(filter(base, span -> span.kind = '{kind}')) AS BIGINT) AS n_{kind}"
                for kind in FORMATS
            ),
            f"sha2({serialize_spans_sql('base')}, 256) AS base_sha256",
            f"{serialize_spans_sql('spans')} AS spans",
        )
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 200-byte substrings that occur more than once in the corpus, and summarize the result per document."""
    return remove_repeated_bytes(read(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        f"{_TOTAL_REMOVED_SQL} AS n_removed",
        "CAST(size(removed) AS BIGINT) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, and mark the one with the largest ID in each group as kept."""
    return exact_duplicates(read(spark, data_dir), keep="largest")


def language_identification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a neural network trained on 75% of them, and flag the holdout set."""
    docs = read(spark, data_dir)
    is_holdout = _in_fold(2, folds=4)
    predictions_df = identify_languages(
        docs, train_language_classifier(docs.filter(~is_holdout))
    )
    return predictions_df.select(
        "doc_id", is_holdout.alias("held_out"), "lang_pred", "score"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best-matching license, its Dice coefficient, and all detected licenses."""
    return scan_licenses(read(spark, data_dir)).selectExpr(
        "doc_id",
        "license",
        "dice",
        "array_join(sort_array(matches.license), ',') AS licenses",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 20-word windows that occur earlier in the corpus, and summarize the result per document."""
    normalized_text = trim(regexp_replace("kept_text", r"\s{2,}+|[\x09-\x0D]", " "))
    return remove_repeated_windows(read(spark, data_dir)).select(
        "doc_id",
        "n_words",
        expr(_TOTAL_REMOVED_SQL).alias("n_removed"),
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def _is_toxicity_holdout() -> Column:
    return _in_fold(0, folds=5)


def _in_fold(fold: int, folds: int) -> Column:
    """Return whether the CRC32 of `doc_id` assigns a row to `fold`. Null IDs belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)
