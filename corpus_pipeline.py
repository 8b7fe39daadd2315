"""Five-stage pipeline that turns raw documents into a training mixture.

Each stage takes `(spark, docs, sf_dir)`, where `docs` is the output of the previous stage and `sf_dir` is the
data directory containing `documents`, `labels` and `benchmark`. The first four stages only filter rows. Null
text is treated as empty, null or duplicate ids get no special handling, extra columns pass through, and empty
input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from stowledger.llm.decontamination import drop_contaminated
from stowledger.llm.exact_dedup import drop_exact_duplicates
from stowledger.llm.mixing import mix_sources
from stowledger.llm.queries import read, train_toxicity_lexicon
from stowledger.llm.simhash import drop_near_duplicates
from stowledger.llm.staging import stored, workspace
from stowledger.llm.toxicity import drop_toxic


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon trained on the labelled documents in `sf_dir`. Empty texts are kept."""
    return drop_toxic(docs, train_toxicity_lexicon(spark, sf_dir))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the largest id. All empty texts count as identical."""
    return drop_exact_duplicates(docs, keep="largest")


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per connected component of SimHash matches (3-word shingles, Hamming distance <= 2)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def benchmark_decontamination(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the text matches the benchmark in `sf_dir`. Empty texts are kept."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones.

    Returns one row per sample, with its schedule. Empty texts are dropped.
    """
    return mix_sources(docs)


STAGES = [
    ("toxicity", toxicity),
    ("exact_dedup", exact_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("benchmark_decontamination", benchmark_decontamination),
    ("source_mixing", source_mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`. Each output is written to the shared directory; only the last is retained."""
    *filter_stages, (last_name, last_stage) = STAGES
    docs = read(spark, sf_dir)
    with workspace(spark, "corpus-pipeline") as materialize:
        for _, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return stored(last_stage(spark, docs, sf_dir), last_name)
