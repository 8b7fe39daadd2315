"""Licence detection using the Dice coefficient of word bigrams, implemented entirely in Spark SQL."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    collect_list,
    concat,
    exists,
    explode,
    expr,
    from_json,
    greatest,
    lit,
    lower,
    min_by,
    posexplode,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    zip_with,
)

from stowledger.functions.columns import aliased_exprs
from stowledger.llm.corpus import Corpus
from stowledger.llm.license_templates import Template, standard_templates
from stowledger.llm.staging import stored, workspace

MIN_PERCENT = 80
# Templates are broadcast, so their total size is capped. The limit fits the entire SPDX licence list.
MAX_TEMPLATE_CHARACTERS = 8_000_000

# Delimiter pattern for each passage type. The full text also counts as a passage.
_PASSAGE_BREAKS = {
    "paragraph": r"\n[^\p{L}\p{N}\n]*+\n",
    "line": r"\n",
    "sentence": r"(?<=[.!?])\s",
}
_WORD_PATTERN = r"[\p{L}\p{N}]++"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] | None = None,
    min_percent: int = MIN_PERCENT,
) -> DataFrame:
    """Detect licences in each document by matching against `templates` (default: `standard_templates`).

    A notice is a small part of a document, so the full text and each paragraph, line and sentence are
    compared with the templates, ignoring case, punctuation and the licence/license spelling. Given word bigram
    sets A and B, a passage matches if 2|A ∩ B| / (|A| + |B|) is at least `min_percent` percent. Each passage
    counts only towards its best template. Ties go to the alphabetically first licence.

    Returns one row per document: doc_id, the best `license` and its `dice` score (null if nothing matches), and
    `matches`, an array of (license, dice) for each licence found, best first. Texts and templates that are null
    or have fewer than two words never match. See `Corpus` for how edge-case rows are handled.

    Two lossless filters reduce the work. A length filter on the set sizes rules out most templates for a passage.
    A prefix filter skips documents that contain none of the templates' longest bigrams, since the required
    overlap means that every match includes at least one of them.
    """
    templates = standard_templates() if templates is None else templates
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must be from 1 to 100")
    if (
        sum(len(template.text or "") for template in templates)
        > MAX_TEMPLATE_CHARACTERS
    ):
        raise ValueError(
            f"the templates hold more than {MAX_TEMPLATE_CHARACTERS} characters"
        )
    corpus = Corpus.of(docs)
    with workspace(docs.sparkSession, "licenses") as store:
        templates_df = store(_build_template_bigrams(docs.sparkSession, templates))
        prefilter_bigrams = _select_prefilter_bigrams(templates_df, min_percent)
        candidates = corpus.texts.filter(
            exists(_bigrams(col("text")), lambda bigram: bigram.isin(prefilter_bigrams))
        )
        ranked_matches = sort_array(
            collect_list(struct((-col("dice")).alias("loss"), "license", "dice"))
        )
        doc_matches = (
            _find_matching_passages(candidates, templates_df, min_percent)
            .groupBy("serial", "passage")
            .agg(
                min_by("license", struct(-col("dice"), "license")).alias("license"),
                F.max("dice").alias("dice"),
            )
            .groupBy("serial", "license")
            .agg(F.max("dice").alias("dice"))
            .groupBy("serial")
            .agg(
                transform(ranked_matches, lambda match: match.dropFields("loss")).alias(
                    "matches"
                )
            )
        )
        doc_matches = stored(doc_matches, "licenses")
    all_docs = corpus.rows.select("serial").join(doc_matches, "serial", "left")
    columns = aliased_exprs(
        license="matches[0].license",
        dice="matches[0].dice",
        matches="coalesce(matches, array())",
    )
    return corpus.with_ids(all_docs.select("serial", *columns))


def _bigrams(text: Column) -> Column:
    """Return the word bigrams of the normalised text, including duplicates."""
    normalized = replace(lower(text), lit("licenc"), lit("licens"))

    def to_bigrams(words: Column) -> Column:
        count = greatest(size(words) - 1, lit(0))
        return zip_with(
            F.slice(words, 1, count),
            F.slice(words, 2, count),
            lambda a, b: concat(a, lit(" "), b),
        )

    # Bind the words to a lambda argument so the regex runs once, however often they are referenced.
    return transform(
        array(regexp_extract_all(normalized, lit(_WORD_PATTERN), 0)), to_bigrams
    )[0]


def _build_template_bigrams(
    spark: SparkSession, templates: Sequence[Template]
) -> DataFrame:
    templates_json = json.dumps(
        [{"license": name, "text": text or ""} for name, text in templates]
    )
    rows = posexplode(
        from_json(lit(templates_json), "array<struct<license: string, text: string>>")
    )
    bigrams = array_distinct(_bigrams(col("wording.text"))).alias("bigrams")
    indexed_df = spark.range(1, numPartitions=1).select(
        rows.alias("template", "wording")
    )
    return indexed_df.select("template", "wording.license", bigrams)


def _select_prefilter_bigrams(templates_df: DataFrame, min_percent: int) -> list[str]:
    """Return bigrams such that every match contains at least one.

    If a match can miss at most k of a template's bigrams, that template contributes its k + 1 longest.
    """
    min_overlap = (
        f"CAST(ceil(size(bigrams) * {min_percent} / {200 - min_percent}) AS INT)"
    )
    longest_first = "sort_array(transform(bigrams, bigram -> named_struct('size', -length(bigram), 'bigram', bigram)))"
    prefix_df = templates_df.selectExpr(
        f"explode(slice({longest_first}, 1, size(bigrams) - {min_overlap} + 1).bigram) AS cue"
    )
    return sorted({row.cue for row in prefix_df.collect()})


def _find_matching_passages(
    texts: DataFrame, templates_df: DataFrame, min_percent: int
) -> DataFrame:
    """Return (serial, passage, license, dice) for each passage-template pair that meets the similarity threshold."""
    passages = concat(
        array("text"), *(split("text", pattern) for pattern in _PASSAGE_BREAKS.values())
    )
    passage_bigrams = (
        texts.select(
            "serial", posexplode(array_distinct(passages)).alias("passage", "content")
        )
        .select(
            "serial",
            "passage",
            explode(array(array_distinct(_bigrams(col("content"))))).alias("bigrams"),
        )
        .selectExpr("serial", "passage", "size(bigrams) AS size", "bigrams")
        .selectExpr("serial", "passage", "size", "explode(bigrams) AS bigram")
    )
    template_bigrams = templates_df.selectExpr(
        "template",
        "license",
        "size(bigrams) AS template_size",
        "explode(bigrams) AS bigram",
    )
    # The Dice coefficient is at most 2 * min(|A|, |B|) / (|A| + |B|).
    length_filter = (
        f"200 * least(size, template_size) >= {min_percent}L * (size + template_size)"
    )
    return (
        passage_bigrams.join(broadcast(template_bigrams), "bigram")
        .filter(length_filter)
        .groupBy(
            "serial",
            "passage",
            "template",
            "license",
            expr("size + template_size").alias("sizes"),
        )
        .count()
        .filter(f"200 * count >= {min_percent}L * sizes")
        .selectExpr("serial", "passage", "license", "2 * count / sizes AS dice")
    )
