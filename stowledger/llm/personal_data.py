"""PII detection: strict formats provide seed values, whose contexts are used to bootstrap further identifiers.

Implemented entirely in Spark SQL. The regexes use possessive quantifiers and start only at valid match
boundaries, so Java's regex engine runs in linear time and constant stack space on any input.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    inline,
    left,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    right,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from stowledger.functions.columns import aliased_exprs
from stowledger.llm.corpus import Corpus
from stowledger.llm.staging import Store, stored, workspace
from stowledger.operators.joins import lookup

ITERATIONS = 3
MIN_CONFIDENCE = 0.8
# A pattern is trusted only if at least this fraction of its values are already labelled with its kind.
MIN_KNOWN_SHARE = 0.3

# Regex for each PII kind detected by format. The order breaks ties between spans with the same start offset.
FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9]){13,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
SECRET = "secret"

# Documented access key formats, and variable names commonly used for credentials.
_ACCESS_KEY_PATTERN = r"(?:AKIA|ASIA)[0-9A-Z]{16}|gh[opsu]_[0-9A-Za-z]{36}"
_SECRET_ASSIGNMENT_PATTERN = (
    r"(?:passw(?:or)?d|pwd|secret|token|(?:api|access)[_-]?key)[\"']? ?[=:] ?[\"']?\z"
)
# Candidate identifier: a token containing a digit, with an optional leading area code and trailing digit groups.
_CANDIDATE_PATTERN = (
    rf"(?<![\p{{L}}\w@./-])(?:(?:{_ACCESS_KEY_PATTERN})\b|"
    r"(?:\([0-9]{2,4}\) ?)?[A-Za-z_@./-]*+[0-9][\w@./-]*(?<=[A-Za-z0-9])(?:(?<=[0-9]) [0-9][0-9-]*[0-9]\b)*+)"
)
_MIN_CANDIDATE_LENGTH = 6
# Dates, year ranges, decimals and versions act as negative seeds, which keep generic patterns from being trusted.
_NON_PII_KIND = "harmless"
_NON_PII_PATTERN = r"\A(?:\d{4}[-/]\d\d[-/]\d\d|\d\d?[-./]\d\d?[-./]\d{2,4}|[12]\d{3}-[12]\d{3}|v?\d++(?:\.\d++){1,2})\z"
_OCTET_PATTERN = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

_CONTEXT_CHARACTERS = 60
_SEPARATOR_PATTERN = r"[^\p{L}\p{N}\n]"
# Context patterns for a mention: the preceding word, the two preceding words, and the two following words.
_CONTEXT_PATTERNS = (
    ("before", rf"(?<!\p{{L}})\p{{L}}++{_SEPARATOR_PATTERN}{{0,4}}\z"),
    (
        "before",
        rf"(?<!\p{{L}})\p{{L}}++{_SEPARATOR_PATTERN}{{1,4}}\p{{L}}++{_SEPARATOR_PATTERN}{{0,4}}\z",
    ),
    (
        "after",
        rf"\A{_SEPARATOR_PATTERN}{{0,4}}\p{{L}}++{_SEPARATOR_PATTERN}{{1,4}}\p{{L}}++",
    ),
)
_PASSES_LUHN = """
    aggregate(
        transform(split(reverse(digits), ''), (digit, place) -> CAST(digit AS INT) * (1 + place % 2)),
        0,
        (total, term) -> total + IF(term > 9, term - 9, term)) % 10 = 0
"""


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    iterations: int = ITERATIONS,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Return doc_id and the PII `spans` in each document's full text, ordered by start offset and then kind.

    A span is (start, end, kind, confidence, by_format), with code point offsets and an exclusive end. Spans found
    `by_format` are the leftmost matches of each regex in `FORMATS` that pass validation: octets up to 255 for IP
    addresses, 14 to 19 digits and a valid Luhn checksum for cards, and 10 to 15 digits for phone numbers. These
    spans are always kept.

    They also form the initial seeds, along with credentials and any supplied `seeds` (value, kind). The words
    around each mention define a bipartite graph of context patterns and distinct values. In each iteration, a
    pattern's confidence for a kind is (total confidence of its values of that kind) / (total confidence of all
    its values + 1). Patterns that reach `min_confidence` propagate their kind and confidence to their unlabelled
    values, which are then detected wherever they occur and count as evidence for further patterns. These spans
    never overlap a format match. Duplicate texts add no evidence.

    Null or empty texts have no spans. Ties between kinds for a value go to the alphabetically last kind. Seeds
    containing a null are ignored. See `Corpus` for how edge-case rows are handled.
    """
    corpus = Corpus.of(docs)
    with workspace(docs.sparkSession, "personal-data") as store:
        mentions = store(_extract_mentions(corpus.texts))
        all_seeds = mentions.selectExpr("value", "seed_kind AS kind")
        all_seeds = (
            all_seeds
            if seeds is None
            else all_seeds.union(seeds.select("value", "kind"))
        )
        labels = _bootstrap(
            mentions, all_seeds.dropna(), iterations, min_confidence, store
        )
        inferred_matches = lookup(
            mentions.filter("NOT by_format"),
            labels.filter(col("kind") != _NON_PII_KIND),
            "value",
        )
        format_matches = mentions.filter("by_format").withColumns(
            {"kind": col("seed_kind"), "confidence": lit(1.0)}
        )
        span = struct("start", "rank", "end", "kind", "confidence", "by_format")
        sorted_spans = transform(
            sort_array(collect_list(span)), lambda x: x.dropFields("rank")
        )
        spans = stored(
            format_matches.unionByName(inferred_matches)
            .groupBy("serial")
            .agg(sorted_spans.alias("spans")),
            "personal-data",
        )
    all_docs = corpus.rows.select("serial").join(spans, "serial", "left")
    return corpus.with_ids(all_docs.withColumn("spans", coalesce("spans", array())))


def _find_matches(texts: DataFrame) -> DataFrame:
    """Return every match of the format and candidate regexes, with its span and surrounding context.

    Spark has no function that returns the offsets of all matches. They are derived from the lengths of the
    matches and the gaps between them, which takes a single pass regardless of the number of matches.
    """

    def extract_matches(rank: int, kind: str | None, regex: str) -> Column:
        gaps = split("text", regex)
        values = regexp_extract_all("text", lit(regex), 0)
        rows = arrays_zip(
            values.alias("value"),
            gaps.alias("gap"),
            F.slice(gaps, 2, 2**30).alias("next_gap"),
        )
        return transform(
            rows,
            lambda row, idx: struct(
                lit(rank).alias("rank"),
                lit(kind).cast("string").alias("format"),
                idx.alias("place"),
                row["value"].alias("value"),
                (length(row["gap"]) + length(row["value"])).alias("advance"),
                lower(right(row["gap"], lit(_CONTEXT_CHARACTERS))).alias("before"),
                lower(left(row["next_gap"], lit(_CONTEXT_CHARACTERS))).alias("after"),
            ),
        )

    match_arrays = [
        extract_matches(rank, *spec)
        for rank, spec in enumerate([*FORMATS.items(), (None, _CANDIDATE_PATTERN)])
    ]
    cumulative_window = Window.partitionBy("serial", "rank").orderBy("place")
    return (
        texts.filter(col("text").rlike(f"[0-9@]|{_ACCESS_KEY_PATTERN}"))
        .select("serial", inline(concat(*match_arrays)))
        .filter("value IS NOT NULL")
        .repartition("serial")
        .withColumn("end", F.sum("advance").over(cumulative_window))
        .withColumn("start", expr("end - length(value)"))
    )


def _extract_mentions(texts: DataFrame) -> DataFrame:
    """Return valid format matches and candidates that do not overlap them, with `patterns` and any `seed_kind`."""
    value = col("value")
    kind = col("format")
    n_digits = length("digits")
    is_valid = (
        when(
            kind == "ip",
            value.rlike(rf"\A{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}\z"),
        )
        .when(kind == "card", when(n_digits.between(14, 19), expr(_PASSES_LUHN)))
        .when(kind == "phone", n_digits.between(10, 15))
        .otherwise(kind.isNotNull() | (length(value) >= _MIN_CANDIDATE_LENGTH))
    )
    seed_kind = coalesce(
        kind,
        when(
            value.rlike(rf"\A(?:{_ACCESS_KEY_PATTERN})\z")
            | col("before").rlike(_SECRET_ASSIGNMENT_PATTERN),
            SECRET,
        ),
        when(value.rlike(_NON_PII_PATTERN), _NON_PII_KIND),
    )
    patterns = (
        concat(lit(f"{side}:"), regexp_substr(side, lit(regex)))
        for side, regex in _CONTEXT_PATTERNS
    )
    overlaps_format_match = """
        max(IF(by_format, end, NULL)) OVER (PARTITION BY serial ORDER BY start) > start
        OR min(IF(by_format, start, NULL)) OVER (PARTITION BY serial ORDER BY start DESC) < end
    """
    return (
        _find_matches(texts)
        .withColumns(
            {
                "digits": regexp_replace(value, "[^0-9]", ""),
                "by_format": kind.isNotNull(),
            }
        )
        .filter(is_valid)
        .withColumn("is_covered", expr(overlaps_format_match))
        .filter("by_format OR is_covered IS NOT TRUE")
        .withColumns(
            {"seed_kind": seed_kind, "patterns": array_compact(array(*patterns))}
        )
        .select(
            "serial",
            "rank",
            "start",
            "end",
            "value",
            "by_format",
            "seed_kind",
            "patterns",
        )
    )


def _bootstrap(
    mentions: DataFrame,
    seeds: DataFrame,
    iterations: int,
    min_confidence: float,
    store: Store,
) -> DataFrame:
    """Propagate seed labels through trusted patterns. Return (value, kind, confidence) for seeds and new values."""
    edges = store(
        mentions.select("value", explode("patterns").alias("pattern")).distinct()
    )
    labels = store(
        seeds.groupBy("value").agg(*aliased_exprs(kind="max(kind)", confidence="1.0D"))
    )
    for _ in range(iterations):
        trusted_patterns = _score_patterns(edges, labels).filter(
            (col("confidence") >= min_confidence)
            & (col("known_share") >= MIN_KNOWN_SHARE)
        )
        new_labels = store(
            lookup(
                lookup(edges, trusted_patterns, "pattern"), labels, "value", "left_anti"
            )
            .groupBy("value")
            .agg(F.max(struct("confidence", "kind")).alias("best"))
            .select("value", "best.kind", "best.confidence")
        )
        if new_labels.isEmpty():
            break
        labels = labels.union(new_labels)
    return labels


def _score_patterns(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each pattern's top kind, its confidence, and the fraction of its values labelled with that kind."""
    return (
        lookup(edges, labels, "value", "left")
        .groupBy("pattern", "kind")
        .agg(
            *aliased_exprs(
                belief="round(coalesce(sum(confidence), 0), 9)", instances="count(*)"
            )
        )
        .groupBy("pattern")
        .agg(
            *aliased_exprs(
                best="max(struct(belief, kind, instances))",
                belief="sum(belief)",
                instances="sum(instances)",
            )
        )
        .selectExpr(
            "pattern",
            "best.kind",
            "round(best.belief / (belief + 1), 9) AS confidence",
            "best.instances / instances AS known_share",
        )
    )
