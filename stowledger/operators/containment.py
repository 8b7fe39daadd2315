"""An exact set-containment self-join that avoids enumerating every pair of sets that share an item."""

from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, when

from stowledger.functions.columns import aliased_exprs
from stowledger.functions.fingerprints import multiset_fingerprint, row_digest
from stowledger.operators.joins import lookup
from stowledger.operators.ordered import with_running_totals
from stowledger.sources.scratch import checkpoint

# Number of sets examined per item in each search pass, lowest id first. The final pass examines all of them.
SEARCH_DEPTHS = (16, None)
# Number of items from one group that a candidate must contain before the final pass compares it in full.
ITEMS_PER_GROUP = 3

_MATCH_TYPE = "STRUCT<match_id BIGINT, shared_items BIGINT, shared_weight BIGINT>"


def find_best_earlier_sets(
    members: DataFrame, min_containment: Fraction, min_items: int = 1
) -> DataFrame:
    """Match each set to the lower-id set it overlaps most, if they share at least `min_containment` of its items.

    `members` has distinct rows (set_id, item, weight), where the weight is a property of the item. The result
    has set_id, match_id, items, shared_items and shared_weight. Ties are broken by lowest id.

    Only a set's *inherited* items, those that also appear in an earlier set, can be shared. Three
    optimizations then prune nearly all comparisons without missing any match:

    1. Sets with the same inherited items form an equivalence class (`family`), and the search runs only for
       its lowest-id representative (`head`). A group of duplicates costs the same as one set.
    2. A candidate that shares k of n items is missing at most n - k. If the items are assigned round-robin,
       rarest first, to n - k + 1 groups, it must contain one entire group, so other sets can be skipped. This
       extends the prefix filter of Chaudhuri, Ganti and Kaushik (2006): frequent items are looked up in pairs
       and triples, which are more selective.
    3. Candidates are tried in ascending id order, so the first that contains all inherited items ends the
       search. Only unresolved representatives continue to a deeper pass, with a higher k.
    """
    set_items = checkpoint(_with_item_statistics(members))
    profiles = checkpoint(_build_set_profiles(set_items, min_containment, min_items))
    representatives = (
        profiles.filter("family IS NOT NULL")
        .groupBy("family")
        .agg(*aliased_exprs(head="min(set_id)"))
    )
    sets = checkpoint(
        lookup(profiles, representatives, "family", "left").drop("family")
    )

    common_items = set_items.filter("holders > 1")
    # A set with no common items beyond those of its representative can never be the better match.
    candidate_sets = sets.filter(
        "(set_id > head AND inherited_items = common_items) IS NOT TRUE"
    )
    candidate_items = lookup(common_items, candidate_sets, "set_id").selectExpr(
        "item", "set_id AS match_id", "common_items"
    )

    unresolved = sets.filter("set_id = head").selectExpr(
        "set_id", "inherited_items", "needed", f"CAST(NULL AS {_MATCH_TYPE}) AS best"
    )
    inherited_items = lookup(
        common_items.filter("first_holder < set_id"), unresolved, "set_id", "left_semi"
    )
    inherited_items = checkpoint(
        with_running_totals(inherited_items, ["set_id"], ["holders", "item"], place="1")
    )
    resolved = []
    compared_pairs = sets.selectExpr("set_id", "set_id AS match_id").filter("false")
    for depth in SEARCH_DEPTHS:
        groups = checkpoint(_build_item_groups(unresolved, inherited_items))
        candidates = _generate_candidates(groups, candidate_items, depth).join(
            compared_pairs, ["set_id", "match_id"], "left_anti"
        )
        candidates = checkpoint(candidates)
        compared_pairs = compared_pairs.union(candidates)
        best_matches = checkpoint(
            _select_best_matches(
                unresolved,
                groups,
                _compute_overlaps(candidates, inherited_items, common_items),
                depth,
            )
        )
        resolved.append(
            best_matches.filter("settled").selectExpr("set_id AS head", "best")
        )
        unresolved = best_matches.filter("NOT settled").drop("settled")
        if unresolved.isEmpty():
            break

    # The representative contains every item its class inherits; only an earlier set that also does is a better match.
    representative_match = "struct(head AS match_id, inherited_items AS shared_items, inherited_weight AS shared_weight)"
    return (
        lookup(sets, reduce(DataFrame.union, resolved), "head")
        .withColumn(
            "best",
            expr(
                f"IF(set_id = head OR best.shared_items = inherited_items, best, {representative_match})"
            ),
        )
        .filter("best.shared_items >= needed")
        .select(
            "set_id",
            "best.match_id",
            "items",
            "best.shared_items",
            "best.shared_weight",
        )
    )


def _with_item_statistics(members: DataFrame) -> DataFrame:
    """Add the set count (`holders`) and lowest set id (`first_holder`) to common items, i.e. those in several sets."""
    item_stats = members.groupBy("item").agg(
        *aliased_exprs(holders="count(*)", first_holder="min(set_id)")
    )
    return lookup(members, item_stats.filter("holders > 1"), "item", "left")


def _build_set_profiles(
    set_items: DataFrame, min_containment: Fraction, min_items: int
) -> DataFrame:
    """Return one row per set with common items. `family` is null if it has or inherits too few items to match."""
    is_eligible = f"items >= {min_items:d} AND inherited_items >= greatest(needed, 1)"
    return (
        set_items.withColumn(
            "digest", when(expr("first_holder < set_id"), row_digest("item"))
        )
        .groupBy("set_id")
        .agg(
            multiset_fingerprint("digest").alias("family"),
            *aliased_exprs(
                items="count(*)",
                needed=f"(count(*) * {min_containment.numerator} + {min_containment.denominator - 1}) DIV {min_containment.denominator}",
                common_items="count(holders)",
                inherited_items="count(digest)",
                inherited_weight="sum(IF(first_holder < set_id, weight, 0))",
            ),
        )
        .filter("common_items > 0")
        .withColumn("family", expr(f"IF({is_eligible}, family, NULL)"))
    )


def _build_item_groups(
    representatives: DataFrame, inherited_items: DataFrame
) -> DataFrame:
    """Split each representative's inherited items into groups, returning one row per group.

    Each row has the hashes of the group's first items (`key_0`, ...) and the set count (`holders`) of the rarest.
    """
    key_exprs = {
        f"key_{slot}": f"max(IF(slot = {slot}, xxhash64(item), NULL))"
        for slot in range(ITEMS_PER_GROUP)
    }
    return (
        lookup(
            inherited_items,
            representatives.selectExpr(
                "set_id", "needed", "inherited_items - needed + 1 AS groups"
            ),
            "set_id",
        )
        .selectExpr(
            "*",
            "(running_place - 1) % groups AS group",
            "(running_place - 1) DIV groups AS slot",
        )
        .filter(f"slot < {ITEMS_PER_GROUP}")
        .groupBy("set_id", "needed", "group")
        .agg(*aliased_exprs(holders="min(holders)", **key_exprs))
    )


def _generate_candidates(
    groups: DataFrame, candidate_items: DataFrame, depth: int | None
) -> DataFrame:
    """Return candidate (set_id, match_id) pairs from the first `depth` sets containing each group's first item.

    If `depth` is None, use all sets that contain every key of the group. These are filtered one key at a time,
    and the work is shared between representatives that look up the same keys.
    """
    inverted_index = candidate_items.selectExpr(
        "xxhash64(item) AS key_0", "match_id", "common_items"
    )
    join_keys, postings = ["key_0"], inverted_index
    if depth:
        row_number = expr("row_number() OVER (PARTITION BY key_0 ORDER BY match_id)")
        postings = inverted_index.withColumn("turn", row_number).filter(
            f"turn <= {depth}"
        )
    for slot in range(1, 1 if depth else ITEMS_PER_GROUP):
        key = f"key_{slot}"
        probes = groups.groupBy(*join_keys, key).agg(
            *aliased_exprs(last_asker="max(set_id)")
        )
        postings = (
            lookup(postings, probes, join_keys)
            .filter("match_id < last_asker")
            .join(
                inverted_index.selectExpr(
                    f"key_0 AS {key}", "match_id", "true AS holds"
                ),
                [key, "match_id"],
                "left",
            )
            .filter(f"holds OR {key} IS NULL")
            .drop("last_asker", "holds")
        )
        join_keys = [*join_keys, key]
    pairs = lookup(groups, postings, join_keys).filter(
        "match_id < set_id AND common_items >= needed"
    )
    return pairs.select("set_id", "match_id").distinct()


def _compute_overlaps(
    candidates: DataFrame, inherited_items: DataFrame, common_items: DataFrame
) -> DataFrame:
    return (
        inherited_items.join(candidates, "set_id")
        .join(
            common_items.selectExpr("set_id AS match_id", "item"),
            ["match_id", "item"],
            "left_semi",
        )
        .groupBy("set_id", "match_id")
        .agg(
            *aliased_exprs(
                best="struct(match_id, count(*) AS shared_items, sum(weight) AS shared_weight)"
            )
        )
    )


def _select_best_matches(
    representatives: DataFrame,
    groups: DataFrame,
    overlaps: DataFrame,
    depth: int | None,
) -> DataFrame:
    """Return each representative's `best` match after searching to `depth`, and whether it is final (`settled`)."""
    is_exhaustive = f"max(holders) <= {depth + 1}" if depth else "true"
    return (
        representatives.unionByName(
            groups.select("set_id", "holders"), allowMissingColumns=True
        )
        .unionByName(overlaps, allowMissingColumns=True)
        .groupBy("set_id")
        .agg(
            *aliased_exprs(
                inherited_items="max(inherited_items)",
                needed="greatest(max(needed), max(best.shared_items))",
                best="min_by(best, struct(-coalesce(best.shared_items, 0), best.match_id))",
                settled=f"{is_exhaustive} OR max(best.shared_items) <=> max(inherited_items)",
            )
        )
    )
