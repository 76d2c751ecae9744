"""Distributed suffix array and longest-common-prefix (LCP) intervals over multiple sequences.

Input rows have ``position``, ``end`` and ``symbol`` columns. Each sequence occupies consecutive
positions up to its ``end``, and symbols are non-negative integers. Only DataFrame operations are
used. Prefixes are deduplicated before sorting, and ranks are joined back to their suffixes with
joins that Spark can split, so arbitrarily skewed symbol distributions are supported.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    expr,
    lead,
    monotonically_increasing_id,
)

from fareloom.operators.joins import join_lookup
from fareloom.storage import materialize, release, replace_materialized

# Doubling a prefix concatenates two rank arrays, which needs no shuffle. After this many
# doublings, a global sort reduces each array to a single rank again.
DOUBLINGS_PER_SORT = 4

# Marks the end of a suffix.
_SENTINEL_RANK = -1


@dataclass(frozen=True)
class SuffixArray:
    """Suffix ranks and the intermediate rank tables used to build them.

    ``suffixes`` maps each ``position`` to a ``rank`` in suffix sort order. Equal suffixes share a
    rank, and ranks are not consecutive. ``levels[k]`` maps each ``rank`` from one sort to at most
    ``width`` ``parts``, which are the ranks of prefixes of ``width ** k`` symbols.
    """

    suffixes: DataFrame
    levels: list[DataFrame]
    width: int


def build_suffix_array(
    sequences: DataFrame, doublings_per_sort: int = DOUBLINGS_PER_SORT
) -> SuffixArray:
    """Sort all suffixes by prefix doubling (Manber and Myers, 1993).

    Stops once a sort yields no new distinct ranks, so long exact duplicates add no iterations.
    """
    window = Window.partitionBy("end").orderBy("position")
    width = 2**doublings_per_sort
    ranked = sequences.selectExpr("position", "end", "bigint(symbol) AS rank")
    stats = ranked.selectExpr("count(DISTINCT rank)", "nvl(max(end - position), 0)")
    (num_ranks, max_length), length, levels, prefixes = stats.first(), 1, [], None
    while length < max_length:
        doubled = ranked.withColumn("parts", array("rank"))
        for _ in range(doublings_per_sort):
            next_parts = coalesce(lead("parts", length).over(window), array())
            doubled = doubled.withColumn("parts", concat("parts", next_parts))
            length = 2 * length
        prefixes = replace_materialized(prefixes, doubled)
        sorted_prefixes = prefixes.select("parts").distinct().sort("parts")
        ranks = materialize(
            sorted_prefixes.withColumn("rank", monotonically_increasing_id())
        )
        prev_num_ranks = num_ranks
        num_ranks = ranks.count()
        if num_ranks == prev_num_ranks:
            release(ranks)
            return SuffixArray(prefixes, levels, width)
        levels.append(ranks)
        ranked = join_lookup(prefixes.drop("rank"), ranks, ["parts"]).drop("parts")
    return SuffixArray(replace_materialized(prefixes, ranked), levels, width)


def lcp_intervals(suffix_array: SuffixArray) -> DataFrame:
    """Return the LCP interval tree, with one row per branch.

    An interval is a range of ranks whose suffixes share a prefix. It is identified by its lowest
    rank, ``interval``, and the prefix length, ``lcp``; ``original`` is the position where the
    prefix first occurs. A branch covers ranks ``low`` to ``high``, which also share the next
    symbol, and ``first`` is its minimum position.

    Levels are expanded from the longest prefixes to the shortest (Apostolico et al., 1988). Each
    branch is exploded into its parts, branches with a common prefix are merged, and only intervals
    with multiple branches are kept.
    """
    root = [
        "CAST(array() AS array<long>) AS path",
        "0L AS lcp",
        "0L AS interval",
        "0L AS original",
    ]
    leaves = suffix_array.suffixes.groupBy("rank").agg(F.min("position").alias("first"))
    branches = leaves.selectExpr("*", "rank AS low", "rank AS high", *root)
    merged = None
    terminated_parts = f"slice(array_append(nvl(parts, array()), {_SENTINEL_RANK}L), 1, {suffix_array.width})"
    for level, ranks in reversed(list(enumerate(suffix_array.levels))):
        merged = replace_materialized(
            merged,
            join_lookup(branches, ranks, ["rank"])
            .selectExpr("*", f"posexplode({terminated_parts}) AS (before, part)")
            .groupBy(
                expr("concat(path, slice(nvl(parts, array()), 1, before)) AS path"),
                expr(f"lcp + before * {suffix_array.width**level}L AS lcp"),
                expr("part AS rank"),
            )
            .agg(
                *map(
                    expr,
                    ("min(low) AS low", "max(high) AS high", "min(first) AS first"),
                )
            ),
        )
        intervals = merged.groupBy("path", "lcp").agg(
            *map(
                expr,
                (
                    "count(1) > 1 AS forks",
                    "min(low) AS interval",
                    "min(first) original",
                ),
            )
        )
        branches = join_lookup(
            merged, intervals.filter("forks"), ["path", "lcp"], "inner"
        )
    result = branches.filter("lcp > 0").select(
        "interval", "lcp", "original", "low", "high", "first"
    )
    return replace_materialized(merged, result)


def find_repeated_runs(sequences: DataFrame) -> DataFrame:
    """Return each maximal run ``[start, end)`` that also occurs at an earlier position.

    Within an interval, every branch except the earliest repeats the shared prefix at its first
    position, and that match cannot be extended. A suffix equal to an earlier one repeats in full.
    """
    suffix_array = build_suffix_array(sequences)
    branches = lcp_intervals(suffix_array)
    first_occurrences = suffix_array.suffixes.groupBy("rank").agg(
        F.min("position").alias("original")
    )
    duplicate_suffixes = join_lookup(
        suffix_array.suffixes, first_occurrences, ["rank"]
    ).filter("position > original")
    runs = materialize(
        duplicate_suffixes.select("position", "end")
        .union(branches.filter("first > original").selectExpr("first", "first + lcp"))
        .groupBy("end")
        .agg(F.min("position").alias("start"))
    )
    release(branches, suffix_array.suffixes, *suffix_array.levels)
    return runs
