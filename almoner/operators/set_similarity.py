"""An exact Jaccard self-join by prefix filtering (Xiao, Wang, Lin and Yu, 2008).

Each set's members are sorted by ascending frequency. Two sets with enough overlap must share a member in
their prefixes, so only those rare members generate candidate pairs. A member of nearly every set sorts
last and generates no candidates, but still counts toward the overlap during verification.

A single shared member is usually a false positive. If the next member of both sets is still rare, the
prefixes are extended by one and must then share two members.
"""

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almoner.operators.ordering import with_group_position
from almoner.operators.skew import many_to_many_join, lookup_join
from almoner.sources.scratch import materialize

# Members of more sets than this never extend a prefix, which bounds the extra matches that extension generates.
_RARE_SETS = 256


def find_similar_sets(
    memberships: DataFrame, min_jaccard: Fraction, min_overlap: int = 1
) -> DataFrame:
    """Return all pairs ``(set_a, set_b, shared, jaccard)`` that meet both thresholds, with ``set_a < set_b``.

    ``memberships`` must contain distinct, non-null ``(set_id, member)`` rows.
    """
    memberships = materialize(memberships)
    candidates = materialize(
        _find_candidate_pairs(memberships, min_jaccard, min_overlap)
    )
    smaller_members = many_to_many_join(
        candidates, memberships.toDF("smaller", "member"), "smaller"
    )
    intersection = lookup_join(
        smaller_members,
        memberships.toDF("larger", "member"),
        ["larger", "member"],
        "left_semi",
    )
    overlap_counts = intersection.groupBy("smaller", "larger", "sizes", "needed").agg(
        F.count("*").alias("shared")
    )
    return overlap_counts.where(F.col("shared") >= F.col("needed")).select(
        F.least("smaller", "larger").alias("set_a"),
        F.greatest("smaller", "larger").alias("set_b"),
        "shared",
        (F.col("shared") / (F.col("sizes") - F.col("shared"))).alias("jaccard"),
    )


def _find_candidate_pairs(
    memberships: DataFrame, min_jaccard: Fraction, min_overlap: int
) -> DataFrame:
    """Return candidate pairs with their combined set size and required overlap."""
    overlap_ratio = min_jaccard / (1 + min_jaccard)

    def get_required_overlap(size: Column, ratio: Fraction) -> Column:
        rounded_up = F.call_function(
            "div",
            size * ratio.numerator + ratio.denominator - 1,
            F.lit(ratio.denominator),
        )
        return F.greatest(rounded_up, F.lit(min_overlap))

    ranked = materialize(
        _rank_members_by_frequency(
            memberships, lambda size: get_required_overlap(size, min_jaccard)
        )
    )

    def select_prefixes(ratio: Fraction, alias: str) -> DataFrame:
        overlap_bound = F.col("behind") + F.when(
            F.col("behind") >= F.col("common"), 2
        ).otherwise(1)
        set_info = F.struct("size", "set_id", "behind", "common").alias(alias)
        return ranked.where(
            overlap_bound >= get_required_overlap(F.col("size"), ratio)
        ).select("member", set_info)

    joined = many_to_many_join(
        select_prefixes(2 * overlap_ratio, "a"),
        select_prefixes(min_jaccard, "b"),
        "member",
    )
    combined_size = F.col("a.size") + F.col("b.size")
    required_overlap = get_required_overlap(combined_size, overlap_ratio)
    min_prefix_matches = F.when(
        required_overlap - 2 >= F.greatest("a.common", "b.common"), 2
    ).otherwise(1)
    is_ordered = (F.col("a.set_id") != F.col("b.set_id")) & (F.col("a") < F.col("b"))
    matches = joined.where(
        is_ordered
        & (F.least("a.behind", "b.behind") + min_prefix_matches >= required_overlap)
    )
    pairs = matches.select(
        "a.set_id", "b.set_id", combined_size, required_overlap, min_prefix_matches
    )
    candidates = pairs.toDF("smaller", "larger", "sizes", "needed", "proposers")
    candidates = candidates.groupBy(candidates.columns).count()
    return candidates.where(F.col("count") >= F.col("proposers")).drop(
        "count", "proposers"
    )


def _rank_members_by_frequency(
    memberships: DataFrame, get_required_overlap: Callable[[Column], Column]
) -> DataFrame:
    """Rank each set's shared members by frequency, dropping sets with too few to reach the required overlap.

    ``behind`` counts the members that follow in ascending frequency order. Each row also includes the set's
    ``size`` and its number of high-frequency members, ``common``.
    """
    frequencies = memberships.groupBy("member").agg(F.count("*").alias("sets"))
    with_freq = materialize(lookup_join(memberships, frequencies, "member"))
    set_stats = with_freq.groupBy("set_id").agg(
        F.count("*").alias("size"),
        F.count_if(F.col("sets") > 1).alias("shared"),
        F.count_if(F.col("sets") > _RARE_SETS).alias("common"),
    )
    eligible_sets = set_stats.where(
        F.col("shared") >= get_required_overlap(F.col("size"))
    )
    shared_members = lookup_join(
        with_freq.where(F.col("sets") > 1), eligible_sets, "set_id", source=with_freq
    )
    ranked = with_group_position(
        shared_members,
        ["set_id"],
        [F.desc("sets"), F.desc("member")],
        "behind",
        source=with_freq,
    )
    return ranked.select("member", "set_id", "size", "behind", "common")
