"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Identical texts are deduplicated into one node. A positional filter selects candidate pairs that share a token
early enough in both sets to still reach the required overlap. A candidate is verified on its full text only if
the two adaptive prefixes also share as many tokens as their lengths require.

Grouping needs only enough edges to connect each component. For long posting lists, such as those of a large
near-duplicate cluster, members are first compared with one hub per list. The final pass then pairs only nodes
that are still in different groups. Nothing is capped, so the groups match those of the full join.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import lru_cache, partial
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.llm.adaptive_prefixes import summarise_shingle_sets
from almoner.llm.corpus import filter_rows_by_key, read_corpus, exclude_rows_by_key
from almoner.llm.shingles import shingle_set
from almoner.operators.graph import connected_components
from almoner.operators.skew import many_to_many_join, lookup_join
from almoner.sources.scratch import materialize, materialize_with_metrics

SHINGLE_WORDS = 5
MIN_JACCARD = Fraction(4, 5)

# Above this many candidate pairs per posting, prune the posting lists with hub comparisons first.
PAIRS_PER_POSTING = 4

# Run another hub pass only if the previous one reduced the pair count to this fraction or less.
MIN_REDUCTION_RATIO = 0.5


def find_similar_pairs(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_jaccard: Fraction = MIN_JACCARD,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct texts as ``(text_a, text_b, jaccard)``, and ``(doc_id, text_id)`` per row.

    Text ids are content digests, so exact duplicates share an id and are not expanded into pairs.
    """
    join = _Join.over(docs, shingle_words, min_jaccard)
    edges = join.links_across_groups(join.open_lists(join.postings())[0])
    for join_key, name in (("source", "text_a"), ("target", "text_b")):
        edges = lookup_join(
            edges,
            join.nodes.select(
                F.col("node").alias(join_key), F.hex("digest").alias(name)
            ),
            join_key,
        )
    members = join.rows.select("row.doc_id", F.hex("digest").alias("text_id"))
    return edges.select("text_a", "text_b", "jaccard"), members


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_jaccard: Fraction = MIN_JACCARD,
) -> DataFrame:
    """Group similar rows into connected components and return ``(row, n_shingles, first, group_size)`` per row.

    ``row`` is the ``row_key``, and ``first`` is the key of the group member with the smallest id (nulls last, ties
    broken by text hash). ``min_jaccard`` is inclusive. Rows with null text or no words never match, not even
    identical rows; any other repeated row counts as a duplicate.
    """
    join = _Join.over(docs, shingle_words, min_jaccard)
    rows = join.rows.select(
        "row", F.col("size").cast("long").alias("n_shingles"), "digest", "shared"
    )
    grouped = materialize(
        lookup_join(rows.where(F.col("shared").isNotNull()), join.groups(), "digest")
    )
    summaries = grouped.groupBy("group").agg(
        F.min_by("row", F.struct(F.isnull("row.doc_id"), "row")).alias("first"),
        F.count("*").alias("group_size"),
    )
    singletons = rows.where(F.isnull("shared")).select(
        "row", "n_shingles", "row", F.lit(1)
    )
    return (
        lookup_join(grouped, summaries, "group")
        .select("row", "n_shingles", "first", "group_size")
        .unionAll(singletons)
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_jaccard: Fraction = MIN_JACCARD,
) -> DataFrame:
    """Keep one copy of the ``first`` row of each group from ``group_near_duplicates``, preserving all columns."""
    groups = group_near_duplicates(docs, shingle_words, min_jaccard).where(
        F.col("group_size") > 1
    )
    key_counts = groups.groupBy(
        "row", (F.col("row") == F.col("first")).alias("is_first")
    ).count()
    duplicates, metrics = materialize_with_metrics(
        key_counts.where(~F.col("is_first") | (F.col("count") > 1)),
        repeated=F.count_if("is_first"),
    )
    deduped = exclude_rows_by_key(docs, duplicates)
    if not metrics["repeated"]:
        return deduped
    return deduped.unionAll(
        filter_rows_by_key(docs, duplicates.where("is_first")).dropDuplicates(
            ["doc_id", "text"]
        )
    )


@dataclass(frozen=True)
class _Join:
    """Similarity join state: ``rows`` summarises every document; ``nodes`` holds the distinct texts that may match."""

    rows: DataFrame
    nodes: DataFrame
    width: int
    threshold: Fraction

    @classmethod
    def over(cls, docs: DataFrame, width: int, threshold: Fraction) -> "_Join":
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "a shingle has at least one word, and the similarity is above 0 and at most 1"
            )
        threshold = Fraction(str(threshold))
        rows = materialize(summarise_shingle_sets(docs, width, threshold))
        texts = (
            rows.where(F.col("prefix").isNotNull())
            .drop("row")
            .dropDuplicates(["digest"])
        )
        return cls(
            rows,
            materialize(texts.withColumn("node", F.monotonically_increasing_id())),
            width,
            threshold,
        )

    def postings(self) -> DataFrame:
        """Return a posting for each token that could be a set's first match, with the count ``remaining`` from it on."""
        exploded = self.nodes.select(
            "node", "size", "shared", F.posexplode("prefix").alias("place", "token")
        )
        remaining = F.col("shared") - F.col("place")
        eligible = exploded.where(
            remaining >= _ceil_fraction(F.col("size"), self.threshold)
        )
        return eligible.select(
            "token",
            "node",
            F.col("node").alias("group"),
            "size",
            remaining.alias("remaining"),
        )

    def groups(self) -> DataFrame:
        """Return ``(digest, group)`` for each node. Each pass merges the groups connected by the edges it finds."""
        postings = self.postings()
        groups = self.nodes.select("digest", F.col("node").alias("group"))
        prev_pair_count = math.inf
        for iteration in count():
            active, metrics = self.open_lists(postings)
            pair_count = metrics["pairs"]
            max_pairs = PAIRS_PER_POSTING * metrics["rows"]
            is_last = (
                pair_count <= max_pairs
                or pair_count > prev_pair_count * MIN_REDUCTION_RATIO
            )
            edges = (
                self.links_across_groups(active)
                if is_last
                else self._links_to_hubs(active, iteration)
            )
            merges = materialize(
                connected_components(edges.select("groups.*")).toDF("group", "merged")
            )
            postings = _apply_group_merges(active.select(postings.columns), merges)
            groups = _apply_group_merges(groups, merges)
            if is_last:
                return groups
            prev_pair_count = pair_count

    def open_lists(self, postings: DataFrame) -> tuple[DataFrame, dict]:
        """Return the postings that may still connect two groups, along with ``rows`` and ``pairs`` count metrics.

        ``is_outsider`` flags postings outside the largest group in their posting list. A posting is pruned if too
        few tokens remain to reach the threshold with even the smallest set in the list.
        """
        by_group = postings.groupBy("token", "group").agg(
            F.count("*").alias("members"), F.min("size").alias("size")
        )
        token_stats = by_group.groupBy("token").agg(
            F.count("*").alias("groups"),
            F.sum("members").alias("length"),
            F.max_by("group", "members").alias("largest"),
            F.min("size").alias("least_size"),
        )
        joined = lookup_join(postings, token_stats.where(F.col("groups") > 1), "token")
        eligible = joined.where(
            F.col("remaining") >= self._overlap(F.col("size") + F.col("least_size"))
        )
        flagged = eligible.select(
            *postings.columns,
            "length",
            (F.col("group") != F.col("largest")).alias("is_outsider"),
        )
        pair_count = F.zeroifnull(
            F.sum(F.when(F.col("is_outsider"), F.col("length").cast("double")))
        )
        return materialize_with_metrics(flagged, rows=F.count("*"), pairs=pair_count)

    def links_across_groups(self, postings: DataFrame) -> DataFrame:
        """Find all edges between groups. Each has at least one endpoint outside its posting list's largest group."""
        matches = many_to_many_join(
            _as_join_side(postings.where("is_outsider"), "a"),
            _as_join_side(postings, "b"),
            "token",
        )
        return self._links(
            matches.where(~F.col("b.is_outsider") | (F.col("a.node") < F.col("b.node")))
        )

    def _links_to_hubs(self, postings: DataFrame, iteration: int) -> DataFrame:
        """Compare each node with the hub of its longest posting list, considering only hubs in other groups.

        The first hub is the likeliest original: the node with the lowest fraction of rarer tokens. Later hubs are random.
        """
        rarer_fraction = (
            1 - F.col("a.remaining") / F.col("a.size") if iteration == 0 else F.lit(0)
        )
        tiebreaker = F.xxhash64("a.node", F.lit(iteration)) / 1e25
        members = _as_join_side(postings, "a")
        hubs = members.groupBy("token").agg(
            F.min_by("a", rarer_fraction + tiebreaker).alias("b"),
            F.count("*").alias("length"),
        )
        candidates = lookup_join(members, hubs, "token").where(
            F.col("a.group") != F.col("b.group")
        )
        selected = candidates.groupBy("a.node").agg(
            F.max(F.struct("length", "token", "a", "b")).alias("longest")
        )
        return self._links(selected.select("longest.*"))

    def _links(self, matches: DataFrame) -> DataFrame:
        """Return verified edges ``(source, target, groups, jaccard)`` from token matches between sets ``a`` and ``b``."""
        can_reach_overlap = F.least("a.remaining", "b.remaining") >= self._overlap(
            F.col("a.size") + F.col("b.size")
        )
        candidates = matches.where(
            (F.col("a.group") != F.col("b.group")) & can_reach_overlap
        )
        pairs = candidates.select(
            _ordered_pair("node").alias("nodes"), _ordered_pair("group").alias("groups")
        ).distinct()
        return self._verified(
            self._matching_enough(materialize(pairs.select("nodes.*", "groups")))
        )

    def _matching_enough(self, candidates: DataFrame) -> DataFrame:
        """Filter by prefix overlap. Common tokens outside either prefix sort last, so the longer suffix bounds their count."""
        pairs = self._with_nodes(
            candidates,
            "size",
            "prefix",
            (F.col("shared") - F.size("prefix")).alias("tail"),
        )
        required_matches = self._overlap(
            F.col("a.size") + F.col("b.size")
        ) - F.greatest("a.tail", "b.tail")
        match_count = F.size(F.array_intersect("a.prefix", "b.prefix"))
        return materialize(
            pairs.where(match_count >= required_matches).select(candidates.columns)
        )

    def _verified(self, candidates: DataFrame) -> DataFrame:
        overlap_udf = F.arrow_udf(
            _make_overlap_counter(self.width), "common long, sizes long"
        )
        overlaps = self._with_nodes(candidates, "text").withColumn(
            "sets", overlap_udf("a.text", "b.text")
        )
        overlap = F.col("sets.common")
        total_size = F.col("sets.sizes")
        jaccard = F.when(
            overlap >= self._overlap(total_size), overlap / (total_size - overlap)
        ).alias("jaccard")
        return materialize(overlaps.select(*candidates.columns, jaccard)).dropna(
            subset="jaccard"
        )

    def _with_nodes(self, pairs: DataFrame, *columns: str | Column) -> DataFrame:
        """Join the given columns of each pair's source and target nodes as structs ``a`` and ``b``."""
        joined = pairs
        for key, side in (("source", "a"), ("target", "b")):
            joined = lookup_join(
                joined,
                self.nodes.select("node", F.struct(*columns)).toDF(key, side),
                key,
                source=pairs,
            )
        return joined

    def _overlap(self, total_size: Column) -> Column:
        """Return the minimum overlap for two sets to reach the threshold, given the sum of their sizes."""
        return _ceil_fraction(total_size, self.threshold / (1 + self.threshold))


def _ceil_fraction(value: Column, fraction: Fraction) -> Column:
    return F.call_function(
        "div",
        value.cast("long") * fraction.numerator + fraction.denominator - 1,
        F.lit(fraction.denominator),
    )


def _as_join_side(postings: DataFrame, name: str) -> DataFrame:
    return postings.select(
        "token",
        F.struct("node", "group", "size", "remaining", "is_outsider").alias(name),
    )


def _ordered_pair(field: str) -> Column:
    """Return ``field`` from both join sides as a ``(source, target)`` struct, with the smaller value first."""
    columns = f"a.{field}", f"b.{field}"
    return F.struct(
        F.least(*columns).alias("source"), F.greatest(*columns).alias("target")
    )


def _apply_group_merges(df: DataFrame, merges: DataFrame) -> DataFrame:
    return (
        lookup_join(df, merges, "group", "left")
        .withColumn("group", F.coalesce("merged", "group"))
        .drop("merged")
    )


def _make_overlap_counter(width: int) -> Callable[[pa.Array, pa.Array], pa.Array]:
    """Build a function that returns the shingle overlap and the sum of the set sizes for each pair of texts."""

    def count_overlap(texts_a: pa.Array, texts_b: pa.Array) -> pa.Array:
        get_shingles = lru_cache(maxsize=2)(partial(shingle_set, width=width))
        set_pairs = (
            (get_shingles(a.as_py()), get_shingles(b.as_py()))
            for a, b in zip(texts_a, texts_b)
        )
        return pa.array(
            [{"common": len(a & b), "sizes": len(a) + len(b)} for a, b in set_pairs]
        )

    return count_overlap


def run_near_duplicates(
    spark: SparkSession,
    data_dir: str,
    shingle_words: int = 3,
    min_jaccard: Fraction = Fraction(9, 10),
) -> DataFrame:
    """Return each document's shingle count, near-duplicate group (identified by its smallest id) and group size."""
    groups = group_near_duplicates(
        read_corpus(spark, data_dir), shingle_words, min_jaccard
    )
    return groups.select(
        "row.doc_id",
        "n_shingles",
        F.col("first.doc_id").alias("component_id"),
        "group_size",
    )
